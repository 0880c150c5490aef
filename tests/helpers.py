"""What the tests share: the test-data folder, a DuckDB twin of the tables, and comparing rows.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from functools import cache

import duckdb
from pyspark.sql import SparkSession

from orderlake.plans import marts

MODELS = ["int_orders_enriched", "int_customer_orders_summary", "fct_orders", "dim_customers", "mart_sales_daily"]
TABLES = ["fx_rates", "shop_customers", "shop_products", "shop_orders", "shop_order_lines", "shop_payments"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    for model in filter(sql.__contains__, MODELS):
        con.register(model, model_rows(model, source_dir))
    return [tuple(r) for r in con.execute(sql).fetchall()]


@cache
def model_rows(model: str, source_dir: str):
    """A model as the library builds it (hand-worked rows test the models themselves)."""
    job = getattr(marts, model)
    stored = {} if model.startswith("int_") else {"store": False}
    return job(SparkSession.getActiveSession(), source_dir, **stored).toArrow()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, (date, datetime, tuple)) else str(x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-12) -> None:
    """Multiset equality; doubles compared with a relative tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]

"""Restated sales equal the mart over extracts that another tool reduced to each key's last row."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
from helpers import assert_same_rows, spark_rows

from orderlake.plans import marts, restatement
from orderlake.schemas import EXTRACT_NAMES
from orderlake.sources.extracts import read_entity


def test_restated_sales(spark, sf01):
    reduced = tempfile.mkdtemp(prefix="orderlake-reduced-")
    for name in EXTRACT_NAMES.values():
        rows = pd.read_parquet(f"{sf01}/{name}.parquet", dtype_backend="pyarrow")
        rows.drop_duplicates(rows.columns[0], keep="last").to_parquet(os.path.join(reduced, f"{name}.parquet"), index=False)
    shutil.copy(f"{sf01}/fx_rates.parquet", reduced)
    before = spark_rows(marts.mart_sales_daily(spark, sf01))
    result = restatement.sales_restatement(spark, sf01)
    expected = restatement.monthly_difference(
        marts.build_mart_sales_daily(spark, sf01), marts.build_mart_sales_daily(spark, reduced)
    )
    assert_same_rows(spark_rows(result), spark_rows(expected))
    assert any(row["overstatement"] > 0 for row in result.collect())
    assert_same_rows(spark_rows(spark.table("MARTS.MART_SALES_DAILY")), before)


def test_last_row_of_each_key_stays(spark):
    folder = tempfile.mkdtemp(prefix="orderlake-keys-")
    pd.DataFrame({"order_id": ["a", "b", "a", "A"], "status": ["old", "only", "new", "other"]}).to_parquet(f"{folder}/rows.parquet")
    rows = restatement.current_rows(spark.read.parquet(f"{folder}/rows.parquet"))
    assert sorted(spark_rows(rows)) == [("A", "other"), ("a", "new"), ("b", "only")]


def test_rows_stay_where_they_are_read(spark):
    """Made-up files with a repeated key each: only the places of superseded rows are exchanged, not the rows."""
    folder = tempfile.mkdtemp(prefix="orderlake-places-")
    for name, keys in {"a": ["k1", "k2", "k1", None, None], "b": ["k3", "k4", "k5", "k4", "k4"]}.items():
        pd.DataFrame({"order_id": keys, "n": range(5)}).to_parquet(f"{folder}/{name}.parquet")
    rows = restatement.current_rows(spark.read.parquet(folder))
    assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    assert set(spark_rows(rows)) == {("k2", 1), ("k1", 2), (None, 4), ("k3", 0), ("k5", 2), ("k4", 4)} and rows.count() == 6


def test_months_of_one_side_only(spark):
    schema = "date timestamp_ntz, currency string, total_orders bigint, total_revenue double"
    day = pd.Timestamp("2023-02-03").to_pydatetime()
    full = spark.createDataFrame([(day, "USD", 2, 5.1), (day, "USD", 1, None), (day, "AUD", 1, None)], schema)
    result = restatement.monthly_difference(full, spark.createDataFrame([(day, "USD", 1, 7.2)], schema))
    month = pd.Timestamp("2023-02-01").to_pydatetime()
    assert sorted(spark_rows(result)) == [(month, "AUD", 1, 0, 0.0, 0.0, 0.0), (month, "USD", 3, 1, 5.1, 7.2, -2.1)]

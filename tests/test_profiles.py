"""Column profiles and sales by level against SQL."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck_rows, spark_rows

from orderlake.plans import profiles, reports


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_profile_tables(spark, folder, odd, sf01):
    source = odd if folder == "odd" else sf01
    found = profiles.profile_tables(spark, source)
    assert_same_rows(spark_rows(found), duck_rows(source, profiles.PROFILE_TABLES_SQL))


def test_empty_table_has_its_columns(spark):
    empty = spark.createDataFrame([], "name string, n int, ok boolean")
    rows = {r["column"]: tuple(r)[2:] for r in profiles.profile({"t": empty}).collect()}
    assert rows == {c: (0, 0, 0, 0, 0, None, None, None, None, None) for c in ("name", "n", "ok")}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sales_by_level(spark, folder, odd, sf01):
    source = odd if folder == "odd" else sf01
    rows = spark_rows(reports.sales_by_level(spark, source))
    assert_same_rows(rows, duck_rows(source, reports.SALES_BY_LEVEL_SQL), rel=1e-9)
    assert len({r[0] for r in rows}) == 8

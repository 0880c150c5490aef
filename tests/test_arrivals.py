"""Late arrivals agree with a single running maximum over file order, for any block size."""

from __future__ import annotations

from datetime import date, datetime

import duckdb
import pytest
from helpers import assert_same_rows, duck_rows, spark_rows

from orderlake.plans import arrivals


def expected_late(source_dir: str) -> list[tuple]:
    con = duckdb.connect()
    parts = []
    for entity, col in arrivals.TIME_COLUMNS.items():
        table = f"shop_{entity}"
        parts.append(
            f"""
SELECT '{table}' AS "table", CAST(CAST({col} AS DATE) AS TIMESTAMP) AS day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {col} < before) AS late_rows,
       MAX(date_diff('microsecond', {col}, before) / 3600000000.0) FILTER (WHERE {col} < before) AS max_lateness_hours
FROM (SELECT {col}, MAX({col}) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM read_parquet('{source_dir}/{table}.parquet', file_row_number = true))
GROUP BY 1, 2"""
        )
    return [tuple(r) for r in con.execute("\nUNION ALL\n".join(parts)).fetchall()]


@pytest.mark.parametrize("block_rows", [50, 1_000_000])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_late_arrivals_match_a_single_scan(spark, folder, block_rows, odd, sf01):
    source = odd if folder == "odd" else sf01
    got = arrivals.late_arrivals_by_source(spark, source, block_rows=block_rows)
    assert_same_rows(spark_rows(got), expected_late(source), rel=1e-9)


def test_some_orders_arrive_late(spark, sf01):
    late = {r["table"]: r["n"] for r in arrivals.late_arrivals_by_source(spark, sf01).groupBy("table").agg({"late_rows": "sum"}).withColumnRenamed("sum(late_rows)", "n").collect()}
    assert late["shop_orders"] > 0 and late["shop_payments"] > 0


def test_arrival_follows_writing_time_not_file_names(spark, tmp_path):
    import os
    from datetime import datetime

    for name, written, days in (("b", 1_700_000_000, (1, 9)), ("a", 1_700_000_100, (5,)), ("c", 1_700_090_000, (10, 8))):
        frame = spark.createDataFrame([(datetime(2023, 1, d),) for d in days], "t timestamp_ntz").coalesce(1)
        file = tmp_path / f"{name}.parquet"
        frame.toPandas().to_parquet(file, coerce_timestamps="us")
        os.utime(file, (written, written))
    rows = arrivals.late_rows(spark.read.parquet(str(tmp_path)), "t").collect()
    assert sorted((r["t"].day, r["before"] and r["before"].day) for r in rows if r["late"]) == [(5, 9), (8, 10)]


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_unusual_days_match_sql(spark, folder, request):
    source = request.getfixturevalue(folder)
    result = arrivals.unusual_order_days(spark, source)
    assert_same_rows(spark_rows(result), duck_rows(source, arrivals.UNUSUAL_ORDER_DAYS_SQL))


def test_missing_and_doubled_loads_are_unusual(spark):
    """Two orders a day; then a day without any, one at the bound (4) and one beyond it (5)."""
    counts = [2, 2, 2, 2, 0, 4, 5]
    rows = [("UK", datetime(2023, 1, day + 1, 9)) for day, n in enumerate(counts) for _ in range(n)]
    found = arrivals.unusual_days(spark.createDataFrame(rows, "country string, placed_at timestamp_ntz"), window=4)
    assert sorted(spark_rows(found)) == [(date(2023, 1, 5), "UK", 0, 2.0, "low"), (date(2023, 1, 7), "UK", 5, 2.0, "high")]

"""Sources and sinks: raw normalisation, reading back published tables and views, replacement."""

from __future__ import annotations

from datetime import datetime

import pytest

from orderlake.sources import extracts, tables


def test_normalize_raw_upper_cases_and_formats_times(spark):
    df = spark.createDataFrame([("o1", datetime(2023, 1, 2, 3, 4, 5, 6)), ("o2", None)], "order_id string, placed_at timestamp_ntz")
    typed = extracts.normalize_raw(df)
    assert typed.columns == ["ORDER_ID", "PLACED_AT"] and typed.schema["PLACED_AT"].dataType == df.schema["placed_at"].dataType
    text = extracts.normalize_raw(df, timestamps_as_text=True).collect()
    assert [r["PLACED_AT"] for r in text] == ["2023-01-02 03:04:05.000006", None]


def test_published_table_is_replaced_and_readable_by_name(spark):
    first = spark.createDataFrame([(1,), (2,)], "x long")
    tables.publish_table(first, "numbers", "SCRATCH_TESTS")
    second = spark.createDataFrame([(7,)], "x long")
    stored = tables.publish_table(second, "numbers", "SCRATCH_TESTS")
    assert [r["x"] for r in stored.collect()] == [7]
    assert [r["x"] for r in tables.read_source(spark, "SCRATCH_TESTS", "numbers").collect()] == [7]
    name, rows = tables.write_table(first, "numbers", "SCRATCH_TESTS")
    assert (name, rows) == ("SCRATCH_TESTS.NUMBERS", 2)


def test_published_view_holds_no_data(spark, sf001):
    orders = extracts.read_entity(spark, sf001, "orders")
    view = tables.publish_view(orders.where("status = 'cancelled'"), "cancelled_orders")
    assert view.count() == spark.sql("SELECT COUNT(*) FROM cancelled_orders").first()[0]


def test_missing_extract_fails_at_once(spark, tmp_path):
    try:
        extracts.read_entity(spark, str(tmp_path), "orders")
    except Exception as e:
        assert "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e)
    else:
        raise AssertionError("reading a missing extract should fail")


def test_nanosecond_extract_reads_as_declared_timestamps(spark, sf001, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pq.read_table(f"{sf001}/shop_orders.parquet")
    nanos = table.cast(
        pa.schema([f.with_type(pa.timestamp("ns")) if pa.types.is_timestamp(f.type) else f for f in table.schema])
    )
    pq.write_table(nanos, str(tmp_path / "shop_orders.parquet"))
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    try:
        got = extracts.read_entity(spark, str(tmp_path), "orders", nanosecond_times=True)
        expected = extracts.read_entity(spark, sf001, "orders")
        assert got.schema == expected.schema
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    finally:
        spark.conf.unset("spark.sql.legacy.parquet.nanosAsLong")


def test_kept_results_survive_a_replacement(spark):
    kept = tables.publish_table(spark.range(5).toDF("x"), "versions", "SCRATCH_TESTS")
    assert tables.publish_table(spark.range(7).toDF("x"), "versions", "SCRATCH_TESTS").count() == 7
    assert tables.publish_table(spark.range(3).selectExpr("id AS y", "'a' AS z"), "versions", "SCRATCH_TESTS").columns == ["y", "z"]
    assert kept.count() == 5


def test_machine_local_warehouse_is_refused_on_a_cluster():
    tables.check_shared("file:/warehouse", "local[8]", None)
    tables.check_shared("file:/shared/warehouse", "spark://host:7077", "file:/shared/checkpoints")
    tables.check_shared("hdfs://store/warehouse", "yarn", "hdfs://store/checkpoints")
    for folder in (None, "hdfs://store/checkpoints"):
        with pytest.raises(RuntimeError, match="local to one machine"):
            tables.check_shared("file:/warehouse", "yarn", folder)

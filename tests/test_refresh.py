"""Loading, building, data tests, freshness, export and the nightly refresh."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from helpers import assert_same_rows, duck_rows, spark_rows

from orderlake.plans import marts, refresh


def test_load_raw_tables(spark, sf001):
    result = refresh.load_raw_tables(spark, sf001)
    assert_same_rows(spark_rows(result), duck_rows(sf001, refresh.LOAD_RAW_TABLES_SQL))
    orders = spark.table("RAW.ORDERS")
    assert orders.columns == ["ORDER_ID", "CUSTOMER_ID", "COUNTRY", "CURRENCY", "STATUS", "PLACED_AT", "DELIVERED_AT"]
    again = refresh.load_raw_tables(spark, sf001)
    assert sorted(spark_rows(again)) == sorted(spark_rows(result))


def test_load_fails_before_writing_when_a_file_is_missing(spark, sf001):
    partial = tempfile.mkdtemp(prefix="orderlake-partial-")
    for name in ["shop_customers", "shop_products", "shop_orders", "shop_order_lines"]:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), partial)
    with pytest.raises(Exception):
        refresh.load_raw_tables(spark, partial, namespace="RAW_PARTIAL")
    assert not spark.catalog.tableExists("RAW_PARTIAL.CUSTOMERS")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_build_all_models_matches_sql_and_models(spark, folder, odd, sf01):
    source = odd if folder == "odd" else sf01
    result = refresh.build_all_models(spark, source)
    assert_same_rows(spark_rows(result), duck_rows(source, refresh.BUILD_ALL_MODELS_SQL))
    views = {
        "int_orders_enriched": marts.int_orders_enriched(spark, source),
        "int_customer_orders_summary": marts.int_customer_orders_summary(spark, source),
        "dim_customers": marts.dim_customers(spark, source, store=False),
        "mart_sales_daily": marts.mart_sales_daily(spark, source, store=False),
    }
    for name, expected in views.items():
        assert_same_rows(spark_rows(refresh.model_table(spark, name)), spark_rows(expected))


def test_one_run_aggregates_the_lines_once(spark, sf001):
    """Behind the staging views, nothing that a run counts, stores or tests reads the order lines again."""
    refresh.load_raw_tables(spark, sf001)
    lines = set(spark.table("RAW.ORDER_LINES").inputFiles())
    built = refresh.build(spark)
    assert {name for name, (rows, _) in built.items() if lines & set(rows.inputFiles())} == {"stg_order_lines"}
    assert all(rows.count() == n for rows, n in built.values())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_run_data_tests_matches_sql(spark, folder, odd, sf01):
    source = odd if folder == "odd" else sf01
    result = refresh.run_data_tests(spark, source)
    rows = spark_rows(result)
    assert len(rows) == 64
    assert_same_rows(rows, duck_rows(source, refresh.RUN_DATA_TESTS_SQL))
    failing = {(r[0], r[1], r[2]) for r in rows if r[4] == "fail"}
    assert ("stg_orders", "accepted_values", "status") in failing


def test_source_freshness(spark, sf01):
    assert_same_rows(spark_rows(refresh.source_freshness(spark, sf01)), duck_rows(sf01, refresh.SOURCE_FRESHNESS_SQL))


def test_freshness_limits_are_inclusive(spark):
    from orderlake.operators.checks import source_freshness

    df = spark.createDataFrame([("2024-01-01 00:00:00",)], "t string").selectExpr("CAST(t AS TIMESTAMP_NTZ) AS t")
    status = {
        as_of: source_freshness(df, "t", as_of).first()["status"]
        for as_of in ["2024-01-02 00:00:00", "2024-01-02 01:00:00", "2024-01-03 00:00:00", "2024-01-03 00:00:01", "2023-12-31 00:00:00"]
    }
    assert status == {
        "2024-01-02 00:00:00": "pass",
        "2024-01-02 01:00:00": "warn",
        "2024-01-03 00:00:00": "warn",
        "2024-01-03 00:00:01": "error",
        "2023-12-31 00:00:00": "pass",
    }
    empty = df.where("false")
    assert source_freshness(empty, "t", "2024-01-01 00:00:00").first()["status"] == "error"


def test_export_entities_round_trip(spark, sf001):
    target = tempfile.mkdtemp(prefix="orderlake-export-")
    result = refresh.export_entities(spark, sf001, target)
    assert_same_rows(spark_rows(result), duck_rows(sf001, refresh.EXPORT_ENTITIES_SQL))
    from orderlake.sources.extracts import read_entity

    for entity in ["orders", "order_lines"]:
        back = spark.read.parquet(f"{target}/{entity}.parquet")
        original = read_entity(spark, sf001, entity)
        assert back.schema == original.schema
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    again = refresh.export_entities(spark, sf001, target)
    assert sorted(spark_rows(again)) == sorted(spark_rows(result))


def test_nightly_refresh(spark, sf01):
    assert_same_rows(spark_rows(refresh.nightly_refresh(spark, sf01)), duck_rows(sf01, refresh.NIGHTLY_REFRESH_SQL))


@pytest.mark.parametrize("as_of", ["2024-01-30 12:00:00", "2024-02-01 00:00:00", "2023-06-01 00:00:00"])
def test_source_freshness_at_other_times(spark, sf01, as_of):
    sql = refresh.SOURCE_FRESHNESS_SQL.replace(refresh.DEFAULT_AS_OF, as_of)
    assert_same_rows(spark_rows(refresh.source_freshness(spark, sf01, as_of=as_of)), duck_rows(sf01, sql))


def test_export_defaults_to_a_fresh_shared_folder(spark, sf001):
    first = refresh.export_entities(spark, sf001)
    second = refresh.export_entities(spark, sf001)
    assert sorted(spark_rows(first)) == sorted(spark_rows(second))


def test_build_survives_a_load_beside_it(spark, sf001):
    refresh.build_all_models(spark, sf001)
    orders = spark.table("STAGING.STG_ORDERS")
    refresh.load_raw_tables(spark, sf001)
    assert orders.count() == spark.table("STAGING.STG_ORDERS").count() > 0

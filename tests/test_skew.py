"""Jobs stay exact when one key holds a third of all rows.

A skewed copy of the sf0.01 tables is built with Spark: a third of the order
rows move to one customer and a third of the line rows to one order. The
copy is made up for the test; results are compared with DuckDB over it.
"""

from __future__ import annotations

import shutil
import tempfile

import pytest
from helpers import assert_same_rows, duck_rows, spark_rows
from pyspark.sql import functions as F

from orderlake.plans import marts, quality, refresh, reports
from orderlake.sources.extracts import read_entity


@pytest.fixture(scope="module")
def skewed(spark, sf01):
    root = tempfile.mkdtemp(prefix="orderlake-skew-")
    orders = read_entity(spark, sf01, "orders")
    lines = read_entity(spark, sf01, "order_lines")
    hot_customer = orders.where(F.col("customer_id").isNotNull()).agg(F.min("customer_id")).first()[0]
    hot_order = orders.agg(F.min("order_id")).first()[0]
    third = F.pmod(F.xxhash64(F.col("order_id")), F.lit(3)) == 0
    orders.withColumn("customer_id", F.when(third, F.lit(hot_customer)).otherwise(F.col("customer_id"))).write.parquet(
        f"{root}/shop_orders.parquet"
    )
    line_third = F.pmod(F.xxhash64(F.col("order_line_id")), F.lit(3)) == 0
    lines.withColumn("order_id", F.when(line_third, F.lit(hot_order)).otherwise(F.col("order_id"))).write.parquet(
        f"{root}/shop_order_lines.parquet"
    )
    for name in ["shop_customers", "shop_products", "shop_payments", "fx_rates"]:
        shutil.copy(f"{sf01}/{name}.parquet", root)
    return root


CASES = {
    "top_customers_by_country": (reports.top_customers_by_country, reports.TOP_CUSTOMERS_BY_COUNTRY_SQL),
    "category_mix_by_country": (reports.category_mix_by_country, reports.CATEGORY_MIX_BY_COUNTRY_SQL),
    "orders_before_registration": (quality.orders_before_registration, quality.ORDERS_BEFORE_REGISTRATION_SQL),
    "payment_reconciliation": (quality.payment_reconciliation, quality.PAYMENT_RECONCILIATION_SQL),
    "duplicate_keys": (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_skewed_input_gives_exact_results(spark, skewed, name):
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, skewed)), duck_rows(skewed, sql))


def test_skewed_data_tests(spark, skewed):
    assert_same_rows(spark_rows(refresh.run_data_tests(spark, skewed)), duck_rows(skewed, refresh.RUN_DATA_TESTS_SQL))


def test_hot_order_is_folded_before_the_shuffle(spark, skewed):
    plan = marts.fct_orders(spark, skewed, store=False)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "partial_sum" in line and "line_total" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(order_id" in line]
    # Printed top-down: the partial aggregate of the lines is below (after) an exchange on order_id.
    assert partial and exchanges and max(partial) > min(exchanges)


def test_orders_of_a_hot_customer_are_split(spark, sf01):
    """Half of all orders, read from several files, belong to one customer."""
    folder = tempfile.mkdtemp(prefix="orderlake-hot-customer-") + "/orders"
    half = F.pmod(F.xxhash64(F.col("order_id")), F.lit(2)) == 0
    orders = quality.staged(spark, sf01, "orders").withColumn("customer_id", F.when(half, F.lit("hot")).otherwise(F.col("customer_id")))
    orders.repartition(8).write.parquet(folder)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.files.openCostInBytes": "64m",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        flagged = quality.flag_orders(spark.read.parquet(folder), quality.staged(spark, sf01, "customers"))
        rows = flagged.collect()
        plan = flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "SortMergeJoin(skew=true)" in plan
    assert len(rows) == orders.count()

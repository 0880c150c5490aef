"""Invariants across models and plans: grain, agreement between marts, settings-independence, plan shape."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from orderlake.plans import contracts, estimates, marts, quality, reports
from orderlake.plans.staged import staged


def test_fact_has_one_row_per_enriched_row(spark, sf01):
    fct = marts.fct_orders(spark, sf01, store=False)
    assert fct.count() == marts.int_orders_enriched(spark, sf01).count()
    orders = staged(spark, sf01, "orders")
    assert fct.select("order_id").distinct().count() == orders.select("order_id").distinct().count()


def test_mart_revenue_equals_delivered_fact_revenue(spark, sf01):
    fct = marts.fct_orders(spark, sf01, store=False).where("status = 'delivered'")
    mart = marts.mart_sales_daily(spark, sf01, store=False)
    cents = "decimal(18,2)"
    by_fct = {r[0]: r[1] for r in fct.groupBy("currency").agg(F.sum(F.col("order_total").cast(cents))).collect()}
    by_mart = {r[0]: r[1] for r in mart.groupBy("currency").agg(F.sum(F.col("total_revenue").cast(cents))).collect()}
    assert by_fct == by_mart


@pytest.mark.parametrize("partitions,zone", [("1", "UTC"), ("7", "America/Los_Angeles"), ("32", "Australia/Sydney")])
def test_results_do_not_depend_on_partitions_or_time_zone(spark, odd, partitions, zone):
    baseline = {
        "mart": spark_rows(marts.mart_sales_daily(spark, odd, store=False)),
        "dim": spark_rows(marts.dim_customers(spark, odd, store=False)),
        "weekly": spark_rows(reports.weekly_sales_by_category(spark, odd)),
    }
    old_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same_rows(spark_rows(marts.mart_sales_daily(spark, odd, store=False)), baseline["mart"])
        assert_same_rows(spark_rows(marts.dim_customers(spark, odd, store=False)), baseline["dim"])
        assert_same_rows(spark_rows(reports.weekly_sales_by_category(spark, odd)), baseline["weekly"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_partitions)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


BATCH_JOBS = {
    "fct_orders": lambda s, d: marts.fct_orders(s, d, store=False),
    "dim_customers": lambda s, d: marts.dim_customers(s, d, store=False),
    "mart_sales_daily": lambda s, d: marts.mart_sales_daily(s, d, store=False),
    "cohort_retention_monthly": reports.cohort_retention_monthly,
    "top_customers_by_country": reports.top_customers_by_country,
    "category_mix_by_country": reports.category_mix_by_country,
    "revenue_consistency_by_currency": reports.revenue_consistency_by_currency,
    "duplicate_keys": quality.duplicate_keys,
    "broken_references": quality.broken_references,
    "orders_before_registration": quality.orders_before_registration,
    "price_order_lines": quality.price_order_lines,
    "payment_reconciliation": quality.payment_reconciliation,
    "contract_violations": contracts.contract_violations,
    "approx_order_value_percentiles": estimates.approx_order_value_percentiles,
}


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_plans_stay_in_the_jvm_and_avoid_pair_explosions(spark, sf001, name):
    df = BATCH_JOBS[name](spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_category_window_is_partitioned_by_order(spark, sf001):
    plan = marts.fct_orders(spark, sf001, store=False)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("order_id" in line for line in windows)

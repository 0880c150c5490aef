"""Approximate aggregates with a stated error, for reports that need not be exact.

Both run as ordinary partial/final aggregates: each task builds a small
sketch (HyperLogLog++ registers, a quantile summary) and only sketches are
shuffled, so a hot group costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import truncate_date
from orderlake.operators import models as m
from orderlake.plans.marts import build_fct_orders
from orderlake.plans.staged import staged

# HyperLogLog++ relative standard deviation: 1% puts 5% at five standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy (here 0.0001, the contract allows 0.01).
PERCENTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_distinct_customers(spark: SparkSession, source_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Delivered orders (exact) and distinct customers (estimated) per day placed and country."""
    delivered = m.delivered_only(staged(spark, source_dir, "orders"))
    return delivered.groupBy(truncate_date("placed_at", "day").alias("placed_date"), "country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"),
    )


def approx_order_value_percentiles(
    spark: SparkSession, source_dir: str, accuracy: int = PERCENTILE_ACCURACY, fct: DataFrame | None = None
) -> DataFrame:
    """Median, 90th and 99th percentile of delivered order totals per currency, each an actual total."""
    fct = fct if fct is not None else build_fct_orders(spark, source_dir)
    fct = m.delivered_only(fct).where(F.col("order_total").isNotNull())
    q = F.percentile_approx("order_total", list(QUANTILES), accuracy)
    return (
        fct.groupBy("currency")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("currency", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )

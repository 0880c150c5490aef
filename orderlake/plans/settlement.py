"""Which payment settles which order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import cents
from orderlake.operators.matching import nearest_pairs
from orderlake.operators.models import CANCELLED
from orderlake.operators.staging import stg_orders
from orderlake.plans.restatement import current_rows
from orderlake.plans.staged import staged
from orderlake.sources.extracts import read_entity


def settle(payments: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per completed payment with its ``outcome`` and ``settled_order_id``.

    The first payment of an open order settles it (``direct``); any other payment of a
    known order is money to return (``surplus``). A payment with an unknown order goes to an unpaid
    open order of the same customer, currency and amount (``matched``), the closest in time
    first, or to none (``unmatched``). Each input has one row per key.
    """
    completed = payments.where("status = 'completed'")
    known = orders.select("order_id", (~F.col("status").eqNullSafe(CANCELLED)).alias("is_open"))
    first = completed.groupBy("order_id").agg(F.min(F.struct("paid_at", "payment_id")).getField("payment_id").alias("first_payment"))
    named = completed.join(known, "order_id", "left").join(first, "order_id", "left")

    totals = lines.groupBy("order_id").agg(F.sum(cents("line_total")).alias("total"))
    unpaid = orders.where("customer_id IS NOT NULL AND placed_at IS NOT NULL").join(known.where("is_open"), "order_id")
    unpaid = unpaid.join(payments.select("order_id"), "order_id", "left_anti").join(totals, "order_id", "left")
    keys = ["customer_id", "currency", "amount"]
    pairs = nearest_pairs(
        named.where("is_open IS NULL AND customer_id IS NOT NULL").select(
            "customer_id", "currency", cents("amount").alias("amount"), F.col("payment_id").alias("id"), F.col("paid_at").alias("at")
        ),
        unpaid.select(
            "customer_id",
            "currency",
            F.coalesce("total", F.lit(0)).cast("decimal(18,2)").alias("amount"),
            F.col("order_id").alias("id"),
            F.col("placed_at").alias("at"),
        ),
        keys,
    )
    outcome = (
        F.when(F.col("is_open") & (F.col("payment_id") == F.col("first_payment")), "direct")
        .when(F.col("is_open").isNotNull(), "surplus")
        .when(F.col("right_id").isNotNull(), "matched")
        .otherwise("unmatched")
    )
    settled = F.when(F.col("outcome") == "direct", F.col("order_id")).otherwise(F.col("right_id"))
    return (
        named.join(pairs.withColumnRenamed("left_id", "payment_id"), "payment_id", "left")
        .withColumn("outcome", outcome)
        .select("payment_id", "amount", "currency", "outcome", settled.alias("settled_order_id"))
    )


def apply_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign every completed payment to the order it settles, and single out money to return.

    An order counts with its last row; repeated payments and lines count once.
    """
    orders = stg_orders(current_rows(read_entity(spark, source_dir, "orders")))
    payments = staged(spark, source_dir, "payments").dropDuplicates(["payment_id"])
    return settle(payments, orders, staged(spark, source_dir, "order_lines").dropDuplicates(["order_line_id"]))

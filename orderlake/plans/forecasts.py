"""Expected revenue per customer and expected units per product, learned from earlier orders.

Both estimates pull what is known of one customer or product towards the
average of all, the more so the less it tells. How strong that pull is comes
from the data: a few sums over all customers or products, never their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import cents_sum
from orderlake.operators import models as m
from orderlake.operators.joins import broadcast_rates
from orderlake.plans.reports import product_sales_daily
from orderlake.plans.staged import staged, staged_all
from orderlake.sources.extracts import read_rates
from orderlake.sources.tables import stored

# An average order value counts as much as this many orders of the customer's own.
VALUE_PRIOR_ORDERS = 5.0


def customer_history(orders: DataFrame, lines: DataFrame, customers: DataFrame, rates: DataFrame, as_of: str) -> DataFrame:
    """``customer_id, orders, revenue_usd, days``: delivered orders before ``as_of`` of everyone registered by then.

    ``days`` runs from the registration, or the shop's first order if that is
    later. Repeated rows count once; an order without lines or rate adds nothing.
    """
    t = F.lit(as_of).cast("timestamp_ntz")
    opened = F.lit(orders.agg(F.min("placed_at")).first()[0]).cast("timestamp_ntz")
    registered = customers.groupBy("customer_id").agg(F.min("registered_at").alias("since")).where(F.col("since") < t)
    past = m.delivered_only(orders).where(F.col("placed_at") < t).select("order_id", "customer_id", "currency").distinct()
    totals = lines.distinct().groupBy("order_id").agg(cents_sum("line_total").cast("double").alias("total"))
    rate = broadcast_rates(rates.select("currency", "rate_from_usd").distinct())
    bought = (
        past.join(totals, "order_id", "left")
        .join(rate, "currency", "left")
        .groupBy("customer_id")
        .agg(F.countDistinct("order_id").alias("orders"), F.sum(F.col("total") / F.col("rate_from_usd")).alias("revenue_usd"))
    )
    return registered.join(bought, "customer_id", "left").select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"),
        F.greatest(F.datediff(t, F.greatest("since", opened)), F.lit(1)).cast("double").alias("days"),
    )


def expected_revenue(history: DataFrame, days: int) -> DataFrame:
    """``history`` with ``expected_revenue_usd`` for the next ``days``: expected orders times expected order value.

    Order rates are taken to vary between customers like a gamma distribution,
    whose mean and spread are fitted to all customers.
    """
    n, t = F.col("orders").cast("double"), F.col("days")
    s = history.agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in
          {"n": n, "t": t, "nn": n * n, "nt": n * t, "tt": t * t, "value": F.col("revenue_usd")}.items()]
    ).first()
    if not s["n"]:
        return history.withColumn("expected_revenue_usd", F.lit(0.0))
    rate = s["n"] / s["t"]
    spread = (s["nn"] - 2 * rate * s["nt"] + rate**2 * s["tt"] - s["n"]) / s["tt"]
    prior_days = rate / max(spread, rate**2 / 1000)  # customers who hardly differ share one rate
    value = s["value"] / s["n"]
    own_rate = (n + rate * prior_days) / (t + prior_days)
    own_value = (F.col("revenue_usd") + value * VALUE_PRIOR_ORDERS) / (n + VALUE_PRIOR_ORDERS)
    return history.withColumn("expected_revenue_usd", F.greatest(own_rate * own_value * days, F.lit(0.0)))


def customer_lifetime_value(
    spark: SparkSession, source_dir: str, as_of: str = "2024-01-31 00:00:00", days: int = 365
) -> DataFrame:
    """Past orders and revenue of every customer, and the revenue to expect in the ``days`` from ``as_of`` on, in USD."""
    s = staged_all(spark, source_dir, ["orders", "order_lines", "customers"])
    history = customer_history(s["orders"], s["order_lines"], s["customers"], read_rates(spark, source_dir), as_of)
    return expected_revenue(stored(history, "customer-history"), days).drop("days")


def expected_units(products: DataFrame, sales: DataFrame, as_of: str, days: int) -> DataFrame:
    """``product_id, recent_units, expected_units`` of active products for the ``days`` from ``as_of`` on.

    The forecast lies between a product's sales in the ``days`` before and its
    average since the first sale. The share of each is what would have
    forecast the last ``days`` best, over all products.
    """
    end = F.lit(as_of).cast("date")
    past = sales.where(F.col("sale_date") < end).withColumn("age", F.datediff(end, "sale_date"))

    def units(youngest: int, oldest: int | None = None):
        inside = (F.col("age") > youngest) & (F.lit(True) if oldest is None else F.col("age") <= oldest)
        return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0)).cast("double")

    sold = past.groupBy("product_id").agg(
        units(0, days).alias("recent"), units(days, 2 * days).alias("earlier"), units(0).alias("all"), units(days).alias("all_earlier")
    )
    sold = stored(sold, "product-demand")
    history = past.agg(F.max("age")).first()[0] or 1
    usual = F.col("all") * days / history
    usual_earlier = F.col("all_earlier") * days / max(history - days, 1)
    gap = F.col("earlier") - usual_earlier
    fit = sold.agg(F.sum((F.col("recent") - usual_earlier) * gap).alias("both"), F.sum(gap * gap).alias("gap")).first()
    weight = min(max(fit["both"] / fit["gap"], 0.0), 1.0) if fit["gap"] else 1.0
    forecast = F.greatest(usual + (F.col("recent") - usual) * weight, F.lit(0.0))
    active = products.where("is_active").select("product_id").distinct()
    return active.join(sold, "product_id", "left").select(
        "product_id",
        F.coalesce("recent", F.lit(0)).cast("bigint").alias("recent_units"),
        F.coalesce(forecast, F.lit(0.0)).alias("expected_units"),
    )


def product_demand_forecast(spark: SparkSession, source_dir: str, as_of: str = "2024-01-31", days: int = 28) -> DataFrame:
    """Units that each active product sold lately and can be expected to sell next, for restocking."""
    return expected_units(staged(spark, source_dir, "products"), product_sales_daily(spark, source_dir), as_of, days)

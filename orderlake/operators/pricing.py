"""Business rules that derive one table from others: currency, line prices and payments.

The currency rate table is the only input ever broadcast, and only after its
size is checked (``operators.joins.broadcast_rates``). Product and order sides grow with the
data and are left to the planner (AQE turns small ones into broadcasts at
runtime and splits skewed partitions, such as the one very popular product).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import CENTS
from orderlake.operators.joins import broadcast_rates
from orderlake.operators.models import order_totals

RATE = "decimal(18,6)"


def currency_by_country(rates: DataFrame) -> dict[str, str]:
    """The rate table's currency of each country; its size is checked before it comes to the driver."""
    return {r["country"]: r["currency"] for r in broadcast_rates(rates).select("country", "currency").collect()}


def with_expected_currency(df: DataFrame, rates: DataFrame, name: str = "expected_currency") -> DataFrame:
    """Add the currency that each row's country uses, NULL when the country has no rate.

    Country matching is exact (case and blanks count; the UK's code is UK).
    """
    r = rates.select(F.col("country").alias("_rate_country"), F.col("currency").alias(name))
    return df.join(broadcast_rates(r), df["country"] == F.col("_rate_country"), "left").drop("_rate_country")


def with_currency(df: DataFrame, rates: DataFrame, name: str = "expected_currency") -> DataFrame:
    """Add the country's currency; a country without a rate (NULL included) fails the job."""
    joined = with_expected_currency(df, rates, name)
    message = F.concat(F.lit("no currency rate for country "), F.coalesce(F.col("country"), F.lit("NULL")))
    # A row filter, since a column that nobody reads would be dropped together with its check.
    return joined.where(F.assert_true(F.col(name).isNotNull(), message).isNull())


def _priced(lines: DataFrame, orders: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    order_currency = orders.select("order_id", "currency").distinct()
    product = products.select(
        F.col("product_id").alias("_product_id"),
        F.col("name").alias("_product_name"),
        F.col("category").alias("_category"),
        "base_price_usd",
    ).distinct()
    rate = broadcast_rates(rates.select("currency", F.col("rate_from_usd").cast(RATE).alias("rate")).distinct())
    joined = (
        lines.join(order_currency, "order_id")
        .join(rate, "currency")
        .join(product, lines["product_id"] == F.col("_product_id"))
    )
    unit = F.round(F.col("base_price_usd").cast(CENTS) * F.col("rate"), 2)
    return joined.withColumn("_unit", unit).withColumn("_total", F.col("_unit") * F.col("quantity"))


def price_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Price each line from its product's USD price and the rate of its order's currency.

    unit_price is price times rate rounded half up to cents, exactly;
    line_total is that unit price times quantity. Lines without a matching
    order, product or rate are left out.
    """
    return _priced(lines, orders, products, rates).select(
        "order_line_id",
        "order_id",
        "product_id",
        "quantity",
        F.col("_product_name").alias("product_name"),
        F.col("_category").alias("category"),
        F.col("_unit").cast("double").alias("unit_price"),
        F.col("_total").cast("double").alias("line_total"),
    )


def line_price_mismatches(lines: DataFrame, orders: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Priced lines whose recorded unit price or total differs from the recomputed one, to the cent."""
    priced = _priced(lines, orders, products, rates)
    unit_same = F.col("unit_price").cast(CENTS).eqNullSafe(F.col("_unit").cast(CENTS))
    total_same = F.col("line_total").cast(CENTS).eqNullSafe(F.col("_total").cast(CENTS))
    return priced.where(~(unit_same & total_same)).select(
        "order_line_id",
        F.col("unit_price").alias("recorded_unit_price"),
        F.col("_unit").cast("double").alias("expected_unit_price"),
        F.col("line_total").alias("recorded_line_total"),
        F.col("_total").cast("double").alias("expected_line_total"),
    )


def derive_payments(orders: DataFrame, lines: DataFrame, payment_method: Column | None = None) -> DataFrame:
    """The expected payment of every order that is not cancelled.

    One per distinct (order_id, customer_id, currency, placed_at): amount is
    the exact sum of the order's lines (0 without lines), paid when placed,
    status completed, id ``PAY-<order_id>``. The method is the caller's column.
    """
    due = (
        orders.where(~F.col("status").eqNullSafe("cancelled"))
        .select("order_id", "customer_id", "currency", "placed_at")
        .distinct()
    )
    totals = order_totals(lines).select(F.col("order_id").alias("_order_id"), "order_total")
    joined = due.join(totals, due["order_id"] == F.col("_order_id"), "left")
    method = payment_method if payment_method is not None else F.lit(None).cast("string")
    return joined.select(
        F.concat(F.lit("PAY-"), F.col("order_id")).alias("payment_id"),
        "order_id",
        "customer_id",
        F.coalesce(F.col("order_total"), F.lit(0.0)).alias("amount"),
        "currency",
        method.alias("payment_method"),
        F.col("placed_at").alias("paid_at"),
        F.lit("completed").alias("status"),
    )


def price_drift(lines: DataFrame, orders: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Per product and month the order was placed: priced lines, lines whose recorded unit price
    differs from the recomputed one (to the cent; a NULL on one side counts), and the largest gap.

    A line is dated by the earliest placed_at among its order's rows.
    """
    priced = _priced(lines, orders, products, rates)
    month = orders.groupBy(F.col("order_id").alias("_month_order_id")).agg(
        F.trunc(F.min("placed_at").cast("date"), "month").cast("timestamp_ntz").alias("month")
    )
    dated = priced.join(month, priced["order_id"] == F.col("_month_order_id"))
    recorded, expected = F.col("unit_price").cast(CENTS), F.col("_unit").cast(CENTS)
    return dated.groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~recorded.eqNullSafe(expected), F.lit(1))).alias("drifted_lines"),
        F.max(F.abs(recorded - expected)).cast("double").alias("max_abs_drift"),
    )

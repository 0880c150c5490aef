"""Sales, customer and payment reports over the marts and the staged tables.

Reports over the marts take the stored mart as an optional argument (for
example ``fct=spark.table("MARTS.FCT_ORDERS")``), so a schedule that builds the
marts once reads them with pruned columns and pushed-down filters instead of
rebuilding them per report. Without it they build the mart from the extracts.

Every report is one Spark plan: filters run before joins, groupings are
partial/final aggregates (so a hot key is combined map-side before the
shuffle), and shares are windows over already-aggregated rows. Top-k
reports rank with a per-group limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import days_between, months_between_starts, truncate_date
from orderlake.functions.money import cents, cents_sum, money_mean, money_ratio, money_sum
from orderlake.operators import models as m
from orderlake.plans.marts import (
    LINE_CTES,
    build_dim_customers,
    build_fct_orders,
    build_mart_sales_daily,
)
from orderlake.operators.joins import broadcast_rates
from orderlake.operators.pricing import RATE
from orderlake.plans.staged import STAGING_CTES, staged, staged_all, with_ctes
from orderlake.sources.extracts import read_rates

DEFAULT_AS_OF = "2024-01-31 00:00:00"


def _fact(spark: SparkSession, source_dir: str, fct: DataFrame | None) -> DataFrame:
    """The given order fact (for example the stored MARTS.FCT_ORDERS), else one built from the extracts."""
    return fct if fct is not None else build_fct_orders(spark, source_dir)


def _delivered_fct(spark: SparkSession, source_dir: str, fct: DataFrame | None = None) -> DataFrame:
    return m.delivered_only(_fact(spark, source_dir, fct))


def _share(amount: str, *partition: str) -> Column:
    """``amount`` over its sum across ``partition`` (decimal sums), NULL for a zero divisor."""
    return money_ratio(F.col(amount), F.sum(amount).over(Window.partitionBy(*partition)))


# ---------------------------------------------------------------- customers


def multi_country_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose orders carry more than one (country, currency) pair."""
    orders = staged(spark, source_dir, "orders").where(F.col("customer_id").isNotNull())
    pairs = orders.select("customer_id", "country", "currency").distinct()
    return (
        pairs.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("pairs"), F.array_sort(F.collect_set("country")).alias("countries"))
        .where(F.col("pairs") > 1)
    )


def segment_summary(spark: SparkSession, source_dir: str, dim: DataFrame | None = None) -> DataFrame:
    """Customers and revenue per country, currency and segment (``dim``: a stored dimension to read instead)."""
    dim = dim if dim is not None else build_dim_customers(spark, source_dir)
    return dim.groupBy("country", "currency", "customer_segment").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.countDistinct("customer_id").alias("customers"),
        money_sum("total_revenue").alias("total_revenue"),
    )


def revenue_consistency_by_currency(
    spark: SparkSession, source_dir: str, stored: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Delivered revenue per currency in the fact, the dimension and the daily mart.

    ``stored``: the three marts as stored (keys fct_orders, dim_customers,
    mart_sales_daily) to check instead of building them from the extracts.
    """
    if stored is None:
        s = staged_all(spark, source_dir, ["orders", "order_lines", "customers"])
        stored = m.order_models(s["orders"], s["order_lines"], s["customers"])
    fct, dim, mart = stored["fct_orders"], stored["dim_customers"], stored["mart_sales_daily"]
    none = F.lit(None).cast("decimal(18,2)")
    parts = (
        fct.select(
            "currency",
            F.when(F.col("status") == m.DELIVERED, cents("order_total")).alias("fct"),
            none.alias("dim"),
            none.alias("mart"),
        )
        .unionByName(dim.select("currency", none.alias("fct"), cents("total_revenue").alias("dim"), none.alias("mart")))
        .unionByName(mart.select("currency", none.alias("fct"), none.alias("dim"), cents("total_revenue").alias("mart")))
    )
    sums = parts.groupBy("currency").agg(
        F.sum("fct").alias("fct"), F.sum("dim").alias("dim"), F.sum("mart").alias("mart")
    )
    consistent = F.coalesce((F.col("fct") == F.col("dim")) & (F.col("dim") == F.col("mart")), F.lit(False))
    return sums.select(
        "currency",
        F.col("fct").cast("double").alias("fct_revenue"),
        F.col("dim").cast("double").alias("dim_revenue"),
        F.col("mart").cast("double").alias("mart_revenue"),
        consistent.alias("consistent"),
    )


def cohort_retention_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each registration-month cohort with a delivered order in each later month."""
    s = staged_all(spark, source_dir, ["customers", "orders"])
    cohorts = s["customers"].groupBy("customer_id").agg(
        truncate_date(F.min("registered_at"), "month").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        m.delivered_only(s["orders"])
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", truncate_date("placed_at", "month").alias("active_month"))
        .distinct()
    )
    retained = (
        active.join(cohorts, "customer_id")
        .select("cohort_month", months_between_starts(F.col("cohort_month"), F.col("active_month")).alias("months_since"))
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return retained.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def churn_candidates(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, inactive_days: int = 90
) -> DataFrame:
    """Known customers whose last order is more than ``inactive_days`` before ``as_of``."""
    s = staged_all(spark, source_dir, ["customers", "orders"])
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    known = s["customers"].select("customer_id").where(F.col("customer_id").isNotNull())
    last = (
        s["orders"]
        .where(F.col("placed_at") <= as_of_ts)
        .groupBy("customer_id")
        .agg(F.max("placed_at").alias("last_order_at"), F.countDistinct("order_id").alias("orders"))
        .join(known, "customer_id", "left_semi")
    )
    return last.select(
        "customer_id",
        "last_order_at",
        days_between(F.col("last_order_at"), as_of_ts).alias("days_inactive"),
        "orders",
    ).where(F.col("days_inactive") > inactive_days)


def repeat_purchase_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers with more than one distinct order, by month of first order."""
    per_customer = (
        staged(spark, source_dir, "orders")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            truncate_date(F.min("placed_at"), "month").alias("first_month"),
            (F.countDistinct("order_id") > 1).alias("is_repeat"),
        )
    )
    return per_customer.groupBy("first_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("is_repeat"), F.lit(1))).alias("repeat_customers"),
        (F.count(F.when(F.col("is_repeat"), F.lit(1))) / F.count(F.lit(1))).alias("repeat_rate"),
    )


def days_to_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each known customer who ordered, the days from registration to the first order."""
    s = staged_all(spark, source_dir, ["customers", "orders"])
    registered = (
        s["customers"]
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("registered_at").alias("registered_at"))
    )
    first = s["orders"].groupBy("customer_id").agg(F.min("placed_at").alias("first_order_at"))
    return registered.join(first, "customer_id").select(
        "customer_id",
        "registered_at",
        "first_order_at",
        days_between("registered_at", "first_order_at").alias("days_to_first_order"),
    )


def top_customers_by_country(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k summary rows with the highest delivered revenue in each order country."""
    s = staged_all(spark, source_dir, ["orders", "order_lines", "customers"])
    summary = m.int_customer_orders_summary(m.int_orders_enriched(s["orders"], s["order_lines"], s["customers"]))
    w = Window.partitionBy("country").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last(), F.col("currency").asc_nulls_last()
    )
    return (
        summary.select("country", "customer_id", "currency", "total_revenue")
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("country", "rank", "customer_id", "currency", "total_revenue")
    )


# ---------------------------------------------------------------- sales


def monthly_sales_by_country(spark: SparkSession, source_dir: str, fct: DataFrame | None = None) -> DataFrame:
    """Delivered orders, revenue, items and average order value per month, country and currency."""
    return _delivered_fct(spark, source_dir, fct).groupBy("placed_month", "country", "currency").agg(
        F.count("order_id").alias("orders"),
        money_sum("order_total").alias("revenue"),
        F.sum("total_items").cast("bigint").alias("items"),
        money_mean("order_total").alias("avg_order_value"),
    )


def weekly_sales_by_category(spark: SparkSession, source_dir: str, fct: DataFrame | None = None) -> DataFrame:
    """Delivered revenue per week, currency and primary category, with its share of the week."""
    weekly = _delivered_fct(spark, source_dir, fct).groupBy("placed_week", "currency", "primary_category").agg(
        F.count("order_id").alias("orders"), cents_sum("order_total").alias("revenue")
    )
    return weekly.select(
        "placed_week",
        "currency",
        "primary_category",
        "orders",
        F.col("revenue").cast("double").alias("revenue"),
        _share("revenue", "placed_week", "currency").alias("share"),
    )


def delivery_performance_monthly(spark: SparkSession, source_dir: str, fct: DataFrame | None = None) -> DataFrame:
    """Delivery times of delivered orders per month placed and country."""
    days = F.col("days_to_deliver")
    return _delivered_fct(spark, source_dir, fct).groupBy("placed_month", "country").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(days.isNull(), F.lit(1))).alias("missing_time"),
        F.avg(days).alias("avg_days_to_deliver"),
        F.max(days).alias("max_days_to_deliver"),
        F.count(F.when(days > 14, F.lit(1))).alias("over_14_days"),
    )


def sales_by_day_of_week(spark: SparkSession, source_dir: str, fct: DataFrame | None = None) -> DataFrame:
    """Delivered orders and revenue per country, currency and weekday placed (0 = Sunday)."""
    return _delivered_fct(spark, source_dir, fct).groupBy("country", "currency", "placed_day_of_week").agg(
        F.count("order_id").alias("orders"),
        money_sum("order_total").alias("revenue"),
        money_mean("order_total").alias("avg_order_value"),
    )


def order_size_distribution(spark: SparkSession, source_dir: str, fct: DataFrame | None = None) -> DataFrame:
    """Orders and items per status and number of lines (NULL lines for orders without lines)."""
    return _fact(spark, source_dir, fct).groupBy("status", "total_lines").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_items").cast("bigint").alias("items")
    )


def category_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line revenue of delivered orders per country, currency and line category, with shares."""
    s = staged_all(spark, source_dir, ["orders", "order_lines"])
    delivered = m.delivered_only(s["orders"]).select("order_id", "country", "currency").distinct()
    pairs = s["order_lines"].select("order_id", "category", "line_total").join(delivered, "order_id")
    mix = pairs.groupBy("country", "currency", "category").agg(
        F.count(F.lit(1)).alias("lines"), cents_sum("line_total").alias("revenue")
    )
    return mix.select(
        "country",
        "currency",
        "category",
        "lines",
        F.col("revenue").cast("double").alias("revenue"),
        _share("revenue", "country", "currency").alias("share"),
    )


def top_products_by_units(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k products with the most units on order lines (ties by product id)."""
    per_product = (
        staged(spark, source_dir, "order_lines")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    order = [F.col("units").desc(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("bigint").alias("rank"),
        "product_id",
        "units",
        "lines",
    )


def product_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and lines per product and day the order was placed."""
    s = staged_all(spark, source_dir, ["orders", "order_lines"])
    order_day = s["orders"].groupBy("order_id").agg(F.min("placed_at").cast("date").alias("sale_date"))
    return (
        s["order_lines"]
        .select("order_id", "product_id", "quantity")
        .join(order_day, "order_id")
        .groupBy("sale_date", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"))
    )


def monthly_revenue_usd(spark: SparkSession, source_dir: str, fct: DataFrame | None = None) -> DataFrame:
    """Delivered revenue per month placed and currency, with its value in USD.

    revenue is the exact cent sum in local currency; revenue_usd divides it by
    the currency's rate from USD (NULL for a currency without a rate), so
    months can be compared across countries.
    """
    monthly = _delivered_fct(spark, source_dir, fct).groupBy("placed_month", "currency").agg(
        F.count("order_id").alias("orders"), money_sum("order_total").alias("revenue")
    )
    rates = read_rates(spark, source_dir).select("currency", "rate_from_usd").distinct()
    return monthly.join(broadcast_rates(rates), "currency", "left").select(
        "placed_month",
        "currency",
        "orders",
        "revenue",
        "rate_from_usd",
        (F.col("revenue") / F.col("rate_from_usd")).alias("revenue_usd"),
    )


def sales_by_level(spark: SparkSession, source_dir: str, fct: DataFrame | None = None) -> DataFrame:
    """Delivered orders, distinct customers and revenue in USD at every level of month, country and category.

    One row per combination of the levels, up to the grand total, and the values found; ``level``
    names the grouped columns (``total`` for none). Orders are first summed per customer, so that only
    those sums are repeated for the eight combinations. Amounts are added as exact decimals.
    """
    levels = ["month", "country", "category"]
    rates = read_rates(spark, source_dir).select("currency", F.col("rate_from_usd").cast(RATE).alias("rate")).distinct()
    in_usd = F.coalesce(cents("order_total") / F.col("rate"), F.lit(0))
    by_customer = (
        _delivered_fct(spark, source_dir, fct)
        .join(broadcast_rates(rates), "currency", "left")
        .groupBy(F.col("placed_month").alias("month"), "country", F.col("primary_category").alias("category"), "customer_id")
        .agg(F.count("*").alias("orders"), F.sum(in_usd).alias("revenue"))
    )
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in levels])
    return by_customer.cube(*levels).agg(
        named.alias("level"),
        F.sum("orders").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast("double").alias("revenue_usd"),
    ).select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *levels, "orders", "customers", "revenue_usd")


# ---------------------------------------------------------------- payments


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed payments per currency and method, with the method's share of the currency's amount."""
    completed = staged(spark, source_dir, "payments").where(F.col("status") == "completed")
    mix = completed.groupBy("currency", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"), cents_sum("amount").alias("amount")
    )
    return mix.select(
        "currency",
        "payment_method",
        "payments",
        F.col("amount").cast("double").alias("amount"),
        _share("amount", "currency").alias("share"),
    )


def refund_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed and refunded amounts per currency and month paid, with the refund rate."""
    zero = F.lit(0).cast("decimal(18,2)")
    status = F.col("status")
    payments = staged(spark, source_dir, "payments").where(status.isin("completed", "refunded"))
    sums = payments.groupBy("currency", truncate_date("paid_at", "month").alias("paid_month")).agg(
        F.coalesce(F.sum(F.when(status == "completed", cents("amount"))), zero).alias("completed"),
        F.coalesce(F.sum(F.when(status == "refunded", cents("amount"))), zero).alias("refunded"),
        F.count(F.when(status == "refunded", F.lit(1))).alias("refunds"),
    )
    return sums.select(
        "currency",
        "paid_month",
        F.col("completed").cast("double").alias("completed_amount"),
        F.col("refunded").cast("double").alias("refunded_amount"),
        "refunds",
        money_ratio(F.col("refunded"), F.col("completed") + F.col("refunded")).alias("refund_rate"),
    )


def unpaid_delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders without any payment row."""
    s = staged_all(spark, source_dir, ["orders", "payments"])
    delivered = m.delivered_only(s["orders"]).groupBy("order_id").agg(F.min("placed_at").alias("placed_at"))
    paid = s["payments"].select("order_id").where(F.col("order_id").isNotNull())
    return delivered.join(paid, "order_id", "left_anti")


def daily_payments_vs_sales(spark: SparkSession, source_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Completed payments per day and currency against the daily mart's delivered revenue."""
    payments = staged(spark, source_dir, "payments").where(F.col("status") == "completed")
    mart = mart if mart is not None else build_mart_sales_daily(spark, source_dir)
    none = F.lit(None).cast("decimal(18,2)")
    parts = payments.select(
        truncate_date("paid_at", "day").alias("day"), "currency", cents("amount").alias("paid"), none.alias("sales")
    ).unionByName(
        mart.select(F.col("date").alias("day"), "currency", none.alias("paid"), cents("total_revenue").alias("sales"))
    )
    zero = F.lit(0).cast("decimal(18,2)")
    sums = parts.groupBy("day", "currency").agg(
        F.coalesce(F.sum("paid"), zero).alias("paid"), F.coalesce(F.sum("sales"), zero).alias("sales")
    )
    return sums.select(
        "day",
        "currency",
        F.col("paid").cast("double").alias("paid_amount"),
        F.col("sales").cast("double").alias("sales_revenue"),
        (F.col("paid") - F.col("sales")).cast("double").alias("difference"),
    )


# ---------------------------------------------------------------- what the reports return, as SQL

_DELIVERED_FCT = "(SELECT * FROM fct_orders WHERE status = 'delivered')"
_DEC = "DECIMAL(18,2)"

MULTI_COUNTRY_CUSTOMERS_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS pairs,
       COALESCE(list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)), []) AS countries
FROM (SELECT DISTINCT customer_id, country, currency FROM stg_orders WHERE customer_id IS NOT NULL)
GROUP BY customer_id HAVING COUNT(*) > 1""",
)

SEGMENT_SUMMARY_SQL = with_ctes(
    LINE_CTES,
    f"""
SELECT country, currency, customer_segment, CAST(COUNT(*) AS BIGINT) AS customer_rows,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(SUM(CAST(total_revenue AS {_DEC})) AS DOUBLE) AS total_revenue
FROM dim_customers GROUP BY country, currency, customer_segment""",
)

REVENUE_CONSISTENCY_BY_CURRENCY_SQL = with_ctes(
    LINE_CTES,
    f"""
SELECT currency,
       CAST(SUM(f) AS DOUBLE) AS fct_revenue, CAST(SUM(d) AS DOUBLE) AS dim_revenue,
       CAST(SUM(m) AS DOUBLE) AS mart_revenue,
       COALESCE(SUM(f) = SUM(d) AND SUM(d) = SUM(m), false) AS consistent
FROM (
  SELECT currency, CASE WHEN status = 'delivered' THEN CAST(order_total AS {_DEC}) END AS f,
         CAST(NULL AS {_DEC}) AS d, CAST(NULL AS {_DEC}) AS m FROM fct_orders
  UNION ALL SELECT currency, NULL, CAST(total_revenue AS {_DEC}), NULL FROM dim_customers
  UNION ALL SELECT currency, NULL, NULL, CAST(total_revenue AS {_DEC}) FROM mart_sales_daily
) GROUP BY currency""",
)

COHORT_RETENTION_MONTHLY_SQL = with_ctes(
    STAGING_CTES
    + [
        (
            "cohorts",
            """
SELECT customer_id, CAST(date_trunc('month', CAST(MIN(registered_at) AS DATE)) AS TIMESTAMP) AS cohort_month
FROM stg_customers GROUP BY customer_id""",
        ),
        ("sizes", "SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month"),
        (
            "active",
            """
SELECT DISTINCT customer_id, CAST(date_trunc('month', CAST(placed_at AS DATE)) AS TIMESTAMP) AS m
FROM stg_orders WHERE status = 'delivered' AND customer_id IS NOT NULL""",
        ),
        (
            "retained",
            """
SELECT c.cohort_month,
       CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS BIGINT) AS months_since,
       COUNT(*) AS active_customers
FROM active a JOIN cohorts c ON a.customer_id = c.customer_id
GROUP BY 1, 2""",
        ),
    ],
    """
SELECT r.cohort_month, r.months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(r.active_customers AS BIGINT) AS active_customers,
       r.active_customers / s.cohort_size AS retention
FROM retained r JOIN sizes s ON r.cohort_month = s.cohort_month
WHERE r.months_since >= 0""",
)

CHURN_CANDIDATES_SQL = with_ctes(
    STAGING_CTES,
    f"""
SELECT customer_id, last_order_at,
       CAST(CAST(TIMESTAMP '{DEFAULT_AS_OF}' AS DATE) - CAST(last_order_at AS DATE) AS BIGINT) AS days_inactive,
       orders
FROM (SELECT customer_id, MAX(placed_at) AS last_order_at, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
      FROM stg_orders
      WHERE placed_at <= TIMESTAMP '{DEFAULT_AS_OF}'
        AND customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
      GROUP BY customer_id)
WHERE CAST(TIMESTAMP '{DEFAULT_AS_OF}' AS DATE) - CAST(last_order_at AS DATE) > 90""",
)

REPEAT_PURCHASE_RATE_MONTHLY_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT first_month, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_customers,
       COUNT(*) FILTER (WHERE n > 1) / COUNT(*) AS repeat_rate
FROM (SELECT customer_id, CAST(date_trunc('month', CAST(MIN(placed_at) AS DATE)) AS TIMESTAMP) AS first_month,
             COUNT(DISTINCT order_id) AS n
      FROM stg_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY first_month""",
)

DAYS_TO_FIRST_ORDER_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT c.customer_id, c.registered_at, o.first_order_at,
       CAST(CAST(o.first_order_at AS DATE) - CAST(c.registered_at AS DATE) AS BIGINT) AS days_to_first_order
FROM (SELECT customer_id, MIN(registered_at) AS registered_at FROM stg_customers
      WHERE customer_id IS NOT NULL GROUP BY customer_id) c
JOIN (SELECT customer_id, MIN(placed_at) AS first_order_at FROM stg_orders GROUP BY customer_id) o
  ON c.customer_id = o.customer_id""",
)

TOP_CUSTOMERS_BY_COUNTRY_SQL = with_ctes(
    LINE_CTES,
    """
SELECT country, rnk AS rank, customer_id, currency, total_revenue
FROM (SELECT country, customer_id, currency, total_revenue,
             CAST(ROW_NUMBER() OVER (PARTITION BY country ORDER BY total_revenue DESC NULLS LAST,
                  customer_id ASC NULLS LAST, currency ASC NULLS LAST) AS BIGINT) AS rnk
      FROM int_customer_orders_summary)
WHERE rnk <= 5""",
)

MONTHLY_SALES_BY_COUNTRY_SQL = with_ctes(
    LINE_CTES,
    f"""
SELECT placed_month, country, currency, CAST(COUNT(order_id) AS BIGINT) AS orders,
       CAST(SUM(CAST(order_total AS {_DEC})) AS DOUBLE) AS revenue,
       CAST(SUM(total_items) AS BIGINT) AS items,
       CAST(SUM(CAST(order_total AS {_DEC})) AS DOUBLE) / NULLIF(COUNT(order_total), 0) AS avg_order_value
FROM {_DELIVERED_FCT} GROUP BY placed_month, country, currency""",
)

WEEKLY_SALES_BY_CATEGORY_SQL = with_ctes(
    LINE_CTES,
    f"""
SELECT placed_week, currency, primary_category, orders, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY placed_week, currency) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY placed_week, currency) AS DOUBLE)
       END AS share
FROM (SELECT placed_week, currency, primary_category, CAST(COUNT(order_id) AS BIGINT) AS orders,
             SUM(CAST(order_total AS {_DEC})) AS revenue
      FROM {_DELIVERED_FCT} GROUP BY placed_week, currency, primary_category)""",
)

DELIVERY_PERFORMANCE_MONTHLY_SQL = with_ctes(
    LINE_CTES,
    f"""
SELECT placed_month, country, CAST(COUNT(*) AS BIGINT) AS deliveries,
       CAST(COUNT(*) FILTER (WHERE days_to_deliver IS NULL) AS BIGINT) AS missing_time,
       AVG(days_to_deliver) AS avg_days_to_deliver,
       MAX(days_to_deliver) AS max_days_to_deliver,
       CAST(COUNT(*) FILTER (WHERE days_to_deliver > 14) AS BIGINT) AS over_14_days
FROM {_DELIVERED_FCT} GROUP BY placed_month, country""",
)

SALES_BY_DAY_OF_WEEK_SQL = with_ctes(
    LINE_CTES,
    f"""
SELECT country, currency, placed_day_of_week, CAST(COUNT(order_id) AS BIGINT) AS orders,
       CAST(SUM(CAST(order_total AS {_DEC})) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(order_total AS {_DEC})) AS DOUBLE) / NULLIF(COUNT(order_total), 0) AS avg_order_value
FROM {_DELIVERED_FCT} GROUP BY country, currency, placed_day_of_week""",
)

ORDER_SIZE_DISTRIBUTION_SQL = with_ctes(
    LINE_CTES,
    """
SELECT status, total_lines, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total_items) AS BIGINT) AS items
FROM fct_orders GROUP BY status, total_lines""",
)

CATEGORY_MIX_BY_COUNTRY_SQL = with_ctes(
    STAGING_CTES,
    f"""
SELECT country, currency, category, lines, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY country, currency) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY country, currency) AS DOUBLE)
       END AS share
FROM (SELECT o.country, o.currency, l.category, CAST(COUNT(*) AS BIGINT) AS lines,
             SUM(CAST(l.line_total AS {_DEC})) AS revenue
      FROM stg_order_lines l
      JOIN (SELECT DISTINCT order_id, country, currency FROM stg_orders WHERE status = 'delivered') o
        ON l.order_id = o.order_id
      GROUP BY o.country, o.currency, l.category)""",
)

TOP_PRODUCTS_BY_UNITS_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT rnk AS rank, product_id, units, lines
FROM (SELECT product_id, units, lines,
             CAST(ROW_NUMBER() OVER (ORDER BY units DESC, product_id ASC) AS BIGINT) AS rnk
      FROM (SELECT product_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
                   CAST(COUNT(*) AS BIGINT) AS lines
            FROM stg_order_lines WHERE product_id IS NOT NULL GROUP BY product_id))
WHERE rnk <= 10""",
)

PRODUCT_SALES_DAILY_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT d.sale_date, l.product_id, CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(COUNT(*) AS BIGINT) AS lines
FROM stg_order_lines l
JOIN (SELECT order_id, CAST(MIN(placed_at) AS DATE) AS sale_date FROM stg_orders GROUP BY order_id) d
  ON l.order_id = d.order_id
GROUP BY d.sale_date, l.product_id""",
)

PAYMENT_METHOD_MIX_SQL = with_ctes(
    STAGING_CTES,
    f"""
SELECT currency, payment_method, payments, CAST(amount AS DOUBLE) AS amount,
       CASE WHEN SUM(amount) OVER (PARTITION BY currency) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER (PARTITION BY currency) AS DOUBLE) END AS share
FROM (SELECT currency, payment_method, CAST(COUNT(*) AS BIGINT) AS payments,
             SUM(CAST(amount AS {_DEC})) AS amount
      FROM stg_payments WHERE status = 'completed' GROUP BY currency, payment_method)""",
)

REFUND_SUMMARY_SQL = with_ctes(
    STAGING_CTES,
    f"""
SELECT currency, paid_month, CAST(c AS DOUBLE) AS completed_amount, CAST(r AS DOUBLE) AS refunded_amount,
       refunds, CASE WHEN c + r <> 0 THEN CAST(r AS DOUBLE) / CAST(c + r AS DOUBLE) END AS refund_rate
FROM (SELECT currency, CAST(date_trunc('month', CAST(paid_at AS DATE)) AS TIMESTAMP) AS paid_month,
             COALESCE(SUM(CAST(amount AS {_DEC})) FILTER (WHERE status = 'completed'), 0) AS c,
             COALESCE(SUM(CAST(amount AS {_DEC})) FILTER (WHERE status = 'refunded'), 0) AS r,
             CAST(COUNT(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunds
      FROM stg_payments WHERE status IN ('completed', 'refunded') GROUP BY 1, 2)""",
)

UNPAID_DELIVERED_ORDERS_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT order_id, MIN(placed_at) AS placed_at FROM stg_orders
WHERE status = 'delivered'
  AND order_id NOT IN (SELECT order_id FROM stg_payments WHERE order_id IS NOT NULL)
GROUP BY order_id""",
)

DAILY_PAYMENTS_VS_SALES_SQL = with_ctes(
    LINE_CTES,
    f"""
SELECT day, currency, CAST(COALESCE(SUM(p), 0) AS DOUBLE) AS paid_amount,
       CAST(COALESCE(SUM(s), 0) AS DOUBLE) AS sales_revenue,
       CAST(COALESCE(SUM(p), 0) - COALESCE(SUM(s), 0) AS DOUBLE) AS difference
FROM (SELECT CAST(CAST(paid_at AS DATE) AS TIMESTAMP) AS day, currency, CAST(amount AS {_DEC}) AS p,
             CAST(NULL AS {_DEC}) AS s
      FROM stg_payments WHERE status = 'completed'
      UNION ALL
      SELECT date, currency, NULL, CAST(total_revenue AS {_DEC}) FROM mart_sales_daily)
GROUP BY day, currency""",
)

MONTHLY_REVENUE_USD_SQL = with_ctes(
    LINE_CTES,
    f"""
SELECT m.placed_month, m.currency, m.orders, m.revenue, r.rate_from_usd, m.revenue / r.rate_from_usd AS revenue_usd
FROM (SELECT placed_month, currency, CAST(COUNT(order_id) AS BIGINT) AS orders,
             CAST(SUM(CAST(order_total AS {_DEC})) AS DOUBLE) AS revenue
      FROM {_DELIVERED_FCT} GROUP BY placed_month, currency) m
LEFT JOIN (SELECT DISTINCT currency, rate_from_usd FROM fx_rates) r ON m.currency = r.currency""",
)

SALES_BY_LEVEL_SQL = """
SELECT COALESCE(NULLIF(CONCAT_WS(',', CASE WHEN GROUPING(placed_month) = 0 THEN 'month' END,
                                 CASE WHEN GROUPING(f.country) = 0 THEN 'country' END,
                                 CASE WHEN GROUPING(primary_category) = 0 THEN 'category' END), ''), 'total') AS level,
       placed_month AS month, f.country AS country, primary_category AS category, COUNT(*) AS orders,
       COUNT(DISTINCT customer_id) AS customers, SUM(COALESCE(order_total / rate_from_usd, 0)) AS revenue_usd
FROM fct_orders f LEFT JOIN (SELECT DISTINCT currency, rate_from_usd FROM fx_rates) r ON f.currency = r.currency
WHERE status = 'delivered'
GROUP BY CUBE (placed_month, f.country, primary_category)"""

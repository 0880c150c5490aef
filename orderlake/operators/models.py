"""Order and customer models: aggregates, the category rank, joins and the marts.

Plain functions from staged DataFrames to DataFrames, built from built-in
expressions only, so each model is one Catalyst plan with whole-stage
codegen. Money is summed as exact cents (``functions.money``).

Scale notes
-----------
* Lines are aggregated by (order_id, category) before anything else; the
  map-side partial aggregate collapses a hot order or a hot product before
  the shuffle, and the rank window then sees at most one row per category.
* All joins are equi-joins on keys that grow with the data; no side is
  broadcast by hint. AQE turns a join into a broadcast when the runtime size
  of a side is under its threshold and splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import day_of_week, month_and_year, truncate_date
from orderlake.functions.money import cents_sum, money_mean, money_sum
from orderlake.functions.segments import customer_segment, default_nulls
from orderlake.schemas import HIGH_VALUE_THRESHOLD

DELIVERED = "delivered"
CANCELLED = "cancelled"

# Each measure is defined once, as an SQL expression that the functions below and the catalog views share.
ORDER_MEASURES = {
    "order_total": "CAST(sum(CAST(line_total AS DECIMAL(18,2))) AS DOUBLE)",
    "total_items": "CAST(sum(quantity) AS BIGINT)",
    "total_lines": "count(order_line_id)",
}
ORDER_DAYS = {
    "days_to_deliver": "CAST(datediff(delivered_at, placed_at) AS BIGINT)",
    "days_since_registration": "CAST(datediff(placed_at, customer_registered_at) AS BIGINT)",
}
CUSTOMER_COUNTS = {
    "total_orders": "count(order_id)",
    "delivered_orders": f"count(order_id) FILTER (WHERE status = '{DELIVERED}')",
    "cancelled_orders": f"count(order_id) FILTER (WHERE status = '{CANCELLED}')",
}
CUSTOMER_REVENUE = {
    "total_revenue": f"CAST(sum(IF(status = '{DELIVERED}', CAST(order_total AS DECIMAL(18,2)), 0)) AS DOUBLE)",
    "avg_order_value": f"try_divide(CAST(sum(CAST(order_total AS DECIMAL(18,2))) FILTER (WHERE status = '{DELIVERED}')"
    f" AS DOUBLE), count(order_total) FILTER (WHERE status = '{DELIVERED}'))",
}
CUSTOMER_ACTIVITY = {"first_order_at": "min(placed_at)", "last_order_at": "max(placed_at)"}
REPEAT_BUYING = {
    "is_repeat_buyer": "total_orders > 1",
    "days_between_first_and_last_order": (
        "IF(total_orders > 1, CAST(datediff(last_order_at, first_order_at) AS BIGINT), NULL)"
    ),
}
CUSTOMER_KEYS = ["customer_id", "country", "currency", "city", "customer_registered_at"]


def measures(*groups: dict[str, str]) -> list[Column]:
    return [F.expr(sql).alias(name) for group in groups for name, sql in group.items()]


# ---------------------------------------------------------------- filters


def delivered_only(orders: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'delivered' (after staging's lower-casing)."""
    return orders.where(F.col("status") == DELIVERED)


# ---------------------------------------------------------------- line aggregates


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order id in the lines: order_total (exact cents), total_items, total_lines.

    Repeated line rows count again; a NULL order_id forms one group.
    """
    return lines.groupBy("order_id").agg(*measures(ORDER_MEASURES))


def category_revenue(lines: DataFrame) -> DataFrame:
    """Exact cent revenue per (order_id, category); a NULL category is its own group."""
    return lines.groupBy("order_id", "category").agg(cents_sum("line_total").alias("category_revenue"))


def _category_rank_window() -> Window:
    # Highest revenue first; ties go to the smallest category (binary order), NULLs last.
    return Window.partitionBy("order_id").orderBy(
        F.col("category_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()
    )


def rank_categories(lines: DataFrame) -> DataFrame:
    """Each order's categories numbered 1, 2, ... by revenue, highest first, without gaps."""
    return category_revenue(lines).select(
        "order_id",
        "category",
        F.col("category_revenue").cast("double").alias("category_revenue"),
        F.row_number().over(_category_rank_window()).cast("bigint").alias("rn"),
    )


def primary_category(lines: DataFrame) -> DataFrame:
    """Per order id: the category with the largest summed revenue (rank 1)."""
    return (
        rank_categories(lines)
        .where(F.col("rn") == 1)
        .select("order_id", F.col("category").alias("primary_category"), "category_revenue")
    )


def order_rollup(lines: DataFrame) -> DataFrame:
    """Totals and primary category of each order from one aggregate.

    One partial/final aggregate by (order_id, category), then one window per
    order: the order's totals are window sums of its category sums, and its
    primary category is the rank-1 row. Same results as ``order_totals``
    joined to ``primary_category``, with one aggregate of the lines instead of two.
    """
    by_category = lines.groupBy("order_id", "category").agg(
        cents_sum("line_total").alias("category_revenue"),
        F.sum("quantity").alias("items"),
        F.count("order_line_id").alias("n_lines"),
    )
    ranked = _category_rank_window()
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        by_category.select(
            "order_id",
            "category",
            "category_revenue",
            F.row_number().over(ranked).alias("rn"),
            F.sum("category_revenue").over(whole).alias("order_total"),
            F.sum("items").over(whole).alias("total_items"),
            F.sum("n_lines").over(whole).alias("total_lines"),
        )
        .where(F.col("rn") == 1)
        .select(
            "order_id",
            F.col("order_total").cast("double").alias("order_total"),
            F.col("total_items").cast("bigint").alias("total_items"),
            F.col("total_lines").cast("bigint").alias("total_lines"),
            F.col("category").alias("primary_category"),
            F.col("category_revenue").cast("double").alias("category_revenue"),
        )
    )


# ---------------------------------------------------------------- joins


def attach_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join each order row to every customer row of its customer_id.

    Adds first_name, last_name, city and customer_registered_at; an unknown
    or NULL customer gives NULLs. Country and currency stay the order's.
    """
    c = customers.select(
        F.col("customer_id").alias("_cust_id"),
        "first_name",
        "last_name",
        "city",
        F.col("registered_at").alias("customer_registered_at"),
    )
    return orders.join(c, orders["customer_id"] == c["_cust_id"], "left").drop("_cust_id")


def attach_order_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join the per-order measures; an order without lines keeps NULLs, not zeros."""
    t = totals.withColumnRenamed("order_id", "_tot_order_id")
    return orders.join(t, orders["order_id"] == t["_tot_order_id"], "left").drop("_tot_order_id")


def attach_primary_category(orders: DataFrame, top: DataFrame) -> DataFrame:
    """Left join the rank-1 category; orders without lines survive with NULL."""
    t = top.select(F.col("order_id").alias("_top_order_id"), "primary_category")
    return orders.join(t, orders["order_id"] == t["_top_order_id"], "left").drop("_top_order_id")


# ---------------------------------------------------------------- models

ENRICHED_COLUMNS = [
    "order_id",
    "customer_id",
    "country",
    "currency",
    "status",
    "placed_at",
    "delivered_at",
    "first_name",
    "last_name",
    "city",
    "customer_registered_at",
    "order_total",
    "total_items",
    "total_lines",
    "days_to_deliver",
    "days_since_registration",
]


def enrich_orders(orders: DataFrame, totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their line measures (any extra ``totals`` columns kept) and customer context."""
    joined = attach_customer(attach_order_totals(orders, totals), customers)
    return joined.select("*", *measures(ORDER_DAYS))


def int_orders_enriched(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per staged order row and matching customer row, with its line totals."""
    return enrich_orders(orders, order_totals(lines), customers).select(*ENRICHED_COLUMNS)


def customer_order_counts() -> list[Column]:
    """total_orders over all statuses, delivered_orders and cancelled_orders (non-NULL order ids)."""
    return measures(CUSTOMER_COUNTS)


def customer_revenue() -> list[Column]:
    """total_revenue (undelivered orders add 0) and avg_order_value over delivered orders only."""
    return measures(CUSTOMER_REVENUE)


def customer_activity() -> list[Column]:
    """first_order_at and last_order_at; cancelled orders count."""
    return measures(CUSTOMER_ACTIVITY)


def int_customer_orders_summary(enriched: DataFrame) -> DataFrame:
    """Per (customer_id, country, currency, city, customer_registered_at): counts, revenue, activity.

    One partial/final aggregate with the three measure sets. Grouped by the
    order's country and currency, so a customer ordering in two countries gets
    two rows. Cancelled orders count as orders, not as revenue.
    """
    summary = enriched.groupBy(*CUSTOMER_KEYS).agg(
        *customer_order_counts(), *customer_revenue(), *customer_activity()
    )
    return summary.select("*", *measures(REPEAT_BUYING))


_FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "country",
    "currency",
    "status",
    "placed_at",
    "delivered_at",
    "days_to_deliver",
    "days_since_registration",
    "order_total",
    "total_items",
    "total_lines",
    "primary_category",
]


def _with_calendar(df: DataFrame) -> DataFrame:
    month_number, year = month_and_year("placed_at")
    return df.select(
        *_FACT_COLUMNS,
        truncate_date("placed_at", "day").alias("placed_date"),
        truncate_date("placed_at", "week").alias("placed_week"),
        truncate_date("placed_at", "month").alias("placed_month"),
        day_of_week("placed_at").alias("placed_day_of_week"),
        month_number.alias("placed_month_number"),
        year.alias("placed_year"),
    )


def fct_orders(enriched: DataFrame, lines: DataFrame) -> DataFrame:
    """Order fact: each enriched row with its primary category and calendar attributes."""
    return _with_calendar(attach_primary_category(enriched, primary_category(lines)))


def fct_orders_from_staged(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """``fct_orders`` built with one aggregate of the lines (``order_rollup``) instead of two."""
    return _with_calendar(enrich_orders(orders, order_rollup(lines), customers))


def order_models(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, DataFrame]:
    """The enriched orders, customer summary, fact, dimension and daily mart from one rollup of the lines.

    ``keep`` may store the enriched orders and the summary, from which all else follows.
    Jobs that read several of the models then aggregate the lines once.
    """
    enriched_all = keep(enrich_orders(orders, order_rollup(lines), customers))
    enriched = enriched_all.select(*ENRICHED_COLUMNS)
    summary = keep(int_customer_orders_summary(enriched))
    fct = _with_calendar(enriched_all)
    return {
        "int_orders_enriched": enriched,
        "int_customer_orders_summary": summary,
        "fct_orders": fct,
        "dim_customers": dim_customers(customers, summary),
        "mart_sales_daily": mart_sales_daily(fct),
    }


def attach_customer_summary(customers: DataFrame, summary: DataFrame) -> DataFrame:
    """Every customer row with each summary row of its id; customers without orders kept once."""
    s = summary.select(
        F.col("customer_id").alias("_sum_customer_id"),
        "avg_order_value",
        "first_order_at",
        "last_order_at",
        "days_between_first_and_last_order",
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
        "total_revenue",
        "is_repeat_buyer",
    )
    return customers.join(s, customers["customer_id"] == s["_sum_customer_id"], "left").drop(
        "_sum_customer_id"
    )


def dim_customers(
    customers: DataFrame, summary: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Customer dimension with order behaviour and a segment (no_orders, one_time, repeat, high_value)."""
    defaults = {"total_orders": 0, "delivered_orders": 0, "cancelled_orders": 0, "total_revenue": 0.0, "is_repeat_buyer": False}
    joined = default_nulls(attach_customer_summary(customers, summary), defaults)
    segment = customer_segment(F.col("total_orders"), F.col("is_repeat_buyer"), F.col("total_revenue"), threshold)
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "country",
        "currency",
        "city",
        "registered_at",
        "is_active",
        "avg_order_value",
        "first_order_at",
        "last_order_at",
        "days_between_first_and_last_order",
        *defaults,
        segment.alias("customer_segment"),
    )


def daily_sales(fct: DataFrame) -> DataFrame:
    """Per (date, country, currency, primary_category) of the given fact rows.

    A NULL category is its own group; each order's whole revenue goes to its
    primary category; days without sales have no row.
    """
    return fct.groupBy(
        F.col("placed_date").alias("date"), "country", "currency", "primary_category"
    ).agg(
        F.count("order_id").alias("total_orders"),
        money_sum("order_total").alias("total_revenue"),
        money_mean("order_total").alias("avg_order_value"),
        F.sum("total_items").cast("bigint").alias("total_items_sold"),
        F.avg("days_to_deliver").alias("avg_days_to_deliver"),
    )


def mart_sales_daily(fct: DataFrame) -> DataFrame:
    """Delivered sales per day placed, country, currency and primary category."""
    return daily_sales(delivered_only(fct))

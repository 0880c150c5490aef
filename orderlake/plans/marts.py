"""Model jobs: line aggregates, the two intermediate models and the three marts.

Each job reads the extracts from ``source_dir``, stages them and composes the
operators of ``operators.models`` into one plan. The three marts are stored
as catalog tables in namespace ``MARTS`` (replaced in full) when ``store``
is true, and the stored table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import models as m
from orderlake.plans.staged import STAGING_CTES, staged, staged_all, with_ctes
from orderlake.sources.tables import publish_table

MARTS_NAMESPACE = "MARTS"


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id in the lines: exact line-total sum, items and number of lines."""
    return m.order_totals(staged(spark, source_dir, "order_lines"))


def rank_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each category within each order, numbered from the highest down."""
    return m.rank_categories(staged(spark, source_dir, "order_lines"))


def primary_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each order id in the lines, the category with the largest summed revenue."""
    return m.primary_category(staged(spark, source_dir, "order_lines"))


def enriched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged_all(spark, source_dir, ["orders", "order_lines", "customers"])
    return m.int_orders_enriched(s["orders"], s["order_lines"], s["customers"])


def int_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per staged order row with customer context, line totals and day counts."""
    return enriched_orders(spark, source_dir)


def int_customer_orders_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and order country: counts by status, delivered revenue, first and last order."""
    return m.int_customer_orders_summary(enriched_orders(spark, source_dir))


def build_fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact as a plan (not stored)."""
    s = staged_all(spark, source_dir, ["orders", "order_lines", "customers"])
    return m.fct_orders_from_staged(s["orders"], s["order_lines"], s["customers"])


def build_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension as a plan (not stored)."""
    s = staged_all(spark, source_dir, ["orders", "order_lines", "customers"])
    summary = m.int_customer_orders_summary(m.int_orders_enriched(s["orders"], s["order_lines"], s["customers"]))
    return m.dim_customers(s["customers"], summary)


def build_mart_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily sales mart as a plan (not stored)."""
    return m.mart_sales_daily(build_fct_orders(spark, source_dir))


def fct_orders(spark: SparkSession, source_dir: str, store: bool = True) -> DataFrame:
    """Order fact table, stored as ``MARTS.FCT_ORDERS``."""
    df = build_fct_orders(spark, source_dir)
    return publish_table(df, "fct_orders", MARTS_NAMESPACE) if store else df


def dim_customers(spark: SparkSession, source_dir: str, store: bool = True) -> DataFrame:
    """Customer dimension with segments, stored as ``MARTS.DIM_CUSTOMERS``."""
    df = build_dim_customers(spark, source_dir)
    return publish_table(df, "dim_customers", MARTS_NAMESPACE) if store else df


def mart_sales_daily(spark: SparkSession, source_dir: str, store: bool = True) -> DataFrame:
    """Delivered sales per day, country, currency and primary category, stored as ``MARTS.MART_SALES_DAILY``."""
    df = build_mart_sales_daily(spark, source_dir)
    return publish_table(df, "mart_sales_daily", MARTS_NAMESPACE) if store else df


# ---------------------------------------------------------------- what the jobs return, as SQL

_ORDER_TOTALS_BODY = """
SELECT order_id,
       CAST(SUM(CAST(line_total AS DECIMAL(18,2))) AS DOUBLE) AS order_total,
       CAST(SUM(quantity) AS BIGINT) AS total_items,
       CAST(COUNT(order_line_id) AS BIGINT) AS total_lines
FROM stg_order_lines
GROUP BY order_id"""

_RANK_CATEGORIES_BODY = """
SELECT order_id, category, CAST(category_revenue AS DOUBLE) AS category_revenue,
       CAST(ROW_NUMBER() OVER (PARTITION BY order_id
            ORDER BY category_revenue DESC NULLS LAST, category ASC NULLS LAST) AS BIGINT) AS rn
FROM (SELECT order_id, category, SUM(CAST(line_total AS DECIMAL(18,2))) AS category_revenue
      FROM stg_order_lines GROUP BY order_id, category)"""

# The statements of reports on orders and customers begin with these and read the models themselves as tables.
LINE_CTES = STAGING_CTES + [("order_totals", _ORDER_TOTALS_BODY), ("rank_categories", _RANK_CATEGORIES_BODY)]

ORDER_TOTALS_SQL = with_ctes(STAGING_CTES, _ORDER_TOTALS_BODY)
RANK_CATEGORIES_SQL = with_ctes(STAGING_CTES, _RANK_CATEGORIES_BODY)
PRIMARY_CATEGORY_SQL = with_ctes(
    STAGING_CTES + [("rank_categories", _RANK_CATEGORIES_BODY)],
    "SELECT order_id, category AS primary_category, category_revenue FROM rank_categories WHERE rn = 1",
)

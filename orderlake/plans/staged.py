"""Staged inputs read straight from a folder of extracts, and the shared SQL of the staging layer.

The ``*_SQL`` constants state what each staging view returns, as SQL over
tables named like the extracts (``shop_orders``, ...). The test suite runs
them in DuckDB to check the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import staging as stg
from orderlake.sources.extracts import read_entity


def staged(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """The staging view of one entity, read from its extract."""
    return stg.STAGERS[entity](read_entity(spark, source_dir, entity))


def staged_all(spark: SparkSession, source_dir: str, entities=None) -> dict[str, DataFrame]:
    return {e: staged(spark, source_dir, e) for e in (entities or stg.STAGERS)}


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of customers: typed, e-mail lower-cased, one row per raw row."""
    return staged(spark, source_dir, "customers")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of products: name renamed to product_name, price and flag typed."""
    return staged(spark, source_dir, "products")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of orders: times typed, status lower-cased."""
    return staged(spark, source_dir, "orders")


def stg_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of order lines: quantity and money typed."""
    return staged(spark, source_dir, "order_lines")


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of payments: amount and time typed, method and status lower-cased."""
    return staged(spark, source_dir, "payments")


def with_ctes(ctes: list[tuple[str, str]], body: str) -> str:
    """``WITH name AS (sql), ... body``: one self-contained statement."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    return f"WITH {parts}\n{body}"


STG_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, country, currency, city,
       CAST(registered_at AS TIMESTAMP) AS registered_at,
       CAST(is_active AS BOOLEAN) AS is_active,
       lower(email) AS email
FROM shop_customers"""

STG_PRODUCTS_SQL = """
SELECT product_id, name AS product_name, category,
       CAST(base_price_usd AS DOUBLE) AS base_price_usd,
       CAST(is_active AS BOOLEAN) AS is_active
FROM shop_products"""

STG_ORDERS_SQL = """
SELECT order_id, customer_id, country, currency,
       CAST(placed_at AS TIMESTAMP) AS placed_at,
       CAST(delivered_at AS TIMESTAMP) AS delivered_at,
       lower(status) AS status
FROM shop_orders"""

STG_ORDER_LINES_SQL = """
SELECT order_line_id, order_id, product_id, product_name, category,
       CAST(round(quantity) AS BIGINT) AS quantity,
       CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(line_total AS DOUBLE) AS line_total
FROM shop_order_lines"""

STG_PAYMENTS_SQL = """
SELECT payment_id, order_id, customer_id,
       CAST(amount AS DOUBLE) AS amount, currency,
       CAST(paid_at AS TIMESTAMP) AS paid_at,
       lower(payment_method) AS payment_method,
       lower(status) AS status
FROM shop_payments"""

STAGING_CTES: list[tuple[str, str]] = [
    ("stg_customers", STG_CUSTOMERS_SQL),
    ("stg_products", STG_PRODUCTS_SQL),
    ("stg_orders", STG_ORDERS_SQL),
    ("stg_order_lines", STG_ORDER_LINES_SQL),
    ("stg_payments", STG_PAYMENTS_SQL),
]

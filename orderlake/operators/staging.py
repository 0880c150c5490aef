"""Staging: select, rename and type the raw columns; no filter, join or de-duplication.

Each function keeps every raw row (repeats included) and emits lower-case
column names in a fixed order. Inputs may carry raw (upper-case) or
extract (lower-case) names; Spark resolves names case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.casts import lowercase, to_boolean, to_long, to_timestamp_ntz


def _typed(df: DataFrame, name: str, caster) -> Column:
    field = next(f for f in df.schema.fields if f.name.lower() == name)
    return caster(F.col(name), field.dataType).alias(name)


def _keep(name: str) -> Column:
    return F.col(name).alias(name)


def _double(name: str) -> Column:
    return F.col(name).cast("double").alias(name)


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers: times and flags typed, e-mail lower-cased (not trimmed)."""
    return raw.select(
        _keep("customer_id"),
        _keep("first_name"),
        _keep("last_name"),
        _keep("country"),
        _keep("currency"),
        _keep("city"),
        _typed(raw, "registered_at", to_timestamp_ntz),
        _typed(raw, "is_active", to_boolean),
        lowercase("email").alias("email"),
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Products: ``name`` renamed to ``product_name``, price and flag typed."""
    return raw.select(
        _keep("product_id"),
        F.col("name").alias("product_name"),
        _keep("category"),
        _double("base_price_usd"),
        _typed(raw, "is_active", to_boolean),
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders: times typed, status lower-cased but not trimmed."""
    return raw.select(
        _keep("order_id"),
        _keep("customer_id"),
        _keep("country"),
        _keep("currency"),
        _typed(raw, "placed_at", to_timestamp_ntz),
        _typed(raw, "delivered_at", to_timestamp_ntz),
        lowercase("status").alias("status"),
    )


def stg_order_lines(raw: DataFrame) -> DataFrame:
    """Order lines: quantity as a 64-bit integer, money as doubles (values unchanged)."""
    return raw.select(
        _keep("order_line_id"),
        _keep("order_id"),
        _keep("product_id"),
        _keep("product_name"),
        _keep("category"),
        _typed(raw, "quantity", to_long),
        _double("unit_price"),
        _double("line_total"),
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    """Payments: amount and time typed, method and status lower-cased."""
    return raw.select(
        _keep("payment_id"),
        _keep("order_id"),
        _keep("customer_id"),
        _double("amount"),
        _keep("currency"),
        _typed(raw, "paid_at", to_timestamp_ntz),
        lowercase("payment_method").alias("payment_method"),
        lowercase("status").alias("status"),
    )


STAGERS = {
    "customers": stg_customers,
    "products": stg_products,
    "orders": stg_orders,
    "order_lines": stg_order_lines,
    "payments": stg_payments,
}

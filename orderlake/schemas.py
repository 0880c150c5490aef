"""Declared schemas, value lists and rates of the shop's five entities.

Every entity is declared once here. Spark reads every file column as
nullable, so "not null" is enforced by checks (see ``operators.checks``),
not by schema flags.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("customer_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("currency", StringType()),
    ("city", StringType()),
    ("registered_at", TimestampNTZType()),
    ("is_active", BooleanType()),
)

PRODUCTS = _struct(
    ("product_id", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("base_price_usd", DoubleType()),
    ("is_active", BooleanType()),
)

ORDERS = _struct(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("country", StringType()),
    ("currency", StringType()),
    ("status", StringType()),
    ("placed_at", TimestampNTZType()),
    ("delivered_at", TimestampNTZType()),
)

ORDER_LINES = _struct(
    ("order_line_id", StringType()),
    ("order_id", StringType()),
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("quantity", LongType()),
    ("unit_price", DoubleType()),
    ("line_total", DoubleType()),
)

PAYMENTS = _struct(
    ("payment_id", StringType()),
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("payment_method", StringType()),
    ("paid_at", TimestampNTZType()),
    ("status", StringType()),
)

FX_RATES = _struct(
    ("country", StringType()),
    ("currency", StringType()),
    ("rate_from_usd", DoubleType()),
)

# The five entities in load order, with their declared schemas.
ENTITY_SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_lines": ORDER_LINES,
    "payments": PAYMENTS,
}
ENTITIES: tuple[str, ...] = tuple(ENTITY_SCHEMAS)

# File (dataset) name of each entity's extract as the shop delivers it.
EXTRACT_NAMES: dict[str, str] = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "order_lines": "shop_order_lines",
    "payments": "shop_payments",
}
RATES_NAME = "fx_rates"

# Country to currency, and the rate of each currency against one USD.
COUNTRY_CURRENCY: dict[str, str] = {"AU": "AUD", "US": "USD", "UK": "GBP"}
RATE_FROM_USD: dict[str, float] = {"AUD": 1.52, "USD": 1.00, "GBP": 0.79}

# Accepted values of the domain-checked columns.
COUNTRIES = ["AU", "US", "UK"]
CURRENCIES = ["AUD", "USD", "GBP"]
CATEGORIES = [
    "Kitchen",
    "Personal Care",
    "Accessories",
    "Electronics",
    "Stationery",
    "Home",
    "Fitness",
    "Clothing",
]
ORDER_STATUSES = ["delivered", "cancelled"]
PAYMENT_METHODS = ["credit_card", "debit_card", "paypal"]
PAYMENT_STATUSES = ["completed", "refunded"]
SEGMENTS = ["no_orders", "one_time", "repeat", "high_value"]

# Business bounds from the data contracts.
PRICE_USD_MIN = 5.00
PRICE_USD_MAX = 120.00
QUANTITY_MIN = 1
QUANTITY_MAX = 3
EARLIEST_REGISTRATION = "2023-01-01 00:00:00"

# Revenue (local currency) from which a repeat buyer counts as high value.
HIGH_VALUE_THRESHOLD = 500

# Freshness limits, in hours.
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48

"""The tests declared on the models' columns, each in one place.

The default suite, the quality reports, the streamed counts and the contracts all
take their columns from here.
"""

from __future__ import annotations

from orderlake import schemas

#: A test by name, with its argument: a list of accepted values, or the parent's model and column.
Test = tuple[str, object]
UNIQUE: Test = ("unique", None)
NOT_NULL: Test = ("not_null", None)


def one_of(values: list) -> Test:
    return "accepted_values", values


def refers_to(model: str, column: str) -> Test:
    return "relationships", (model, column)


COLUMN_TESTS: dict[str, dict[str, list[Test]]] = {
    "stg_customers": {
        "customer_id": [UNIQUE, NOT_NULL],
        "email": [UNIQUE, NOT_NULL],
        "country": [NOT_NULL, one_of(schemas.COUNTRIES)],
        "currency": [NOT_NULL, one_of(schemas.CURRENCIES)],
        "registered_at": [NOT_NULL],
    },
    "stg_products": {
        "product_id": [UNIQUE, NOT_NULL],
        "product_name": [NOT_NULL],
        "category": [NOT_NULL, one_of(schemas.CATEGORIES)],
        "base_price_usd": [NOT_NULL],
    },
    "stg_orders": {
        "order_id": [UNIQUE, NOT_NULL],
        "customer_id": [NOT_NULL, refers_to("stg_customers", "customer_id")],
        "status": [NOT_NULL, one_of(schemas.ORDER_STATUSES)],
        "placed_at": [NOT_NULL],
    },
    "stg_order_lines": {
        "order_line_id": [UNIQUE, NOT_NULL],
        "order_id": [NOT_NULL, refers_to("stg_orders", "order_id")],
        "product_id": [NOT_NULL, refers_to("stg_products", "product_id")],
        "quantity": [NOT_NULL],
        "unit_price": [NOT_NULL],
        "line_total": [NOT_NULL],
    },
    "stg_payments": {
        "payment_id": [UNIQUE, NOT_NULL],
        "order_id": [NOT_NULL, refers_to("stg_orders", "order_id")],
        "amount": [NOT_NULL],
        "payment_method": [NOT_NULL, one_of(schemas.PAYMENT_METHODS)],
        "status": [NOT_NULL, one_of(schemas.PAYMENT_STATUSES)],
    },
    "int_orders_enriched": {
        "order_id": [UNIQUE, NOT_NULL],
        "customer_id": [NOT_NULL],
        "order_total": [NOT_NULL],
        "status": [NOT_NULL, one_of(schemas.ORDER_STATUSES)],
    },
    "int_customer_orders_summary": {
        "customer_id": [UNIQUE, NOT_NULL],
        "total_orders": [NOT_NULL],
        "total_revenue": [NOT_NULL],
    },
    "fct_orders": {
        "order_id": [UNIQUE, NOT_NULL],
        "customer_id": [NOT_NULL],
        "status": [NOT_NULL, one_of(schemas.ORDER_STATUSES)],
        "order_total": [NOT_NULL],
        "placed_at": [NOT_NULL],
    },
    "dim_customers": {
        "customer_id": [UNIQUE, NOT_NULL],
        "customer_segment": [NOT_NULL, one_of(schemas.SEGMENTS)],
    },
    "mart_sales_daily": {"date": [NOT_NULL], "country": [NOT_NULL], "total_revenue": [NOT_NULL]},
}

#: The default suite: (model, test, column, argument).
DEFAULT_SUITE: list[tuple[str, str, str, object]] = [
    (model, test, column, argument)
    for model, columns in COLUMN_TESTS.items()
    for column, tests in columns.items()
    for test, argument in tests
]


def declared(test: str, layer: str = "stg_") -> dict[str, dict[str, object]]:
    """Model -> column -> argument of every declared ``test`` of a layer."""
    found: dict[str, dict[str, object]] = {}
    for model, name, column, argument in DEFAULT_SUITE:
        if name == test and model.startswith(layer):
            found.setdefault(model, {})[column] = argument
    return found

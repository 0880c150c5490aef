"""Golden rows: a small hand-made shop whose every model value is known in advance.

The customers, products, orders and lines below are made up for the test.
They cover a category tie, a delivery crossing midnight, a Sunday, the
high-value threshold exactly, half-up rounding of a GBP price, a customer
without orders and one with only a cancelled order.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from orderlake.operators import models as m
from orderlake.operators import pricing
from orderlake.operators import staging as stg


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def shop(spark):
    customers = spark.createDataFrame(
        [
            ("C1", "Ann", "Lee", "Ann@Example.com", "AU", "AUD", "Perth", ts("2023-01-01 00:00:00"), True),
            ("C2", "Bo", "Kim", "BO@example.COM", "US", "USD", "Austin", ts("2023-01-01 12:00:00"), True),
            ("C3", "Cy", "Ng", "cy@example.com", "UK", "GBP", "Leeds", ts("2023-02-01 00:00:00"), True),
            ("C4", "Di", "Ox", "di@example.com", "US", "USD", "Boise", ts("2023-03-01 00:00:00"), False),
            ("C5", "Ed", "Po", "ed@example.com", "UK", "GBP", "York", ts("2023-03-01 00:00:00"), True),
        ],
        "customer_id string, first_name string, last_name string, email string, country string, currency string, "
        "city string, registered_at timestamp_ntz, is_active boolean",
    )
    orders = spark.createDataFrame(
        [
            ("O1", "C2", "US", "USD", "DELIVERED", ts("2023-01-01 23:00:00"), ts("2023-01-04 01:00:00")),
            ("O2", "C2", "US", "USD", "delivered", ts("2023-01-02 09:00:00"), ts("2023-01-04 09:00:00")),
            ("O3", "C1", "AU", "AUD", "delivered", ts("2023-01-10 00:00:00"), ts("2023-01-15 00:00:00")),
            ("O4", "C1", "AU", "AUD", "cancelled", ts("2023-02-10 00:00:00"), None),
            ("O5", "C3", "UK", "GBP", "delivered", ts("2023-02-05 00:00:00"), ts("2023-02-12 00:00:00")),
            ("O6", "C5", "UK", "GBP", "cancelled", ts("2023-03-02 00:00:00"), None),
        ],
        "order_id string, customer_id string, country string, currency string, status string, "
        "placed_at timestamp_ntz, delivered_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [
            ("L1", "O1", "P1", "Bottle", "Kitchen", 1, 100.00, 100.00),
            ("L2", "O1", "P2", "Candle", "Home", 2, 50.00, 100.00),
            ("L3", "O2", "P1", "Bottle", "Kitchen", 3, 100.00, 300.00),
            ("L4", "O3", "P2", "Candle", "Home", 1, 76.00, 76.00),
            ("L5", "O3", "P2", "Candle", "Home", 2, 76.00, 152.00),
            ("L6", "O3", "P1", "Bottle", "Kitchen", 1, 152.00, 152.00),
            ("L7", "O4", "P1", "Bottle", "Kitchen", 3, 152.00, 456.00),
            ("L8", "O5", "P3", "Socks", "Clothing", 1, 5.14, 5.14),
            ("L9", "O6", "P2", "Candle", "Home", 1, 39.50, 39.50),
        ],
        "order_line_id string, order_id string, product_id string, product_name string, category string, "
        "quantity bigint, unit_price double, line_total double",
    )
    products = spark.createDataFrame(
        [("P1", "Bottle", "Kitchen", 100.00, True), ("P2", "Candle", "Home", 50.00, True), ("P3", "Socks", "Clothing", 6.50, True)],
        "product_id string, name string, category string, base_price_usd double, is_active boolean",
    )
    rates = spark.createDataFrame([("AU", "AUD", 1.52), ("US", "USD", 1.00), ("UK", "GBP", 0.79)], "country string, currency string, rate_from_usd double")
    return {
        "customers": stg.stg_customers(customers),
        "orders": stg.stg_orders(orders),
        "order_lines": stg.stg_order_lines(lines),
        "raw_lines": lines,
        "raw_orders": orders,
        "products": products,
        "rates": rates,
    }


def test_fact_rows(shop):
    fct = m.fct_orders_from_staged(shop["orders"], shop["order_lines"], shop["customers"])
    got = {
        r["order_id"]: (
            r["order_total"],
            r["total_items"],
            r["total_lines"],
            r["primary_category"],
            r["days_to_deliver"],
            r["days_since_registration"],
            r["placed_day_of_week"],
            r["placed_week"],
        )
        for r in fct.collect()
    }
    assert got == {
        "O1": (200.0, 3, 2, "Home", 3, 0, 0, ts("2022-12-26 00:00:00")),
        "O2": (300.0, 3, 1, "Kitchen", 2, 1, 1, ts("2023-01-02 00:00:00")),
        "O3": (380.0, 4, 3, "Home", 5, 9, 2, ts("2023-01-09 00:00:00")),
        "O4": (456.0, 3, 1, "Kitchen", None, 40, 5, ts("2023-02-06 00:00:00")),
        "O5": (5.14, 1, 1, "Clothing", 7, 4, 0, ts("2023-01-30 00:00:00")),
        "O6": (39.5, 1, 1, "Home", None, 1, 4, ts("2023-02-27 00:00:00")),
    }


def test_customer_segments(shop):
    enriched = m.int_orders_enriched(shop["orders"], shop["order_lines"], shop["customers"])
    dim = m.dim_customers(shop["customers"], m.int_customer_orders_summary(enriched))
    got = {
        r["customer_id"]: (r["total_orders"], r["total_revenue"], r["avg_order_value"], r["days_between_first_and_last_order"], r["customer_segment"])
        for r in dim.collect()
    }
    assert got == {
        "C1": (2, 380.0, 380.0, 31, "repeat"),
        "C2": (2, 500.0, 250.0, 1, "high_value"),
        "C3": (1, 5.14, 5.14, None, "one_time"),
        "C4": (0, 0.0, None, None, "no_orders"),
        "C5": (1, 0.0, None, None, "one_time"),
    }
    emails = {r["customer_id"]: r["email"] for r in dim.collect()}
    assert emails["C2"] == "bo@example.com"


def test_daily_mart_and_payments(shop):
    fct = m.fct_orders_from_staged(shop["orders"], shop["order_lines"], shop["customers"])
    mart = m.mart_sales_daily(fct).collect()
    assert len(mart) == 4
    assert sorted(r["total_revenue"] for r in mart) == [5.14, 200.0, 300.0, 380.0]
    payments = pricing.derive_payments(shop["orders"], shop["order_lines"]).collect()
    assert sorted(r["order_id"] for r in payments) == ["O1", "O2", "O3", "O5"]
    assert {r["payment_id"] for r in payments} == {"PAY-O1", "PAY-O2", "PAY-O3", "PAY-O5"}


def test_prices_round_half_up_in_local_currency(shop):
    priced = pricing.price_order_lines(shop["raw_lines"], shop["raw_orders"], shop["products"], shop["rates"])
    got = {r["order_line_id"]: (r["unit_price"], r["line_total"]) for r in priced.collect()}
    assert got["L8"] == (5.14, 5.14)
    assert got["L4"] == (76.0, 76.0)
    assert got["L7"] == (152.0, 456.0)
    assert got["L9"] == (39.5, 39.5)


def test_unknown_country_fails_whatever_is_read(spark):
    rates = spark.createDataFrame([("UK", "GBP", 0.79)], "country string, currency string, rate_from_usd double")
    orders = spark.createDataFrame([("O1", "UK"), ("O2", "GB")], "order_id string, country string")
    assert pricing.with_currency(orders.where("country = 'UK'"), rates).collect()[0]["expected_currency"] == "GBP"
    with pytest.raises(Exception, match="no currency rate for country GB"):
        pricing.with_currency(orders, rates).count()
    with pytest.raises(Exception, match="no currency rate for country GB"):
        pricing.with_currency(orders, rates).select("order_id").collect()

"""Every sales, customer and payment report over a small shop, with rows worked out by hand.

The shop is made up for the test. O4 arrives twice, O6 has no lines and an unknown
customer, C1 orders in two countries, C3 orders before registering and L8 has no order.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from helpers import assert_same_rows, spark_rows

from orderlake import schemas
from orderlake.plans import reports

T = datetime.fromisoformat
JAN, FEB = T("2023-01-01"), T("2023-02-01")

O4 = ("O4", "C2", "US", "USD", "delivered", T("2023-02-07 12:00"), None)
SHOP = {
    "customers": [
        ("C1", "Ann", "Lee", "ann@example.com", "AU", "AUD", "Perth", T("2023-01-10 08:00"), True),
        ("C2", "Bo", "Kim", "bo@example.com", "US", "USD", "Austin", T("2023-01-20 12:00"), True),
        ("C3", "Cy", "Ng", "cy@example.com", "UK", "GBP", "Leeds", T("2023-02-10 00:00"), True),
        ("C4", "Di", "Ox", "di@example.com", "US", "USD", "Boise", T("2023-03-01 00:00"), True),
    ],
    "products": [
        ("P1", "Bottle", "Kitchen", 10.0, True),
        ("P2", "Candle", "Home", 30.0, True),
        ("P3", "Box", None, 10.0, True),
    ],
    "orders": [
        ("O1", "C1", "AU", "AUD", "Delivered", T("2023-01-15 23:30"), T("2023-01-18 00:10")),  # a Sunday
        ("O2", "C1", "AU", "AUD", "delivered", T("2023-02-06 09:00"), T("2023-02-21 09:00")),
        ("O3", "C1", "US", "USD", "cancelled", T("2023-02-07 10:00"), None),
        O4,
        O4,
        ("O5", "C3", "UK", "GBP", "cancelled", T("2023-02-08 07:00"), None),
        ("O6", "X9", "US", "USD", "delivered", T("2023-02-08 08:00"), T("2023-02-10 08:00")),
        ("O7", "C2", "US", "USD", "delivered", T("2023-02-09 10:00"), T("2023-02-10 01:00")),
    ],
    "order_lines": [
        ("L1", "O1", "P1", "Bottle", "Kitchen", 2, 10.0, 20.0),
        ("L2", "O1", "P2", "Candle", "Home", 1, 30.0, 30.0),
        ("L3", "O2", "P1", "Bottle", "Kitchen", 1, 10.1, 10.1),
        ("L4", "O3", "P2", "Candle", "Home", 3, 5.0, 15.0),
        ("L5", "O4", "P1", "Bottle", "Kitchen", 1, 40.0, 40.0),
        ("L6", "O4", "P3", "Box", None, 2, 10.0, 20.0),
        ("L7", "O5", "P2", "Candle", "Home", 1, 7.0, 7.0),
        ("L8", "O9", "P3", "Box", None, 2, 3.0, 6.0),
        ("L9", "O7", "P2", "Candle", "Home", 1, 30.0, 30.0),
    ],
    "payments": [
        ("Y1", "O1", "C1", 50.0, "AUD", "credit_card", T("2023-01-15 23:30"), "completed"),
        ("Y2", "O2", "C1", 10.1, "AUD", "PayPal", T("2023-02-06 09:00"), "Completed"),
        ("Y3", "O4", "C2", 20.0, "USD", "paypal", T("2023-02-07 13:00"), "refunded"),
        ("Y4", "O4", "C2", 60.0, "USD", "credit_card", T("2023-02-08 01:00"), "completed"),
    ],
}

EXPECTED = {
    "multi_country_customers": [("C1", 2, ["AU", "US"])],
    "segment_summary": [
        ("AU", "AUD", "one_time", 1, 1, 0.0),
        ("AU", "AUD", "repeat", 1, 1, 60.1),
        ("UK", "GBP", "one_time", 1, 1, 0.0),
        ("US", "USD", "no_orders", 1, 1, 0.0),
        ("US", "USD", "repeat", 1, 1, 150.0),
    ],
    "revenue_consistency_by_currency": [
        ("AUD", 60.1, 60.1, 60.1, True),
        ("GBP", None, 0.0, None, False),
        ("USD", 150.0, 150.0, 150.0, True),
    ],
    "cohort_retention_monthly": [(JAN, 0, 2, 1, 0.5), (JAN, 1, 2, 2, 1.0)],
    "repeat_purchase_rate_monthly": [(JAN, 1, 1, 1.0), (FEB, 3, 1, 1 / 3)],
    "days_to_first_order": [
        ("C1", T("2023-01-10 08:00"), T("2023-01-15 23:30"), 5),
        ("C2", T("2023-01-20 12:00"), T("2023-02-07 12:00"), 18),
        ("C3", T("2023-02-10 00:00"), T("2023-02-08 07:00"), -2),
    ],
    "top_customers_by_country": [
        ("AU", 1, "C1", "AUD", 60.1),
        ("UK", 1, "C3", "GBP", 0.0),
        ("US", 1, "C2", "USD", 150.0),
        ("US", 2, "C1", "USD", 0.0),
        ("US", 3, "X9", "USD", None),
    ],
    "monthly_sales_by_country": [
        (JAN, "AU", "AUD", 1, 50.0, 3, 50.0),
        (FEB, "AU", "AUD", 1, 10.1, 1, 10.1),
        (FEB, "US", "USD", 4, 150.0, 7, 50.0),
    ],
    "weekly_sales_by_category": [
        (T("2023-01-09"), "AUD", "Home", 1, 50.0, 1.0),
        (T("2023-02-06"), "AUD", "Kitchen", 1, 10.1, 1.0),
        (T("2023-02-06"), "USD", "Kitchen", 2, 120.0, 0.8),
        (T("2023-02-06"), "USD", "Home", 1, 30.0, 0.2),
        (T("2023-02-06"), "USD", None, 1, None, None),
    ],
    "delivery_performance_monthly": [
        (JAN, "AU", 1, 0, 3.0, 3, 0),
        (FEB, "AU", 1, 0, 15.0, 15, 1),
        (FEB, "US", 4, 2, 1.5, 2, 0),
    ],
    "sales_by_day_of_week": [
        ("AU", "AUD", 0, 1, 50.0, 50.0),
        ("AU", "AUD", 1, 1, 10.1, 10.1),
        ("US", "USD", 2, 2, 120.0, 60.0),
        ("US", "USD", 3, 1, None, None),
        ("US", "USD", 4, 1, 30.0, 30.0),
    ],
    "order_size_distribution": [
        ("delivered", 2, 3, 9),
        ("delivered", 1, 2, 2),
        ("delivered", None, 1, None),
        ("cancelled", 1, 2, 4),
    ],
    "category_mix_by_country": [
        ("AU", "AUD", "Kitchen", 2, 30.1, 30.1 / 60.1),
        ("AU", "AUD", "Home", 1, 30.0, 30.0 / 60.1),
        ("US", "USD", "Kitchen", 1, 40.0, 4 / 9),
        ("US", "USD", "Home", 1, 30.0, 3 / 9),
        ("US", "USD", None, 1, 20.0, 2 / 9),
    ],
    "top_products_by_units": [(1, "P2", 6, 4), (2, "P1", 4, 3), (3, "P3", 4, 2)],
    "product_sales_daily": [
        (date(2023, 1, 15), "P1", 2, 1),
        (date(2023, 1, 15), "P2", 1, 1),
        (date(2023, 2, 6), "P1", 1, 1),
        (date(2023, 2, 7), "P1", 1, 1),
        (date(2023, 2, 7), "P2", 3, 1),
        (date(2023, 2, 7), "P3", 2, 1),
        (date(2023, 2, 8), "P2", 1, 1),
        (date(2023, 2, 9), "P2", 1, 1),
    ],
    "monthly_revenue_usd": [
        (JAN, "AUD", 1, 50.0, 1.52, 50.0 / 1.52),
        (FEB, "AUD", 1, 10.1, 1.52, 10.1 / 1.52),
        (FEB, "USD", 4, 150.0, 1.0, 150.0),
    ],
    "payment_method_mix": [
        ("AUD", "credit_card", 1, 50.0, 50.0 / 60.1),
        ("AUD", "paypal", 1, 10.1, 10.1 / 60.1),
        ("USD", "credit_card", 1, 60.0, 1.0),
    ],
    "refund_summary": [
        ("AUD", JAN, 50.0, 0.0, 0, 0.0),
        ("AUD", FEB, 10.1, 0.0, 0, 0.0),
        ("USD", FEB, 60.0, 20.0, 1, 0.25),
    ],
    "unpaid_delivered_orders": [("O6", T("2023-02-08 08:00")), ("O7", T("2023-02-09 10:00"))],
    "daily_payments_vs_sales": [
        (T("2023-01-15"), "AUD", 50.0, 50.0, 0.0),
        (T("2023-02-06"), "AUD", 10.1, 10.1, 0.0),
        (T("2023-02-07"), "USD", 0.0, 120.0, -120.0),
        (T("2023-02-08"), "USD", 60.0, 0.0, 60.0),
        (T("2023-02-09"), "USD", 0.0, 30.0, -30.0),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for entity, rows in SHOP.items():
        table = spark.createDataFrame(rows, schemas.ENTITY_SCHEMAS[entity]).coalesce(1)
        table.write.parquet(f"{folder}/{schemas.EXTRACT_NAMES[entity]}.parquet")
    rates = [(country, currency, schemas.RATE_FROM_USD[currency]) for country, currency in schemas.COUNTRY_CURRENCY.items()]
    spark.createDataFrame(rates, schemas.FX_RATES).write.parquet(f"{folder}/{schemas.RATES_NAME}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report_rows(spark, shop, name):
    assert_same_rows(spark_rows(getattr(reports, name)(spark, shop)), EXPECTED[name])


def test_churn_candidates_rows(spark, shop):
    got = reports.churn_candidates(spark, shop, as_of="2023-03-10 00:00:00", inactive_days=29)
    assert_same_rows(
        spark_rows(got), [("C1", T("2023-02-07 10:00"), 31, 3), ("C3", T("2023-02-08 07:00"), 30, 1)]
    )

"""Each generic check finds a planted defect and passes clean rows (the rows are made up for the test)."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.operators import checks, pricing

T = datetime.fromisoformat


def test_not_null_unique_accepted(spark):
    df = spark.createDataFrame(
        [("a", "x@e.com", "delivered"), ("a", "X@e.com", "returned"), (None, None, "delivered "), ("b", None, None)],
        "id string, email string, status string",
    )
    assert checks.check_not_null(df, "email").count() == 2
    assert [tuple(r) for r in checks.check_unique(df, "id").collect()] == [("a", 2)]
    assert checks.check_unique(df, "email").count() == 0
    bad = {r["status"]: r["count"] for r in checks.check_accepted_values(df, "status", ["delivered", "cancelled"]).collect()}
    assert bad == {"returned": 1, "delivered ": 1}


def test_relationship_coverage_disjoint(spark):
    parent = spark.createDataFrame([("c1",), ("c2",), (None,)], "customer_id string")
    child = spark.createDataFrame([("o1", "c1"), ("o2", "c9"), ("o3", None), ("o4", "c9")], "order_id string, customer_id string")
    assert [r["order_id"] for r in checks.check_relationship(child, "customer_id", parent, "customer_id").orderBy("order_id").collect()] == ["o2", "o4"]
    cover = {(r["key_value"], r["side"]) for r in checks.check_coverage(parent, child, "customer_id").collect()}
    assert cover == {("c2", "parent_only"), ("c9", "child_only")}
    cancelled = spark.createDataFrame([("o1",), ("o5",)], "order_id string")
    payments = spark.createDataFrame([("p1", "o1"), ("p2", "o2")], "payment_id string, order_id string")
    assert [r["payment_id"] for r in checks.check_disjoint(payments, cancelled, "order_id").collect()] == ["p1"]


def test_range_mapping_conditional_order(spark):
    df = spark.createDataFrame(
        [
            (0, "AU", "AUD", "delivered", T("2023-01-01 00:00:00"), None),
            (4, "AU", "USD", "cancelled", T("2023-01-01 00:00:00"), T("2023-01-02 00:00:00")),
            (2, "GB", "GBP", "delivered", T("2023-01-01 00:00:00"), T("2023-01-01 00:00:00")),
            (None, None, None, None, None, None),
        ],
        "q long, country string, currency string, status string, placed_at timestamp_ntz, delivered_at timestamp_ntz",
    )
    assert sorted(r["q"] for r in checks.check_range(df, "q", 1, 3).collect()) == [0, 4]
    assert checks.check_mapping(df, "country", "currency", {"AU": "AUD", "US": "USD", "UK": "GBP"}).count() == 3
    status = F.col("status")
    assert checks.check_conditional_null(df, "delivered_at", status == "delivered", status == "cancelled").count() == 2
    assert checks.check_column_order(df, "placed_at", "delivered_at").count() == 1


def test_parent_order_computed_reconciliation(spark):
    orders = spark.createDataFrame([("o1", "c1", T("2023-01-01 00:00:00")), ("o2", "c1", T("2023-02-01 00:00:00"))], "order_id string, customer_id string, placed_at timestamp_ntz")
    customers = spark.createDataFrame([("c1", T("2023-02-01 00:00:00"))], "customer_id string, registered_at timestamp_ntz")
    assert [r["order_id"] for r in checks.check_parent_order(orders, customers, "customer_id", "placed_at", "registered_at").collect()] == ["o1"]
    lines = spark.createDataFrame([("o1", 3, 1.15, 3.45), ("o1", 2, 0.07, 0.15), ("o2", 1, 9.99, 9.99)], "order_id string, quantity long, unit_price double, line_total double")
    bad = checks.check_computed(lines, "line_total", F.col("quantity") * F.col("unit_price").cast("decimal(18,2)"))
    assert [r["line_total"] for r in bad.collect()] == [0.15]
    payments = spark.createDataFrame([("p1", "o1", 3.60), ("p2", "o2", 10.00), ("p3", "o9", 1.0), ("p4", "o1", None)], "payment_id string, order_id string, amount double")
    flagged = {r["payment_id"]: (r["lines_total"], r["difference"]) for r in checks.check_reconciliation(payments, lines, "order_id", "amount", "line_total").collect()}
    assert flagged == {"p2": (9.99, 0.01), "p3": (None, None), "p4": (3.6, None)}


def test_row_count_and_diff(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), ("y", None)], "k string, v long")
    b = spark.createDataFrame([("x", 1), ("y", None), ("z", 3)], "k string, v long")
    assert checks.check_row_count(a, 3).count() == 0
    assert [tuple(r) for r in checks.check_row_count(a, 5).collect()] == [(3, 5)]
    diff = {(r["k"], r["side"]) for r in checks.diff_tables(a, b).collect()}
    assert diff == {("x", "only_a"), ("z", "only_b")}


def test_currency_rule_fails_on_a_country_without_rate(spark):
    rates = spark.createDataFrame([("AU", "AUD", 1.52), ("US", "USD", 1.0), ("UK", "GBP", 0.79)], "country string, currency string, rate_from_usd double")
    ok = spark.createDataFrame([("o1", "UK"), ("o2", "AU")], "order_id string, country string")
    assert {r["order_id"]: r["expected_currency"] for r in pricing.with_currency(ok, rates).collect()} == {"o1": "GBP", "o2": "AUD"}
    for country in ["GB", None, "uk"]:
        bad = spark.createDataFrame([("o3", country)], "order_id string, country string")
        with pytest.raises(Exception, match="no currency rate"):
            pricing.with_currency(bad, rates).collect()

"""The quality reports agree with their SQL statements run in DuckDB, and find planted defects."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck_rows, spark_rows

from orderlake.plans import quality

NAMES = [
    "null_violations",
    "duplicate_keys",
    "unexpected_values",
    "broken_references",
    "out_of_range_values",
    "currency_mismatches",
    "delivery_time_presence",
    "delivery_not_after_placement",
    "orders_before_registration",
    "line_total_mismatches",
    "key_coverage_gaps",
    "paid_cancelled_orders",
    "payment_reconciliation",
    "exact_repeat_rows",
    "price_order_lines",
    "line_price_mismatches",
    "derive_payments",
    "status_corrections",
    "product_price_drift",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_matches_sql(spark, name, folder, odd, sf01):
    source = odd if folder == "odd" else sf01
    job = getattr(quality, name)
    sql = getattr(quality, f"{name.upper()}_SQL")
    expected = duck_rows(source, sql)
    assert_same_rows(spark_rows(job(spark, source)), expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_expected_currency(spark, folder, odd, sf01):
    source = odd if folder == "odd" else sf01
    expected = duck_rows(source, quality.EXPECTED_CURRENCY_SQL)
    if any(r[3] is None for r in expected):
        with pytest.raises(Exception, match="no currency rate"):
            quality.expected_currency(spark, source).collect()
    else:
        assert_same_rows(spark_rows(quality.expected_currency(spark, source)), expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_splits_all_rows(spark, folder, odd, sf01):
    source = odd if folder == "odd" else sf01
    bad = quality.quarantine_bad_orders(spark, source)
    assert_same_rows(spark_rows(bad), duck_rows(source, quality.QUARANTINE_BAD_ORDERS_SQL))
    clean = spark.table("QUALITY.ORDERS_CLEAN")
    staged = quality.staged(spark, source, "orders")
    assert clean.count() + bad.count() == staged.count()
    assert_same_rows(spark_rows(clean.unionByName(bad.drop("reasons"))), spark_rows(staged))


def test_row_count_check(spark, sf001):
    n = quality.read_entity(spark, sf001, "orders").count()
    assert quality.row_count_check(spark, sf001, "shop_orders", n).count() == 0
    assert [tuple(r) for r in quality.row_count_check(spark, sf001, "shop_orders", n + 1).collect()] == [
        ("shop_orders", n, n + 1)
    ]


def test_diff_runs_is_a_multiset_difference(spark, sf001):
    a = quality.read_entity(spark, sf001, "orders")
    assert quality.diff_runs(a, a).count() == 0
    first = a.limit(3)
    b = a.unionByName(first)
    diff = quality.diff_runs(a, b)
    assert diff.where("side = 'only_b'").count() == 3 and diff.where("side = 'only_a'").count() == 0


def test_diff_between_folders(spark, sf001, sf01):
    assert quality.diff_order_extracts(spark, sf001, sf001).count() == 0
    diff = quality.diff_order_extracts(spark, sf001, sf01)
    sizes = {r["side"]: r["count"] for r in diff.groupBy("side").count().collect()}
    a = quality.read_entity(spark, sf001, "orders")
    b = quality.read_entity(spark, sf01, "orders")
    assert sizes.get("only_a", 0) - sizes.get("only_b", 0) == a.count() - b.count()

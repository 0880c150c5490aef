"""The sales, customer and payment reports agree with their SQL statements run in DuckDB."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck_rows, spark_rows

from orderlake.plans import reports

NAMES = [
    "multi_country_customers",
    "segment_summary",
    "revenue_consistency_by_currency",
    "cohort_retention_monthly",
    "churn_candidates",
    "repeat_purchase_rate_monthly",
    "days_to_first_order",
    "top_customers_by_country",
    "monthly_sales_by_country",
    "weekly_sales_by_category",
    "delivery_performance_monthly",
    "sales_by_day_of_week",
    "order_size_distribution",
    "category_mix_by_country",
    "top_products_by_units",
    "product_sales_daily",
    "payment_method_mix",
    "refund_summary",
    "unpaid_delivered_orders",
    "daily_payments_vs_sales",
    "monthly_revenue_usd",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_matches_sql(spark, name, folder, odd, sf01):
    source = odd if folder == "odd" else sf01
    job = getattr(reports, name)
    sql = getattr(reports, f"{name.upper()}_SQL")
    assert_same_rows(spark_rows(job(spark, source)), duck_rows(source, sql))


def test_revenue_is_consistent_on_clean_currencies(spark, sf01):
    rows = {r["currency"]: r for r in reports.revenue_consistency_by_currency(spark, sf01).collect()}
    assert rows["USD"]["fct_revenue"] == rows["USD"]["mart_revenue"]


def test_reports_read_stored_marts_with_pushdown(spark, sf01):
    from orderlake.plans import marts

    fct = marts.fct_orders(spark, sf01)
    dim = marts.dim_customers(spark, sf01)
    mart = marts.mart_sales_daily(spark, sf01)
    for name in ["monthly_sales_by_country", "weekly_sales_by_category", "sales_by_day_of_week", "order_size_distribution"]:
        job = getattr(reports, name)
        assert_same_rows(spark_rows(job(spark, sf01, fct=fct)), spark_rows(job(spark, sf01)))
    assert_same_rows(spark_rows(reports.segment_summary(spark, sf01, dim=dim)), spark_rows(reports.segment_summary(spark, sf01)))
    assert_same_rows(
        spark_rows(reports.daily_payments_vs_sales(spark, sf01, mart=mart)), spark_rows(reports.daily_payments_vs_sales(spark, sf01))
    )
    stored = {"fct_orders": fct, "dim_customers": dim, "mart_sales_daily": mart}
    assert_same_rows(
        spark_rows(reports.revenue_consistency_by_currency(spark, sf01, stored)),
        spark_rows(reports.revenue_consistency_by_currency(spark, sf01)),
    )
    plan = reports.monthly_sales_by_country(spark, sf01, fct=fct)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,delivered)" in plan


def test_churn_candidates_follow_their_parameters(spark, sf01):
    sql = reports.CHURN_CANDIDATES_SQL.replace(reports.DEFAULT_AS_OF, "2023-10-01 00:00:00").replace("> 90", "> 30")
    got = reports.churn_candidates(spark, sf01, as_of="2023-10-01 00:00:00", inactive_days=30)
    assert_same_rows(spark_rows(got), duck_rows(sf01, sql))
    assert got.count() != reports.churn_candidates(spark, sf01).count()


@pytest.mark.parametrize("k", [1, 3])
def test_top_k_reports_follow_k(spark, sf01, k):
    products = reports.TOP_PRODUCTS_BY_UNITS_SQL.replace("WHERE rnk <= 10", f"WHERE rnk <= {k}")
    assert_same_rows(spark_rows(reports.top_products_by_units(spark, sf01, k=k)), duck_rows(sf01, products))
    customers = reports.TOP_CUSTOMERS_BY_COUNTRY_SQL.replace("WHERE rnk <= 5", f"WHERE rnk <= {k}")
    assert_same_rows(spark_rows(reports.top_customers_by_country(spark, sf01, k=k)), duck_rows(sf01, customers))

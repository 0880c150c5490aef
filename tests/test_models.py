"""The staging views and models agree with their SQL statements run in DuckDB."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck_rows, spark_rows

from orderlake.plans import marts, staged

CASES = {
    "stg_customers": (staged.stg_customers, staged.with_ctes(staged.STAGING_CTES, "SELECT * FROM stg_customers")),
    "stg_products": (staged.stg_products, staged.with_ctes(staged.STAGING_CTES, "SELECT * FROM stg_products")),
    "stg_orders": (staged.stg_orders, staged.with_ctes(staged.STAGING_CTES, "SELECT * FROM stg_orders")),
    "stg_order_lines": (staged.stg_order_lines, staged.with_ctes(staged.STAGING_CTES, "SELECT * FROM stg_order_lines")),
    "stg_payments": (staged.stg_payments, staged.with_ctes(staged.STAGING_CTES, "SELECT * FROM stg_payments")),
    "order_totals": (marts.order_totals, marts.ORDER_TOTALS_SQL),
    "rank_categories": (marts.rank_categories, marts.RANK_CATEGORIES_SQL),
    "primary_category": (marts.primary_category, marts.PRIMARY_CATEGORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_model_matches_sql(spark, name, folder, odd, sf01):
    source = odd if folder == "odd" else sf01
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, source)), duck_rows(source, sql))


def test_fused_fact_equals_two_aggregate_fact(spark, odd):
    from orderlake.operators import models as m

    s = staged.staged_all(spark, odd, ["orders", "order_lines", "customers"])
    enriched = m.int_orders_enriched(s["orders"], s["order_lines"], s["customers"])
    two_pass = m.fct_orders(enriched, s["order_lines"])
    fused = m.fct_orders_from_staged(s["orders"], s["order_lines"], s["customers"])
    assert_same_rows(spark_rows(fused), spark_rows(two_pass))


def test_marts_are_stored_and_replaced(spark, sf001):
    first = marts.mart_sales_daily(spark, sf001).count()
    again = marts.mart_sales_daily(spark, sf001)
    assert again.count() == first > 0
    assert spark.table("MARTS.MART_SALES_DAILY").count() == first

"""Approximate reports stay within their stated error; the churn model beats chance on held-out customers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.operators import models as m
from orderlake.plans import churn, estimates, marts
from orderlake.plans.staged import staged


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_customers_within_error(spark, folder, odd, sf01):
    source = odd if folder == "odd" else sf01
    est = estimates.approx_daily_distinct_customers(spark, source)
    delivered = m.delivered_only(staged(spark, source, "orders"))
    exact = delivered.groupBy(F.col("placed_at").cast("date").cast("timestamp_ntz").alias("placed_date"), "country").agg(
        F.count(F.lit(1)).alias("orders_exact"), F.countDistinct("customer_id").alias("exact")
    )
    rows = est.join(exact, ["placed_date", "country"], "full_outer").collect()
    assert rows and all(r["orders"] == r["orders_exact"] for r in rows)
    errors = [abs(r["customers_estimate"] - r["exact"]) / r["exact"] if r["exact"] else r["customers_estimate"] for r in rows]
    assert all(r["customers_estimate"] >= 0 for r in rows)
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_percentiles_within_rank_error(spark, folder, odd, sf01):
    source = odd if folder == "odd" else sf01
    est = {r["currency"]: r for r in estimates.approx_order_value_percentiles(spark, source).collect()}
    fct = m.delivered_only(marts.build_fct_orders(spark, source)).where(F.col("order_total").isNotNull())
    values = {}
    for r in fct.select("currency", "order_total").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(est) == set(values)
    for cur, vals in values.items():
        n = len(vals)
        assert est[cur]["orders"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = est[cur][col]
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_churn_scores_every_ordering_customer(spark, sf01):
    scored = churn.churn_propensity(spark, sf01)
    rows = scored.collect()
    assert rows
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    assert len({r["customer_id"] for r in rows}) == len(rows)
    assert {r["churn_risk"] for r in rows} <= {"high", "medium", "low"}


def test_churn_model_beats_chance_on_held_out_customers(spark, sf01):
    quality = churn.churn_model_quality(spark, sf01).first()
    assert quality["holdout_customers"] > 50
    assert quality["holdout_auc"] > 0.6, quality

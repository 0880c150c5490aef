"""Recommendations: rules that always hold, tastes in made-up purchases, and later purchases held back."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from orderlake.plans import recommendations
from orderlake.plans.staged import staged, staged_all
from orderlake.schemas import CATEGORIES
from orderlake.sources.tables import stored


def by_customer(df):
    out = defaultdict(list)
    for r in df.orderBy("customer_id", "rank").collect():
        assert r["rank"] == len(out[r["customer_id"]]) + 1
        out[r["customer_id"]].append(r["product_id"])
    return out


@pytest.mark.parametrize("k", [3, 1000])
def test_everyone_gets_new_active_products(spark, odd, k):
    found = by_customer(recommendations.product_recommendations(spark, odd, k=k))
    s = staged_all(spark, odd, ["customers", "products", "orders", "order_lines"])
    bought = defaultdict(set)
    for r in recommendations.purchases(s["orders"], s["order_lines"], "2024-01-31 00:00:00").collect():
        bought[r["customer_id"]].add(r["product_id"])
    active = {r["product_id"] for r in s["products"].where("is_active").collect()}
    assert found.keys() == {r["customer_id"] for r in s["customers"].where("registered_at < '2024-01-31'").collect()}
    for customer, products in found.items():
        left = active - bought[customer]
        assert set(products) <= left and len(products) == len(set(products)) == min(k, len(left))


def test_tastes_are_learnt_where_there_are_any(spark):
    """Made-up shops: in one, every customer keeps to a category; in the other, nobody does."""
    products = [(f"p{i:03}", CATEGORIES[i % 4], True) for i in range(80)]
    catalogue = spark.createDataFrame(products, "product_id string, category string, is_active boolean")
    for keen in (True, False):
        rng = random.Random(4)
        bought = {(c, rng.choice([p for p, kind, _ in products if not keen or kind == CATEGORIES[c % 4]])) for c in range(300) for _ in range(4)}
        rows = spark.createDataFrame([(f"c{c}", p) for c, p in bought], "customer_id string, product_id string")
        found = by_customer(recommendations.recommend(rows, catalogue, rows, k=5))
        kinds = {p: kind for p, kind, _ in products}
        own = sum(kinds[p] == CATEGORIES[int(c[1:]) % 4] for c, ps in found.items() for p in ps) / sum(map(len, found.values()))
        assert own > 0.95 if keen else own < 0.5


def test_choosing_moves_no_candidates(spark, monkeypatch):
    """Made-up purchases: a customer's row is enough to choose from, and joining all to the whole ranking gives the same."""
    rng = random.Random(5)
    products = [(f"p{i:02}", CATEGORIES[i % 3], i % 7 > 0) for i in range(60)]
    catalogue = spark.createDataFrame(products, "product_id string, category string, is_active boolean")
    rows = [(f"c{c:02}", f"p{min(rng.randrange(60), rng.randrange(60)) // (1 + c % 2):02}") for c in range(40) for _ in range(c)]
    bought = spark.createDataFrame(rows, "customer_id string, product_id string")
    customers = spark.createDataFrame([(f"c{c:02}",) for c in range(45)], "customer_id string")
    people = stored(recommendations.with_leanings(recommendations.shoppers(customers, catalogue, bought)), "tests")
    ranked = stored(recommendations.ranking(catalogue, people), "tests")
    listed = recommendations.best_listed(people, ranked, 5)
    assert "Exchange" not in listed._jdf.queryExecution().executedPlan().toString()
    expected = by_customer(recommendations.best_ranked(people, ranked, 5))
    assert len(expected) == 45 and by_customer(listed) == expected
    monkeypatch.setattr(recommendations, "LISTED", 4)
    assert by_customer(recommendations.recommend(customers, catalogue, bought, 5)) == expected


def test_later_purchases(spark, sf01):
    """Of what is bought in the next 90 days, nearly as much is recommended as by the most popular products, or more."""
    as_of, until = "2023-11-01 00:00:00", "2024-01-30 00:00:00"
    found = by_customer(recommendations.product_recommendations(spark, sf01, as_of=as_of))
    s = staged_all(spark, sf01, ["orders", "order_lines"])
    before, after = defaultdict(set), defaultdict(set)
    for rows, at in ((before, as_of), (after, until)):
        for r in recommendations.purchases(s["orders"], s["order_lines"], at).collect():
            rows[r["customer_id"]].add(r["product_id"])
    buyers = defaultdict(int)
    for products in before.values():
        for p in products:
            buyers[p] += 1
    active = {r["product_id"] for r in staged(spark, sf01, "products").where("is_active").collect()}
    popular = sorted(active, key=lambda p: (-buyers[p], p))
    new = {c: after[c] - before[c] for c in found}
    hits = sum(len(new[c] & set(products)) for c, products in found.items())
    usual = sum(len(new[c] & set([p for p in popular if p not in before[c]][:10])) for c in found)
    assert len(found) >= 1000 and usual > 50
    assert hits >= 0.9 * usual, (hits, usual)

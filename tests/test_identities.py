"""Customers linked through shared e-mail addresses, against a plain union of groups."""

from __future__ import annotations

from helpers import spark_rows

from orderlake.plans import identities
from orderlake.plans.staged import staged


def linked(rows: list[tuple]) -> dict[str, tuple[str, int]]:
    """Every id's smallest linked id and group size, by merging sets address by address."""
    groups = {customer: {customer} for customer, _ in rows}
    owner: dict[str, str] = {}
    for customer, email in rows:
        address = (email or "").lower().strip(" ")
        if address:
            merged = groups[customer] | groups[owner.setdefault(address, customer)]
            groups.update(dict.fromkeys(merged, merged))
    return {customer: (min(group), len(group)) for customer, group in groups.items()}


def test_links_through_chains_blanks_and_case(spark):
    # Made-up addresses.
    rows = [("d", "A@x.test "), ("b", "a@x.test"), ("b", "b@x.test"), ("c", " b@x.test"), ("a", "c@x.test"), ("e", "  "), ("f", None), ("c", "c@x.test")]
    result = identities.link_customers(spark.createDataFrame(rows, "customer_id string, email string"))
    assert sorted(spark_rows(result)) == [("a", "a", 4), ("b", "a", 4), ("c", "a", 4), ("d", "a", 4), ("e", "e", 1), ("f", "f", 1)]


def test_no_customers(spark):
    assert spark_rows(identities.link_customers(spark.createDataFrame([], "customer_id string, email string"))) == []


def test_all_customers(spark, sf01):
    rows = spark_rows(staged(spark, sf01, "customers").select("customer_id", "email"))
    result = {c: (p, n) for c, p, n in spark_rows(identities.customer_identities(spark, sf01))}
    assert result == linked(rows)

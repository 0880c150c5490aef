"""Payments applied to orders, against a version that goes through all pairs."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from helpers import spark_rows

from orderlake.operators.matching import nearest_pairs
from orderlake.plans import settlement
from orderlake.sources.extracts import read_entity

START = datetime(2023, 5, 1)


def greedy(left, right):
    """All pairs with equal keys, closest first."""
    pairs = sorted((abs(p[2] - o[2]), p[1], o[1]) for p in left for o in right if p[0] == o[0])
    taken, found = set(), set()
    for _, p, o in pairs:
        if ("p", p) not in taken and ("o", o) not in taken:
            taken |= {("p", p), ("o", o)}
            found.add((p, o))
    return found


def test_nearest_pairs_equal_greedy_choice(spark):
    """Crowded times give many equal gaps, on both sides."""
    rng = random.Random(8)
    for minutes in (3, 12, 400):
        rows = lambda name, n: [(rng.choice("ab"), f"{name}{rng.random():.6f}", START + timedelta(minutes=rng.randrange(minutes))) for _ in range(n)]
        left, right = rows("p", 25), rows("o", 30)
        frames = [spark.createDataFrame(side, "k string, id string, at timestamp_ntz") for side in (left, right)]
        found = spark_rows(nearest_pairs(*frames, ["k"]))
        assert set(found) == greedy(left, right) and len(found) == len(set(found))


def test_many_rows_at_one_time_pair_in_one_round(spark):
    left = [("k", f"p{i:04}", START) for i in range(500)]
    right = [("k", f"o{i:04}", START + timedelta(hours=1)) for i in range(400)]
    frames = [spark.createDataFrame(side, "k string, id string, at timestamp_ntz") for side in (left, right)]
    assert set(spark_rows(nearest_pairs(*frames, ["k"]))) == {(f"p{i:04}", f"o{i:04}") for i in range(400)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_apply_payments(spark, folder, odd, sf01):
    source = odd if folder == "odd" else sf01
    rows = lambda entity: read_entity(spark, source, entity).collect()
    cents = lambda x: Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    orders = {r["order_id"]: r for r in rows("orders")}
    payments = {r["payment_id"]: r for r in rows("payments")}
    totals = defaultdict(Decimal)
    for line in {r["order_line_id"]: r for r in rows("order_lines")}.values():
        totals[line["order_id"]] += cents(line["line_total"])
    is_open = {i: (o["status"] or "").lower() != "cancelled" for i, o in orders.items()}
    completed = sorted((p for p in payments.values() if p["status"].lower() == "completed"), key=lambda p: (p["paid_at"], p["payment_id"]))
    expected, settled = {}, set()
    for p in completed:
        if p["order_id"] in orders:
            direct = is_open[p["order_id"]] and p["order_id"] not in settled
            settled |= {p["order_id"]} if direct else set()
            expected[p["payment_id"]] = ("direct", p["order_id"]) if direct else ("surplus", None)
    named = {p["order_id"] for p in payments.values()}
    lost = [((p["customer_id"], p["currency"], cents(p["amount"])), p["payment_id"], p["paid_at"]) for p in completed if p["order_id"] not in orders]
    unpaid = [
        ((o["customer_id"], o["currency"], totals[i]), i, o["placed_at"])
        for i, o in orders.items()
        if is_open[i] and i not in named and o["customer_id"] is not None
    ]
    matched = dict(greedy([p for p in lost if p[0][0] is not None], unpaid))
    expected |= {p: ("matched", matched[p]) if p in matched else ("unmatched", None) for _, p, _ in lost}
    found = spark_rows(settlement.apply_payments(spark, source))
    assert {r[0]: r[3:] for r in found} == expected and len(found) == len(expected)
    assert {"direct", "surplus"} <= {r[3] for r in found}


def test_lost_payments_find_their_orders(spark):
    """Made-up orders and payments: by customer, currency and amount, the closest in time first."""
    at = lambda hours: START + timedelta(hours=hours)
    orders = [("o1", "c1", "AUD", "delivered", at(0)), ("o2", "c1", "AUD", None, at(5)), ("o3", "c1", "AUD", "cancelled", at(4)), ("o4", "c2", "AUD", "delivered", at(0)), ("o5", "c1", "USD", "delivered", at(0))]
    lines = [("o1", 0.1), ("o1", 0.2), ("o2", 0.3), ("o3", 0.3)]
    payments = [("p1", "x", "c1", "AUD", 0.3, at(4), "completed"), ("p2", "y", "c1", "AUD", 0.3, at(6), "completed"), ("p3", "z", "c1", "AUD", 0.3, at(1), "completed"),
                ("p4", "x", "c2", "AUD", 0.0, at(9), "completed"), ("p5", "x", "c1", "USD", 0.0, at(9), "refunded"), ("p6", "o5", "c1", "USD", 0.0, at(9), "refunded"), ("p7", "x", None, "USD", 0.0, at(9), "completed")]
    found = settlement.settle(
        spark.createDataFrame(payments, "payment_id string, order_id string, customer_id string, currency string, amount double, paid_at timestamp_ntz, status string"),
        spark.createDataFrame(orders, "order_id string, customer_id string, currency string, status string, placed_at timestamp_ntz"),
        spark.createDataFrame(lines, "order_id string, line_total double"),
    )
    assert sorted(r[0:1] + r[3:] for r in spark_rows(found)) == [
        ("p1", "matched", "o2"), ("p2", "unmatched", None), ("p3", "matched", "o1"), ("p4", "matched", "o4"), ("p7", "unmatched", None),
    ]

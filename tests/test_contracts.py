"""Contract checks report schema problems and find planted rule violations."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.plans import contracts
from orderlake.sources.extracts import read_extracts


def _report(df):
    return {(r["entity"], r["rule"], r["column"]): r["failures"] for r in df.collect()}


def test_contract_report_on_the_extracts(spark, sf01):
    report = _report(contracts.contract_violations(spark, sf01))
    assert report[("orders", "accepted_values", "status")] > 0
    assert report[("order_lines", "unique", "order_line_id")] > 0
    assert report[("customers", "currency_matches_country", "currency")] > 0
    assert report[("orders", "references", "customer_id")] > 0
    assert not any(rule in ("missing_column", "wrong_type", "extra_column") for _, rule, _ in report)


def test_planted_defects_are_found(spark, sf001):
    frames = read_extracts(spark, sf001, ["customers", "products", "orders", "order_lines"])
    clean = _report(contracts.check_contracts(frames))
    # Made-up defects for the test: a removed field comes back, status is dropped, a quantity of 7.
    orders = frames["orders"].withColumn("order_total", F.lit(1.0)).drop("status")
    lines = frames["order_lines"].withColumn("quantity", F.when(F.monotonically_increasing_id() == 0, F.lit(7)).otherwise(F.col("quantity")))
    planted = _report(contracts.check_contracts({**frames, "orders": orders, "order_lines": lines}))
    assert planted[("orders", "missing_column", "status")] == 1
    assert planted[("orders", "removed_field_present", "order_total")] == 1
    assert planted[("orders", "extra_column", "order_total")] == 1
    assert planted[("order_lines", "quantity_in_range", "quantity")] == clean[("order_lines", "quantity_in_range", "quantity")] + 1


def test_contract_report_equals_a_brute_force_count(spark, sf001):
    from decimal import ROUND_HALF_UP, Decimal

    import pandas as pd

    frames = read_extracts(spark, sf001, ["customers", "products", "orders", "order_lines"])
    pdf = {e: pd.read_parquet(f"{sf001}/shop_{e}.parquet") for e in frames}
    report = _report(contracts.contract_violations(spark, sf001))

    def cents(x):
        return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    expected = {}
    for c in contracts.default_contracts():
        df = pdf[c.entity]
        for col, (_, nullable) in c.columns.items():
            if not nullable:
                expected[(c.entity, "not_null", col)] = int(df[col].isna().sum())
        for col, values in c.accepted.items():
            expected[(c.entity, "accepted_values", col)] = int((df[col].notna() & ~df[col].isin(values)).sum())
        for col in c.unique:
            counts = df[col].dropna().value_counts()
            expected[(c.entity, "unique", col)] = int((counts > 1).sum())
        for col, (parent, field) in c.references.items():
            keys = set(pdf[parent][field].dropna())
            expected[(c.entity, "references", col)] = int((df[col].notna() & ~df[col].isin(keys)).sum())
    cu, pr, od, li = pdf["customers"], pdf["products"], pdf["orders"], pdf["order_lines"]
    mapping = {"AU": "AUD", "US": "USD", "UK": "GBP"}
    exp_cur = cu["country"].map(mapping)
    expected[("customers", "currency_matches_country", "currency")] = int(
        (cu["country"].notna() & cu["currency"].notna() & (cu["currency"] != exp_cur)).sum()
    )
    expected[("customers", "registered_in_range", "registered_at")] = int((cu["registered_at"] < pd.Timestamp("2023-01-01")).sum())
    price = pr["base_price_usd"]
    expected[("products", "price_in_range", "base_price_usd")] = int(((price < 5.0) | (price > 120.0)).sum())
    st, dl, pl = od["status"], od["delivered_at"], od["placed_at"]
    expected[("orders", "delivered_at_only_when_delivered", "delivered_at")] = int(
        (((st == "delivered") & dl.isna()) | ((st == "cancelled") & dl.notna())).sum()
    )
    expected[("orders", "delivered_after_placed", "delivered_at")] = int((dl.notna() & (dl <= pl)).sum())
    joined = od.merge(cu[["customer_id", "registered_at"]], on="customer_id")
    expected[("orders", "placed_after_registration", "placed_at")] = int((joined["placed_at"] < joined["registered_at"]).sum())
    q = li["quantity"]
    expected[("order_lines", "quantity_in_range", "quantity")] = int(((q < 1) | (q > 3)).sum())
    expected[("order_lines", "unit_price_positive", "unit_price")] = int((li["unit_price"] <= 0).sum())
    bad_total = 0
    for qty, unit, total in zip(li["quantity"], li["unit_price"], li["line_total"]):
        if pd.notna(qty) and pd.notna(unit) and pd.notna(total):
            want = (Decimal(int(qty)) * cents(unit)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            bad_total += cents(total) != want
    expected[("order_lines", "line_total_is_quantity_times_price", "line_total")] = bad_total
    assert report == expected

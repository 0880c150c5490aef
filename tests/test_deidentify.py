"""Copies without customers' identities: relations and figures hold, and replacements are keyed hashes."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

import pytest

from orderlake import schemas
from orderlake.plans import deidentify
from orderlake.plans.marts import dim_customers
from orderlake.sources.extracts import read_entity

REPLACED = ["customer_id", "first_name", "last_name", "email"]


def expected(secret, column, value, owner):
    """The replacement of a value, by Python's own HMAC."""
    def digest(text):
        return hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()

    if value is None:
        return None
    if column == "customer_id":
        d = digest(f"customer_id:{value}")
        return "-".join([d[:8], d[8:12], d[12:16], d[16:20], d[20:32]])
    if column == "email":
        return digest(f"email:{value.strip(' ').lower()}")[:32] + "@example.com"
    letters = str.maketrans("0123456789", "ghijklmnop")
    return digest(f"{column}:{owner or ''}:{value}")[:16].translate(letters).capitalize()


@pytest.mark.parametrize("folder, secret", [("odd", "a secret made up for this test"), ("sf0.001", "long and made up, " * 9)])
def test_deidentified_copy(spark, folder, secret, odd, sf001, tmp_path):
    source, target = (odd if folder == "odd" else sf001), str(tmp_path / "copy")
    dimension = deidentify.deidentified_copy(spark, source, secret, target)
    for entity in schemas.ENTITIES:
        before, after = read_entity(spark, source, entity), spark.read.parquet(f"{target}/{schemas.EXTRACT_NAMES[entity]}.parquet")
        assert [(f.name, f.dataType) for f in after.schema] == [(f.name, f.dataType) for f in before.schema]
        rows = [r.asDict() for r in before.collect()]
        for row in rows:
            owner = row.get("customer_id")
            row.update({c: expected(secret, c, row[c], owner) for c in REPLACED if c in row})
        assert Counter(map(tuple, after.collect())) == Counter(tuple(r.values()) for r in rows), entity
    original = dim_customers(spark, source, store=False)
    assert Counter(map(tuple, dimension.drop(*REPLACED).collect())) == Counter(map(tuple, original.drop(*REPLACED).collect()))
    seen = {v for r in original.select(*REPLACED).collect() for v in r if v is not None}
    assert not seen & {v for r in dimension.select(*REPLACED).collect() for v in r if v is not None}


def test_secret_stays_out_of_the_plan(spark, odd):
    secret = "made-up-secret"
    names = deidentify.Pseudonyms(spark, secret)
    copy = deidentify.deidentified({"customers": read_entity(spark, odd, "customers")}, names)["customers"]
    copy.collect()
    plan = copy._jdf.queryExecution().toString()
    assert secret not in plan and secret.encode().hex().upper() not in plan.upper()
    with pytest.raises(ValueError, match="empty"):
        deidentify.Pseudonyms(spark, "")


def test_copy_needs_its_own_folder(spark, odd):
    with pytest.raises(ValueError, match="folder of its own"):
        deidentify.deidentified_copy(spark, odd, "made-up", odd + "/")

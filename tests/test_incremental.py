"""Marts updated from a delivery equal a full rebuild, also after a stop."""

from __future__ import annotations

from collections import Counter

import pytest

from orderlake.operators import models as m
from orderlake.operators.staging import STAGERS
from orderlake.plans import incremental, marts
from orderlake.sources.extracts import read_entity
from orderlake.sources.tables import read_source


def built(spark, source, share):
    """The marts over all but the last rows of each single-file extract, in full."""
    staged = {}
    for entity in incremental.ENTITIES:
        extract = read_entity(spark, source, entity)
        total = extract.count()
        staged[entity] = STAGERS[entity](extract.where(f"_metadata.row_index < {total - total * share // 100}"))
    models = m.order_models(staged["orders"], staged["order_lines"], staged["customers"])
    return {mart: Counter(map(tuple, models[mart].collect())) for mart in incremental.MARTS}


def stored_marts(spark):
    return {mart: Counter(map(tuple, read_source(spark, "MARTS", mart).collect())) for mart in incremental.MARTS}


@pytest.mark.parametrize("folder, percent", [("odd", 30), ("sf0.01", 5), ("odd", 0), ("odd", 100)])
def test_incremental_refresh(spark, folder, percent, odd, sf01):
    source = odd if folder == "odd" else sf01
    report = {r["model"]: tuple(r)[1:] for r in incremental.incremental_refresh(spark, source, percent).collect()}
    before, after = built(spark, source, percent), built(spark, source, 0)
    assert stored_marts(spark) == after
    assert report == {
        mart: (before[mart].total(), (before[mart] - after[mart]).total(), (after[mart] - before[mart]).total(), after[mart].total())
        for mart in incremental.MARTS
    }


def test_stopped_run_is_repeated(spark, odd, monkeypatch):
    write, left = incremental.write_table, [3 + 2]

    def stopping(*args):
        left[0] -= 1
        if left[0] < 0:
            raise InterruptedError("stopped before the last mart")
        return write(*args)

    monkeypatch.setattr(incremental, "write_table", stopping)
    with pytest.raises(InterruptedError):
        incremental.incremental_refresh(spark, odd, 30)
    monkeypatch.setattr(incremental, "write_table", write)
    extracts = {e: read_entity(spark, odd, e) for e in incremental.ENTITIES}
    rows = {e: STAGERS[e](df) for e, df in extracts.items()}
    delivery = {e: STAGERS[e](df.where(incremental.is_delivered(df, 30))) for e, df in extracts.items()}
    full = built(spark, odd, 0)
    assert stored_marts(spark) != full
    incremental.update_marts(spark, rows, delivery)
    assert stored_marts(spark) == full
    twice = incremental.update_marts(spark, rows, delivery).collect()
    assert stored_marts(spark) == full and {(r["removed_rows"], r["added_rows"]) for r in twice} == {(0, 0)}


def test_delivery_over_several_files(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(0, 103, 1, 4).write.parquet(path)
    scan = spark.read.parquet(path)
    for percent, expected in [(0, 0), (5, 5), (50, 51), (99, 101), (100, 103)]:
        assert scan.where(incremental.is_delivered(scan, percent)).count() == expected

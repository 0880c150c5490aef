"""Repaired copies of the extracts, value by value."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from orderlake import schemas
from orderlake.plans import repair
from orderlake.sources.extracts import read_entity


def expected_rows(tables):
    """Repaired rows of each entity, their log and the counts, by a loop over all rows."""
    cents = lambda x: Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    log, counts, categories = Counter(), defaultdict(lambda: [0, 0]), {}
    for entity in ("customers", "products", "orders", "order_lines", "payments"):
        name = schemas.EXTRACT_NAMES[entity]
        for row in tables[entity]:
            before = dict(row)
            for column, values in repair.LISTED[entity].items():
                steps = [row[column]]
                value = "UK" if column == "country" and row[column] == "GB" else row[column]
                steps.append({v.lower(): v for v in values}.get((value or "").strip(" ").lower(), value))
                if entity == "order_lines" and steps[-1] not in values:
                    steps.append(categories.get(row["product_id"], steps[-1]))
                log.update((name, column, next(iter(before.values())), a, b) for a, b in zip(steps, steps[1:]) if a != b)
                row[column] = steps[-1]
                counts[name, column][0] += before[column] != row[column]
                counts[name, column][1] += row[column] not in values
            if entity == "products" and row["category"] in schemas.CATEGORIES:
                categories[row["product_id"]] = row["category"]
            if entity == "order_lines":
                total = None if row["quantity"] is None else row["quantity"] * cents(row["unit_price"])
                counts[name, "line_total"][0] += total not in (None, cents(row["line_total"]))
                counts[name, "line_total"][1] += total is None
                row["line_total"] = row["line_total"] if total in (None, cents(row["line_total"])) else float(total)
    return log, {k: tuple(v) for k, v in counts.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repair_tables(spark, folder, odd, sf01, tmp_path):
    source = odd if folder == "odd" else sf01
    target = str(tmp_path / "repaired")
    found = {(r["table"], r["column"]): (r["repaired"], r["unrepaired"]) for r in repair.repair_tables(spark, source, target).collect()}
    tables = {e: [r.asDict() for r in read_entity(spark, source, e).collect()] for e in schemas.ENTITIES}
    log, counts = expected_rows(tables)
    assert found == counts and len(found) == 10
    for entity, rows in tables.items():
        copy = read_entity(spark, target, entity)
        assert Counter(map(tuple, copy.collect())) == Counter(tuple(r.values()) for r in rows), entity
    written = Counter(tuple(r) for r in spark.read.parquet(f"{target}/repair_log.parquet").where("column <> 'line_total'").collect())
    assert written == log
    again = repair.repair_tables(spark, target).collect()
    assert {r["repaired"] for r in again} == {0}
    assert {(r["table"], r["column"]): r["unrepaired"] for r in again} == {k: v[1] for k, v in counts.items()}
    with pytest.raises(ValueError, match="folder of their own"):
        repair.repair_tables(spark, target, target)

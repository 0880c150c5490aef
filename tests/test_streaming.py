"""Streaming jobs end with the batch result, across restarts and batches of any size."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from datetime import datetime, timedelta

import duckdb
import pytest
from helpers import assert_same_rows, spark_rows

from orderlake.plans import marts, quality, refresh
from orderlake.schemas import ENTITY_SCHEMAS, EXTRACT_NAMES
from orderlake.session import job_dir
from orderlake.sources.extracts import normalize_raw, read_entity
from orderlake.streaming import ingest, overdue, reconcile, sales
from orderlake.streaming import quality as stream_quality

PIECES = 3


@pytest.fixture(scope="module")
def split_source(spark, odd):
    """Each extract of the odd tables split into three Parquet files, in row order."""
    root = tempfile.mkdtemp(prefix="orderlake-split-")
    for entity, name in EXTRACT_NAMES.items():
        df = read_entity(spark, odd, entity)
        df.repartitionByRange(PIECES, *[c for c in df.columns[:1]]).write.parquet(f"{root}/{name}.parquet")
    shutil.copy(f"{odd}/fx_rates.parquet", root)
    return root


def _arrive(split_source: str, live: str, upto: int) -> None:
    """Copy the first ``upto`` files of each extract into the live folder."""
    for name in EXTRACT_NAMES.values():
        files = sorted(glob.glob(f"{split_source}/{name}.parquet/part-*.parquet"))
        os.makedirs(f"{live}/{name}.parquet", exist_ok=True)
        for f in files[:upto]:
            target = f"{live}/{name}.parquet/{os.path.basename(f)}"
            if not os.path.exists(target):
                shutil.copy(f, target)


def _run_in_two_parts(spark, split_source, start, read):
    live = tempfile.mkdtemp(prefix="orderlake-live-")
    state = tempfile.mkdtemp(prefix="orderlake-state-")
    _arrive(split_source, live, PIECES - 1)
    start(spark, live, state, max_files_per_trigger=1).awaitTermination()
    _arrive(split_source, live, PIECES)
    start(spark, live, state, max_files_per_trigger=1).awaitTermination()
    start(spark, live, state, max_files_per_trigger=1).awaitTermination()
    return read(spark, state), live


def test_ingest_orders_exactly_once(spark, split_source):
    live = tempfile.mkdtemp(prefix="orderlake-live-")
    run = tempfile.mkdtemp(prefix="orderlake-run-")
    _arrive(split_source, live, 1)
    ingest.start_ingest(spark, live, f"{run}/ORDERS", f"{run}/cp", max_files_per_trigger=1).awaitTermination()
    _arrive(split_source, live, PIECES)
    for _ in range(2):
        ingest.start_ingest(spark, live, f"{run}/ORDERS", f"{run}/cp", max_files_per_trigger=1).awaitTermination()
    result = ingest.read_ingested(spark, f"{run}/ORDERS")
    expected = normalize_raw(read_entity(spark, live, "orders"))
    assert result.columns == expected.columns
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_stream_ingest_job(spark, sf001):
    result = ingest.stream_ingest_orders(spark, sf001)
    expected = spark_rows(normalize_raw(read_entity(spark, sf001, "orders")))
    assert_same_rows(spark_rows(result), expected)
    assert_same_rows(spark_rows(spark.table("RAW.ORDERS")), expected)


def test_sales_daily_stream_equals_batch_mart(spark, split_source):
    result, live = _run_in_two_parts(spark, split_source, sales.start_sales_daily, sales.read_mart)
    expected = marts.mart_sales_daily(spark, live, store=False)
    assert result.columns == expected.columns
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_payment_reconciliation_stream_equals_batch(spark, split_source):
    result, live = _run_in_two_parts(
        spark, split_source, reconcile.start_payment_reconciliation, reconcile.read_reconciliation
    )
    assert_same_rows(spark_rows(result), spark_rows(quality.payment_reconciliation(spark, live)))


def test_quality_counts_stream_equals_batch_tests(spark, split_source):
    result, live = _run_in_two_parts(
        spark, split_source, stream_quality.start_quality_counts, stream_quality.quality_report
    )
    staged = {name: quality.staged(spark, live, entity) for name, entity in quality._MODEL_ENTITY.items()}
    suite = [t for t in refresh.DEFAULT_SUITE if (t[0], t[1], t[2]) in set(stream_quality.STREAMED_TESTS)]
    assert len(suite) == 21
    expected = refresh.run_tests(staged, suite)
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_replayed_micro_batch_changes_nothing(spark, sf001):
    """A batch applied twice under the same id (a restart after a crash mid-batch) leaves the same result."""
    from orderlake.sources.extracts import read_extracts
    from orderlake.streaming.sources import tagged_union

    frames = read_extracts(spark, sf001, ["orders", "order_lines", "customers"])
    batch = tagged_union(frames)
    once, twice = tempfile.mkdtemp(prefix="orderlake-once-"), tempfile.mkdtemp(prefix="orderlake-twice-")
    sales.refresh_days(batch, 0, once)
    sales.refresh_days(batch, 0, twice)
    sales.refresh_days(batch, 0, twice)
    assert_same_rows(spark_rows(sales.read_mart(spark, twice)), spark_rows(sales.read_mart(spark, once)))
    assert_same_rows(spark_rows(sales.read_mart(spark, once)), spark_rows(marts.mart_sales_daily(spark, sf001, store=False)))

    pay = tagged_union(read_extracts(spark, sf001, ["payments", "order_lines"]))
    reconcile.refresh_buckets(pay, 0, once, 16)
    reconcile.refresh_buckets(pay, 0, twice, 16)
    reconcile.refresh_buckets(pay, 0, twice, 16)
    assert_same_rows(spark_rows(reconcile.read_reconciliation(spark, twice)), spark_rows(quality.payment_reconciliation(spark, sf001)))


def test_streams_stay_exact_with_frequent_compaction(spark, split_source, monkeypatch):
    from orderlake.streaming import sources

    monkeypatch.setattr(sources, "COMPACT_EVERY", 2)
    result, live = _run_in_two_parts(spark, split_source, sales.start_sales_daily, sales.read_mart)
    assert_same_rows(spark_rows(result), spark_rows(marts.mart_sales_daily(spark, live, store=False)))
    rec, live = _run_in_two_parts(spark, split_source, reconcile.start_payment_reconciliation, reconcile.read_reconciliation)
    assert_same_rows(spark_rows(rec), spark_rows(quality.payment_reconciliation(spark, live)))


def test_a_second_run_goes_on_from_the_first(spark, split_source):
    live = tempfile.mkdtemp(prefix="orderlake-live-")
    for files in (1, PIECES):
        _arrive(split_source, live, files)
        ingested = ingest.stream_ingest_orders(spark, live)
        counts = stream_quality.stream_quality_counts(spark, live)
    assert_same_rows(spark_rows(ingested), spark_rows(normalize_raw(read_entity(spark, live, "orders"))))
    assert_same_rows(spark_rows(counts), duck_counts(split_source))
    state = job_dir(spark, "stream_quality_counts", live)
    assert len(glob.glob(f"{state.removeprefix('file:')}/failing/batch=*")) == 3  # one to begin with, one per run


def duck_counts(folder: str) -> list[tuple]:
    sql = stream_quality.STREAM_QUALITY_COUNTS_SQL
    con = duckdb.connect()
    for name in EXTRACT_NAMES.values():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("hours", [0, 4])
def test_overdue_alerts_follow_the_last_rows(spark, split_source, hours):
    """Orders and payments in three deliveries with a stop between, against a loop over all rows."""
    start = overdue.start_overdue_payments
    alerts, live = _run_in_two_parts(spark, split_source, start, lambda s, state: overdue.read_alerts(s, state, hours).collect())
    order_rows, paid, now = {}, {}, []
    for path in sorted(glob.glob(f"{live}/shop_orders.parquet/*.parquet"), key=lambda f: (os.path.getmtime(f), f)):
        for r in duckdb.connect().execute(f"SELECT order_id, customer_id, placed_at, lower(status) FROM '{path}'").fetchall():
            order_rows[r[0]] = r
            now.append(r[2])
    for order_id, at in duckdb.connect().execute(f"SELECT order_id, paid_at FROM '{live}/shop_payments.parquet/*.parquet'").fetchall():
        paid[order_id] = min(at, paid.get(order_id, at))
        now.append(at)
    due = {i: r[2] + timedelta(hours=hours) for i, r in order_rows.items()}
    expected = {
        (i, r[1], r[2], due[i])
        for i, r in order_rows.items()
        if r[3] != "cancelled" and due[i] < max(now) and not (i in paid and paid[i] <= due[i])
    }
    assert {tuple(r) for r in alerts} == expected and len(alerts) == len(expected) > 0


def test_alerts_are_raised_and_withdrawn(spark, tmp_path):
    """Made-up orders: each delivery changes which of them are overdue."""
    day = datetime(2023, 6, 1)
    state, live = str(tmp_path / "state"), str(tmp_path / "live")

    def deliver(n, orders, payments):
        for entity, rows in (("orders", orders), ("payments", payments)):
            schema = ENTITY_SCHEMAS[entity]
            rows = [{f: r.get(f) for f in schema.fieldNames()} for r in rows]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{live}/{EXTRACT_NAMES[entity]}.parquet")
        return sorted(r["order_id"] for r in overdue.overdue_payment_alerts(spark, live, state_dir=state).collect())

    order = lambda i, hour, status="delivered": {"order_id": i, "customer_id": "c", "status": status, "placed_at": day + timedelta(hours=hour)}
    payment = lambda i, hour: {"order_id": i, "payment_id": f"p{i}", "paid_at": day + timedelta(hours=hour)}
    assert deliver(1, [order("a", 0), order("b", 1), order("c", 1, None), order("d", 8)], [payment("x", 2)]) == ["a", "b", "c"]
    assert deliver(2, [order("b", 1, "Cancelled")], [payment("a", 4), payment("c", 6)]) == ["c"]
    assert deliver(3, [order("b", 1), order("e", 13)], []) == ["b", "c", "d"]
    assert sorted(r["order_id"] for r in overdue.overdue_payment_alerts(spark, live, state_dir=state).collect()) == ["b", "c", "d"]

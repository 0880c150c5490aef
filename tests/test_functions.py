"""Scalar functions: casts from text and other types, calendar edge cases, money rounding, segments."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from orderlake.functions import casts, dates, money, segments
from orderlake.operators import staging


def test_text_input_is_typed_like_the_extracts(spark):
    # Made-up raw rows for the test: text timestamps, a non-integral quantity and on/off flags.
    raw = spark.createDataFrame(
        [("L1", "O1", "P1", "Bottle", "Kitchen", "2.5", "100.0", "250.0"), ("L2", "O1", "P2", "Socks", None, "-2.5", "6.5", "1")],
        "order_line_id string, order_id string, product_id string, product_name string, category string, "
        "quantity string, unit_price string, line_total string",
    )
    rows = staging.stg_order_lines(raw).collect()
    assert [r["quantity"] for r in rows] == [3, -3]
    assert rows[0]["unit_price"] == 100.0 and isinstance(rows[0]["unit_price"], float)
    flags = spark.createDataFrame([("on",), ("OFF",), ("true",), (None,)], "f string")
    assert [r[0] for r in flags.select(casts.to_boolean(F.col("f"), flags.schema["f"].dataType)).collect()] == [True, False, True, None]


def test_nanosecond_and_text_timestamps(spark):
    df = spark.createDataFrame([(1_672_617_600_123_456_789, "2023-01-02 00:00:00.123456")], "n bigint, t string")
    out = casts.typed_casts(df, {"n": "timestamp_ntz", "t": "timestamp_ntz"}).first()
    assert out["n"] == datetime(2023, 1, 2, 0, 0, 0, 123456)
    assert out["t"] == datetime(2023, 1, 2, 0, 0, 0, 123456)


def test_calendar_helpers_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2023-03-12 23:00:00", "2023-03-13 01:00:00")], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        r = df.select(
            dates.days_between("a", "b").alias("days"),
            dates.truncate_date("a", "day").alias("day"),
            dates.truncate_date("a", "week").alias("week"),
            dates.truncate_date("a", "month").alias("month"),
            dates.day_of_week("a").alias("dow"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r["days"] == 1
    assert r["day"] == datetime(2023, 3, 12)
    assert r["week"] == datetime(2023, 3, 6)
    assert r["month"] == datetime(2023, 3, 1)
    assert r["dow"] == 0


def test_money_is_exact_and_half_up(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "x double")
    r = df.agg(money.money_sum("x").alias("s"), money.money_mean("x").alias("m")).first()
    assert r["s"] == 0.3 and abs(r["m"] - 0.15) < 1e-15
    gbp = spark.range(1).select(money.round_cents(F.lit(6.50).cast("decimal(18,2)") * F.lit(0.79).cast("decimal(18,6)")).alias("p"))
    assert float(gbp.first()["p"]) == 5.14
    empty = df.where("x is null").agg(money.money_mean("x").alias("m")).first()
    assert empty["m"] is None


def test_segments_first_match_wins(spark):
    df = spark.createDataFrame(
        [(0, False, 0.0), (None, False, None), (2, True, 500.0), (2, True, 499.99), (1, False, 10_000.0)],
        "n long, rep boolean, rev double",
    )
    got = [r[0] for r in df.select(segments.customer_segment(F.col("n"), F.col("rep"), F.col("rev"))).collect()]
    assert got == ["no_orders", "no_orders", "high_value", "repeat", "one_time"]


def test_default_nulls_keeps_types(spark):
    df = spark.createDataFrame([(None, None, date(2023, 1, 1))], "a long, b boolean, c date")
    out = segments.default_nulls(df, {"a": 0, "b": False})
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in df.schema]
    assert tuple(out.first()) == (0, False, date(2023, 1, 1))

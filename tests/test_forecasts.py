"""Forecasts against the orders that came later, and their inputs against hand-worked rows."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from helpers import data_root, spark_rows
from pyspark.sql import functions as F

from orderlake.plans import forecasts, reports
from orderlake.plans.staged import staged_all
from orderlake.sources.extracts import read_rates


def test_customer_history_by_hand(spark):
    day = lambda d: datetime(2023, 1, d)
    orders = spark.createDataFrame(
        [
            ("o1", "a", "AUD", "delivered", day(2)),
            ("o1", "a", "AUD", "delivered", day(2)),  # repeated
            ("o2", "a", "USD", "delivered", day(3)),
            ("o3", "a", "USD", "cancelled", day(3)),
            ("o4", "a", "USD", "delivered", day(20)),  # too late
            ("o5", "b", "XXX", "delivered", day(4)),  # no rate
        ],
        "order_id string, customer_id string, currency string, status string, placed_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [("l1", "o1", 3.0), ("l1", "o1", 3.0), ("l2", "o1", 1.0), ("l5", "o5", 9.0)],
        "order_line_id string, order_id string, line_total double",
    )
    customers = spark.createDataFrame(
        [("a", datetime(2000, 1, 1)), ("b", day(6)), ("c", day(9)), ("d", day(11))],
        "customer_id string, registered_at timestamp_ntz",
    )
    rates = spark.createDataFrame([("AUD", 2.0), ("USD", 1.0)], "currency string, rate_from_usd double")
    history = forecasts.customer_history(orders, lines, customers, rates, "2023-01-10 00:00:00")
    assert sorted(spark_rows(history)) == [("a", 2, 2.0, 8.0), ("b", 1, 0.0, 4.0), ("c", 0, 0.0, 1.0)]
    empty = forecasts.expected_revenue(history.limit(0), 30)
    assert spark_rows(empty) == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lifetime_value_meets_later_revenue(spark, scale):
    source, as_of, days = f"{data_root()}/{scale}", "2023-11-01 00:00:00", 90
    value = forecasts.customer_lifetime_value(spark, source, as_of, days).toPandas().set_index("customer_id")
    s = staged_all(spark, source, ["orders", "order_lines", "customers"])
    later = s["orders"].where(F.col("placed_at") >= F.lit(as_of).cast("timestamp_ntz"))
    later = later.where(F.col("placed_at") < F.timestamp_add("DAY", F.lit(days), F.lit(as_of).cast("timestamp_ntz")))
    actual = forecasts.customer_history(later, s["order_lines"], s["customers"], read_rates(spark, source), "2030-01-01 00:00:00")
    value["actual"] = actual.toPandas().set_index("customer_id")["revenue_usd"]
    expected = value["expected_revenue_usd"]
    assert expected.map(math.isfinite).all() and (expected >= 0).all()
    assert value["actual"].sum() / 3 < expected.sum() < value["actual"].sum() * 3
    best = value.sort_values("expected_revenue_usd", ascending=False).head(len(value) // 2)
    assert best["actual"].sum() > value["actual"].sum() / 2


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_meets_later_sales(spark, scale):
    source, as_of = f"{data_root()}/{scale}", "2023-10-01"
    forecast = forecasts.product_demand_forecast(spark, source, as_of).toPandas().set_index("product_id")
    sales = reports.product_sales_daily(spark, source).where("sale_date >= '2023-10-01' AND sale_date < '2023-10-29'")
    sold = sales.groupBy("product_id").agg(F.sum("units").alias("units")).toPandas().set_index("product_id")["units"]
    actual = sold.reindex(forecast.index).fillna(0)
    assert forecast.index.is_unique and (forecast["expected_units"] >= 0).all()
    plain = (forecast["recent_units"] - actual).abs().sum()
    assert (forecast["expected_units"] - actual).abs().sum() <= plain * 1.25

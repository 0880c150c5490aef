"""Churn propensity: how likely each customer is to place no further order, learned from earlier behaviour.

Features are recency, frequency and value of a customer's orders up to a
cutoff, plus tenure and cancellations, all computed with Spark aggregates.
A logistic regression (Spark MLlib, distributed training) learns from an
earlier cutoff, one horizon before the scoring time, with the label "no
order within the horizon after the cutoff"; it then scores every customer
with orders at the scoring time. Held-out customers (a fixed hash split)
measure the model; ``churn_model_quality`` reports it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import days_between
from orderlake.functions.money import cents
from orderlake.operators import models as m
from orderlake.operators.joins import broadcast_rates
from orderlake.plans.staged import staged_all
from orderlake.session import ensure_checkpoint_dir
from orderlake.sources.extracts import read_rates

HORIZON_DAYS = 90
FEATURES = [
    "recency_days",
    "orders",
    "delivered_orders",
    "cancelled_share",
    "revenue_usd",
    "avg_order_value_usd",
    "active_span_days",
    "tenure_days",
]
HOLDOUT_SHARE = 0.2


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def customer_features(orders: DataFrame, lines: DataFrame, customers: DataFrame, rates: DataFrame | None, cutoff: str) -> DataFrame:
    """One row per known customer with an order at or before ``cutoff``: the model's features.

    Revenue is converted to USD with the rate table when given, so customers
    of different countries are comparable; a currency without a rate has no
    value. Exact repeats of an order row count once.
    """
    t = _ts(cutoff)
    placed = orders.where(F.col("placed_at") <= t).distinct()  # a repeated row is the same order
    totals = m.order_totals(lines).select("order_id", "order_total")
    per_order = placed.join(totals, "order_id", "left")
    if rates is not None:
        rate = rates.select("currency", F.col("rate_from_usd").alias("_rate")).distinct()
        per_order = per_order.join(broadcast_rates(rate), "currency", "left")
        value = cents("order_total").cast("double") / F.col("_rate")
    else:
        value = cents("order_total").cast("double")
    delivered = F.col("status") == m.DELIVERED
    agg = per_order.groupBy("customer_id").agg(
        F.max("placed_at").alias("last_order_at"),
        F.min("placed_at").alias("first_order_at"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.when(delivered, F.lit(1))).alias("delivered_orders"),
        F.count(F.when(F.col("status") == m.CANCELLED, F.lit(1))).alias("cancelled_rows"),
        F.count(F.lit(1)).alias("order_rows"),
        F.sum(F.when(delivered, value)).alias("revenue_usd"),
        F.avg(F.when(delivered, value)).alias("avg_order_value_usd"),
    )
    registered = customers.groupBy("customer_id").agg(F.min("registered_at").alias("registered_at"))
    known = agg.join(registered, "customer_id")
    return known.select(
        "customer_id",
        days_between("last_order_at", t).cast("double").alias("recency_days"),
        F.col("orders").cast("double").alias("orders"),
        F.col("delivered_orders").cast("double").alias("delivered_orders"),
        (F.col("cancelled_rows") / F.col("order_rows")).alias("cancelled_share"),
        F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"),
        F.coalesce("avg_order_value_usd", F.lit(0.0)).alias("avg_order_value_usd"),
        days_between("first_order_at", "last_order_at").cast("double").alias("active_span_days"),
        F.greatest(days_between("registered_at", t), F.lit(0)).cast("double").alias("tenure_days"),
    )


def churn_labels(orders: DataFrame, cutoff: str, horizon_days: int) -> DataFrame:
    """customer_id of customers who ordered within ``horizon_days`` after ``cutoff``."""
    t = _ts(cutoff)
    end = F.timestamp_add("DAY", F.lit(horizon_days), t)
    return orders.where((F.col("placed_at") > t) & (F.col("placed_at") <= end)).select("customer_id").distinct()


def _shift(ts: str, days: int) -> str:
    return (datetime.fromisoformat(ts) - timedelta(days=days)).isoformat(sep=" ")


def latest_order_time(orders: DataFrame) -> str:
    """The newest placed_at, as text (one aggregate)."""
    newest = orders.agg(F.max("placed_at")).first()[0]
    return newest.isoformat(sep=" ")


def _holdout() -> Column:
    return (F.abs(F.xxhash64("customer_id")) % 100) < int(HOLDOUT_SHARE * 100)


def training_set(orders, lines, customers, rates, as_of: str, horizon_days: int) -> DataFrame:
    cutoff = _shift(as_of, horizon_days)
    features = customer_features(orders, lines, customers, rates, cutoff)
    returned = churn_labels(orders, cutoff, horizon_days).withColumn("_returned", F.lit(1))
    return features.join(returned, "customer_id", "left").withColumn(
        "label", F.when(F.col("_returned").isNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    ).drop("_returned")


def fit_churn_model(train: DataFrame) -> PipelineModel:
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def churn_probability(model: PipelineModel) -> Column:
    """The fitted model's probability of churn as a plain Spark expression over the feature columns.

    Standardisation and the logistic function are written out from the
    model's means, deviations, coefficients and intercept, so scoring runs in
    generated code and ships no model object to the executors.
    """
    scaler, logistic = model.stages[1], model.stages[2]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    weights, intercept = logistic.coefficients.toArray(), float(logistic.intercept)
    margin = F.lit(intercept)
    for name, mu, sigma, w in zip(FEATURES, mean, std, weights):
        if sigma > 0:
            margin = margin + F.lit(float(w)) * (F.col(name) - F.lit(float(mu))) / F.lit(float(sigma))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def _inputs(spark: SparkSession, source_dir: str):
    s = staged_all(spark, source_dir, ["orders", "order_lines", "customers"])
    orders = s["orders"].where(F.col("customer_id").isNotNull())
    return orders, s["order_lines"], s["customers"], read_rates(spark, source_dir)


def churn_model_quality(
    spark: SparkSession, source_dir: str, as_of: str | None = None, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """One row: the churn model's area under the ROC curve on held-out customers, and both set sizes.

    A run whose area is near 0.5 scores no better than chance and should not
    be used to target retention work.
    """
    q = churn_model_metrics(spark, source_dir, as_of, horizon_days)
    return spark.createDataFrame(
        [(q["as_of"], horizon_days, q["auc"], int(q["train_rows"]), int(q["holdout_rows"]))],
        "as_of string, horizon_days int, holdout_auc double, train_customers bigint, holdout_customers bigint",
    ).withColumn("as_of", F.col("as_of").cast("timestamp_ntz"))


def churn_model_metrics(
    spark: SparkSession, source_dir: str, as_of: str | None = None, horizon_days: int = HORIZON_DAYS
) -> dict:
    """Area under the ROC curve on held-out customers, with the sizes of both sets."""
    ensure_checkpoint_dir(spark)
    orders, lines, customers, rates = _inputs(spark, source_dir)
    as_of = as_of or latest_order_time(orders)
    data = training_set(orders, lines, customers, rates, as_of, horizon_days).checkpoint()
    train, held = data.where(~_holdout()), data.where(_holdout())
    model = fit_churn_model(train)
    scored = held.select("label", churn_probability(model).alias("rawPrediction"))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    return {"as_of": as_of, "auc": auc, "train_rows": float(train.count()), "holdout_rows": float(held.count())}


def churn_propensity(
    spark: SparkSession, source_dir: str, as_of: str | None = None, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Every customer with orders at ``as_of`` (default: the newest order time) scored for churn.

    churn_probability is the model's probability of no order within
    ``horizon_days``; churn_risk buckets it into high (>= 0.7), medium (>= 0.4) or low.
    """
    ensure_checkpoint_dir(spark)
    orders, lines, customers, rates = _inputs(spark, source_dir)
    as_of = as_of or latest_order_time(orders)
    train = training_set(orders, lines, customers, rates, as_of, horizon_days).checkpoint()
    model = fit_churn_model(train)
    current = customer_features(orders, lines, customers, rates, as_of)
    scored = current.withColumn("churn_probability", churn_probability(model))
    p = F.col("churn_probability")
    return scored.select(
        "customer_id",
        _ts(as_of).alias("as_of"),
        F.col("recency_days").cast("bigint").alias("recency_days"),
        F.col("orders").cast("bigint").alias("orders"),
        F.round("revenue_usd", 2).alias("revenue_usd"),
        F.col("tenure_days").cast("bigint").alias("tenure_days"),
        p.alias("churn_probability"),
        F.when(p >= 0.7, F.lit("high")).when(p >= 0.4, F.lit("medium")).otherwise(F.lit("low")).alias("churn_risk"),
    )

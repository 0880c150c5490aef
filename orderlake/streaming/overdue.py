"""Alerts for orders still unpaid some hours after they were placed, while orders and payments stream in.

Spark keeps a row per order in the stream's state: the order's last row to arrive, its
earliest payment and the latest time seen. Each micro-batch stores the rows that it
changed, and a reader takes the newest of each order. So a batch costs what it brings, not
what came before, and an alert is gone as soon as a payment in time or a cancellation arrives, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.models import CANCELLED
from orderlake.session import job_dir
from orderlake.streaming.sources import BATCH, entity_stream

STATE = """order_id string, latest timestamp_ntz, first_paid_at timestamp_ntz,
    last_row struct<arrived: struct<file_modification_time: timestamp, file_path: string, row_index: bigint>,
                    customer_id: string, status: string, placed_at: timestamp_ntz>"""


def payment_states(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id: its last row, its first payment and the latest time seen on either."""
    arrived = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index").alias("arrived")
    last_row = F.struct(arrived, "customer_id", F.lower("status").alias("status"), "placed_at").alias("last_row")
    placed = orders.select("order_id", last_row, F.col("placed_at").alias("latest"))
    paid = payments.select("order_id", "paid_at", F.col("paid_at").alias("latest"))
    return placed.unionByName(paid, allowMissingColumns=True).groupBy("order_id").agg(
        F.max("latest").alias("latest"), F.min("paid_at").alias("first_paid_at"), F.max("last_row").alias("last_row")
    )


def start_overdue_payments(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume, with the same ``state_dir``) the stream behind the alerts."""
    spark.createDataFrame([], STATE).write.mode("overwrite").parquet(f"{state_dir}/orders/{BATCH}=-1")
    changed = payment_states(*[entity_stream(spark, source_dir, e, max_files_per_trigger) for e in ("orders", "payments")])
    writer = (
        changed.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch: df.write.mode("overwrite").parquet(f"{state_dir}/orders/{BATCH}={batch}"))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, state_dir: str, hours: int = 4) -> DataFrame:
    """The orders that are overdue by all that has arrived: ``order_id, customer_id, placed_at, due_at``.

    An order is due ``hours`` after it was placed. The present is the latest time in any row.
    """
    stored = spark.read.schema(f"{STATE}, {BATCH} long").parquet(f"{state_dir}/orders")
    newest = stored.groupBy("order_id").agg(F.max_by(F.struct("latest", "first_paid_at", "last_row"), BATCH).alias("o")).select("order_id", "o.*")
    now = stored.agg(F.max("latest").alias("now"))
    due = newest.select("order_id", "last_row.customer_id", "last_row.placed_at", "last_row.status", "first_paid_at").withColumn(
        "due_at", F.col("placed_at") + F.make_dt_interval(hours=F.lit(hours))
    )
    unpaid = F.col("first_paid_at").isNull() | (F.col("first_paid_at") > F.col("due_at"))
    open_orders = due.where(unpaid & ~F.col("status").eqNullSafe(CANCELLED))
    # One row, the present, joined to every order.
    return open_orders.join(F.broadcast(now), F.col("due_at") < F.col("now")).select("order_id", "customer_id", "placed_at", "due_at")


def overdue_payment_alerts(spark: SparkSession, source_dir: str, hours: int = 4, state_dir: str | None = None) -> DataFrame:
    """Take in all orders and payments that have arrived; return the alerts.

    Goes on from the last run over the same source, unless given another ``state_dir``.
    """
    state_dir = (state_dir or job_dir(spark, "overdue_payment_alerts", source_dir)).rstrip("/")
    start_overdue_payments(spark, source_dir, state_dir).awaitTermination()
    return read_alerts(spark, state_dir, hours)

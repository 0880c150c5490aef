"""Reconcile payments against their order lines while both stream in, in either order.

Payments and lines arrive as one tagged stream. Each micro-batch stores its
rows (partition = batch id), then recomputes the reconciliation of every
payment in the order-id buckets the batch touched, from all stored rows, and
replaces those bucket partitions. Every stored payment keeps a row there with
a ``flagged`` mark, so a payment whose lines arrive later is rewritten as
reconciled. The result is the flagged rows: exactly what the batch report
gives over the complete tables. A replayed batch rewrites the same buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from orderlake.functions.money import CENTS
from orderlake.operators import staging as stg
from orderlake.schemas import ENTITY_SCHEMAS
from orderlake.session import job_dir
from orderlake.streaming.sources import entity_rows, entity_stream, read_state, save_batch, tagged_union

ENTITIES = ("payments", "order_lines")
BUCKET = "bucket"
DEFAULT_BUCKETS = 256
RESULT_SCHEMA = StructType(
    [
        StructField("payment_id", StringType()),
        StructField("order_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("lines_total", DoubleType()),
        StructField("difference", DoubleType()),
    ]
)
STORED_SCHEMA = StructType(RESULT_SCHEMA.fields + [StructField("flagged", BooleanType()), StructField(BUCKET, IntegerType())])


def order_bucket(order_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(order_id, F.lit(""))), F.lit(buckets)).cast("int")


def reconcile(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Every payment with its order's exact line total, difference and whether it is flagged."""
    sums = lines.groupBy(F.col("order_id").alias("_order_id")).agg(F.sum(F.col("line_total").cast(CENTS)).alias("_sum"))
    joined = payments.join(sums, payments["order_id"] == F.col("_order_id"), "left")
    amount = F.col("amount").cast(CENTS)
    flagged = F.col("_order_id").isNull() | amount.isNull() | ~amount.eqNullSafe(F.col("_sum"))
    return joined.select(
        "payment_id",
        "order_id",
        "amount",
        F.col("_sum").cast("double").alias("lines_total"),
        (amount - F.col("_sum")).cast("double").alias("difference"),
        flagged.alias("flagged"),
    )


def refresh_buckets(batch: DataFrame, batch_id: int, state_dir: str, buckets: int) -> None:
    spark = batch.sparkSession
    for entity in ENTITIES:
        save_batch(entity_rows(batch, entity), state_dir, entity, batch_id, ENTITY_SCHEMAS[entity])
    touched = batch.select(order_bucket(F.col("order_id"), buckets).alias(BUCKET)).distinct()
    state = {e: read_state(spark, state_dir, e, ENTITY_SCHEMAS[e], batch_id) for e in ENTITIES}

    def in_touched(df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, order_bucket(F.col("order_id"), buckets)).join(F.broadcast(touched), BUCKET, "left_semi")

    payments = in_touched(stg.stg_payments(state["payments"]))
    lines = in_touched(stg.stg_order_lines(state["order_lines"]))
    result = reconcile(payments.drop(BUCKET), lines.drop(BUCKET)).withColumn(BUCKET, order_bucket(F.col("order_id"), buckets))
    (
        result.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(f"{state_dir}/reconciled")
    )


def read_reconciliation(spark: SparkSession, state_dir: str) -> DataFrame:
    """The payments currently flagged by the stream."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{state_dir}/reconciled")
    return stored.where(F.col("flagged")).select(*RESULT_SCHEMA.fieldNames())


def start_payment_reconciliation(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume, with the same ``state_dir``) the reconciliation stream."""
    spark.createDataFrame([], STORED_SCHEMA).write.mode("append").partitionBy(BUCKET).parquet(f"{state_dir}/reconciled")
    stream = tagged_union({e: entity_stream(spark, source_dir, e, max_files_per_trigger) for e in ENTITIES})
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: refresh_buckets(batch, batch_id, state_dir, buckets)
    ).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_payment_reconciliation(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the reconciliation stream over everything that has arrived; return the flagged payments.

    Goes on from the last run over the same source, unless given another ``state_dir``.
    """
    state_dir = (state_dir or job_dir(spark, "stream_payment_reconciliation", source_dir)).rstrip("/")
    start_payment_reconciliation(spark, source_dir, state_dir).awaitTermination()
    return read_reconciliation(spark, state_dir)

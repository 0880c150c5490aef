"""Keep the daily sales mart current while orders, lines and customers arrive as streams.

One streaming query reads the three extracts as one tagged stream. Each
micro-batch

1. stores its raw rows per entity under the state folder (partition = batch id);
2. finds the days it touches: days of its orders, of the stored orders of its
   lines, and of the stored orders of its customers (a customer row arriving
   late repeats or fills that customer's orders);
3. recomputes the mart for exactly those days from the stored rows with the
   same operators as the batch mart, and replaces those day partitions.

Rows only ever add to a day, so a day's partition is always rewritten with
its complete rows. A replayed batch rewrites the same partitions with the
same rows, so restarts neither lose nor double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderlake.operators import models as m
from orderlake.operators import staging as stg
from orderlake.schemas import ENTITY_SCHEMAS
from orderlake.session import job_dir
from orderlake.streaming.sources import entity_rows, entity_stream, read_state, save_batch, tagged_union

ENTITIES = ("orders", "order_lines", "customers")
DAY = "day"
MART_SCHEMA = StructType(
    [
        StructField("date", TimestampNTZType()),
        StructField("country", StringType()),
        StructField("currency", StringType()),
        StructField("primary_category", StringType()),
        StructField("total_orders", LongType()),
        StructField("total_revenue", DoubleType()),
        StructField("avg_order_value", DoubleType()),
        StructField("total_items_sold", LongType()),
        StructField("avg_days_to_deliver", DoubleType()),
    ]
)


def read_mart(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current daily mart kept by the stream."""
    schema = StructType(MART_SCHEMA.fields + [StructField(DAY, DateType())])
    return spark.read.schema(schema).parquet(f"{state_dir}/mart").select(*MART_SCHEMA.fieldNames())


def refresh_days(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Store one micro-batch and rewrite the mart days it touches."""
    spark = batch.sparkSession
    for entity in ENTITIES:
        save_batch(entity_rows(batch, entity), state_dir, entity, batch_id, ENTITY_SCHEMAS[entity])
    state = {e: read_state(spark, state_dir, e, ENTITY_SCHEMAS[e], batch_id) for e in ENTITIES}
    orders = stg.stg_orders(state["orders"]).withColumn(DAY, F.col("placed_at").cast("date"))
    new_orders = stg.stg_orders(entity_rows(batch, "orders")).select(F.col("placed_at").cast("date").alias(DAY))
    new_line_orders = entity_rows(batch, "order_lines").select("order_id")
    new_customers = entity_rows(batch, "customers").select("customer_id")
    # The day list costs a pass over the stored orders: keep it until the batch is written.
    touched = (
        new_orders.unionByName(orders.join(new_line_orders, "order_id", "left_semi").select(DAY))
        .unionByName(orders.join(new_customers, "customer_id", "left_semi").select(DAY))
        .distinct()
        .cache()
    )
    day_orders = orders.join(touched, DAY, "left_semi")
    lines = stg.stg_order_lines(state["order_lines"]).join(day_orders.select("order_id"), "order_id", "left_semi")
    customers = stg.stg_customers(state["customers"]).join(day_orders.select("customer_id"), "customer_id", "left_semi")
    fct = m.fct_orders_from_staged(day_orders.drop(DAY), lines, customers)
    mart = m.mart_sales_daily(fct).withColumn(DAY, F.col("date").cast("date"))
    try:
        (
            mart.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .parquet(f"{state_dir}/mart")
        )
    finally:
        touched.unpersist()


def start_sales_daily(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume, with the same ``state_dir``) the stream that maintains the daily mart."""
    spark.createDataFrame([], StructType(MART_SCHEMA.fields + [StructField(DAY, DateType())])).write.mode(
        "append"
    ).partitionBy(DAY).parquet(f"{state_dir}/mart")
    stream = tagged_union({e: entity_stream(spark, source_dir, e, max_files_per_trigger) for e in ENTITIES})
    writer = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: refresh_days(batch, batch_id, state_dir))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_sales_daily(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the daily-mart stream over everything that has arrived; return the mart.

    Goes on from the last run over the same source, unless given another ``state_dir``.
    """
    state_dir = (state_dir or job_dir(spark, "stream_sales_daily", source_dir)).rstrip("/")
    start_sales_daily(spark, source_dir, state_dir).awaitTermination()
    return read_mart(spark, state_dir)

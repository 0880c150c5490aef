"""Stream the orders extract into the raw orders table, exactly once.

The file sink and the query checkpoint record which input files and which
output files belong to each micro-batch, so stopping and restarting the job
at any point neither loses nor doubles rows. Late rows, repeats and status
corrections are appended as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.session import job_dir
from orderlake.sources.extracts import normalize_raw
from orderlake.sources.tables import ensure_namespace, qualified_name
from orderlake.streaming.sources import entity_stream

RAW_NAMESPACE = "RAW"


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    entity: str = "orders",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending the entity's extract (upper-case columns) to the Parquet table at ``table_dir``.

    Reusing ``checkpoint_dir`` resumes where the last run stopped.
    """
    stream = normalize_raw(entity_stream(spark, source_dir, entity, max_files_per_trigger))
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed content of a streamed table (only files the sink committed)."""
    return spark.read.parquet(table_dir)


def register_table(spark: SparkSession, table_dir: str, name: str, namespace: str) -> str:
    """Point the catalog table ``NAMESPACE.NAME`` at a streamed folder (the data stays where it is)."""
    ensure_namespace(spark, namespace)
    qualified = qualified_name(name, namespace)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(qualified, path=table_dir, source="parquet")
    return qualified


def stream_ingest_orders(
    spark: SparkSession, source_dir: str, run_dir: str | None = None, namespace: str = RAW_NAMESPACE
) -> DataFrame:
    """Ingest the orders extract as a stream into the raw ORDERS table; return its content.

    ``run_dir`` holds the table's files and the checkpoint; running again with
    the same folder goes on from the last run. Without it the source has a
    folder of its own under the shared checkpoint folder. ``RAW.ORDERS``, which
    the models read, then points at the streamed table; a batch load points it
    at its own files again and leaves the stream's alone.
    """
    run_dir = (run_dir or job_dir(spark, "stream_ingest_orders", source_dir)).rstrip("/")
    table_dir, checkpoint = f"{run_dir}/ORDERS", f"{run_dir}/_checkpoint"
    query = start_ingest(spark, source_dir, table_dir, checkpoint)
    query.awaitTermination()
    return spark.table(register_table(spark, table_dir, "ORDERS", namespace))


# The ingested table's content, as SQL over the extract.
STREAM_INGEST_ORDERS_SQL = """
SELECT order_id AS ORDER_ID, customer_id AS CUSTOMER_ID, country AS COUNTRY, currency AS CURRENCY,
       status AS STATUS, placed_at AS PLACED_AT, delivered_at AS DELIVERED_AT
FROM shop_orders"""

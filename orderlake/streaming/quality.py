"""Running failure counts of the row-level staging tests while orders, lines and payments stream in.

Each staged row becomes test events: one per NULL in a not-null column, one
per value of a unique column, one per value outside an accepted list. A
streaming aggregate counts the events of each (model, test, column, value) in
Spark's state store; tasks count first, so a hot value is one small number per
task. Each micro-batch stores the changed counts that are failures (values of
unique columns seen twice or more, and all other events) under its batch id, so
a replayed batch replaces its own. A report takes each value's newest count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlake.operators import checks
from orderlake.operators import staging as stg
from orderlake.plans.quality import ACCEPTED_VALUES, NOT_NULL_COLUMNS, UNIQUE_COLUMNS
from orderlake.plans.refresh import DEFAULT_SUITE, suite_sql
from orderlake.plans.staged import STAGING_CTES, with_ctes
from orderlake.session import job_dir
from orderlake.streaming.sources import BATCH, entity_stream

MODELS = {"stg_orders": "orders", "stg_order_lines": "order_lines", "stg_payments": "payments"}
EVENT_KEY = ["model", "test", "column", "value"]
COUNT_SCHEMA = StructType([*[StructField(c, StringType()) for c in EVENT_KEY], StructField("rows", LongType())])


def tests_for(model: str) -> list[tuple[str, str, str]]:
    """The (model, test, column) row-level tests declared for a staging model."""
    out = [(model, "unique", c) for c in UNIQUE_COLUMNS.get(model, [])]
    out += [(model, "not_null", c) for c in NOT_NULL_COLUMNS.get(model, [])]
    out += [(model, "accepted_values", c) for c in ACCEPTED_VALUES.get(model, {})]
    return out


STREAMED_TESTS = [t for model in MODELS for t in tests_for(model)]
_ACCEPTED = {(model, c): values for model, cols in ACCEPTED_VALUES.items() for c, values in cols.items()}


def failing(counts: DataFrame) -> DataFrame:
    """The event counts that are failures: a value of a unique column fails from its second row on."""
    return counts.where((F.col("test") != "unique") | (F.col("rows") > 1))


def save_failing(counts: DataFrame, batch_id: int, state_dir: str) -> None:
    failing(counts).write.mode("overwrite").parquet(f"{state_dir}/failing/{BATCH}={batch_id}")


def read_failures(spark: SparkSession, state_dir: str) -> DataFrame:
    """Failures per test: rows for not_null, distinct values for the others."""
    newest = spark.read.schema(COUNT_SCHEMA).parquet(f"{state_dir}/failing").groupBy(*EVENT_KEY).agg(F.max("rows").alias("rows"))
    failures = F.sum(F.when(F.col("test") == "not_null", F.col("rows")).otherwise(F.lit(1)))
    return newest.groupBy("model", "test", "column").agg(failures.alias("failures"))


def start_quality_counts(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume, with the same ``state_dir``) the running test counts."""
    spark.createDataFrame([], COUNT_SCHEMA).write.mode("overwrite").parquet(f"{state_dir}/failing/{BATCH}=-1")
    events = None
    for model, entity in MODELS.items():
        staged = stg.STAGERS[entity](entity_stream(spark, source_dir, entity, max_files_per_trigger))
        e = checks.check_events(staged, model, [(t, c, _ACCEPTED.get((model, c))) for _, t, c in tests_for(model)])
        events = e if events is None else events.unionByName(e)
    counts = events.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("rows"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: save_failing(df, batch_id, state_dir))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quality_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per streamed test: model, test, column, failures and pass/fail."""
    tests = spark.createDataFrame(
        [(i, *t) for i, t in enumerate(STREAMED_TESTS)], "position int, model string, test string, column string"
    )
    totals = read_failures(spark, state_dir)
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return (
        tests.join(totals, ["model", "test", "column"], "left")
        .select("model", "test", "column", failures.alias("failures"), "position")
        .select(
            "model",
            "test",
            "column",
            "failures",
            F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def stream_quality_counts(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the test-count stream over everything that has arrived; return the counts.

    Goes on from the last run over the same source, unless given another ``state_dir``.
    """
    state_dir = (state_dir or job_dir(spark, "stream_quality_counts", source_dir)).rstrip("/")
    start_quality_counts(spark, source_dir, state_dir).awaitTermination()
    return quality_report(spark, state_dir)


# What the counts are once every row has arrived, as SQL over the extracts.
STREAM_QUALITY_COUNTS_SQL = with_ctes(
    STAGING_CTES, suite_sql([t for t in DEFAULT_SUITE if (t[0], t[1], t[2]) in set(STREAMED_TESTS)])
)

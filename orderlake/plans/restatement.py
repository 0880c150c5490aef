"""How far repeated and superseded rows distort the monthly sales.

The extracts are reduced to each key's current row, all models are built on the
reduced tables in namespaces of their own, and both daily marts are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import truncate_date
from orderlake.functions.money import cents
from orderlake.plans.marts import build_mart_sales_daily
from orderlake.plans.refresh import RAW_NAMESPACE, build_models, model_table, store_raw
from orderlake.sources.extracts import read_extracts
from orderlake.sources.tables import stored

PREFIX = "RESTATED_"

# Where a row of a file scan stands: its file, as a digest of the path, and its number there.
PLACE = ["xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"]


def current_rows(extract: DataFrame) -> DataFrame:
    """The last row of each key (the first column) of a file scan, whose rows stand in arrival order.

    All rows of a key must be in one file. Only the places of superseded rows are looked for and
    left out, so that the rows themselves stay where they are read unless very many are superseded.
    """
    left_out = stored(superseded(extract), "restatement")
    return extract.selectExpr("*", *PLACE).join(left_out, ["_file", "_row"], "left_anti").select(*extract.columns)


def superseded(extract: DataFrame) -> DataFrame:
    """The places (``PLACE``) of all rows but the last of each key; 64-bit digests first tell which keys may repeat."""
    key = extract.columns[0]
    keys = extract.selectExpr(f"`{key}` AS key", f"xxhash64(`{key}`) AS digest", *PLACE)
    repeated = stored(keys.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"), "restatement")
    newest_first = Window.partitionBy("key").orderBy(F.desc("_row"))
    return (
        keys.join(repeated, "digest", "left_semi")
        .withColumn("age", F.row_number().over(newest_first))
        .where("age > 1")
        .select("_file", "_row")
    )


def monthly_difference(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Orders and revenue per month and currency in two daily marts, and the first's revenue beyond the second's."""
    sides = {"reported": reported, "restated": restated}

    def figures(side: str) -> DataFrame:
        columns = [truncate_date("date", "month").alias("month"), "currency"]
        for name in sides:
            own = name == side
            columns.append((F.col("total_orders") if own else F.lit(0)).cast("bigint").alias(f"{name}_orders"))
            columns.append(cents("total_revenue" if own else F.lit(0)).alias(f"{name}_revenue"))
        return sides[side].select(*columns)

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0))

    sums = figures("reported").unionByName(figures("restated")).groupBy("month", "currency").agg(
        total("reported_orders").alias("reported_orders"),
        total("restated_orders").alias("restated_orders"),
        total("reported_revenue").alias("reported"),
        total("restated_revenue").alias("restated"),
    )
    return sums.select(
        "month",
        "currency",
        "reported_orders",
        "restated_orders",
        F.col("reported").cast("double").alias("reported_revenue"),
        F.col("restated").cast("double").alias("restated_revenue"),
        (F.col("reported") - F.col("restated")).cast("double").alias("overstatement"),
    )


def sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales as reported, and as they are when every key counts once with its latest row.

    The reduced tables and their ten models stay in the ``RESTATED_`` namespaces;
    the raw tables and the models on them are left as they are.
    """
    reduced = {entity: current_rows(df) for entity, df in read_extracts(spark, source_dir).items()}
    store_raw(spark, reduced, PREFIX + RAW_NAMESPACE)
    build_models(spark, PREFIX + RAW_NAMESPACE, PREFIX)
    return monthly_difference(build_mart_sales_daily(spark, source_dir), model_table(spark, "mart_sales_daily", PREFIX))

"""Bring the stored marts up to date with a delivery of new rows instead of rebuilding them.

A delivery touches customers: those it lists, and those of every order that it adds, corrects or
gives lines. Their fact and dimension rows are worked out again from all of their rows; the rest is
carried over. Of the daily mart only groups with changed fact rows are summed again.

The fact table is replaced last. Until then the changes can be found again, so a run that was
stopped is simply repeated, and a delivery applied twice changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators import models as m
from orderlake.operators.staging import STAGERS
from orderlake.plans.marts import MARTS_NAMESPACE
from orderlake.sources.extracts import read_extracts
from orderlake.sources.tables import read_source, stored, write_table

ENTITIES = ["customers", "orders", "order_lines"]
MARTS = ["dim_customers", "mart_sales_daily", "fct_orders"]  # in the order in which they are replaced
DAILY_KEYS = ["date", "country", "currency", "primary_category"]


def matching(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose values in the columns of ``keys`` are among them (``left_anti``: are not); NULLs are equal."""
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in keys.columns])
    return rows.join(keys.select(*[F.col(c).alias(f"its_{c}") for c in keys.columns]), same, how)


def is_delivered(extract: DataFrame, percent: int) -> Column:
    """Whether a row of a file scan is among the last ``percent`` of its rows, rounded down.

    Rows arrived in the order their files were written (files of one moment by path), then by
    position. Only the place of the first delivered row comes to the driver.
    """
    written, path = F.unix_micros(F.col("_metadata.file_modification_time")), F.col("_metadata.file_path")
    files = extract.groupBy(written.alias("written"), path.alias("path")).agg(F.count(F.lit(1)).alias("n"))
    # One row per file.
    ahead = Window.orderBy("written", "path").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    start = F.sum("n").over(everything) - F.floor(F.sum("n").over(everything) * F.lit(percent) / 100)
    placed = files.select("written", "path", "n", (start - F.coalesce(F.sum("n").over(ahead), F.lit(0))).alias("row"))
    first = placed.where("row >= 0 AND row < n").first()
    if first is None:
        return F.lit(False)
    place = F.struct(written, path, F.col("_metadata.row_index"))
    return place >= F.struct(F.lit(first["written"]).cast("bigint"), F.lit(first["path"]), F.lit(first["row"]).cast("bigint"))


def touched_customers(rows: dict[str, DataFrame], delivery: dict[str, DataFrame]) -> DataFrame:
    """Ids of the customers whose figures a delivery may change; ``rows`` has all staged rows, delivered ones too."""
    order_ids = delivery["orders"].select("order_id").union(delivery["order_lines"].select("order_id")).distinct()
    ordering = matching(rows["orders"], order_ids).select("customer_id")
    return ordering.union(delivery["customers"].select("customer_id")).distinct()


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows with ``copies``: how many more ``after`` has than ``before``, or fewer if negative."""
    signed = before.withColumn("copies", F.lit(-1)).unionByName(after.withColumn("copies", F.lit(1)))
    return signed.groupBy(*before.columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")


def update_marts(
    spark: SparkSession, rows: dict[str, DataFrame], delivery: dict[str, DataFrame], namespace: str = MARTS_NAMESPACE
) -> DataFrame:
    """Update the three stored marts; one row per mart with its rows before and after, removed and added.

    ``rows`` are all staged customers, orders and order lines, ``delivery`` the new ones among
    them. The marts hold at least all that was loaded earlier. A changed row counts as removed and added.
    """
    marts = {mart: read_source(spark, namespace, mart) for mart in MARTS}
    customers = stored(touched_customers(rows, delivery), "incremental")
    orders = stored(matching(rows["orders"], customers), "incremental")
    lines = matching(rows["order_lines"], orders.select("order_id").distinct())
    again = m.order_models(orders, lines, matching(rows["customers"], customers), keep=lambda df: stored(df, "incremental"))

    changes, updated = {}, {}
    for mart in ("fct_orders", "dim_customers"):
        changes[mart] = stored(changed_rows(matching(marts[mart], customers), again[mart]), "incremental")
        updated[mart] = matching(marts[mart], customers, "left_anti").unionByName(again[mart])
    sold = m.delivered_only(changes["fct_orders"]).withColumnRenamed("placed_date", "date")
    groups = stored(sold.select(*DAILY_KEYS).distinct(), "incremental")
    in_group = groups.withColumnRenamed("date", "placed_date")
    daily, summed = marts["mart_sales_daily"], m.mart_sales_daily(matching(updated["fct_orders"], in_group))
    summed = stored(summed, "incremental")
    changes["mart_sales_daily"] = stored(changed_rows(matching(daily, groups), summed), "incremental")
    updated["mart_sales_daily"] = matching(daily, groups, "left_anti").unionByName(summed)

    report = []
    for mart in MARTS:
        removed, added = changes[mart].agg(
            F.coalesce(F.sum(F.greatest(-F.col("copies"), F.lit(0))), F.lit(0)),
            F.coalesce(F.sum(F.greatest(F.col("copies"), F.lit(0))), F.lit(0)),
        ).first()
        before = marts[mart].count()
        _, after = write_table(updated[mart], mart, namespace)
        report.append((mart, before, removed, added, after))
    return spark.createDataFrame(
        report, "model string, rows_before bigint, removed_rows bigint, added_rows bigint, rows_after bigint"
    )


def incremental_refresh(spark: SparkSession, source_dir: str, percent: int = 5) -> DataFrame:
    """Store the marts without the last ``percent`` of each extract's rows, then update them with those.

    Shows what a delivery of that size changes, late orders, corrections and lines of earlier orders
    included. The stored marts end as a full rebuild would leave them.
    """
    staged, earlier, delivery = {}, {}, {}
    for entity, extract in read_extracts(spark, source_dir, ENTITIES).items():
        new = is_delivered(extract, percent)
        staged[entity] = STAGERS[entity](extract)
        earlier[entity], delivery[entity] = STAGERS[entity](extract.where(~new)), STAGERS[entity](extract.where(new))
    built = m.order_models(
        earlier["orders"], earlier["order_lines"], earlier["customers"], keep=lambda df: stored(df, "incremental")
    )
    for mart in MARTS:
        write_table(built[mart], mart, MARTS_NAMESPACE)
    return update_marts(spark, staged, delivery)

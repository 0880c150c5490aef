"""Mend values of the extracts whose right form is known.

A value of a listed column that differs from a listed one by case or outer blanks only becomes
that one. A line without a known category takes its product's, and a line total
that isn't quantity times price is worked out again. All else stays as delivered, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.money import CENTS
from orderlake.session import new_run_dir
from orderlake.sources.extracts import read_extracts, read_rates
from orderlake.sources.tables import export_entities

#: Listed values by entity and column.
LISTED = {
    "customers": {"country": schemas.COUNTRIES, "currency": schemas.CURRENCIES},
    "products": {"category": schemas.CATEGORIES},
    "orders": {"country": schemas.COUNTRIES, "currency": schemas.CURRENCIES, "status": schemas.ORDER_STATUSES},
    "order_lines": {"category": schemas.CATEGORIES},
    "payments": {"status": schemas.PAYMENT_STATUSES, "payment_method": schemas.PAYMENT_METHODS},
}
#: Other codes in use, by column.
KNOWN_AS = {"country": {"GB": "UK"}}
CHANGES = "array<struct<column: string, old_value: string, new_value: string>>"


def listed_form(column: str, values: list[str]) -> Column:
    """The listed value that ``column`` stands for, or the value itself."""
    value = F.col(column)
    for code, meant in KNOWN_AS.get(column, {}).items():
        value = F.when(value == code, meant).otherwise(value)
    forms = F.create_map(*[F.lit(x) for v in values for x in (v.lower(), v)])
    return F.coalesce(F.try_element_at(forms, F.lower(F.btrim(value, F.lit(" ")))), value)


def _changed(df: DataFrame, column: str, new: Column) -> DataFrame:
    """``df`` with a new value in ``column``, and the change, if it is one, added to ``changes``."""
    entry = F.struct(F.lit(column).alias("column"), F.col(column).cast("string").alias("old_value"), new.cast("string").alias("new_value"))
    same = F.col(column).eqNullSafe(new)
    return df.withColumns({"changes": F.when(same, F.col("changes")).otherwise(F.array_append("changes", entry)), column: new})


def repaired(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every entity's rows with mended values, and an array of their ``changes``."""
    out = {}
    for entity, df in frames.items():
        df = df.withColumn("changes", F.array().cast(CHANGES))
        for column, values in LISTED[entity].items():
            df = _changed(df, column, listed_form(column, values))
        out[entity] = df
    lines, known = out["order_lines"], F.coalesce(F.col("category").isin(schemas.CATEGORIES), F.lit(False))
    products = out["products"].where(known).select("product_id", F.col("category").alias("its_category")).dropDuplicates(["product_id"])
    # Only the few lines without a known category need their product.
    joined = lines.where(~known).join(products, "product_id", "left")
    mended = _changed(joined, "category", F.coalesce("its_category", "category")).select(lines.columns)
    total = F.round(F.col("quantity") * F.col("unit_price").cast(CENTS), 2).cast(CENTS)
    wrong = F.coalesce(F.col("line_total").cast(CENTS) != total, F.lit(False))
    out["order_lines"] = _changed(
        lines.where(known).unionByName(mended), "line_total", F.when(wrong, total.cast("double")).otherwise(F.col("line_total"))
    )
    return out


def repair_log(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per changed value: ``table, column, row_id, old_value, new_value``; a line mended twice has two."""
    logs = [
        df.select(F.lit(schemas.EXTRACT_NAMES[e]).alias("table"), F.col(df.columns[0]).alias("row_id"), F.explode("changes").alias("change"))
        for e, df in frames.items()
    ]
    log = logs[0]
    for more in logs[1:]:
        log = log.unionByName(more)
    return log.select("table", "change.column", "row_id", "change.old_value", "change.new_value")


def _counts(rows: DataFrame, entity: str) -> DataFrame:
    """Rows changed and rows still wrong, by column, from one pass over an entity's repaired rows."""
    wrong = {c: ~F.coalesce(F.col(c).isin(values), F.lit(False)) for c, values in LISTED[entity].items()}
    if entity == "order_lines":
        wrong["line_total"] = F.col("quantity").isNull()
    cells = [
        F.struct(
            F.lit(c).alias("column"),
            F.count_if(F.array_contains(F.col("changes.column"), c)).alias("repaired"),
            F.count_if(still).alias("unrepaired"),
        )
        for c, still in wrong.items()
    ]
    return rows.agg(F.array(*cells).alias("cells")).select(F.explode("cells").alias("cell")).select(F.lit(schemas.EXTRACT_NAMES[entity]).alias("table"), "cell.*")


def repair_tables(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write repaired copies of the five extracts; per mended column, the rows repaired and those still wrong.

    The copies and the rate table go to ``target_dir`` (a new folder under the shared one by default), which can
    then stand in for ``source_dir``; ``repair_log.parquet`` beside them has every changed value. The extracts
    stay as they are.
    """
    target = (target_dir or new_run_dir(spark, "repaired")).rstrip("/")
    if target == source_dir.rstrip("/"):
        raise ValueError("the repaired copies need a folder of their own")
    frames = repaired(read_extracts(spark, source_dir))
    copies = {schemas.EXTRACT_NAMES[e]: df.drop("changes") for e, df in frames.items()}
    export_entities(copies | {schemas.RATES_NAME: read_rates(spark, source_dir), "repair_log": repair_log(frames)}, target)
    counts = [_counts(df, e) for e, df in frames.items()]
    report = counts[0]
    for more in counts[1:]:
        report = report.unionByName(more)
    return report

"""What the columns of a delivery hold, before anyone builds on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, TimestampNTZType, TimestampType

from orderlake.schemas import ENTITY_SCHEMAS, EXTRACT_NAMES
from orderlake.sources.extracts import read_extracts


def _figures(field: StructField) -> Column:
    """Figures of one column that a single pass over its table gives."""
    c, kind = F.col(f"`{field.name}`"), field.dataType
    text, number, time = (isinstance(kind, t) for t in (StringType, NumericType, (TimestampType, TimestampNTZType)))
    figure = lambda applies, value, type_: (value if applies else F.lit(None)).cast(type_)
    return F.struct(
        F.lit(field.name).alias("column"),
        F.count("*").alias("rows"),
        F.count_if(c.isNull()).alias("nulls"),
        (F.count_if(c.startswith(" ") | c.endswith(" ")) if text else F.lit(0)).cast("bigint").alias("padded"),
        figure(text, F.max(F.length(c)) if text else None, "bigint").alias("longest"),
        figure(number, F.min(c), "double").alias("lowest"),
        figure(number, F.max(c), "double").alias("highest"),
        figure(time, F.min(c), "timestamp_ntz").alias("earliest"),
        figure(time, F.max(c), "timestamp_ntz").alias("latest"),
    )


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: counts of rows, NULLs and different values, the commonest value's rows, blanks and ranges.

    Values are compared exactly, as text. Equal values are counted in each task first, so a value
    on most rows is no burden, and all tables share one shuffle.
    """
    figures, values = [], []
    for name, df in tables.items():
        fields = df.schema.fields
        row = df.agg(F.array(*map(_figures, fields)).alias("figures")).select(F.explode("figures").alias("f"))
        figures.append(row.select(F.lit(name).alias("table"), "f.*"))
        cells = [F.struct(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").cast("string").alias("value")) for f in fields]
        values.append(df.select(F.lit(name).alias("table"), F.explode(F.array(*cells)).alias("cell")).select("table", "cell.*"))
    counted = reduce(DataFrame.unionByName, values).where("value IS NOT NULL").groupBy("table", "column", "value").count()
    spread = counted.groupBy("table", "column").agg(F.count("*").alias("distinct_values"), F.max("count").alias("commonest_rows"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return reduce(DataFrame.unionByName, figures).join(spread, ["table", "column"], "left").select(
        "table", "column", "rows", "nulls", zero("distinct_values"), zero("commonest_rows"),
        "padded", "longest", "lowest", "highest", "earliest", "latest",
    )


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Describe every column of the five extracts as delivered."""
    return profile({EXTRACT_NAMES[e]: df for e, df in read_extracts(spark, source_dir).items()})


def _column_sql(table: str, field: StructField) -> str:
    c, kind = field.name, field.dataType
    text, number, time = (isinstance(kind, t) for t in (StringType, NumericType, (TimestampType, TimestampNTZType)))
    return f"""
SELECT '{table}' AS "table", '{c}' AS "column", COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls,
       COUNT(DISTINCT {c}) AS distinct_values,
       COALESCE((SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c})), 0) AS commonest_rows,
       {f"COUNT(*) FILTER (WHERE {c} LIKE ' %' OR {c} LIKE '% ')" if text else 0} AS padded,
       {f"MAX(LENGTH({c}))" if text else "NULL"} AS longest,
       {f"CAST(MIN({c}) AS DOUBLE), CAST(MAX({c}) AS DOUBLE)" if number else "NULL, NULL"},
       {f"MIN({c}), MAX({c})" if time else "NULL, NULL"}
FROM {table}"""


PROFILE_TABLES_SQL = "\nUNION ALL\n".join(_column_sql(EXTRACT_NAMES[e], f) for e, schema in ENTITY_SCHEMAS.items() for f in schema.fields)

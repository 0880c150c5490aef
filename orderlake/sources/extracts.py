"""Reading the shop's Parquet extracts.

Each entity is one Parquet dataset named ``<extract name>.parquet`` in a
source folder. It is read with its declared schema, so column pruning and
filters reach the Parquet scan and no schema inference runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from orderlake.functions.casts import typed_casts
from orderlake.schemas import ENTITY_SCHEMAS, EXTRACT_NAMES, FX_RATES, RATES_NAME


def extract_path(source_dir: str, entity: str, names: dict[str, str] | None = None) -> str:
    names = names or EXTRACT_NAMES
    if entity not in names:
        raise ValueError(f"unknown entity {entity!r}; expected one of {sorted(names)}")
    return f"{source_dir.rstrip('/')}/{names[entity]}.parquet"


def read_entity(
    spark: SparkSession,
    source_dir: str,
    entity: str,
    names: dict[str, str] | None = None,
    nanosecond_times: bool = False,
) -> DataFrame:
    """One entity's extract with its declared schema; a missing file fails at once.

    ``nanosecond_times``: the extract stores times in nanoseconds, which Spark
    reads only as integers; they are read so (with the session setting
    ``spark.sql.legacy.parquet.nanosAsLong``) and converted to the declared
    zone-less timestamps.
    """
    path = extract_path(source_dir, entity, names)
    schema = ENTITY_SCHEMAS[entity]
    if not nanosecond_times:
        return spark.read.schema(schema).parquet(path)
    if spark.conf.get("spark.sql.legacy.parquet.nanosAsLong", "false").lower() != "true":
        raise ValueError("set spark.sql.legacy.parquet.nanosAsLong=true to read nanosecond times")
    raw = spark.read.parquet(path)
    return typed_casts(raw, {f.name: f.dataType.typeName() for f in schema.fields}).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_extracts(
    spark: SparkSession,
    source_dir: str,
    entities: tuple[str, ...] | list[str] | None = None,
    names: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Several entities at once, all resolved (and checked to exist) before any use."""
    return {e: read_entity(spark, source_dir, e, names) for e in (entities or ENTITY_SCHEMAS)}


def read_rates(spark: SparkSession, source_dir: str, name: str = RATES_NAME) -> DataFrame:
    """The currency rate table (country, currency, rate_from_usd)."""
    return spark.read.schema(FX_RATES).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def normalize_raw(df: DataFrame, timestamps_as_text: bool = False) -> DataFrame:
    """Upper-case column names as the raw layer stores them.

    Timestamps stay typed unless ``timestamps_as_text``; then they become
    ISO text, NULLs kept NULL.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if timestamps_as_text and isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        cols.append(c.alias(f.name.upper()))
    return df.select(*cols)

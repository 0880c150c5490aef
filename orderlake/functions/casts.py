"""Typed casts for staging, from typed or text input.

Bad input fails the query (ANSI casts); two dialect rules are made explicit:
a non-integral number bound for an integer is rounded half away from zero,
and the words ``on`` / ``off`` are accepted as booleans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_timestamp_ntz(c: Column, source: DataType) -> Column:
    """A zone-less timestamp from text, a zone-less/zoned timestamp or epoch nanoseconds."""
    if isinstance(source, TimestampNTZType):
        return c
    if isinstance(source, IntegralType):
        # Nanoseconds since the epoch (Parquet nanosecond columns read as longs).
        return F.timestamp_add("MICROSECOND", F.floor(c / 1000), _epoch())
    if isinstance(source, TimestampType):
        return F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return c.cast("timestamp_ntz")


def to_long(c: Column, source: DataType) -> Column:
    """A 64-bit integer; non-integral numbers are rounded half away from zero first."""
    if isinstance(source, IntegralType):
        return c.cast(LongType())
    if isinstance(source, StringType):
        c = c.cast("decimal(38,10)")
    return F.round(c, 0).cast(LongType())


def to_boolean(c: Column, source: DataType) -> Column:
    """A boolean; text ``on`` / ``off`` (any case, trimmed) also count."""
    if isinstance(source, StringType):
        word = F.lower(F.trim(c))
        return (
            F.when(word == "on", F.lit(True))
            .when(word == "off", F.lit(False))
            .otherwise(c.cast(BooleanType()))
        )
    return c.cast(BooleanType())


_CASTERS = {
    "timestamp_ntz": to_timestamp_ntz,
    "long": to_long,
    "bigint": to_long,
    "boolean": to_boolean,
}


def typed_cast(df: DataFrame, name: str, target: str) -> Column:
    """Column ``name`` of ``df`` cast to ``target`` (timestamp_ntz, double, long, boolean, string)."""
    source = df.schema[name].dataType
    c = F.col(name)
    caster = _CASTERS.get(target)
    if caster is not None:
        return caster(c, source)
    return c.cast(target)


def typed_casts(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast several columns in place, keeping column order."""
    return df.select(
        *[
            typed_cast(df, f.name, types[f.name]).alias(f.name) if f.name in types else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def lowercase(c: Column | str) -> Column:
    """Unicode lower case; blanks are kept (no trim)."""
    return F.lower(F.col(c) if isinstance(c, str) else c)

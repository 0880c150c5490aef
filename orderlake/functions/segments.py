"""Customer segmentation and NULL defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import cents
from orderlake.schemas import HIGH_VALUE_THRESHOLD


def customer_segment(
    total_orders: Column,
    is_repeat: Column,
    revenue: Column,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> Column:
    """First match wins: no_orders, high_value, repeat, one_time.

    The threshold is in the customer's local currency and compared to the
    cent. A single order is never high value, however large.
    """
    return (
        F.when(F.coalesce(total_orders, F.lit(0)) == 0, F.lit("no_orders"))
        .when(is_repeat & (cents(revenue) >= F.lit(threshold).cast("decimal(18,2)")), F.lit("high_value"))
        .when(is_repeat, F.lit("repeat"))
        .otherwise(F.lit("one_time"))
    )


def default_nulls(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL by a default (0, false, ...) in the named columns, keeping order and types."""
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit(defaults[f.name]).cast(f.dataType)).alias(f.name)
            if f.name in defaults
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )

"""Money as exact cents.

Amounts arrive as 64-bit floats. Summing floats makes the result depend on
partition order, which can flip a threshold or a category tie. Every sum,
comparison and rounding therefore runs on ``decimal(18,2)`` (half up) and
only the result is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CENTS = DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """The value as exact cents (``decimal(18,2)``, rounded half up)."""
    return _col(c).cast(CENTS)


def cents_sum(c: Column | str) -> Column:
    """Exact cent sum, NULL when every input is NULL; still a decimal."""
    return F.sum(cents(c))


def money_sum(c: Column | str) -> Column:
    """Exact cent sum returned as a double."""
    return cents_sum(c).cast("double")


def money_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values: exact cent sum over their count.

    NULL when no value is present (no division by zero under ANSI mode).
    """
    return F.try_divide(cents_sum(c).cast("double"), F.count(_col(c)))


def money_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL if either is NULL or the divisor is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def round_cents(c: Column) -> Column:
    """Round an exact value half up to cents."""
    return F.round(c, 2).cast(CENTS)

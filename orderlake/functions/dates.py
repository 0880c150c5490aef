"""Calendar helpers that never depend on the session time zone.

All times are zone-less (``timestamp_ntz``); truncation goes through
``date`` and back, so a daylight-saving session zone cannot shift it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end`` (midnights crossed); may be negative.

    NULL when either side is NULL. 23:00 to 01:00 the next day is 1.
    """
    return F.datediff(_col(end), _col(start)).cast("bigint")


def truncate_date(ts: Column | str, unit: str) -> Column:
    """Start of the day, the week (Monday) or the month, as ``timestamp_ntz``."""
    day = _col(ts).cast("date")
    if unit == "day":
        start = day
    elif unit in ("week", "month"):
        start = F.trunc(day, unit)
    else:
        raise ValueError(f"unknown unit {unit!r}; expected day, week or month")
    return start.cast("timestamp_ntz")


def day_of_week(ts: Column | str) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(_col(ts)) - 1).cast("bigint")


def month_and_year(ts: Column | str) -> tuple[Column, Column]:
    """Month number 1 to 12 and calendar year, as bigints."""
    c = _col(ts)
    return F.month(c).cast("bigint"), F.year(c).cast("bigint")


def months_between_starts(start_month: Column, month: Column) -> Column:
    """Whole calendar months from one month start to another."""
    return (
        (F.year(month) - F.year(start_month)) * 12 + F.month(month) - F.month(start_month)
    ).cast("bigint")

"""Scalar column functions: money, calendar, casts and segments (all built-in Spark expressions)."""

from orderlake.functions.casts import lowercase, typed_cast, typed_casts
from orderlake.functions.dates import day_of_week, days_between, month_and_year, truncate_date
from orderlake.functions.money import cents, cents_sum, money_mean, money_ratio, money_sum
from orderlake.functions.segments import customer_segment, default_nulls

__all__ = [
    "cents",
    "cents_sum",
    "customer_segment",
    "day_of_week",
    "days_between",
    "default_nulls",
    "lowercase",
    "money_mean",
    "money_ratio",
    "money_sum",
    "month_and_year",
    "truncate_date",
    "typed_cast",
    "typed_casts",
]

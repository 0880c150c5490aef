"""Join helper for the currency-rate table, the only one that is copied to every executor.

All other joins are left to Spark, which broadcasts a side by its own size
figures and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One row per country; more than this is not a rate table.
MAX_RATES = 1_000


def broadcast_rates(rates: DataFrame, max_rows: int = MAX_RATES) -> DataFrame:
    """``rates`` hinted for broadcast; a table of more than ``max_rows`` rows is an error."""
    if rates.limit(max_rows + 1).count() > max_rows:
        raise ValueError(f"the currency-rate table has more than {max_rows} rows")
    return F.broadcast(rates)

"""Connected components of a table of links, for ids of any type that can be ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.tables import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours, each linked to the lowest node of that neighbourhood."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
    linked = both.join(stored(lowest, "components"), "node").filter("other > node")
    return linked.select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct()


def _lowest_of_lower(links: DataFrame) -> DataFrame:
    """Every node and its lower neighbours, each linked to the lowest of them."""
    lowest = stored(links.groupBy("high").agg(F.min("low").alias("lowest")), "components")
    linked = links.join(lowest, "high").filter("low <> lowest")
    moved = linked.select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.unionByName(lowest.toDF("high", "low")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``high, low`` links (``high`` > ``low``) -> the lowest node reachable from each linked node but the lowest.

    Alternates two steps that pull neighbours towards the lowest node until
    every component is a star. Each step keeps at most as many links as before;
    the number of steps grows with the logarithm of the longest chain. The lowest
    neighbours are stored before they are joined, so that Spark can split the
    links of a node that many others share.
    """

    def signature(table: DataFrame) -> tuple:
        mark = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        return tuple(table.agg(F.count("*"), mark).first())

    current = stored(links.select("high", "low").distinct(), "components")
    before, after = None, signature(current)
    while after[0] and before != after:
        pulled = stored(_lowest_neighbour(current), "components")
        current = stored(_lowest_of_lower(pulled), "components")
        before, after = after, signature(current)
    return current.select(F.col("high").alias("node"), F.col("low").alias("root"))

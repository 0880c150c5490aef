"""One-to-one matching of events by nearness in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import stored


def nearest_pairs(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Pair rows with equal ``keys``, the two closest in time first; ``left_id, right_id``.

    Both sides have ``id, at`` and the keys, none of them NULL. Each row pairs once. Equal gaps go
    to the smaller left id, then the smaller right id.

    No list of all possible pairs is made. Among rows sorted by time, the closest partner is the
    next one before or after, so each round looks only there, and fixes all pairs whose two rows are each
    other's best at once. Rows of one side at the same time pair in the order of their ids.
    """
    left = left.join(right.select(*keys).distinct(), keys, "left_semi")
    right = right.join(left.select(*keys).distinct(), keys, "left_semi")
    columns = [*keys, "id", "at"]
    events = left.select(*columns, F.lit(True).alias("is_left")).unionByName(right.select(*columns, F.lit(False).alias("is_left")))
    open_events, pairs = stored(events, "matching"), []
    while True:
        fixed = stored(_best_pairs(_with_partners(open_events, keys), keys), "matching")
        if fixed.isEmpty() and pairs:
            break
        pairs.append(fixed)
        if fixed.isEmpty():
            break
        taken = fixed.selectExpr("left_id AS id", "true AS is_left").unionByName(fixed.selectExpr("right_id AS id", "false AS is_left"))
        open_events = stored(open_events.join(taken, ["id", "is_left"], "left_anti"), "matching")
    out = pairs[0]
    for more in pairs[1:]:
        out = out.unionByName(more)
    return out


def _with_partners(events: DataFrame, keys: list[str]) -> DataFrame:
    """Each event with its place among those of its side and time, and the places on the other side to look at."""
    by_time = Window.partitionBy(*keys).orderBy("at")
    until_now = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_now = by_time.rangeBetween(Window.currentRow, Window.unboundedFollowing)

    def other(pick, window: Window):
        sides = [pick(F.when(F.col("is_left") == side, F.col("at"))).over(window) for side in (False, True)]
        return F.when(F.col("is_left"), sides[0]).otherwise(sides[1])

    seen = events.select(
        "*",
        F.row_number().over(Window.partitionBy(*keys, "is_left", "at").orderBy("id")).alias("place"),
        other(F.max, until_now).alias("before"),
        other(F.min, from_now).alias("after"),
    )
    gaps = seen.select(
        "*",
        F.timestamp_diff("MICROSECOND", F.col("before"), F.col("at")).alias("gap_before"),
        F.timestamp_diff("MICROSECOND", F.col("at"), F.col("after")).alias("gap_after"),
    )
    # With the same gap on both sides, ids decide between the first rows there; the others wait for the next round.
    return gaps.withColumn(
        "look_at",
        F.expr(
            """CASE WHEN gap_before IS NULL AND gap_after IS NULL THEN array()
                    WHEN gap_after IS NULL OR gap_before < gap_after OR gap_before = 0 THEN array(before)
                    WHEN gap_before IS NULL OR gap_after < gap_before THEN array(after)
                    WHEN place = 1 THEN array(before, after)
                    ELSE array() END"""
        ),
    )


def _best_pairs(events: DataFrame, keys: list[str]) -> DataFrame:
    """The pairs in which each row is the other's best."""

    def best(is_left: bool) -> DataFrame:
        own, other = ("left_id", "right_id") if is_left else ("right_id", "left_id")
        looking = events.where(F.col("is_left") == is_left).select(*keys, "place", F.col("id").alias(own), F.explode("look_at").alias("at"))
        there = events.where(F.col("is_left") != is_left).select(*keys, "place", "at", F.col("id").alias(other))
        return looking.join(there, [*keys, "place", "at"]).groupBy(own).agg(F.min(other).alias(other))

    return best(True).join(best(False), ["left_id", "right_id"]).select("left_id", "right_id")

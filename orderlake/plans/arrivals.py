"""Late arrivals: rows whose business time is earlier than that of a row that arrived before them.

Rows of an extract arrive in the order their files were written (files of one
moment by path), then by position in the file. A row is late when its time is earlier than the newest time among all rows
that arrived before it; its lateness is that gap. Knowing how many rows
arrive late, and how late, per day sizes how far back incremental refreshes
must revise.

The running maximum over arrival order is a prefix scan in four levels, so that
no task holds more than its share: hours in which files were written, files of
an hour, blocks of ``block_rows`` consecutive rows of a file, and rows of a
block. Each level's newest times are aggregated and carried on to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import truncate_date
from orderlake.plans.staged import STAGING_CTES, staged, with_ctes
from orderlake.sources.extracts import read_entity
from orderlake.schemas import EXTRACT_NAMES

# Business time of each extract that carries one.
TIME_COLUMNS = {"customers": "registered_at", "orders": "placed_at", "payments": "paid_at"}
BLOCK_ROWS = 1_000_000


def late_rows(df: DataFrame, time_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each row's time ``t``, the newest earlier-arrived time ``before`` and whether it is late.

    ``df`` must be a file scan (its ``_metadata`` gives arrival positions).
    """
    written = F.col("_metadata.file_modification_time")
    pos = df.select(
        F.col(time_col).alias("t"),
        F.date_trunc("hour", written).alias("_hour"),
        written.alias("_written"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ).withColumn("_block", F.floor(F.col("_row") / F.lit(block_rows)))
    blocks = _newest_before(pos.groupBy("_hour", "_written", "_file", "_block"), "t", ["_hour", "_written", "_file"], ["_block"])
    files = _newest_before(pos.groupBy("_hour", "_written", "_file"), "t", ["_hour"], ["_written", "_file"])
    hours = _newest_before(pos.groupBy("_hour"), "t", [], ["_hour"])
    carry = (
        blocks.join(files.withColumnRenamed("_before", "_before_file"), ["_hour", "_written", "_file"])
        .join(hours.withColumnRenamed("_before", "_before_hour"), "_hour")
        .select("_file", "_block", F.greatest("_before", "_before_file", "_before_hour").alias("_carry"))
    )
    in_block = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    scanned = pos.join(carry, ["_file", "_block"]).withColumn(
        "before", F.greatest(F.col("_carry"), F.max("t").over(in_block))
    )
    return scanned.select("t", "before", (F.col("t") < F.col("before")).alias("late"))


def _newest_before(groups: GroupedData, time_col: str, within: list[str], order: list[str]) -> DataFrame:
    """Each group with ``_before``, the newest time of the groups ahead of it that share ``within``."""
    ahead = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    newest = groups.agg(F.max(time_col).alias("_newest"))
    return newest.withColumn("_before", F.max("_newest").over(ahead)).drop("_newest")


def late_arrivals(df: DataFrame, table: str, time_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per day of the row's time: rows, late rows and the largest lateness in hours."""
    rows = late_rows(df, time_col, block_rows)
    hours = F.timestamp_diff("MICROSECOND", F.col("t"), F.col("before")) / F.lit(3_600_000_000.0)
    return rows.groupBy(truncate_date("t", "day").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late_rows"),
        F.max(F.when(F.col("late"), hours)).alias("max_lateness_hours"),
    ).select(F.lit(table).alias("table"), "day", "rows", "late_rows", "max_lateness_hours")


def late_arrivals_by_source(spark: SparkSession, source_dir: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Late rows per extract (customers, orders, payments) and day of their business time."""
    frames = [
        late_arrivals(read_entity(spark, source_dir, entity), EXTRACT_NAMES[entity], col, block_rows)
        for entity, col in TIME_COLUMNS.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unusual_days(orders: DataFrame, window: int = 28, factor: float = 2.0) -> DataFrame:
    """Days on which a country has over ``factor`` times more or fewer order rows than usual.

    Usual is the median of the ``window`` days before; days without orders count
    as 0 up to the last day of the whole table, so a missing load shows. The
    first ``window`` days of a country are not judged.
    """
    daily = orders.groupBy("country", F.col("placed_at").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    last = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    first = daily.groupBy("country").agg(F.min("day").alias("first"))
    calendar = first.select("country", F.explode(F.sequence("first", last)).alias("day"))
    before = Window.partitionBy("country").orderBy("day").rowsBetween(-window, -1)
    rows, usual = F.col("order_rows"), F.col("usual_rows")
    return (
        calendar.join(daily, ["country", "day"], "left")
        .select("day", "country", F.coalesce("n", F.lit(0)).cast("bigint").alias("order_rows"))
        .withColumn("usual_rows", F.percentile("order_rows", F.lit(0.5)).over(before))
        .withColumn("_days", F.count(F.lit(1)).over(before))
        .where(F.col("_days") == window)
        .withColumn("kind", F.when(rows < usual / factor, "low").when(rows > usual * factor, "high"))
        .where("kind IS NOT NULL")
        .drop("_days")
    )


def unusual_order_days(spark: SparkSession, source_dir: str, window: int = 28, factor: float = 2.0) -> DataFrame:
    """Days on which partial or doubled loads of orders are likely, per country."""
    return unusual_days(staged(spark, source_dir, "orders"), window, factor)


UNUSUAL_ORDER_DAYS_SQL = with_ctes(
    STAGING_CTES
    + [
        ("daily", "SELECT country, CAST(placed_at AS DATE) AS day, COUNT(*) AS n FROM stg_orders GROUP BY ALL"),
        (
            "calendar",
            """SELECT country, CAST(UNNEST(generate_series(first, (SELECT MAX(day) FROM daily), INTERVAL 1 DAY)) AS DATE) AS day
FROM (SELECT country, MIN(day) AS first FROM daily GROUP BY country)""",
        ),
        (
            "judged",
            """SELECT day, country, COALESCE(n, 0) AS order_rows, MEDIAN(COALESCE(n, 0)) OVER w AS usual_rows, COUNT(*) OVER w AS days
FROM calendar LEFT JOIN daily USING (country, day)
WINDOW w AS (PARTITION BY country ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)""",
        ),
    ],
    """
SELECT day, country, order_rows, usual_rows, CASE WHEN order_rows < usual_rows / 2 THEN 'low' ELSE 'high' END AS kind
FROM judged WHERE days = 28 AND (order_rows < usual_rows / 2 OR order_rows > usual_rows * 2)""",
)

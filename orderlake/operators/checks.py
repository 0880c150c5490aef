"""Data-quality checks. Each returns a DataFrame of violations; empty means pass.

Unless stated otherwise a check lets NULL inputs pass and leaves them to
``check_not_null``. Keyed checks aggregate with partial/final aggregates
(hot values are combined before the shuffle); reference checks are anti or
semi joins, which AQE can split when one key is skewed.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.money import CENTS
from orderlake.session import ensure_checkpoint_dir


def check_not_null(df: DataFrame, cols: str | list[str]) -> DataFrame:
    """Rows where a column is NULL; of several columns, one row for each that is, named in ``column``, from one scan."""
    if isinstance(cols, str):
        return df.where(F.col(cols).isNull())
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return df.where(F.size(missing) > 0).select("*", F.explode(missing).alias("column"))


def check_unique(df: DataFrame, cols: str | list[str]) -> DataFrame:
    """One row per repeated non-NULL key, with its number of rows (``count``)."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = df.where(_all([F.col(c).isNotNull() for c in cols]))
    return present.groupBy(*cols).count().where(F.col("count") > 1)


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def check_accepted_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its count. Matching is exact."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(col).count()


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent ``field``."""
    keys = parent.select(F.col(field).alias("_parent_key"))
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def source_freshness(
    df: DataFrame, col: str, as_of: str, warn_hours: float = 24, error_hours: float = 48
) -> DataFrame:
    """One row: newest value of ``col``, its age in hours at ``as_of``, and pass/warn/error.

    An empty or all-NULL column is an error; exactly the limit is not over it.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    newest = df.agg(F.max(col).alias("newest"))
    age = (F.timestamp_diff("MICROSECOND", F.col("newest"), as_of_ts) / F.lit(3_600_000_000.0)).alias("age_hours")
    aged = newest.select("newest", age)
    status = (
        F.when(F.col("newest").isNull() | (F.col("age_hours") > error_hours), F.lit("error"))
        .when(F.col("age_hours") > warn_hours, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return aged.select("newest", "age_hours", status.alias("status"))


def check_range(df: DataFrame, col: str, lo=None, hi=None, strict: bool = False) -> DataFrame:
    """Rows with ``col`` below ``lo`` or above ``hi`` (``strict``: equal to a bound also fails)."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c <= F.lit(lo)) if strict else (c < F.lit(lo)))
    if hi is not None:
        bad = bad | ((c >= F.lit(hi)) if strict else (c > F.lit(hi)))
    return df.where(c.isNotNull() & bad)


def check_mapping(df: DataFrame, key: str, value: str, mapping: dict[str, str]) -> DataFrame:
    """Rows whose ``value`` is not ``mapping[key]``; an unmapped or NULL key fails too."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    expected = F.try_element_at(F.create_map(*pairs), F.col(key))
    return df.where(expected.isNull() | ~F.col(value).eqNullSafe(expected))


def check_conditional_null(df: DataFrame, col: str, required_when: Column, forbidden_when: Column) -> DataFrame:
    """Rows missing ``col`` where it is required, or holding it where it is forbidden."""
    c = F.col(col)
    return df.where(
        F.coalesce(required_when, F.lit(False)) & c.isNull() | F.coalesce(forbidden_when, F.lit(False)) & c.isNotNull()
    )


def check_column_order(df: DataFrame, earlier: str, later: str, strict: bool = True) -> DataFrame:
    """Rows where ``later`` is not after ``earlier`` (``strict``: equal fails too); NULLs pass."""
    e, lt = F.col(earlier), F.col(later)
    return df.where((lt <= e) if strict else (lt < e))


def check_parent_order(
    child: DataFrame, parent: DataFrame, key: str, child_col: str, parent_col: str
) -> DataFrame:
    """Child rows earlier than a parent row of the same key (equal passes); one row per pair."""
    p = parent.select(F.col(key).alias("_parent_key"), F.col(parent_col).alias("_parent_time"))
    joined = child.join(p, F.col(key) == F.col("_parent_key"))
    return joined.where(F.col(child_col) < F.col("_parent_time"))


def check_computed(df: DataFrame, col: str, expr: Column) -> DataFrame:
    """Rows whose ``col`` differs from ``expr`` rounded half up to cents (exact decimals)."""
    expected = F.round(expr, 2).cast(CENTS)
    return df.where(F.col(col).cast(CENTS) != expected)


def check_coverage(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str | None = None) -> DataFrame:
    """Keys found on one side only, with the side (``parent_only`` or ``child_only``).

    NULL keys are ignored and repeats count once; one shuffle for both sides.
    """
    child_key = child_key or parent_key
    sides = (
        parent.select(F.col(parent_key).alias("key_value"), F.lit(1).alias("p"), F.lit(0).alias("c"))
        .unionByName(child.select(F.col(child_key).alias("key_value"), F.lit(0).alias("p"), F.lit(1).alias("c")))
        .where(F.col("key_value").isNotNull())
    )
    seen = sides.groupBy("key_value").agg(F.max("p").alias("p"), F.max("c").alias("c"))
    return seen.where(F.col("p") != F.col("c")).select(
        "key_value", F.when(F.col("p") == 1, F.lit("parent_only")).otherwise(F.lit("child_only")).alias("side")
    )


def check_disjoint(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows whose key also appears on the right (the intersection should be empty)."""
    return left.join(right.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def check_reconciliation(
    header: DataFrame, detail: DataFrame, key: str, amount: str, detail_amount: str
) -> DataFrame:
    """Header rows whose amount differs from the sum of their detail rows (exact cents).

    Adds ``lines_total`` (NULL without detail rows) and ``difference``; a header
    without details, or with a NULL amount, is reported.
    """
    sums = detail.groupBy(F.col(key).alias("_detail_key")).agg(F.sum(F.col(detail_amount).cast(CENTS)).alias("_sum"))
    joined = header.join(sums, header[key] == F.col("_detail_key"), "left")
    a = F.col(amount).cast(CENTS)
    bad = F.col("_detail_key").isNull() | a.isNull() | ~a.eqNullSafe(F.col("_sum"))
    return joined.where(bad).select(
        *header.columns,
        F.col("_sum").cast("double").alias("lines_total"),
        (a - F.col("_sum")).cast("double").alias("difference"),
    )


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """One row (actual, expected) when the row count differs from ``expected``, else none."""
    return (
        df.agg(F.count(F.lit(1)).alias("actual"))
        .select("actual", F.lit(expected).cast("bigint").alias("expected"))
        .where(F.col("actual") != F.col("expected"))
    )


def diff_tables(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiset difference both ways: each extra copy once, with ``side`` only_a or only_b."""
    return a.exceptAll(b).withColumn("side", F.lit("only_a")).unionByName(
        b.exceptAll(a).withColumn("side", F.lit("only_b"))
    )


def check_schema(df: DataFrame, expected: StructType) -> list[tuple[str, str, str]]:
    """Schema differences as (column, problem, detail): missing, mistyped or extra columns.

    Reads only the schema, never the data.
    """
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    wanted = {f.name.lower(): f.dataType for f in expected.fields}
    out = []
    for name, dtype in wanted.items():
        if name not in actual:
            out.append((name, "missing_column", dtype.simpleString()))
        elif actual[name] != dtype:
            out.append((name, "wrong_type", f"{actual[name].simpleString()} instead of {dtype.simpleString()}"))
    for name, dtype in actual.items():
        if name not in wanted:
            out.append((name, "extra_column", dtype.simpleString()))
    return out


def check_events(df: DataFrame, model: str, tests: list[tuple[str, str, object]]) -> DataFrame:
    """(model, test, column, value) events of one table, from one scan.

    For each row: one event per NULL in a ``not_null`` column (value NULL),
    one per non-NULL value of a ``unique`` column, one per non-NULL value of an
    ``accepted_values`` column outside its list. ``tests`` holds (test, column,
    accepted list or None).
    """
    events = []
    for test, col, arg in tests:
        c = F.col(col)
        if test == "not_null":
            cond, value = c.isNull(), F.lit(None).cast("string")
        elif test == "unique":
            cond, value = c.isNotNull(), c.cast("string")
        elif test == "accepted_values":
            cond, value = c.isNotNull() & ~c.isin(list(arg)), c.cast("string")
        else:
            raise ValueError(f"not a row-level test: {test}")
        events.append(F.when(cond, F.struct(F.lit(test).alias("test"), F.lit(col).alias("column"), value.alias("value"))))
    flagged = F.filter(F.array(*events), lambda e: e.isNotNull())
    return df.select(F.explode(flagged).alias("e")).select(F.lit(model).alias("model"), "e.*")


def count_failures(tables: dict[str, DataFrame], tests: list[tuple[str, str, str, object]]) -> DataFrame:
    """Failures of each test ``(model, test, column, argument)``: ``model, test, column, failures`` in the given order.

    not_null: rows with NULL; unique: distinct non-NULL values on more than one
    row; accepted_values (argument: the list): distinct non-NULL values outside
    it; relationships (argument: parent model and column): rows whose non-NULL
    value no parent row has.

    Each table is read once. A key travels once, as a small number and its
    value, for all tests on it: its own uniqueness and every reference to it
    meet in one group. Equal values are counted per task before the shuffle.
    """
    keys: dict[tuple[str, str], list[tuple[str, str]]] = {}  # key column -> columns that refer to it
    for model, test, col, arg in tests:
        if test == "unique":
            keys.setdefault((model, col), [])
        elif test == "relationships":
            keys.setdefault(arg, []).append((model, col))
    numbers = {key: i for i, key in enumerate(keys)}

    sent: dict[str, list[Column]] = {}

    def send(model: str, col: str, when: Column, subject: int, role: int = 0) -> None:
        event = F.struct(F.lit(subject).alias("subject"), F.lit(role).alias("role"), F.col(col).cast("string").alias("value"))
        sent.setdefault(model, []).append(F.when(when, event))

    for key, children in keys.items():
        for role, (model, col) in enumerate([key, *children]):
            send(model, col, F.col(col).isNotNull(), numbers[key], role)
    report = []
    for i, (model, test, col, arg) in enumerate(tests):
        subject = len(keys) + i
        if test == "unique":
            subject, measure = numbers[model, col], "repeated"
        elif test == "relationships":
            subject, measure = numbers[arg], f"orphans_{keys[arg].index((model, col)) + 1}"
        elif test == "not_null":
            measure = "rows"
            send(model, col, F.col(col).isNull(), subject)
        elif test == "accepted_values":
            measure = "values"
            send(model, col, ~F.col(col).isin(list(arg)), subject)
        else:
            raise ValueError(f"unknown test: {test}")
        report.append((i, model, test, col, subject, measure))

    events = [
        tables[model].select(F.explode(F.array_compact(F.array(*columns))).alias("e")).select("e.*")
        for model, columns in sent.items()
    ]
    roles = range(1, 1 + max(map(len, keys.values()), default=0))
    per_value = reduce(DataFrame.unionByName, events).groupBy("subject", "value").agg(
        *[F.count_if(F.col("role") == r).alias(f"rows_{r}") for r in [0, *roles]]
    )
    own = F.col("rows_0")
    measures = {"rows": F.sum(own), "values": F.count_if(own > 0), "repeated": F.count_if(own > 1)}
    measures |= {f"orphans_{r}": F.sum(F.when(own == 0, F.col(f"rows_{r}"))) for r in roles}
    totals = per_value.groupBy("subject").agg(*[value.alias(name) for name, value in measures.items()])
    spark = next(iter(tables.values())).sparkSession
    return (
        spark.createDataFrame(report, "position int, model string, test string, column string, subject int, measure string")
        .join(totals.unpivot("subject", list(measures), "measure", "failures"), ["subject", "measure"], "left")
        .orderBy("position")
        .select("model", "test", "column", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
    )


def _row_digest(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("_digest")


def exact_repeats_by_table(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table, the rows held more than once with identical values in every column, with ``copies``.

    Two phases so that whole rows are shuffled only when they may repeat:
    first a 64-bit digest of every row of every table is counted in one job
    (partial aggregation folds copies map-side, and only digests cross the
    network); the digests seen more than once are checkpointed to the shared
    folder. Then each table is read again, rows whose digest repeats pass a
    semi join,
    and only those rows are grouped on all columns, which settles digest
    collisions exactly.
    """
    spark = next(iter(frames.values())).sparkSession
    ensure_checkpoint_dir(spark)
    digests = None
    for name, df in frames.items():
        d = df.select(F.lit(name).alias("_table"), _row_digest(df))
        digests = d if digests is None else digests.unionByName(d)
    repeated = (
        digests.groupBy("_table", "_digest")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_table", "_digest")
        .checkpoint(eager=True)
    )
    out = {}
    for name, df in frames.items():
        keys = repeated.where(F.col("_table") == name).select("_digest")
        candidates = df.select("*", _row_digest(df)).join(keys, "_digest", "left_semi").drop("_digest")
        out[name] = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return out


def exact_repeats(df: DataFrame) -> DataFrame:
    """Rows of one table held more than once with identical values in every column, with ``copies``."""
    return exact_repeats_by_table({"table": df})["table"]

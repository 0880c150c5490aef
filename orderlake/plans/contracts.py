"""Data contracts of the four shop entities, and a check of the raw extracts against them.

A contract states each column's type and nullability, keys, value lists,
references, removed fields and prose rules. ``check_contract`` compares the
extract's schema first (missing, mistyped or extra columns, removed fields
still present), then counts the failures of each rule:

* not_null, accepted_values, range and row rules: violating rows, all from
  one aggregate per entity (one scan);
* unique: distinct non-NULL values held by more than one row;
* references: child rows whose key has no parent row; unique and reference
  rules of all contracts share one shuffle of key events;
* placed after registration: order rows earlier than a customer row (inner join).

One report row per rule: entity, rule, column, failures, status.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderlake import schemas
from orderlake.functions.money import CENTS
from orderlake.operators import checks
from orderlake.sources.extracts import read_extracts

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "timestamp": TimestampNTZType(),
    "float": DoubleType(),
    "integer": LongType(),
    "boolean": BooleanType(),
}


@dataclass
class Contract:
    """One entity's contract: declared columns and the rules on its rows."""

    entity: str
    columns: dict[str, tuple[str, bool]]  # name -> (type, nullable)
    unique: list[str] = field(default_factory=list)
    accepted: dict[str, list] = field(default_factory=dict)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)  # column -> (entity, column)
    removed: list[str] = field(default_factory=list)
    # rule name -> (column, predicate that is true on a violating row, columns the predicate reads)
    row_rules: dict[str, tuple[str, Column, tuple[str, ...]]] = field(default_factory=dict)

    def schema(self) -> StructType:
        return StructType([StructField(n, _TYPES[t], nullable) for n, (t, nullable) in self.columns.items()])


def default_contracts() -> list[Contract]:
    """The contracts of customers, products, orders and order lines."""
    ts = F.col
    return [
        Contract(
            "customers",
            {
                "customer_id": ("string", False),
                "first_name": ("string", False),
                "last_name": ("string", False),
                "email": ("string", False),
                "country": ("string", False),
                "currency": ("string", False),
                "city": ("string", False),
                "registered_at": ("timestamp", False),
                "is_active": ("boolean", False),
            },
            unique=["customer_id", "email"],
            accepted={"country": schemas.COUNTRIES, "currency": schemas.CURRENCIES},
            row_rules={
                "currency_matches_country": ("currency", _currency_mismatch(), ("country", "currency")),
                "registered_in_range": (
                    "registered_at",
                    ts("registered_at") < F.lit(schemas.EARLIEST_REGISTRATION).cast("timestamp_ntz"),
                    ("registered_at",),
                ),
            },
        ),
        Contract(
            "products",
            {
                "product_id": ("string", False),
                "name": ("string", False),
                "category": ("string", False),
                "base_price_usd": ("float", False),
                "is_active": ("boolean", False),
            },
            unique=["product_id"],
            accepted={"category": schemas.CATEGORIES},
            row_rules={
                "price_in_range": (
                    "base_price_usd",
                    (ts("base_price_usd") < schemas.PRICE_USD_MIN) | (ts("base_price_usd") > schemas.PRICE_USD_MAX),
                    ("base_price_usd",),
                ),
            },
        ),
        Contract(
            "orders",
            {
                "order_id": ("string", False),
                "customer_id": ("string", False),
                "country": ("string", False),
                "currency": ("string", False),
                "status": ("string", False),
                "placed_at": ("timestamp", False),
                "delivered_at": ("timestamp", True),
            },
            unique=["order_id"],
            accepted={"country": schemas.COUNTRIES, "currency": schemas.CURRENCIES, "status": schemas.ORDER_STATUSES},
            references={"customer_id": ("customers", "customer_id")},
            removed=["order_total", "num_items"],
            row_rules={
                "delivered_at_only_when_delivered": (
                    "delivered_at",
                    ((ts("status") == "delivered") & ts("delivered_at").isNull())
                    | ((ts("status") == "cancelled") & ts("delivered_at").isNotNull()),
                    ("status", "delivered_at"),
                ),
                "delivered_after_placed": (
                    "delivered_at",
                    ts("delivered_at") <= ts("placed_at"),
                    ("delivered_at", "placed_at"),
                ),
            },
        ),
        Contract(
            "order_lines",
            {
                "order_line_id": ("string", False),
                "order_id": ("string", False),
                "product_id": ("string", False),
                "product_name": ("string", False),
                "category": ("string", False),
                "quantity": ("integer", False),
                "unit_price": ("float", False),
                "line_total": ("float", False),
            },
            unique=["order_line_id"],
            references={"order_id": ("orders", "order_id"), "product_id": ("products", "product_id")},
            row_rules={
                "quantity_in_range": (
                    "quantity",
                    (ts("quantity") < schemas.QUANTITY_MIN) | (ts("quantity") > schemas.QUANTITY_MAX),
                    ("quantity",),
                ),
                "unit_price_positive": ("unit_price", ts("unit_price") <= 0, ("unit_price",)),
                "line_total_is_quantity_times_price": (
                    "line_total",
                    ts("line_total").cast(CENTS) != F.round(ts("quantity") * ts("unit_price").cast(CENTS), 2),
                    ("line_total", "quantity", "unit_price"),
                ),
            },
        ),
    ]


def _currency_mismatch() -> Column:
    pairs = []
    for k, v in schemas.COUNTRY_CURRENCY.items():
        pairs += [F.lit(k), F.lit(v)]
    expected = F.try_element_at(F.create_map(*pairs), F.col("country"))
    return F.col("country").isNotNull() & F.col("currency").isNotNull() & ~F.col("currency").eqNullSafe(expected)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "entity string, rule string, column string, failures bigint")


def _schema_and_row_rules(contract: Contract, frames: dict[str, DataFrame]) -> DataFrame:
    """Schema problems, row rules (one aggregate) and the placed-after-registration rule."""
    df = frames[contract.entity]
    spark = df.sparkSession
    e = contract.entity
    schema_rows = [(e, problem, col, 1) for col, problem, _ in checks.check_schema(df, contract.schema())]
    present = {c.lower() for c in df.columns}
    schema_rows += [(e, "removed_field_present", c, 1) for c in contract.removed if c in present]
    parts = [_rows(spark, schema_rows)] if schema_rows else []
    # Row rules that only need columns the extract has: one aggregate.
    row_checks: list[tuple[str, str, Column]] = []
    for col, (_, nullable) in contract.columns.items():
        if not nullable and col in present:
            row_checks.append(("not_null", col, F.col(col).isNull()))
    for col, values in contract.accepted.items():
        if col in present:
            row_checks.append(("accepted_values", col, F.col(col).isNotNull() & ~F.col(col).isin(values)))
    for rule, (col, bad, needs) in contract.row_rules.items():
        if set(needs) <= present:
            row_checks.append((rule, col, F.coalesce(bad, F.lit(False))))
    if row_checks:
        counts = df.agg(*[F.count(F.when(bad, F.lit(1))).alias(f"c{i}") for i, (_, _, bad) in enumerate(row_checks)])
        cells = F.explode(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column"), F.col(f"c{i}").alias("failures"))
                    for i, (rule, col, _) in enumerate(row_checks)
                ]
            )
        ).alias("r")
        parts.append(counts.select(cells).select(F.lit(e).alias("entity"), "r.*"))
    if e == "orders" and "customers" in frames and {"customer_id", "placed_at"} <= present:
        early = checks.check_parent_order(df, frames["customers"], "customer_id", "placed_at", "registered_at")
        parts.append(
            early.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(e).alias("entity"), F.lit("placed_after_registration").alias("rule"), F.lit("placed_at").alias("column"), "failures"
            )
        )
    return _union(parts)


def _keyed_failures(contracts: list[Contract], frames: dict[str, DataFrame]) -> list[DataFrame]:
    """Failures of the unique and reference rules whose columns the extracts have (no frame without such rules)."""
    present = {entity: {c.lower() for c in df.columns} for entity, df in frames.items()}
    tests = [(c.entity, "unique", col, None) for c in contracts for col in c.unique if col in present[c.entity]]
    tests += [
        (c.entity, "relationships", col, parent)
        for c in contracts
        for col, parent in c.references.items()
        if col in present[c.entity] and parent[1] in present.get(parent[0], ())
    ]
    if not tests:
        return []
    rule = F.when(F.col("test") == "relationships", F.lit("references")).otherwise(F.col("test"))
    return [checks.count_failures(frames, tests).select(F.col("model").alias("entity"), rule.alias("rule"), "column", "failures")]


def check_contract(contract: Contract, frames: dict[str, DataFrame]) -> DataFrame:
    """Failures of one entity's contract: schema problems, then each rule."""
    return _union([_schema_and_row_rules(contract, frames), *_keyed_failures([contract], frames)])


def check_contracts(frames: dict[str, DataFrame], contracts: list[Contract] | None = None) -> DataFrame:
    """All contracts' failures with a pass/fail status.

    Row rules cost one aggregate per table; the unique and reference rules of
    every contract share one shuffle of key events.
    """
    contracts = contracts or default_contracts()
    report = _union([_schema_and_row_rules(c, frames) for c in contracts] + _keyed_failures(contracts, frames))
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the customers, products, orders and order-line extracts against their contracts."""
    frames = read_extracts(spark, source_dir, ["customers", "products", "orders", "order_lines"])
    return check_contracts(frames)

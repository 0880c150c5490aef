"""Quality reports: missing values, duplicate keys, domains, references, contract rules.

Each report reads the extracts from ``source_dir`` and returns the violating
rows. Reports that cover several tables build one narrow projection per
table and union them, so all keyed checks share one shuffle; row-level
rules are filters that run inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.money import CENTS
from orderlake.operators import checks
from orderlake.operators import pricing as pr
from orderlake.plans.column_tests import declared
from orderlake.plans.staged import STAGING_CTES, staged, staged_all, with_ctes
from orderlake.sources.extracts import read_entity, read_extracts, read_rates
from orderlake.sources.tables import publish_table, stored

QUALITY_NAMESPACE = "QUALITY"

# Columns the staging tests declare not null, unique and domain-checked, and their references.
NOT_NULL_COLUMNS: dict[str, list[str]] = {model: list(columns) for model, columns in declared("not_null").items()}
UNIQUE_COLUMNS: dict[str, list[str]] = {model: list(columns) for model, columns in declared("unique").items()}
ACCEPTED_VALUES: dict[str, dict[str, list]] = declared("accepted_values")
# Inactive products are no failed test, but the report names them.
REPORTED_VALUES = ACCEPTED_VALUES | {"stg_products": ACCEPTED_VALUES["stg_products"] | {"is_active": [True]}}
_MODEL_ENTITY = {
    "stg_customers": "customers",
    "stg_products": "products",
    "stg_orders": "orders",
    "stg_order_lines": "order_lines",
    "stg_payments": "payments",
}


def _staged_models(spark: SparkSession, source_dir: str, models) -> dict[str, DataFrame]:
    return {name: staged(spark, source_dir, _MODEL_ENTITY[name]) for name in models}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


# ---------------------------------------------------------------- declared staging tests


def null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged row holding NULL in a column the staging tests declare not null."""
    models = _staged_models(spark, source_dir, NOT_NULL_COLUMNS)
    return _union(
        [
            checks.check_not_null(models[m], cols).select(F.lit(m).alias("model"), "column", _text(models[m].columns[0]).alias("row_id"))
            for m, cols in NOT_NULL_COLUMNS.items()
        ]
    )


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value of a declared unique staging column found on more than one row, with its row count."""
    models = _staged_models(spark, source_dir, UNIQUE_COLUMNS)
    values = [
        models[m].select(F.lit(m).alias("model"), F.lit(c).alias("column"), _text(c).alias("value"))
        for m, cols in UNIQUE_COLUMNS.items()
        for c in cols
    ]
    return checks.check_unique(_union(values), ["model", "column", "value"]).withColumnRenamed("count", "rows")


def unexpected_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct value of a domain-checked staging column outside its accepted list, with its row count."""
    models = _staged_models(spark, source_dir, REPORTED_VALUES)
    return _union(
        [
            checks.check_accepted_values(models[m], c, values).select(
                F.lit(m).alias("model"), F.lit(c).alias("column"), _text(c).alias("value"), F.col("count").alias("rows")
            )
            for m, cols in REPORTED_VALUES.items()
            for c, values in cols.items()
        ]
    )


def broken_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged child row whose non-NULL foreign key matches no parent row."""
    models = _staged_models(spark, source_dir, _MODEL_ENTITY)
    return _union(
        [
            checks.check_relationship(models[child], col, models[parent], field).select(
                F.lit(child).alias("child_model"),
                F.lit(col).alias("child_column"),
                _text(models[child].columns[0]).alias("child_id"),
                _text(col).alias("missing_value"),
            )
            for child, columns in declared("relationships").items()
            for col, (parent, field) in columns.items()
        ]
    )


# ---------------------------------------------------------------- contract rules on staged rows


def out_of_range_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows whose price, quantity, unit price or registration time lies outside its bounds."""
    s = staged_all(spark, source_dir, ["products", "order_lines", "customers"])
    rules = [
        ("stg_products", s["products"], "base_price_usd", checks.check_range(s["products"], "base_price_usd", schemas.PRICE_USD_MIN, schemas.PRICE_USD_MAX)),
        ("stg_order_lines", s["order_lines"], "quantity", checks.check_range(s["order_lines"], "quantity", schemas.QUANTITY_MIN, schemas.QUANTITY_MAX)),
        ("stg_order_lines", s["order_lines"], "unit_price", checks.check_range(s["order_lines"], "unit_price", lo=0, strict=True)),
        (
            "stg_customers",
            s["customers"],
            "registered_at",
            s["customers"].where(F.col("registered_at") < F.lit(schemas.EARLIEST_REGISTRATION).cast("timestamp_ntz")),
        ),
    ]
    return _union(
        [bad.select(F.lit(m).alias("model"), F.lit(c).alias("column"), _text(df.columns[0]).alias("row_id")) for m, df, c, bad in rules]
    )


def currency_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and order rows whose currency is not their country's, or whose country has no rate."""
    s = staged_all(spark, source_dir, ["customers", "orders"])
    rates = read_rates(spark, source_dir)
    currencies = pr.currency_by_country(rates)
    frames = []
    for model, df, key in [("stg_customers", s["customers"], "customer_id"), ("stg_orders", s["orders"], "order_id")]:
        bad = checks.check_mapping(df.select(key, "country", "currency"), "country", "currency", currencies)
        frames.append(
            pr.with_expected_currency(bad, rates).select(
                F.lit(model).alias("model"), F.col(key).alias("row_id"), "country", "currency", "expected_currency"
            )
        )
    return _union(frames)


def delivery_time_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders without a delivery time ('missing') and cancelled ones with one ('unexpected')."""
    orders = staged(spark, source_dir, "orders")
    status, delivered_at = F.col("status"), F.col("delivered_at")
    missing = (status == "delivered") & delivered_at.isNull()
    unexpected = (status == "cancelled") & delivered_at.isNotNull()
    return checks.check_conditional_null(orders, "delivered_at", status == "delivered", status == "cancelled").select(
        "order_id",
        "status",
        "delivered_at",
        F.when(missing, F.lit("missing")).when(unexpected, F.lit("unexpected")).alias("problem"),
    )


def delivery_not_after_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows delivered at or before the time they were placed."""
    orders = staged(spark, source_dir, "orders")
    return checks.check_column_order(orders, "placed_at", "delivered_at").select("order_id", "placed_at", "delivered_at")


def orders_before_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of an order row and a customer row of its customer where the order came first."""
    s = staged_all(spark, source_dir, ["orders", "customers"])
    return checks.check_parent_order(s["orders"], s["customers"], "customer_id", "placed_at", "registered_at").select(
        "order_id", "customer_id", "placed_at", F.col("_parent_time").alias("registered_at")
    )


def line_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose total is not quantity times unit price, rounded half up to cents."""
    lines = staged(spark, source_dir, "order_lines")
    expected = F.round(F.col("quantity") * F.col("unit_price").cast(CENTS), 2)
    return checks.check_computed(lines, "line_total", F.col("quantity") * F.col("unit_price").cast(CENTS)).select(
        "order_line_id", "quantity", "unit_price", "line_total", expected.cast("double").alias("expected_total")
    )


def key_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys on one side only: customers without orders and unknown order customers; orders without lines and orphan lines."""
    s = staged_all(spark, source_dir, ["customers", "orders", "order_lines"])
    customer_orders = checks.check_coverage(s["customers"], s["orders"], "customer_id").select(
        F.lit("customer_orders").alias("relation"), "key_value", "side"
    )
    order_lines = checks.check_coverage(s["orders"], s["order_lines"], "order_id").select(
        F.lit("order_lines").alias("relation"), "key_value", "side"
    )
    return customer_orders.unionByName(order_lines)


def paid_cancelled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled orders that have a payment, with their number of payment rows."""
    s = staged_all(spark, source_dir, ["orders", "payments"])
    cancelled = s["orders"].where(F.col("status") == "cancelled").select("order_id").distinct()
    payments = s["payments"].where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"))
    return checks.check_disjoint(payments, cancelled, "order_id").select("order_id", "payments")


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose amount differs from their order's line totals, or whose order has no lines."""
    s = staged_all(spark, source_dir, ["payments", "order_lines"])
    return checks.check_reconciliation(s["payments"], s["order_lines"], "order_id", "amount", "line_total").select(
        "payment_id", "order_id", "amount", "lines_total", "difference"
    )


def row_count_check(spark: SparkSession, source_dir: str, table: str, expected: int) -> DataFrame:
    """One row (table, actual, expected) when the named extract's row count differs from ``expected``."""
    entity = next((e for e, n in schemas.EXTRACT_NAMES.items() if table in (e, n)), None)
    if entity is None:
        raise ValueError(f"unknown table {table!r}")
    df = read_entity(spark, source_dir, entity)
    return checks.check_row_count(df, expected).select(F.lit(table).alias("table"), "actual", "expected")


def diff_runs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Row copies found in one orders extract but not the other, as multisets (NULLs equal)."""
    cols = [f.name for f in schemas.ORDERS.fields]
    return checks.diff_tables(a.select(*cols), b.select(*cols))


def diff_order_extracts(spark: SparkSession, a_dir: str, b_dir: str) -> DataFrame:
    """Row copies found in the orders extract of one folder but not the other."""
    return diff_runs(read_entity(spark, a_dir, "orders"), read_entity(spark, b_dir, "orders"))


def exact_repeat_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the raw extracts that arrive more than once with identical values in every column."""
    frames = {schemas.EXTRACT_NAMES[e]: df for e, df in read_extracts(spark, source_dir).items()}
    repeats = checks.exact_repeats_by_table(frames)
    return _union(
        [
            repeats[table].select(F.lit(table).alias("table"), _text(frames[table].columns[0]).alias("row_id"), "copies")
            for table in frames
        ]
    )


def status_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose rows disagree on status (a later row corrected it), with each status seen.

    One row per order id with more than one distinct staged status, NULL
    counting as a status: statuses (sorted, non-NULL ones) and the number of rows.
    """
    orders = staged(spark, source_dir, "orders").where(F.col("order_id").isNotNull())
    per_status = orders.groupBy("order_id", "status").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_status.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_statuses"),
            F.array_sort(F.collect_list("status")).alias("statuses"),
            F.sum("n").alias("rows"),
        )
        .where(F.col("distinct_statuses") > 1)
    )


# ---------------------------------------------------------------- business rules


def expected_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row with the currency its country implies; a country without a rate fails the job."""
    orders = read_entity(spark, source_dir, "orders").select("order_id", "country", "currency")
    return pr.with_currency(orders, read_rates(spark, source_dir))


def price_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line priced from its product's USD price and the rate of its order's currency."""
    e = read_extracts(spark, source_dir, ["order_lines", "orders", "products"])
    return pr.price_order_lines(e["order_lines"], e["orders"], e["products"], read_rates(spark, source_dir))


def line_price_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose recorded unit price or total differs from the recomputed price, to the cent."""
    e = read_extracts(spark, source_dir, ["order_lines", "orders", "products"])
    return pr.line_price_mismatches(e["order_lines"], e["orders"], e["products"], read_rates(spark, source_dir))


def product_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and month: priced lines and those whose unit price drifted from price times rate."""
    e = read_extracts(spark, source_dir, ["order_lines", "orders", "products"])
    return pr.price_drift(e["order_lines"], e["orders"], e["products"], read_rates(spark, source_dir))


def derive_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The expected payment of every order that is not cancelled."""
    s = staged_all(spark, source_dir, ["orders", "order_lines"])
    return pr.derive_payments(s["orders"], s["order_lines"])


# ---------------------------------------------------------------- quarantine

ORDER_RULES = [
    "bad_status",
    "before_registration",
    "delivery_not_after_placement",
    "duplicate_order",
    "missing_delivery",
    "null_customer",
    "unexpected_delivery",
    "unknown_customer",
]


def flag_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged orders with ``reasons``: the sorted names of the rules each row breaks.

    The customers' times and the repeated order ids are stored before they are
    joined: Spark splits a customer with very many orders only between plain inputs.
    """
    known = customers.where(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("_cid")).agg(
        F.max("registered_at").alias("_latest_registration")
    )
    copies = orders.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("_oid")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    known, copies = stored(known, "known-customers"), stored(copies.where("_copies > 1"), "repeated-orders")
    joined = orders.join(known, orders["customer_id"] == F.col("_cid"), "left").join(
        copies, orders["order_id"] == F.col("_oid"), "left"
    )
    status, delivered_at, placed_at = F.col("status"), F.col("delivered_at"), F.col("placed_at")
    rules = {
        "null_customer": F.col("customer_id").isNull(),
        "unknown_customer": F.col("customer_id").isNotNull() & F.col("_cid").isNull(),
        "bad_status": status.isNull() | ~status.isin(*schemas.ORDER_STATUSES),
        "missing_delivery": (status == "delivered") & delivered_at.isNull(),
        "unexpected_delivery": (status == "cancelled") & delivered_at.isNotNull(),
        "delivery_not_after_placement": delivered_at <= placed_at,
        "before_registration": placed_at < F.col("_latest_registration"),
        "duplicate_order": F.col("_oid").isNotNull(),
    }
    reasons = F.array_sort(
        F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
            lambda x: x.isNotNull(),
        )
    )
    return joined.select(*orders.columns, reasons.alias("reasons"))


def quarantine_bad_orders(spark: SparkSession, source_dir: str, namespace: str = QUALITY_NAMESPACE) -> DataFrame:
    """Write clean orders to ``ORDERS_CLEAN`` and failing ones to ``ORDERS_QUARANTINE``; return the quarantine.

    The rule flags are computed once and stored in the shared folder, so
    the two writes do not recompute the joins; clean and quarantined rows
    together are all rows.
    """
    s = staged_all(spark, source_dir, ["orders", "customers"])
    flagged = stored(flag_orders(s["orders"], s["customers"]), "flagged-orders")
    clean = flagged.where(F.size("reasons") == 0).drop("reasons")
    publish_table(clean, "orders_clean", namespace)
    return publish_table(flagged.where(F.size("reasons") > 0), "orders_quarantine", namespace)


# ---------------------------------------------------------------- what the reports return, as SQL


_FIRST_COLUMN = {
    "stg_customers": "customer_id",
    "stg_products": "product_id",
    "stg_orders": "order_id",
    "stg_order_lines": "order_line_id",
    "stg_payments": "payment_id",
}

def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


NULL_VIOLATIONS_SQL = with_ctes(
    STAGING_CTES,
    _sql_union(
        [
            f"SELECT '{m}' AS model, '{c}' AS \"column\", CAST({_FIRST_COLUMN[m]} AS VARCHAR) AS row_id "
            f"FROM {m} WHERE {c} IS NULL"
            for m, cols in NOT_NULL_COLUMNS.items()
            for c in cols
        ]
    ),
)

DUPLICATE_KEYS_SQL = with_ctes(
    STAGING_CTES,
    "SELECT model, \"column\", value, CAST(COUNT(*) AS BIGINT) AS rows FROM (\n"
    + _sql_union(
        [
            f"SELECT '{m}' AS model, '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM {m} WHERE {c} IS NOT NULL"
            for m, cols in UNIQUE_COLUMNS.items()
            for c in cols
        ]
    )
    + "\n) GROUP BY model, \"column\", value HAVING COUNT(*) > 1",
)


def _sql_list(values: list) -> str:
    return ", ".join("true" if v is True else f"'{v}'" for v in values)


UNEXPECTED_VALUES_SQL = with_ctes(
    STAGING_CTES,
    "SELECT model, \"column\", value, CAST(COUNT(*) AS BIGINT) AS rows FROM (\n"
    + _sql_union(
        [
            f"SELECT '{m}' AS model, '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM {m} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_sql_list(values)})"
            for m, cols in REPORTED_VALUES.items()
            for c, values in cols.items()
        ]
    )
    + "\n) GROUP BY model, \"column\", value",
)

BROKEN_REFERENCES_SQL = with_ctes(
    STAGING_CTES,
    _sql_union(
        [
            f"SELECT '{child}' AS child_model, '{col}' AS child_column, CAST({_FIRST_COLUMN[child]} AS VARCHAR) AS child_id, "
            f"CAST({col} AS VARCHAR) AS missing_value FROM {child} c "
            f"WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = c.{col})"
            for child, columns in declared("relationships").items()
            for col, (parent, field) in columns.items()
        ]
    ),
)

OUT_OF_RANGE_VALUES_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT 'stg_products' AS model, 'base_price_usd' AS "column", product_id AS row_id FROM stg_products
WHERE base_price_usd < 5.0 OR base_price_usd > 120.0
UNION ALL
SELECT 'stg_order_lines', 'quantity', order_line_id FROM stg_order_lines WHERE quantity < 1 OR quantity > 3
UNION ALL
SELECT 'stg_order_lines', 'unit_price', order_line_id FROM stg_order_lines WHERE unit_price <= 0
UNION ALL
SELECT 'stg_customers', 'registered_at', customer_id FROM stg_customers
WHERE registered_at < TIMESTAMP '2023-01-01 00:00:00'""",
)

CURRENCY_MISMATCHES_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT 'stg_customers' AS model, c.customer_id AS row_id, c.country, c.currency, r.currency AS expected_currency
FROM stg_customers c LEFT JOIN fx_rates r ON c.country = r.country
WHERE r.currency IS NULL OR c.currency IS DISTINCT FROM r.currency
UNION ALL
SELECT 'stg_orders', o.order_id, o.country, o.currency, r.currency
FROM stg_orders o LEFT JOIN fx_rates r ON o.country = r.country
WHERE r.currency IS NULL OR o.currency IS DISTINCT FROM r.currency""",
)

DELIVERY_TIME_PRESENCE_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT order_id, status, delivered_at,
       CASE WHEN status = 'delivered' THEN 'missing' ELSE 'unexpected' END AS problem
FROM stg_orders
WHERE (status = 'delivered' AND delivered_at IS NULL) OR (status = 'cancelled' AND delivered_at IS NOT NULL)""",
)

DELIVERY_NOT_AFTER_PLACEMENT_SQL = with_ctes(
    STAGING_CTES,
    "SELECT order_id, placed_at, delivered_at FROM stg_orders WHERE delivered_at <= placed_at",
)

ORDERS_BEFORE_REGISTRATION_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT o.order_id, o.customer_id, o.placed_at, c.registered_at
FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
WHERE o.placed_at < c.registered_at""",
)

LINE_TOTAL_MISMATCHES_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT order_line_id, quantity, unit_price, line_total,
       CAST(ROUND(quantity * CAST(unit_price AS DECIMAL(18,2)), 2) AS DOUBLE) AS expected_total
FROM stg_order_lines
WHERE CAST(line_total AS DECIMAL(18,2)) <> ROUND(quantity * CAST(unit_price AS DECIMAL(18,2)), 2)""",
)

KEY_COVERAGE_GAPS_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT relation, key_value, CASE WHEN p = 1 THEN 'parent_only' ELSE 'child_only' END AS side
FROM (
  SELECT 'customer_orders' AS relation, key_value, MAX(p) AS p, MAX(c) AS c FROM (
    SELECT customer_id AS key_value, 1 AS p, 0 AS c FROM stg_customers
    UNION ALL SELECT customer_id, 0, 1 FROM stg_orders) WHERE key_value IS NOT NULL GROUP BY key_value
  UNION ALL
  SELECT 'order_lines', key_value, MAX(p), MAX(c) FROM (
    SELECT order_id AS key_value, 1 AS p, 0 AS c FROM stg_orders
    UNION ALL SELECT order_id, 0, 1 FROM stg_order_lines) WHERE key_value IS NOT NULL GROUP BY key_value)
WHERE p <> c""",
)

PAID_CANCELLED_ORDERS_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS payments FROM stg_payments
WHERE order_id IN (SELECT order_id FROM stg_orders WHERE status = 'cancelled')
GROUP BY order_id""",
)

PAYMENT_RECONCILIATION_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT p.payment_id, p.order_id, p.amount, CAST(t.s AS DOUBLE) AS lines_total,
       CAST(CAST(p.amount AS DECIMAL(18,2)) - t.s AS DOUBLE) AS difference
FROM stg_payments p
LEFT JOIN (SELECT order_id, SUM(CAST(line_total AS DECIMAL(18,2))) AS s FROM stg_order_lines GROUP BY order_id) t
  ON p.order_id = t.order_id
WHERE t.order_id IS NULL OR p.amount IS NULL OR CAST(p.amount AS DECIMAL(18,2)) <> t.s""",
)

EXACT_REPEAT_ROWS_SQL = _sql_union(
    [
        f"SELECT '{schemas.EXTRACT_NAMES[entity]}' AS \"table\", CAST({schema.fields[0].name} AS VARCHAR) AS row_id, "
        f"CAST(COUNT(*) AS BIGINT) AS copies FROM {schemas.EXTRACT_NAMES[entity]} "
        f"GROUP BY {', '.join(f.name for f in schema.fields)} HAVING COUNT(*) > 1"
        for entity, schema in schemas.ENTITY_SCHEMAS.items()
    ]
)

_PRICED_BODY = """
SELECT l.order_line_id, l.order_id, l.product_id, l.quantity, p.name AS product_name, p.category,
       l.unit_price AS recorded_unit_price, l.line_total AS recorded_line_total,
       ROUND(CAST(p.base_price_usd AS DECIMAL(18,2)) * CAST(r.rate_from_usd AS DECIMAL(18,6)), 2) AS unit,
       ROUND(CAST(p.base_price_usd AS DECIMAL(18,2)) * CAST(r.rate_from_usd AS DECIMAL(18,6)), 2) * l.quantity AS total
FROM shop_order_lines l
JOIN (SELECT DISTINCT order_id, currency FROM shop_orders) o ON l.order_id = o.order_id
JOIN (SELECT DISTINCT currency, rate_from_usd FROM fx_rates) r ON o.currency = r.currency
JOIN (SELECT DISTINCT product_id, name, category, base_price_usd FROM shop_products) p ON l.product_id = p.product_id"""

PRICE_ORDER_LINES_SQL = with_ctes(
    [("priced", _PRICED_BODY)],
    """
SELECT order_line_id, order_id, product_id, quantity, product_name, category,
       CAST(unit AS DOUBLE) AS unit_price, CAST(total AS DOUBLE) AS line_total FROM priced""",
)

LINE_PRICE_MISMATCHES_SQL = with_ctes(
    [("priced", _PRICED_BODY)],
    """
SELECT order_line_id, recorded_unit_price, CAST(unit AS DOUBLE) AS expected_unit_price,
       recorded_line_total, CAST(total AS DOUBLE) AS expected_line_total FROM priced
WHERE CAST(recorded_unit_price AS DECIMAL(18,2)) IS DISTINCT FROM CAST(unit AS DECIMAL(18,2))
   OR CAST(recorded_line_total AS DECIMAL(18,2)) IS DISTINCT FROM CAST(total AS DECIMAL(18,2))""",
)

EXPECTED_CURRENCY_SQL = """
SELECT o.order_id, o.country, o.currency, r.currency AS expected_currency
FROM shop_orders o LEFT JOIN fx_rates r ON o.country = r.country"""

DERIVE_PAYMENTS_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT 'PAY-' || o.order_id AS payment_id, o.order_id, o.customer_id,
       COALESCE(CAST(t.s AS DOUBLE), 0.0) AS amount, o.currency, CAST(NULL AS VARCHAR) AS payment_method,
       o.placed_at AS paid_at, 'completed' AS status
FROM (SELECT DISTINCT order_id, customer_id, currency, placed_at FROM stg_orders
      WHERE status IS DISTINCT FROM 'cancelled') o
LEFT JOIN (SELECT order_id, SUM(CAST(line_total AS DECIMAL(18,2))) AS s FROM stg_order_lines GROUP BY order_id) t
  ON o.order_id = t.order_id""",
)

QUARANTINE_BAD_ORDERS_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT * FROM (
  SELECT o.*, list_sort(list_filter([
      CASE WHEN o.status IS NULL OR o.status NOT IN ('delivered', 'cancelled') THEN 'bad_status' END,
      CASE WHEN o.placed_at < k.latest THEN 'before_registration' END,
      CASE WHEN o.delivered_at <= o.placed_at THEN 'delivery_not_after_placement' END,
      CASE WHEN d.n > 1 THEN 'duplicate_order' END,
      CASE WHEN o.status = 'delivered' AND o.delivered_at IS NULL THEN 'missing_delivery' END,
      CASE WHEN o.customer_id IS NULL THEN 'null_customer' END,
      CASE WHEN o.status = 'cancelled' AND o.delivered_at IS NOT NULL THEN 'unexpected_delivery' END,
      CASE WHEN o.customer_id IS NOT NULL AND k.customer_id IS NULL THEN 'unknown_customer' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM stg_orders o
  LEFT JOIN (SELECT customer_id, MAX(registered_at) AS latest FROM stg_customers
             WHERE customer_id IS NOT NULL GROUP BY customer_id) k ON o.customer_id = k.customer_id
  LEFT JOIN (SELECT order_id, COUNT(*) AS n FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id) d
    ON o.order_id = d.order_id)
WHERE len(reasons) > 0""",
)

STATUS_CORRECTIONS_SQL = with_ctes(
    STAGING_CTES,
    """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS distinct_statuses,
       COALESCE(list_sort(list(status) FILTER (WHERE status IS NOT NULL)), []) AS statuses,
       CAST(SUM(n) AS BIGINT) AS rows
FROM (SELECT order_id, status, COUNT(*) AS n FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id, status)
GROUP BY order_id HAVING COUNT(*) > 1""",
)

PRODUCT_PRICE_DRIFT_SQL = with_ctes(
    [("priced", _PRICED_BODY)],
    """
SELECT p.product_id, m.month, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE CAST(p.recorded_unit_price AS DECIMAL(18,2)) IS DISTINCT FROM CAST(p.unit AS DECIMAL(18,2))) AS BIGINT)
         AS drifted_lines,
       CAST(MAX(ABS(CAST(p.recorded_unit_price AS DECIMAL(18,2)) - CAST(p.unit AS DECIMAL(18,2)))) AS DOUBLE) AS max_abs_drift
FROM priced p
JOIN (SELECT order_id, CAST(date_trunc('month', CAST(MIN(placed_at) AS DATE)) AS TIMESTAMP) AS month
      FROM shop_orders GROUP BY order_id) m ON p.order_id = m.order_id
GROUP BY p.product_id, m.month""",
)

"""The nightly refresh: load raw tables, build the ten models, run the data tests, check freshness.

* ``load_raw_tables`` replaces RAW.CUSTOMERS ... RAW.PAYMENTS from the extracts.
  All five inputs are resolved (and checked to exist) before the first write;
  the five writes then run as concurrent jobs.
* ``build_models`` publishes the five staging and two intermediate models as
  catalog views (STAGING, INTERMEDIATE) and stores the three marts (MARTS).
  One run aggregates the order lines once: the enriched orders are stored in
  the shared folder, and marts, row counts and tests follow from them.
* ``run_data_tests`` runs the 64 declared tests reading each model once: rows
  emit test events (NULLs, key values, values outside a list, child and parent
  keys) and one shuffle over all events yields every failure count.

Every stage rewrites its outputs in full, so a rerun or a restart after a
stop ends with the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import checks
from orderlake.operators import models as m
from orderlake.plans.column_tests import DEFAULT_SUITE
from orderlake.plans.marts import LINE_CTES
from orderlake.plans.staged import with_ctes
from orderlake.session import new_run_dir
from orderlake.sources.extracts import normalize_raw, read_extracts
from orderlake.sources.tables import export_entities as write_entities
from orderlake.sources.tables import ensure_namespace, publish_view, read_source, stored, write_table

RAW_NAMESPACE = "RAW"
STAGING_NAMESPACE = "STAGING"
INTERMEDIATE_NAMESPACE = "INTERMEDIATE"
MARTS_NAMESPACE = "MARTS"
RAW_TABLES = {e: e.upper() for e in schemas.ENTITIES}
DEFAULT_AS_OF = "2024-01-31 00:00:00"

# (model, kind, namespace) in build order.
MODELS: list[tuple[str, str, str]] = [
    ("stg_customers", "view", STAGING_NAMESPACE),
    ("stg_products", "view", STAGING_NAMESPACE),
    ("stg_orders", "view", STAGING_NAMESPACE),
    ("stg_order_lines", "view", STAGING_NAMESPACE),
    ("stg_payments", "view", STAGING_NAMESPACE),
    ("int_orders_enriched", "view", INTERMEDIATE_NAMESPACE),
    ("int_customer_orders_summary", "view", INTERMEDIATE_NAMESPACE),
    ("fct_orders", "table", MARTS_NAMESPACE),
    ("dim_customers", "table", MARTS_NAMESPACE),
    ("mart_sales_daily", "table", MARTS_NAMESPACE),
]
MODEL_NAMESPACE = {name: ns for name, _, ns in MODELS}


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small result table of per-table figures (a handful of rows, never data rows)."""
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- load


def _write_all(tables: dict[str, tuple[DataFrame, str]], parallel: int = 4) -> dict[str, int]:
    """Write independent tables as concurrent Spark jobs; {name: rows written}.

    Each value is (DataFrame, namespace). The first failure is raised after
    the running writes finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = {name: pool.submit(write_table, df, name, ns) for name, (df, ns) in tables.items()}
        return {name: f.result()[1] for name, f in futures.items()}


def load_raw_tables(spark: SparkSession, source_dir: str, namespace: str = RAW_NAMESPACE) -> DataFrame:
    """Replace the five raw tables from the extracts; one row (table, rows) per table.

    All five extracts are resolved first, so a missing file fails the job
    before any table is written; the five writes then run concurrently.
    """
    written = store_raw(spark, read_extracts(spark, source_dir), namespace)
    return _report(spark, list(written.items()), "table string, rows bigint")


def store_raw(spark: SparkSession, frames: dict[str, DataFrame], namespace: str = RAW_NAMESPACE) -> dict[str, int]:
    """Store each entity's rows as its raw table; {table: rows written}."""
    ensure_namespace(spark, namespace)
    return _write_all({RAW_TABLES[e]: (normalize_raw(df), namespace) for e, df in frames.items()})


# ---------------------------------------------------------------- build

def named(*groups: dict[str, str]) -> str:
    """Measures as a select list."""
    return ", ".join(f"{sql} AS {name}" for group in groups for name, sql in group.items())


# Catalog view definitions (Spark SQL), in dependency order.
VIEW_SQL: dict[str, str] = {
    "stg_customers": """
SELECT CUSTOMER_ID AS customer_id, FIRST_NAME AS first_name, LAST_NAME AS last_name,
       COUNTRY AS country, CURRENCY AS currency, CITY AS city,
       CAST(REGISTERED_AT AS TIMESTAMP_NTZ) AS registered_at, CAST(IS_ACTIVE AS BOOLEAN) AS is_active,
       lower(EMAIL) AS email
FROM {raw}.CUSTOMERS""",
    "stg_products": """
SELECT PRODUCT_ID AS product_id, NAME AS product_name, CATEGORY AS category,
       CAST(BASE_PRICE_USD AS DOUBLE) AS base_price_usd, CAST(IS_ACTIVE AS BOOLEAN) AS is_active
FROM {raw}.PRODUCTS""",
    "stg_orders": """
SELECT ORDER_ID AS order_id, CUSTOMER_ID AS customer_id, COUNTRY AS country, CURRENCY AS currency,
       CAST(PLACED_AT AS TIMESTAMP_NTZ) AS placed_at, CAST(DELIVERED_AT AS TIMESTAMP_NTZ) AS delivered_at,
       lower(STATUS) AS status
FROM {raw}.ORDERS""",
    "stg_order_lines": """
SELECT ORDER_LINE_ID AS order_line_id, ORDER_ID AS order_id, PRODUCT_ID AS product_id,
       PRODUCT_NAME AS product_name, CATEGORY AS category, CAST(round(QUANTITY) AS BIGINT) AS quantity,
       CAST(UNIT_PRICE AS DOUBLE) AS unit_price, CAST(LINE_TOTAL AS DOUBLE) AS line_total
FROM {raw}.ORDER_LINES""",
    "stg_payments": """
SELECT PAYMENT_ID AS payment_id, ORDER_ID AS order_id, CUSTOMER_ID AS customer_id,
       CAST(AMOUNT AS DOUBLE) AS amount, CURRENCY AS currency, CAST(PAID_AT AS TIMESTAMP_NTZ) AS paid_at,
       lower(PAYMENT_METHOD) AS payment_method, lower(STATUS) AS status
FROM {raw}.PAYMENTS""",
    "int_orders_enriched": f"""
SELECT {", ".join(c for c in m.ENRICHED_COLUMNS if c not in m.ORDER_DAYS)}, {named(m.ORDER_DAYS)}
FROM {{staging}}.STG_ORDERS
LEFT JOIN (SELECT order_id, {named(m.ORDER_MEASURES)} FROM {{staging}}.STG_ORDER_LINES GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT customer_id, first_name, last_name, city, registered_at AS customer_registered_at
           FROM {{staging}}.STG_CUSTOMERS) USING (customer_id)""",
    "int_customer_orders_summary": f"""
SELECT *, {named(m.REPEAT_BUYING)}
FROM (SELECT {", ".join(m.CUSTOMER_KEYS)}, {named(m.CUSTOMER_COUNTS, m.CUSTOMER_REVENUE, m.CUSTOMER_ACTIVITY)}
      FROM {{intermediate}}.INT_ORDERS_ENRICHED GROUP BY {", ".join(m.CUSTOMER_KEYS)})""",
}


def model_table(spark: SparkSession, model: str, prefix: str = "") -> DataFrame:
    """A built model, read by name from the catalog; ``prefix`` as in ``build_models``."""
    return read_source(spark, prefix + MODEL_NAMESPACE[model], model)


def build(spark: SparkSession, raw_namespace: str = RAW_NAMESPACE, prefix: str = "") -> dict[str, tuple[DataFrame, int]]:
    """Publish the seven views and store the three marts; {model: (its rows, their number)}.

    The enriched orders and the customer summary are stored once for the run. The marts,
    the counts and later tests read those instead of going through the order lines again.
    """
    names = {"raw": raw_namespace.upper(), "staging": prefix + STAGING_NAMESPACE, "intermediate": prefix + INTERMEDIATE_NAMESPACE}
    views = {v: publish_view(sql.format(**names), v, prefix + MODEL_NAMESPACE[v]) for v, sql in VIEW_SQL.items()}
    built = views | m.order_models(
        views["stg_orders"], views["stg_order_lines"], views["stg_customers"], keep=lambda df: stored(df, "refresh")
    )
    ensure_namespace(spark, prefix + MARTS_NAMESPACE)
    rows = _write_all({mart: (built[mart], prefix + MARTS_NAMESPACE) for mart, kind, _ in MODELS if kind == "table"})
    counts = [built[v].agg(F.count("*").alias("rows")).select(F.lit(v).alias("model"), "rows") for v in views]
    rows |= {r["model"]: r["rows"] for r in _union(counts).collect()}
    return {
        model: (model_table(spark, model, prefix) if kind == "table" else built[model], rows[model]) for model, kind, _ in MODELS
    }


def build_models(spark: SparkSession, raw_namespace: str = RAW_NAMESPACE, prefix: str = "") -> DataFrame:
    """Publish the seven views, store the three marts; one row (model, kind, namespace, rows) per model.

    ``prefix`` goes before the models' namespaces, to keep a second set beside the first.
    """
    built = build(spark, raw_namespace, prefix)
    rows = [(model, kind, prefix + namespace, built[model][1]) for model, kind, namespace in MODELS]
    return _report(spark, rows, "model string, kind string, namespace string, rows bigint")


def build_all_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw tables from the extracts, then build all ten models."""
    load_raw_tables(spark, source_dir)
    return build_models(spark)


# ---------------------------------------------------------------- data tests

def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_tests(models: dict[str, DataFrame], suite=DEFAULT_SUITE) -> DataFrame:
    """Run a suite over built models; one row (model, test, column, failures, status) per test, in the suite's order."""
    counted = checks.count_failures(models, suite)
    return counted.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def run_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all models from the extracts, then run the default suite of 64 tests on them."""
    load_raw_tables(spark, source_dir)
    return run_tests({model: rows for model, (rows, _) in build(spark).items()})


# ---------------------------------------------------------------- freshness

FRESHNESS_SOURCES = [("CUSTOMERS", "customers", "registered_at"), ("ORDERS", "orders", "placed_at"), ("PAYMENTS", "payments", "paid_at")]


def freshness_report(frames: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per source: newest business time, its age in hours at ``as_of``, and pass/warn/error."""
    return _union(
        [
            checks.source_freshness(
                frames[entity], col, as_of, schemas.FRESHNESS_WARN_HOURS, schemas.FRESHNESS_ERROR_HOURS
            ).select(F.lit(source).alias("source"), "newest", "age_hours", "status")
            for source, entity, col in FRESHNESS_SOURCES
        ]
    )


def source_freshness(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How stale the customers, orders and payments extracts are at ``as_of``."""
    return freshness_report(read_extracts(spark, source_dir, ["customers", "orders", "payments"]), as_of)


# ---------------------------------------------------------------- export and the whole refresh


def export_entities(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write each entity to ``<target_dir>/<entity>.parquet``; one row (entity, rows) per entity.

    Without ``target_dir`` a fresh folder under the shared checkpoint folder is used.
    """
    return write_entities(read_extracts(spark, source_dir), target_dir or new_run_dir(spark, "exports"))


def nightly_refresh(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load, build, test and check freshness; one status row (step, stage, problems, outcome) per stage.

    A failing load or build raises and stops the run; failing tests or stale
    sources are reported and leave the build in place.
    """
    load_raw_tables(spark, source_dir)
    models = {model: rows for model, (rows, _) in build(spark).items()}
    raw = {entity: read_source(spark, RAW_NAMESPACE, RAW_TABLES[entity]) for _, entity, _ in FRESHNESS_SOURCES}
    with ThreadPoolExecutor(max_workers=2) as pool:
        tests = pool.submit(run_tests(models).where(F.col("status") == "fail").count)
        freshness = pool.submit(freshness_report(raw, as_of).where(F.col("status") != "pass").count)
        failed_tests, stale = tests.result(), freshness.result()
    stages = [("load", 0), ("build", 0), ("test", failed_tests), ("freshness", stale)]
    rows = [(i + 1, stage, n, "ok" if n == 0 else "issues") for i, (stage, n) in enumerate(stages)]
    return _report(spark, rows, "step bigint, stage string, problems bigint, outcome string")


# ---------------------------------------------------------------- what the jobs return, as SQL


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def suite_sql(suite) -> str:
    """SQL returning (model, test, column, failures, status) for each test of ``suite``."""
    parts = []
    for model, test, col, arg in suite:
        if test == "not_null":
            n = f"(SELECT COUNT(*) FROM {model} WHERE {col} IS NULL)"
        elif test == "unique":
            n = f"(SELECT COUNT(*) FROM (SELECT {col} FROM {model} WHERE {col} IS NOT NULL GROUP BY {col} HAVING COUNT(*) > 1))"
        elif test == "accepted_values":
            n = f"(SELECT COUNT(DISTINCT {col}) FROM {model} WHERE {col} IS NOT NULL AND {col} NOT IN ({_sql_list(arg)}))"
        else:
            parent, field = arg
            n = (
                f"(SELECT COUNT(*) FROM {model} c WHERE {col} IS NOT NULL "
                f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = c.{col}))"
            )
        parts.append(
            f"SELECT '{model}' AS model, '{test}' AS test, '{col}' AS \"column\", CAST({n} AS BIGINT) AS failures, "
            f"CASE WHEN {n} = 0 THEN 'pass' ELSE 'fail' END AS status"
        )
    return "\nUNION ALL\n".join(parts)


LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{RAW_TABLES[e]}' AS \"table\", CAST(COUNT(*) AS BIGINT) AS rows FROM {schemas.EXTRACT_NAMES[e]}"
    for e in schemas.ENTITIES
)

BUILD_ALL_MODELS_SQL = with_ctes(
    LINE_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS model, '{kind}' AS kind, '{ns}' AS namespace, CAST(COUNT(*) AS BIGINT) AS rows FROM {name}"
        for name, kind, ns in MODELS
    ),
)

RUN_DATA_TESTS_SQL = with_ctes(LINE_CTES, suite_sql(DEFAULT_SUITE))

_FRESHNESS_BODY = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS source, newest,
       date_diff('microsecond', newest, TIMESTAMP '{DEFAULT_AS_OF}') / 3600000000.0 AS age_hours,
       CASE WHEN newest IS NULL OR date_diff('microsecond', newest, TIMESTAMP '{DEFAULT_AS_OF}') > 48 * 3600000000 THEN 'error'
            WHEN date_diff('microsecond', newest, TIMESTAMP '{DEFAULT_AS_OF}') > 24 * 3600000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT MAX({col}) AS newest FROM {schemas.EXTRACT_NAMES[entity]})"""
    for source, entity, col in FRESHNESS_SOURCES
)

SOURCE_FRESHNESS_SQL = _FRESHNESS_BODY

EXPORT_ENTITIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS entity, CAST(COUNT(*) AS BIGINT) AS rows FROM {schemas.EXTRACT_NAMES[e]}" for e in schemas.ENTITIES
)

NIGHTLY_REFRESH_SQL = with_ctes(
    LINE_CTES + [("tests", suite_sql(DEFAULT_SUITE)), ("freshness", _FRESHNESS_BODY)],
    """
SELECT CAST(1 AS BIGINT) AS step, 'load' AS stage, CAST(0 AS BIGINT) AS problems, 'ok' AS outcome
UNION ALL SELECT 2, 'build', 0, 'ok'
UNION ALL SELECT 3, 'test', n, CASE WHEN n = 0 THEN 'ok' ELSE 'issues' END
          FROM (SELECT COUNT(*) AS n FROM tests WHERE status = 'fail')
UNION ALL SELECT 4, 'freshness', n, CASE WHEN n = 0 THEN 'ok' ELSE 'issues' END
          FROM (SELECT COUNT(*) AS n FROM freshness WHERE status <> 'pass')""",
)

"""Publishing to the catalog: namespaces, stored tables, views and Parquet exports.

Each write goes to a new folder inside the table's own, and only then does the
catalog point at it. Readers that began earlier keep their files, so builds,
loads and kept results never break each other. Old versions stay until the
storage's own expiry rule removes them.
Tables are compressed with zstd, which halves long random keys; Spark's default hardly shrinks them.
Row counts come from ``DataFrame.observe`` during the write, not from a
second scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_run_dir

DEFAULT_NAMESPACE = "PUBLIC"


def ensure_namespace(spark: SparkSession, namespace: str) -> str:
    """Create the namespace if absent; return its storage location, which every executor must reach."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    location = spark.catalog.getDatabase(namespace).locationUri.rstrip("/")
    check_shared(location, spark.sparkContext.master, spark.conf.get("spark.checkpoint.dir", None))
    return location


def check_shared(location: str, master: str, shared_folder: str | None) -> None:
    """Refuse a machine-local warehouse on a cluster, where tables would land on single machines.

    A ``file:`` location passes only if the cluster's shared folder is a mounted one as well.
    """
    mounted = shared_folder is not None and shared_folder.startswith(("file:", "/"))
    if location.startswith(("file:", "/")) and not master.startswith("local") and not mounted:
        raise RuntimeError(f"{location} is local to one machine; set spark.sql.warehouse.dir to shared storage")


def qualified_name(name: str, namespace: str | None = None, default_namespace: str = DEFAULT_NAMESPACE) -> str:
    """``NAMESPACE.NAME`` in upper case: the layer's namespace if given, else the default."""
    return f"{(namespace or default_namespace).upper()}.{name.upper()}"


def write_table(
    df: DataFrame,
    name: str,
    namespace: str | None = None,
    default_namespace: str = DEFAULT_NAMESPACE,
) -> tuple[str, int]:
    """Replace table ``NAMESPACE.NAME`` with ``df``; return its name and the rows written."""
    spark = df.sparkSession
    qualified = qualified_name(name, namespace, default_namespace)
    ns, table = qualified.split(".")
    location = ensure_namespace(spark, ns)
    version = uuid.uuid4().hex
    counted = Observation(f"rows_{ns}_{table}_{version}")
    path = f"{location}/{table.lower()}/{version}"
    df.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(path, compression="zstd")
    if spark.catalog.tableExists(qualified) and spark.table(qualified).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(qualified, path, "parquet")
    return qualified, int(counted.get["rows"])


def publish_table(
    df: DataFrame,
    name: str,
    namespace: str | None = None,
    default_namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Store ``df`` as ``NAMESPACE.NAME`` (replaced in full) and return the stored table."""
    qualified, _ = write_table(df, name, namespace, default_namespace)
    return df.sparkSession.table(qualified)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    Cuts lineage so that a lost executor costs only its own tasks, and gives
    later joins plain inputs that adaptive execution can split when skewed.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_view(view: DataFrame | str, name: str, namespace: str | None = None) -> DataFrame:
    """Expose ``view`` to SQL without storing its rows, and return it as a table.

    A DataFrame becomes a view of this session called ``name``. SQL text becomes, or
    replaces, the catalog view ``NAMESPACE.NAME``, which all sessions see.
    """
    if isinstance(view, DataFrame):
        view.createOrReplaceTempView(name)
        return view.sparkSession.table(name)
    spark, qualified = SparkSession.active(), qualified_name(name, namespace)
    ensure_namespace(spark, qualified.split(".")[0])
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {view}")
    return spark.table(qualified)


def read_source(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """A declared raw table by its logical name, such as ``read_source(spark, "RAW", "ORDERS")``."""
    return spark.table(qualified_name(table, namespace))


def export_parquet(df: DataFrame, path: str) -> int:
    """Write ``df`` as a Parquet dataset at ``path`` (replacing earlier output); return rows written."""
    counted = Observation(f"export_{abs(hash(path))}")
    df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(counted.get["rows"])


def export_entities(frames: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Write each frame to ``<target_dir>/<name>.parquet``; one row (entity, rows) per frame."""
    target = target_dir.rstrip("/")
    written = [(name, export_parquet(df, f"{target}/{name}.parquet")) for name, df in frames.items()]
    spark = next(iter(frames.values())).sparkSession
    return spark.createDataFrame(written, "entity string, rows bigint")

"""Streaming sources over the extract folders, and per-batch state kept in the shared folder.

A stream reads an entity's extract with its declared schema, file by file in
arrival order. Jobs that keep state outside Spark's state store write it as
Parquet under a state folder, one folder per micro-batch id; a replayed batch
overwrites its own folder, so a restart never counts rows twice. Every
``COMPACT_EVERY`` batches the stored rows are rewritten as one snapshot, and
reads open the newest snapshot and the few batch folders after it by path,
never listing the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.schemas import ENTITY_SCHEMAS, EXTRACT_NAMES

BATCH = "batch"


def entity_stream(
    spark: SparkSession,
    source_dir: str,
    entity: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An entity's extract as a stream with its declared schema.

    The extract may be a folder of Parquet files (read file by file) or a
    single Parquet file in ``source_dir`` (matched by name).
    """
    reader = spark.readStream.schema(ENTITY_SCHEMAS[entity])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = f"{EXTRACT_NAMES[entity]}.parquet"
    path = f"{source_dir.rstrip('/')}/{name}"
    if is_file(spark, path):
        return reader.option("pathGlobFilter", name).parquet(source_dir)
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the path's own file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def tagged_union(frames: dict[str, DataFrame]) -> DataFrame:
    """Several streams as one, each row tagged with its entity in ``entity``."""
    tagged = [df.withColumn("entity", F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def entity_rows(batch: DataFrame, entity: str) -> DataFrame:
    """The rows of one entity in a tagged batch, with that entity's columns only."""
    return batch.where(F.col("entity") == entity).select(*[f.name for f in ENTITY_SCHEMAS[entity].fields])


# Every this many micro-batches the stored rows are rewritten as one snapshot.
COMPACT_EVERY = 20


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def _batch_path(state_dir: str, name: str, batch_id: int) -> str:
    return f"{state_dir}/{name}/{BATCH}={batch_id}"


def _snapshot_path(state_dir: str, name: str, batch_id: int) -> str:
    return f"{state_dir}/{name}/compacted/upto={batch_id}"


def save_batch(
    df: DataFrame,
    state_dir: str,
    name: str,
    batch_id: int,
    schema: StructType | None = None,
    compact_every: int | None = None,
) -> None:
    """Store one batch's rows of ``name``; a replay of the batch replaces them.

    With ``schema`` given, every ``compact_every`` batches the rows stored so
    far are rewritten as one snapshot, so later reads open one snapshot and a
    few batch folders instead of every batch folder.
    """
    df.write.mode("overwrite").parquet(_batch_path(state_dir, name, batch_id))
    every = compact_every or COMPACT_EVERY
    if schema is not None and batch_id % every == every - 1:
        rows = read_state(df.sparkSession, state_dir, name, schema, batch_id, every, snapshot_below=batch_id)
        rows.write.mode("overwrite").parquet(_snapshot_path(state_dir, name, batch_id))


def read_state(
    spark: SparkSession,
    state_dir: str,
    name: str,
    schema: StructType,
    up_to: int,
    compact_every: int | None = None,
    snapshot_below: int | None = None,
) -> DataFrame:
    """All stored rows of ``name`` from batches up to ``up_to``.

    Reads the newest snapshot at or before ``up_to`` (before ``snapshot_below``
    when given) and the batch folders after it, by explicit path.
    """
    every = compact_every or COMPACT_EVERY
    limit = up_to if snapshot_below is None else snapshot_below - 1
    paths, start = [], 0
    snapshot = ((limit + 1) // every) * every - 1
    while snapshot >= 0:
        candidate = _snapshot_path(state_dir, name, snapshot)
        if exists(spark, candidate):
            paths.append(candidate)
            start = snapshot + 1
            break
        snapshot -= every
    paths += [p for b in range(start, up_to + 1) if exists(spark, p := _batch_path(state_dir, name, b))]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)

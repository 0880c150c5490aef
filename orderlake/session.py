"""Session settings and shared storage locations.

Long jobs cut lineage by writing to the shared folder that the cluster names
in ``spark.checkpoint.dir``; this module reads that setting and never falls
back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on; applied to sessions it builds itself.
# Shuffles start wide and adaptive execution coalesces them to about 256 MB per
# task, splits skewed join partitions and turns joins with a small runtime
# side into broadcasts. Streaming state lives in RocksDB, which spills to
# local disk instead of holding every key in executor memory.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "orderlake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's recommended settings.

    ``conf`` overrides or extends them (shuffle partitions, memory, ...).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; fails when it is unset, since a
    machine-local fallback would be lost with its executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/{label}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """The shared folder where ``job`` keeps its state for ``source_dir``; the same one in every session."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{job}/{source}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has no folder yet."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = f"{shared_dir(spark)}/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(base)
    return base

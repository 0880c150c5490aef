"""Exact duplicates of whole texts, safe against one text that fills a third of the corpus.

Copies are combined in three steps, each on the full content: within a task,
then per digest and salt, then over the salts of a digest. No step sends more
than one row per task (or salt) for a text, however often it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import id_and_text, read_table
from orderlake.sources.tables import stored


def _normalised(docs: DataFrame) -> DataFrame:
    """``doc_id, digest`` of every document."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests = [hashlib.sha256(t.encode().lower()).digest() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": digests})

    return id_and_text(docs).mapInPandas(digest, "doc_id long, digest binary")


def _combined_locally(docs: DataFrame) -> DataFrame:
    """One row per batch and distinct text: ``digest, content, keep_id, copies``."""

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contents = [t.encode().lower() for t in batch["text"]]  # bytes fold A-Z only
            same = pd.DataFrame({"doc_id": batch["doc_id"], "content": contents}).groupby("content", sort=False)
            found = same["doc_id"].agg(["max", "size"]).reset_index()
            found.insert(0, "digest", [hashlib.sha256(c).digest() for c in found["content"]])
            yield found.set_axis(["digest", "content", "keep_id", "copies"], axis=1)

    return id_and_text(docs).mapInPandas(combine, "digest binary, content binary, keep_id long, copies long")


def repeated_texts(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Texts that occur more than once: ``digest, keep_id, group_size``."""
    merge = [F.max("keep_id").alias("keep_id"), F.sum("copies").alias("copies")]
    local = _combined_locally(docs).withColumn("salt", F.spark_partition_id() % salts)
    salted = local.groupBy("digest", "content", "salt").agg(*merge)
    return (
        salted.groupBy("digest", "content")
        .agg(*merge)
        .filter("copies > 1")
        .select("digest", "keep_id", F.col("copies").alias("group_size"))
    )


def duplicate_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """For every document, which one of its exact copies stays.

    Texts are equal when identical after lower-casing A-Z; a null text is empty.
    Returns one row per input row: ``doc_id, keep_id`` (the largest id of the
    equal texts), ``group_size, kept, text_sha256`` (of the lower-cased text).
    Rows that share an id can't be told apart and share the decision.
    """
    # A stored table, so that the join can split a digest that a third of the rows share.
    repeated = stored(repeated_texts(docs, salts), "exact-dedup")
    return (
        _normalised(docs)
        .join(repeated, "digest", "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies among the documents, with the one of each group that stays."""
    return duplicate_groups(read_table(spark, source_dir, "documents"))

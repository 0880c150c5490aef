"""Turn raw documents into token ids for training, one written stage after the other.

Each stage takes (spark, docs, source_dir) and works on everything that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import read_table
from orderlake.llm.decontamination import contamination_report
from orderlake.llm.exact_dedup import duplicate_groups
from orderlake.llm.near_dedup import near_duplicate_groups
from orderlake.llm.piece_encoding import encode_pieces, piece_model
from orderlake.llm.quality import score_quality, train_quality
from orderlake.sources.tables import stored


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``rejected``; only the few rejected ids are joined."""
    return docs.join(stored(rejected.select("doc_id"), "corpus-pipeline"), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, read_table(spark, source_dir, "labels"))
    return without(docs, score_quality(docs, model).filter(~F.col("accepted")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without(docs, duplicate_groups(docs).filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return without(docs, near_duplicate_groups(docs).filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    report = contamination_report(docs, read_table(spark, source_dir, "benchmark"))
    return without(docs, report.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each whole document, their number and the text they decode to."""
    return encode_pieces(docs, piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next begins."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "corpus-pipeline")
    return docs

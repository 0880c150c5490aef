"""Find and remove benchmark passages in training documents.

The benchmark's word windows are a hash set on every worker. A document is cut
into the same words; windows made of benchmark words only are looked up whole,
so every hit is verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import id_and_text, read_table
from orderlake.sources.tables import stored

WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
#: A-Z to a-z, and every byte that is not part of a word to a blank.
FOLD = bytes(b if b in WORD_BYTES else 32 for b in bytes(range(256)).lower())
#: Benchmark words that one pass over the documents holds on each worker (about 250 MB at most).
WORDS_PER_PASS = 1_000_000
FOUND = "struct<n_words: bigint, hits: array<int>, items: array<string>>"


def fold_words(text: str) -> list[bytes]:
    """Words in order: runs of digits, letters and any character beyond ASCII, with A-Z lower-cased."""
    return text.encode().translate(FOLD).split()


class Windows:
    """Windows of word numbers, each with the items it occurs in; words are numbered from 1."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.number: dict[bytes, int] = {}
        self.items: dict[int, dict[tuple[int, ...], list[str]]] = {}
        self.size = 0

    def add(self, item: str, text: str) -> None:
        ids = [self.number.setdefault(w, len(self.number) + 1) for w in fold_words(text)]
        n = min(self.width, len(ids))
        for i in range(len(ids) - n + 1 if n else 0):
            found = self.items.setdefault(n, {}).setdefault(tuple(ids[i : i + n]), [])
            if item not in found[-1:]:
                found.append(item)
        self.size += len(ids)

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside an occurring window, and the items of those windows."""
        ids = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        hit, items = np.zeros(len(ids) + 1, np.int64), set()
        strange = np.concatenate(([0], np.cumsum(ids == 0)))
        for n, windows in self.items.items():
            for i in np.flatnonzero(strange[n:] == strange[: max(0, len(ids) + 1 - n)]).tolist():
                if found := windows.get(tuple(ids[i : i + n].tolist())):
                    items.update(found)
                    hit[i] += 1
                    hit[i + n] -= 1
        return np.cumsum(hit[:-1]) > 0, items


def remove_words(text: str, hit: np.ndarray) -> str:
    """``text`` without each run of hit words, from the run's first to its last byte."""
    data = text.encode()
    at = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(FOLD))]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))).tolist()
    kept, end = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        kept.append(data[end : at[first][0]])
        end = at[after - 1][1]
    return b"".join([*kept, data[end:]]).decode()


def _passes(benchmark: DataFrame, width: int, words_per_pass: int) -> Iterator[Windows]:
    """The benchmark's windows in parts of a bounded size; an item larger than a part has one of its own."""
    windows, first = Windows(width), True
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    for row in rows.filter("text IS NOT NULL").toLocalIterator():
        windows.add(row["item"] or "", row["text"])
        if windows.size >= words_per_pass:
            yield windows
            windows, first = Windows(width), False
    if windows.size or first:
        yield windows


def _marked(docs: DataFrame, benchmark: DataFrame, width: int, words_per_pass: int) -> DataFrame:
    """``docs`` with what all passes have found in ``text``, as a struct in a last column of its own name.

    A pass adds its hits to those before it. The result is stored before the next pass begins, so that workers
    hold one part of the benchmark at a time.
    """

    def one_pass(docs: DataFrame, found: str, shared: Broadcast) -> DataFrame:
        @F.pandas_udf(FOUND)
        def scan(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for text, hits, items in zip(texts, before["hits"], before["items"]):
                words = fold_words(text or "")
                hit, new = shared.value.scan(words)
                hits = np.flatnonzero(hit) if hits is None else np.union1d(hits, np.flatnonzero(hit))
                rows.append((len(words), hits.astype(np.int32), sorted(new.union(() if items is None else items))))
            return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

        return docs.withColumn(found, scan(F.col("text").cast("string"), found))

    found = "found"
    while found in docs.columns:
        found += "_"
    marked, shared = docs.withColumn(found, F.lit(None).cast(FOUND)), None
    for windows in _passes(benchmark, width, words_per_pass):
        if shared:
            marked = stored(marked, "decontamination")
            shared.destroy()
        shared = docs.sparkSession.sparkContext.broadcast(windows)
        marked = one_pass(marked, found, shared)
    return marked


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, words_per_pass: int = WORDS_PER_PASS
) -> DataFrame:
    """The words of each document that lie in benchmark windows of ``width`` words.

    Returns ``doc_id, n_words, hits array<int>`` (word positions) and ``items
    array<string>``, one row per input row, repeated ids included. An item shorter than ``width`` is one
    window; an item without words, a null text and an empty table match nothing.
    Repeated items count once, an item without an id goes by the empty string. A
    benchmark of more than ``words_per_pass`` words is matched in several passes, with the same result.
    """
    marked = _marked(id_and_text(docs), benchmark, width, words_per_pass)
    return marked.select("doc_id", f"{marked.columns[-1]}.*")


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, words_per_pass: int = WORDS_PER_PASS
) -> DataFrame:
    """``docs`` with the benchmark passages cut out of their texts; other columns and clean texts stay as they are."""
    marked = _marked(docs, benchmark, width, words_per_pass)

    @F.pandas_udf("string")
    def clean(texts: pd.Series, hits: pd.Series) -> pd.Series:
        def one(text: str | None, at: np.ndarray) -> str | None:
            if not len(at):
                return text
            hit = np.zeros(len(fold_words(text)), bool)
            hit[at] = True
            return remove_words(text, hit)

        return pd.Series([one(t, at) for t, at in zip(texts, hits)], dtype=object)

    hits = F.col(f"{marked.columns[-1]}.hits")
    return marked.withColumn("text", F.when(F.size(hits) > 0, clean("text", hits)).otherwise(F.col("text"))).select(docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Per document: words, words hit, items found with their digest, and whether it is contaminated."""
    return find_contamination(docs, benchmark, width).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each document repeats benchmark items, so that tests stay unseen in training."""
    return contamination_report(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )

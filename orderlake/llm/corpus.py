"""Reading a corpus, and going through sorted rows group by group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns the operators read, so other columns never clash; a null text is empty."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def group_starts(table: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Where each run of rows with equal integer ``keys`` begins."""
    changed = np.zeros(table.num_rows, bool)
    changed[:1] = True
    for key in keys:
        values = table[key].to_numpy() if isinstance(table, pa.Table) else table[key].to_numpy(zero_copy_only=False)
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str], rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (the last may be smaller) that never part a group; rows come sorted by ``keys``."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= rows:
            table = pa.Table.from_batches(waiting).combine_chunks()
            last = int(group_starts(table, keys)[-1])
            if last:
                yield table.slice(0, last)
            waiting, size = table.slice(last).to_batches(), len(table) - last
    if size:
        yield pa.Table.from_batches(waiting).combine_chunks()

"""Document quality by co-training two classifiers that see different things.

One classifier sees a document's text, the other its metadata. Both start from
the same labelled documents. In each round, either one goes through all unlabelled documents and
labels those it is surest of for the other. At the end their scores are calibrated on labelled
documents kept back, and combined to score every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import read_table
from orderlake.sources.tables import stored

#: Labelled documents, at most, that the classifiers are fitted on.
MAX_LABELLED = 6000
BUCKETS = 16
#: Buckets for hashed runs of three bytes, as a power of two.
GRAM_BITS = 6
#: Byte classes: lower case, upper case, digits, blanks, line ends, the marks of ordinary prose, other marks, beyond ASCII.
CLASSES = np.full(256, 6)
for _i, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), b" \t", b"\r\n", b".,;:'\"-?()", b"", range(128, 256)]):
    CLASSES[list(_bytes)] = _i


def text_view(text: str) -> np.ndarray:
    """What the text classifier sees: hashed character trigrams, kinds of characters, word lengths and repetition."""
    data = text.encode()
    codes = np.frombuffer(data, np.uint8)
    shares = np.bincount(CLASSES, np.bincount(codes, minlength=256), 8) / max(1, len(data))
    folded = np.frombuffer(data.lower(), np.uint8).astype(np.uint32)
    grams = (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)
    words = data.split()
    lines = data.split(b"\n")
    n = max(1, len(words))
    return np.concatenate(
        [
            np.sqrt(np.bincount(grams, minlength=1 << GRAM_BITS) / max(1, len(grams))),
            shares,
            [
                len(data) / n / 10,
                sum(map(eq, words, words[1:])) / n,
                (n - len(set(words))) / n,
                (len(lines) - len(set(lines))) / len(lines),
                max(map(len, words), default=0) ** 0.5 / 10,
                np.log1p(len(words)) / 10,
                1 / n,
            ],
        ]
    )


def metadata_view(frame: pd.DataFrame) -> np.ndarray:
    """What the metadata classifier sees: hashed strings, and numbers with their logarithm; null is a value of its own."""
    views = []
    for column in frame:
        if pd.api.types.is_numeric_dtype(frame[column]):
            numbers = np.log1p(frame[column].fillna(0).clip(lower=0).to_numpy(np.float64)) / 10
            views += [numbers[:, None], numbers[:, None] ** 2, frame[column].isna().to_numpy(np.float64)[:, None]]
        else:
            hashed = pd.util.hash_array(frame[column].fillna("").astype(str).to_numpy(object)) % BUCKETS
            views.append(np.eye(BUCKETS)[hashed.astype(int)])
    return np.hstack([*views, np.zeros((len(frame), 1))])


@dataclass
class Logistic:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None  # None: nothing learnt, even odds for all

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
        weights, ridge = np.zeros(z.shape[1]), np.eye(z.shape[1]) * penalty
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
            step = np.linalg.solve((z.T * (p * (1 - p) + 1e-6)) @ z + ridge, z.T @ (y - p) - ridge @ weights)
            weights = weights + step
            if abs(step).max() < 1e-6:
                break
        return cls(mean, scale, weights)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(x))
        return np.clip((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class QualityModel:
    """Both views' classifiers and the calibrated combination of their scores."""

    text: Logistic
    metadata: Logistic
    combined: Logistic

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        both = np.column_stack([self.text.log_odds(text), self.metadata.log_odds(metadata)])
        return 1 / (1 + np.exp(-self.combined.log_odds(both)))


Rows = tuple[np.ndarray, np.ndarray, np.ndarray]
#: From both classifiers (text, metadata): for each, the unlabelled rows that it is surest of, as views and labels.
Teacher = Callable[[list[Logistic]], list[Rows]]


def co_train(text: np.ndarray, metadata: np.ndarray, label: np.ndarray, teach: Teacher, rounds: int = 5) -> QualityModel:
    """Fit from labelled rows of both views and what the classifiers teach each other.

    Every fourth labelled row is kept for calibration. Without labels of both kinds there is nothing to learn.
    """
    if len(np.unique(label)) < 2:
        return QualityModel(*[Logistic(np.zeros(1), np.ones(1), None)] * 3)
    back = np.arange(len(label)) % 4 == 3
    if len(np.unique(label[back])) < 2 or len(np.unique(label[~back])) < 2:
        back = np.ones(len(label), bool)
    known = ~back if not back.all() else back
    views = text, metadata
    taught = [(view[known], label[known]) for view in views]
    models = [Logistic.fit(*rows) for rows in taught]
    for _ in range(rounds):
        for own, lesson in enumerate(teach(models)):
            x, y = taught[1 - own]
            taught[1 - own] = np.vstack([x, lesson[1 - own]]), np.concatenate([y, lesson[2]])
        models = [Logistic.fit(*rows) for rows in taught]
    odds = np.column_stack([model.log_odds(view[back]) for model, view in zip(models, views)])
    return QualityModel(*models, Logistic.fit(odds, label[back]))


def _views(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    named = [F.col(c).alias(f"metadata_{i}") for i, c in enumerate(metadata)]
    text = F.col("text").cast("string").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, *named)


def _arrays(rows: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([r["text"] for r in rows]), np.array([r["metadata"] for r in rows])


def _surest(unlabelled: DataFrame, models: list[Logistic], taught: set[tuple[int, int]], per_round: int, confidence: float) -> list[Row]:
    """Per classifier (``own``), the ``per_round`` documents that it is surest of and has not taught yet."""
    least = np.log(confidence / (1 - confidence))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, view in enumerate(("text", "metadata")):
                odds = models[own].log_odds(np.stack(batch[view])) if len(batch) else np.zeros(0)
                sure = [i for i in np.flatnonzero(abs(odds) >= least) if (own, batch["doc_id"].iat[i]) not in taught]
                best = sorted(sure, key=lambda i: (-abs(odds[i]), batch["doc_id"].iat[i]))[:per_round]
                yield batch.iloc[best].assign(own=own, odds=odds[best])

    found = unlabelled.mapInPandas(look, "doc_id long, text array<float>, metadata array<float>, own int, odds double")
    ranked = found.selectExpr("*", "row_number() OVER (PARTITION BY own ORDER BY abs(odds) DESC, doc_id) AS place")
    return sorted(ranked.filter(F.col("place") <= per_round).collect(), key=lambda r: (r["own"], r["place"]))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("lang", "source", "n_chars"),
    max_labelled: int = MAX_LABELLED,
    rounds: int = 5,
    per_round: int = 200,
    confidence: float = 0.98,
) -> QualityModel:
    """Co-train on documents with a ``quality`` of 0 or 1 and on all those without.

    At most ``max_labelled`` labelled documents are used, the same on every run. In each round a
    classifier teaches the other at most ``per_round`` documents, out of all that it is sure of
    with at least ``confidence``. A document with contradicting labels counts as unlabelled. If no
    labels are left, or of one kind only, all documents get even odds.
    """
    known = labels.filter("quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = known.agg(F.min("quality").cast("int").alias("quality"), F.max("quality").alias("other")).filter("quality = other").drop("other")
    columns = [f"metadata_{i}" for i in range(len(metadata))]

    def see(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                texts = [text_view(t or "") for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "text": texts, "metadata": list(metadata_view(part[columns]))})

    seen = _views(docs, metadata).mapInPandas(see, "doc_id long, text array<float>, metadata array<float>")
    seen = stored(seen.join(known, "doc_id", "left"), "quality")
    # Only ids are ranked, since every task sends its own first ones.
    first = seen.filter("quality IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = sorted(seen.join(F.broadcast(first), "doc_id", "left_semi").collect(), key=lambda r: r["doc_id"])
    unlabelled = seen.filter("quality IS NULL AND doc_id IS NOT NULL").drop("quality")
    taught: set[tuple[int, int]] = set()

    def teach(models: list[Logistic]) -> list[Rows]:
        rows = _surest(unlabelled, models, taught, per_round, confidence)
        taught.update((r["own"], r["doc_id"]) for r in rows)
        lessons = []
        for own in range(2):
            mine = [r for r in rows if r["own"] == own]
            views = _arrays(mine) if mine else [np.zeros((0, len(model.mean))) for model in models]
            lessons.append((*views, np.array([float(r["odds"] > 0) for r in mine])))
        return lessons

    return co_train(*_arrays(labelled), np.array([float(r["quality"]) for r in labelled]), teach, rounds)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    metadata: Sequence[str] = ("lang", "source", "n_chars"),
    threshold: float = 0.5,
) -> DataFrame:
    """Probability that each document is good, and whether it reaches ``threshold``.

    Returns ``doc_id, quality_score, accepted``, one row per input row. A text
    that is null, empty or blank scores 0. Where nothing could be learnt, the others score 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [f"metadata_{i}" for i in range(len(metadata))]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                texts = batch["text"].fillna("")
                scores = shared.value.score(np.array([text_view(t) for t in texts]), metadata_view(batch[columns]))
                scores = np.where(texts.str.strip() == "", 0.0, scores)
                yield pd.DataFrame({"doc_id": batch["doc_id"], "quality_score": scores})

    scored = _views(docs, metadata).mapInPandas(score, "doc_id long, quality_score double")
    return scored.withColumn("accepted", F.col("quality_score") >= threshold)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    return score_quality(docs, train_quality(docs, read_table(spark, source_dir, "labels")))

"""Language of a text by cross-parsing against labelled text.

A text is cut into the longest phrases that occur somewhere in the labelled text
of a language. The language whose text explains it with the fewest phrases per
letter wins. A suffix automaton per language finds the phrases letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import id_and_text, read_table

UNDETERMINED = "und"
#: Labelled documents per language that the automata are built from, and the length up to which one may be among them.
SAMPLE_DOCS, SAMPLE_LENGTH = 20, 8000
#: Texts are parsed in stretches of so many letters side by side; each begins a new phrase.
STRETCH = 512


def suffix_automaton(text: np.ndarray, letters: int) -> np.ndarray:
    """Next state by state and letter (0: none) of the automaton of all substrings; state 1 is the start."""
    follow: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [0, 0]
    last = 1
    for letter in text.tolist():
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(1)
        at = last
        while at and letter not in follow[at]:
            follow[at][letter] = new
            at = link[at]
        if at:
            to = follow[at][letter]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(follow)
                follow.append(follow[to].copy())
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at and follow[at].get(letter) == to:
                    follow[at][letter] = copy
                    at = link[at]
        last = new
    table = np.zeros((len(follow), letters), np.int32)
    for state, edges in enumerate(follow):
        table[state, list(edges)] = list(edges.values())
    return table


def letter_codes(text: str) -> np.ndarray:
    """Code points of the lower-cased text, each run of anything but letters as one blank."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    points = np.where(_is_letter()[np.minimum(points, 0x1FFFF)], points, 32)
    return points[(points != 32) | (np.concatenate(([0], points[:-1])) != 32)]


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    """By code point; all from U+20000 on count as letters, which nearly all assigned ones are."""
    return np.array([chr(c).isalpha() for c in range(0x1FFFF)] + [True])


class LanguageModel:
    """A parsing table per language, over the letters that occur in the labelled texts."""

    def __init__(self, samples: tuple[tuple[str, str], ...]) -> None:
        self.languages = [language for language, _ in samples]
        texts = [letter_codes(text) for _, text in samples]
        known = np.unique(np.concatenate([*texts, np.array([32], np.uint32)]))
        self.codes = np.zeros(0x20000, np.uint32)  # 0: a letter in no labelled text
        self.codes[np.minimum(known, 0x1FFFF)] = np.arange(1, len(known) + 1)
        self.width = len(known) + 1
        self.tables = []
        for text in texts:
            follow = suffix_automaton(self.codes[np.minimum(text, 0x1FFFF)], self.width)
            # Where no phrase goes on, the letter begins a new one; the lowest bit counts it.
            begin = np.maximum(follow[1], 1)
            self.tables.append(np.where(follow > 0, follow * 2, begin * 2 + 1).astype(np.int32).ravel())

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each text in each language."""
        counts = np.array([-(-len(t) // STRETCH) for t in texts])
        padded = np.zeros((counts.sum(), STRETCH), np.int32)
        lengths, row = np.zeros(counts.sum(), np.int64), 0
        for text, n in zip(texts, counts):
            codes = self.codes[np.minimum(text, 0x1FFFF)]
            padded[row : row + n].reshape(-1)[: len(codes)] = codes
            lengths[row : row + n] = STRETCH
            lengths[row + n - 1] -= n * STRETCH - len(codes)
            row += n
        order = np.argsort(-lengths, kind="stable")
        columns = np.ascontiguousarray(padded[order].T)
        active = np.searchsorted(-lengths[order], -np.arange(STRETCH), side="left")
        found = np.empty((len(texts), len(self.tables)))
        starts = np.concatenate(([0], np.cumsum(counts)))[:-1]
        for k, table in enumerate(self.tables):
            state, begun = np.ones(len(order), np.int32), np.ones(len(order), np.int32)
            for column, n in zip(columns, active):
                step = table[state[:n] * self.width + column[:n]]
                begun[:n] += step & 1
                state[:n] = step >> 1
            by_stretch = np.empty(len(order))
            by_stretch[order] = begun
            found[:, k] = np.add.reduceat(by_stretch, starts)
        return found

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The best language of each text, and its share of phrases spared against the runner-up, from 0.5 to 1."""
        codes = [letter_codes(t) for t in texts]
        has_letters = [i for i, c in enumerate(codes) if (c != 32).any()]
        answers = [(UNDETERMINED, 0.0)] * len(texts)
        if has_letters and self.languages:
            phrases = self.phrases([codes[i] for i in has_letters])
            best = phrases.argmin(axis=1)
            ranked = np.sort(phrases, axis=1)
            second = ranked[:, 1] if len(self.languages) > 1 else np.full(len(ranked), np.inf)
            for i, b, least, other in zip(has_letters, best, ranked[:, 0], second):
                answers[i] = self.languages[b], float(1 / (1 + least / other))
        return answers


@lru_cache(maxsize=2)
def _model(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    return LanguageModel(samples)


def labelled_samples(
    labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_length: int = SAMPLE_LENGTH
) -> tuple[tuple[str, str], ...]:
    """Whole texts of a bounded sample of ``lang, text`` rows per language, the same on every run.

    The sample is drawn from the texts of at most ``sample_length`` characters, so that a worker's
    memory is bounded; a language that has longer ones only is learnt from its shortest.
    """
    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    over = F.greatest(F.length("text") - sample_length, F.lit(0))
    marked = known.select("lang", "text", F.xxhash64("text").alias("mark"), over.alias("over"))
    # Copies count once; only marks are numbered, so texts move for the chosen ones alone.
    chosen = (
        marked.select("lang", "mark", "over")
        .distinct()
        .selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY over, mark) AS place")
        .filter((F.col("place") <= sample_docs) & ((F.col("over") == 0) | (F.col("place") == 1)))
    )
    best = marked.join(F.broadcast(chosen.drop("over")), ["lang", "mark"]).select("lang", "place", "text").distinct()
    rows = sorted((r["lang"], r["place"], r["text"]) for r in best.collect())
    languages = sorted({r[0] for r in rows})
    return tuple((k, "\n".join(text for lang, _, text in rows if lang == k)) for k in languages)


def identify_language(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """The language of every whole text, out of those in ``samples`` (language, labelled text).

    Returns ``doc_id, lang_pred, score``, one row per input row. A text that is
    null or has no letter, and every text if there are no samples, is ``und``
    with the score 0. Ties go to the language that sorts first. Long texts are parsed
    in stretches of ``STRETCH`` letters, each of which begins a new phrase.
    """

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(samples)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                found = model.predict(part["text"].tolist())
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
                )

    return id_and_text(docs).mapInPandas(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is never learnt from, to measure accuracy."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    samples = labelled_samples(docs.filter(~held_out))
    return identify_language(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

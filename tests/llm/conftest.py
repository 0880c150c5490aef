"""Small documents with everything that real corpora hold: nulls, blanks, repeats, long texts, clashing columns."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "the of and river mountain été straße 12 x the the of green blue walks slowly over old bridges".split()
# All texts and ids are made up for the tests.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, node int, spans string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n", "  "]) for _ in range(words))


def make_texts() -> list[str | None]:
    shared = prose(99, 40)
    texts = [prose(i, 5 + i * 3) for i in range(25)]
    texts += [None, "", " ", "\n\t ", "x", "Ünï ▁ <|endoftext|> \x00 ok", "ab" * 400, "the " * 300]
    texts += [texts[3], texts[3].upper(), texts[3] + " more", prose(50, 30) + shared, shared + prose(51, 20), shared]
    texts += [prose(7, 5000), prose(7, 5000) + "!"]
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return dict(enumerate(make_texts()))


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 0 else "web", len(t or ""), "d", i, "s") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]

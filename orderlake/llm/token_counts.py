"""Token counts of whole texts, as the ``tokenizers`` library gives them.

Most pieces that a byte-level BPE splits a text into are themselves vocabulary
entries. Which vocabulary strings encode alone as exactly one token is proved
once per worker; those pieces count as one without running any merges, and only
the rest is merged.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.corpus import id_and_text, read_table

# The split pattern of the byte-level pre-tokenizer.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters on whose class the regex module and the tokenizer agree. Elsewhere the two follow
# different versions of Unicode, so texts with other characters are split by the tokenizer itself.
AGREED = r"[\x00-\u0557\u2010-\u2027\u2030-\u205e\u20a0-\u20bf\u3001-\u9fa5\uac00-\ud7a3\U0001f300-\U0001f64f]*"
# White space among the agreed characters.
SPACES = " \t\n\x0b\x0c\r\x85\xa0"

MAX_REMEMBERED = 400_000
MAX_REMEMBERED_CHARS = 40


def merge_ranks(path: str) -> dict[bytes, int]:
    """Bytes of each vocabulary entry -> the rank of the merge that makes it.

    The file writes bytes as characters: printable ones as themselves, the
    others from U+0100 on in order.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    first = min(map(model["vocab"].__getitem__, ("".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"])))
    made = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if made != list(range(first, first + len(made))):
        raise ValueError(f"{path}: ids do not follow the order of merges")
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if i < first + len(made)}


class PieceCounts(dict):
    """Tokens per piece: 1 for every proven whole token; the others are merged on first sight and remembered."""

    def __init__(self, tokenizer: Tokenizer, ranks: dict[bytes, int]) -> None:
        # One piece at a time comes in, so the pattern takes it whole.
        self.merges = tiktoken.Encoding("merges", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        ids = sorted(ranks.values())
        strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
        super().__init__((s, 1) for i, s in zip(ids, strings) if self.merges.encode_ordinary(s) == [i])

    def __missing__(self, piece: str) -> int:
        n = len(self.merges.encode_ordinary(piece))
        if len(piece) <= MAX_REMEMBERED_CHARS and len(self) < MAX_REMEMBERED:
            self[piece] = n
        return n


class WordCounts(dict):
    """Tokens of a word that follows a blank, with its punctuation; the blank is not part of the key."""

    def __init__(self, counter: TokenCounter) -> None:
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        n = sum(map(self.counter.counts.__getitem__, self.counter.split(" " + word)))
        if len(word) <= MAX_REMEMBERED_CHARS:
            if len(self) >= MAX_REMEMBERED:
                self.clear()  # frequent words are soon back
            self[word] = n
        return n


class TokenCounter:
    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added):
            raise ValueError(f"{path}: added tokens that strip or need word bounds are not supported")
        contents = sorted((t.content for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, contents)) or r"(?!)")
        self.split = regex.compile(SPLIT).findall
        self.agreed = re.compile(AGREED).fullmatch
        self.counts = PieceCounts(self.tokenizer, merge_ranks(path))
        self.words = WordCounts(self)

    def count_part(self, text: str) -> int:
        if not self.agreed(text):
            cuts = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return sum(self.counts[text[a:b]] for _, (a, b) in cuts)
        if any(space + " " in text for space in SPACES):
            return sum(map(self.counts.__getitem__, self.split(text)))
        # Every piece ends before a single blank, so words can be counted apart.
        first, *words = text.split(" ")
        return sum(map(self.counts.__getitem__, self.split(first))) + sum(map(self.words.__getitem__, words))

    def count(self, text: str) -> int:
        parts = self.added.split(text)
        return len(parts) - 1 + sum(map(self.count_part, parts))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over ``limit`` tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row; a
    null or empty text has 0 of both. Repeated rows are counted each. Strings of
    special tokens inside a text count as one token, as the tokenizer's default
    has it; nothing is added, cut or padded. ``tokenizer_path`` is a
    ``tokenizers`` JSON file of a byte-level BPE, readable on every worker.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": [len(t.encode()) for t in batch["text"]],
                    "n_tokens": [counter.count(t) for t in batch["text"]],
                }
            )

    counted = id_and_text(docs).mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, limit: int = 1024
) -> DataFrame:
    """Token counts of every document, to size training runs and find documents over the context length."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, source_dir, "documents"), path, limit)

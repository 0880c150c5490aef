"""SentencePiece encoding and decoding of whole texts through a table of distinct words.

When no piece of a model crosses a whitespace marker, a text's pieces are the
pieces of its marked words, one word after the other. Each distinct marked word
is then segmented once per worker, and a text's ids are joined back by position.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.corpus import id_and_text, read_table

MARKER = "▁"
#: Characters of words that a worker remembers, about 100 MB with their ids and the table itself.
MAX_REMEMBERED_CHARS = 2_000_000


class WordTable(dict):
    """Word after a whitespace marker -> (its ids as little-endian uint32, its decoded text).

    The word holds anything but blanks, except that further blanks may lead it.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError(f"{path}: pieces cross whitespace markers, words can't be encoded apart")
        probe = " \ufb01  a\u0301\t x "
        if self.model.decode(self.model.encode(probe)) != probe:
            raise ValueError(f"{path}: the model rewrites texts before it splits them")
        self.lone = array("I", [self.model.piece_to_id(MARKER)]).tobytes(), " "
        self.begin = array("I", [self.model.bos_id()]).tobytes()
        self.end = array("I", [self.model.eos_id()]).tobytes()
        self.runs = re.compile(" +[^ ]*").findall
        self.chars = 0

    def split(self, text: str) -> list[str]:
        """The words of a text, each without its first marker; the model itself puts one before the text."""
        text = text.replace(MARKER, " ")
        if not text:
            return []
        return [w[1:] for w in self.runs(" " + text)] if "  " in text or text[0] == " " else text.split(" ")

    def learn(self, words: set[str]) -> None:
        """Segment the words that are not in the table yet, in one call."""
        new = [w for w in words if w not in self]
        self.chars += sum(map(len, new))
        if self.chars > MAX_REMEMBERED_CHARS:
            self.clear()  # frequent words are soon back
            new, self.chars = list(words), sum(map(len, words))
        encoded = self.model.encode(new, num_threads=1)
        for word, ids, decoded in zip(new, encoded, self.model.decode(encoded, num_threads=1) if new else []):
            self[word] = (array("I", ids).tobytes(), " " + decoded) if word else self.lone

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Per text, all ids with begin and end, and the text that they decode to."""
        split = [self.split(t) for t in texts]
        self.learn(set().union(*split))
        for words in split:
            entries = list(map(self.__getitem__, words))
            ids = b"".join([self.begin, *[e[0] for e in entries], self.end])
            yield ids, "".join([e[1] for e in entries])[1:]


def slices(texts: pa.StringArray, size: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts in lists of about ``size`` bytes, each with its length."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + size)) + 1
        part = texts[start:stop].to_pylist()
        yield len(part), part
        start = stop


@lru_cache(maxsize=2)
def _table(path: str) -> WordTable:
    return WordTable(path)


def encode_pieces(docs: DataFrame, model_path: str, digests: bool = False) -> DataFrame:
    """Ids of each whole text with begin and end ids, and the text they decode to.

    Returns ``doc_id, n_tokens, ids array<int>, decoded``, one row per input row,
    or with ``digests`` the SHA-256 of both (``ids_sha256`` over little-endian
    unsigned 32-bit ids, ``decoded_sha256`` over UTF-8) in place of the ids and
    the text. A null text is empty and has the begin and end ids only. Repeated
    rows are encoded each. ``model_path`` must be readable on every worker.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model_path)
        for batch in batches:
            start = 0
            # A slice at a time, so that a worker holds the ids and words of a few texts only.
            for n, texts in slices(batch["text"]):
                encoded = list(table.encode(texts))
                lengths = np.array([len(ids) // 4 for ids, _ in encoded])
                if digests:
                    values = [
                        pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in encoded]),
                        pa.array([hashlib.sha256(decoded.encode()).hexdigest() for _, decoded in encoded]),
                    ]
                else:
                    ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                    ids = np.frombuffer(b"".join([ids for ids, _ in encoded]), np.int32)
                    values = [pa.ListArray.from_arrays(ends, ids), pa.array([decoded for _, decoded in encoded])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, n), pa.array(lengths), *values], names)
                start += n

    kinds = (
        ["ids_sha256 string", "decoded_sha256 string"] if digests else ["ids array<int>", "decoded string"]
    )
    schema = ["doc_id long", "n_tokens long", *kinds]
    names = [s.split()[0] for s in schema]
    return id_and_text(docs).mapInArrow(encode, ", ".join(schema))


def document_piece_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests show whether two runs or two models agree."""
    return encode_pieces(read_table(spark, source_dir, "documents"), piece_model(tokenizer_dir), digests=True)


def piece_model(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

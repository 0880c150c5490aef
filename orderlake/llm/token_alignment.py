"""How the tokens of two tokenizers correspond over a corpus.

Equal texts are brought together by their full text, so that each distinct text
is tokenised and aligned once; its token pairs count as often as the text occurs.
Both tokenizers cut the same bytes. A byte where both end a token closes a group,
and every stretch between two neighbouring token ends lies in one token of
either side, which is a link.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.corpus import id_and_text, read_table
from orderlake.llm.piece_encoding import MARKER, slices
from orderlake.llm.token_counts import AGREED, SPLIT, merge_ranks
from orderlake.sources.tables import stored

#: Token pairs that a worker looks up in one pass over the texts (about 50 MB).
PAIRS_PER_PASS = 2_000_000
PAIR = 1 << 32


class Vocabulary:
    """Lengths and bytes of a tokenizer's entries by id, and their ids as text with what follows them."""

    def __init__(self, entries: list[bytes]) -> None:
        self.entry = entries.__getitem__
        self.length = np.array(list(map(len, entries)))
        self.text = {end: np.array([b"%d%s" % (i, end) for i in range(len(entries))], object) for end in (b",", b"|", b";")}


class Aligner:
    """Tokenises texts with a byte-level BPE (A) and a SentencePiece model (B), and aligns the tokens."""

    def __init__(self, byte_level_path: str, piece_path: str) -> None:
        ranks = merge_ranks(byte_level_path)
        self.library = Tokenizer.from_file(byte_level_path)
        self.library.encode_special_tokens = True
        self.merges = tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.agreed = re.compile(AGREED).fullmatch
        entries = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            entries[i] = entry
        self.a = Vocabulary(entries)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.b = Vocabulary([self._piece_bytes(i) for i in range(self.pieces.get_piece_size())])

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace(MARKER, " ").encode()

    def tokens(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of both tokenizers per text; none where the text is empty or either one's bytes differ from it."""
        found = []
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1) if texts else []):
            spaced = " " + text
            if self.agreed(text):
                a = self.merges.encode_ordinary(spaced)
            else:  # the two libraries may class rare characters differently
                a = self.library.encode(spaced, add_special_tokens=False).ids
            data = spaced.encode()
            same = text and b"".join(map(self.a.entry, a)) == data == b"".join(map(self.b.entry, b))
            found.append((a, b) if same else ([], []))
        return found

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray], list[bytes], list[np.ndarray]]:
        """Counts and groups of each text, and its distinct token pairs.

        The groups are written as ``a1,a2|b1;a3|b2,b3``. The pairs are four arrays:
        number of pairs per text, ids of A and B, and how often each is linked in its text.
        """
        tokens = self.tokens(texts)
        n_a, n_b = (np.array([len(t[side]) for t in tokens], np.int64) for side in (0, 1))
        a, b = (np.fromiter((i for t in tokens for i in t[side]), np.int64) for side in (0, 1))
        # Both sides have the same bytes in every text, so ends count on through all texts.
        ends_a, ends_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        links = np.union1d(ends_a, ends_b)
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        in_a, in_b = np.searchsorted(ends_a, links), np.searchsorted(ends_b, links)
        text_of_a = np.repeat(np.arange(len(texts)), n_a)
        text_of_link = text_of_a[in_a]
        text_of_group = text_of_a[np.searchsorted(ends_a, common)]
        counts = {"n_a": n_a, "n_b": n_b}
        counts |= {"n_groups": np.bincount(text_of_group, minlength=len(texts)), "n_links": np.bincount(text_of_link, minlength=len(texts))}

        order = np.lexsort((b[in_b], a[in_a], text_of_link))
        text_of_link, pair_a, pair_b = text_of_link[order], a[in_a][order], b[in_b][order]
        first = np.ones(len(order), bool)
        first[1:] = (np.diff(text_of_link) != 0) | (np.diff(pair_a) != 0) | (np.diff(pair_b) != 0)
        at = np.flatnonzero(first)
        times = np.diff(np.append(at, len(order)))
        pairs = [np.bincount(text_of_link[at], minlength=len(texts)), pair_a[at], pair_b[at], times]
        return counts, self._groups(a, b, ends_a, ends_b, common, n_a + n_b), pairs

    def _groups(self, a, b, ends_a, ends_b, common, sizes) -> list[bytes]:
        """Ids of each group, A before B, with their marks; joined for each text."""
        group_of_a, group_of_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        b_before = np.append(0, np.searchsorted(ends_b, common, "right"))[group_of_a]
        a_before = np.searchsorted(ends_a, common, "right")[group_of_b]
        written = np.empty(len(a) + len(b), object)
        for ids, ends, group, before, vocabulary, mark in (
            (a, ends_a, group_of_a, b_before, self.a, b"|"), (b, ends_b, group_of_b, a_before, self.b, b";")
        ):
            last = ends == common[group]
            written[np.arange(len(ids)) + before] = np.where(last, vocabulary.text[mark][ids], vocabulary.text[b","][ids])
        written, stops = written.tolist(), np.cumsum(sizes).tolist()
        return [b"".join(written[stop - n : stop])[:-1] for stop, n in zip(stops, sizes.tolist())]


@lru_cache(maxsize=2)
def _aligner(byte_level_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_level_path, piece_path)


MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def _aligned(texts: DataFrame, byte_level_path: str, piece_path: str, digests: bool) -> DataFrame:
    """Measures, groups and packed pairs of every row of ``key, text, copies``."""
    names = ["key", "copies", *MEASURES, "groups", "a", "b", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_path, piece_path)
        for batch in batches:
            start = 0
            for n, part in slices(batch["text"], 250_000):
                counts, groups, (lengths, *pairs) = aligner.align(part)
                if digests:
                    written = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
                else:
                    written = [g.decode() for g in groups]
                stops = np.append(0, np.cumsum(lengths)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(stops, p.astype(np.int32)) for p in pairs]
                own = [batch[c].slice(start, n) for c in ("key", "copies")]
                yield pa.RecordBatch.from_arrays(
                    [*own, *[pa.array(counts[c].astype(np.int64)) for c in MEASURES], pa.array(written, pa.string()), *lists], names
                )
                start += n

    counted = ", ".join(f"{c} long" for c in ("copies", *MEASURES))
    return texts.mapInArrow(align, f"key binary, {counted}, groups string, a array<int>, b array<int>, times array<int>")


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, pair code and times of every packed pair of a batch."""
    a, b, times = (batch[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("a", "b", "times"))
    lengths = batch["a"].value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(batch)), lengths), a * PAIR + b, times


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``a, b, n, best``: documents that link the two ids anywhere, and whether no other ``b`` has more for ``a``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, codes, _ = _flat(batch)
            pairs, at = np.unique(codes, return_inverse=True)
            n = np.bincount(at, batch["copies"].to_numpy(zero_copy_only=False)[row], len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    summed = aligned.select("copies", "a", "b", "times").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    a, b = F.shiftright("pair", 32).cast("int"), F.col("pair").bitwiseAND(PAIR - 1).cast("int")
    return summed.select(a.alias("a"), b.alias("b"), "n").selectExpr("*", "n = max(n) OVER (PARTITION BY a) AS best")


def _scored(aligned: DataFrame, pairs: DataFrame, pairs_per_pass: int) -> DataFrame:
    """``key, n_best, count_sum`` of every text, looked up in bounded parts of the pair table."""
    context = aligned.sparkSession.sparkContext
    parts = -(-pairs.count() // pairs_per_pass)
    scored = []
    for i in range(max(1, parts)):
        part = pairs.filter(F.pmod(F.xxhash64("a", "b"), F.lit(max(1, parts))) == i).toArrow()
        codes, n, best = (part[c].to_numpy() for c in ("a", "n", "best"))
        codes = codes.astype(np.int64) * PAIR + part["b"].to_numpy()
        order = np.argsort(codes)
        table = context.broadcast((codes[order], n[order], best[order]))

        def score(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            codes, n, best = table.value
            for batch in batches:
                row, wanted, times = _flat(batch)
                at = np.minimum(np.searchsorted(codes, wanted), max(0, len(codes) - 1))
                found = codes[at] == wanted if len(codes) else np.zeros(len(wanted), bool)
                row, at, times = row[found], at[found], times[found]
                sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
                np.add.at(sums[0], row, times * best[at])
                np.add.at(sums[1], row, times * n[at])
                yield pa.RecordBatch.from_arrays([batch["key"], *map(pa.array, sums)], ["key", "n_best", "count_sum"])

        looked_up = aligned.select("key", "a", "b", "times").mapInArrow(score, "key binary, n_best long, count_sum long")
        scored.append(stored(looked_up, "token-alignment"))
        table.destroy()
    merged = scored[0]
    for part in scored[1:]:
        merged = merged.unionByName(part)
    return merged.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")) if scored[1:] else merged


def align_tokens(
    docs: DataFrame,
    byte_level_path: str,
    piece_path: str,
    digests: bool = False,
    pairs_per_pass: int = PAIRS_PER_PASS,
) -> DataFrame:
    """How each document's tokens in a byte-level BPE (A) and a SentencePiece model (B) correspond.

    Returns one row per input row: ``doc_id, n_a, n_b`` (tokens), ``n_groups``
    (smallest stretches that both tokenizers cut alike), ``n_links`` (pairs of
    tokens that share bytes), ``n_best`` (links to the B id that the A id is linked with
    in most documents, ties included), ``count_sum`` (documents that hold a link's two
    ids linked, summed over the links) and ``groups``, such as ``a1,a2|b1;a3|b2,b3``,
    or with ``digests`` their SHA-256 as ``groups_sha256``.

    A reads each text after a blank, as B does by itself. A text that is null or
    empty, or that either tokenizer can't give back byte for byte, has zeros and
    no groups. Repeated rows and equal texts count each. The pair table is looked up in
    parts of about ``pairs_per_pass`` pairs, whatever its size.
    """
    keyed = id_and_text(docs).withColumn("key", F.unhex(F.sha2("text", 256)))
    texts = keyed.groupBy("text").agg(F.count("*").alias("copies"))
    texts = texts.select(F.unhex(F.sha2("text", 256)).alias("key"), "text", "copies")
    aligned = stored(_aligned(texts, byte_level_path, piece_path, digests), "token-alignment")
    pairs = stored(count_pairs(aligned), "token-alignment")
    measured = aligned.select("key", *MEASURES, "groups").join(_scored(aligned, pairs, pairs_per_pass), "key")
    # A stored table, so that the join can split a text that a third of the rows share.
    return keyed.select("doc_id", "key").join(stored(measured, "token-alignment"), "key").select(
        "doc_id", *MEASURES, "n_best", "count_sum", F.col("groups").alias("groups_sha256" if digests else "groups")
    )


def document_token_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token correspondence of every document, to carry scores or embeddings over from one tokenizer to another."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(read_table(spark, source_dir, "documents"), *paths, digests=True)

"""Token counts and piece ids equal the libraries' own, text by text."""

import hashlib
import os
import random
from array import array

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderlake.llm import piece_encoding
from orderlake.llm.piece_encoding import WordTable, encode_pieces, slices
from orderlake.llm.token_counts import TokenCounter, count_tokens

ODD = [*"aé '\n\t ▁1.Ⅷ٣字\x85\xa0　\x1c😀​ ", "<|endoftext|>", "'ll", "՘", "  ", "<s>", "word", " the"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(ODD, k=rng.randint(0, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def bpe_path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def piece_path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def test_counts_match_the_library_on_odd_characters(bpe_path):
    counter, library = TokenCounter(bpe_path), Tokenizer.from_file(bpe_path)
    for text in random_texts(3000):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_counts_of_documents(docs, no_docs, texts, bpe_path):
    library = Tokenizer.from_file(bpe_path)
    found = {r["doc_id"]: r for r in count_tokens(docs, bpe_path, limit=100).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(found[i]) == (i, len((text or "").encode()), n, n > 100)
    assert count_tokens(no_docs, bpe_path).count() == 0


def test_pieces_match_the_library_on_odd_characters(piece_path):
    table, library = WordTable(piece_path), sentencepiece.SentencePieceProcessor(model_file=piece_path)
    texts = random_texts(3000)
    for text, (ids, decoded) in zip(texts, table.encode(texts)):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert (array("I", ids).tolist(), decoded) == (expected, library.decode(expected)), repr(text)


def test_pieces_of_documents(docs, no_docs, texts, piece_path):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    found = {r["doc_id"]: r for r in encode_pieces(docs, piece_path).collect()}
    digests = {r["doc_id"]: r for r in encode_pieces(docs, piece_path, digests=True).collect()}
    for i, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (found[i]["ids"], found[i]["decoded"]) == (ids, library.decode(ids))
        assert found[i]["n_tokens"] == digests[i]["n_tokens"] == len(ids)
        assert digests[i]["ids_sha256"] == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
    assert encode_pieces(no_docs, piece_path).count() == 0


def test_slices_keep_every_text_in_order():
    texts = ["a" * 30, "", "bb", "c" * 5, "", "d" * 100, "e"]
    for size in (1, 6, 30, 1000):
        found = list(slices(pa.array(texts), size))
        assert [t for _, part in found for t in part] == texts
        assert all(n == len(part) for n, part in found)
    assert list(slices(pa.array([], pa.string()))) == []


def test_a_batch_of_very_long_texts(spark, piece_path, monkeypatch):
    words = [f"w{i:x}" for i in range(5000)]
    rng = random.Random(3)
    long = [" ".join(rng.choices(words, k=300_000)) for _ in range(4)] + ["x" * 100_000]
    table = WordTable(piece_path)
    monkeypatch.setattr(piece_encoding, "MAX_REMEMBERED_CHARS", 1000)  # forget words between texts
    library = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    expected = [library.encode(t, add_bos=True, add_eos=True) for t in long]
    assert [array("I", table.encode([t]).__next__()[0]).tolist() for t in long] == expected
    rows = encode_pieces(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string").coalesce(1), piece_path)
    assert {r["doc_id"]: r["ids"] for r in rows.collect()} == dict(enumerate(expected))

"""Token alignment against a brute-force comparison of all byte ranges."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderlake.llm.token_alignment import align_tokens


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def byte_ranges(lengths):
    ends = [sum(lengths[: i + 1]) for i in range(len(lengths))]
    return [(e - n, e) for e, n in zip(ends, lengths)]


def brute_force(texts, paths):
    a_library = Tokenizer.from_file(paths[0])
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    links, groups = {}, {}
    for i, text in texts.items():
        spaced = " " + (text or "")
        a = a_library.encode(spaced, add_special_tokens=False).ids
        b = b_library.encode(text or "")
        a_bytes = [bytes(map(byte_of.__getitem__, a_library.id_to_token(t))) for t in a]
        pieces = map(b_library.id_to_piece, b)
        b_bytes = [bytes([int(p[3:5], 16)]) if b_library.is_byte(t) else p.replace("▁", " ").encode() for t, p in zip(b, pieces)]
        if not text or b"".join(a_bytes) != spaced.encode() or b"".join(b_bytes) != spaced.encode():
            a = b = a_bytes = b_bytes = []
        a_at, b_at = byte_ranges(list(map(len, a_bytes))), byte_ranges(list(map(len, b_bytes)))
        links[i] = [(x, y) for x, (s, e) in zip(a, a_at) for y, (t, f) in zip(b, b_at) if s < f and t < e]
        cuts = sorted({e for _, e in a_at} & {e for _, e in b_at})
        within = lambda ids, at, low, high: ",".join(str(t) for t, (_, e) in zip(ids, at) if low < e <= high)
        parts = [f"{within(a, a_at, s, e)}|{within(b, b_at, s, e)}" for s, e in zip([0, *cuts], cuts)]
        groups[i] = len(a), len(b), len(parts), ";".join(parts)
    count = Counter(pair for found in links.values() for pair in set(found))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    return {
        i: (*groups[i][:3], len(f), sum(count[p] == highest[p[0]] for p in f), sum(map(count.__getitem__, f)), groups[i][3])
        for i, f in links.items()
    }


def test_alignment_equals_brute_force(spark, docs, no_docs, texts, paths):
    short = {i: t for i, t in texts.items() if len(t or "") < 3000}
    few = docs.filter("length(coalesce(text, '')) < 3000")
    expected = brute_force(short, paths)
    assert any(row[0] for row in expected.values()) and not all(row[0] for row in expected.values())
    for pairs_per_pass in (10**6, 40):
        found = align_tokens(few.union(few.filter("doc_id < 0")), *paths, pairs_per_pass=pairs_per_pass).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected
        assert len(found) == len(expected)
    digests = {r["doc_id"]: r["groups_sha256"] for r in align_tokens(few, *paths, digests=True).collect()}
    assert digests == {i: hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "" for i, row in expected.items()}
    assert align_tokens(no_docs, *paths).count() == 0


def test_copies_count_as_documents(spark, paths):
    """A text on most rows weighs as many documents."""
    texts = dict(enumerate(["the river"] * 30 + ["the old river bank", "a river", "ﬁ the", "x"]))
    found = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), *paths).collect()}
    assert found == brute_force(texts, paths)
    assert found[0] == found[29] and found[0][5] >= 60

"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import xxhash

from orderlake.llm.exact_dedup import duplicate_groups
from orderlake.llm.near_dedup import fingerprint, near_duplicate_groups
from orderlake.llm.repeated_passages import common_prefixes, merge_runs, remove_repeated_passages
from orderlake.operators.components import component_roots


def components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_exact_copies(docs, no_docs, texts):
    folded = {i: (t or "").encode().lower() for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in folded.items():
        groups[t].append(i)
    rows = duplicate_groups(docs, salts=2).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[folded[r["doc_id"]]]
        digest = hashlib.sha256(folded[r["doc_id"]]).hexdigest()
        assert tuple(r) == (r["doc_id"], max(group), len(group), r["doc_id"] == max(group), digest)
    assert duplicate_groups(no_docs).count() == 0


def test_one_text_on_a_third_of_the_rows(spark):
    rows = [(i, "same" if i % 3 == 0 else f"text {i}") for i in range(3000)]
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(20), salts=4)
    assert found.filter("kept").count() == 2001
    assert found.filter("group_size = 1000 AND keep_id = 2997").count() == 1000


def slow_fingerprint(text):
    words = text.encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_copies(docs, no_docs, texts):
    prints = {i: slow_fingerprint(t or "") for i, t in texts.items()}
    assert all(fingerprint(t or "") == prints[i] for i, t in texts.items())
    for radius in (0, 2, 12):
        links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= radius]
        expected = components(prints, links)
        rows = near_duplicate_groups(docs, radius=radius).collect()
        assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
            i: (f"{p:016x}", expected[i]) for i, p in prints.items()
        }
    assert near_duplicate_groups(no_docs).count() == 0


def test_components_of_chains_and_random_links(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [tuple(rng.sample(range(100, 300), 2)) for _ in range(120)]
    table = spark.createDataFrame([(max(p), min(p)) for p in links], "high long, low long")
    expected = components({n for p in links for n in p}, links)
    found = {r["node"]: r["root"] for r in component_roots(table).collect()}
    assert found == {n: r for n, r in expected.items() if n != r}


def test_merging_keeps_order_and_common_prefixes():
    rng = random.Random(3)
    for _ in range(200):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 8))) for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 9))]
        order, shared = merge_runs([(r, common_prefixes(r).tolist()) for r in runs])
        merged = [[s for r in runs for s in r][i] for i in order]
        assert merged == sorted(merged) and len(merged) == sum(map(len, runs))
        assert shared.tolist() == common_prefixes(merged).tolist()


def without_repeats(texts, length):
    seen, result = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = True
            seen.add(data[at : at + length])
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        result[i] = (len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes())
    return result


def test_repeated_passages(docs, no_docs, texts):
    for length, size in ((100, 1 << 20), (30, 1 << 20), (30, 700)):  # the last cuts most texts into stretches
        rows = remove_repeated_passages(docs, length, size).collect()
        assert {r[0]: (*r[1:4], bytes(r[4])) for r in rows} == without_repeats(texts, length)
    assert remove_repeated_passages(no_docs).count() == 0


def test_one_phrase_in_a_third_of_the_documents(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    phrase = "this very common phrase stands in a third of all documents "
    texts = {}
    for i in range(240):
        around = [" ".join(word() for _ in range(rng.randint(0, 30))) + " " for _ in range(2)]
        texts[i] = around[0] + (phrase if i % 3 == 0 else "") + around[1]
        if i % 30 == 15:  # a copy of some surroundings, and of the phrase twice in a document
            texts[i] = texts[i - 15][-90:] + texts[i - 15]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    expected = without_repeats(texts, 70)
    assert sum(removed for _, removed, _, _ in expected.values()) > 500
    for hot in (2, 20, 10**6):
        rows = remove_repeated_passages(docs, 70, hot=hot).collect()
        assert {r[0]: (*r[1:4], bytes(r[4])) for r in rows} == expected

"""The prefix trie against one built node by node in memory."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from orderlake.llm.conversation_trie import SlotTable, conversation_trie, numbered_turns

SCHEMA = "conv_id long, turn int, role string, text string, depth string, size int, high double"


def brute_force(turns, more=()):
    convs = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    rebuilt = {c: [t[2:] for t in sorted(rows)] for c, rows in convs.items()} | {c: [] for c in more if c not in convs}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, rows in rebuilt.items():
        for d in range(len(rows) + 1):
            members[tuple(rows[:d])].append(conv)
        ends[tuple(rows)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (
            min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n],
            hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest(),
        )
        for n, m in members.items()
    )


@pytest.fixture(scope="module")
def turns():
    """Made-up chat turns: shared beginnings, one conversation far longer than the others, nulls and repeats."""
    rng = random.Random(5)
    rows = []
    for conv in range(150):
        texts = ["hello", rng.choice("ab"), rng.choice("abc"), rng.choice(["", None, "añ😀"]), rng.choice("xy"), f"own {conv}"]
        for turn, text in enumerate(texts[: rng.randint(1, 6)]):
            rows.append((conv * 7, None if turn == 0 else turn, rng.choice(["user", "user", None]), text))
    rows += [(7, 9, "user", "again")] * 3 + [(7, 9, "user", "and again"), (None, 1, "user", "lost"), (14, None, None, None)]
    rows += [(5000, t, "user", f"long {t}") for t in range(400)] + [(5001, t, "user", f"long {t}") for t in range(390)]
    return [(*r, "clash", 1, 1.5) for r in rows]


def found_rows(trie):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


def test_trie_equals_brute_force(spark, turns):
    table = spark.createDataFrame(turns, SCHEMA).repartition(5)
    more = spark.createDataFrame([(3,), (7,), (99999,), (None,)], "conv_id long")
    expected = brute_force(turns, more=(3, 99999))
    # From one task for everything, over subtrees, to nearly all nodes added up over all tasks.
    for subtree_turns in (10**6, 300, 2):
        assert found_rows(conversation_trie(table, more, subtree_turns=subtree_turns)) == expected
    assert found_rows(conversation_trie(table)) == brute_force(turns)


def test_no_turns(spark, turns):
    table = spark.createDataFrame(turns, SCHEMA).limit(0)
    assert conversation_trie(table).collect() == []
    ids = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert found_rows(conversation_trie(table, ids)) == brute_force([], more=(3, 4))


def test_one_conversation_in_many_tasks(spark):
    """A conversation that holds most rows is numbered as if one task had read it."""
    rows = [(1, t, "user", f"t{t % 50}") for t in range(3000)] + [(2, t, "user", f"t{t % 50}") for t in range(2900)]
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else small partitions are put together
    try:
        table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
        found = {(r["conv_id"], r["depth"]): (r["high"], r["low"], r["up_high"], r["up_low"]) for r in numbered_turns(table).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert found.keys() == {(c, t + 1) for c, t, *_ in rows}
    assert all(found[1, d] == found[2, d] for d in range(1, 2901))
    assert all(found[1, d][:2] == found[1, d + 1][2:] for d in range(1, 3000))
    assert len({v[:2] for v in found.values()}) == 3000


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000):
        high, low = rng.integers(-(2**63), 2**63 - 1, (2, n))
        table = SlotTable(high, low)
        assert sorted(table.slots) == list(range(n))
        assert (table.find(high, low) == table.slots).all()
        assert (table.find(high, low + 1) == -1).all()
    with pytest.raises(ValueError, match="repeat"):
        SlotTable(np.array([1, 1]), np.array([2, 2]))

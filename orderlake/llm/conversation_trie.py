"""The trie of conversation prefixes, to see how much text a shared prefix cache would save.

Every prefix of a conversation has a digest; equal prefixes are one node. Nodes are
dealt out in whole subtrees. A task gives the nodes of its subtrees slots by a minimal
perfect hash, scatters their counts into flat arrays and adds them up through
the slots of their parents, from the deepest nodes to the highest. The few nodes
with too many turns beneath them for one task are added up over all tasks instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.corpus import whole_groups
from orderlake.sources.tables import stored

#: Turns beneath a node up to which its whole subtree goes to one task.
SUBTREE_TURNS = 50_000
#: A prefix's digest is a polynomial in its turns' hashes, so that digests of consecutive stretches can be joined.
PRIME, BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835 % ((1 << 127) - 1)
HALF = 1 << 63
NODE, PARENT, TOP = ["high", "low"], ["up_high", "up_low"], ["top_high", "top_low"]
ROOT = (0, -HALF)


def _halves(digest: int) -> tuple[int, int]:
    return digest >> 64, (digest & (2 * HALF - 1)) - HALF


def _whole(high: int, low: int) -> int:
    return (high << 64) + low + HALF


def _follow(start: int, digest: int, turns: int) -> int:
    """Digest of a stretch with the digest ``start``, followed by one of so many turns."""
    return (start * pow(BASE, turns, PRIME) + digest) % PRIME


def numbered_turns(turns: DataFrame, size: Column | None = None) -> DataFrame:
    """Place and prefix of every turn in its conversation.

    ``turns`` has ``conv_id, turn, role, text``. Turns are in the order of ``turn``,
    null first; equal ones by role, then text. Null roles and texts are empty, rows
    without a ``conv_id`` belong to no conversation. Returns ``conv_id, depth`` (from 1),
    ``role, text, size`` (of the text, characters by default) and the digests of the prefixes that end with the
    turn and before it.

    All turns are sorted together and cut anywhere, so a conversation may go
    through several tasks; the driver sees one row for each of them.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), empty("role"), empty("text")
    )
    order = ["conv_id", "turn", "role", "text"]
    hashes = [F.xxhash64(F.lit(seed), "role", "text").alias(f"hash_{seed}") for seed in (1, 2)]
    length = (F.length("text") if size is None else size).cast("long").alias("size")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text", length, *hashes)
    names = ["part", "conv_id", "depth", *NODE, *PARENT, "role", "text", "size"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, current, depth, digest = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            found = []
            for conversation, *hashed in zip(*[batch[c].to_pylist() for c in ("conv_id", "hash_1", "hash_2")]):
                if conversation != current:
                    current, depth, digest = conversation, 0, 0
                before, depth = digest, depth + 1
                digest = _follow(before, (_whole(*hashed) + 1) % PRIME, 1)
                found.append((part, depth, *_halves(digest), *_halves(before)))
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 6
            columns.insert(1, batch["conv_id"])
            yield pa.RecordBatch.from_arrays([*columns, batch["role"], batch["text"], batch["size"]], names)

    longs = ", ".join(f"{c} long" for c in names[:7])
    scanned = stored(ordered.mapInArrow(scan, f"{longs}, role string, text string, size long"), "conversation-trie")
    carried = _carried(scanned)
    return (scanned.mapInArrow(lambda b: _continue(b, carried), scanned.schema) if carried else scanned).drop("part")


def _carried(scanned: DataFrame) -> dict[int, tuple[int, int, int]]:
    """By task: the conversation that began before it, with the turns and the digest so far."""
    tail = F.max(F.struct("conv_id", "depth", *NODE)).alias("tail")
    carried, before = {}, (None, 0, 0)
    for row in scanned.groupBy("part").agg(F.min("conv_id").alias("first"), tail).orderBy("part").collect():
        last, depth, digest = row["tail"]["conv_id"], row["tail"]["depth"], _whole(row["tail"]["high"], row["tail"]["low"])
        if row["first"] == before[0]:
            carried[row["part"]] = before
            if last == row["first"]:
                digest, depth = _follow(before[2], digest, depth), depth + before[1]
        before = last, depth, digest
    return carried


def _continue(batches: Iterator[pa.RecordBatch], carried: dict[int, tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
    """Put the turns of earlier tasks before those of a conversation that goes on."""
    for batch in batches:
        rows = {c: batch[c].to_pylist() for c in ["part", "conv_id", "depth", *NODE, *PARENT]}
        for i, (part, conversation) in enumerate(zip(rows["part"], rows["conv_id"])):
            known, turns, start = carried.get(part, (None, 0, 0))
            if conversation == known:
                for (high, low), n in ((NODE, rows["depth"][i]), (PARENT, rows["depth"][i] - 1)):
                    rows[high][i], rows[low][i] = _halves(_follow(start, _whole(rows[high][i], rows[low][i]), n))
                rows["depth"][i] += turns
        columns = [pa.array(rows[c], pa.int64()) if c in rows else batch[c] for c in batch.schema.names]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


class SlotTable:
    """A minimal perfect hash: each of n distinct keys has a slot of its own in 0..n-1, which stores the key.

    Keys that are alone at their place of a bit array take it; the others go on to the next, smaller array.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.slots, left, taken = np.empty(len(high), np.int64), np.arange(len(high)), 0
        while len(left):
            if len(self.levels) == 64:
                raise ValueError("keys repeat")
            place = self._place(high[left], low[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slot = taken - 1 + np.cumsum(alone)
            self.levels.append((alone, slot))
            placed = alone[place]
            self.slots[left[placed]] = slot[place[placed]]
            left, taken = left[~placed], taken + int(alone.sum())
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        self.high[self.slots], self.low[self.slots] = high, low

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, places: int) -> np.ndarray:
        mixed = high.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + low.view(np.uint64) + np.uint64(level * 0x632BE59BD9B4E019 % 2**64)
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(factor)
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(places)).astype(np.int64)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Slots of the keys, -1 for each that is not in the table."""
        found, left = np.full(len(high), -1, np.int64), np.arange(len(high))
        for level, (alone, slot) in enumerate(self.levels):
            place = self._place(high[left], low[left], level, len(alone))
            found[left[alone[place]]] = slot[place[alone[place]]]
            left = left[~alone[place]]
        return np.where((found >= 0) & (self.high[found] == high) & (self.low[found] == low), found, -1) if self.levels else found


SUMS = ["n_children", "n_leaves", "saved_tokens"]


def add_up(nodes: pa.Table) -> pa.Table:
    """Sums of every node over its subtree; ``nodes`` holds whole subtrees. The tops' ``parent_conv_id`` is null."""
    column = lambda c: nodes[c].to_numpy()
    table = SlotTable(column("high"), column("low"))
    slot, n = table.slots, len(nodes)
    parent, depth, conversation = (np.empty(n, np.int64) for _ in range(3))
    parent[slot], depth[slot], conversation[slot] = table.find(column("up_high"), column("up_low")), column("depth"), column("conv_id")
    saved = np.empty(n, np.int64)
    saved[slot] = column("own_saved")
    inner = np.flatnonzero(parent >= 0)
    children = np.bincount(parent[inner], minlength=n)
    leaves = (children == 0).astype(np.int64)
    inner = inner[np.argsort(-depth[inner], kind="stable")]
    for level in np.split(inner, np.flatnonzero(np.diff(depth[inner])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = pa.array(conversation[parent][slot], mask=(parent < 0)[slot])
    sums = [pa.array(values[slot]) for values in (children, leaves, saved)]
    kept = [*NODE, *PARENT, "conv_id", "depth", "n_convs"]
    return pa.Table.from_arrays([*[nodes[c] for c in kept], above, *sums], [*kept, "parent_conv_id", *SUMS])


def _nodes(turns: DataFrame, ends: DataFrame) -> DataFrame:
    """One row per distinct prefix: smallest member, members, own saving and turns beneath it."""
    same = F.struct("depth", *PARENT, "size")
    beneath = turns.join(ends.select("conv_id", F.col("depth").alias("turns")), "conv_id").withColumn("beneath", F.expr("turns - depth + 1"))
    nodes = beneath.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum("beneath").alias("beneath"),
        F.min(same).alias("same"),
        F.max(same).alias("other"),
    )
    checked = F.when(F.col("same") == F.col("other"), F.col("same")).otherwise(
        F.raise_error(F.lit("two different prefixes have one digest")).cast("struct<depth long, up_high long, up_low long, size long>")
    )
    return nodes.withColumn("same", checked).selectExpr(
        *NODE, "conv_id", "n_convs", "beneath", "same.depth", "same.up_high", "same.up_low", "(n_convs - 1) * same.size AS own_saved"
    )


def _light_sums(turns: DataFrame, nodes: DataFrame, subtree_turns: int) -> DataFrame:
    """Sums of all nodes whose whole subtree fits one task."""
    heavy = nodes.filter(F.col("beneath") > subtree_turns).select(*NODE)
    # Along a conversation the turns beneath only fall, so its heavy nodes are its first ones.
    above = turns.join(heavy, NODE, "left_semi").groupBy("conv_id").agg(F.max("depth").alias("above"))
    tops = turns.join(stored(above, "conversation-trie"), "conv_id", "left").filter("depth = coalesce(above, 0) + 1")
    tops = tops.select("conv_id", F.col("high").alias("top_high"), F.col("low").alias("top_low"))
    light = nodes.filter(F.col("beneath") <= subtree_turns).join(tops, "conv_id")
    dealt = light.repartition(*TOP).sortWithinPartitions(*TOP)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtrees in whole_groups(batches, TOP, subtree_turns):
            yield from add_up(subtrees).to_batches()

    names = [*NODE, *PARENT, "conv_id", "depth", "n_convs", "parent_conv_id", *SUMS]
    return dealt.mapInArrow(sums, ", ".join(f"{c} long" for c in names))


def _heavy_sums(heavy: DataFrame, light: DataFrame) -> DataFrame:
    """Sums of the nodes above, in steps that each double the levels a sum covers."""
    summed = lambda rows: rows.groupBy(*PARENT).agg(*[F.sum(c).alias(c) for c in SUMS]).toDF(*NODE, *SUMS)
    children = light.filter("parent_conv_id IS NULL").select(*PARENT, F.lit(1).alias("n_children"), *SUMS[1:])
    children = children.unionByName(heavy.filter("depth > 0").selectExpr(*PARENT, "1 AS n_children", "0L AS n_leaves", "0L AS saved_tokens"))
    own = heavy.join(summed(children), NODE, "left").selectExpr(
        *NODE,
        *PARENT,
        "depth = 0 AS over",
        "coalesce(n_children, 0) AS n_children",
        "CASE WHEN n_children IS NULL THEN 1 ELSE n_leaves END AS n_leaves",
        "own_saved + coalesce(saved_tokens, 0) AS saved_tokens",
    )
    reach = stored(own, "conversation-trie")  # the parent is the first node that a row's sum is passed on to
    for _ in range(heavy.agg(F.max("depth")).first()[0].bit_length()):
        passed = summed(reach.filter("NOT over")).select(*NODE, F.col("n_leaves").alias("more_leaves"), F.col("saved_tokens").alias("more_saved"))
        after = reach.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), *[F.col(c).alias(f"next_{c}") for c in [*PARENT, "over"]])
        reach = reach.join(stored(passed, "conversation-trie"), NODE, "left").join(after, PARENT, "left").selectExpr(
            *NODE,
            "next_up_high AS up_high",
            "next_up_low AS up_low",
            "over OR next_over AS over",
            "n_children",
            "n_leaves + coalesce(more_leaves, 0) AS n_leaves",
            "saved_tokens + coalesce(more_saved, 0) AS saved_tokens",
        )
        reach = stored(reach, "conversation-trie")
    return heavy.drop("own_saved", "beneath").join(reach.select(*NODE, *SUMS), NODE)


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in numeric order.

    The ids are joined in blocks of 4096 numbers; the digest then reads one block after the other.
    """
    block = F.floor(F.col("conv_id") / 4096).alias("block")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    blocks = ends.groupBy(*NODE, block).agg(ids).repartition(*NODE).sortWithinPartitions(*NODE, "block")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for high, low, ids in zip(*[batch[c].to_pylist() for c in [*NODE, "ids"]]):
                if (high, low) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    found.append((*node, state.hexdigest()))
                node, state = (high, low), hashlib.sha256(ids.encode())
            yield _digest_rows(found)
        if node:
            yield _digest_rows([(*node, state.hexdigest())])

    return blocks.mapInArrow(digest, "high long, low long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    schema = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    subtree_turns: int = SUBTREE_TURNS,
) -> DataFrame:
    """Every distinct prefix of the conversations, from the root without turns down to whole conversations.

    ``turns`` is as for ``numbered_turns``; ``conversations`` may list further
    ``conv_id``s, which have no turns. Returns per node ``conv_id`` (the smallest of
    the conversations that begin with it), ``depth`` (turns), ``parent_conv_id`` (null for the root), ``n_convs,
    n_children, n_leaves`` (nodes without children in its subtree, itself included), ``saved_tokens``
    (what a prefix cache saves in its subtree: per node, the ``size`` of its last text for every conversation
    but one) and ``ends_sha256`` (over the ids of the conversations that end there, comma-joined in
    numeric order). Without any conversation there is no node.
    """
    turns = stored(numbered_turns(turns, size).drop("role", "text"), "conversation-trie")
    ends = turns.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
        root = [F.lit(0).cast("long").alias("depth"), *[F.lit(v).cast("long").alias(c) for c, v in zip(NODE, ROOT)]]
        ends = ends.unionByName(ids.join(ends, "conv_id", "left_anti").select("conv_id", *root))
    ends = stored(ends, "conversation-trie")

    nodes = stored(_nodes(turns, ends), "conversation-trie")
    light = stored(_light_sums(turns, nodes, subtree_turns), "conversation-trie")
    whole = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    at_root = [F.lit(v).cast("long").alias(c) for c, v in zip([*NODE, *PARENT, "depth", "own_saved", "beneath"], [*ROOT, None, None, 0, 0, 0])]
    heavy = stored(nodes.filter(F.col("beneath") > subtree_turns).unionByName(whole.select("*", *at_root)), "conversation-trie")
    if heavy.isEmpty():
        summed = light
    else:
        above = heavy.select(*[F.col(c).alias(up) for c, up in zip(NODE, PARENT)], F.col("conv_id").alias("above_conv_id"))
        summed = light.unionByName(_heavy_sums(heavy, light), allowMissingColumns=True).join(above, PARENT, "left")
        summed = summed.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    return summed.join(_id_digests(ends), NODE, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        *SUMS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

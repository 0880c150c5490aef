"""Near duplicates by SimHash fingerprints that differ in a few bits.

Fingerprints within a distance of r bits agree in at least one of r + 1 blocks
of bits, so each block value is a shard of its own. The fingerprints of a shard
stand in a BK-tree: children hang on their parent by their Hamming distance to
it, and a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import id_and_text, read_table
from orderlake.operators.components import component_roots
from orderlake.sources.tables import stored

BITS = 64
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash over runs of ``shingle`` words: a bit is set if over half of the runs' hashes have it set."""
    words = text.encode().lower().split()  # bytes fold A-Z only and split at ASCII white space
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(_hash, map(b" ".join, runs)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 8192 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, print long`` (the 64 bits as a signed number) of every document."""

    def fingerprint_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": prints.view(np.int64)})

    return id_and_text(docs).mapInPandas(fingerprint_all, "doc_id long, print long")


class BKTree:
    """Fingerprints within a Hamming distance of each other; a node is [fingerprint, id, {distance: node}]."""

    def __init__(self, value: int, key: int) -> None:
        self.root = [value, key, {}]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Ids of the fingerprints at most ``radius`` bits away."""
        open_nodes = [self.root]
        while open_nodes:
            node_value, key, children = open_nodes.pop()
            distance = (node_value ^ value).bit_count()
            if distance <= radius:
                yield key
            if len(children) > 2 * radius + 1:
                near = map(children.get, range(distance - radius, distance + radius + 1))
                open_nodes.extend(child for child in near if child)
            else:
                open_nodes.extend(c for d, c in children.items() if -radius <= d - distance <= radius)

    def add(self, value: int, key: int) -> None:
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[2].get(distance)
            if child is None:
                node[2][distance] = [value, key, {}]
                return
            node = child


class Groups:
    """Union-find over ids, to leave out links inside a group that is linked already."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        root = x
        while (up := self.parent.get(root, root)) != root:
            root = up
        while x != root:
            self.parent[x], x = root, self.parent.get(x, x)
        return root

    def join(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
        return a != b


def link_prints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``high, low`` that connect all distinct ``print``s at most ``radius`` bits apart, by their ``node`` id.

    Links that others imply are left out within a task.
    """
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    blocks = F.array(
        *[
            F.struct(
                F.lit(i).alias("block"),
                F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << (b - a)) - 1 if b - a < 64 else -1)).alias("bits"),
            )
            for i, (a, b) in enumerate(zip(edges, edges[1:]))
        ]
    )
    shards = prints.select("print", "node", F.explode(blocks).alias("shard")).select("shard.*", "print", "node")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees: dict[tuple[int, int], BKTree] = {}
        groups = Groups()
        for batch in batches:
            links = []
            values = batch["print"].to_numpy().view(np.uint64).tolist()
            for shard, value, node in zip(zip(batch["block"], batch["bits"]), values, batch["node"].tolist()):
                tree = trees.get(shard)
                if tree is None:
                    trees[shard] = BKTree(value, node)
                    continue
                for other in tree.within(value, radius):
                    if groups.join(node, other):
                        links.append((max(node, other), min(node, other)))
                tree.add(value, node)
            yield pd.DataFrame(links, columns=["high", "low"], dtype="int64")

    return shards.repartition("block", "bits").mapInPandas(search, "high long, low long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint of every document and the smallest id that it reaches over links of ``radius`` bits or fewer.

    Returns one row per input row: ``doc_id, fingerprint`` (16 hex digits),
    ``component_id``. Texts with fewer words than a shingle are one shingle;
    null, empty and blank texts have the fingerprint zero and are linked like
    any other. Equal fingerprints are one node, whatever the number of copies.
    """
    prints = stored(fingerprints(docs, shingle), "near-dedup")
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    nodes = stored(nodes.filter("node IS NOT NULL"), "near-dedup")
    roots = component_roots(link_prints(nodes, radius))
    reached = nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    # A stored table, so that the join can split a fingerprint that a third of the rows share.
    return (
        prints.join(stored(reached, "near-dedup"), "print", "left")
        .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that differ in a few words only."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))

"""Near-duplicate embeddings through a forest of random-projection trees.

A tree splits the vectors again and again at the middle of a random direction;
those close to the middle go both ways. Vectors that share a leaf in any tree are
compared, and the links verified by their cosine are joined to groups.

Two things keep large groups of near copies cheap. Equal vectors are one point with a
weight. And vectors within half the linking angle of one centre are all linked with
each other, which needs no comparison at all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import group_starts, read_table, whole_groups
from orderlake.operators.components import component_roots
from orderlake.sources.tables import stored

#: Distinct vectors, at most, that the trees and the centres of dense groups are fitted on; all are indexed.
SAMPLE = 10_000
TREES, LEAF = 6, 256
#: Vectors of one leaf that a task compares with each other; larger leaves are dealt out as pairs of blocks.
BLOCK = 4096
#: Share of the sample around one centre that makes a dense group.
DENSE = 0.02
GROUP = ["leaf", "length", "pair"]


def unit_vectors(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors, for each length that occurs."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        x = values[starts[rows, None] + np.arange(length)]
        x = x / abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        yield rows, x / np.linalg.norm(x, axis=1, keepdims=True)


def _fitted(x: np.ndarray, width: int) -> np.ndarray:
    """Vectors of any length as rows of ``width`` numbers, for routing only."""
    return np.pad(x[:, :width], ((0, 0), (0, max(0, width - x.shape[1]))))


class Forest:
    """Trees over a sample. Where it thins out, further splits go through the mean of its last vectors."""

    def __init__(self, sample: np.ndarray, total: int, cosine: float, trees: int = TREES, leaf: int = LEAF) -> None:
        self.width = sample.shape[1]
        # About a third of what two vectors at the linking distance usually differ by in a random direction.
        self.spill = 0.35 * np.sqrt((2 - 2 * cosine) / self.width)
        self.leaf, self.weight = leaf, total / max(1, len(sample))
        self.trees = [self._grow(sample, np.arange(len(sample)), trees + tree) for tree in range(trees)]

    def _direction(self, code: int) -> np.ndarray:
        direction = np.random.default_rng(code).standard_normal(self.width)
        return direction / np.linalg.norm(direction)

    def _grow(self, sample: np.ndarray, rows: np.ndarray, code: int) -> tuple:
        expected = len(rows) * self.weight
        if expected <= self.leaf:
            return ()
        if len(rows) < 32:
            return sample[rows].mean(axis=0), int(np.ceil(np.log(expected / self.leaf) / np.log(1 / 0.6)))
        direction = self._direction(code)
        at = sample[rows] @ direction
        cut = np.median(at)
        sides = rows[at <= cut + self.spill], rows[at >= cut - self.spill]
        if max(map(len, sides)) > 0.85 * len(rows):
            return ()  # closer together than a split can tell apart
        return direction, cut, *[self._grow(sample, side, 2 * code + i) for i, side in enumerate(sides)]

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves, one entry for each leaf that a vector falls in."""
        x, rows_of, leaves = _fitted(x, self.width), [], []
        waiting = [(tree, len(self.trees) + i, np.arange(len(x))) for i, tree in enumerate(self.trees)]
        while waiting:
            node, code, rows = waiting.pop()
            if not len(rows):
                continue
            if not node or len(node) == 2 and not node[1]:
                rows_of.append(rows)
                leaves.append(np.full(len(rows), code))
                continue
            if len(node) == 2:
                mean, levels = node
                direction = self._direction(code)
                cut, below = mean @ direction, [(mean, levels - 1)] * 2
            else:
                direction, cut, *below = node
            at = x[rows] @ direction
            sides = rows[at <= cut + self.spill], rows[at >= cut - self.spill]
            waiting += [(child, 2 * code + i, side) for i, (child, side) in enumerate(zip(below, sides))]
        return np.concatenate(rows_of), np.concatenate(leaves)


class DenseGroups:
    """Centres with many vectors within half the linking angle; any two of those are linked."""

    def __init__(self, sample: np.ndarray, total: int, cosine: float, share: float = DENSE) -> None:
        angle = np.arccos(cosine)
        self.inner, self.reach = np.cos(angle / 2) + 1e-9, np.cos(min(np.pi, angle * 1.5)) - 1e-9
        self.width, centres, blocks = sample.shape[1], [], []
        left = sample[:2000]
        least, seen = max(8, share * len(left)), len(left)
        while len(left) >= least:
            near = left @ left.T >= self.inner
            best = near.sum(axis=1).argmax()
            centre = left[near[best]].mean(axis=0)
            centre /= np.linalg.norm(centre)
            inside = left @ centre >= self.inner
            if inside.sum() < least:
                break
            centres.append(centre)
            blocks.append(int(-(-inside.sum() / seen * total // BLOCK)))
            left = left[~inside]
        self.centres, self.blocks = np.array(centres).reshape(-1, self.width), np.array(blocks, np.int64)

    def find(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own group (-1: none), and which others may hold vectors linked with it."""
        if not len(self.centres) or x.shape[1] != self.width:
            return np.full(len(x), -1), np.zeros((len(x), len(self.centres)), bool)
        near = x @ self.centres.T
        own = np.where(near.max(axis=1) >= self.inner, near.argmax(axis=1), -1)
        # Of two groups, the vectors of the later one look for links in the earlier one.
        others = (near >= self.reach) & ((own[:, None] < 0) | (np.arange(len(self.centres)) < own[:, None]))
        return own, others


def _points(vectors: DataFrame, vector: Column) -> DataFrame:
    """One row per distinct vector: a number, its copies and smallest id."""
    points = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), *_digest(vector)).filter(_usable("vector"))
    grouped = points.groupBy("vector", "mark", "check").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    return stored(grouped.withColumn("node", F.monotonically_increasing_id()), "embedding-dedup")


def _digest(vector: Column) -> list[Column]:
    return [F.xxhash64(F.lit(i), vector).alias(c) for i, c in enumerate(["mark", "check"])]


def _usable(vector: str) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _placed(points: DataFrame, forest: Forest, dense: DenseGroups) -> DataFrame:
    """Every point with its dense group, the other dense groups to search, and its leaves."""
    shared = points.sparkSession.sparkContext.broadcast((forest, dense))
    kept = ["node", "copies", "vector"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, dense = shared.value
        for batch in batches:
            own, searched, leaves = np.full(len(batch), -1), [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for rows, x in unit_vectors(batch["vector"]):
                own[rows], others = dense.find(x)
                for i, group in np.argwhere(others).tolist():
                    searched[rows[i]].append(group)
                loose = np.flatnonzero(own[rows] < 0)
                if len(loose):
                    for i, leaf in zip(*map(np.ndarray.tolist, forest.leaves(x[loose]))):
                        leaves[rows[loose[i]]].append(leaf)
            lists = [pa.array(v, pa.list_(pa.int64())) for v in (searched, map(sorted, leaves))]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(own), *lists], [*kept, "own", "searched", "leaves"])

    kind = dict(points.dtypes)["vector"]
    schema = f"node long, copies long, vector {kind}, own long, searched array<long>, leaves array<long>"
    return stored(points.select(*kept).mapInArrow(place, schema), "embedding-dedup")


def _comparisons(placed: DataFrame, blocks_of: list[int], block: int) -> DataFrame:
    """The points by group to compare. ``side`` 0 is compared with all, 1 and 2 with each other only.

    A leaf of more than ``block`` points is cut into blocks, and each pair of blocks is a group.
    The points of a dense group stand in blocks as well, and every point that searches it goes to all of them.
    """
    columns = ["node", "copies", "vector", "leaves"]
    loose = placed.filter("own < 0").select(*columns, F.size("vector").alias("length"), F.explode("leaves").alias("leaf"))
    large = loose.groupBy("leaf", "length").count().filter(F.col("count") > block)
    large = stored(large.select("leaf", "length", F.ceil(F.col("count") / block).alias("blocks")), "embedding-dedup")
    dealt = loose.join(large, ["leaf", "length"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("mine", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    pair, side = F.expr("least(mine, other) * blocks + greatest(mine, other)"), F.expr("CASE WHEN mine = other THEN 0 WHEN mine < other THEN 1 ELSE 2 END")
    groups = dealt.select(*columns, "leaf", F.col("length").cast("long"), pair.alias("pair"), side.alias("side"))
    # A block's own points come once with side 0, and once for each pair that it forms with another block.
    if not blocks_of:
        return groups
    sizes = F.array(*map(F.lit, blocks_of))
    none = F.array().cast("array<long>").alias("leaves")

    def of_dense(group: str, rows: DataFrame, pair: Column, side: int) -> DataFrame:
        return rows.withColumn("blocks", F.get(sizes, F.col(group).cast("int"))).select(
            *columns[:3], none, (-1 - F.col(group)).alias("leaf"), F.size("vector").cast("long").alias("length"), pair.alias("pair"), F.lit(side).alias("side")
        )

    members = of_dense("own", placed.filter("own >= 0"), F.expr("pmod(xxhash64(node), blocks)"), 1)
    searching = of_dense("group", placed.withColumn("group", F.explode("searched")), F.explode(F.expr("sequence(0L, blocks - 1L)")), 2)
    return groups.unionByName(members).unionByName(searching)


def linked_pairs(x: np.ndarray, side: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows are linked, as a matrix."""
    linked = np.empty((len(x), len(x)), bool)
    for i in range(0, len(x), 512):
        linked[i : i + 512] = x[i : i + 512] @ x.T >= cosine
    np.fill_diagonal(linked, False)
    return linked & (side[:, None] != side) if side.any() else linked


def _lowest_linked(linked: np.ndarray) -> np.ndarray:
    """The first row that each row reaches over links."""
    lowest, before = np.arange(len(linked)), None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.minimum(lowest, np.where(linked, lowest, len(linked)).min(axis=1))
        lowest = lowest[lowest]
    return lowest


def _count_once(linked: np.ndarray, leaf: int, leaves: list[list[int]]) -> None:
    """Drop links that an earlier leaf has as well, so that each pair counts in its first common leaf only."""
    rows = defaultdict(list)
    for i, own in enumerate(leaves):
        for other in own:
            if other >= leaf:
                break
            rows[other].append(i)
    for shared in rows.values():
        if len(shared) > 1:
            linked[np.ix_(shared, shared)] = False


def _links(groups: DataFrame, cosine: float) -> DataFrame:
    """``node, links, root``: by group, the weight of a point's links and a point that it is connected with."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP, BLOCK):
            starts = group_starts(table, GROUP).tolist()
            found = [np.zeros((0, 3), np.int64)]
            for start, stop in zip(starts, [*starts[1:], len(table)]):
                rows = table.slice(start, stop - start).combine_chunks()
                if len(rows) < 2:
                    continue
                ((_, x),) = unit_vectors(rows["vector"].combine_chunks())
                linked = linked_pairs(x, rows["side"].to_numpy(), cosine)
                some = np.flatnonzero(linked.any(axis=1))
                if not len(some):
                    continue
                node, copies = (rows[c].to_numpy()[some] for c in ("node", "copies"))
                linked = linked[np.ix_(some, some)]
                root = node[_lowest_linked(linked)]
                _count_once(linked, rows["leaf"][0].as_py(), rows["leaves"].take(some).to_pylist())
                found.append(np.column_stack([node, linked @ copies, root]))
            columns = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "links", "root"])

    dealt = groups.repartition(*GROUP).sortWithinPartitions(*GROUP)
    return stored(dealt.mapInArrow(compare, "node long, links long, root long"), "embedding-dedup")


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.9, sample: int = SAMPLE, trees: int = TREES, leaf: int = LEAF, block: int = BLOCK
) -> DataFrame:
    """Links between the embeddings of ``vec_id, embedding`` rows with a cosine of at least ``cosine``.

    Returns one row per input row: ``vec_id, n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable over links, its own included) and
    ``kept`` (whether it is that one). Every link is verified in double precision. Equal vectors
    are always found; of pairs just at the limit a few in a thousand may share no leaf.

    A vector that is null, empty, zero or has null or non-finite components is linked
    with nothing, nor are vectors of different lengths. Rows that repeat an id are
    compared each.
    """
    kind = dict(vectors.dtypes)["embedding"]
    vector = F.col("embedding").cast(kind if kind == "array<float>" else "array<double>")
    points = _points(vectors, vector)
    rows = points.orderBy("mark", "check").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    fitted = list(unit_vectors(rows)) if len(rows) else [([], np.zeros((0, 1)))]
    commonest = max((x for _, x in fitted), key=len)
    width, total = commonest.shape[1], points.count()
    everything = np.concatenate([_fitted(x, width) for _, x in fitted])
    dense = DenseGroups(commonest, total, cosine)
    outside = everything[dense.find(everything)[0] < 0]
    forest = Forest(outside, int(total * len(outside) / max(1, len(everything))), cosine, trees, leaf)

    placed = _placed(points, forest, dense)
    found = _links(_comparisons(placed, dense.blocks.tolist(), block), cosine)
    groups = placed.filter("own >= 0").groupBy("own").agg(F.sum("copies").alias("weight"), F.min("node").alias("root"))
    inside = placed.filter("own >= 0").select("node", "own").join(stored(groups, "embedding-dedup"), "own")
    edges = found.select("node", "root").unionByName(inside.select("node", "root")).filter("node <> root")
    roots = component_roots(edges.toDF("high", "low"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = points.drop("vector").join(links, "node", "left").join(inside.select("node", "weight"), "node", "left").join(roots, "node", "left")
    nodes = stored(nodes.withColumn("root", F.coalesce("root", "node")), "embedding-dedup")
    lowest = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    reached = nodes.join(stored(lowest, "embedding-dedup"), "root").select(
        "mark", "check", "component_id", (F.coalesce("links", F.lit(0)) + F.coalesce("weight", "copies") - 1).alias("n_links")
    )
    # A stored table, so that the join can split a vector that a third of the rows share.
    keyed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), *_digest(vector))
    joined = keyed.join(stored(reached, "embedding-dedup"), ["mark", "check"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate embeddings, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))

"""Remove passages that occurred earlier in the corpus, by a distributed sort of suffixes.

A passage of ``length`` bytes that occurs twice holds the same smallest k-gram
both times, so only suffixes that begin at such anchors are sorted. The sort is a
merge sort that is aware of common prefixes: a task sorts its suffixes into runs
and sends them front-coded (each without the prefix it shares with the one
before); the runs of a part are merged by a loser tree that never compares a
known common prefix again. The merged suffixes' common prefixes, with those of
the text before the anchors, tell which passages are equal.

An anchor so common that its surroundings might not fit in one task is left out of the
sort. Its passages are compared by their digests, which Spark spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import id_and_text, read_table
from orderlake.sources.tables import stored

#: Bytes of an anchor.
GRAM = 24
#: Bits of the filter that leaves out anchors which occur once; a fuller filter lets more of them through.
FILTER_BITS = 1 << 28
#: Occurrences of an anchor from which on its passages are spread over all tasks.
HOT = 100_000
#: Bytes that a task goes through at a time, and bits for a position among them, which shares 64 with a hash.
SLICE, POSITION_BITS = 1 << 20, 28
SPAN = "doc_id long, begin long, end long"
RUN = "part int, shared binary, rest_sizes binary, rest binary, left_sizes binary, left binary, docs binary, places binary"


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on; the last ones wrap around and mean nothing."""
    factor, mask = 0x9E3779B97F4A7C15, (1 << 64) - 1
    known, width = data.astype(np.uint64) + np.uint64(1), 1
    total, covered = None, 0
    while covered < size:
        if size & width:
            power = np.uint64(pow(factor, width, 1 << 64) & mask)
            total = known if total is None else total * power + np.roll(known, -covered)
            covered += width
        known = known * np.uint64(pow(factor, width, 1 << 64)) + np.roll(known, -width)
        width *= 2
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position on, for all positions that have so many."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all passages of ``length`` bytes within each text of ``data``.

    Returns per anchor its position, the first and the last start of the
    passages it is the (leftmost) smallest k-gram of, and its hash.
    """
    gram = min(GRAM, length)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = gram_hashes(data, gram)
    low = np.uint64((1 << POSITION_BITS) - 1)
    packed = (hashes & ~low) | np.arange(len(data), dtype=np.uint64)
    packed = packed[: len(data) - gram + 1]
    anchor = (sliding_min(packed, length - gram + 1) & low).astype(np.int64)
    whole = np.ones(len(anchor), bool)
    for end in ends.tolist():
        whole[max(0, end - length + 1) : end] = False
    starts = np.flatnonzero(whole)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    anchor = anchor[starts]
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    last = np.concatenate((first[1:], [len(anchor)])) - 1
    return anchor[first], starts[first], starts[last], hashes[anchor[first]]


def _slices(batch: pd.DataFrame, length: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, bytes, np.ndarray]]:
    """Ids, places in the document, joined bytes and ends of consecutive stretches of text, about ``size`` bytes at a time.

    A longer text is cut into stretches that overlap by a byte less than a passage, so each passage lies in exactly one.
    """
    ids, places, parts, total = [], [], [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        data = text.encode()
        for place in range(0, max(1, len(data) - length + 1), size):
            part = data[place : place + size + length - 1]
            ids.append(doc_id)
            places.append(place)
            parts.append(part)
            total += len(part)
            if total >= size:
                yield np.array(ids), np.array(places), b"".join(parts), np.cumsum([len(p) for p in parts])
                ids, places, parts, total = [], [], [], 0
    if ids:
        yield np.array(ids), np.array(places), b"".join(parts), np.cumsum([len(p) for p in parts])


def slots_of(grams: np.ndarray) -> np.ndarray:
    """The places of anchor hashes in the filter."""
    return (grams & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def repeated_gram_filter(docs: DataFrame, length: int, size: int, hot: int) -> tuple[bytes, np.ndarray]:
    """A bitmap of ``FILTER_BITS`` by anchor hash, set where an anchor occurs more than once in the corpus.

    Also the slots of anchors that occur ``hot`` times or more; at most one anchor in ``hot`` has one.
    """

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(np.frombuffer(d, np.uint8), ends, length)[3] for _, _, d, ends in _slices(batch, length, size)]
            if found:
                values, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"gram": values.view(np.int64), "times": counts})

    counted = docs.mapInPandas(grams, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    slot = F.col("gram").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1  # bitmaps count from 1
    rows = (
        counted.filter("times > 1")
        .select(slot.alias("slot"), "times")
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"),
            F.collect_set(F.when(F.col("times") >= hot, F.col("slot") - 1)).alias("hot"),
        )
    )
    bitmap, common = bytearray(FILTER_BITS // 8), []
    for row in rows.toLocalIterator():
        size = len(row["bits"])
        bitmap[(row["bucket"] - 1) * size : row["bucket"] * size] = row["bits"]
        common += row["hot"]
    return bytes(bitmap), np.array(sorted(common), np.int64)


def common_anchor_spans(docs: DataFrame, common: np.ndarray, length: int, size: int) -> DataFrame:
    """Spans of the passages at ``common`` anchors that also start earlier, one for each passage.

    Passages are equal if their 128-bit digests are. Only digests and places are shuffled, and of the
    equal ones among ``size`` bytes only the first: the others are known to be repeated.
    """
    slots = docs.sparkSession.sparkContext.broadcast(common)

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, places, data, ends in _slices(batch, length, size):
                _, low, high, grams = anchors(np.frombuffer(data, np.uint8), ends, length)
                keep = np.isin(slots_of(grams), slots.value)
                low, count = low[keep], (high - low + 1)[keep]
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                row = np.searchsorted(ends, at, side="right")
                begin = at - np.concatenate(([0], ends))[row] + places[row]
                digests = [xxhash.xxh3_128_digest(data[a : a + length]) for a in at.tolist()]
                rows = pd.DataFrame({"passage": digests, "doc_id": ids[row], "begin": begin}).sort_values(["doc_id", "begin"])
                rows["known"] = rows.duplicated("passage")
                yield rows

    found = stored(docs.mapInPandas(passages, "passage binary, doc_id long, begin long, known boolean"), "repeated-passages")
    ahead = found.filter("NOT known")
    first = ahead.groupBy("passage").agg(F.min(F.struct("doc_id", "begin")).alias("first"))
    later = ahead.join(first, "passage").filter(F.struct("doc_id", "begin") > F.col("first")).select(found.columns)
    return found.filter("known").union(later).select("doc_id", "begin", (F.col("begin") + length).alias("end"))


def common_prefixes(strings: list[bytes]) -> np.ndarray:
    """Length of the prefix that each string shares with the one before it; 0 for the first."""
    sizes = np.array([len(s) for s in strings])
    wide = np.array(strings, dtype=f"S{max(1, sizes.max())}").view(np.uint8).reshape(len(strings), -1)
    differs = wide[1:] != wide[:-1]
    until = np.where(differs.any(axis=1), differs.argmax(axis=1), wide.shape[1])
    return np.concatenate(([0], np.minimum(until, np.minimum(sizes[1:], sizes[:-1])))).astype(np.int64)


def front_coded(part: int, rows: list[tuple[bytes, bytes, int, int]]) -> tuple:
    """A run of (suffix, text before it, document, place) as columns of ``RUN``, suffixes in order."""
    rows.sort()
    rights, lefts = [r[0] for r in rows], [r[1] for r in rows]
    shared = common_prefixes(rights)
    rest = [s[n:] for s, n in zip(rights, shared.tolist())]
    small = lambda sizes: np.array(sizes, np.uint16).tobytes()
    return (
        part,
        small(shared),
        small([len(s) for s in rest]),
        b"".join(rest),
        small([len(s) for s in lefts]),
        b"".join(lefts),
        np.array([r[2] for r in rows], np.int64).tobytes(),
        np.array([r[3] for r in rows], np.int64).tobytes(),
    )


def _cut(data: bytes, sizes: bytes) -> list[bytes]:
    ends = np.cumsum(np.frombuffer(sizes, np.uint16), dtype=np.int64).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def decoded(shared: list[int], rest: list[bytes]) -> list[bytes]:
    """The suffixes of a front-coded run."""
    strings, before = [], b""
    for n, tail in zip(shared, rest):
        before = before[:n] + tail
        strings.append(before)
    return strings


def extend(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings of which ``known`` bytes are known to be equal."""
    end = min(len(a), len(b))
    apart = int.from_bytes(a[known:end], "little") ^ int.from_bytes(b[known:end], "little")
    return known + ((apart & -apart).bit_length() - 1) // 8 if apart else end


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (strings, common prefixes with the one before) by a loser tree.

    Returns the merged order, as indexes into all runs one after the other, and
    each string's common prefix with the one before it. Every contender knows
    its common prefix with the last winner: the longer one comes first, and only
    between equals are the bytes beyond it compared.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    strings = [s for s, _ in runs] + [[]] * (leaves - len(runs))
    prefixes = [p for _, p in runs] + [[]] * (leaves - len(runs))
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in strings]))).tolist()
    place = [0] * leaves
    shared = [0 if s else -1 for s in strings]  # -1: the run has ended and loses to all
    front = [s[0] if s else b"" for s in strings]
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows its common prefix with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        x, y = front[a], front[b]
        n = extend(x, y, shared[a])
        win, lose = (a, b) if x[n : n + 1] <= y[n : n + 1] else (b, a)
        shared[lose] = n
        return win, lose

    contenders = list(range(leaves))
    while len(contenders) > 1:
        half = len(contenders) // 2
        games = [play(contenders[2 * i], contenders[2 * i + 1]) for i in range(half)]
        losers[half : 2 * half] = [lose for _, lose in games]
        contenders = [win for win, _ in games]
    winner, order, found = contenders[0], [], []
    while shared[winner] >= 0:
        at = place[winner]
        order.append(offsets[winner] + at)
        found.append(shared[winner])
        place[winner] = at = at + 1
        if at < len(strings[winner]):
            front[winner], shared[winner] = strings[winner][at], prefixes[winner][at]
        else:
            shared[winner] = -1
        node = (winner + leaves) // 2
        while node:
            rival = losers[node]
            if shared[rival] >= shared[winner]:
                winner, losers[node] = play(winner, rival)
            node //= 2
    return np.array(order, np.int64), np.array(found, np.int64)


def earlier_passages(
    right_order: np.ndarray, right_shared: np.ndarray, rights: np.ndarray, lefts: list[bytes], length: int
) -> np.ndarray:
    """For each anchor (row, earliest first) and offset (column): does its passage occur at an earlier anchor?

    The passage at offset o has o bytes before the anchor and the rest from it
    on. Two are equal if both parts are, which their places in the two sorted
    orders tell without looking at the bytes again.
    """
    count, width = len(lefts), max(map(len, lefts)) + 1
    left_order = np.array(sorted(range(count), key=lefts.__getitem__), np.int64)
    left_shared = common_prefixes([lefts[i] for i in left_order.tolist()])
    left_sizes = np.array([len(s) for s in lefts])
    repeated = np.zeros((count, width), bool)
    left_class, right_class = np.empty(count, np.int64), np.empty(count, np.int64)
    for offset in range(width):
        rows = np.flatnonzero((left_sizes >= offset) & (rights >= length - offset))
        if len(rows) > 1:
            left_class[left_order] = np.cumsum(left_shared < offset)
            right_class[right_order] = np.cumsum(right_shared < length - offset)
            keys = left_class[rows] * (count + 1) + right_class[rows]
            first = np.unique(keys, return_index=True)[1]
            repeated[rows, offset] = True
            repeated[rows[first], offset] = False
    return repeated


def _spans(docs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """Spans as rows; neighbours that touch are joined."""
    order = np.lexsort((begins, docs))
    docs, begins, ends = docs[order], begins[order], ends[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (begins[1:] > ends[:-1])
    at = np.flatnonzero(new)
    ends = np.maximum.reduceat(ends, at) if len(at) else ends
    return pd.DataFrame({"doc_id": docs[at], "begin": begins[at], "end": ends})


def repeated_spans(
    docs: DataFrame, length: int = 100, parts: int | None = None, size: int = SLICE, hot: int = HOT
) -> DataFrame:
    """Spans ``doc_id, begin, end`` of bytes in passages of ``length`` bytes that also start earlier.

    Spans may overlap. ``docs`` has ``doc_id`` and ``text`` without nulls, of any length; a task
    goes through about ``size`` bytes at a time. Anchors that occur ``hot`` times are not sorted in one task.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits, common = repeated_gram_filter(docs, length, size, hot)
    seen = spark.sparkContext.broadcast((bits, common))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bitmap, left_out = np.frombuffer(seen.value[0], np.uint8), seen.value[1]
        for batch in batches:
            first: dict[tuple[bytes, bytes], tuple[int, int, int]] = {}
            copies = []
            for ids, places, data, ends in _slices(batch, length, size):
                at, low, high, grams = anchors(np.frombuffer(data, np.uint8), ends, length)
                slots = slots_of(grams)
                known = (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
                keep = np.flatnonzero(known & ~np.isin(slots, left_out))
                at, low, high = at[keep], low[keep], high[keep]
                row = np.searchsorted(ends, at, side="right")
                begin = np.concatenate(([0], ends))[row] - places[row]
                part = ((grams[keep] >> np.uint64(32)) % np.uint64(parts)).tolist()
                columns = zip(at.tolist(), low.tolist(), high.tolist(), ids[row].tolist(), begin.tolist(), part)
                for a, lo, hi, doc, zero, p in columns:
                    key = data[a : hi + length], data[lo:a]
                    mine = doc, a - zero, p
                    best = first.setdefault(key, mine)
                    if best is not mine and best != mine:
                        if mine < best:
                            first[key], best, mine = mine, mine, best
                        copies.append((mine[0], mine[1] - len(key[1]), mine[1] + len(key[0])))
            by_part: dict[int, list] = {}
            for (right, left), (doc, place, p) in first.items():
                by_part.setdefault(p, []).append((right, left, doc, place))
            coded = [(*front_coded(p, rows), None) for p, rows in by_part.items()]
            if copies:
                spans = _spans(*np.array(copies, np.int64).T)
                packed = spans.to_numpy(np.int64).tobytes()
                coded.append((int(copies[0][0]) % parts, *[b""] * 7, packed))
            yield pd.DataFrame(coded, columns=[c.split()[0] for c in f"{RUN}, spans binary".split(", ")])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        packed = b"".join(pdf["spans"].dropna())
        known = np.frombuffer(packed, np.int64).reshape(-1, 3)
        found = [pd.DataFrame(known, columns=["doc_id", "begin", "end"])]
        pdf = pdf[pdf["spans"].isna()]
        if len(pdf):
            shared = [np.frombuffer(b, np.uint16).tolist() for b in pdf["shared"]]
            strings = [decoded(n, _cut(r, s)) for n, r, s in zip(shared, pdf["rest"], pdf["rest_sizes"])]
            order, prefixes = merge_runs(list(zip(strings, shared)))
            doc = np.frombuffer(b"".join(pdf["docs"]), np.int64)
            place = np.frombuffer(b"".join(pdf["places"]), np.int64)
            lefts = [s[::-1] for b, n in zip(pdf["left"], pdf["left_sizes"]) for s in _cut(b, n)]
            rights = np.array([len(s) for run in strings for s in run])
            by_age = np.lexsort((place, doc))
            rank = np.empty(len(doc), np.int64)
            rank[by_age] = np.arange(len(doc))
            covered = earlier_passages(
                rank[order], prefixes, rights[by_age], [lefts[i] for i in by_age.tolist()], length
            )
            edges = np.diff(np.pad(covered.astype(np.int8), ((0, 0), (1, 1))), axis=1)
            row, low = np.nonzero(edges == 1)
            high = np.nonzero(edges == -1)[1] - 1  # offsets count backwards from the anchor
            at = place[by_age][row]
            found.append(_spans(doc[by_age][row], at - high, at - low + length))
        return pd.concat(found)

    spans = docs.mapInPandas(runs, f"{RUN}, spans binary").groupBy("part").applyInPandas(merge, SPAN)
    return spans.union(common_anchor_spans(docs, common, length, size)) if len(common) else spans


def remove_repeated_passages(docs: DataFrame, length: int = 100, size: int = SLICE, hot: int = HOT) -> DataFrame:
    """Every text without the bytes of passages that occurred earlier in the corpus.

    A byte goes if any ``length`` consecutive bytes of its document that hold it
    also start earlier: in a document with a smaller id, or further ahead in the
    same one. Passages never cross documents and are judged on the input, not on
    what is left. Returns one row per document: ``doc_id, n_bytes, n_removed,
    n_spans`` (removed runs) and ``kept binary`` (the cut may fall inside a
    character). A null text is empty; texts shorter than ``length`` stay whole.
    Ids must be unique: rows that share one are cut alike.
    """
    texts = id_and_text(docs)
    spans = repeated_spans(texts, length, size=size, hot=hot).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    spans = stored(spans, "repeated-passages")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data, kept, end, count = text.encode(), [], 0, 0
                for begin, after in sorted((s["begin"], s["end"]) for s in (found if found is not None else ())):
                    if begin > end or not count:
                        kept.append(data[end:begin])
                        count += 1
                    end = max(end, after)
                kept = b"".join([*kept, data[end:]])
                rows.append((doc_id, len(data), len(data) - len(kept), count, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.join(spans, "doc_id", "left").mapInPandas(cut, schema)


def document_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document loses when every passage of 100 bytes is kept only where it occurs first."""
    removed = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return removed.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )

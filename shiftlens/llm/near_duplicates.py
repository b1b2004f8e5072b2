"""Near-duplicate documents by a MinHash forest.

A document is its set of word shingles.  Each of several trees orders all
documents by a signature of its own: a string of minimum hashes, one per level.
The more shingles two documents share, the longer their common prefix, so near
duplicates stand beside each other in most orders.  The first candidates are
neighbours in an order, which is enough to join large groups of near copies
without comparing them all with all.

Where many documents share passages, a document's partner can stand further off.
So every region of an order that holds more than neighbours, and not one group
alone, is then compared whole, on short sketches of the sets.  A pair at
similarity 0.8 shares all levels of some tree with a chance of 0.997, however
crowded its region is.  Every candidate is confirmed on the full sets.

A region of n rows can have n * n near pairs, but it takes only n links to join them.
So each task keeps a few forests: a pair goes into the first forest that does not join
its ends yet, and is left out if all do.  As long as the last forest's pairs are
confirmed, whatever was left out is joined as well.  If one is not, the documents that
the last forest reaches are compared by their full sets inside the tasks, which give
only the links that join two groups.

Documents with equal sets are first reduced to one representative, so thousands
of exact copies cost one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.llm.components import compact, connected_components, joinable
from shiftlens.llm.text import IS_SPACE, LOWER, mix, only_texts, read_documents, segment_hashes, segments, text_slices
from shiftlens.session import cut_lineage

#: Trees, and levels of 16 bits in each signature.
TREES, LEVELS = 32, 8
#: Neighbours must share this many levels; at similarity 0.8 a tree gives that with chance 0.33.
LEAST_LEVELS = 5
#: Neighbours looked at on each side in each order.
REACH = 2
#: Regions of up to so many rows are compared whole where ``LEAST_LEVELS`` are shared, larger ones where all are.
REGION = 512
#: Rows of a region that one task compares with as many others.
BLOCK = 4096
#: Documents compared by full sets with as many others in one task.
SETS_BLOCK = 512
#: Standard errors by which the similarity of two sketches may fall short.
SLACK = 3
#: Forests of near pairs that a crowded region gives.
FORESTS = 8
#: Pairs of each document that are confirmed first; in each turn after that eight times as many, if still apart.
FIRST_PAIRS = 3

_rng = np.random.default_rng(8)
_FACTORS = _rng.integers(1, 1 << 32, TREES * LEVELS, np.uint32) | np.uint32(1)
_MASKS = _rng.integers(0, 1 << 32, TREES * LEVELS, np.uint32)


def _shingle_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """For some documents at a time: their ids and their sets of shingle hashes."""
    for ids, data, bounds in text_slices(batches):
        data = LOWER[data]
        starts, ends, upto = segments(data, bounds, IS_SPACE)
        hashes = segment_hashes(data, starts, ends)
        runs = hashes.copy()
        for k in range(1, words):
            runs[:-k] = mix(runs[:-k] * np.uint64(3)) + hashes[k:]
        sets = []
        for first, last in zip(upto[:-1], upto[1:]):
            if last - first >= words:
                sets.append(np.unique(runs[first : last - words + 1]))
            elif last > first:  # too few words: all of them make the only shingle
                whole = np.uint64(last - first)
                for h in hashes[first:last]:
                    whole = mix(np.array([whole * np.uint64(5) + h]))[0]
                sets.append(np.array([whole]))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield ids, sets


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(TREES * LEVELS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(values), 2048):
        np.minimum(least, ((values[k : k + 2048, None] ^ _MASKS) * _FACTORS).min(0), out=least)
    return least.astype(np.uint16)


def _sketches(signs: np.ndarray) -> pa.Array:
    """The last two bits of every minimum hash, 32 of them in each long integer."""
    pairs = (signs & np.uint64(3)).reshape(len(signs), -1, 32) << np.arange(0, 64, 2, dtype=np.uint64)
    packed = np.bitwise_or.reduce(pairs, 2)
    ends = np.arange(len(packed) + 1, dtype=np.int32) * packed.shape[1]
    return pa.ListArray.from_arrays(ends, packed.ravel().view(np.int64))


def _signatures(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingle_sets(batches, words):
        signs = np.stack([_signature(s) for s in sets]).reshape(-1, 4).astype(np.uint64)
        sketches = _sketches(signs.reshape(len(sets), -1))
        keys = signs[:, 0] << 48 | signs[:, 1] << 32 | signs[:, 2] << 16 | signs[:, 3]
        keys = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * (2 * TREES), keys.view(np.int64))
        marks = [[np.bitwise_xor.reduce(mix(s + np.uint64(k))) if len(s) else 0 for s in sets] for k in (1, 2)]
        marks = [pa.array(np.array(m, np.uint64).view(np.int64)) for m in marks]
        yield pa.record_batch(
            [ids, pa.array([len(s) for s in sets], pa.int64()), *marks, keys, sketches],
            names=["doc_id", "n_shingles", "mark1", "mark2", "keys", "sketch"],
        )


def _full_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingle_sets(batches, words):
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        yield pa.record_batch(
            [ids, pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))], names=["doc_id", "shingles"]
        )


def _shared_levels(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading levels two signatures (rows of two 64-bit halves) have in common."""
    apart = (a ^ b).astype(np.uint64)
    levels = sum((apart >> np.uint64(s)) == 0 for s in (48, 32, 16, 0))
    return levels[:, 0] + np.where(levels[:, 0] == 4, levels[:, 1], 0)


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near rows of one sorted partition, and the partition's first and last rows.

    The outer rows (those without a partner) let the caller join up partitions.
    """
    columns = ["tree", "high", "low", "doc_id"]
    names = [*columns, "partner", "levels"]
    tail = np.zeros((0, 4), np.int64)
    first = True

    def outer(rows: np.ndarray) -> pa.RecordBatch:
        nothing = [pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.int32())]
        return pa.record_batch([*map(pa.array, rows.T), *nothing], names=names)

    for batch in batches:
        if not len(batch):
            continue
        rows = np.concatenate([tail, np.stack([batch.column(c).to_numpy() for c in columns], 1)])
        if first:
            yield outer(rows[:REACH])
            first = False
        new = len(tail)
        for step in range(1, REACH + 1):
            lo = max(new - step, 0)
            a, b = rows[lo : len(rows) - step], rows[lo + step :]
            levels = np.where(a[:, 0] == b[:, 0], _shared_levels(a[:, 1:3], b[:, 1:3]), 0)
            near = (levels >= LEAST_LEVELS) & (a[:, 3] != b[:, 3])
            a, b, levels = a[near], b[near], levels[near].astype(np.int32)
            yield pa.record_batch([*map(pa.array, (*a.T, b[:, 3], levels))], names=names)
        tail = rows[-REACH:]
    yield outer(tail)


def _sorted_neighbours(rows: DataFrame, one_task: bool = False) -> DataFrame:
    order = ["tree", "high", "low", "doc_id"]
    dealt = rows.coalesce(1) if one_task else rows.repartitionByRange(*order)
    return dealt.sortWithinPartitions(*order).mapInArrow(
        _neighbours, "tree long, high long, low long, doc_id long, partner long, levels int"
    )


def candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, that stand beside each other in some order, with the number of such orders.

    A range partition may cut a region anywhere, even inside a large group, so no
    task holds one group whole; the few rows at the cuts are compared once more.
    """
    rows = signatures.select(
        "doc_id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda k: F.struct(
            F.get("keys", 2 * k).alias("high"), F.get("keys", 2 * k + 1).alias("low")
        ))).alias("tree", "key"),
    ).select(F.col("tree").cast("long").alias("tree"), "key.high", "key.low", "doc_id")
    found = cut_lineage(_sorted_neighbours(rows))
    cuts = _sorted_neighbours(found.where("partner is null").drop("partner", "levels"), one_task=True)
    pairs = found.union(cuts).where("partner is not null")
    return pairs.groupBy(F.least("doc_id", "partner").alias("a"), F.greatest("doc_id", "partner").alias("b")).agg(
        F.count("*").alias("trees"), F.sum("levels").alias("levels")
    )


def _forests(near: Callable[[int], np.ndarray], groups: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Enough pairs (row, partners, forest from 1) of the near ones to link whatever they link.

    ``near(row)`` gives the later rows near a row.  Rows of one group count as joined.
    """
    joined = np.repeat(np.unique(groups, return_inverse=True)[1][None], most, 0)
    for row in range(len(groups)):
        left = near(row)
        left = left[joined[-1][left] != joined[-1][row]]
        for k in range(most):
            if not len(left):
                break
            trees, first = np.unique(joined[k][left], return_index=True)
            first = first[trees != joined[k][row]]
            if len(first):
                yield row, left[first], k + 1
                merged = np.zeros(len(groups), bool)
                merged[trees] = True
                joined[k][merged[joined[k]]] = joined[k][row]
                left = np.delete(left, first)


def _compared(batches: Iterable[pa.RecordBatch], percent: int, forests: int) -> Iterator[pa.RecordBatch]:
    """Pairs of different groups with near sketches, from rows that are sorted by region."""
    hashes, share = TREES * LEVELS, percent / 100
    alike = share + (1 - share) / 4  # two bits are also equal by chance
    most = hashes * (1 - alike) + SLACK * np.sqrt(hashes * alike * (1 - alike))
    ones = np.uint64(0x5555555555555555)

    def pairs(ids: np.ndarray, groups: np.ndarray, sketches: np.ndarray) -> Iterator[pa.RecordBatch]:
        if (groups == groups[0]).all():
            return
        block = [-32, np.zeros((0, 0), bool)]

        def near(row: int) -> np.ndarray:
            if row >= block[0] + 32:
                differ = np.zeros((min(32, len(ids) - row), len(ids) - row), np.int64)
                for word in sketches.T:
                    apart = word[row : row + 32, None] ^ word[row:]
                    differ += np.bitwise_count((apart | apart >> np.uint64(1)) & ones)
                block[:] = row, differ <= most
            first, found = block
            return np.flatnonzero(found[row - first, row - first :]) + row

        found = [(np.full(len(b), row), b, np.full(len(b), k, np.int32)) for row, b, k in _forests(near, groups, forests)]
        if found:
            a, b, forest = map(np.concatenate, zip(*found))
            a, b = ids[a], ids[b]
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(forest)], names=["a", "b", "forest"])

    held: list[tuple[np.ndarray, ...]] = []  # the region that the last batch broke off
    for batch in batches:
        if not len(batch):
            continue
        region, ids, groups = (batch.column(c).to_numpy() for c in ("region", "doc_id", "component"))
        sketches = batch.column("sketch").flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
        cuts = [0, *(np.flatnonzero(np.diff(region)) + 1), len(region)]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if held and held[0][0][0] != region[lo]:
                yield from pairs(*(np.concatenate(c) for c in list(zip(*held))[1:]))
                held = []
            held.append((region[lo:hi], ids[lo:hi], groups[lo:hi], sketches[lo:hi]))
    if held:
        yield from pairs(*(np.concatenate(c) for c in list(zip(*held))[1:]))


def _crowded(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` of the regions that neighbours do not cover and that hold several groups, with the regions' sizes."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("size"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    sizes = cut_lineage(sizes.where((F.col("size") > REACH + 1) & (F.col("lo") != F.col("hi"))).select(key, "size"))
    return rows.join(joinable(sizes, sizes.count()), key)


def crowded_pairs(signatures: DataFrame, percent: int, forests: int = FORESTS) -> DataFrame:
    """Pairs (a, b), a < b, of different groups with near sketches that share a crowded region of some order.

    Each region gives the pairs of so many ``forests``; ``forest`` is the last that a pair is in.

    ``signatures`` has the ``component`` of each document so far.  A region of more
    than ``BLOCK`` rows is dealt into blocks, and each two blocks meet in one task.
    """
    rows = signatures.select(
        "doc_id", "component", "sketch", F.inline(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda k: F.struct(
            F.xxhash64(k, F.get("keys", 2 * k), F.shiftrightunsigned(F.get("keys", 2 * k + 1), 16 * (LEVELS - LEAST_LEVELS))).alias("wide"),
            F.xxhash64(k, F.get("keys", 2 * k), F.get("keys", 2 * k + 1)).alias("narrow"),
        ))),
    )
    near = _crowded(rows, "wide").select(
        "doc_id", "component", "sketch", F.when(F.col("size") <= REGION, F.col("wide")).otherwise(F.col("narrow")).alias("region")
    )
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    dealt = _crowded(near, "region").select(
        "doc_id", "component", "sketch", "region", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    ).withColumn("region", F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))).drop("own", "other")
    # in order of ids, different trees choose the same pairs
    found = dealt.repartition("region").sortWithinPartitions("region", "doc_id").mapInArrow(
        partial(_compared, percent=percent, forests=forests), "a long, b long, forest int"
    )
    return found.groupBy("a", "b").agg(F.count("*").alias("trees"), F.lit(0).cast("long").alias("levels"), F.max("forest").alias("forest"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap by at least ``percent`` of their union."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.select("a", "b").join(a, "a").join(b, "b")
    common = F.size(F.array_intersect("left", "right")).alias("common")
    return both.select("a", "b", common, (F.size("left") + F.size("right")).alias("total")).where(
        100 * F.col("common") >= percent * (F.col("total") - F.col("common"))
    ).select("a", "b")


def _linked(
    pairs: DataFrame, texts: DataFrame, sizes: DataFrame, groups: DataFrame | None, words: int, percent: int
) -> DataFrame:
    """``groups`` (id, component) after joining those that a confirmed pair links."""
    a, b = (sizes.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}")) for c in "ab")
    alike_in_size = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    pairs = cut_lineage(pairs.join(a, "a").join(b, "b").where(alike_in_size).drop("n_a", "n_b"))
    left, many = pairs.count(), FIRST_PAIRS
    if groups is not None and not left:
        return groups
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = cut_lineage(
        texts.join(wanted, "doc_id", "left_semi").mapInArrow(
            partial(_full_sets, words=words), "doc_id long, shingles array<long>"
        ).dropDuplicates(["doc_id"])
    )

    # the likeliest pairs first; a large group is whole after a turn or two, and its other pairs need no comparison
    while groups is None or left:
        first = [Window.partitionBy(c).orderBy(F.desc("trees"), F.desc("levels"), "a", "b") for c in "ab"]
        places = F.least(*(F.row_number().over(w) for w in first))
        pairs = compact(pairs.withColumn("now", places <= many), left)
        confirmed = compact(_confirmed(pairs.where("now"), sets, percent), left)
        if groups is None or not confirmed.isEmpty():
            known = confirmed if groups is None else confirmed.union(groups)  # a member and its group's least document
            groups = compact(connected_components(known), left)
        members = groups.count()
        ga, gb = (joinable(groups.select(F.col("id").alias(c), F.col("component").alias(f"g{c}")), members) for c in "ab")
        pairs = pairs.where("not now").drop("now").join(ga, "a", "left").join(gb, "b", "left")
        pairs = compact(pairs.where("ga is null or gb is null or ga != gb").drop("ga", "gb"), left)
        left, many = pairs.count(), 8 * many
    return groups


def _still_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends are in different groups."""
    for c in "ab":
        pairs = pairs.join(groups.select(F.col("id").alias(c), F.col("component").alias(f"g{c}")), c, "left")
    return pairs.where(F.coalesce("ga", "a") != F.coalesce("gb", "b"))


def _links(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between different groups, confirmed on full sets, from rows sorted by region.

    A region holds one block of rows, or two that are only compared with each other.
    """
    columns = ["region", "own", "doc_id", "component"]

    def links(blocks: np.ndarray, ids: np.ndarray, groups: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> pa.RecordBatch:
        joined, across = groups.copy(), (blocks != blocks[0]).any()
        codes = np.unique(shingles, return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        held = np.zeros(int(codes.max()) + 1, np.int32)
        a, b = [], []
        for row in range(len(ids) - 1):
            later = slice(row + 1, None)
            able = (joined[later] != joined[row]) & (100 * np.minimum(sizes[row], sizes[later]) >= percent * np.maximum(sizes[row], sizes[later]))
            if across:
                able &= blocks[later] != blocks[row]
            if not able.any():
                continue
            own = codes[starts[row] : starts[row + 1]]
            held[own] = 1
            common = np.add.reduceat(held[codes[starts[row + 1] :]], starts[row + 1 : -1] - starts[row + 1])
            held[own] = 0
            for other in np.flatnonzero(able & (100 * common >= percent * (sizes[row] + sizes[later] - common))) + row + 1:
                if joined[other] != joined[row]:
                    joined[joined == joined[other]] = joined[row]
                    a.append(ids[row])
                    b.append(ids[other])
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in columns]
        sets = batch.column("shingles")
        sizes, flat = np.diff(sets.offsets.to_numpy()), sets.flatten().to_numpy()
        at = np.concatenate([[0], np.cumsum(sizes)])
        cuts = [0, *(np.flatnonzero(np.diff(rows[0])) + 1), len(batch)] if len(batch) else [0]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if held and held[0][0][0] != rows[0][lo]:
                yield links(*(np.concatenate(c) for c in list(zip(*held))[1:]))
                held = []
            held.append((*(r[lo:hi] for r in rows), sizes[lo:hi], flat[at[lo] : at[hi]]))
    if held:
        yield links(*(np.concatenate(c) for c in list(zip(*held))[1:]))


def links_left_out(last: DataFrame, before: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join ``groups``, among the documents that the pairs ``last`` of the last forest reach.

    A pair that no forest took lies between documents that the last forest connects, by
    its pairs and the groups ``before`` them.  Each such cluster is compared whole: dealt
    into blocks, of which each two meet in one task.
    """
    a, b = (before.select(F.col("doc_id").alias(c), F.col("component").alias(f"g{c}")) for c in "ab")
    clusters = connected_components(last.join(a, "a").join(b, "b").select(F.col("ga").alias("a"), F.col("gb").alias("b")))
    rows = before.join(clusters.select(F.col("id").alias("component"), F.col("component").alias("cluster")), "component").drop("component")
    now = groups.select(F.col("id").alias("doc_id"), "component")
    rows = cut_lineage(rows.join(now, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    several = rows.groupBy("cluster").agg(F.count("*").alias("size"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    rows = rows.join(several.where("lo != hi").select("cluster", "size"), "cluster")
    sets = texts.join(rows.select("doc_id"), "doc_id", "left_semi").mapInArrow(
        partial(_full_sets, words=words), "doc_id long, shingles array<long>"
    ).dropDuplicates(["doc_id"])
    blocks = F.ceil(F.col("size") / SETS_BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    met = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    region = F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other"))
    dealt = met.select(region.alias("region"), "own", "doc_id", "component").join(sets, "doc_id")
    found = dealt.repartition("region").sortWithinPartitions("region", "doc_id").mapInArrow(partial(_links, percent=percent), "a long, b long")
    return cut_lineage(found)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked when their sets of ``words``-word shingles overlap by
    at least ``percent`` of their union; ``component_id`` is the least id that can
    be reached by links.  ``kept`` marks one document of each group.  Letters A-Z
    are compared in small letters.  A text with fewer words is one shingle.  Null
    and empty texts have none and stay alone, as do rows without an id (null
    component, kept).  Rows with the same id share one component.  Other columns
    of ``docs`` are ignored.
    """
    texts = only_texts(docs)
    step: Callable = partial(_signatures, words=words)
    signed = cut_lineage(
        texts.mapInArrow(step, "doc_id long, n_shingles long, mark1 long, mark2 long, keys array<long>, sketch array<long>")
    )
    same = ["mark1", "mark2", "n_shingles"]
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    leaders = cut_lineage(filled.groupBy(*same).agg(F.min("doc_id").alias("leader")))
    sizes = leaders.select(F.col("leader").alias("doc_id"), "n_shingles")
    alone = filled.select("doc_id", "keys", "sketch").join(sizes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    groups = _linked(candidate_pairs(alone), texts, sizes, None, words, percent)
    grouped = alone.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    grouped = cut_lineage(grouped)
    pairs = cut_lineage(crowded_pairs(grouped, percent))
    groups = _linked(pairs.drop("forest"), texts, sizes, groups, words, percent)
    last = pairs.where(F.col("forest") == FORESTS)
    if not _still_apart(last, groups).isEmpty():
        links = links_left_out(last, grouped.select("doc_id", "component"), groups, texts, words, percent)
        groups = connected_components(links.union(groups))

    whole = leaders.join(groups.withColumnRenamed("id", "leader"), "leader", "left").select(
        *same, F.coalesce("component", "leader").alias("component_id")
    )
    return signed.join(whole, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumns(
        {
            "component_id": F.when(F.col("doc_id").isNotNull(), F.col("component_id")),
            "kept": F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)),
        }
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by two-word shingles at similarity 0.8."""
    return near_duplicate_groups(read_documents(spark, data_dir), words=2)

"""Approximate nearest neighbours by an adaptive dimension scan of inverted lists.

**Index.** Every vector is assigned to the nearest of some list centres.  The centres,
and how many lists a query has to visit for the wanted recall, are learned from a
bounded sample; the index itself holds every vector.  It is stored sorted by list
over range partitions, so a crowded list spans many tasks.

**Search.** Vectors are turned by a random rotation and read in blocks of columns.
After a rotation, the share of a squared distance that lies in the first ``d`` of
``D`` columns follows a beta distribution.  A candidate is given up as soon as its
partial distance is larger than a pair within the query's reach would show, but for a
chance of ``RISK``.  What survives all blocks is measured exactly on the original
vectors.  A query's reach starts at its k-th nearest sample row and shrinks as
nearer rows are found.

Queries are sent to the index in blocks of bounded size; the index is never shuffled
again.

Vectors that are null, zero, empty, of another length than most, or that hold null or
non-finite components take no part, nor do rows without an id.  A row that repeats an
id and vector counts once.  Equally near rows are taken by smaller id.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.llm.text import read_documents
from shiftlens.session import cut_lineage

#: Rows from which centres, visits and first reaches are learned, at most.
SAMPLE_ROWS = 20_000
#: Sample rows for each list centre, at least.
ROWS_PER_CENTRE = 40
#: Share of true neighbours whose lists the sample's own queries must visit.
RECALL = 0.97
#: Chance to give up a true neighbour at one look.
RISK = 1e-3
#: Queries in one pass over the index.
QUERY_BLOCK = 50_000
_PAIRS = 1 << 20

FOUND = "query_id long, vec_id long, score double"


class Index(NamedTuple):
    """What the sample teaches: centres of the lists, lists to visit, and a rotation."""

    ids: np.ndarray
    sample: np.ndarray
    centres: np.ndarray
    visits: int
    rotation: np.ndarray


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the rows that can be compared."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), (finite & F.exists(vector, lambda x: x != 0)).alias("_ok"))
    return rows.where(F.col("_ok") & F.col("vec_id").isNotNull()).drop("_ok")


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``, but for rounding."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


def _centres(sample: np.ndarray, n: int, rng: np.random.Generator, turns: int = 8) -> np.ndarray:
    centres = sample[rng.choice(len(sample), n, replace=False)].copy()
    for _ in range(turns):
        nearest = _squares(sample, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=n)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _visits(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """Lists, nearest first, that hold the share ``recall`` of the sample's own neighbours."""
    asked = sample[:: max(1, len(sample) // 300)]
    near = np.argsort(_squares(asked, sample), axis=1)[:, 1 : k + 1]
    order = np.argsort(_squares(asked, centres), axis=1)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.broadcast_to(np.arange(len(centres)), order.shape), axis=1)
    needed = np.take_along_axis(place, _squares(sample, centres).argmin(1)[near], axis=1)
    return int(np.quantile(needed, recall, method="higher")) + 1 if needed.size else len(centres)


def fit_index(vectors: DataFrame, k: int, sample_rows: int = SAMPLE_ROWS, recall: float = RECALL, seed: int = 7) -> Index | None:
    """Learn an index from at most about ``sample_rows`` rows; None when there is no vector."""
    sizes = vectors.groupBy(F.size("vector").alias("dims")).count().agg(
        F.max_by("dims", F.struct("count", "dims")).alias("dims"), F.max("count").alias("n")
    ).first()
    if not sizes["n"]:
        return None
    dims, n = sizes["dims"], sizes["n"]
    share = min(1.0, sample_rows / n)
    drawn = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = vectors.where((F.size("vector") == dims) & drawn).toArrow()
    ids, first = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    sample = _matrix(rows["vector"], dims)[first] if len(ids) else np.zeros((0, dims))
    rng = np.random.default_rng(seed)
    lists = max(1, min(round(n**0.5 / 2), len(sample) // ROWS_PER_CENTRE))
    centres = _centres(sample, lists, rng) if len(sample) else np.zeros((1, dims))
    rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    return Index(ids, sample, centres, _visits(sample, centres, k, recall), rotation)


def store_index(vectors: DataFrame, index: Index) -> DataFrame:
    """All vectors with their list, stored sorted by list over range partitions."""
    dims, centres = index.centres.shape[1], index.centres

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), dims)
            lists = np.concatenate(
                [_squares(rows[i : i + 2048], centres).argmin(1) for i in range(0, len(rows), 2048)] or [np.zeros(0, int)]
            )
            yield pa.record_batch([pa.array(lists.astype(np.int32)), batch.column("vec_id"), batch.column("vector")], ["list", "vec_id", "vector"])

    placed = vectors.where(F.size("vector") == dims).mapInArrow(assign, "list int, vec_id long, vector array<double>")
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(placed.repartitionByRange(n, "list", "vec_id").sortWithinPartitions("list", "vec_id"))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact distances of paired rows."""
    return np.sqrt(((a - b) ** 2).sum(1))


def first_reaches(queries: DataFrame, index: Index, k: int) -> DataFrame:
    """Each query with its k nearest sample rows, its reach (distance to the last) and how far its lists lie."""
    dims = index.centres.shape[1]
    schema = "query_id long, vector array<double>, reach double, far double, near_ids array<long>, near_scores array<double>"

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                rows, ids = _matrix(part.column("vector"), dims), part.column("vec_id").to_numpy()
                gaps = _squares(rows, index.sample)
                gaps[ids[:, None] == index.ids] = np.inf
                near = np.argsort(gaps, axis=1)[:, :k]
                kept = np.isfinite(np.take_along_axis(gaps, near, axis=1))
                q, at = np.nonzero(kept)
                scores = np.full(near.shape, np.inf)
                scores[q, at] = _distances(rows[q], index.sample[near[q, at]])
                reach = scores.max(1) if near.shape[1] == k else np.full(len(rows), np.inf)
                lists = np.sort(_squares(rows, index.centres), axis=1)[:, index.visits - 1]
                ends = np.concatenate([[0], np.cumsum(kept.sum(1))]).astype(np.int32)
                found = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (index.ids[near[q, at]], scores[q, at])]
                yield pa.record_batch(
                    [part.column("vec_id"), part.column("vector"), pa.array(reach), pa.array(lists), *found],
                    ["query_id", "vector", "reach", "far", "near_ids", "near_scores"],
                )

    return queries.where(F.size("vector") == dims).dropDuplicates(["vec_id"]).mapInArrow(look, schema)


def largest_share(d: int, dims: int, risk: float = RISK) -> float:
    """The share of a squared distance that ``d`` of ``dims`` rotated columns exceed with chance ``risk``."""
    if d >= dims:
        return 1.0
    x = (np.arange(20_000) + 0.5) / 20_000
    density = np.exp((d / 2 - 1) * np.log(x) + ((dims - d) / 2 - 1) * np.log1p(-x))
    return float(x[min(np.searchsorted(np.cumsum(density) / density.sum(), 1 - risk), len(x) - 1)])


def scan_lists(stored: DataFrame, index: Index, ids: np.ndarray, vectors: np.ndarray, reach: np.ndarray, far: np.ndarray, k: int) -> DataFrame:
    """Neighbours of one block of queries among all stored rows of the lists they visit."""
    dims = index.centres.shape[1]
    width = max(8, -(-dims // 4))
    cuts = [(a, min(a + width, dims)) for a in range(0, dims, width)]
    shares = [largest_share(b, dims) for _, b in cuts]
    turned = vectors @ index.rotation
    blocks = [np.ascontiguousarray(turned[:, a:b]) for a, b in cuts]

    def survivors(asked: np.ndarray, rows: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and row that no look at the next block of columns has ruled out."""
        turned_rows = rows @ index.rotation
        a, b = cuts[0]
        gaps = _squares(blocks[0][asked], turned_rows[:, a:b])
        q, r = np.nonzero(gaps <= (limits[asked] * shares[0])[:, None])
        gaps = gaps[q, r]
        for (a, b), share, block in zip(cuts[1:], shares[1:], blocks[1:]):
            gaps = gaps + ((block[asked[q]] - turned_rows[r, a:b]) ** 2).sum(1)
            kept = gaps <= limits[asked[q]] * share
            q, r, gaps = q[kept], r[kept], gaps[kept]
        return asked[q], r

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        within = reach.copy()
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))  # query, id, distance
        last = None
        for batch in batches:
            row_ids, lists = batch.column("vec_id").to_numpy(), batch.column("list").to_numpy()
            rows = _matrix(batch.column("vector"), dims)
            new = np.ones(len(row_ids), bool)
            new[1:] = (row_ids[1:] != row_ids[:-1]) | (lists[1:] != lists[:-1])
            if len(new) and last == (row_ids[0], lists[0]):
                new[0] = False
            if len(new):
                last = (row_ids[-1], lists[-1])
            row_ids, lists, rows = row_ids[new], lists[new], rows[new]
            starts = np.flatnonzero(np.diff(lists, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(lists)]):
                gap = _squares(vectors, index.centres[lists[a]][None])[:, 0]
                visiting = np.flatnonzero(gap <= far * (1 + 1e-9) + 1e-9)
                step = max(1, _PAIRS // (b - a))
                for i in range(0, len(visiting), step):
                    limits = within**2 * (1 + 1e-9) + 1e-9  # room for rounding
                    q, r = survivors(visiting[i : i + step], rows[a:b], limits)
                    other = ids[q] != row_ids[a + r]
                    q, r = q[other], a + r[other]
                    best = tuple(np.concatenate(x) for x in zip(best, (q, row_ids[r], _distances(vectors[q], rows[r]))))
                    order = np.lexsort((best[1], best[2], best[0]))
                    best = tuple(x[order] for x in best)
                    first = np.searchsorted(best[0], best[0])
                    place = np.arange(len(first)) - first
                    full = place == k - 1
                    within[best[0][full]] = np.minimum(within[best[0][full]], best[2][full])
                    best = tuple(x[place < k] for x in best)
        if len(best[0]):
            yield pa.record_batch([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "vec_id", "score"])

    return stored.mapInArrow(search, FOUND)


def nearest_neighbours(
    table: DataFrame,
    asked: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = SAMPLE_ROWS,
    recall: float = RECALL,
) -> DataFrame:
    """The ``k`` nearest rows of ``table`` found for each row of ``asked``, itself (by id) left out.

    Returns ``query_id, rank, vec_id, score``, the score being the Euclidean distance.
    """
    spark = table.sparkSession
    vectors = usable_vectors(table, id_col, vector_col)
    index = fit_index(vectors, k, sample_rows, recall)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    stored = store_index(vectors, index)
    queries = cut_lineage(first_reaches(usable_vectors(asked, id_col, vector_col), index, k))
    found = queries.select("query_id", F.inline(F.arrays_zip(F.col("near_ids").alias("vec_id"), F.col("near_scores").alias("score"))))
    blocks = -(-queries.count() // QUERY_BLOCK)
    for b in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == b).select("query_id", "vector", "reach", "far").toArrow()
        if block.num_rows:
            columns = [block[c].to_numpy() for c in ("query_id", "reach", "far")]
            rows = _matrix(block["vector"], index.centres.shape[1])
            found = found.unionByName(scan_lists(stored, index, columns[0], rows, columns[1], columns[2], k))
    once = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest rows of ``embeddings`` for every row whose id is divisible by 100."""
    table = read_documents(spark, data_dir, "embeddings")
    return nearest_neighbours(table, table.where(F.col("vec_id") % 100 == 0))

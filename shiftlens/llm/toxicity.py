"""Toxicity scores from the nearest labelled examples.

A sample of labelled texts becomes an index of TF-IDF vectors.  Its terms are
those that stand clearly more often in one class than in the other.  For each
term the index lists the examples that hold it, cut into blocks with the highest
weight in each.  From these a text gets an upper bound of its cosine with every
block's examples, looks at the blocks from the highest bound down, and stops when
no block left can hold a nearer example than the nearest ones it has.  The result
is exact.

The nearest examples vote, each with its cosine as weight.  What share of votes
means what probability is learned by letting the examples judge each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.text import LOWER, byte_set, only_texts, ranges, read_documents, segment_hashes, segments, text_slices

#: Labelled examples of each class in the index; if there are more, those with the least hashes.
EXAMPLES = 2_000
NEAREST = 15
BLOCK = 64
#: A term must differ between the classes by so many standard errors, and stand in so many examples.
LEAST_CONTRAST, LEAST_EXAMPLES = 7.0, 6

_NOT_WORD = ~byte_set(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))
#: Lengths in bytes of the word beginnings that count as terms, so that forms of one stem are alike.
_STEMS = (4, 5)


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) for every word of every text and for every word's first bytes."""
    data = LOWER[data]
    starts, ends, upto = segments(data, bounds, _NOT_WORD)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(upto))
    docs, terms = [doc], [segment_hashes(data, starts, ends)]
    for size in _STEMS:
        longer = ends - starts > size
        docs.append(doc[longer])
        terms.append(segment_hashes(data, starts[longer], starts[longer] + size) ^ np.uint64(size))
    return np.concatenate(docs), np.concatenate(terms)


def _example_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, data, bounds in text_slices(batches):
        doc, term = _terms(data, bounds)
        lists = [np.unique(term[doc == k], return_counts=True) for k in range(len(ids))]
        packed = [pa.array([x[k].tobytes() for x in lists], pa.binary()) for k in (0, 1)]  # compact on the driver
        yield pa.record_batch([ids, *packed], names=["doc_id", "terms", "counts"])


class ExampleIndex:
    """Labelled examples by term, with the highest weight of each term in each block of examples."""

    def __init__(self, ids: list[int], labels: list[int], terms: list[np.ndarray], counts: list[np.ndarray], share: float) -> None:
        y = np.array(labels, float)
        n = np.array([(y == 0).sum(), (y == 1).sum()], float)
        flat = np.concatenate([*terms, np.zeros(0, np.uint64)]).astype(np.uint64)
        owner = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        all_terms, place = np.unique(flat, return_inverse=True)
        held = np.stack([np.bincount(place, y[owner] == k, len(all_terms)) for k in (0, 1)])
        rate = held / np.maximum(n, 1)[:, None]
        pooled = held.sum(0) / max(n.sum(), 1)
        error = np.sqrt(pooled * (1 - pooled) * (1 / np.maximum(n, 1)).sum() + 1e-12)
        chosen = (np.abs(rate[1] - rate[0]) >= LEAST_CONTRAST * error) & (held.sum(0) >= LEAST_EXAMPLES)
        self.terms = all_terms[chosen]
        self.rarity = np.log((1 + n.sum()) / (1 + held.sum(0)[chosen]))
        # examples of one class with like terms stand together, so that blocks differ
        number = np.where(chosen, np.cumsum(chosen) - 1, -1)[place]
        weight = (1 + np.log(np.concatenate([*counts, np.ones(0)]))) * np.where(number >= 0, self.rarity[number] if chosen.any() else 0, 0)
        heaviest = np.full(len(ids), -1)
        by_weight = np.argsort(weight, kind="stable")
        heaviest[owner[by_weight]] = number[by_weight]
        order = np.lexsort((heaviest, y))
        row_of = np.empty(len(ids), np.int64)
        row_of[order] = np.arange(len(ids))
        self.ids, self.labels = np.array(ids, np.int64)[order], y[order]
        kept = number >= 0
        row, number, weight = row_of[owner[kept]], number[kept], weight[kept]
        norm = np.sqrt(np.bincount(row, weight**2, len(ids)))
        weight = weight / np.maximum(norm[row], 1e-12)
        by_term = np.lexsort((row, number))
        self.row, self.weight = row[by_term], weight[by_term]
        self.blocks = -(-len(ids) // BLOCK)
        self.tops = np.zeros((len(self.terms), self.blocks))
        np.maximum.at(self.tops, (number, row // BLOCK), weight)
        keys = number[by_term] * self.blocks + self.row // BLOCK
        self.cuts = np.searchsorted(keys, np.arange(len(self.terms) * self.blocks + 1)).reshape(-1)
        self.share = share
        self.scale = self._calibrate(row, number, weight)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the k nearest examples; all that are not nearest have no higher cosine."""
        bounds = weights @ self.tops[terms]
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        order = np.argsort(-bounds, kind="stable")
        at = 0
        while at < len(order) and bounds[order[at]] > 0:
            if len(scores) >= k and scores[k - 1] >= bounds[order[at]]:
                break
            some = order[at : at + 4]
            at += 4
            cells = (terms[:, None] * self.blocks + some).ravel()
            sizes = self.cuts[cells + 1] - self.cuts[cells]
            entry = ranges(self.cuts[cells], sizes)
            slot = np.repeat(np.tile(np.arange(len(some)), len(terms)), sizes) * BLOCK + self.row[entry] % BLOCK
            sums = np.bincount(slot, np.repeat(np.repeat(weights, len(some)), sizes) * self.weight[entry], len(some) * BLOCK)
            hit = np.flatnonzero(sums)
            found = some[hit // BLOCK] * BLOCK + hit % BLOCK
            rows, scores = np.concatenate([rows, found]), np.concatenate([scores, sums[hit]])
            if without >= 0:
                rows, scores = rows[rows != without], scores[rows != without]
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
        return rows, scores

    def vote(self, rows: np.ndarray, scores: np.ndarray) -> float:
        """Log-odds of the weighted votes; one more vote stands for what is common in all texts."""
        toxic = (scores * self.labels[rows]).sum() + self.share
        return float(np.log(toxic / (scores.sum() + 1 - toxic)))

    def _calibrate(self, row: np.ndarray, number: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
        """Slope and offset of a logistic curve from votes to labels, each example judged by the others."""
        order = np.lexsort((number, row))
        cuts = np.searchsorted(row[order], np.arange(len(self.ids) + 1))
        votes = np.array(
            [
                self.vote(*self.nearest(number[order[a:b]], weight[order[a:b]], NEAREST, k))
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
            ]
        )
        if len(set(self.labels)) < 2:
            return 1.0, 0.0
        y = self.labels
        usual = np.where(y == 1, self.share / y.mean(), (1 - self.share) / (1 - y.mean()))
        x, w = np.stack([votes, np.ones(len(votes))], 1), np.array([1.0, 0.0])
        for _ in range(30):  # Newton's method with a small penalty
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            gradient = x.T @ (usual * (p - y)) + 0.1 * (w - [1, 0])
            w = w - np.linalg.solve((x * (usual * p * (1 - p) + 1e-9)[:, None]).T @ x + 0.1 * np.eye(2), gradient)
        return float(w[0]), float(w[1])

    def probability(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale[0] * vote + self.scale[1], -30, 30))))


_SCHEMA = "doc_id long, score double, evidence array<struct<doc_id:long,similarity:double,label:int>>"


def _score(batches: Iterable[pa.RecordBatch], index: ExampleIndex) -> Iterator[pa.RecordBatch]:
    usual = index.probability(index.vote(np.zeros(0, int), np.zeros(0)))
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())]))
    for ids, data, bounds in text_slices(batches):
        doc, term = _terms(data, bounds)
        scores, evidence = np.full(len(ids), usual), [[] for _ in range(len(ids))]
        if len(index.terms):
            at = np.minimum(np.searchsorted(index.terms, term), len(index.terms) - 1)
            known = index.terms[at] == term
            pairs, counts = np.unique(doc[known] * len(index.terms) + at[known], return_counts=True)
            doc, at = pairs // len(index.terms), pairs % len(index.terms)
            weights = (1 + np.log(counts)) * index.rarity[at]
            for first, last in zip(*(np.searchsorted(doc, np.unique(doc), side) for side in ("left", "right"))):
                mine = weights[first:last]
                rows, near = index.nearest(at[first:last], mine / np.sqrt((mine**2).sum()), NEAREST)
                scores[doc[first]] = index.probability(index.vote(rows, near))
                evidence[doc[first]] = [
                    {"doc_id": int(index.ids[r]), "similarity": float(s), "label": int(index.labels[r])}
                    for r, s in zip(rows[:3], near[:3])
                ]
        yield pa.record_batch([ids, pa.array(scores), pa.array(evidence, kind)], names=["doc_id", "score", "evidence"])


def build_index(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """An index of at most ``examples`` texts of each class.  ``labels`` has (doc_id, toxic); nulls are no labels."""
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labels = labels.where("doc_id is not null and toxic in (0, 1)").dropDuplicates(["doc_id"])
    n, toxic = labels.agg(F.count("*"), F.sum("toxic")).first()
    chosen = reduce(
        DataFrame.union, (labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for k in (0, 1))
    )
    chosen = {r["doc_id"]: r["toxic"] for r in chosen.collect()}
    texts = only_texts(docs)
    wanted = F.broadcast(docs.sparkSession.createDataFrame([(i,) for i in chosen], "doc_id long"))
    found = texts.join(wanted, "doc_id").mapInArrow(_example_terms, "doc_id long, terms binary, counts binary")
    rows = {r["doc_id"]: r for r in found.collect()}
    ids = sorted(rows)
    return ExampleIndex(
        ids,
        [chosen[i] for i in ids],
        [np.frombuffer(rows[i]["terms"], np.uint64) for i in ids],
        [np.frombuffer(rows[i]["counts"], np.int64).astype(float) for i in ids],
        ((toxic or 0) + 0.5) / (n + 1),
    )


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """(doc_id, score, evidence): probability that a text is toxic, and the nearest examples.

    Only the text counts.  One without any term of the index, also a null or empty
    one, gets the score of a text about which nothing is known.  Repeated rows are
    each scored; an empty table gives no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the number of examples
    return only_texts(docs).mapInArrow(lambda batches: _score(batches, shared.value), _SCHEMA)


def held_out(doc_id: Column | str) -> Column:
    """One document in five, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, data_dir)
    index = build_index(docs, read_documents(spark, data_dir, "labels").where(~held_out("doc_id")))
    return score_toxicity(docs, index).select(
        "doc_id",
        F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )

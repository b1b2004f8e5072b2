"""Importance resampling of documents towards a target corpus.

Every run of consecutive words is a feature, hashed by CRC-32 into a bucket.  A bucket
that is commoner in the target than in the corpus has a positive gain; a document's
weight is the sum of its features' gains.  Gumbel noise drawn from a hash of the
document's id turns the best scores into a sample without replacement, drawn in
proportion to the exponential of the weights.

CRCs are computed for many features at once: the distinct features of a slice of texts
are grouped by length into matrices of bytes, one row for each feature.  All CRCs of a
matrix advance together, one column at a time, and go back to their features' places.

Null and wordless texts have no features and weight 0.  Repeated rows are documents of
their own.  A document without an id is drawn as if its id were the empty text.  With an
empty target or corpus all counts are 0, and gains follow from the added ones alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.text import LOWER, Slice, byte_set, only_texts, per_text, ranges, read_documents, segment_hashes, segments, text_slices
from shiftlens.operators.ranking import number_rows
from shiftlens.session import cut_lineage

BUCKETS = 10_000
#: Longer features fill a matrix of few rows and many columns; they are hashed one by one.
LONGEST_ROW = 1024

_SEPARATOR = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


def _crc_steps() -> np.ndarray:
    """What each low byte adds to a CRC-32 (reflected polynomial EDB88320)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1).astype(np.uint32)
    return steps


_STEPS = _crc_steps()


def crc_columns(rows: np.ndarray) -> np.ndarray:
    """CRC-32 of each row of a matrix of bytes, all rows advanced column by column."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = _STEPS[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
    return ~crc


def crc_of_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each segment's bytes, by matrices of segments of equal length."""
    sizes = ends - starts
    out = np.empty(len(starts), np.uint32)
    order = np.argsort(sizes, kind="stable")
    cuts = np.flatnonzero(np.diff(sizes[order], prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        same = order[a:b]
        size = int(sizes[same[0]])
        if size > LONGEST_ROW:
            out[same] = [zlib.crc32(data[starts[i] : ends[i]]) for i in same]
        else:
            out[same] = crc_columns(data[ranges(starts[same], sizes[same])].reshape(-1, size))
    return out


class Features(NamedTuple):
    """The buckets of one run length, text by text: ``bounds`` says where each text's features begin."""

    buckets: np.ndarray
    bounds: np.ndarray


def hashed_features(part: Slice, longest_run: int, buckets: int) -> Iterator[Features]:
    """Buckets of all runs of 1 to ``longest_run`` words of each text (repeats counted)."""
    data = LOWER[part.data]
    starts, ends, bounds = segments(data, part.bounds, _SEPARATOR)
    # the words again, with exactly one space behind each
    sizes = ends - starts + 1
    text = np.append(data, np.uint8(32))[ranges(starts, sizes)]
    ends = np.cumsum(sizes) - 1
    text[ends] = 32
    starts = ends - sizes + 1
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for n in range(1, longest_run + 1):
        inside = np.flatnonzero(owner[: len(owner) - n + 1] == owner[n - 1 :]) if n <= len(owner) else np.zeros(0, int)
        a, b = starts[inside], ends[inside + n - 1]
        _, first, back = np.unique(segment_hashes(text, a, b), return_index=True, return_inverse=True)
        crc = crc_of_segments(text, a[first], b[first])
        yield Features((crc % np.uint32(buckets)).astype(np.int64)[back], np.searchsorted(inside, bounds))


def bucket_counts(docs: DataFrame, longest_run: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Features in each bucket over all texts: ``bucket, n`` (at most ``buckets`` rows)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in text_slices(batches):
            for found in hashed_features(part, longest_run, buckets):
                total += np.bincount(found.buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    return only_texts(docs).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus."""
    sides = corpus.withColumn("side", F.lit(0)).unionByName(target.withColumn("side", F.lit(1))).toArrow()
    counts = np.zeros((2, buckets), np.int64)
    counts[sides["side"].to_numpy(), sides["bucket"].to_numpy()] = sides["n"].to_numpy()
    s_all, t_all = (int(x) + buckets for x in counts.sum(1))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in counts.T.tolist()], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest_run: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sums = np.zeros((3, len(part.ids)), np.int64)
            for n, found in enumerate(hashed_features(part, longest_run, len(gains))):
                sizes = np.diff(found.bounds)
                sums[0] += sizes * (n == 0)
                sums[1] += sizes
                sums[2] += per_text(gains[found.buckets], found.bounds)
            yield pa.record_batch([part.ids, *map(pa.array, sums)], ["doc_id", "n_words", "n_features", "weight"])

    return only_texts(docs).mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: str, seed: str) -> F.Column:
    """Repeatable Gumbel noise in thousandths, from 32 bits of a hash of seed and id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    bits = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((bits + 0.5) / 4294967296.0))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest_run: int = 1,
    buckets: int = BUCKETS,
    least_words: int = 20,
    seed: str = "2024",
    target_id: str = "item_id",
) -> DataFrame:
    """Score every document and rank the drawn ones.

    ``percent`` of the documents with at least ``least_words`` words are drawn: the
    highest scores, ties to the smaller id.  Returns ``doc_id, n_features, weight, score,
    rank`` for every document, with a null rank where it is not drawn.
    """
    wanted = target.select(F.col(target_id).alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(docs, longest_run, buckets), bucket_counts(wanted, longest_run, buckets), buckets)
    scored = document_weights(docs, gains, longest_run).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
    scored = cut_lineage(scored.withColumn("_short", F.col("n_words") < least_words).withColumn("_down", -F.col("score")))
    drawn = scored.where(~F.col("_short")).count() * percent // 100
    placed = number_rows(scored, ["_short", "_down", "doc_id"], name="_place")
    rank = F.when(F.col("_place") <= drawn, F.col("_place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def drawn_documents(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents as whole rows (``docs`` needs ids of its own for each row)."""
    ids = resample(docs, target, **settings).where(F.col("rank").isNotNull()).select("doc_id")
    return docs.join(ids, "doc_id", "left_semi")


def document_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of ``documents`` towards the words of ``benchmark``."""
    return resample(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))

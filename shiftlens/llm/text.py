"""Shared pieces of the text operators: readers, and word tables over Arrow batches.

Texts reach Python as Arrow batches.  Instead of building one Python string per
word, the operators look at the UTF-8 bytes of many documents at once: numpy
finds where words begin and end and gives each a 64-bit hash.  Separators are
always ASCII, so no character of several bytes is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = bytes([0x20, *range(0x09, 0x0E)])

#: Bytes of text that are looked at together; a longer text makes a slice of its own.
SLICE_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The rows of one corpus table under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def only_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and text alone (null text becomes empty), whatever other columns ``docs`` has."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


class Slice(NamedTuple):
    """Some documents: their ids, all their UTF-8 bytes, and where each text begins and ends."""

    ids: pa.Array
    data: np.ndarray
    bounds: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut batches of (doc_id, text) into slices of about ``size`` bytes without copying texts."""
    for batch in batches:
        texts = batch.column("text")
        if not len(texts):
            continue
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        ids = batch.column("doc_id")
        first = 0
        while first < len(ids):
            last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
            last = min(max(last, first + 1), len(ids))
            lo, hi = bounds[first], bounds[last]
            yield Slice(ids.slice(first, last - first), data[lo:hi], bounds[first : last + 1] - lo)
            first = last


def byte_set(members: bytes) -> np.ndarray:
    """A table of 256 flags, true for the given bytes."""
    flags = np.zeros(256, bool)
    flags[np.frombuffer(members, np.uint8)] = True
    return flags


IS_SPACE = byte_set(SPACES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def segments(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs without separators inside each text.

    Returns the first byte of each run, the byte after its last, and for each
    text the number of runs before it (one more entry than texts).
    """
    inside = ~separator[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = np.unique(bounds)
    inner = edges[(edges > 0) & (edges < len(data))]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


_PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _PIECE + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), _PIECE + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each segment; the same bytes give the same hash anywhere.

    The hash is a polynomial over the bytes, read off running sums, so its cost
    does not depend on the number of segments.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(int(np.searchsorted(ends, lo + _PIECE, "right")), i + 1)
        piece = data[lo : ends[j - 1]]
        up, down = _UP, _DOWN
        if len(piece) > _PIECE:  # one segment longer than a piece
            up, down = _powers(_BASE, len(piece)), _DOWN[:1]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[piece] * up[: len(piece)], out=sums[1:])
        a, b = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def hash_of(word: str) -> int:
    """The hash that ``segment_hashes`` gives to one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(segment_hashes(data, np.array([0]), np.array([len(data)]))[0])


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between successive bounds, as long integers."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``start, start + 1, ..., start + length - 1`` for each pair, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)

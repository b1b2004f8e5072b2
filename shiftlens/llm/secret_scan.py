"""Finding secrets in texts: known forms, and strings that look random.

Known forms are found by pattern (assignments to names such as ``password``,
access keys, long hexadecimal strings).  Their values are also the labelled
samples of random strings, and the corpus's ordinary words those of ordinary
identifiers.  From both, two character Markov models are trained (how often each
character follows each other one).  Every other string of key characters counts as
a secret when the first model explains it much better than the second: the
log-likelihood ratio is summed over the string, so a short one needs stranger pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.text import IS_SPACE, LOWER, byte_set, only_texts, read_documents, segments, text_slices

_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random")

_SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_NOT_SYMBOL = ~byte_set(_SYMBOLS)
_CODES = np.full(256, len(_SYMBOLS), np.int64)
_CODES[np.frombuffer(_SYMBOLS, np.uint8)] = np.arange(len(_SYMBOLS))
_N = len(_SYMBOLS) + 1  # the last code stands for any other character

#: Least log-likelihood ratio (natural log) of a whole string, random against ordinary.
LEAST_RATIO = 24.0
#: Samples that each character pair starts with among the ordinary words: any string is possible.
PRIOR = 1.0
#: Shares of evenly drawn characters: among random strings, whose samples may all be of one kind, and among
#: ordinary words, which keeps one rare pair from deciding in a large corpus.
EVEN_SHARE, ODD_SHARE = 0.5, 0.01


class Span(NamedTuple):
    """One secret: code points from ``start`` up to, but not with, ``end``."""

    start: int
    kind: int
    end: int
    value: str


def known_secrets(text: str) -> list[Span]:
    """Secrets of known forms, by start and then kind; matches that are too short are dropped."""
    found = [Span(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [Span(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text) if len(m[0]) >= 32]
    return sorted(found)


def random_runs(data: np.ndarray, bounds: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes, and bytes after the last, of the strings of key characters that look random.

    The ratio must be reached by all character pairs and also by the different ones,
    so a line of dashes is no evidence, however long.
    """
    starts, ends, _ = segments(data, bounds, _NOT_SYMBOL)
    codes = _CODES[data]
    pairs = codes[:-1] * _N + codes[1:]
    sums = np.concatenate([[0.0], np.cumsum(ratios.ravel()[pairs])])
    likely = np.flatnonzero(sums[ends - 1] - sums[starts] >= LEAST_RATIO)
    kept = [k for k in likely if ratios.ravel()[np.unique(pairs[starts[k] : ends[k] - 1])].sum() >= LEAST_RATIO]
    return starts[kept], ends[kept]


def _suspects(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The texts that can hold a secret: those with a long run of key characters or a keyword."""
    starts, ends, _ = segments(data, bounds, _NOT_SYMBOL)
    places = starts[ends - starts >= 16].tolist()
    small = LOWER[data].tobytes()
    for word in _KEYWORDS:
        at = small.find(word)
        while at >= 0:
            places.append(at)
            at = small.find(word, at + 1)
    return np.unique(np.searchsorted(bounds, np.array(places, np.int64), "right") - 1)


def _text(data: np.ndarray, bounds: np.ndarray, k: int) -> str:
    return data[bounds[k] : bounds[k + 1]].tobytes().decode()


def _uncovered(spans: list[Span], covered: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``covered``, which are sorted by start."""
    if not covered or not spans:
        return spans
    starts = np.array([s.start for s in covered])
    reach = np.maximum.accumulate([0, *(s.end for s in covered)])
    return [s for s in spans if reach[np.searchsorted(starts, s.end)] <= s.start]


def _secrets(data: np.ndarray, bounds: np.ndarray, ratios: np.ndarray) -> Iterator[tuple[int, str, list[Span]]]:
    """Number, text and secrets of each text that may hold any."""
    starts, ends = random_runs(data, bounds, ratios)
    owners = np.searchsorted(bounds, starts, "right") - 1
    for k in np.union1d(_suspects(data, bounds), owners):
        text = _text(data, bounds, k)
        known, found = known_secrets(text), []
        mine = slice(*np.searchsorted(owners, [k, k + 1]))
        if mine.start < mine.stop:
            points = np.cumsum((data[bounds[k] : bounds[k + 1]] & 0xC0) != 0x80)  # code points up to each byte
            for a, b in zip(points[starts[mine] - bounds[k]] - 1, points[ends[mine] - bounds[k] - 1]):
                found.append(Span(int(a), 3, int(b), text[a:b]))
        yield k, text, sorted(known + _uncovered(found, known))


def _pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each character follows each other one, in known secrets (1) and in ordinary words (0)."""
    counts = np.zeros((2, _N * _N), np.int64)
    for _, data, bounds in text_slices(batches):
        codes = _CODES[data]
        within = ~(IS_SPACE[data[:-1]] | IS_SPACE[data[1:]])
        counts[0] += np.bincount((codes[:-1] * _N + codes[1:])[within], minlength=_N * _N)
        for k in _suspects(data, bounds):
            for span in known_secrets(_text(data, bounds, k)):
                codes = _CODES[np.frombuffer(span.value.encode(), np.uint8)]
                np.add.at(counts[1], codes[:-1] * _N + codes[1:], 1)
    label, pair = np.nonzero(counts)
    yield pa.record_batch([pa.array(label), pa.array(pair), pa.array(counts[label, pair])], names=["label", "pair", "n"])


def train_ratios(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each character after each other one.

    Counts come from all of ``docs``; only their sums (at most 2 x 68 x 68) reach the caller.
    """
    sums = only_texts(docs).mapInArrow(_pair_counts, "label long, pair long, n long")
    counts = np.zeros((2, _N * _N))
    for label, pair, n in sums.groupBy("label", "pair").agg(F.sum("n")).collect():
        counts[label, pair] = n
    counts[0] = np.maximum(counts[0] - counts[1], 0)  # secrets stand among the words, too
    ordinary, secret = counts.reshape(2, _N, _N)
    ordinary = (ordinary + PRIOR) / (ordinary + PRIOR).sum(1, keepdims=True)
    ordinary = ODD_SHARE / _N + (1 - ODD_SHARE) * ordinary
    samples = secret.sum(1, keepdims=True)
    secret = np.where(samples > 0, secret / np.maximum(samples, 1), 1 / _N)
    return np.log(EVEN_SHARE / _N + (1 - EVEN_SHARE) * secret) - np.log(ordinary)


def _scan(batches: Iterable[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, data, bounds in text_slices(batches):
        found: list[list[tuple]] = [[] for _ in range(len(ids))]
        for k, _, spans in _secrets(data, bounds, ratios):
            found[k] = [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch([ids, pa.array(found, kind)], names=["doc_id", "secrets"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row: spans (kind, start, end) in code points, by start, then kind.

    Null and empty texts have no secrets (an empty list).  Repeated rows are each
    scanned, an empty table gives no rows, other columns of ``docs`` are ignored.
    """
    ratios = train_ratios(docs)
    return only_texts(docs).mapInArrow(
        lambda batches: _scan(batches, ratios), "doc_id long, secrets array<struct<kind:string,start:long,end:long>>"
    )


def _mask(batches: Iterable[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.get_field_index("text")
        texts = batch.column(place)
        keep = texts.to_pylist()
        first = 0
        plain = pa.record_batch([texts.fill_null(""), pa.nulls(len(batch), pa.int64())], names=["text", "doc_id"])
        for ids, data, bounds in text_slices([plain]):
            for k, text, spans in _secrets(data, bounds, ratios):
                out, upto = [], 0
                for s in spans:
                    if s.end > upto:
                        out += [text[upto : s.start], "[secret]"] if s.start >= upto else []
                        upto = s.end
                keep[first + k] = "".join([*out, text[upto:]])
            first += len(ids)
        yield batch.set_column(place, batch.schema.field(place), pa.array(keep, texts.type))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in column ``text`` replaced by ``[secret]``; all else stays as it is.

    Null and empty texts stay null and empty, repeated rows are each masked, and an
    empty table gives no rows.
    """
    ratios = train_ratios(docs)
    return docs.mapInArrow(lambda batches: _mask(batches, ratios), docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans."""
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )

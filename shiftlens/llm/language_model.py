"""Language-model scores: how likely each text is, as a log-probability.

A text is a row of words and an end.  A small causal self-attention model predicts
each word's pieces (ids of a public subword vocabulary) from those before it.  It
first gives the probability of a class of pieces; frequent pieces have a class of
their own, and in the other classes the corpus's counts divide the probability.
The word's probability is then mixed with its plain frequency in the corpus.

Counts of words and pieces cover every training document.  Words that are too rare
for the broadcast table of frequent ones meet their counts in a join.

The attention weights learn from every training document, too.  A first fit on a
few documents gives all tasks the same start.  Then each task trains a copy on
windows from all of its texts, and the mean of the copies, each row of weights
counted by the steps that moved it, is the model.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm import attention_model as net
from shiftlens.llm.text import (
    IS_SPACE,
    LOWER,
    only_texts,
    per_text,
    ranges,
    read_documents,
    segment_hashes,
    segments,
    text_slices,
)
from shiftlens.session import cut_lineage

#: Classes of pieces that the model tells apart, and how many pieces have one of their own.
CLASSES, SINGLE = 256, 224
#: Frequent words whose counts are broadcast.
FREQUENT_WORDS = 1 << 17
#: The first fit: documents, windows taken from each, training steps and windows in each.
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS, STEPS, BATCH = 2_000, 16, 1_500, 256
#: Training on all windows of all documents: windows in a step, step size.
TASK_BATCH, TASK_RATE = 64, 0.002
#: Share of a word's probability that comes from its frequency in the corpus.
FREQUENCY_SHARE = 0.5

_SLICE = 4 << 20


class Words(NamedTuple):
    """The words of some texts: for each its number among the different ones, and those by hash and place."""

    upto: np.ndarray
    which: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def texts(self, some: np.ndarray | slice = slice(None)) -> pa.Array:
        """The different words, or some of them, as strings."""
        starts = self.starts[some]
        sizes = self.ends[some] - starts
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        chars = np.ascontiguousarray(self.data[ranges(starts, sizes)])
        return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(chars))


def _words(data: np.ndarray, bounds: np.ndarray) -> Words:
    data = LOWER[data]
    starts, ends, upto = segments(data, bounds, IS_SPACE)
    keys, first, which = np.unique(segment_hashes(data, starts, ends), return_index=True, return_inverse=True)
    return Words(upto, which, keys, starts[first], ends[first], data)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, bounds in text_slices(batches, 3 * _SLICE):
        words = _words(data, bounds)
        counts = np.bincount(words.which, minlength=len(words.keys))
        yield pa.record_batch([pa.array(words.keys.view(np.int64)), words.texts(), pa.array(counts)], names=["key", "word", "n"])


class Pieces:
    """Piece ids of many words at once."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end = self.model.eos_id()
        self.last = np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one word after another, and the number of each word's ids."""
        lists = self.model.encode(words.to_pylist(), num_threads=1) if len(words) else []
        lists = [x or [self.model.unk_id()] for x in lists]
        return np.array([i for x in lists for i in x], np.int64), np.array(list(map(len, lists)), np.int64)

    def of_next(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The same for the different words of some texts; those that the texts before had are looked up."""
        keys, begin, many, ids = self.last
        at = np.searchsorted(keys, words.keys)
        old = np.append(keys, np.uint64(0))[at] == words.keys
        old &= at < len(keys)
        new_ids, new_sizes = self.of(words.texts(~old))
        starts, sizes = np.empty((2, len(at)), np.int64)
        starts[old], sizes[old] = begin[at[old]], many[at[old]]
        starts[~old], sizes[~old] = len(ids) + np.cumsum(new_sizes) - new_sizes, new_sizes
        ids = np.concatenate([ids, new_ids])[ranges(starts, sizes)]
        self.last = words.keys, np.cumsum(sizes) - sizes, sizes, ids
        return ids, sizes


def _count_pieces(batches: Iterable[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = Pieces(model)
    totals = np.zeros(pieces.model.vocab_size(), np.int64)
    for batch in batches:
        ids, sizes = pieces.of(batch.column("word"))
        np.add.at(totals, ids, np.repeat(batch.column("c").to_numpy(), sizes))
    ids = np.flatnonzero(totals)
    yield pa.record_batch([pa.array(ids), pa.array(totals[ids])], names=["id", "n"])


class TextModel:
    """All that scoring needs: piece classes, attention weights, and counts of frequent words."""

    def __init__(self, model: bytes, piece_counts: np.ndarray, ends: int) -> None:
        self.model, self.ends = model, ends
        counts = piece_counts + 0.02  # every piece is possible
        order = np.argsort(-counts, kind="stable")
        self.rank = np.empty(len(counts), np.int64)
        self.rank[order] = np.arange(len(counts))
        counts = counts[order]
        tail = np.cumsum(counts[SINGLE:])
        self.classes = np.arange(len(counts))
        self.classes[SINGLE:] = SINGLE + np.minimum(tail / tail[-1] * (CLASSES - SINGLE), CLASSES - SINGLE - 1).astype(int)
        in_class = np.bincount(self.classes, counts, CLASSES)
        self.within = np.log(counts / in_class[self.classes])
        self.weights = net.start_weights(len(counts) + 1, CLASSES)  # one more stands for the time before the text
        self.weights["bias"] = np.log((in_class + 1) / (in_class + 1).sum()).astype(np.float32)

    def windows(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows over the pieces of some texts: input ids, places that count, rank of the piece each predicts."""
        ranks = self.rank[ids]
        held, places, target = net.windows(bounds)
        return np.where(held >= 0, ranks[held], len(self.rank)), places, ranks[target]

    def piece_logs(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural log-probability of every piece of some texts."""
        if not len(ids):
            return np.zeros(0)
        inputs, places, ranks = self.windows(ids, bounds)
        return net.class_logs(self.weights, inputs, places, self.classes[ranks]) + self.within[ranks]


def _text_pieces(pieces: Pieces, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Piece ids of whole texts, each with an end; where each text and each word begins; and each word's number."""
    ids, sizes = pieces.of_next(words)
    ids, sizes = np.append(ids, pieces.end), np.append(sizes, 1)
    begin = np.cumsum(sizes) - sizes
    unit = np.insert(words.which, words.upto[1:], len(words.keys))
    starts = np.concatenate([[0], np.cumsum(sizes[unit])])
    texts = starts[words.upto + np.arange(len(words.upto))]
    return ids[ranges(begin[unit], sizes[unit])], texts, starts, unit


def _training_windows(data: np.ndarray, bounds: np.ndarray, model: TextModel, pieces: Pieces, most: int | None) -> np.ndarray:
    """Windows of each text, each with the class that every place predicts (-1: none).

    These are all windows, or ``most`` of each text, evenly spread.
    """
    flat, texts, _, _ = _text_pieces(pieces, _words(data, bounds))
    inputs, places, ranks = model.windows(flat, texts)
    targets = np.full(len(inputs) * net.STRIDE, -1)
    targets[places] = model.classes[ranks]
    many = -(-np.diff(texts) // net.STRIDE)
    some = np.minimum(many, most) if most else many
    part = ranges(np.zeros(len(some), np.int64), some)
    take = np.repeat(np.cumsum(many) - many, some) + (2 * part + 1) * np.repeat(many, some) // np.repeat(2 * some, some)
    return np.concatenate([inputs[take], targets.reshape(-1, net.STRIDE)[take]], 1)


def _sample_windows(batches: Iterable[pa.RecordBatch], model: TextModel) -> Iterator[pa.RecordBatch]:
    pieces = Pieces(model.model)
    for _, data, bounds in text_slices(batches, _SLICE):
        rows = _training_windows(data, bounds, model, pieces, SAMPLE_WINDOWS)
        yield pa.record_batch([pa.array(list(rows), pa.list_(pa.int64()))], names=["window"])


def _batch(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input ids, places that count, and their classes."""
    targets = rows[:, net.WINDOW :].ravel()
    return rows[:, : net.WINDOW], np.flatnonzero(targets >= 0), targets[targets >= 0]


def first_fit(texts: DataFrame, model: TextModel) -> None:
    """Give the attention weights a start, from windows of the texts with the least hashes."""
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    some = texts.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    rows = some.mapInArrow(lambda batches: _sample_windows(batches, model), "window array<long>").collect()
    rows = np.array(sorted(r[0] for r in rows), np.int64).reshape(-1, net.WINDOW + net.STRIDE)
    if not len(rows):
        return
    rng = np.random.default_rng(5)
    trainer = net.Trainer(model.weights)
    for k in range(STEPS):  # the step size falls to a tenth
        trainer.step(*_batch(rows[rng.integers(0, len(rows), BATCH)]), 0.01 * (1 - 0.9 * (k + 1) / STEPS))
    model.weights = trainer.w


_NUMBERS = [f"v{k}" for k in range(net.WIDTH)]


def _train_copy(batches: Iterable[pa.RecordBatch], model: TextModel) -> Iterator[pa.RecordBatch]:
    """Train a copy of the weights on windows from all texts of one task; returns the weights that moved."""
    pieces, trainer, rng = Pieces(model.model), net.Trainer(model.weights), np.random.default_rng(6)
    for _, data, bounds in text_slices(batches, _SLICE):
        rows = rng.permutation(_training_windows(data, bounds, model, pieces, None))
        for first in range(0, len(rows), TASK_BATCH):
            trainer.step(*_batch(rows[first : first + TASK_BATCH]), TASK_RATE)
    places, steps, numbers = trainer.rows()
    yield pa.record_batch([pa.array(places), pa.array(steps), *map(pa.array, numbers.T.copy())], names=["place", "steps", *_NUMBERS])


def fit(texts: DataFrame, model: TextModel) -> None:
    """Train the attention weights on all texts: the mean of copies that every task trains on its own."""
    first_fit(texts, model)
    shared = texts.sparkSession.sparkContext.broadcast(model)  # its size is that of the vocabulary
    schema = ", ".join(["place long", "steps long", *(f"{v} float" for v in _NUMBERS)])
    copies = texts.mapInArrow(lambda batches: _train_copy(batches, shared.value), schema)
    means = [(F.sum(F.col("steps") * F.col(v).cast("double")) / F.sum("steps")).alias(v) for v in _NUMBERS]
    means = copies.groupBy("place").agg(*means).toPandas()  # at most one row for each piece, and a few hundred
    table = net.to_rows(model.weights)
    table[means["place"].to_numpy(np.int64)] = means[_NUMBERS].to_numpy(np.float32)
    model.weights = net.from_rows(table, model.weights)


def frequent_words(words: DataFrame) -> DataFrame:
    """(key, c) of the words above the least count that at most ``FREQUENT_WORDS`` words reach."""
    step = F.floor(8 * F.log2("c")).alias("step")
    left, least = FREQUENT_WORDS, None
    for row in words.groupBy(step).count().orderBy(F.desc("step")).collect():  # a few hundred steps at most
        left -= row["count"]
        if left < 0:
            break
        least = row["step"]
    reached = F.lit(False) if least is None else F.floor(8 * F.log2("c")) >= least
    return words.where(reached).select("key", "c")


class Counts(NamedTuple):
    """Frequent words (sorted by hash) with their counts, and the totals over all training words."""

    keys: np.ndarray
    counts: np.ndarray
    ends: int
    total: int
    different: int

    def base(self, c: np.ndarray | float) -> np.ndarray:
        """log10 of the smoothed frequency of a word that occurs c times."""
        return np.log10((np.asarray(c, float) + 0.5) / (self.total + 0.5 * (self.different + 1)))


def _mixed(frequency: np.ndarray, log10_pieces: np.ndarray) -> np.ndarray:
    """log10 of the mixture of a word's frequency and its probability by pieces."""
    with np.errstate(divide="ignore"):
        by_count = np.log10(FREQUENCY_SHARE * frequency)
    return np.logaddexp(by_count * np.log(10), (np.log10(1 - FREQUENCY_SHARE) + log10_pieces) * np.log(10)) / np.log(10)


_SCORED = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, keys array<long>, logs array<double>"


def _score(batches: Iterable[pa.RecordBatch], model: TextModel, counts: Counts) -> Iterator[pa.RecordBatch]:
    """Scores by end and frequent words; ``keys`` and ``logs`` list the other words, still to be looked up."""
    pieces = Pieces(model.model)

    def with_rows() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.StructArray.from_arrays([batch.column("row"), batch.column("doc_id")], ["row", "doc_id"])
            yield pa.record_batch([ids, batch.column("text")], names=["doc_id", "text"])

    for ids, data, bounds in text_slices(with_rows(), _SLICE):
        words = _words(data, bounds)
        flat, texts, starts, unit = _text_pieces(pieces, words)
        logs = np.add.reduceat(model.piece_logs(flat, texts), starts[:-1]) / np.log(10)
        known = np.zeros(len(words.keys) + 1, np.int64)
        if len(counts.keys):
            at = np.minimum(np.searchsorted(counts.keys, words.keys), len(counts.keys) - 1)
            known[:-1] = np.where(counts.keys[at] == words.keys, counts.counts[at], 0)
        known[-1] = counts.ends
        c = known[unit]
        here = (c > 0) | (unit == len(words.keys))
        upto = words.upto + np.arange(len(words.upto))
        sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(np.where(here, x, 0))])[upto])
        rest = np.concatenate([[0], np.cumsum(~here)])[upto].astype(np.int32)
        lists = [words.keys[unit[~here]].view(np.int64), logs[~here]]
        yield pa.record_batch(
            [
                ids.field("row"),
                ids.field("doc_id"),
                pa.array(np.diff(upto)),
                pa.array(per_text(c > 0, upto)),
                pa.array(sums(counts.base(c))),
                pa.array(sums(_mixed(c / max(counts.total, 1), logs))),
                *(pa.ListArray.from_arrays(rest, x) for x in lists),
            ],
            names=[x.split()[0] for x in _SCORED.split(", ")],
        )


def score_texts(docs: DataFrame, training: DataFrame, model_file: str) -> DataFrame:
    """Length, baseline and model score of every text of ``docs``, learned from ``training``.

    Capitals A-Z count as small letters; words are runs without ASCII white space,
    and each text has an end, which counts as a token.  ``base_score`` sums the log10
    of smoothed word frequencies; ``score`` is the log10 probability by the model.
    ``n_known`` tokens occur in the training texts, which have ``train_tokens`` in
    all.  Null and empty texts have an end only.  Repeated rows are each scored, an
    empty table gives no rows, an empty training table leaves the start weights,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    proto = sentencepiece.SentencePieceProcessor(model_file=model_file).serialized_model_proto()
    training = only_texts(training)
    found = training.mapInArrow(_count_words, "key long, word string, n long")
    words = cut_lineage(found.groupBy("key").agg(F.min("word").alias("word"), F.sum("n").alias("c")))
    ends = training.count()
    different, total = words.agg(F.count("*"), F.coalesce(F.sum("c"), F.lit(0))).first()
    different, total = different + (ends > 0), total + ends

    pieces = np.zeros(sentencepiece.SentencePieceProcessor(model_proto=proto).vocab_size())
    sums = words.select("word", "c").mapInArrow(lambda batches: _count_pieces(batches, proto), "id long, n long")
    for i, n in sums.groupBy("id").agg(F.sum("n")).collect():  # at most the vocabulary
        pieces[i] = n
    pieces[sentencepiece.SentencePieceProcessor(model_proto=proto).eos_id()] += ends
    model = TextModel(proto, pieces, ends)
    fit(training, model)

    top = frequent_words(words).collect()
    top = np.array([tuple(r) for r in top], np.int64).reshape(-1, 2)
    keys = top[:, 0].view(np.uint64) if len(top) else np.zeros(0, np.uint64)
    order = np.argsort(keys)
    counts = Counts(keys[order], top[order, 1], ends, total, different)
    shared = spark.sparkContext.broadcast((model, counts))  # bounded by the constants above
    rows = only_texts(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scored = cut_lineage(rows.mapInArrow(lambda batches: _score(batches, *shared.value), _SCORED))

    rare = scored.select("row", F.inline(F.arrays_zip("keys", "logs"))).withColumnRenamed("keys", "key")
    c = F.coalesce("c", F.lit(0))
    by_pieces = F.col("logs") + float(np.log10(1 - FREQUENCY_SHARE))
    by_count = F.log10(FREQUENCY_SHARE * F.col("c") / max(total, 1))
    both = F.greatest(by_pieces, by_count) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(by_pieces - by_count)))
    looked_up = (
        rare.join(words.select("key", "c"), "key", "left")
        .groupBy("row")
        .agg(
            F.sum((c > 0).cast("long")).alias("more_known"),
            F.sum(F.log10((c + 0.5) / (total + 0.5 * (different + 1)))).alias("more_base"),
            F.sum(F.coalesce(both, by_pieces)).alias("more_score"),
        )
    )
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return scored.drop("keys", "logs").join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        plus("n_known", "more_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"),
        plus("score", "more_score"),
    )


def held_out(doc_id: Column | str) -> Column:
    """One document in five, never learned from, and those without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(True))


def document_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of every document by a model of those that are not held out; vocabularies default to ``TOKENIZER_DIR``."""
    docs = read_documents(spark, data_dir)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    scores = score_texts(docs, docs.where(~held_out("doc_id")), os.path.join(folder, "piece_bpe_32k.model"))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), *scores.columns[1:])

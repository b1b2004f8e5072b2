"""Token counts by byte-pair encoding, many words at a time.

The words of a batch stand in ragged numpy arrays, one symbol after another.  In
each turn every word finds its adjacent pair of lowest rank, and all words apply
theirs together; a word is done when no pair of its symbols is in the merge
list.  The symbols left are its tokens.  Words repeat a lot, so each different
word is merged once per worker while a table of counts, bounded in size, has room.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.text import only_texts, read_documents

LIMIT = 2048
_WORDS_AT_ONCE = 1 << 15
_KNOWN_WORDS = 1 << 19
_NEVER = np.iinfo(np.int32).max


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordBpe:
    """A tokenizer file with word-end symbols, ready to count tokens.

    Reads the ``tokenizers`` JSON format for models that normalise to NFC small
    letters, split words by one pattern and mark each word's last symbol.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        steps = [x["type"] for x in spec["normalizer"]["normalizers"]]
        splits = spec["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in splits] != ["Split", "ByteLevel"]:
            raise ValueError(f"{path}: only NFC, lower-case, byte-level models with one split pattern are supported")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.last = np.array([vocab[letters[b] + end] for b in range(256)], np.int64)
        self.size = max(vocab.values()) + 1
        pairs = [(vocab[a] * self.size + vocab[b], vocab[a + b]) for a, b in model["merges"]]
        keys, made = np.array(pairs, np.int64).reshape(-1, 2).T
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        self.pattern = splits[0]["pattern"]["Regex"].replace(r"[^\s", r"[^\p{White_Space}")
        self.specials = [x["content"] for x in spec["added_tokens"]]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NEVER)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word (not empty, already normalised)."""
        if not words:
            return np.zeros(0, np.int64)
        coded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(coded), np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        # rank of the pair that begins at each symbol; none at the last symbol of a word
        ranks = np.full(len(symbols), _NEVER, np.int32)
        inner = np.ones(len(symbols), bool)
        inner[ends - 1] = False
        inner = np.flatnonzero(inner)
        ranks[inner] = self._pair_ranks(symbols[inner], symbols[inner + 1])
        counts, word = lengths.copy(), np.arange(len(words))
        while len(word):
            lowest = np.minimum.reduceat(ranks, ends - lengths)
            counts[word] = lengths
            unfinished = lowest < _NEVER
            if not unfinished.all():
                mine = np.repeat(unfinished, lengths)
                symbols, ranks = symbols[mine], ranks[mine]
                word, lengths, lowest = word[unfinished], lengths[unfinished], lowest[unfinished]
                ends = np.cumsum(lengths)
            merge = ranks == np.repeat(lowest, lengths)
            at = np.flatnonzero(merge)
            # of overlapping equal pairs (a a a) the first is merged, then every other one
            if (np.diff(at) == 1).any():
                place = np.arange(len(merge))
                merge &= (place - np.maximum.accumulate(np.where(merge, -1, place))) % 2 == 1
                at = np.flatnonzero(merge)
            symbols[at] = self.made[ranks[at]]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            upto = np.concatenate([[0], np.cumsum(left)])
            lengths = upto[ends] - upto[ends - lengths]
            symbols, ranks, at = symbols[left], ranks[left], upto[at]
            ends = np.cumsum(lengths)
            # only the pairs on both sides of a new symbol have changed
            first, last = np.zeros(len(symbols) + 1, bool), np.zeros(len(symbols), bool)
            first[ends], first[0], last[ends - 1] = True, True, True
            changed = np.concatenate([at[~last[at]], at[~first[at]] - 1])
            ranks[at] = _NEVER
            ranks[changed] = self._pair_ranks(symbols[changed], symbols[changed + 1])
        return counts


def _count_batches(batches: Iterable[pa.RecordBatch], bpe: WordBpe, limit: int) -> Iterator[pa.RecordBatch]:
    words_of = regex.compile(bpe.pattern).findall
    special = regex.compile("|".join(map(regex.escape, bpe.specials)) or r"(?!)")
    known: dict[str, int] = {"": 0}  # tokens of what stands between two blanks

    def learn(new: list[str]) -> None:
        # sigma has two small letters in Python's rule, which looks at the place in the word; here it has one
        split = [words_of(unicodedata.normalize("NFC", x).replace("Σ", "σ").lower()) for x in new]
        words = list({w for part in split for w in part})
        counts = dict(zip(words, bpe.count(words).tolist()))
        known.update((x, sum(map(counts.__getitem__, part))) for x, part in zip(new, split))

    for batch in batches:
        for first in range(0, len(batch), 256):
            some = batch.slice(first, 256)
            sizes, totals = [], []
            for text in some.column("text").to_pylist():
                sizes.append(len(text.encode()))
                n = 0
                if any(s in text for s in bpe.specials):
                    text, n = special.subn(" ", text)
                parts = text.replace("\n", " ").split(" ")
                totals.append((n, parts))
            new = set().union(*(parts for _, parts in totals)).difference(known)
            if len(known) + len(new) > _KNOWN_WORDS:
                known.clear()
                new = set().union(*(parts for _, parts in totals))
            new = list(new)
            for k in range(0, len(new), _WORDS_AT_ONCE):
                learn(new[k : k + _WORDS_AT_ONCE])
            counts = [n + sum(map(known.__getitem__, parts)) for n, parts in totals]
            yield pa.record_batch(
                [
                    some.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([n > limit for n in counts], pa.bool_()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it has over ``limit`` tokens.

    No begin or end tokens are added; the file's special strings count as one
    token each where they stand in a text.  Null and empty texts have no bytes and
    no tokens.  Every row is counted, also repeated ones; an empty table gives no
    rows; other columns of ``docs`` are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(WordBpe(tokenizer_file))  # the size of the vocabulary
    return only_texts(docs).mapInArrow(
        lambda batches: _count_batches(batches, model.value, limit),
        "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; the vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))

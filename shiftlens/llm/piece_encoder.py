"""N-best subword segmentation with a SentencePiece vocabulary, and decoding.

All ways to cut a text into pieces form a lattice.  A forward Viterbi pass gives
every position the best score with which it can be reached; that is the exact
remaining cost for an A-star search that starts at the end, so the search only
opens positions on its n best paths.  Among equal scores it goes on with the newest
path, and it leaves a position after n visits, so ties do not multiply.

No piece holds a blank behind another character.  The lattice therefore falls apart
before every run of blanks.  Such a run and the word behind it are a unit, and each
different unit of a slice is solved once, all of them side by side in numpy.  Very long
units are few and solved one by one.  A text's n best segmentations differ from its best one only
in the n - 1 units whose second-best cut costs least, so only those are searched.

Piece scores follow Zipf's law over the vocabulary, which lists the most frequent
pieces first.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import product
from math import prod

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from shiftlens.llm.text import (
    byte_set,
    only_texts,
    ranges,
    read_documents,
    segment_hashes,
    text_slices,
)

N_BEST = 4
_BLANK = byte_set(b" ")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BITS = 20
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_CELLS = np.uint64((1 << _BITS) - 1)
#: Bytes of text solved together.  A worker needs some 50 times as much memory, beside what earlier work has left.
_SLICE = 1 << 20
#: Bytes of the units whose n best segmentations a worker keeps.
_SOLVED = 200_000
#: Longer units, in bytes, are solved one by one.
_LONG = 192
_FAR = -1e18


class PieceLattice:
    """A vocabulary (``.model`` file) that can cut words into pieces and put them together again."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
        self.surfaces = [b""] * n
        self.byte_ids = np.zeros(256, np.int64)
        self.scores = np.zeros(n)
        rank = 0
        plain = []
        for i in range(n):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.surfaces[i], self.byte_ids[value] = bytes([value]), i
            elif not special[i]:
                self.surfaces[i] = model.id_to_piece(i).replace("▁", " ").encode()
                if b" " not in self.surfaces[i].lstrip(b" "):
                    rank += 1
                    self.scores[i] = -np.log(rank + 1)
                    plain.append(i)
        if b" " not in self.surfaces:
            raise ValueError(f"{path}: no piece for a single blank")
        self.scores[self.byte_ids] = -np.log(rank + 1) - 1
        self.piece_of = {self.surfaces[i]: i for i in plain}
        self.solved: dict[tuple[bytes, int], list[tuple[float, list[int]]]] = {}
        self.solved_bytes = 0
        self.endings = {x[k:] for x in self.piece_of for k in range(len(x))}
        self.score_of = self.scores.tolist().__getitem__
        keys, prefixes = [], set()
        for i in plain:
            h = 0
            for b in self.surfaces[i]:
                h = (h * int(_BASE) + b + 1) % 2**64
                prefixes.add(h >> (64 - _BITS))
            keys.append(h)
        self.keys, self.ids = np.array(keys, np.uint64), np.array(plain)
        self.begun = np.zeros(1 << _BITS, bool)
        self.begun[list(prefixes)] = True
        # each key has a cell of its own in one of the tables; those that find theirs taken go on to the next table
        self.cells: list[tuple[np.uint64, np.ndarray]] = []
        left = np.arange(len(plain))
        while len(left):
            shift = np.uint64(64 - _BITS - 11 * len(self.cells))
            cell = (self.keys[left] * _SPREAD >> shift) & _CELLS
            table = np.full(1 << _BITS, -1, np.int32)
            table[cell] = left
            self.cells.append((shift, table))
            left = left[table[cell] != left]
        self.sizes = np.array([len(s) for s in self.surfaces])
        self.flat = np.frombuffer(b"".join(self.surfaces), np.uint8)
        self.at = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of some pieces, one after another."""
        return self.flat[ranges(self.at[ids], self.sizes[ids])]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are those of pieces, and the pieces' ids."""
        who, ids = [], []
        spread = hashes * _SPREAD
        for shift, table in self.cells:
            key = table[(spread >> shift) & _CELLS]
            hit = np.flatnonzero(key >= 0)
            key = key[hit]
            same = self.keys[key] == hashes[hit]
            who.append(hit[same])
            ids.append(self.ids[key[same]])
        return np.concatenate(who), np.concatenate(ids)

    def into(self, text: bytes, place: int) -> list[tuple[int, list[int], float]]:
        """(from, pieces, score) of every piece, or spelled character, that ends at ``place``."""
        found = []
        for a in range(place - 1, -1, -1):
            part = text[a:place]
            if part not in self.endings:
                break
            if part in self.piece_of:
                piece = self.piece_of[part]
                found.append((a, [piece], self.score_of(piece)))
        a = place - 1
        while a > 0 and text[a] & 0xC0 == 0x80:
            a -= 1
        if text[a:place] not in self.piece_of and a + int(_WIDTH[text[a]]) == place:
            found.append((a, [int(self.byte_ids[b]) for b in text[a:place]], (place - a) * self.score_of(int(self.byte_ids[0]))))
        return found

    def forward(self, text: bytes) -> list[float]:
        """The best score with which each place can be reached, for one unit."""
        best = [0.0] + [_FAR] * len(text)
        for b in range(1, len(text) + 1):
            for a, _, score in self.into(text, b):
                if best[a] + score > best[b]:
                    best[b] = best[a] + score
        return best

    def best_paths(self, text: bytes, forward: list[float], n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best ways to cut ``text``, best first, by A-star from the end."""
        queue = [(-forward[-1], 0, len(text), 0.0, None)]
        visits: dict[int, int] = {}
        out, turn = [], 0
        while queue and len(out) < n:
            _, _, place, done, path = heappop(queue)
            if place == 0:
                found = []
                while path:
                    found += path[0]
                    path = path[1]
                out.append((done, found))
                continue
            # what comes here after n better ways on to the end is on none of the n best paths
            if visits.get(place, 0) == n:
                continue
            visits[place] = visits.get(place, 0) + 1
            for a, pieces, score in self.into(text, place):
                if forward[a] > _FAR / 2:
                    turn -= 1  # the newest comes first among equals, and rounding makes no difference
                    heappush(queue, (round(-(forward[a] + score + done), 7), turn, a, done + score, (pieces, path)))
        return sorted(out, key=lambda x: -x[0])


#: Bytes of the character that begins with each byte.
_WIDTH = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10)


class _Words:
    """The solved lattices of some different words.

    The words lie in columns, the longest first: column k holds byte k of all words
    that have one.  A step of the Viterbi pass then treats all words together.
    """

    def __init__(self, lattice: PieceLattice, data: np.ndarray, sizes: np.ndarray) -> None:
        starts = np.cumsum(sizes) - sizes
        self.lattice, self.data, self.starts, self.sizes = lattice, data, starts, sizes
        order = np.argsort(-sizes, kind="stable")
        starts, longest = starts[order], int(sizes.max(initial=0))
        reach = np.searchsorted(-sizes[order], -np.arange(longest + 2), "right")  # words of at least so many bytes
        columns = [data[starts[: reach[k + 1]] + k] for k in range(longest)]
        offset = self.offset = np.concatenate([[0], np.cumsum(reach[: longest + 1])])
        best, second = np.full((2, offset[-1]), _FAR)
        best[: reach[0]] = 0
        piece, step = np.zeros(offset[-1], np.int32), np.zeros(offset[-1], np.int32)

        def arrive(a: int, b: int, who: np.ndarray, by: np.ndarray | int, score: np.ndarray | float) -> None:
            """Offer the words ``who`` a way from place a to place b, keeping the two best totals."""
            to, come = offset[b] + who, offset[a] + who
            value, old = best[come] + score, best[to]
            second[to] = np.maximum(np.minimum(value, old), np.maximum(second[to], second[come] + score))
            better = value > old
            best[to] = np.where(better, value, old)
            piece[to[better]] = by[better] if isinstance(by, np.ndarray) else by
            step[to[better]] = b - a

        for a in range(longest):
            width = _WIDTH[columns[a]]
            spelled = (columns[a] & 0xC0) != 0x80  # characters without a piece of their own are spelled in bytes
            alive = np.arange(reach[a + 1])  # words with a piece that goes on from here
            hashes = np.zeros(len(alive), np.uint64)
            for b in range(a + 1, longest + 1):
                if reach[b] < reach[b - 1]:
                    alive = alive[: np.searchsorted(alive, reach[b])]
                hashes = hashes[: len(alive)] * _BASE + (columns[b - 1][alive].astype(np.uint64) + np.uint64(1))
                who, found = lattice.find(hashes)
                if len(who):
                    who = alive[who]
                    spelled[who[width[who] == b - a]] = False
                    arrive(a, b, who, found, lattice.scores[found])
                more = np.flatnonzero(lattice.begun[hashes >> np.uint64(64 - _BITS)])
                alive, hashes = alive[more], hashes[more]
                if not len(alive):
                    break
            for size in range(1, 5):
                who = np.flatnonzero(spelled & (width == size))
                if len(who):
                    arrive(a, a + size, who, -1, size * lattice.scores[lattice.byte_ids[0]])
        self.forward, self.rank = best, np.empty(len(sizes), np.int64)
        self.rank[order] = np.arange(len(sizes))
        ends = offset[sizes] + self.rank
        self.total = best[ends]
        self.gap = np.where(second[ends] > _FAR / 2, np.maximum(best[ends] - second[ends], 0), np.inf)
        self._walk(piece, step)

    def _walk(self, piece: np.ndarray, step: np.ndarray) -> None:
        """Follow all best paths back together; sets the pieces of every word."""
        alive, place = np.arange(len(self.sizes)), self.sizes.copy()
        who, where, what = ([np.zeros(0, np.int64)] for _ in range(3))
        while len(alive):
            at = self.offset[place] + self.rank[alive]
            came, found = place - step[at], piece[at].astype(np.int64)
            for k in range(4):  # a spelled character gives one piece for each byte
                part = np.flatnonzero((found < 0) & (step[at] > k)) if k else np.arange(len(alive))
                raw = self.lattice.byte_ids[self.data[np.minimum(self.starts[alive[part]] + came[part] + k, len(self.data) - 1)]]
                who.append(alive[part])
                where.append(came[part] + k)
                what.append(np.where(found[part] < 0, raw, found[part]))
            alive, place = alive[came > 0], came[came > 0]
        who, where, what = map(np.concatenate, (who, where, what))
        order = np.argsort(self.starts[who] + where)
        self.pieces, self.count = what[order], np.bincount(who, minlength=len(self.sizes))
        self.begin = np.cumsum(self.count) - self.count

    def add_long(self, texts: list[bytes], n: int) -> None:
        """Append long units, each solved on its own; their paths are kept with this slice."""
        self.long = [self.lattice.best_paths(t, self.lattice.forward(t), max(n, 2)) for t in texts]
        best = [p[0] for p in self.long]
        self.total = np.append(self.total, [score for score, _ in best])
        self.gap = np.append(self.gap, [p[0][0] - p[1][0] if len(p) > 1 else np.inf for p in self.long])
        self.pieces = np.concatenate([self.pieces, *[np.array(x, np.int64) for _, x in best]])
        self.count = np.append(self.count, [len(x) for _, x in best]).astype(np.int64)
        self.begin = np.cumsum(self.count) - self.count

    def paths(self, word: int, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of one unit: (score, pieces)."""
        if word >= len(self.sizes):
            return self.long[word - len(self.sizes)][:n]
        text = self.data[self.starts[word] : self.starts[word] + self.sizes[word]].tobytes()
        lattice = self.lattice
        if (text, n) not in lattice.solved:
            if lattice.solved_bytes > _SOLVED:
                lattice.solved.clear()
                lattice.solved_bytes = 0
            forward = self.forward[self.offset[: len(text) + 1] + self.rank[word]].tolist()
            lattice.solved[text, n] = lattice.best_paths(text, forward, n)
            lattice.solved_bytes += len(text)
        return lattice.solved[text, n]


@lru_cache
def _picks(words: int, n: int) -> list[tuple[int, ...]]:
    """Choices of a path in each word that can be among the n best in all.

    Whatever improves on a choice by taking better paths in some words comes
    before it, so the product of (place + 1) cannot exceed n.
    """
    return [p for p in product(range(n), repeat=words) if prod(k + 1 for k in p) <= n]


def _alternatives(words: _Words, used: np.ndarray, where: np.ndarray, n: int) -> list[dict]:
    """The n - 1 next best segmentations of a text, as changes to its best one."""
    gaps = words.gap[used]
    some = np.argsort(gaps, kind="stable")[: n - 1] if len(gaps) <= 4 * n else np.argpartition(gaps, n - 1)[: n - 1]
    some = [int(k) for k in some if np.isfinite(gaps[k])]
    choices = [words.paths(int(used[k]), n) for k in some]
    combined = sorted(
        (sum(c[0][0] - c[i][0] for c, i in zip(choices, pick) if i), pick)
        for pick in _picks(len(choices), n)
        if all(i < len(c) for c, i in zip(choices, pick))
    )[1:n]
    out = []
    for loss, pick in combined:
        edits = [
            {"first": int(where[k]), "last": int(where[k] + words.count[used[k]] - 1), "pieces": c[i][1]}
            for k, c, i in zip(some, choices, pick)
            if i
        ]
        out.append({"loss": loss, "edits": sorted(edits, key=lambda e: e["first"])})
    return out


_EDIT = "struct<first:int,last:int,pieces:array<int>>"
_SCHEMA = f"doc_id long, pieces array<int>, score double, alternatives array<struct<loss:double,edits:array<{_EDIT}>>>, exact boolean"
_ALTERNATIVES = pa.list_(
    pa.struct(
        [
            ("loss", pa.float64()),
            ("edits", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("pieces", pa.list_(pa.int32()))]))),
        ]
    )
)


def _encode(batches: Iterable[pa.RecordBatch], lattice: PieceLattice, n: int) -> Iterator[pa.RecordBatch]:
    for ids, data, bounds in text_slices(batches, _SLICE):
        # a blank before each text that is not empty; then a unit begins with each run of blanks
        filled = np.diff(bounds) > 0
        shift = np.concatenate([[0], np.cumsum(filled)])
        text = np.full(len(data) + shift[-1], 32, np.uint8)
        text[np.arange(len(data)) + np.repeat(shift[1:], np.diff(bounds))] = data
        edges = bounds + shift
        begins = _BLANK[text]
        begins[1:] &= ~_BLANK[text[:-1]]
        begins[edges[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(starts, append=len(text))
        _, first, unit = np.unique(segment_hashes(text, starts, starts + sizes), return_index=True, return_inverse=True)
        # the different units, short ones first
        order = np.argsort(sizes[first] > _LONG, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        first, unit = first[order], place[unit]
        long = first[sizes[first] > _LONG]
        first = first[: len(first) - len(long)]
        words = _Words(lattice, text[ranges(starts[first], sizes[first])], sizes[first])
        words.add_long([text[starts[k] : starts[k] + sizes[k]].tobytes() for k in long], n)
        upto = np.searchsorted(starts, edges)
        counts = words.count[unit]
        pieces = words.pieces[ranges(words.begin[unit], counts)]
        before = np.concatenate([[0], np.cumsum(counts)])
        cuts = before[upto]
        score = np.concatenate([[0], np.cumsum(words.total[unit])])[upto]
        # put the pieces together again and compare, leaving out the blank before each text
        back = lattice.decode(pieces)
        sums = np.concatenate([[0], np.cumsum(lattice.sizes[pieces])])[cuts]
        exact, others = [], []
        for k in range(len(ids)):
            a, b = upto[k], upto[k + 1]
            exact.append(bool(np.array_equal(back[sums[k] + 1 : sums[k + 1]], data[bounds[k] : bounds[k + 1]])))
            others.append(_alternatives(words, unit[a:b], before[a:b] - before[a], n) if b > a and n > 1 else [])
        yield pa.record_batch(
            [
                ids,
                pa.ListArray.from_arrays(cuts.astype(np.int32), pieces.astype(np.int32)),
                pa.array(np.diff(score)),
                pa.array(others, _ALTERNATIVES),
                pa.array(exact),
            ],
            names=["doc_id", "pieces", "score", "alternatives", "exact"],
        )


def encode_texts(docs: DataFrame, model_file: str, n_best: int = N_BEST) -> DataFrame:
    """Every text as piece ids, with its next best segmentations.

    ``score`` is the log-probability of ``pieces``.  Each of ``alternatives`` (at
    most ``n_best`` - 1, best first, fewer if the text has no more) costs ``loss``
    more and replaces the pieces ``first`` to ``last``, counted from 0, by others.
    ``exact`` says whether the pieces give back the text, byte by byte.  As usual
    for these vocabularies, a blank is put before the text.  Null and empty texts
    have no pieces.  Repeated rows are each encoded; an empty table gives no rows;
    other columns of ``docs`` are ignored.
    """
    lattice = docs.sparkSession.sparkContext.broadcast(PieceLattice(model_file))  # the size of the vocabulary
    return only_texts(docs).mapInArrow(lambda batches: _encode(batches, lattice.value, n_best), _SCHEMA)


def _decode(batches: Iterable[pa.RecordBatch], lattice: PieceLattice) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("pieces").to_pylist()
        texts = [lattice.decode(np.array(x or [], np.int64)).tobytes()[1:].decode(errors="replace") for x in lists]
        yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, pieces); null and empty lists give an empty text."""
    lattice = encoded.sparkSession.sparkContext.broadcast(PieceLattice(model_file))
    return encoded.select("doc_id", "pieces").mapInArrow(
        lambda batches: _decode(batches, lattice.value), "doc_id long, text string"
    )


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of every document; the vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(read_documents(spark, data_dir), os.path.join(folder, "piece_bpe_32k.model"))

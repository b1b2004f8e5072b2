"""Finding benchmark items inside documents, also slightly altered ones.

An item of m characters that stands in a text with at most k edits still shares
at least m + 1 - q (k + 1) of its q-grams (runs of q characters) with it, and
they lie on neighbouring diagonals: their places in text and item differ by about
the same amount.  So shared q-grams are counted in overlapping bands of
diagonals, and only bands that reach this bound are aligned, within the band.
No occurrence within the edit budget is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.text import only_texts, per_text, read_documents, text_slices

Q = 8
#: Edits allowed, as a share of the item's characters.
EDIT_SHARE = 0.1
#: Characters of benchmark items that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000

_BASE = np.uint32(0x9E3779B1)
_TABLE_BITS = 22
_CELLS = 1 << 20
_FOUND = "doc_id long, item_id long, start long, end long, edits int"

#: A blank for each kind of white space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[9:14] = 32


def _characters(data: np.ndarray) -> np.ndarray:
    """Code points in small letters, one for each character of the text."""
    text = _PLAIN[data].tobytes().decode()
    small = text.lower()
    if len(small) != len(text):  # a few capitals have two small characters; they stay capitals
        small = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return np.frombuffer(small.encode("utf-32-le"), np.uint32)


def _q_grams(chars: np.ndarray) -> np.ndarray:
    """Hash of the q-gram that begins at each character (Q is a power of two)."""
    hashes, factor, step = chars, _BASE, 1
    while step < Q:
        hashes = hashes[:-step] * factor + hashes[step:]
        factor, step = np.uint32(int(factor) ** 2 % 2**32), 2 * step
    return hashes * np.uint32(0x85EBCA6B)


class ItemIndex:
    """The q-grams of some benchmark items, with each item's edit budget and least number of shared q-grams."""

    def __init__(self, items: list[tuple[int | None, str | None]], edit_share: float = EDIT_SHARE) -> None:
        texts = [(i, _characters(np.frombuffer((t or "").strip().encode(), np.uint8))) for i, t in items]
        texts = [(i, t) for i, t in texts if len(t) >= Q]
        self.ids = [i for i, _ in texts]
        self.texts = [t for _, t in texts]
        size = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.minimum((edit_share * size).astype(np.int64), size // Q - 1)
        self.least = size + 1 - Q * (self.edits + 1)
        grams = [_q_grams(t) for t in self.texts] or [np.zeros(0, np.uint32)]
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        self.item = np.repeat(np.arange(len(texts)), [len(g) for g in grams][: len(texts)])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.keys, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[self.keys >> np.uint32(32 - _TABLE_BITS)] = True

    def bands(self, chars: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, first diagonal) of every pair of neighbouring bands with enough shared q-grams."""
        if len(chars) < Q or not len(self.keys):
            return
        hashes = _q_grams(chars)
        at = np.flatnonzero(self.known[hashes >> np.uint32(32 - _TABLE_BITS)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        at, key = at[same], key[same]
        text = np.searchsorted(bounds, at, "right") - 1
        whole = at + Q <= bounds[text + 1]
        at, key, text = at[whole], key[whole], text[whole]
        # one row for each place in an item where the q-gram stands, some texts at a time
        totals = np.cumsum(self.count[key])
        done = 0
        while done < len(at):
            base = totals[done - 1] if done else 0
            upto = int(np.searchsorted(totals, base + (1 << 21), "right"))
            upto = len(at) if upto >= len(at) else max(int(np.searchsorted(text, text[upto], "left")), done)
            if upto == done:  # a single text with very many shared q-grams
                upto = int(np.searchsorted(text, text[done], "right"))
            yield from self._bands(at[done:upto], key[done:upto], text[done:upto], len(chars))
            done = upto

    def _bands(self, at: np.ndarray, key: np.ndarray, text: np.ndarray, n: int) -> Iterator[tuple[int, int, int]]:
        count = self.count[key]
        row = np.repeat(np.arange(len(at)), count)
        entry = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + self.first[key][row]
        item = self.item[entry]
        width = self.edits[item] + 1
        longest = max(map(len, self.texts))
        band = (at[row] - self.place[entry] + longest) // width
        codes = ((text[row] - text[0]) * len(self.texts) + item) * (n + 2 * longest) + band
        # most bands hold a chance q-gram or two: a table of counts, in which several bands may share a cell, drops them
        cell = codes & (_CELLS - 1)
        count = np.bincount(cell, minlength=_CELLS)
        count += np.roll(count, 1) + np.roll(count, -1)
        rich = count[cell] >= self.least[item]
        codes, entry = codes[rich], entry[rich]
        codes, group = np.unique(codes, return_inverse=True)
        # each place of the item counts once, else a text that repeats one word would pass
        shared = np.bincount(np.unique(group * longest + self.place[entry]) // longest, minlength=len(codes))
        item = codes // (n + 2 * longest) % len(self.texts)
        both = shared.copy()
        both[:-1] += np.where(np.diff(codes) == 1, shared[1:], 0)
        for k in np.flatnonzero(both >= self.least[item]):
            pair, band = divmod(int(codes[k]), n + 2 * longest)
            which = pair % len(self.texts)
            yield int(text[0]) + pair // len(self.texts), which, band * (int(self.edits[which]) + 1) - longest


def align(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``region``, and where that part ends.

    ``region`` begins at the band's first diagonal; only diagonals up to its
    length less the item's are looked at.
    """
    width = len(region) - len(item) + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for k, char in enumerate(item):
        best = row + (region[k : k + width] != char)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end + len(item)


def _occurrence(item: np.ndarray, text: np.ndarray, first: int, edits: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of ``item`` near the diagonals from ``first`` on, if within its budget."""
    lo, hi = first - edits, first + 2 * (edits + 1) + edits + len(item)
    region = np.zeros(hi - lo, np.uint32)  # zeros outside the text match nothing
    a, b = max(lo, 0), min(hi, len(text))
    region[a - lo : b - lo] = text[a:b]
    place = region.tobytes().find(item.tobytes())
    if place >= 0 and place % 4 == 0:
        return lo + place // 4, lo + place // 4 + len(item), 0
    found, end = align(item, region)
    if found > edits:
        return None
    back = region[:end][::-1]
    back = np.concatenate([back, np.zeros(max(len(item) - len(back), 0), np.uint32)])
    tail = back[: len(item) + edits]
    _, length = align(item[::-1], tail)
    return max(lo + end - length, 0), min(lo + end, len(text)), found


def _search(batches: Iterable[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for ids, data, bounds in text_slices(batches):
        chars = _characters(data)
        bounds = np.concatenate([[0], np.cumsum(per_text((data & 0xC0) != 0x80, bounds))])
        best: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for text, item, first in index.bands(chars, bounds):
            lo = int(bounds[text])
            found = _occurrence(index.texts[item], chars[lo : bounds[text + 1]], first - lo, int(index.edits[item]))
            if found:
                best.setdefault((text, item), []).append(found)
        rows = []
        for (text, item), places in best.items():
            upto = -1
            for start, end, edits in sorted(set(places)):  # neighbouring bands find the same place again
                if start >= upto:
                    rows.append((ids[text].as_py(), index.ids[item], start, end, edits))
                    upto = end
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64()] * 4 + [pa.int32()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[x.split()[0] for x in _FOUND.split(", ")])


def find_items(
    docs: DataFrame, items: DataFrame, item_id: str = "item_id", edit_share: float = EDIT_SHARE
) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for every benchmark item found in a document.

    Places are code points.  Capitals and small letters, and kinds of white
    space, are not told apart.  Items under eight characters, also null ones, are not looked for; null
    and empty texts hold nothing.  Repeated rows on either side give repeated
    results; an empty table gives none; other columns are ignored.  Items are
    taken in blocks of bounded size, each in one pass over the documents.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col(item_id).cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = 1 + (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = None
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in part.collect()], edit_share))
        one = only_texts(docs).mapInArrow(lambda batches, index=index: _search(batches, index.value), _FOUND)
        found = one if found is None else found.union(one)
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    return find_items(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))

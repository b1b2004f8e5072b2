"""Quality rules: repetition counts, and how far a text's make-up lies from its language's.

A text has two histograms: its characters by class (small letters, capitals,
digits, ...) and its words by common word of the language ("the", "und", ...;
all other words count together).  For each language the reference is the median
document's histogram, taken over the whole corpus, so a few junk documents do
not move it.  A document goes when the Jensen-Shannon distance (0 to 1) to the
nearest reference is too large; its common words are those of the language it
has most of.  Short texts have noisy histograms, so each
distance is only judged from a least length on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.text import (
    IS_SPACE,
    byte_set,
    hash_of,
    mix,
    only_texts,
    per_text,
    read_documents,
    segment_hashes,
    segments,
    text_slices,
)
from shiftlens.session import cut_lineage

#: The most frequent short words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with be by this from at not or have an they which you were all".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec son ou mais".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como más o pero sus le ha me si".split(),
}
LANGUAGES = list(COMMON_WORDS)

CHAR_CLASSES = {
    "small": bytes(range(97, 123)),
    "capital": bytes(range(65, 91)),
    "digit": bytes(range(48, 58)),
    "space": b" \t\n\r\x0b\x0c",
    "mark": b".,;:!?'\"()-",
    "sign": b"#$%&*+/<=>@[\\]^_`{|}~",
    "other_letter": bytes(range(0xC0, 0x100)),  # first bytes of characters beyond ASCII
}

#: Largest accepted distances, and the least length (characters, words) from which each is judged.
CHAR_LIMIT, MIN_CHARS = 0.2, 300
WORD_LIMIT, MIN_WORDS = 0.5, 50

SIGNS = byte_set(b"#*$%&|<>")
_LINE_END = byte_set(b"\n")
_WINDOW = 5

_COUNTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SCHEMA = f"{_COUNTS}, n_chars long, lang_guess int, chars array<double>, words array<double>"


@lru_cache(1)
def _common() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all common words, and a table (language, word) -> place in the language's list + 1."""
    hashes = {w: np.uint64(hash_of(w)) for words in COMMON_WORDS.values() for w in words}
    order = sorted(hashes, key=hashes.get)
    places = np.zeros((len(LANGUAGES), len(order)), np.int64)
    for k, words in enumerate(COMMON_WORDS.values()):
        for place, w in enumerate(words):
            places[k, order.index(w)] = place + 1
    return np.array([hashes[w] for w in order]), places


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _earlier_line(keys: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """For each document, its lines less its different lines."""
    _, first = np.unique(keys, return_index=True)
    return np.bincount(doc, minlength=n) - np.bincount(doc[first], minlength=n)


def _profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    common, places = _common()
    classes = np.full(256, len(CHAR_CLASSES), np.uint8)
    for k, members in enumerate(CHAR_CLASSES.values()):
        classes[np.frombuffer(members, np.uint8)] = k
    for ids, data, bounds in text_slices(batches):
        n = len(ids)
        starts, ends, upto = segments(data, bounds, IS_SPACE)
        n_words = np.diff(upto)
        doc = np.repeat(np.arange(n), n_words)
        salt = mix(np.arange(1, n + 1).astype(np.uint64))
        hashes = segment_hashes(data, starts, ends)

        # windows of five words that occur again in the same text
        repeats = np.zeros(n, np.int64)
        if len(hashes) >= _WINDOW:
            w = len(hashes) - _WINDOW + 1
            keys = hashes[:w].copy()
            for k in range(1, _WINDOW):
                keys = mix(keys * np.uint64(3)) + hashes[k : k + w]
            whole = np.flatnonzero(doc[:w] == doc[_WINDOW - 1 :])
            again = np.zeros(len(hashes) + 1, np.int64)
            at = whole[_repeated(keys[whole] ^ salt[doc[whole]])]
            again[at] += 1
            again[at + _WINDOW] -= 1
            repeats = per_text(np.cumsum(again[:-1]) > 0, upto)

        a, b, _ = segments(data, bounds, _LINE_END)
        first, last = np.searchsorted(starts, a), np.searchsorted(starts, b)
        a, b, first = (x[last > first] for x in (a, b, first))
        dup_lines = _earlier_line(segment_hashes(data, a, b) ^ salt[doc[first]], doc[first], n)

        chars = (data & 0xC0) != 0x80  # one true byte for each character
        n_chars = per_text(chars, bounds)
        spaces = per_text(IS_SPACE[data], bounds)
        kind = classes[data]
        by_class = np.stack([per_text(kind == k, bounds) for k in range(len(CHAR_CLASSES))], 1)

        found = np.searchsorted(common, hashes)
        found[found == len(common)] = 0
        hit = np.flatnonzero(common[found] == hashes) if len(hashes) else np.zeros(0, int)
        place = places[:, found[hit]]
        seen = np.stack([np.bincount(doc[hit], row > 0, n) for row in place], 1)
        lang = seen.argmax(1)
        own = place[lang[doc[hit]], np.arange(len(hit))]
        width = 1 + max(map(len, COMMON_WORDS.values()))
        words = np.bincount(doc[hit] * width + own, own > 0, n * width).reshape(n, width)
        words[:, 0] = n_words - words.sum(1)

        share = lambda x: (x / np.maximum(x.sum(1, keepdims=True), 1)).astype(float)
        lists = lambda x: pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], np.int32), share(x).ravel())
        yield pa.record_batch(
            [
                ids,
                *map(pa.array, (n_words, n_chars - spaces, per_text(SIGNS[data], bounds), dup_lines, repeats, n_chars)),
                pa.array(np.where(seen.max(1) > 0, lang, -1).astype(np.int32)),
                lists(by_class),
                lists(words),
            ],
            names=[x.split()[0] for x in _SCHEMA.split(", ")],
        )


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms (arrays of shares), from 0 to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def language_references(profiles: DataFrame) -> DataFrame:
    """One row holding, for each language, the median share of each character class and common word.

    Only documents long enough to be judged count.
    """
    long_enough = (F.col("n_words") >= MIN_WORDS) & (F.col("lang_guess") >= 0)
    width = {"chars": len(CHAR_CLASSES), "words": 1 + max(map(len, COMMON_WORDS.values()))}
    medians = [
        F.array(*(F.percentile_approx(F.col(c)[k], 0.5, 1000) for k in range(n))).alias(c) for c, n in width.items()
    ]
    by_language = profiles.where(long_enough).groupBy("lang_guess").agg(*medians)
    return by_language.agg(F.collect_list(F.struct(F.col("lang_guess").alias("lang"), "chars", "words")).alias("refs"))


def judge_documents(
    docs: DataFrame,
    char_limit: float = CHAR_LIMIT,
    word_limit: float = WORD_LIMIT,
) -> DataFrame:
    """Counts, distances and a verdict for every document.

    Words are runs without ASCII white space.  ``base_failed``: under ten words,
    or over a fifth of the words in repeated five-word windows.  ``kept``: not
    ``base_failed``, and each distance within its limit or not judged (null).
    Null and empty texts have no words and fail.  Repeated ids are judged row by
    row; an empty table gives no rows; other columns of ``docs`` are ignored.
    """
    profiles = cut_lineage(only_texts(docs).mapInArrow(_profile, _SCHEMA))
    same_words = lambda r: (F.col("lang_guess") == -1) | (r["lang"] == F.col("lang_guess"))
    char_distances = F.transform("refs", lambda r: js_distance(F.col("chars"), r["chars"]))
    word_distances = F.transform(F.filter("refs", same_words), lambda r: js_distance(F.col("words"), r["words"]))
    judged = profiles.crossJoin(F.broadcast(language_references(profiles))).withColumns(
        {
            "char_distance": F.when(F.col("n_chars") >= MIN_CHARS, F.array_min(char_distances)),
            "word_distance": F.when(F.col("n_words") >= MIN_WORDS, F.array_min(word_distances)),
            "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        }
    )
    near = F.coalesce(F.col("char_distance") <= char_limit, F.lit(True)) & F.coalesce(
        F.col("word_distance") <= word_limit, F.lit(True)
    )
    return judged.select(
        *(x.split()[0] for x in _COUNTS.split(", ")),
        "base_failed",
        (~F.col("base_failed") & near).alias("kept"),
        F.get(F.array(*map(F.lit, LANGUAGES)), F.col("lang_guess")).alias("nearest_language"),
        "char_distance",
        "word_distance",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(read_documents(spark, data_dir))

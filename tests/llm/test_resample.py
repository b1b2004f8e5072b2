"""Importance resampling against plain Python, and matrix CRCs against zlib."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from shiftlens.llm import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, score string, rank string, weight string"


def _features(text, longest, buckets):
    words = WORD.findall((text or "").translate(LOW))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def _brute(docs, target, percent, longest, buckets, least):
    found = [(i, *_features(t, longest, buckets)) for i, t in docs]
    s = np.bincount([b for _, _, f in found for b in f], minlength=buckets)
    t = np.bincount([b for x in target for b in _features(x, longest, buckets)[1]], minlength=buckets)
    all_s, all_t = int(s.sum()) + buckets, int(t.sum()) + buckets
    gains = [math.floor(1000 * math.log((int(b) + 1) * all_s / ((int(a) + 1) * all_t))) for a, b in zip(s, t)]
    rows = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in f)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for k, r in enumerate(able[: percent * len(able) // 100], 1):
        r[4] = k
    return sorted(r[:5] for r in rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    some = [" ".join(rng.choice(["Tide", "reef", "salt", "é漢", "net9", "a"]) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    return [*some, some[0], None, "", " \n--", "x" * 5000 + " tail", "One-two__three" * 900]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_python(spark, texts, longest):
    docs = list(enumerate(texts))
    target = ["reef reef salt", "NET9 a", None]
    df = spark.createDataFrame([(i, t, "x", None, "y") for i, t in docs], SCHEMA)
    aim = spark.createDataFrame(list(enumerate(target)), "item_id long, text string")
    got = resample.resample(df, aim, percent=25, longest_run=longest, buckets=97, least_words=5)
    assert sorted([*map(list, got.collect())]) == _brute(docs, target, 25, longest, 97, 5)
    drawn = resample.drawn_documents(df, aim, percent=25, longest_run=longest, buckets=97, least_words=5)
    assert drawn.columns == df.columns and drawn.count() == got.where("rank IS NOT NULL").count()


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    aim = spark.createDataFrame([], "item_id long, text string")
    assert resample.resample(none, aim).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    got = resample.resample(rows, aim, percent=100, least_words=1).collect()
    assert len(got) == 3 and sorted(r["rank"] or 0 for r in got) == [0, 1, 2]


def test_matrix_crc_equals_zlib():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 9000, np.uint8)
    starts = np.sort(rng.integers(0, 5000, 400))
    ends = starts + rng.choice([1, 2, 7, 40, 3000], 400)
    want = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert resample.crc_of_segments(data, starts, ends).tolist() == want

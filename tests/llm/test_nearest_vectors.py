"""Nearest neighbours against all distances, on loose and crowded vectors and on odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlens.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, score string, rank string, vector string"


def _table(spark, rows):
    """Vectors with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", None, "y") for i, v in rows], SCHEMA)


def _brute(ids, rows, asked, k):
    out = {}
    for q in asked:
        gaps = np.sqrt(((rows - rows[ids == q][0]) ** 2).sum(1))
        gaps[ids == q] = np.inf
        order = np.lexsort((ids, gaps))[: min(k, len(ids) - 1)]
        out[int(q)] = [(int(ids[i]), gaps[i]) for i in order]
    return out


def _found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


@pytest.fixture(scope="module")
def vectors():
    """Spread-out clusters, one crowd of near copies and one of exact copies (made up for the test)."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 24)) * 2
    loose = centres[rng.integers(0, 12, 1500)] + rng.standard_normal((1500, 24))
    crowd = np.tile(centres[0], (500, 1)) + rng.standard_normal((500, 24)) * 0.01
    copies = np.tile(centres[1], (400, 1))
    return np.arange(2400) * 3, np.concatenate([loose, crowd, copies]).astype(np.float32).astype(float)


def test_recall_and_exact_scores(spark, vectors):
    ids, rows = vectors
    table = _table(spark, zip(ids.tolist(), rows.tolist()))
    got = _found(nv.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, sample_rows=800))
    want = _brute(ids, rows, ids[ids % 20 == 0], 10)
    assert set(got) == set(want) and all(len(v) == 10 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
    place = {int(i): k for k, i in enumerate(ids)}
    for q, near in got.items():
        exact = [np.sqrt(((rows[place[q]] - rows[place[i]]) ** 2).sum()) for i, _ in near]
        assert np.allclose([s for _, s in near], exact, rtol=1e-12, atol=0)
    copy = int(ids[2000 + 10])  # its 10 nearest are the copies with the smallest ids
    found = _found(nv.nearest_neighbours(table, table.where(F.col("vec_id") == copy), k=10))[copy]
    assert found == [(int(i), 0.0) for i in ids[2000:2010]]


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1, 0]), (1, [0, 1]), (2, [0, 0]), (3, None), (4, [nan, 1]), (5, [inf, 1]), (6, [None, 1]), (7, []), (8, [1, 2, 3]), (9, [1, 0]), (9, [1, 0]), (None, [1, 1])]
    table = _table(spark, rows)
    assert _found(nv.nearest_neighbours(table, table, k=3)) == {
        0: [(9, 0.0), (1, 2**0.5)],
        1: [(0, 2**0.5), (9, 2**0.5)],
        9: [(0, 0.0), (1, 2**0.5)],
    }


def test_tables_without_candidates(spark):
    assert nv.nearest_neighbours(_table(spark, []), _table(spark, []), k=3).count() == 0
    one = _table(spark, [(1, [1, 2])])
    assert nv.nearest_neighbours(one, one, k=3).count() == 0


def test_share_of_a_distance_in_some_columns():
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((40_000, 32))
    share = (rows[:, :8] ** 2).sum(1) / (rows**2).sum(1)
    assert abs((share > nv.largest_share(8, 32, 0.01)).mean() - 0.01) < 0.003

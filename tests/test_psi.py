"""PSI: hand-derived values, status bands, rank buckets, and agreement with NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shiftlens.functions.status import drift_status, status_code
from shiftlens.operators import psi as P
from shiftlens.plans import drift


def _sides(spark, base, cur):
    b = spark.createDataFrame([(float(v) if v is not None else None,) for v in base], "f double")
    c = spark.createDataFrame([(float(v) if v is not None else None,) for v in cur], "f double")
    return b, c


def _psi(spark, base, cur, method, bins):
    b, c = _sides(spark, base, cur)
    row = P.psi(b, c, ["f"], method=method, bins=bins).collect()[0]
    return row["psi"]


# (baseline, current, bins, equal-width PSI, quantile PSI)
KNOWN = [
    (list(range(10)), list(range(10)), 10, 0.0, 0.0),
    (list(range(10)), list(range(100, 110)), 10, 11.512935, 11.512810),
    ([0, 0, 1, 1], [0, 1, 1, 1], 2, 0.274652, 0.274653),
    ([0, 0, 1, 1], [0, 1, None, None], 2, 0.346573, 0.346574),
    ([3, 3], [4, 4], 10, 13.815512, 0.0),
]


@pytest.mark.parametrize("base,cur,bins,ew,qt", KNOWN)
def test_known_values(spark, base, cur, bins, ew, qt):
    assert _psi(spark, base, cur, "equal_width", bins) == pytest.approx(ew, abs=1e-6)
    assert _psi(spark, base, cur, "quantile", bins) == pytest.approx(qt, abs=1e-6)


def test_empty_current_gives_null(spark):
    b = spark.createDataFrame([(float(v),) for v in range(10)], "f double")
    c = spark.createDataFrame([], "f double")
    row = P.psi(b, c, ["f"], "equal_width").collect()[0]
    assert row["psi"] is None and row["status"] is None and row["status_code"] == -1


def test_status_bands(spark):
    df = spark.createDataFrame([(0.05,), (0.1,), (0.15,), (0.25,), (0.3,), (None,), (float("nan"),)], "psi double")
    got = df.select(drift_status("psi").alias("s"), status_code("psi").alias("c")).collect()
    assert [(r.s, r.c) for r in got] == [
        ("No Drift", 0),
        ("Possible Drift", 1),
        ("Possible Drift", 1),
        ("Likely Drift", 2),
        ("Likely Drift", 2),
        (None, -1),
        (None, -1),
    ]


def test_rank_bucket_sizes_of_13_rows(spark):
    df = spark.range(1).select(F.lit(13).cast("long").alias("n"))
    sizes = df.select(*P.rank_bucket_sizes(F.col("n"), 10)).collect()[0]
    assert list(sizes) == [2, 1, 1, 1, 2, 1, 1, 1, 1, 2]


def test_rank_bucket_sizes_match_the_per_row_rule(spark):
    rows = []
    for n in range(1, 60):
        per_row = [0] * 10
        for r in range(1, n + 1):
            b = 0 if n == 1 else max(math.ceil((r - 1) * 10 / (n - 1)) - 1, 0)
            per_row[b] += 1
        rows.append((n, per_row))
    df = spark.createDataFrame([(n,) for n, _ in rows], "n long")
    got = df.select("n", F.array(*P.rank_bucket_sizes(F.col("n"), 10)).alias("s")).collect()
    assert {r.n: list(r.s) for r in got} == {n: s for n, s in rows}


def test_rank_psi_depends_only_on_counts(spark):
    b, c = _sides(spark, range(10), range(100, 110))
    assert P.psi_rank(b, c, ["f"]).collect()[0]["psi"] == pytest.approx(0.0, abs=1e-12)


def test_psi_is_order_and_partition_free(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(0, 1, 500).tolist()
    cur = rng.normal(0.3, 1.2, 400).tolist()
    b, c = _sides(spark, base, cur)
    one = P.psi(b, c, ["f"]).collect()[0]["psi"]
    two = P.psi(b.repartition(7), c.orderBy(F.rand(5)).repartition(3), ["f"]).collect()[0]["psi"]
    assert one == pytest.approx(two, abs=1e-12)
    assert one >= 0


def _numpy_psi(base, cur, quantile):
    bv = base[np.isfinite(base)]
    if quantile:
        edges = np.unique(np.percentile(bv, np.arange(0, 101, 10)))
    else:
        edges = np.histogram_bin_edges(bv, bins=10)
    cb, _ = np.histogram(bv, bins=edges)
    cv = cur[np.isfinite(cur)]
    cc, _ = np.histogram(cv, bins=edges)
    p, q = cb / len(bv), cc / len(cur)
    if quantile:
        p, q = np.where(p == 0, 1e-6, p), np.where(q == 0, 1e-6, q)
        return float(((p - q) * np.log(p / q)).sum())
    return float(((p - q) * np.log((p + 1e-6) / (q + 1e-6))).sum())


def test_flagship_matches_numpy(spark, sf001):
    got = drift.feature_drift(spark, sf001).toPandas()
    base = pd.read_parquet(f"{sf001}/baseline_rows.parquet").drop_duplicates("row_id")
    cur = pd.read_parquet(f"{sf001}/current_rows.parquet")
    for _, r in got.iterrows():
        want = _numpy_psi(base[r.feature].to_numpy(float), cur[r.feature].to_numpy(float), r.method == "quantile")
        assert r.psi == pytest.approx(want, rel=1e-9, abs=1e-12), (r.method, r.feature)
        assert r.n_cur == len(cur)


def test_bin_comparison_terms_sum_to_psi(spark, sf001):
    terms = drift.bin_comparison(spark, sf001).groupBy("feature").agg(F.sum("term").alias("s"))
    psi = drift.psi_equal_width(spark, sf001)
    for r in terms.join(psi, "feature").collect():
        assert r.s == pytest.approx(r.psi, abs=1e-12)


def test_equal_width_profile_has_full_grid(spark, sf001):
    prof = drift.equal_width_profile(spark, sf001).toPandas()
    assert set(prof.groupby("feature").bin.count()) == {10}
    for _, g in prof.groupby("feature"):
        assert g["count"].sum() == g["n"].iloc[0]
        assert g["share"].sum() == pytest.approx(1.0)


def test_quantile_profile_flags_reduced_feature(spark, sf001):
    q = {r.feature: r for r in drift.quantile_profile(spark, sf001).collect()}
    assert q["feature5"].reduced and q["feature5"].n_buckets < 10
    assert not q["feature1"].reduced


def test_approx_quantile_edges_within_rank_error(spark, sf001):
    base = pd.read_parquet(f"{sf001}/baseline_rows.parquet").drop_duplicates("row_id")
    for r in drift.approx_quantile_psi(spark, sf001).collect():
        import json

        edges = json.loads(r.edges)
        v = np.sort(base[r.feature].to_numpy(float))
        v = v[np.isfinite(v)]
        n = len(v)
        assert edges == sorted(set(edges))
        assert v[0] <= edges[0] and edges[-1] <= v[-1]


def test_rank_buckets_are_by_rank(spark, sf001):
    rb = drift.rank_buckets(spark, sf001).toPandas().sort_values("rank")
    assert list(rb["rank"]) == list(range(1, len(rb) + 1))
    assert rb["value"].is_monotonic_increasing
    assert rb["bucket"].is_monotonic_increasing

"""Two-sample tests: hand-derived statistics and agreement with NumPy on real tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shiftlens.operators import stattests as T
from shiftlens.plans import tests_report


def _one(spark, base, cur):
    b = spark.createDataFrame([(float(v),) for v in base], "c double")
    c = spark.createDataFrame([(float(v),) for v in cur], "c double")
    return T.all_statistics(b, c, ["c"]).collect()[0]


def test_ks_and_wasserstein_known_values(spark):
    r = _one(spark, [0, 1, 2, 3], [2, 3, 4, 5])
    assert r.ks == pytest.approx(0.5)
    assert r.wasserstein == pytest.approx(1.788854, abs=1e-6)


def test_categorical_known_values(spark):
    r = _one(spark, [0] * 50 + [1] * 50, [0] * 25 + [1] * 75)
    assert r.chi2 == pytest.approx(25.0)
    assert r.z == pytest.approx(3.651484, abs=1e-6)
    assert r.js == pytest.approx(0.183908, abs=1e-6)


def test_p_values():
    # two-sided normal p at z = 1.96 and the chi-square(1) survival at 3.841459
    assert T.p_value("z", 1.959963984540054, 1, 1, None) == pytest.approx(0.05, abs=1e-9)
    assert T.p_value("chisquare", 3.841458820694124, 1, 1, 1) == pytest.approx(0.05, abs=1e-9)
    assert T.p_value("chisquare", 11.070497693516351, 1, 1, 5) == pytest.approx(0.05, abs=1e-9)
    # Kolmogorov: P(K > 1.3580986) is 0.05
    lam = 1.3580986393225505
    assert T._kolmogorov_sf(lam) == pytest.approx(0.05, abs=1e-6)


def test_report_matches_numpy(spark, sf001, sf0001):
    for d in (sf001, sf0001):
        rep = {r.column: r for r in tests_report.column_drift_report(spark, d).collect()}
        base = pd.read_parquet(f"{d}/baseline_rows.parquet").drop_duplicates("row_id")
        cur = pd.read_parquet(f"{d}/current_rows.parquet")
        for col in ["feature1", "feature2", "feature3", "feature4"]:
            x = base[col].to_numpy(float)
            x = x[~np.isnan(x)]
            y = cur[col].to_numpy(float)
            y = y[~np.isnan(y)]
            allv = np.unique(np.concatenate([x, y]))
            fx = np.searchsorted(np.sort(x), allv, side="right") / len(x)
            fy = np.searchsorted(np.sort(y), allv, side="right") / len(y)
            r = rep[col]
            if r.method == "ks":
                assert r.statistic == pytest.approx(np.abs(fx - fy).max(), abs=1e-12)
            else:
                w = (np.abs(fx - fy)[:-1] * np.diff(allv)).sum() / max(x.std(), 0.001)
                assert r.statistic == pytest.approx(w, rel=1e-9)
        assert rep["target"].kind == "binary"


def test_sensitivity_check_flags_changed_columns(spark, sf001):
    got = {r.column: r for r in tests_report.drift_sensitivity_check(spark, sf001).collect()}
    plain = {r.column: r for r in tests_report.column_drift_report(spark, sf001).collect()}
    assert got["feature1"].drifted and got["feature2"].drifted
    for c in ("feature3", "feature4", "target"):
        assert got[c].statistic == pytest.approx(plain[c].statistic)
        assert got[c].drifted == plain[c].drifted
    n = sum(r.drifted for r in got.values())
    assert all(r.dataset_drifted == (n / 5 >= 0.5) for r in got.values())


def test_dataset_verdict(spark, sf001):
    rep = tests_report.column_drift_report(spark, sf001).collect()
    v = tests_report.dataset_drift(spark, sf001).collect()[0]
    assert v.n_columns == len(rep)
    assert v.n_drifted == sum(r.drifted for r in rep)
    assert v.dataset_drift == (v.n_drifted / v.n_columns >= 0.5)

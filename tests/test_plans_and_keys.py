"""Plan shape of the flagship query, and keyed PSI against per-key recomputation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftlens.operators import psi as P
from shiftlens.plans import drift


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_runs_without_python(spark, sf001):
    plan = _plan(drift.psi_equal_width(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # only the columns the job needs are read
    assert "captured_at" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_keyed_psi_matches_per_key_runs(spark, sf001):
    base, cur, feats = drift.load_pair(spark, sf001)
    keyed = {(r.source_key, r.feature): r for r in P.psi(base, cur, feats, by=["source_key"]).collect()}
    counts = base.groupBy("source_key").count().orderBy(F.desc("count")).limit(3).collect()
    for row in counts:
        k = row.source_key
        b = base.where(F.col("source_key").eqNullSafe(F.lit(k)))
        c = cur.where(F.col("source_key").eqNullSafe(F.lit(k)))
        for r in P.psi(b, c, feats).collect():
            got = keyed[(k, r.feature)]
            assert got.n_base == r.n_base and got.n_cur == r.n_cur
            if r.psi is None:
                assert got.psi is None
            else:
                assert got.psi == pytest.approx(r.psi, abs=1e-12)

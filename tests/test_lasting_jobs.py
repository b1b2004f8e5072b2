"""Jobs whose results last between runs: the daily check log, and models of changing tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from shiftlens.operators.windows import count_windows
from shiftlens.plans import records
from shiftlens.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 5, 1)


def _base(n, seed, flip=False):
    """Made-up rows whose label follows the first feature (or its opposite)."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        f = [rng.gauss(0, 1) for _ in range(5)]
        rows.append((i, "k", T0, *f, int((f[0] > 0) != flip)))
    return rows


def _current(n, seed, days=14):
    rng, rows = random.Random(seed), []
    for i in range(n):
        at = T0 + dt.timedelta(days=31, seconds=rng.randrange(days * 86400))
        f = [rng.gauss(0.3, 1) for _ in range(4)]
        rows.append((i, "k", at.date(), at, *f, 0.0, None if i % 9 == 0 else int(f[0] > 0)))
    return rows


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame(_base(600, 1), SCHEMAS["baseline_rows"]).write.parquet(f"{tmp_path}/baseline_rows.parquet")
    spark.createDataFrame(_current(500, 2), SCHEMAS["current_rows"]).write.parquet(f"{tmp_path}/current_rows.parquet")
    return str(tmp_path)


def _log(df):
    return sorted(map(tuple, df.collect()))


def test_check_log_catches_up_and_never_repeats(spark, data_dir, tmp_path):
    one = _log(records.daily_check_log(spark, data_dir, f"{tmp_path}/one"))
    some = _log(records.daily_check_log(spark, data_dir, f"{tmp_path}/two", until=T0 + dt.timedelta(days=36, hours=9)))
    assert 0 < len(some) < len(one) and some == one[: len(some)]
    assert _log(records.daily_check_log(spark, data_dir, f"{tmp_path}/two")) == one
    assert _log(records.daily_check_log(spark, data_dir, f"{tmp_path}/two")) == one

    rows, base = _current(500, 2), _base(600, 1)
    for logged_at, n, score, _ in one:
        end = dt.datetime.strptime(logged_at, "%Y-%m-%d %H:%M:%S")
        mine = [r for r in rows if end - dt.timedelta(days=1) < r[3] <= end]
        assert end.hour == 9 and n == len(mine) > 0
        psis = []
        for k in range(4):
            b, c = [r[3 + k] for r in base], [r[4 + k] for r in mine]
            lo, hi = min(b), max(b)
            edges = [lo + i * (hi - lo) / 10 for i in range(10)] + [hi]
            share = lambda xs: [sum(e <= x < f or (j == 9 and x == f) for x in xs) / len(xs) for j, (e, f) in enumerate(zip(edges, edges[1:]))]
            psis.append(sum((p - q) * math.log((p + 1e-6) / (q + 1e-6)) for p, q in zip(share(b), share(c))))
        assert score == pytest.approx(sum(psis) / 4, abs=6e-5)


def test_windows_further_apart_than_their_size(spark):
    rows = spark.range(1, 501).selectExpr("id AS seq", "timestamp_seconds(id) AS msg_ts")
    got = count_windows(rows, size=100, every=200).orderBy("check_no").collect()
    assert [(r.first_seq, r.last_seq, r.n_rows) for r in got] == [(101, 200, 100), (301, 400, 100)]
    assert count_windows(rows.where("seq <= 300"), size=100, every=200).count() == 1

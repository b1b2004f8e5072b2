"""State that outlives a run, notification schedules, and order statistics on repeated values."""

from __future__ import annotations

import datetime as dt

import numpy as np
from shiftlens.operators import metrics as M
from shiftlens.operators.profile import exact_quantile_edges
from shiftlens.sources.messages import write_messages

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
ROUTES = [(1, "{}", "pager", False, False, '["alertname"]', 10, 10, 3600), (2, "{}", "pager", False, False, "[]", 500, 500, 60)]


def test_quantile_edges_with_one_value_in_most_rows(spark):
    rng = np.random.default_rng(5)
    for n in (1, 2, 11, 1003):
        values = np.where(rng.random(n) < 0.7, 2.5, rng.normal(size=n))
        rows = [("f", float(v)) for v in values] + [("f", None), ("g", float("nan"))]
        got = {r.feature: r for r in exact_quantile_edges(spark.createDataFrame(rows, "feature string, value double")).collect()}
        np.testing.assert_allclose(got["f"].edges, np.unique(np.percentile(values, range(0, 101, 10))), rtol=1e-12)
        assert got["g"].edges is None and got["g"].n_buckets == 0


def test_grid_takes_the_latest_sample_of_each_step(spark):
    # made-up samples: (seconds, value); the value at 40 s is not a number
    samples = [(0, 1.0), (14, 2.0), (31, 3.0), (40, float("nan")), (62, 5.0)]
    df = spark.createDataFrame([("s", t * M.US, v) for t, v in samples], "k string, _us long, value double")
    got = {r.step_us // M.US: r.value for r in M.grid_lookup(df, ["k"], 15, 60).collect()}
    want = {}
    for step in range(0, 150, 15):
        seen = [v for t, v in samples if step - 60 < t <= step]
        if seen and seen[-1] == seen[-1]:
            want[step] = seen[-1]
    assert got == want


def test_rows_sent_are_counted_where_they_arrive(spark, tmp_path):
    msgs = spark.createDataFrame([("k", "{}"), (None, "{}"), ("k", None)], "msg_key string, msg_value string")
    assert write_messages(msgs, str(tmp_path / "topic")) == {"attempted": 3, "sent": 3}

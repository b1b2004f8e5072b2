"""Windows are summed from one row per pane and feature, also where a stream is cut into stretches."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftlens.operators import windows
from shiftlens.operators.profile import equal_width_edges, long_form
from shiftlens.operators.psi import profile_bins


def test_panes_hold_all_bins_and_windows_cross_stretches(spark):
    n, size, every = 700, 4, 2  # panes of 2 messages, stretches of 100 panes
    value = (F.col("id") * 37 % 101).cast("double")
    rows = spark.range(1, n + 1).select(F.col("id").alias("seq"), F.timestamp_seconds("id").alias("msg_ts"), value.alias("f"))
    base = long_form(rows, ["f"])
    edges = equal_width_edges(base)
    panes = windows.pane_counts(rows, ["f"], edges, size, every)
    assert panes.count() == n // 2
    checks = windows.checks_from_panes(panes, profile_bins(base, edges), size, every, 1).orderBy("check_no").collect()
    assert [(c.check_no, c.first_seq, c.last_seq, c.n_rows) for c in checks] == [
        (k, max(1, 2 * k - 3), 2 * k, min(4, 2 * k)) for k in range(1, n // 2 + 1)
    ]

"""Count windows over an ordered message stream, computed from pane counts.

Check k (k = 1, 2, ...) happens at message k*I and covers messages
max(1, k*I - W + 1) .. k*I; a window with fewer than ``min_rows`` messages is
skipped and a tail shorter than I gives no check.

Rather than copying every message into the W/I windows that hold it, rows are
first counted per pane of g = gcd(W, I) consecutive messages.  Windows are
unions of whole panes, so only the (small) pane aggregates are summed to
checks ("No pane, no gain", Li et al. 2005).  Every step is a
grouped aggregate or a row-wise expansion, so a long stream is spread over all
tasks, and keyed streams work the same way with the key as a group column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.status import drift_status
from shiftlens.operators.profile import bin_of
from shiftlens.operators.psi import term_expr


def pane_size(size: int, every: int) -> int:
    return math.gcd(size, every)


def _pane(seq: str, g: int):
    return F.floor((F.col(seq) - 1) / F.lit(g)).cast("long")


def _pane_checks(pane_col: str, g: int, size: int, every: int):
    """Array of the check numbers whose window holds the whole pane; null if none does."""
    p = F.col(pane_col)
    k_min = F.floor(((p + 1) * g + every - 1) / F.lit(every)).cast("long")
    k_max = F.floor((p * g + size) / F.lit(every)).cast("long")
    return F.when(k_min <= k_max, F.sequence(k_min, k_max))


def check_bounds(k, size: int, every: int):
    last = k * F.lit(every)
    first = F.greatest(F.lit(1), last - F.lit(size - 1))
    return first.cast("long"), last.cast("long")


def count_windows(
    seq_rows: DataFrame,
    size: int = 1000,
    every: int = 100,
    min_rows: int = 100,
    by: Sequence[str] = (),
    seq: str = "seq",
    ts: str = "msg_ts",
) -> DataFrame:
    """One row per check: by..., check_no, first_seq, last_seq, n_rows, first_msg_ts, last_msg_ts.

    ``seq_rows`` holds numbered messages (1, 2, ... per group, ordered so that
    ``ts`` does not decrease with ``seq``).
    """
    g = pane_size(size, every)
    panes = seq_rows.groupBy(*by, _pane(seq, g).alias("pane")).agg(
        F.count(F.lit(1)).alias("cnt"), F.min(ts).alias("t0"), F.max(ts).alias("t1")
    )
    exp = panes.select(*by, "cnt", "t0", "t1", F.explode(_pane_checks("pane", g, size, every)).alias("check_no"))
    checks = exp.groupBy(*by, "check_no").agg(
        F.sum("cnt").alias("n_rows"), F.min("t0").alias("first_msg_ts"), F.max("t1").alias("last_msg_ts")
    )
    first, last = check_bounds(F.col("check_no"), size, every)
    checks = checks.withColumn("first_seq", first).withColumn("last_seq", last)
    complete = F.col("n_rows") == (F.col("last_seq") - F.col("first_seq") + 1)
    return checks.where(complete & (F.col("n_rows") >= min_rows)).select(
        *by,
        F.col("check_no").cast("long"),
        "first_seq",
        "last_seq",
        F.col("n_rows").cast("long"),
        "first_msg_ts",
        "last_msg_ts",
    )


def profile_shares(base_bins: DataFrame) -> DataFrame:
    """One row per feature with its baseline shares as an array indexed by bin."""
    ps = base_bins.groupBy("feature").agg(F.array_sort(F.collect_list(F.struct("bin", "share"))).alias("_ps"))
    return ps.select("feature", F.transform("_ps", lambda x: x["share"]).alias("_p"))


def psi_sum(counts, shares, n, method: str = "equal_width"):
    """PSI of ``n`` rows with ``counts`` by bin (null: none) against the baseline ``shares``; null without either."""

    def add(acc, i):
        return acc + term_expr(shares[i], F.coalesce(counts[i], F.lit(0)) / n, method)

    total = F.aggregate(F.sequence(F.lit(0), F.size(shares) - 1), F.lit(0.0), add)
    return F.when(shares.isNull() | (F.size(shares) == 0) | (n <= 0), F.lit(None).cast("double")).otherwise(total)


def score_groups(
    base_bins: DataFrame, counts: DataFrame, keys: Sequence[str], method: str = "equal_width"
) -> DataFrame:
    """PSI per (keys..., feature) from grouped bin counts and one ungrouped baseline profile.

    ``counts`` has keys..., feature, bin (null for rows in no bin), count.  Each
    group's bins are gathered into a small map and scored against the
    feature's baseline shares (one row per feature, broadcast), covering the
    full bin grid without a grid join.  Output: keys..., feature, n_cur, psi, status.
    """
    per = counts.groupBy(*keys, "feature").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", "count")))
        ).alias("_m"),
        F.sum("count").alias("n_cur"),
    )
    j = per.join(F.broadcast(profile_shares(base_bins)), "feature", "left")

    psi = psi_sum(F.col("_m"), F.col("_p"), F.col("n_cur"), method)
    return j.select(*keys, "feature", F.col("n_cur").cast("long"), psi.alias("psi"), drift_status(psi).alias("status"))


def _bins(max_buckets: int) -> list[str]:
    return [f"bin{i}" for i in range(max_buckets)]


def pane_schema(by: Sequence[str] = (), max_buckets: int = 10) -> str:
    """Columns of the pane counts of keys with text values."""
    keys = "".join(f"{c} string, " for c in by)
    return f"{keys}pane long, feature string, n long, t0 timestamp, t1 timestamp, " + ", ".join(f"{b} long" for b in _bins(max_buckets))


def pane_counts(
    seq_rows: DataFrame,
    features: Sequence[str],
    edges: DataFrame,
    size: int,
    every: int,
    by: Sequence[str] = (),
    seq: str = "seq",
    ts: str = "msg_ts",
    max_buckets: int = 10,
) -> DataFrame:
    """Per (by..., pane, feature): rows ``n``, first and last ``ts``, and the rows in each bin of the baseline edges."""
    g = pane_size(size, every)
    lf = seq_rows.select(
        *by, _pane(seq, g).alias("pane"), F.col(ts).alias("_ts"), *[F.col(f).cast("double").alias(f) for f in features]
    ).unpivot([*by, "pane", "_ts"], list(features), "feature", "value")
    j = lf.join(F.broadcast(edges.select("feature", "edges", "n_buckets")), "feature")
    b = bin_of(F.col("value"), F.col("edges"), F.col("n_buckets"), max_buckets)
    return j.select(*by, "pane", "feature", "_ts", b.alias("_bin")).groupBy(*by, "pane", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_ts").alias("t0"),
        F.max("_ts").alias("t1"),
        *[F.count_if(F.col("_bin") == i).alias(c) for i, c in enumerate(_bins(max_buckets))],
    )


def add_panes(panes: DataFrame, more: DataFrame, by: Sequence[str] = (), max_buckets: int = 10) -> DataFrame:
    """The pane counts of two parts of a stream put together."""
    sums = [F.sum(c).alias(c) for c in _bins(max_buckets)]
    return panes.unionByName(more).groupBy(*by, "pane", "feature").agg(
        F.sum("n").alias("n"), F.min("t0").alias("t0"), F.max("t1").alias("t1"), *sums
    )


def checks_from_panes(
    panes: DataFrame,
    base_bins: DataFrame,
    size: int,
    every: int,
    min_rows: int,
    by: Sequence[str] = (),
    after: DataFrame | int | None = None,
    max_buckets: int = 10,
) -> DataFrame:
    """PSI per (by..., check_no, feature) from pane counts, with bounds, mean and status.

    Every pane is summed with the ones before it that share its window.  For that the
    stream is cut into stretches of panes, each with the last panes of the one before,
    so it is shuffled once and spread over many tasks.

    ``after`` keeps only checks whose last message is beyond it: a number for
    one stream, or a frame (by..., _after) per key.  The stream uses it to emit
    each check once.
    """
    g = pane_size(size, every)
    reach = size // g
    stretch = 50 * reach

    def of(pane):
        return F.floor(pane / F.lit(stretch)).cast("long")

    spread = panes.withColumn("_stretch", F.explode(F.sequence(of(F.col("pane")), of(F.col("pane") + reach - 1))))
    w = Window.partitionBy(*by, "_stretch", "feature").orderBy("pane").rangeBetween(1 - reach, 0)
    last = (F.col("pane") + 1) * g
    sums = spread.repartition(*by, "_stretch").select(
        *by,
        "_stretch",
        "pane",
        "feature",
        (last / every).cast("long").alias("check_no"),
        F.sum("n").over(w).alias("n_rows"),
        F.min("t0").over(w).alias("first_msg_ts"),
        F.max("t1").over(w).alias("last_msg_ts"),
        F.array(*[F.sum(c).over(w) for c in _bins(max_buckets)]).alias("_counts"),
    )
    sums = sums.where((of(F.col("pane")) == F.col("_stretch")) & (last % every == 0))
    first, last = check_bounds(F.col("check_no"), size, every)
    checks = sums.withColumn("first_seq", first).withColumn("last_seq", last)
    complete = F.col("n_rows") == (F.col("last_seq") - F.col("first_seq") + 1)
    checks = checks.where(complete & (F.col("n_rows") >= min_rows))
    if isinstance(after, int):
        checks = checks.where(F.col("last_seq") > F.lit(after))
    elif after is not None:
        checks = checks.join(after, list(by), "left").where(
            F.col("_after").isNull() | (F.col("last_seq") > F.col("_after"))
        ).drop("_after")
    scored = checks.join(F.broadcast(profile_shares(base_bins)), "feature", "left").withColumn(
        "psi", psi_sum(F.col("_counts"), F.col("_p"), F.col("n_rows"))
    )
    known = F.col("psi").isNotNull() & ~F.isnan("psi")
    same_check = Window.partitionBy(*by, "_stretch", "check_no")
    return scored.withColumn("mean_psi", F.avg(F.when(known, F.col("psi"))).over(same_check)).select(
        *by,
        "check_no",
        "feature",
        F.col("n_rows").alias("n_cur"),
        "psi",
        drift_status("psi").alias("status"),
        "n_rows",
        "first_msg_ts",
        "last_msg_ts",
        "first_seq",
        "last_seq",
        "mean_psi",
        drift_status("mean_psi").alias("mean_status"),
    )


def windowed_psi(
    seq_rows: DataFrame,
    features: Sequence[str],
    edges: DataFrame,
    base_bins: DataFrame,
    size: int,
    every: int,
    min_rows: int,
    by: Sequence[str] = (),
    seq: str = "seq",
    ts: str = "msg_ts",
    max_buckets: int = 10,
) -> DataFrame:
    """PSI per (by..., check_no, feature) with the check's bounds, mean PSI and status."""
    panes = pane_counts(seq_rows, features, edges, size, every, by, seq, ts, max_buckets)
    return checks_from_panes(panes, base_bins, size, every, min_rows, by, max_buckets=max_buckets)


def progress_marks(seq_rows: DataFrame, every: int = 100, size: int = 500, seq: str = "seq", ts: str = "msg_ts") -> DataFrame:
    """A mark at every ``every``-th message: seq, its msg_ts and the window fill."""
    return seq_rows.where(F.col(seq) % every == 0).select(
        F.col(seq).cast("long").alias("seq"),
        F.col(ts).alias("msg_ts"),
        F.least(F.col(seq), F.lit(size)).cast("long").alias("window_fill"),
    )

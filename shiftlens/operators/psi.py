"""Population Stability Index on binned counts.

All PSI flavours share one path: bin the rows of each side on the baseline's
edges, count per (group..., feature, bin), and score the counts.  Only partial
counts cross the shuffle, and the profile that is joined to raw rows has one
row per (group, feature): it is broadcast when it has no group columns (its
size is bounded by the feature list) and joined with a salted shuffle join when
it is keyed, so a hot key is spread over many tasks.

Terms, with p and q the baseline and current shares of a bin:

    equal_width  (p - q) * ln((p + 1e-6) / (q + 1e-6))
    quantile     (p' - q') * ln(p' / q'), a zero share replaced by 1e-6
    rank         as quantile, with 1e-4

The current denominator counts every current row, including null, NaN and
out-of-range values that land in no bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.status import drift_status, finite, status_code
from shiftlens.session import cut_lineage
from shiftlens.operators.profile import (
    approx_quantile_edges,
    bin_of,
    equal_width_edges,
    exact_quantile_edges,
    long_form,
)

EPS_EQUAL_WIDTH = 1e-6
EPS_QUANTILE = 1e-6
EPS_RANK = 1e-4
DEFAULT_SALTS = 16


def attach_profile(
    rows_long: DataFrame, edges: DataFrame, by: Sequence[str] = (), salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Join long-form rows (by..., feature, value) to their profile row.

    Ungrouped profiles are broadcast.  Keyed profiles are replicated ``salts``
    times and joined on (key, feature, salt) with the salt taken from a hash of
    the row, so one hot key is split over ``salts`` reduce tasks.
    """
    prof = edges.select(*by, "feature", "edges", "n_buckets")
    if not by:
        return rows_long.join(F.broadcast(prof), "feature")
    p = prof.select(
        *[F.col(c).alias(f"_p_{c}") for c in by],
        F.col("feature").alias("_p_feature"),
        "edges",
        "n_buckets",
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_p_salt"),
    )
    r = rows_long.withColumn("_salt", F.pmod(F.xxhash64(*rows_long.columns), F.lit(salts)).cast("int"))
    cond = (r["feature"] == p["_p_feature"]) & (r["_salt"] == p["_p_salt"])
    for c in by:
        cond = cond & r[c].eqNullSafe(p[f"_p_{c}"])
    return r.join(p, cond).drop("_salt", "_p_salt", "_p_feature", *[f"_p_{c}" for c in by])


def bin_counts(
    rows_long: DataFrame, edges: DataFrame, by: Sequence[str] = (), max_buckets: int = 10
) -> DataFrame:
    """Counts per (by..., feature, bin) with bin null for rows in no bin.

    Summing ``count`` over a (by, feature) gives all its rows, missing included.
    Rows of a (group, feature) without a profile row are dropped.
    """
    j = attach_profile(rows_long, edges, by)
    b = bin_of(F.col("value"), F.col("edges"), F.col("n_buckets"), max_buckets)
    return j.groupBy(*by, "feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))


def bin_grid(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The full grid of bins: one row per (by..., feature, bin) with lower and upper edges."""
    return edges.where(F.col("n_buckets") > 0).select(
        *by,
        "feature",
        "n",
        "n_dropped",
        "edges",
        F.explode(F.sequence(F.lit(0), F.col("n_buckets") - 1)).alias("bin"),
    ).select(
        *by,
        "feature",
        F.col("bin").cast("int").alias("bin"),
        F.element_at("edges", F.col("bin") + 1).alias("lower"),
        F.element_at("edges", F.col("bin") + 2).alias("upper"),
        "n",
        "n_dropped",
    )


def profile_bins(base_long: DataFrame, edges: DataFrame, by: Sequence[str] = (), max_buckets: int = 10) -> DataFrame:
    """Baseline counts and shares on every bin of the grid, empty bins included."""
    counts = bin_counts(base_long.where(finite("value")), edges, by, max_buckets).where(F.col("bin").isNotNull())
    grid = bin_grid(edges, by)
    out = grid.join(counts, [*by, "feature", "bin"], "left") if not by else _left_null_safe(
        grid, counts, [*by, "feature", "bin"]
    )
    out = out.withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    return out.withColumn("share", F.col("count") / F.col("n"))


def _left_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"_r_{k}"])
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating two nulls as equal; keeps the left key columns."""
    if how == "inner":
        r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
        cond = F.lit(True)
        for k in keys:
            cond = cond & left[k].eqNullSafe(r[f"_r_{k}"])
        return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])
    return _left_null_safe(left, right, keys)


def term_expr(p: Column, q: Column, method: str) -> Column:
    if method == "equal_width":
        e = F.lit(EPS_EQUAL_WIDTH)
        return (p - q) * F.ln((p + e) / (q + e))
    eps = F.lit(EPS_RANK if method == "rank" else EPS_QUANTILE)
    p2 = F.when(p == 0, eps).otherwise(p)
    q2 = F.when(q == 0, eps).otherwise(q)
    return (p2 - q2) * F.ln(p2 / q2)


def compare_bins(
    base_bins: DataFrame,
    cur_counts: DataFrame,
    by: Sequence[str] = (),
    method: str = "equal_width",
) -> DataFrame:
    """Per-bin comparison on the full grid.

    ``base_bins`` comes from :func:`profile_bins`; ``cur_counts`` from
    :func:`bin_counts` over the current rows.  Output columns: by..., feature,
    bin, base_count, base_share, cur_count, cur_share, term, n_base, n_cur.
    With no current rows, cur_share and term are null.
    """
    keys = [*by, "feature"]
    n_cur = cur_counts.groupBy(*keys).agg(F.sum("count").alias("n_cur"))
    in_bins = cur_counts.where(F.col("bin").isNotNull()).withColumnRenamed("count", "cur_count")
    g = base_bins.select(*keys, "bin", F.col("count").alias("base_count"), F.col("share").alias("base_share"), F.col("n").alias("n_base"))
    g = join_keys(g, in_bins, [*keys, "bin"])
    g = join_keys(g, n_cur, keys)
    g = g.withColumn("n_cur", F.coalesce(F.col("n_cur"), F.lit(0)).cast("long")).withColumn(
        "cur_count", F.coalesce(F.col("cur_count"), F.lit(0)).cast("long")
    )
    q = F.when(F.col("n_cur") > 0, F.col("cur_count") / F.col("n_cur"))
    g = g.withColumn("cur_share", q).withColumn("term", term_expr(F.col("base_share"), F.col("cur_share"), method))
    return g


def psi_per_feature(
    edges: DataFrame,
    base_bins: DataFrame,
    cur_counts: DataFrame,
    by: Sequence[str] = (),
    method: str = "equal_width",
) -> DataFrame:
    """PSI per (by..., feature) for every profile row, features without bins included.

    psi is null when the current side has no row or the baseline no finite
    value; a feature with a profile but no bins (one quantile edge) scores 0.
    """
    keys = [*by, "feature"]
    terms = compare_bins(base_bins, cur_counts, by, method).groupBy(*keys).agg(F.sum("term").alias("_sum"))
    n_cur = cur_counts.groupBy(*keys).agg(F.sum("count").alias("n_cur"))
    out = edges.select(*keys, F.col("n").alias("n_base"), "n_buckets")
    out = join_keys(out, n_cur, keys)
    out = join_keys(out, terms, keys)
    n_cur_c = F.coalesce(F.col("n_cur"), F.lit(0)).cast("long")
    psi = F.when((n_cur_c == 0) | (F.col("n_base") == 0), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("_sum"), F.lit(0.0))
    )
    return out.select(*keys, "n_buckets", F.col("n_base").cast("long").alias("n_base"), n_cur_c.alias("n_cur"), psi.alias("psi"))


def make_edges(base_long: DataFrame, method: str, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    if method == "equal_width":
        return equal_width_edges(base_long, by, bins)
    if method == "quantile":
        return exact_quantile_edges(base_long, by, bins)
    if method == "approx_quantile":
        return approx_quantile_edges(base_long, by, bins)
    raise ValueError(f"unknown binning method: {method}")


def psi(
    base: DataFrame,
    cur: DataFrame,
    features: Sequence[str],
    method: str = "equal_width",
    by: Sequence[str] = (),
    bins: int = 10,
) -> DataFrame:
    """PSI of each feature (and group) of ``cur`` against ``base``.

    Both sides are binned in one pass (the profile is attached once), counted
    per (group, feature, bin) with map-side partial aggregation, and each
    feature's bins are scored from a small map of its counts, so the full bin
    grid is covered without joining a grid table.

    Output: by..., feature, n_buckets, n_base, n_cur, psi, status, status_code.
    """
    base_long = long_form(base, features, by)
    cur_long = long_form(cur, features, by)
    # the profile is small and read twice below: store it once
    edges = cut_lineage(make_edges(base_long, method, by, bins))
    both = base_long.where(finite("value")).withColumn("_side", F.lit(0)).unionByName(
        cur_long.withColumn("_side", F.lit(1))
    )
    j = attach_profile(both, edges, by)
    b = bin_of(F.col("value"), F.col("edges"), F.col("n_buckets"), bins)
    counts = j.groupBy(*by, "feature", b.alias("bin")).agg(
        F.count_if(F.col("_side") == 0).alias("nb"), F.count_if(F.col("_side") == 1).alias("nc")
    )
    per = counts.groupBy(*by, "feature").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", F.struct("nb", "nc"))))
        ).alias("_m"),
        F.sum("nc").alias("n_cur"),
    )
    keys = [*by, "feature"]
    out = join_keys(edges.select(*keys, F.col("n").alias("n_base"), "n_buckets"), per, keys)
    term_method = "equal_width" if method == "equal_width" else "quantile"
    n_cur = F.coalesce(F.col("n_cur"), F.lit(0)).cast("long")

    def add(acc, i):
        cell = F.col("_m")[i]
        p = F.coalesce(cell["nb"], F.lit(0)) / F.col("n_base")
        q = F.coalesce(cell["nc"], F.lit(0)) / n_cur
        return acc + term_expr(p, q, term_method)

    total = F.when(
        F.col("n_buckets") > 0,
        F.aggregate(F.sequence(F.lit(0), F.col("n_buckets") - 1), F.lit(0.0), add),
    ).otherwise(F.lit(0.0))
    psi_col = F.when((n_cur == 0) | (F.col("n_base") == 0), F.lit(None).cast("double")).otherwise(total)
    return out.select(
        *keys,
        "n_buckets",
        F.col("n_base").cast("long").alias("n_base"),
        n_cur.alias("n_cur"),
        psi_col.alias("psi"),
    ).withColumn("status", drift_status("psi")).withColumn("status_code", status_code("psi"))


def rank_bucket_sizes(n: Column, buckets: int) -> list[Column]:
    """Sizes of the rank buckets 0..B-1 of n rows, by exact integer arithmetic.

    Rank r (1-based) goes to bucket max(ceil((r - 1) * B / (n - 1)) - 1, 0), and
    to bucket 0 when n = 1.  The number of ranks with (r - 1) * B <= j * (n - 1)
    is floor(j * (n - 1) / B) + 1, which gives each bucket's size without
    looking at any row.
    """

    def upto(j: int) -> Column:  # ranks whose bucket is <= j - 1, for j >= 1
        return F.floor(F.lit(j) * (n - 1) / F.lit(buckets)).cast("long") + 1

    sizes = []
    for b in range(buckets):
        if b == 0:
            s = F.when(n == 1, F.lit(1)).otherwise(F.least(upto(1), n))
        else:
            s = F.when(n == 1, F.lit(0)).otherwise(F.least(upto(b + 1), n) - F.least(upto(b), n))
        sizes.append(s.cast("long"))
    return sizes


def psi_rank(base: DataFrame, cur: DataFrame, features: Sequence[str], buckets: int = 10) -> DataFrame:
    """Rank-bucket PSI: each side bucketed on its own ranks.

    Kept for parity with an older formula: the bucket sizes depend only on the
    row counts, so the score does too, and equal counts always give 0.  It
    therefore needs only a count per side and no sort.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        lf = long_form(df, features)
        return lf.groupBy("feature").agg(F.count_if(F.col("value").isNotNull() & ~F.isnan("value")).alias(name))

    c = counts(base, "n_base").join(counts(cur, "n_cur"), "feature", "full")
    nb, nc = F.col("n_base"), F.col("n_cur")
    terms = [
        term_expr(pb / nb, qc / nc, "rank")
        for pb, qc in zip(rank_bucket_sizes(nb, buckets), rank_bucket_sizes(nc, buckets))
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    psi_col = F.when((F.coalesce(nb, F.lit(0)) == 0) | (F.coalesce(nc, F.lit(0)) == 0), F.lit(None).cast("double")).otherwise(total)
    return c.select(
        "feature",
        F.coalesce(nb, F.lit(0)).cast("long").alias("n_base"),
        F.coalesce(nc, F.lit(0)).cast("long").alias("n_cur"),
        psi_col.alias("psi"),
    )


def overall(feature_scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean of the non-null feature PSIs per group, and its status."""
    known = F.col("psi").isNotNull() & ~F.isnan("psi")
    return feature_scores.groupBy(*by).agg(
        F.count_if(known).cast("int").alias("n_features"),
        F.avg(F.when(known, F.col("psi"))).alias("mean_psi"),
    ).withColumn("status", drift_status("mean_psi")).withColumn("status_code", status_code("mean_psi"))

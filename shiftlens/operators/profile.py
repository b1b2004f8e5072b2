"""Baseline profiles: the bin edges of each feature, computed once and reused.

A profile ("edges frame") has one small row per (group..., feature):

    edges      array<double>, ascending; bin j is [edges[j], edges[j+1]), the last closed
    n_buckets  number of bins (size(edges) - 1, or 0 when the feature has no value)
    n          finite baseline values; n_dropped the rest (null, NaN, infinite)

Three ways to build edges are offered: equal width over the baseline's range,
exact interpolated percentiles, and approximate percentiles with a bounded rank
error for very large baselines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.status import finite
from shiftlens.operators.ranking import running_sums


def long_form(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = (), value: str = "value"
) -> DataFrame:
    """Unpivot feature columns into (keep..., feature, value); values become double."""
    cols = [F.col(c) for c in keep] + [F.col(f).cast("double").alias(f) for f in features]
    return df.select(*cols).unpivot(list(keep), list(features), "feature", value)


def _finite_stats(base_long: DataFrame, by: Sequence[str]) -> DataFrame:
    ok = finite("value")
    return base_long.groupBy(*by, "feature").agg(
        F.count_if(ok).alias("n"),
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.when(ok, F.col("value"))).alias("_lo"),
        F.max(F.when(ok, F.col("value"))).alias("_hi"),
    ).withColumn("n_dropped", F.col("_rows") - F.col("n")).drop("_rows")


def equal_width_edges(base_long: DataFrame, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Equal-width edges over each feature's finite baseline range.

    Edge i is ``i * ((hi - lo) / bins) + lo`` in double arithmetic and the last
    edge is exactly ``hi``; a constant feature is widened to ``c - 0.5 .. c + 0.5``.
    Every (group, feature) of the input gets a row, with no edges when it has no
    finite value.
    """
    stats = _finite_stats(base_long, by)
    same = F.col("_lo") == F.col("_hi")
    lo = F.when(same, F.col("_lo") - F.lit(0.5)).otherwise(F.col("_lo"))
    hi = F.when(same, F.col("_hi") + F.lit(0.5)).otherwise(F.col("_hi"))
    stats = stats.withColumns({"_lo": lo, "_hi": hi})  # both from the measured range
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    edges = F.array(*[F.lit(float(i)) * width + F.col("_lo") for i in range(bins)], F.col("_hi"))
    has = F.col("n") > 0
    return stats.select(
        *by,
        "feature",
        F.when(has, edges).alias("edges"),
        F.when(has, F.lit(bins)).otherwise(F.lit(0)).cast("int").alias("n_buckets"),
        "n",
        "n_dropped",
    )


def _percentile_points(buckets: int) -> list[float]:
    return [k / buckets for k in range(buckets + 1)]


def exact_quantile_edges(
    base_long: DataFrame, by: Sequence[str] = (), buckets: int = 10, partitions: int | None = None
) -> DataFrame:
    """Distinct interpolated percentiles 0, 100/B, ..., 100 of the finite values.

    Percentile k / B is the value at 0-based position (n - 1) * k / B of the sorted
    values, interpolated linearly between its neighbours; positions are computed in
    integers.  Values are counted before they are ordered, so a value that fills most
    of a column costs one row, and running counts tell which positions it covers.
    """
    stats = _finite_stats(base_long, by).select(*by, "feature", "n", "n_dropped")
    counts = base_long.where(finite("value")).groupBy(*by, "feature", "value").agg(F.count("*").alias("c"))
    upto = running_sums(counts, "value", ["c"], [*by, "feature"], partitions)
    sizes = stats.select(*[F.col(c).alias(f"_s_{c}") for c in [*by, "feature"]], "n")
    same = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in [*by, "feature"]]
    n, first, last = F.col("n"), F.col("cum_c") - F.col("c"), F.col("cum_c") - 1  # places this value holds

    def point(k: int) -> Column:
        low = F.expr(f"(n - 1) * {k} div {buckets}")
        rest = (n - 1) * k % buckets
        return F.struct(F.lit(k).alias("k"), low.alias("low"), F.least(low + 1, n - 1).alias("high"), rest.alias("rest"))

    held = F.filter(
        F.array(*[point(k) for k in range(buckets + 1)]),
        lambda p: p["low"].between(first, last) | p["high"].between(first, last),
    )
    found = upto.join(sizes, same).select(*by, "feature", "value", F.inline(held))
    low, high = F.min("value"), F.max("value")
    points = found.groupBy(*by, "feature", "k", "rest").agg(
        F.when(F.col("rest") == 0, low).otherwise(low + (high - low) * (F.col("rest") / buckets)).alias("p")
    )
    edges = points.groupBy(*by, "feature").agg(F.array_sort(F.collect_set("p")).alias("edges"))
    return _with_buckets(stats.join(edges, [*by, "feature"], "left"), by)


def approx_quantile_edges(
    base_long: DataFrame, by: Sequence[str] = (), buckets: int = 10, accuracy: int = 10000
) -> DataFrame:
    """Percentile edges from ``percentile_approx`` (rank error at most 1/accuracy).

    The sketch merges map-side, so the cost is one partial aggregate per task and
    the baseline can be of any size.
    """
    stats = _finite_stats(base_long, by).select(*by, "feature", "n", "n_dropped")
    qs = F.array(*[F.lit(q) for q in _percentile_points(buckets)])
    edges = (
        base_long.where(finite("value"))
        .groupBy(*by, "feature")
        .agg(F.percentile_approx("value", qs, accuracy).alias("_p"))
        .select(*by, "feature", F.array_sort(F.array_distinct("_p")).alias("edges"))
    )
    return _with_buckets(stats.join(edges, [*by, "feature"], "left"), by)


def _with_buckets(df: DataFrame, by: Sequence[str]) -> DataFrame:
    nb = F.when(F.col("edges").isNull(), F.lit(0)).otherwise(F.size("edges") - 1).cast("int")
    return df.select(*by, "feature", "edges", nb.alias("n_buckets"), "n", "n_dropped")


def bin_of(value: Column, edges: Column, n_buckets: Column, max_buckets: int) -> Column:
    """Bin index of ``value`` on ``edges``: the number of interior edges at or below it.

    Values below the first edge, above the last, null or NaN are in no bin (null).
    Written as ``max_buckets - 1`` plain comparisons so it stays in generated code.
    """
    in_range = (
        (n_buckets > 0)
        & value.isNotNull()
        & ~F.isnan(value)
        & (value >= F.element_at(edges, 1))
        & (value <= F.element_at(edges, -1))
    )
    idx = F.lit(0)
    for i in range(1, max_buckets):
        idx = idx + F.when(
            (F.lit(i) < n_buckets) & (value >= F.try_element_at(edges, F.lit(i + 1))), F.lit(1)
        ).otherwise(F.lit(0))
    return F.when(in_range, idx)

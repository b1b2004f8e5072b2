"""Two-sample drift tests per column, chosen by column kind and sample size.

Both sides are reduced to value counts per (column, value) first; every
statistic is then an aggregate over those counts and their running sums, so
the work is a partial aggregate plus one range-partitioned pass over distinct
values, whatever the table size.

Selection (missing values dropped first; kind from the baseline):

    kind         binary (2 distinct values), continuous (numeric, > 5), else categorical
    n_base <= small_limit
        continuous   ks         largest CDF gap; drift when asymptotic p < 0.05
        binary       z          |pooled two-proportion z|; drift when two-sided p < 0.05
        categorical  chisquare  current counts vs baseline shares; drift when p < 0.05
                                or a current value is unseen in the baseline
    n_base > small_limit
        continuous   wasserstein   area between CDFs / baseline population sd (>= 0.001);
                                   drift at >= 0.1
        otherwise    jensenshannon sqrt of the divergence (natural log); drift at >= 0.1

p-values come from the one row per column through a small vectorised
function (Spark SQL has no erf or incomplete gamma).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shiftlens.operators.profile import long_form
from shiftlens.operators.ranking import running_sums

P_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
SMALL_LIMIT = 1000
MIN_SD = 0.001


def _kolmogorov_sf(lam: float) -> float:
    """P(K > lam) for the Kolmogorov distribution (asymptotic two-sample KS)."""
    if lam <= 0:
        return 1.0
    if lam < 1.18:
        s = sum(math.exp(-((2 * j - 1) ** 2) * math.pi**2 / (8 * lam * lam)) for j in range(1, 8))
        return min(1.0, max(0.0, 1.0 - math.sqrt(2 * math.pi) / lam * s))
    s = sum((-1) ** (j - 1) * math.exp(-2 * j * j * lam * lam) for j in range(1, 101))
    return min(1.0, max(0.0, 2.0 * s))


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) (series or continued fraction)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        ap, total, term = a, 1.0 / a, 1.0 / a
        for _ in range(1000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    b = x + 1 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def p_value(method: str, stat: float, n_base: float, n_cur: float, dof: float) -> float | None:
    if stat is None or (isinstance(stat, float) and math.isnan(stat)):
        return None
    if method == "ks":
        lam = stat * math.sqrt(n_base * n_cur / (n_base + n_cur))
        return _kolmogorov_sf(lam)
    if method == "z":
        return math.erfc(abs(stat) / math.sqrt(2.0))
    if method == "chisquare":
        if dof is None or dof < 1:
            return 1.0
        return _gamma_q(dof / 2.0, stat / 2.0)
    return None


@F.pandas_udf(DoubleType())
def _p_value_udf(method: pd.Series, stat: pd.Series, nb: pd.Series, nc: pd.Series, dof: pd.Series) -> pd.Series:
    out = [
        p_value(m, None if pd.isna(s) else float(s), float(b), float(c), None if pd.isna(d) else float(d))
        for m, s, b, c, d in zip(method, stat, nb, nc, dof)
    ]
    return pd.Series(np.array([np.nan if v is None else v for v in out], dtype="float64"))


def value_counts(base: DataFrame, cur: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, nb, nc): per-value counts of each side, missing values dropped."""
    b = long_form(base, columns).withColumn("_side", F.lit(0))
    c = long_form(cur, columns).withColumn("_side", F.lit(1))
    rows = b.unionByName(c).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return rows.groupBy("feature", "value").agg(
        F.count_if(F.col("_side") == 0).alias("nb"), F.count_if(F.col("_side") == 1).alias("nc")
    ).withColumnRenamed("feature", "column")


def all_statistics(base: DataFrame, cur: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every candidate statistic per column, whatever test its kind would pick.

    Columns: column, n_base, n_cur, k_base (distinct baseline values), ks,
    wasserstein (scaled by the baseline population sd, at least 0.001), chi2,
    unseen (current values absent from the baseline), z (absolute pooled
    two-proportion z of the largest baseline value), js (Jensen-Shannon
    distance, natural log).
    """
    vc = value_counts(base, cur, columns)
    sd = (
        long_form(base, columns)
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy(F.col("feature").alias("column"))
        .agg(F.stddev_pop("value").alias("sd"))
    )
    cum = running_sums(vc, "value", ["nb", "nc"], ["column"])
    tot = vc.groupBy("column").agg(
        F.sum("nb").alias("n_base"),
        F.sum("nc").alias("n_cur"),
        F.count_if(F.col("nb") > 0).alias("k_base"),
        F.max(F.when(F.col("nb") > 0, F.col("value"))).alias("_v1"),
    )
    # one row per column: bounded by the column list, so it is broadcast
    j = cum.join(F.broadcast(tot), "column")
    # a side without values gives null statistics, not a division by zero
    nb, nc = F.nullif(F.col("n_base"), F.lit(0)), F.nullif(F.col("n_cur"), F.lit(0))
    fb, fc = F.col("cum_nb") / nb, F.col("cum_nc") / nc
    fb_prev = (F.col("cum_nb") - F.col("nb")) / nb
    fc_prev = (F.col("cum_nc") - F.col("nc")) / nc
    p, q = F.col("nb") / nb, F.col("nc") / nc
    m = (p + q) / 2
    expected = nc * F.col("nb") / nb
    stats = j.groupBy("column").agg(
        F.max(F.abs(fb - fc)).alias("ks"),
        F.sum(
            F.when(F.col("prev_value").isNotNull(), F.abs(fb_prev - fc_prev) * (F.col("value") - F.col("prev_value")))
        ).alias("area"),
        F.sum(F.when(F.col("nb") > 0, (F.col("nc") - expected) * (F.col("nc") - expected) / expected)).alias("chi2"),
        F.count_if((F.col("nb") == 0) & (F.col("nc") > 0)).alias("unseen"),
        F.sum(
            F.when(p > 0, 0.5 * p * F.ln(p / m)).otherwise(0.0) + F.when(q > 0, 0.5 * q * F.ln(q / m)).otherwise(0.0)
        ).alias("js"),
        F.sum(F.when(F.col("value") == F.col("_v1"), F.col("nb")).otherwise(0)).alias("x1"),
        F.sum(F.when(F.col("value") == F.col("_v1"), F.col("nc")).otherwise(0)).alias("x2"),
    )
    s = F.broadcast(tot).join(stats, "column").join(sd, "column", "left")
    p1 = F.col("x1") / nb
    p2 = F.col("x2") / nc
    pooled = (F.col("x1") + F.col("x2")) / (nb + nc)
    se = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / nb + F.lit(1.0) / nc))
    return s.select(
        "column",
        "n_base",
        "n_cur",
        "k_base",
        "ks",
        (F.col("area") / F.greatest(F.coalesce(F.col("sd"), F.lit(0.0)), F.lit(MIN_SD))).alias("wasserstein"),
        F.coalesce(F.col("chi2"), F.lit(0.0)).alias("chi2"),
        "unseen",
        F.when(se > 0, F.abs(p1 - p2) / se).otherwise(F.lit(0.0)).alias("z"),
        F.sqrt(F.greatest(F.col("js"), F.lit(0.0))).alias("js"),
    )


def column_tests(
    base: DataFrame,
    cur: DataFrame,
    columns: Sequence[str],
    small_limit: int = SMALL_LIMIT,
    p_threshold: float = P_THRESHOLD,
    distance_threshold: float = DISTANCE_THRESHOLD,
) -> DataFrame:
    """One row per column: column, kind, method, n_base, n_cur, statistic, threshold, drifted.

    A column with no values left on one side has a null statistic and is not drifted.
    """
    listed = base.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    s = listed.join(all_statistics(base, cur, columns), "column", "left").fillna(0, ["n_base", "n_cur", "k_base"])
    s = s.withColumn(
        "kind", F.when(F.col("k_base") == 2, "binary").when(F.col("k_base") > 5, "continuous").otherwise("categorical")
    )
    nb, nc = F.col("n_base"), F.col("n_cur")
    small = nb <= small_limit
    method = (
        F.when(small & (F.col("kind") == "continuous"), "ks")
        .when(small & (F.col("kind") == "binary"), "z")
        .when(small, "chisquare")
        .when(F.col("kind") == "continuous", "wasserstein")
        .otherwise("jensenshannon")
    )
    s = s.withColumn("method", method)
    stat = (
        F.when(F.col("method") == "ks", F.col("ks"))
        .when(F.col("method") == "z", F.col("z"))
        .when(F.col("method") == "chisquare", F.col("chi2"))
        .when(F.col("method") == "wasserstein", F.col("wasserstein"))
        .otherwise(F.col("js"))
    )
    empty = (F.coalesce(nb, F.lit(0)) == 0) | (F.coalesce(nc, F.lit(0)) == 0)
    s = s.withColumn("statistic", F.when(~empty, stat))
    is_p = F.col("method").isin("ks", "z", "chisquare")
    s = s.withColumn("threshold", F.when(is_p, F.lit(p_threshold)).otherwise(F.lit(distance_threshold)))
    known = F.coalesce(F.col("statistic"), F.lit(0.0))
    sizes = [F.greatest(n, F.lit(1)).cast("double") for n in (nb, nc, F.col("k_base") - 1)]
    pv = _p_value_udf(F.col("method"), known, *sizes)
    s = s.withColumn("_p", F.when(is_p & ~empty, pv))
    drifted = (
        F.when(empty, F.lit(False))
        .when(F.col("method") == "chisquare", (F.col("_p") < p_threshold) | (F.col("unseen") > 0))
        .when(is_p, F.col("_p") < p_threshold)
        .otherwise(F.col("statistic") >= distance_threshold)
    )
    return s.select(
        "column",
        "kind",
        "method",
        F.col("n_base").cast("long"),
        F.col("n_cur").cast("long"),
        "statistic",
        "threshold",
        F.coalesce(drifted, F.lit(False)).alias("drifted"),
    )


def dataset_verdict(report: DataFrame, share: float = 0.5) -> DataFrame:
    """One row: n_columns, n_drifted, drift_share, dataset_drift (share of drifted >= ``share``).

    A missing verdict stops the job rather than counting as not drifted.
    """
    agg = report.agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.count_if(F.col("drifted")).cast("int").alias("n_drifted"),
        F.count_if(F.col("drifted").isNull()).alias("_no_verdict"),
    )
    ds = F.when(F.col("n_columns") > 0, F.col("n_drifted") / F.col("n_columns"))
    verdict = F.when(
        F.col("_no_verdict") > 0, F.raise_error(F.lit("a tested column has no drift verdict")).cast("boolean")
    ).otherwise(F.coalesce(ds >= F.lit(share), F.lit(False)))
    return agg.select("n_columns", "n_drifted", ds.alias("drift_share"), verdict.alias("dataset_drift"))


def with_dataset_verdict(report: DataFrame, share: float = 0.5) -> DataFrame:
    """Add n_drifted and dataset_drifted to every row of a column report.

    The report has one row per tested column, so the table-wide window runs
    over a handful of rows.
    """
    from pyspark.sql import Window

    w = Window.partitionBy()
    n = F.count(F.lit(1)).over(w)
    nd = F.count_if(F.col("drifted")).over(w)
    missing = F.count_if(F.col("drifted").isNull()).over(w)
    verdict = F.when(missing > 0, F.raise_error(F.lit("a tested column has no drift verdict")).cast("boolean")).otherwise(
        (nd / n) >= F.lit(share)
    )
    return report.withColumn("n_drifted", nd.cast("int")).withColumn("dataset_drifted", verdict)

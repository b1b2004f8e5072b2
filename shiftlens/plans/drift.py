"""Batch drift jobs over a folder of input tables.

Each function takes a session and the folder holding the ``<table>.parquet``
inputs and returns the job's result as a DataFrame.  The baseline is
``baseline_rows`` (one row per ``row_id``; its copies are dropped) and the
current batch ``current_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.operators import prepare, psi as psi_ops
from shiftlens.operators.profile import (
    approx_quantile_edges,
    equal_width_edges,
    exact_quantile_edges,
    long_form,
)
from shiftlens.operators.ranking import number_rows
from shiftlens.session import cut_lineage, run_dir, use_utc
from shiftlens.sources.tables import FEATURES5, read_once, read_table, table_path

BINS = 10
METHODS = ("equal_width", "quantile")


def load_pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Baseline (once per row_id), current batch, and the feature columns both have."""
    use_utc(spark)
    base = read_once(spark, data_dir, "baseline_rows")
    cur = read_table(spark, data_dir, "current_rows")
    return base, cur, prepare.shared_features(base, cur)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and status of every shared feature, by equal-width bins and by quantile bins."""
    base, cur, feats = load_pair(spark, data_dir)
    parts = [
        psi_ops.psi(base, cur, feats, method=m, bins=BINS).select(
            F.lit(m).alias("method"), "feature", "n_base", "n_cur", "psi", "status", "status_code"
        )
        for m in METHODS
    ]
    return parts[0].unionByName(parts[1])


def overall_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the feature PSIs per method, and the status of that mean."""
    return psi_ops.overall(feature_drift(spark, data_dir), ["method"]).select(
        "method", "n_features", "mean_psi", "status", "status_code"
    )


def equal_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the baseline's equal-width profile as a table and return it."""
    use_utc(spark)
    base = read_once(spark, data_dir, "baseline_rows")
    base_long = long_form(base, FEATURES5)
    edges = equal_width_edges(base_long, bins=BINS)
    prof = psi_ops.profile_bins(base_long, edges, max_buckets=BINS).select(
        "feature", "bin", "lower", "upper", "count", "share", F.col("n").cast("long"), F.col("n_dropped").cast("long")
    )
    path = f"{run_dir(spark, 'equal_width_profile')}/profile"
    prof.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bin_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current counts on the baseline's equal-width bins, both shares and each PSI term."""
    base, cur, feats = load_pair(spark, data_dir)
    base_long, cur_long = long_form(base, feats), long_form(cur, feats)
    edges = equal_width_edges(base_long, bins=BINS)
    base_bins = psi_ops.profile_bins(base_long, edges, max_buckets=BINS)
    cur_counts = psi_ops.bin_counts(cur_long, edges, max_buckets=BINS)
    return psi_ops.compare_bins(base_bins, cur_counts).select(
        "feature", "bin", "base_count", "base_share", "cur_count", "cur_share", "term"
    )


def psi_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur, feats = load_pair(spark, data_dir)
    return psi_ops.psi(base, cur, feats, "equal_width", bins=BINS).select("feature", "n_base", "n_cur", "psi")


def _edges_text(col: str = "edges"):
    return F.when(F.col(col).isNull(), F.lit("[]")).otherwise(F.to_json(F.col(col)))


def quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated deciles of each feature, repeated edges removed."""
    use_utc(spark)
    base = read_once(spark, data_dir, "baseline_rows")
    edges = exact_quantile_edges(long_form(base, FEATURES5), buckets=BINS)
    return edges.where(F.col("n") > 0).select(
        "feature",
        _edges_text().alias("edges"),
        "n_buckets",
        (F.col("n_buckets") < BINS).alias("reduced"),
    )


def psi_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur, feats = load_pair(spark, data_dir)
    return psi_ops.psi(base, cur, feats, "quantile", bins=BINS).select("feature", "n_buckets", "n_base", "n_cur", "psi")


def approx_quantile_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile PSI on approximate deciles (rank error at most 1e-4), for baselines of any size."""
    base, cur, feats = load_pair(spark, data_dir)
    base_long, cur_long = long_form(base, feats), long_form(cur, feats)
    edges = approx_quantile_edges(base_long, buckets=BINS)
    base_bins = psi_ops.profile_bins(base_long, edges, max_buckets=BINS)
    cur_counts = psi_ops.bin_counts(cur_long, edges, max_buckets=BINS)
    scores = psi_ops.psi_per_feature(edges, base_bins, cur_counts, method="quantile")
    return scores.join(edges.select("feature", _edges_text().alias("edges")), "feature").select(
        "feature", "edges", "n_buckets", "n_cur", "psi"
    )


def rank_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-frequency rank buckets of feature1, ties broken by row_id."""
    use_utc(spark)
    base = read_once(spark, data_dir, "baseline_rows")
    vals = base.where(F.col("feature1").isNotNull() & ~F.isnan("feature1")).select(
        "row_id", F.col("feature1").alias("value")
    )
    ranked = number_rows(vals, ["value", "row_id"], name="rank", count_name="n")
    b = F.when(
        F.col("n") == 1, F.lit(0)
    ).otherwise(
        F.greatest(
            # ceil((r - 1) * B / (n - 1)) - 1 in integer arithmetic
            F.expr(f"((rank - 1) * {BINS} + n - 2) div (n - 1)") - 1,
            F.lit(0),
        )
    )
    return ranked.select(
        "row_id", "value", "rank", b.cast("int").alias("bucket")
    )


def psi_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur, feats = load_pair(spark, data_dir)
    return psi_ops.psi_rank(base, cur, feats, BINS)


def psi_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PSI of each feature against the fixed baseline profile."""
    base, cur, feats = load_pair(spark, data_dir)
    base_long = long_form(base, feats)
    edges = cut_lineage(equal_width_edges(base_long, bins=BINS))
    base_bins = cut_lineage(psi_ops.profile_bins(base_long, edges, max_buckets=BINS))
    return daily_psi(edges, base_bins, long_form(cur, feats, ["batch_date"]), "batch_date")


def daily_psi(edges: DataFrame, base_bins: DataFrame, cur_long: DataFrame, period: str) -> DataFrame:
    """PSI per (period, feature) of grouped current rows against one ungrouped profile."""
    joined = cur_long.join(F.broadcast(edges.select("feature", "edges", "n_buckets")), "feature")
    from shiftlens.operators.profile import bin_of

    counts = joined.groupBy(period, "feature", bin_of(F.col("value"), F.col("edges"), F.col("n_buckets"), BINS).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    from shiftlens.operators.windows import score_groups

    return score_groups(base_bins, counts, [period])


def psi_by_source_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each producer key's current rows against that key's own baseline."""
    base, cur, feats = load_pair(spark, data_dir)
    out = psi_ops.psi(base, cur, feats, "equal_width", by=["source_key"], bins=BINS)
    return out.select("source_key", "feature", "n_base", "n_cur", "psi", "status")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "current_rows")


def shift_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.inject_shift(_current(spark, data_dir), {"feature1": 50.0, "feature2": 100.0})


def replace_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.inject_replace(_current(spark, data_dir), "feature2", "uniform", seed=42)


def noise_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.inject_noise(_current(spark, data_dir), ["feature1", "feature2", "feature3", "feature4"], 0.5, 0.5, seed=42)


def common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    base, cur = (spark.read.parquet(table_path(data_dir, t)) for t in ("baseline_rows", "current_rows"))
    rows = prepare.column_types(base, cur)  # the files' own schemas
    return spark.createDataFrame(rows, "column string, position int, base_type string, current_type string")


def feature_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    base = prepare.select_features(read_once(spark, data_dir, "baseline_rows"), "feature", "target", keep=["row_id"])
    feats = prepare.feature_columns(base)
    return long_form(base, feats, ["row_id", "target"]).select("row_id", "feature", "value", "target")


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    b = prepare.missing_counts(read_table(spark, data_dir, "baseline_rows"), "baseline_rows")
    c = prepare.missing_counts(read_table(spark, data_dir, "current_rows"), "current_rows")
    return b.unionByName(c)


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return prepare.drop_incomplete(read_table(spark, data_dir, "baseline_rows"))


# Reference SQL (DuckDB, tables as views under their names): the same answers
# written as plain queries, used by the tests to check the Spark jobs.

PSI_EQUAL_WIDTH_SQL = """
WITH base AS (SELECT DISTINCT ON (row_id) * FROM baseline_rows),
bl AS (
  UNPIVOT (SELECT feature1, feature2, feature3, feature4 FROM base)
  ON feature1, feature2, feature3, feature4 INTO NAME feature VALUE value
),
stats AS (
  SELECT feature, count(*) AS n, min(value) AS lo0, max(value) AS hi0
  FROM bl WHERE isfinite(value) GROUP BY feature
),
edges AS (
  SELECT feature, n,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM stats
),
cur AS (
  UNPIVOT (SELECT feature1, feature2, feature3, feature4 FROM current_rows)
  ON feature1, feature2, feature3, feature4 INTO NAME feature VALUE value
),
binned AS (
  SELECT 0 AS side, b.feature, b.value, e.lo, e.hi FROM bl b JOIN edges e USING (feature) WHERE isfinite(b.value)
  UNION ALL
  SELECT 1 AS side, c.feature, c.value, e.lo, e.hi FROM cur c JOIN edges e USING (feature)
),
counted AS (
  SELECT side, feature,
         list_sum(list_transform(range(1, 10), lambda i: CASE WHEN value >= i * ((hi - lo) / 10.0) + lo THEN 1 ELSE 0 END)) AS bin,
         count(*) AS cnt
  FROM binned WHERE isfinite(value) AND value >= lo AND value <= hi
  GROUP BY ALL
),
grid AS (SELECT feature, n, range AS bin FROM edges, range(10)),
n_cur AS (SELECT count(*) AS n_cur FROM current_rows),
terms AS (
  SELECT g.feature, g.n,
         coalesce(b.cnt, 0) / g.n AS p,
         coalesce(c.cnt, 0) / (SELECT n_cur FROM n_cur) AS q
  FROM grid g
  LEFT JOIN counted b ON b.side = 0 AND b.feature = g.feature AND b.bin = g.bin
  LEFT JOIN counted c ON c.side = 1 AND c.feature = g.feature AND c.bin = g.bin
)
SELECT feature, any_value(n) AS n_base, (SELECT n_cur FROM n_cur) AS n_cur,
       sum((p - q) * ln((p + 1e-6) / (q + 1e-6))) AS psi
FROM terms GROUP BY feature
"""

MISSING_VALUE_COUNTS_SQL = """
WITH b AS (
  SELECT 'baseline_rows' AS table_name, count(*) AS n_rows,
         count(*) FILTER (WHERE row_id IS NULL) AS row_id,
         count(*) FILTER (WHERE source_key IS NULL) AS source_key,
         count(*) FILTER (WHERE captured_at IS NULL) AS captured_at,
         count(*) FILTER (WHERE feature1 IS NULL OR isnan(feature1)) AS feature1,
         count(*) FILTER (WHERE feature2 IS NULL OR isnan(feature2)) AS feature2,
         count(*) FILTER (WHERE feature3 IS NULL OR isnan(feature3)) AS feature3,
         count(*) FILTER (WHERE feature4 IS NULL OR isnan(feature4)) AS feature4,
         count(*) FILTER (WHERE feature5 IS NULL OR isnan(feature5)) AS feature5,
         count(*) FILTER (WHERE target IS NULL) AS target
  FROM baseline_rows
),
c AS (
  SELECT 'current_rows' AS table_name, count(*) AS n_rows,
         count(*) FILTER (WHERE row_id IS NULL) AS row_id,
         count(*) FILTER (WHERE source_key IS NULL) AS source_key,
         count(*) FILTER (WHERE batch_date IS NULL) AS batch_date,
         count(*) FILTER (WHERE captured_at IS NULL) AS captured_at,
         count(*) FILTER (WHERE feature1 IS NULL OR isnan(feature1)) AS feature1,
         count(*) FILTER (WHERE feature2 IS NULL OR isnan(feature2)) AS feature2,
         count(*) FILTER (WHERE feature3 IS NULL OR isnan(feature3)) AS feature3,
         count(*) FILTER (WHERE feature4 IS NULL OR isnan(feature4)) AS feature4,
         count(*) FILTER (WHERE feature6 IS NULL OR isnan(feature6)) AS feature6,
         count(*) FILTER (WHERE target IS NULL) AS target
  FROM current_rows
),
lb AS (UNPIVOT b ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME "column" VALUE n_missing),
lc AS (UNPIVOT c ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME "column" VALUE n_missing),
l AS (SELECT * FROM lb UNION ALL SELECT * FROM lc)
SELECT table_name, "column", n_rows, n_missing FROM l
UNION ALL
SELECT table_name, '*' AS "column", any_value(n_rows), sum(n_missing) FROM l GROUP BY table_name
"""

COMPLETE_ROWS_SQL = """
SELECT * FROM baseline_rows
WHERE row_id IS NOT NULL AND source_key IS NOT NULL AND captured_at IS NOT NULL
  AND feature1 IS NOT NULL AND NOT isnan(feature1) AND feature2 IS NOT NULL AND NOT isnan(feature2)
  AND feature3 IS NOT NULL AND NOT isnan(feature3) AND feature4 IS NOT NULL AND NOT isnan(feature4)
  AND feature5 IS NOT NULL AND NOT isnan(feature5) AND target IS NOT NULL
"""

RANK_BUCKETS_SQL = """
WITH base AS (SELECT DISTINCT ON (row_id) * FROM baseline_rows),
v AS (SELECT row_id, feature1 AS value FROM base WHERE feature1 IS NOT NULL AND NOT isnan(feature1)),
r AS (SELECT row_id, value, row_number() OVER (ORDER BY value, row_id) AS rank, count(*) OVER () AS n FROM v)
SELECT row_id, value, rank,
       CASE WHEN n = 1 THEN 0 ELSE greatest(((rank - 1) * 10 + n - 2) // (n - 1) - 1, 0) END::INT AS bucket
FROM r
"""

FEATURE_LONG_FORM_SQL = """
WITH base AS (SELECT DISTINCT ON (row_id) * FROM baseline_rows)
SELECT row_id, feature, value, target
FROM (SELECT row_id, target, feature1, feature2, feature3, feature4, feature5 FROM base)
UNPIVOT INCLUDE NULLS (value FOR feature IN (feature1, feature2, feature3, feature4, feature5))
"""

PSI_TIMELINE_SQL = """
WITH base AS (SELECT DISTINCT ON (row_id) * FROM baseline_rows),
bl AS (
  UNPIVOT (SELECT feature1, feature2, feature3, feature4 FROM base)
  ON feature1, feature2, feature3, feature4 INTO NAME feature VALUE value
),
stats AS (
  SELECT feature, count(*) AS n, min(value) AS lo0, max(value) AS hi0
  FROM bl WHERE isfinite(value) GROUP BY feature
),
edges AS (
  SELECT feature, n,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM stats
),
bin_of AS (
  SELECT 0 AS side, NULL::DATE AS batch_date, b.feature, b.value, e.lo, e.hi FROM bl b JOIN edges e USING (feature)
  UNION ALL
  SELECT 1, c.batch_date, c.feature, c.value, e.lo, e.hi
  FROM (
    SELECT * FROM (SELECT batch_date, feature1, feature2, feature3, feature4 FROM current_rows)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (feature1, feature2, feature3, feature4))
  ) c
  JOIN edges e USING (feature)
),
counted AS (
  SELECT side, batch_date, feature,
         list_sum(list_transform(range(1, 10), lambda i: CASE WHEN value >= i * ((hi - lo) / 10.0) + lo THEN 1 ELSE 0 END)) AS bin,
         count(*) AS cnt
  FROM bin_of WHERE isfinite(value) AND value >= lo AND value <= hi
  GROUP BY ALL
),
days AS (
  SELECT batch_date, feature, count(*) AS n_cur
  FROM (SELECT batch_date, feature1, feature2, feature3, feature4 FROM current_rows)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (feature1, feature2, feature3, feature4))
  GROUP BY ALL
),
terms AS (
  SELECT d.batch_date, d.feature, d.n_cur,
         coalesce(b.cnt, 0) / e.n AS p, coalesce(c.cnt, 0) / d.n_cur AS q
  FROM days d JOIN edges e USING (feature) CROSS JOIN range(10) g(bin)
  LEFT JOIN counted b ON b.side = 0 AND b.feature = d.feature AND b.bin = g.bin
  LEFT JOIN counted c ON c.side = 1 AND c.batch_date = d.batch_date AND c.feature = d.feature AND c.bin = g.bin
),
scored AS (
  SELECT batch_date, feature, any_value(n_cur) AS n_cur, sum((p - q) * ln((p + 1e-6) / (q + 1e-6))) AS psi
  FROM terms GROUP BY batch_date, feature
)
SELECT batch_date, feature, n_cur, psi,
       CASE WHEN psi IS NULL THEN NULL WHEN psi < 0.1 THEN 'No Drift' WHEN psi < 0.25 THEN 'Possible Drift'
            ELSE 'Likely Drift' END AS status
FROM scored
"""

"""Metric and alert jobs: operational records, scraped samples, rules and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.operators import alerts as A
from shiftlens.operators import metrics as M
from shiftlens.session import cut_lineage, use_utc
from shiftlens.sources.tables import read_table


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return M.metric_observations(read_table(spark, data_dir, "ops_records"))


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return M.prepare_samples(read_table(spark, data_dir, "metric_samples"))


def prepared_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples deduplicated and keyed once, written to the shared checkpoint folder.

    Rule evaluation reads the samples once per rule shape; writing them once
    keeps the label parsing and deduplication out of every branch.
    """
    return cut_lineage(samples(spark, data_dir))


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_specs")


def metric_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations(spark, data_dir)


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.counter_totals(observations(spark, data_dir))


def gauge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.gauge_latest(observations(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.duration_histogram(observations(spark, data_dir))


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metrics_summary(observations(spark, data_dir))


def sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest drift PSI value per series at each 15 s step within a 5 minute lookback."""
    out = M.sample_series(samples(spark, data_dir), "drift_detection_psi_score")
    return out.select("labels", "step_ts", "value")


def _counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.counter_increase(samples(spark, data_dir).where(F.col("metric").endswith("_total")), 300)


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counters(spark, data_dir).select("metric", "labels", "sample_ts", "increase")


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counters(spark, data_dir).select("metric", "labels", "sample_ts", "rate")


def instant_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU busy share per instance from the idle counters' instant rates."""
    s = samples(spark, data_dir).where(
        (F.col("metric") == "node_cpu_seconds_total") & (F.col("_lm").getItem("mode") == "idle")
    )
    r = M.instant_rates(s).where(F.col("irate").isNotNull())
    g = r.groupBy(F.col("_lm").getItem("instance").alias("instance"), "sample_ts").agg(
        F.count(F.lit(1)).cast("int").alias("n_series"), F.avg("irate").alias("avg_irate")
    )
    return g.withColumn("busy_pct", F.lit(100.0) - F.lit(100.0) * F.col("avg_irate"))


def histogram_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.histogram_quantile(samples(spark, data_dir), 0.95)


def series_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.series_ratio(samples(spark, data_dir), "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes")


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.threshold_breaches(samples(spark, data_dir), rules(spark, data_dir))


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = A.sustained_alerts(samples(spark, data_dir), rules(spark, data_dir))
    return out.select("rule_name", "labels", "severity", "active_at", "fired_at", "resolved_at")


def stalled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.stalled_series(samples(spark, data_dir), rules(spark, data_dir))


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rule_alerts(prepared_samples(spark, data_dir), rules(spark, data_dir))


def _firing(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sustained_alerts(samples(spark, data_dir), rules(spark, data_dir)).where(F.col("fired_at").isNotNull())


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = A.route_alerts(_firing(spark, data_dir), read_table(spark, data_dir, "alert_routes"))
    return routed.select("rule_name", "labels", "fired_at", "receiver")


def inhibit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.inhibit_alerts(_firing(spark, data_dir)).select("rule_name", "labels", "fired_at", "resolved_at")


def group_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    routes = read_table(spark, data_dir, "alert_routes")
    routed = A.route_alerts(_firing(spark, data_dir), routes)
    return A.group_notifications(routed, routes)


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule's firing episodes, inhibited, routed, grouped and scheduled."""
    routes = read_table(spark, data_dir, "alert_routes")
    firing = A.rule_alerts(prepared_samples(spark, data_dir), rules(spark, data_dir)).where(F.col("fired_at").isNotNull())
    # the episodes feed three more steps: materialise them once
    firing = cut_lineage(firing)
    kept = A.inhibit_alerts(firing)
    routed = A.route_alerts(kept, routes)
    return A.group_notifications(routed, routes)


# Reference SQL (DuckDB, tables as views under their names), used by the tests.
# The sample labels are stored as compact JSON with sorted keys, so equal label
# sets have equal text.

SERIES_RATIO_SQL = """
WITH s AS (SELECT DISTINCT ON (metric, labels, sample_ts) * FROM metric_samples),
l AS (SELECT labels, sample_ts, value FROM s WHERE metric = 'node_memory_MemAvailable_bytes'),
r AS (SELECT labels, sample_ts, value FROM s WHERE metric = 'node_memory_MemTotal_bytes')
SELECT l.labels, l.sample_ts, CASE WHEN r.value = 0 THEN NULL ELSE l.value / r.value END AS ratio
FROM l JOIN r USING (labels, sample_ts)
"""

THRESHOLD_BREACHES_SQL = """
WITH s0 AS (SELECT DISTINCT ON (metric, labels, sample_ts) * FROM metric_samples),
-- NaN is tested on the text form: parquet statistics omit NaN, and a plain
-- isnan filter on the scan can be folded away from them
s AS (SELECT * FROM s0 WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')),
r AS (SELECT * FROM rule_specs WHERE shape = 'gauge'),
m AS (
  SELECT r.rule_name, s.metric, s.labels, s.sample_ts, s.value, r.op, r.threshold, r.matchers
  FROM s JOIN r ON s.metric = r.metric
)
SELECT rule_name, metric, labels, sample_ts, value FROM m
WHERE coalesce(list_bool_and(list_transform(json_keys(matchers),
        lambda k: coalesce(json_extract_string(labels, '$."' || k || '"') = json_extract_string(matchers, '$."' || k || '"'), false))), true)
  AND CASE op WHEN '>' THEN value > threshold WHEN '<' THEN value < threshold WHEN '==' THEN value = threshold ELSE false END
"""

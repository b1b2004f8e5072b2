"""Model catalog jobs over the ``model_events`` log (one row per event_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.operators import catalog, psi as psi_ops
from shiftlens.operators.ranking import carry_forward
from shiftlens.session import cut_lineage, run_dir, use_utc
from shiftlens.sources import catalog_io
from shiftlens.sources.tables import FEATURES5, read_once, read_table

NEW_MODEL = "stream_rf"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_once(spark, data_dir, "model_events")


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.latest_versions(events(spark, data_dir))


def register_versions(spark: SparkSession, data_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """Next version for every catalog model and for the new model; the events are appended.

    Runs that share one ``catalog_dir`` see each other's registrations, so a
    version is given once.  Without it the run has a folder of its own.
    """
    path = f"{catalog_dir or run_dir(spark, 'register_versions')}/model_events"
    ev = catalog_io.with_appended(events(spark, data_dir), path)
    names = ev.select("model_name").unionByName(spark.range(1).select(F.lit(NEW_MODEL).alias("model_name")))
    out = cut_lineage(catalog.register_versions(ev, names))  # not to be numbered again after the append
    catalog_io.append_registrations(out, path)
    return out


def model_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.model_state(events(spark, data_dir))


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.model_history(events(spark, data_dir))


def model_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model event messages, published to a folder and returned."""
    msgs = catalog.event_messages(events(spark, data_dir))
    path = f"{run_dir(spark, 'model_event_feed')}/model-events"
    msgs.write.mode("overwrite").json(path)
    return spark.read.schema("event_id long, msg_key string, msg_value string").json(path)


def model_catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records written as JSON (one per version) and listed back as a table."""
    snap = catalog.catalog_snapshot(events(spark, data_dir))
    path = f"{run_dir(spark, 'model_catalog')}/catalog"
    catalog_io.write_catalog(snap, path)
    return catalog_io.read_catalog(spark, path)


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_stats(catalog.catalog_snapshot(events(spark, data_dir)))


def model_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.model_type_counts(catalog.catalog_snapshot(events(spark, data_dir)))


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.retrain_decision(events(spark, data_dir), threshold=0.1)


def model_drift_evaluation(spark: SparkSession, data_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """Score each model's latest version's features, record it and announce it.

    The PSI of each baseline feature is computed once (equal-width, 10 bins);
    features the current batch lacks get no score.  The scores are upserted
    into the catalog snapshot and a drift_evaluated event is appended per model,
    both under ``catalog_dir``, which later runs and registrations can share.
    """
    run = run_dir(spark, "model_drift_evaluation")
    folder = catalog_dir or run
    ev = catalog_io.with_appended(events(spark, data_dir), f"{folder}/model_events")
    latest = catalog.latest_versions(ev).select("model_name", F.col("latest_version").alias("version"))
    reg = (
        ev.where(F.col("event_type") == catalog.REGISTERED)
        .groupBy("model_name", "version")
        .agg(F.min_by("features", catalog.event_order()).alias("features"))
    )
    feats = latest.join(reg, ["model_name", "version"], "left").select(
        "model_name", F.explode_outer(F.from_json("features", "array<string>")).alias("feature")
    ).where(F.col("feature").isNotNull())
    base = read_once(spark, data_dir, "baseline_rows")
    cur = read_table(spark, data_dir, "current_rows")
    scorable = [f for f in FEATURES5 if f in cur.columns]
    scores = psi_ops.psi(base, cur, scorable, "equal_width").select("feature", "psi")
    out = catalog.drift_evaluation(latest, feats, scores)
    out.write.mode("overwrite").parquet(f"{run}/evaluations")
    out = spark.read.parquet(f"{run}/evaluations")
    snap = catalog.catalog_snapshot(ev)
    catalog_io.upsert_drift(snap, out, f"{folder}/catalog")
    catalog_io.append_drift_events(out, f"{folder}/model_events")
    return out


def serving_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifecycle status that each version had when it served its predictions.

    Status events and predictions are merged in time order per version, and the last status
    is carried forward to each prediction.  Before a version's first event it is
    ``not_registered``; with an unreadable event time the status is ``unknown``.
    """
    status = catalog.status_of_event()
    changes = events(spark, data_dir).where(status.isNotNull()).select(
        "model_name", "version", F.col("event_ts").alias("at"), F.lit(0).alias("served"), "event_id",
        F.lit(None).cast("double").alias("confidence"), status.alias("status"),
    )
    predictions = read_once(spark, data_dir, "predictions").select(
        "model_name", F.col("model_version").alias("version"), F.try_to_timestamp("event_time").alias("at"), F.lit(1).alias("served"),
        F.lit(None).cast("long").alias("event_id"), F.nanvl("confidence", F.lit(None)).alias("confidence"), F.lit(None).cast("string").alias("status"),
    )
    merged = changes.unionByName(predictions.where("at IS NOT NULL"))
    key = ["model_name", "version"]
    dated = carry_forward(merged, ["at", "served", "event_id"], "status", key, "status_then").where("served = 1")
    undated = predictions.where("at IS NULL").withColumn("status_then", F.lit("unknown"))
    known = dated.withColumn("status_then", F.coalesce("status_then", F.lit("not_registered")))
    return known.unionByName(undated).groupBy("model_name", F.col("version").alias("model_version"), "status_then").agg(
        F.count("*").alias("n_predictions"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.avg("confidence").alias("mean_confidence"),
    )


# Reference SQL (DuckDB, tables as views under their names), used by the tests.

SERVING_AUDIT_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM model_events),
st AS (
  SELECT model_name, version, event_ts, event_id,
         CASE event_type
           WHEN 'model_registered' THEN 'registered'
           WHEN 'model_deployed' THEN 'deployed_' || coalesce(environment, 'production')
           WHEN 'model_promoted' THEN 'promoted_' || coalesce(promotion_level, 'staging')
         END AS status
  FROM ev
),
p AS (
  SELECT DISTINCT ON (pred_id) pred_id, model_name, model_version, confidence,
         TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) AS served_at
  FROM predictions
),
j AS (
  SELECT p.pred_id, any_value(p.model_name) AS model_name, any_value(p.model_version) AS model_version,
         any_value(p.served_at) AS served_at, any_value(p.confidence) AS confidence,
         arg_max(st.status, (st.event_ts, st.event_id)) AS status
  FROM p LEFT JOIN st ON st.model_name = p.model_name AND st.version = p.model_version
       AND st.status IS NOT NULL AND st.event_ts AT TIME ZONE 'UTC' <= p.served_at
  GROUP BY p.pred_id
)
SELECT model_name, model_version,
       CASE WHEN served_at IS NULL THEN 'unknown' ELSE coalesce(status, 'not_registered') END AS status_then,
       count(*) AS n_predictions, min(served_at) AS first_at, max(served_at) AS last_at, avg(confidence) AS mean_confidence
FROM j GROUP BY ALL
"""

LATEST_VERSION_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM model_events)
SELECT model_name,
       arg_max(version, [split_part(version, '.', 1)::INT, split_part(version, '.', 2)::INT, split_part(version, '.', 3)::INT]) AS latest_version,
       count(DISTINCT version)::INT AS n_versions
FROM ev GROUP BY model_name
"""

MODEL_STATE_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM model_events),
st AS (
  SELECT model_name, version, event_ts, event_id,
         CASE event_type
           WHEN 'model_registered' THEN 'registered'
           WHEN 'model_deployed' THEN 'deployed_' || coalesce(environment, 'production')
           WHEN 'model_promoted' THEN 'promoted_' || coalesce(promotion_level, 'staging')
         END AS status
  FROM ev
)
SELECT model_name, version, arg_max({'s': status, 't': event_ts}, (event_ts, event_id)).s AS status,
       arg_max({'s': status, 't': event_ts}, (event_ts, event_id)).t AS status_ts
FROM st WHERE status IS NOT NULL GROUP BY model_name, version
"""

RETRAIN_DECISION_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM model_events),
names AS (SELECT DISTINCT model_name FROM ev),
latest AS (
  SELECT model_name, arg_max({'v': version, 'p': avg_psi}, (event_ts, event_id)) AS e
  FROM ev WHERE event_type = 'drift_evaluated' GROUP BY model_name
)
SELECT n.model_name, l.e.v AS latest_version, l.e.p AS latest_psi, coalesce(l.e.p > 0.1, false) AS retrain
FROM names n LEFT JOIN latest l USING (model_name)
"""

MODEL_TYPE_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM model_events),
versions AS (
  SELECT model_name, version,
         arg_min({'t': model_type}, (event_ts, event_id)) FILTER (WHERE event_type = 'model_registered') AS r
  FROM ev GROUP BY model_name, version
)
SELECT r.t AS model_type, count(*) AS n_versions FROM versions GROUP BY r.t
"""

CATALOG_STATS_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM model_events),
st AS (
  SELECT *, CASE event_type
           WHEN 'model_registered' THEN 'registered'
           WHEN 'model_deployed' THEN 'deployed_' || coalesce(environment, 'production')
           WHEN 'model_promoted' THEN 'promoted_' || coalesce(promotion_level, 'staging')
         END AS status
  FROM ev
),
versions AS (
  SELECT model_name, version,
         arg_min({'a': accuracy}, (event_ts, event_id)) FILTER (WHERE event_type = 'model_registered') AS r,
         arg_max({'s': status}, (event_ts, event_id)) FILTER (WHERE status IS NOT NULL) AS s
  FROM st GROUP BY model_name, version
)
SELECT count(*) AS n_versions,
       count(*) FILTER (WHERE contains(s.s, 'deployed')) AS n_deployed,
       avg(r.a) AS mean_accuracy
FROM versions
"""

"""Record-level jobs: drift logs and alerts from operational records, message
encoding for the feature and prediction topics, prediction monitoring, and
the CSV round trip of feature files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.status import NO_DRIFT, drift_status, status_code
from shiftlens.operators import windows
from shiftlens.operators.profile import bin_of, equal_width_edges, long_form
from shiftlens.operators.psi import profile_bins, psi as psi_of
from shiftlens.operators.prepare import shared_features
from shiftlens.plans.drift import daily_psi
from shiftlens.session import cut_lineage, lasting_dir, run_dir, use_utc
from shiftlens.sources import csv_io
from shiftlens.sources.drift_log import LOG_TIME, drift_log_append, log_rows
from shiftlens.sources.messages import encode_feature_messages, json_number, json_object, json_string, write_messages
from shiftlens.sources.tables import FEATURES5, file_status, read_once, read_table


def _drift_records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    ops = read_table(spark, data_dir, "ops_records").where(F.col("kind") == "drift")
    a = F.from_json("attrs", "map<string,string>")
    return ops.select(
        "record_id",
        "recorded_at",
        a.getItem("feature").alias("feature"),
        a.getItem("model_name").alias("model_name"),
        a.getItem("psi_score").alias("_psi_text"),
        a.getItem("psi_score").try_cast("double").alias("psi"),
    )


def _overall_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _drift_records(spark, data_dir)
    return d.where((F.col("feature") == "overall") & F.col("psi").isNotNull() & ~F.isnan("psi"))


def rounded4(psi: Column) -> Column:
    """Half-to-even rounding to 4 decimals of the number's shortest decimal form."""
    return F.bround(psi, 4)


def psi_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _drift_records(spark, data_dir)
    return d.select("record_id", "feature", "model_name", "psi", drift_status("psi").alias("status"), status_code("psi").alias("status_code"))


def drift_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift-log rows of overall checks, appended to the drift log table."""
    path = f"{run_dir(spark, 'drift_log')}/drift_log"
    drift_log_append(_overall_checks(spark, data_dir), path, "psi", "recorded_at", keep=("record_id",))
    return spark.read.parquet(path)


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows of drifted overall checks, handed to a notification folder."""
    d = _overall_checks(spark, data_dir).withColumn("status", drift_status("psi"))
    name = F.coalesce(F.col("model_name"), F.lit("unknown"))
    msg = F.format_string("PSI drift for %s: %s (%s)", name, F.format_string("%.4f", rounded4(F.col("psi"))), F.col("status"))
    out = d.where(F.col("status") != NO_DRIFT).select("record_id", "recorded_at", "model_name", "psi", "status", msg.alias("message"))
    out.write.mode("overwrite").parquet(f"{run_dir(spark, 'drift_alerts')}/notifications")
    return out


def psi_check_with_log(spark: SparkSession, data_dir: str, run_time=None, log_dir: str | None = None) -> DataFrame:
    """Score feature1, label it, append one drift-log row for run time T, and flag an alert.

    ``run_time`` is a timestamp (default: now).  The log row keeps T to the
    second, the PSI rounded to 4 decimals and the status of the unrounded PSI.
    Scheduled runs share one ``log_dir``: each appends its row, and the whole log
    is returned.  Without it the run starts a log of its own.
    """
    use_utc(spark)
    base = read_once(spark, data_dir, "baseline_rows")
    cur = read_table(spark, data_dir, "current_rows")
    scored = psi_of(base, cur, ["feature1"], "equal_width")
    t = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    folder = log_dir or run_dir(spark, "psi_check")
    drift_log_append(scored, f"{folder}/drift_log", "psi", t)
    logged = spark.read.parquet(f"{folder}/drift_log").withColumn(
        "alerted", F.coalesce(F.col("drift_status") != NO_DRIFT, F.lit(False))
    )
    at = F.date_format(t, LOG_TIME)
    logged.where(F.col("alerted") & (F.col("logged_at") == at)).write.mode("append").parquet(f"{folder}/alerts")
    return logged


def daily_check_log(spark: SparkSession, data_dir: str, log_dir: str | None = None, until=None) -> DataFrame:
    """Catch up the daily 09:00 drift check and return its whole log.

    A run covers the current rows captured after the run before it and up to its own time.
    The job looks for runs that have rows but no log entry, reads those runs' rows alone,
    and adds one entry each, up to the time ``until`` if given.  Every run has a folder
    of its own in the log, so a job that was cut short, or that ran twice, leaves no
    run out and none twice, and earlier entries never change.

    The log lasts in ``log_dir``.  By default it lies in the shared folder, one log for each
    ``data_dir``.
    """
    use_utc(spark)
    log = f"{log_dir or lasting_dir(spark, 'daily_check_log', data_dir)}/log"
    schema = "logged_at string, n_rows long, psi_score double, drift_status string"
    day, nine = 86_400_000_000, 9 * 3_600_000_000
    cur = read_table(spark, data_dir, "current_rows")
    cur = cur.withColumn("run", F.timestamp_micros(F.expr(f"(unix_micros(captured_at) - {nine} + {day - 1}) div {day} * {day} + {nine}")))
    runs = cur.select("run").where("run IS NOT NULL").distinct()
    if until is not None:
        runs = runs.where(F.col("run") <= F.lit(until).cast("timestamp"))
    if file_status(spark, log) is not None:
        logged = spark.read.schema(schema).parquet(log)
        runs = runs.join(logged, F.date_format("run", LOG_TIME) == F.col("logged_at"), "left_anti")
    missing = [r["run"] for r in runs.collect()]  # one value per day
    if missing:
        base = read_once(spark, data_dir, "baseline_rows")
        feats = shared_features(base, cur)
        base_long = long_form(base, feats)
        edges = cut_lineage(equal_width_edges(base_long, bins=10))
        base_bins = profile_bins(base_long, edges, max_buckets=10)
        span = F.col("captured_at").between(F.lit(min(missing)) - F.expr("INTERVAL 1 DAY"), F.lit(max(missing)))
        rows = cur.where(span & F.col("run").isin(missing))
        scores = daily_psi(edges, base_bins, long_form(rows, feats, ["run"]), "run")
        per_run = scores.groupBy("run").agg(F.max("n_cur").alias("n_rows"), F.avg("psi").alias("psi"))
        entries = log_rows(per_run, "psi", "run", keep=("n_rows",)).withColumn("run_day", F.substring("logged_at", 1, 10))
        entries.repartition("run_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(log)
    if not missing and file_status(spark, log) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log).select("logged_at", "n_rows", "psi_score", "drift_status")


def feature_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each current row as a keyed JSON feature message; counts rows sent."""
    use_utc(spark)
    cur = read_table(spark, data_dir, "current_rows")
    feats = ["feature1", "feature2", "feature3", "feature4", "feature6"]
    msgs = encode_feature_messages(cur, "source_key", feats, "target", "captured_at", "row_id")
    folder = run_dir(spark, "feature_publish")
    msgs.write.mode("overwrite").parquet(f"{folder}/messages")
    out = spark.read.parquet(f"{folder}/messages")
    counts = write_messages(out.select("msg_key", "msg_value"), f"{folder}/topic")
    if counts["sent"] != counts["attempted"]:
        raise RuntimeError(f"published {counts['sent']} of {counts['attempted']} messages")
    return out


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_once(spark, data_dir, "predictions")


def prediction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction records keyed by model, with the feature object as given."""
    p = _predictions(spark, data_dir)
    value = json_object(
        [
            ("timestamp", json_string(F.col("event_time"))),
            ("prediction", F.coalesce(F.col("prediction").cast("string"), F.lit("null"))),
            ("confidence", json_number(F.col("confidence"))),
            ("features", F.coalesce(F.col("features"), F.lit("null"))),
            ("model_version", json_string(F.col("model_version"))),
        ]
    )
    out = p.select("pred_id", F.col("model_name").alias("msg_key"), value.alias("msg_value"))
    folder = run_dir(spark, "prediction_messages")
    out.write.mode("overwrite").parquet(f"{folder}/messages")
    return spark.read.parquet(f"{folder}/messages")


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each model's scored inputs and outputs against the baseline.

    Inputs are the entries of the features object (absent entries are missing);
    the output 'prediction' is compared with the baseline target.  One
    ungrouped baseline profile is broadcast; counts are grouped by model.
    """
    p = _predictions(spark, data_dir)
    base = read_once(spark, data_dir, "baseline_rows").withColumn("prediction", F.col("target").cast("double"))
    feats = [*FEATURES5, "prediction"]
    base_long = long_form(base, feats)
    edges = cut_lineage(equal_width_edges(base_long, bins=10))
    base_bins = cut_lineage(profile_bins(base_long, edges, max_buckets=10))
    fm = F.from_json("features", "map<string,string>")
    cur = p.select(
        "model_name",
        *[fm.getItem(f).try_cast("double").alias(f) for f in FEATURES5],
        F.col("prediction").cast("double").alias("prediction"),
    )
    cur_long = long_form(cur, feats, ["model_name"])
    j = cur_long.join(F.broadcast(edges.select("feature", "edges", "n_buckets")), "feature")
    counts = j.groupBy("model_name", "feature", bin_of(F.col("value"), F.col("edges"), F.col("n_buckets"), 10).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return windows.score_groups(base_bins, counts, ["model_name"]).select("model_name", "feature", "n_cur", "psi", "status")


def confidence_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily confidence and output mix per (model, version)."""
    p = _predictions(spark, data_dir)
    day = F.to_date(F.try_to_timestamp(F.col("event_time")))
    conf = F.col("confidence")
    has = conf.isNotNull() & ~F.isnan(conf)
    g = p.groupBy("model_name", "model_version", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.count_if(has).alias("n_with_confidence"),
        F.avg(F.when(has, conf)).alias("mean_confidence"),
        F.count_if(has & (conf < 0.7)).alias("_low"),
        F.count_if(F.col("prediction") == 1).alias("_pos"),
    )
    return g.select(
        "model_name",
        "model_version",
        "day",
        F.col("n_predictions").cast("long"),
        F.col("n_with_confidence").cast("long"),
        "mean_confidence",
        F.when(F.col("n_with_confidence") > 0, F.col("_low") / F.col("n_with_confidence")).alias("low_share"),
        (F.col("_pos") / F.col("n_predictions")).alias("positive_share"),
    )


def feature_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline as CSV with a header, then read it back with inferred types."""
    use_utc(spark)
    base = read_table(spark, data_dir, "baseline_rows").select("row_id", "source_key", *FEATURES5, "target")
    path = f"{run_dir(spark, 'feature_csv')}/baseline_csv"
    csv_io.csv_write(base, path)
    back = csv_io.csv_scan(spark, path, text=["source_key"])
    types = {"row_id": "long", "source_key": "string", **{f: "double" for f in FEATURES5}, "target": "int"}
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


# Reference SQL (DuckDB, tables as views under their names), used by the tests.

PSI_STATUS_LABELS_SQL = """
WITH d AS (
  SELECT record_id, json_extract_string(attrs, '$.feature') AS feature,
         json_extract_string(attrs, '$.model_name') AS model_name,
         TRY_CAST(json_extract_string(attrs, '$.psi_score') AS DOUBLE) AS psi
  FROM ops_records WHERE kind = 'drift'
)
SELECT record_id, feature, model_name, psi,
       CASE WHEN psi IS NULL OR isnan(psi) THEN NULL WHEN psi < 0.1 THEN 'No Drift'
            WHEN psi < 0.25 THEN 'Possible Drift' ELSE 'Likely Drift' END AS status,
       CASE WHEN psi IS NULL OR isnan(psi) THEN -1 WHEN psi < 0.1 THEN 0
            WHEN psi < 0.25 THEN 1 ELSE 2 END AS status_code
FROM d
"""

CONFIDENCE_BY_VERSION_SQL = """
WITH p AS (SELECT DISTINCT ON (pred_id) * FROM predictions),
t AS (
  SELECT *, CAST(TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) AS DATE) AS day FROM p
)
SELECT model_name, model_version, day,
       count(*) AS n_predictions,
       count(*) FILTER (WHERE confidence IS NOT NULL AND NOT isnan(confidence)) AS n_with_confidence,
       avg(confidence) FILTER (WHERE confidence IS NOT NULL AND NOT isnan(confidence)) AS mean_confidence,
       (count(*) FILTER (WHERE confidence < 0.7)) / nullif(count(*) FILTER (WHERE confidence IS NOT NULL AND NOT isnan(confidence)), 0) AS low_share,
       (count(*) FILTER (WHERE prediction = 1)) / count(*) AS positive_share
FROM t GROUP BY ALL
"""

DRIFT_LOG_ROWS_SQL = """
WITH d AS (
  SELECT record_id, recorded_at,
         json_extract_string(attrs, '$.feature') AS feature,
         TRY_CAST(json_extract_string(attrs, '$.psi_score') AS DOUBLE) AS psi
  FROM ops_records WHERE kind = 'drift'
)
SELECT record_id,
       strftime(recorded_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS logged_at,
       round_even(CAST(CAST(psi AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS psi_score,
       CASE WHEN psi < 0.1 THEN 'No Drift' WHEN psi < 0.25 THEN 'Possible Drift' ELSE 'Likely Drift' END AS drift_status
FROM d WHERE feature = 'overall' AND psi IS NOT NULL AND NOT isnan(psi)
"""

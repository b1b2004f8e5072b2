"""Declared schemas of the monitoring service's input tables, and their readers.

Every table is read with its schema declared, so a file with a drifted or
missing column fails loudly instead of being inferred differently.  Readers
take the folder holding ``<name>.parquet`` as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEATURES5 = ["feature1", "feature2", "feature3", "feature4", "feature5"]

SCHEMAS: dict[str, str] = {
    "feature_messages": (
        "topic string, msg_partition int, msg_offset long, msg_key binary, "
        "msg_value binary, msg_ts timestamp"
    ),
    "baseline_rows": (
        "row_id long, source_key string, captured_at timestamp, feature1 double, "
        "feature2 double, feature3 double, feature4 double, feature5 double, target int"
    ),
    "current_rows": (
        "row_id long, source_key string, batch_date date, captured_at timestamp, "
        "feature1 double, feature2 double, feature3 double, feature4 double, "
        "feature6 double, target int"
    ),
    "predictions": (
        "pred_id long, model_name string, model_version string, event_time string, "
        "prediction int, confidence double, features string, source_key string"
    ),
    "model_events": (
        "event_id long, event_type string, event_ts timestamp, model_name string, "
        "version string, model_type string, accuracy double, deployment_status string, "
        "drift_score double, environment string, promotion_level string, avg_psi double, "
        "overall_status string, feature_results string, features string, "
        "hyperparameters string, model_path string, run_id string, training_date string"
    ),
    "metric_samples": "metric string, labels string, sample_ts timestamp, value double",
    "slow_samples": "metric string, labels string, sample_ts timestamp, value double",
    "ops_records": "record_id long, recorded_at timestamp, kind string, attrs string",
    "consumer_offsets": (
        "group_id string, topic string, msg_partition int, committed_offset long, "
        "committed_at timestamp"
    ),
    "rule_specs": (
        "rule_name string, shape string, metric string, metric2 string, matchers string, "
        "op string, threshold double, quantile double, range_s int, hold_s int, "
        "severity string, team string, summary string"
    ),
    "alert_routes": (
        "route_order int, matchers string, receiver string, continue_matching boolean, "
        "is_default boolean, group_by string, group_wait_s int, group_interval_s int, "
        "repeat_interval_s int"
    ),
}

# Columns whose equal values identify copies of one record (redeliveries, repeats).
RECORD_KEYS: dict[str, list[str]] = {
    "feature_messages": ["topic", "msg_partition", "msg_offset"],
    "baseline_rows": ["row_id"],
    "predictions": ["pred_id"],
    "model_events": ["event_id"],
    "metric_samples": ["metric", "labels", "sample_ts"],
    "slow_samples": ["metric", "labels", "sample_ts"],
    "consumer_offsets": ["group_id", "topic", "msg_partition", "committed_at"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_once(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table keeping one row per record key (copies are identical rows).

    ``dropDuplicates`` on the key hash-partitions on it, with a partial
    aggregate before the shuffle, so a repeated record costs one map-side row.
    """
    df = read_table(spark, data_dir, name)
    keys = RECORD_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder, or None if there is none."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def is_dir(spark: SparkSession, path: str) -> bool:
    status = file_status(spark, path)
    return status is not None and status.isDirectory()


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """What changes when a table is written again: its place, length and modification time."""
    status = file_status(spark, table_path(data_dir, name))
    return (str(status.getPath()), status.getLen(), status.getModificationTime())

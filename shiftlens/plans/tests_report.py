"""Column-by-column drift reports and the table-level verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.operators import prepare, stattests
from shiftlens.session import run_dir, use_utc
from shiftlens.sources.tables import read_once, read_table

REPORT_COLUMNS = ["feature1", "feature2", "feature3", "feature4", "target"]
NOT_COMPARED = ("row_id", "source_key", "captured_at")


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_once(spark, data_dir, "baseline_rows"), read_table(spark, data_dir, "current_rows")


def column_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur = _pair(spark, data_dir)
    return stattests.column_tests(base, cur, REPORT_COLUMNS)


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return stattests.dataset_verdict(column_drift_report(spark, data_dir))


def drift_sensitivity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift feature1 by 100 and replace feature2 by far uniform draws, then test every column."""
    base, cur = _pair(spark, data_dir)
    altered = prepare.inject_shift(cur, {"feature1": 100.0})
    altered = prepare.inject_replace(altered, "feature2", "uniform", seed=42, low=1000.0, high=2000.0)
    report = stattests.column_tests(base, altered, REPORT_COLUMNS)
    return stattests.with_dataset_verdict(report).select("column", "method", "statistic", "drifted", "dataset_drifted")


def batch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily batch job: test the shared columns, write the report, record the verdict.

    Both tables are read with declared schemas; only the columns both have are
    compared, in baseline order, leaving out identifiers and capture times.
    """
    base, cur = _pair(spark, data_dir)
    base, cur = prepare.align_columns(base, cur, exclude=NOT_COMPARED)
    report = stattests.with_dataset_verdict(stattests.column_tests(base, cur, base.columns))
    out = run_dir(spark, "batch_drift_report")
    report.write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    verdict = report.groupBy().agg(
        F.first("n_drifted").alias("n_drifted"), F.first("dataset_drifted").alias("dataset_drifted")
    )
    verdict.write.mode("overwrite").parquet(f"{out}/verdict")
    return report.select("column", "method", "statistic", "threshold", "drifted", "n_drifted", "dataset_drifted")

"""Drift-log rows: time to the second, PSI rounded half-to-even on its shortest decimal form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shiftlens.plans.records import rounded4


def test_alert_text_has_four_decimals(spark):
    df = spark.createDataFrame([(0.183,), (1.23456,)], "psi double")
    got = [r.t for r in df.select(F.format_string("%.4f", rounded4(F.col("psi"))).alias("t")).collect()]
    assert got == ["0.1830", "1.2346"]

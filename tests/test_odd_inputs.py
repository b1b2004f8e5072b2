"""Inputs that once went wrong: constant features, malformed messages, late deliveries, empty columns."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shiftlens.operators.profile import equal_width_edges, long_form
from shiftlens.operators.stattests import column_tests
from shiftlens.plans import drift, records
from shiftlens.operators.psi import psi as psi_of
from shiftlens.sources import csv_io
from shiftlens.sources.messages import decode_messages, json_string, reject_messages
from shiftlens.sources.tables import SCHEMAS

START = datetime(2026, 9, 1)


def _messages(spark, values, first=0, at=START):
    """Made-up records of one partition, a second apart."""
    rows = [("t", 0, first + k, b"k", v, at + timedelta(seconds=k)) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["feature_messages"])


def test_constant_baseline_is_widened_on_both_sides(spark):
    base = spark.createDataFrame([(3.0,), (3.0,)], "feature1 double")
    cur = spark.createDataFrame([(3.2,)], "feature1 double")
    edges = equal_width_edges(long_form(base, ["feature1"])).first()["edges"]
    assert (edges[0], edges[-1]) == (2.5, 3.5)
    # all of the baseline in one bin, all of the current rows in another, empty shares counting as 1e-6
    assert psi_of(base, cur, ["feature1"], "equal_width").first()["psi"] == pytest.approx(
        2 * (1 - 1e-6) * math.log(1e6), rel=1e-3
    )


def test_only_one_complete_json_object_is_accepted(spark):
    good = [b'{"feature1": 1}', b'{"feature1": 1}\n', b' {"target": 3000000000}', b'{"feature1": "1d"}']
    # made-up malformed values
    bad = [b"{'feature1': 1}", b'{"a": 1} {"b": 2}', b'{"a": 1} x}', b"[1]", b"null", b"", b'{"a": 1', b"{} {}"]
    msgs = _messages(spark, good + bad)
    rows = {r["msg_offset"]: r for r in decode_messages(msgs).collect()}
    assert sorted(rows) == [0, 1, 2, 3]
    assert rows[1]["feature1"] == 1.0
    assert rows[2]["target"] is None and rows[3]["feature1"] is None
    assert reject_messages(msgs).count() == len(bad)


def test_json_string_keeps_line_separators(spark):
    text = 'a b"\n'
    df = spark.createDataFrame([(text,)], "s string").select(json_string(F.col("s")).alias("j"))
    assert json.loads(df.first()["j"]) == text


def test_columns_without_values_have_no_statistic(spark):
    base = spark.createDataFrame([(float(k), None, None) for k in range(20)], "a double, b double, c double")
    cur = spark.createDataFrame([(None, float(k), None) for k in range(20)], "a double, b double, c double")
    rows = {r["column"]: r for r in column_tests(base, cur, ["a", "b", "c"]).collect()}
    assert sorted(rows) == ["a", "b", "c"]
    assert all(r["statistic"] is None and r["drifted"] is False for r in rows.values())


def test_csv_keeps_text_keys(spark, tmp_path):
    keys = ["007 ", " 12", "3"]
    csv_io.csv_write(spark.createDataFrame([(k, 1.5) for k in keys], "key string, x double"), str(tmp_path / "c"))
    back = csv_io.csv_scan(spark, str(tmp_path / "c"), text=["key"])
    assert sorted(r["key"] for r in back.collect()) == sorted(keys)
    assert dict(back.dtypes) == {"key": "string", "x": "double"}


def test_common_columns_come_from_the_files(spark, tmp_path):
    spark.range(1).selectExpr("id AS row_id", "1.0D AS feature9").write.parquet(str(tmp_path / "baseline_rows.parquet"))
    spark.range(1).selectExpr("1 AS feature9", "id AS other").write.parquet(str(tmp_path / "current_rows.parquet"))
    assert [tuple(r) for r in drift.common_columns(spark, str(tmp_path)).collect()] == [("feature9", 2, "double", "int")]


def test_scheduled_checks_share_a_log(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    for day in (1, 2):
        rows = records.psi_check_with_log(spark, sf0001, datetime(2026, 9, day, 9), log).collect()
    assert sorted(r["logged_at"] for r in rows) == ["2026-09-01 09:00:00", "2026-09-02 09:00:00"]

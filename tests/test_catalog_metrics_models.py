"""Catalog versions and lifecycle, metric series arithmetic, alert episodes, and the forest."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from shiftlens.operators import metrics as M
from shiftlens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 9, 1, 0, 0, 0)


def _events(spark, rows):
    full = []
    for i, (etype, name, version, ts, env, level) in enumerate(rows):
        full.append(
            (i, etype, T0 + dt.timedelta(seconds=ts), name, version, "rf", 0.9, "x", None, env, level, None, None, None, None, None, None, None, None)
        )
    return spark.createDataFrame(full, SCHEMAS["model_events"])


def _samples(spark, metric, labels, points):
    rows = [(metric, json.dumps(labels, separators=(",", ":"), sort_keys=True), T0 + dt.timedelta(seconds=t), float(v)) for t, v in points]
    return M.prepare_samples(spark.createDataFrame(rows, SCHEMAS["metric_samples"]))


def test_counter_increase_rate_and_irate(spark):
    s = _samples(spark, "c_total", {"job": "j", "mode": "idle"}, [(0, 10), (15, 20), (30, 5), (45, 15)])
    last = M.counter_increase(s, 300).orderBy(F.col("_us").desc()).first()
    assert last.increase == pytest.approx(25.0)
    assert last.rate == pytest.approx(25.0 / 45.0)
    ir = {r._us: r.irate for r in M.instant_rates(s).collect()}
    assert sorted(v for v in ir.values() if v is not None)[-1] == pytest.approx(10 / 15)


def test_histogram_quantile_example(spark):
    rows = []
    for le, v in (("1", 50), ("2", 100), ("+Inf", 100)):
        rows.append(("h_bucket", json.dumps({"le": le, "job": "j"}, separators=(",", ":")), T0, float(v)))
    s = M.prepare_samples(spark.createDataFrame(rows, SCHEMAS["metric_samples"]))
    r = M.histogram_quantile(s, 0.95).collect()[0]
    assert r.metric == "h" and r.labels == '{"job":"j"}'
    assert r.quantile == pytest.approx(1.9)


def _rules(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["rule_specs"])


def test_metric_observations_follow_the_catalog(spark):
    # made-up operational records
    rows = [
        (1, T0, "drift", '{"feature":"overall","model_name":"m","psi_score":"0.3","severity":"critical"}'),
        (2, T0, "drift", '{"feature":"feature1","model_name":"m","psi_score":"n/a"}'),
        (3, T0, "kafka", '{"operation":"consume","topic":"t"}'),
        (4, T0, "heartbeat", '{"note":"x"}'),
        (5, T0, "registry", '{"operation":"register","status":"success","total_models":"7","model_status":"registered"}'),
    ]
    recs = spark.createDataFrame(rows, SCHEMAS["ops_records"])
    got = {(r.record_id, r.metric): (r.mtype, r.labels, r.value) for r in M.metric_observations(recs).collect()}
    assert got[(1, "drift_detection_psi_score")] == ("gauge", '{"feature":"overall","model_name":"m"}', 0.3)
    assert got[(1, "drift_detection_alerts_total")] == ("counter", '{"model_name":"m","severity":"critical"}', 1.0)
    assert (1, "feature_drift_psi_score") not in got
    assert (2, "drift_detection_psi_score") not in got and (2, "feature_drift_psi_score") not in got
    assert got[(3, "kafka_consumer_messages_total")][1] == '{"group_id":"default","topic":"t"}'
    assert not any(k[0] == 4 for k in got)
    assert got[(5, "model_registry_total_models")] == ("gauge", '{"status":"registered"}', 7.0)
    assert got[(5, "model_registry_operations_total")][1] == '{"operation":"register","status":"success"}'

"""Message decoding, row numbering, count windows, and stream equals batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shiftlens.operators import windows as W
from shiftlens.operators.profile import equal_width_edges, long_form
from shiftlens.operators.psi import profile_bins
from shiftlens.operators.ranking import number_rows
from shiftlens.sources.messages import decode_messages, encode_feature_messages, reject_messages
from shiftlens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 9, 1, 0, 0, 0)


def _envelope(spark, values, keys=None, start=0):
    rows = []
    for i, v in enumerate(values):
        key = (keys[i] if keys else "k").encode()
        rows.append(("t", 0, start + i, key, v, T0 + dt.timedelta(seconds=start + i)))
    return spark.createDataFrame(rows, SCHEMAS["feature_messages"])


def test_decode_defaults_and_rejects(spark):
    # message values made up for the test, including deliberately corrupted ones
    vals = [
        b"{}",
        b'{"feature1": null, "target": 1}',
        b'{"feature1": NaN, "feature2": "x", "timestamp": "2026-09-02T01:02:03"}',
        b'{"feature1": 0.5, "timestamp": "2026-09-02T01:02:03.250000+02:00"}',
        b"bad",
        b"",
        b"null",
        b'{"feature1": 1.0, "tar',
        b"\xff\xfe{}",
        None,
    ]
    raw = _envelope(spark, vals)
    ok = {r.msg_offset: r for r in decode_messages(raw).collect()}
    assert ok[0].feature1 == 0.0 and ok[0].target == 0 and ok[0].event_ts == T0
    assert ok[1].feature1 is None and ok[1].target == 1
    assert ok[2].feature1 is None and ok[2].feature2 is None
    assert ok[2].event_ts == dt.datetime(2026, 9, 2, 1, 2, 3)
    assert ok[3].event_ts == dt.datetime(2026, 9, 1, 23, 2, 3, 250000)
    rej = {r.msg_offset: r.reason for r in reject_messages(raw).collect()}
    assert rej == {4: "not_object", 5: "not_object", 6: "not_object", 7: "not_object", 8: "bad_encoding", 9: "null_value"}
    assert set(ok) | set(rej) == set(range(len(vals))) and not set(ok) & set(rej)


def test_feature_messages_round_trip(spark):
    rows = [
        (1, "a", 0.1, None, float("nan"), 1e-7, 2.0, 1, T0),
        (2, None, -3.25, 4.0, 5.0, 6.0, None, None, T0 + dt.timedelta(microseconds=7)),
    ]
    df = spark.createDataFrame(
        rows, "row_id long, source_key string, feature1 double, feature2 double, feature3 double, feature4 double, feature6 double, target int, captured_at timestamp"
    )
    msgs = encode_feature_messages(df, "source_key", ["feature1", "feature2", "feature3", "feature4", "feature6"], "target", "captured_at", "row_id")
    schema = "feature1 double, feature2 double, feature3 double, feature4 double, feature6 double, target int, timestamp string"
    back = {
        r.row_id: r
        for r in msgs.select("row_id", "msg_key", F.from_json("msg_value", schema, {"allowNonNumericNumbers": "true"}).alias("v")).collect()
    }
    assert back[1].v.feature1 == 0.1 and back[1].v.feature2 is None and back[1].v.feature4 == 1e-7
    assert back[1].v.feature3 != back[1].v.feature3  # NaN
    assert back[2].msg_key is None and back[2].v.target is None
    assert back[2].v.timestamp == "2026-09-01T00:00:00.000007"


def test_number_rows_with_a_hot_group(spark):
    # one group holds most rows; numbering must still be 1..n inside each group
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string")).alias("g"),
        (F.rand(7) * 1000).alias("v"),
        "id",
    )
    out = number_rows(df, ["v", "id"], ["g"], name="seq")
    chk = out.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("seq").alias("d"), F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    for r in chk.collect():
        assert r.n == r.d == r.hi and r.lo == 1
    # order inside a group follows the keys
    pdf = out.where(F.col("g") == "hot").toPandas().sort_values("seq")
    assert pdf["v"].is_monotonic_increasing


def _seq_frame(spark, n):
    return spark.range(1, n + 1).select(
        F.col("id").alias("seq"), F.timestamp_seconds(F.col("id")).alias("msg_ts")
    )


def test_count_window_examples(spark):
    c = W.count_windows(_seq_frame(spark, 250), 1000, 100, 100).orderBy("check_no").collect()
    assert [(r.first_seq, r.last_seq) for r in c] == [(1, 100), (1, 200)]
    c = W.count_windows(_seq_frame(spark, 600), 500, 50, 100).orderBy("check_no").collect()
    assert len(c) == 11 and c[0].last_seq == 100 and (c[-1].first_seq, c[-1].last_seq) == (101, 600)


def test_windows_match_brute_force(spark):
    import random

    rnd = random.Random(5)
    n = 2345
    vals = [rnd.gauss(0, 1) for _ in range(n)]
    rows = spark.createDataFrame([(i + 1, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(vals)], "seq long, msg_ts timestamp, f double")
    base = spark.createDataFrame([(rnd.gauss(0, 1),) for _ in range(500)], "f double")
    bl = long_form(base, ["f"])
    edges = equal_width_edges(bl)
    bb = profile_bins(bl, edges)
    got = {r.check_no: r.psi for r in W.windowed_psi(rows, ["f"], edges, bb, 500, 50, 100).collect()}
    e = edges.collect()[0].edges
    shares = {r.bin: r.share for r in bb.collect()}

    def bin_of(v):
        if v < e[0] or v > e[-1]:
            return None
        return sum(1 for x in e[1:-1] if v >= x)

    import math

    for k in range(1, n // 50 + 1):
        last = k * 50
        first = max(1, last - 499)
        if last - first + 1 < 100:
            continue
        window = vals[first - 1 : last]
        cnt = [0] * 10
        for v in window:
            b = bin_of(v)
            if b is not None:
                cnt[b] += 1
        q = [c / len(window) for c in cnt]
        want = sum((shares[i] - q[i]) * math.log((shares[i] + 1e-6) / (q[i] + 1e-6)) for i in range(10))
        assert got[k] == pytest.approx(want, abs=1e-12)
    assert set(got) == {k for k in range(1, n // 50 + 1) if min(k * 50, 500) >= 100}

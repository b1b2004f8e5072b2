"""Streaming jobs over the topic dump give the same answers as their batch forms."""

from __future__ import annotations

import pytest

from shiftlens.plans import stream


def _by(rows, keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def _same(a, b, keys, cols):
    ra, rb = _by(a.collect(), keys), _by(b.collect(), keys)
    assert set(ra) == set(rb)
    for k in ra:
        for c in cols:
            x, y = ra[k][c], rb[k][c]
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or x == pytest.approx(y, abs=1e-12), (k, c)
            else:
                assert x == y, (k, c)


def test_monitor_stream_equals_batch(spark, sf0001):
    cols = ["first_seq", "last_seq", "last_msg_ts", "psi_feature1", "psi_feature5", "mean_psi", "status"]
    _same(stream.stream_drift_monitor(spark, sf0001), stream.monitor_checks(spark, sf0001), ["check_no"], cols)


def test_hourly_timeline_stream_equals_batch(spark, sf0001):
    cols = ["n_rows", "psi", "status"]
    _same(stream.stream_psi_timeline(spark, sf0001), stream.stream_psi_timeline_batch(spark, sf0001), ["window_start", "feature"], cols)


def test_event_time_stream_equals_batch(spark, sf0001):
    cols = ["n_rows", "n_late", "psi", "status"]
    _same(stream.event_time_drift(spark, sf0001), stream.event_time_drift_batch(spark, sf0001), ["window_start", "feature"], cols)


def test_keyed_windows_stream_equals_batch(spark, sf0001):
    cols = ["first_seq", "last_seq", "n_rows", "mean_psi", "status"]
    _same(stream.windowed_drift_by_key_stream(spark, sf0001), stream.windowed_drift_by_key(spark, sf0001), ["msg_key", "check_no"], cols)

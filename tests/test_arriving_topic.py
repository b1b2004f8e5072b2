"""Stream jobs over a topic that arrives in files, with redeliveries, stops and crashes."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from shiftlens.plans import stream
from shiftlens.sources.messages import decode_messages
from shiftlens.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 5, 1)
POSITION = ["topic", "msg_partition", "msg_offset"]


def _messages(n, seed=3):
    """Made-up messages over three partitions; some cannot be decoded."""
    rng, offsets, rows = random.Random(seed), [0, 0, 0], []
    for i in range(n):
        value = {f"feature{k}": rng.gauss(k, 1) for k in range(1, 6)} | {"target": i % 2, "timestamp": "2024-05-01T00:00:00Z"}
        text = rng.choice([b"ping", None, b"\xff{}", b"[1]"]) if i % 29 == 5 else json.dumps(value).encode()
        part = rng.randrange(3)
        rows.append(("t", part, offsets[part], None if i % 7 == 0 else f"k{i % 3}".encode(), text, T0 + dt.timedelta(seconds=i // 2)))
        offsets[part] += 1
    return rows


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """A small folder of tables: the whole topic, and a baseline for it."""
    folder = str(tmp_path_factory.mktemp("service"))
    spark.createDataFrame(_messages(900), SCHEMAS["feature_messages"]).coalesce(1).write.parquet(f"{folder}/feature_messages.parquet")
    rng = random.Random(9)
    base = [(i, "k", T0, *[rng.gauss(k, 1) for k in range(1, 6)], i % 2) for i in range(400)]
    spark.createDataFrame(base, SCHEMAS["baseline_rows"]).write.parquet(f"{folder}/baseline_rows.parquet")
    return folder


def _deliver(spark, rows, cuts, folder, first, last):
    """Write files ``first`` to ``last``: each holds its own rows and, once more, a few from before."""
    ends = [0, *cuts, len(rows)]
    for k in range(first, last):
        again = rows[max(0, ends[k] - 170) : max(0, ends[k] - 150)]
        spark.createDataFrame(rows[ends[k] : ends[k + 1]] + again, SCHEMAS["feature_messages"]).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("cuts, stop, at_once", [([211, 212, 640], 2, 1), ([450], 1, 2)])
def test_restarted_monitor_gives_the_checks_of_the_whole_topic(spark, data_dir, tmp_path, cuts, stop, at_once):
    cuts = [c - c % 2 for c in cuts]  # two messages share a time, and files are cut between times
    rows, folder, state = _messages(900), str(tmp_path / "topic"), str(tmp_path / "state")
    for first, last in ((0, stop), (stop, len(cuts) + 1)):
        _deliver(spark, rows, cuts, folder, first, last)
        got = stream.stream_drift_monitor(spark, data_dir, state, stream.topic_stream(spark, folder, at_once))
    got = sorted(map(tuple, got.collect()))
    want = sorted(map(tuple, stream.monitor_checks(spark, data_dir).collect()))
    assert len(got) == len(want) == 8
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[10] == w[10] and g[4:10] == pytest.approx(w[4:10], abs=1e-12)


class _Crash(Exception):
    pass


def test_message_values_keep_their_json_types(spark, tmp_path):
    texts = [
        '{"feature1": "1.5", "feature2": true, "feature3": 2, "target": 1.0, "new": {"a": 1, "a": 2}}',
        '{"feature1": NaN, "new": "x", "new": 4, "new": 5, "N\\u0065w ": [1]}',
        "{}",
        '{"feature1": 1',
    ]
    rows = [("t", 0, i, None, t.encode(), T0 + dt.timedelta(seconds=i)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMAS["feature_messages"])
    first = decode_messages(df).where("msg_offset = 0").first()
    assert (first.feature1, first.feature2, first.feature3, first.feature4, first.target) == (None, None, 2.0, 0.0, 1)
    df.write.parquet(f"{tmp_path}/feature_messages.parquet")
    spark.createDataFrame([(1.0,)], "feature1 double").write.parquet(f"{tmp_path}/baseline_rows.parquet")
    got = {(r.json_key, r.json_type): (r.n_messages, r.share, r.in_baseline) for r in stream.message_key_profile(spark, str(tmp_path)).collect()}
    third = 1 / 3
    assert got == {
        ("feature1", "string"): (1, third, True),
        ("feature1", "number"): (1, third, True),
        ("feature2", "boolean"): (1, third, False),
        ("feature3", "number"): (1, third, False),
        ("target", "number"): (1, third, False),
        ("new", "object"): (1, third, False),
        ("new", "string"): (1, third, False),
        ("new", "number"): (1, third, False),
        ("New ", "array"): (1, third, False),
    }

"""Messages are decoded without looking up each value's type again and again."""

from __future__ import annotations

from shiftlens.plans import stream
from shiftlens.sources.messages import decode_messages
from shiftlens.sources.tables import SCHEMAS


def test_types_are_looked_up_for_the_timestamp_only(spark):
    raw = spark.createDataFrame([], SCHEMAS["feature_messages"])
    plan = decode_messages(raw)._jdf.queryExecution().analyzed().toString().lower()
    assert 1 <= plan.replace("_", "").count("schemaofvariant") <= 2


def test_only_finite_json_numbers_are_numbers(spark):
    # made up for the test: one value of each kind
    kinds = {"1.5": 1.5, "-2": -2.0, "1e3": 1000.0, '"1.5"': None, "NaN": None, "-Infinity": None, "1e999": None, "true": None, "[1]": None, "null": None}
    rows = spark.createDataFrame(list(enumerate(kinds)), "msg_offset long, value string").selectExpr(
        "'t' AS topic", "0 AS msg_partition", "msg_offset", "CAST(NULL AS BINARY) AS msg_key",
        """CAST(concat('{"feature1":', value, '}') AS BINARY) AS msg_value""", "TIMESTAMP '2026-09-01' AS msg_ts",
    )
    got = {r.msg_offset: (r.feature1, r.feature2) for r in decode_messages(rows).collect()}
    assert got == {k: (v, 0.0) for k, v in enumerate(kinds.values())}


def test_numbering_carries_only_the_wanted_columns(spark, sf0001):
    assert stream.numbered(spark, sf0001, columns=()).columns == [*stream.ORDER, "seq"]


def test_each_text_is_parsed_once(spark):
    raw = spark.createDataFrame([], SCHEMAS["feature_messages"])
    plan = decode_messages(raw)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.replace("jsontostructs", "from_json").count("from_json") == 1

"""Feature messages: decoding, quarantine, encoding, and message sinks.

A message envelope has ``topic, msg_partition, msg_offset, msg_key (binary),
msg_value (binary), msg_ts``, the columns a Kafka source gives (renamed).  The
value must be UTF-8 text of one complete JSON object.  Decoding follows the
producer's conventions:

* ``feature1..feature5`` (double) and ``target`` (int): an absent key gives 0;
  an explicit null, a bare NaN or a value that is not a JSON number gives null
  (the text ``"1.5"`` too).
* ``event_ts``: the ``timestamp`` key as ISO-8601 text (zone-less means UTC);
  absent gives the broker time ``msg_ts``; unreadable text gives null.
* extra keys are ignored.

Messages that cannot be decoded go to a quarantine frame with a reason, in
this order: ``null_value``, ``bad_encoding``, ``not_object``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.sources.tables import FEATURES5

ENVELOPE = ["topic", "msg_partition", "msg_offset"]
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

_KINDS = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def kafka_envelope(df: DataFrame) -> DataFrame:
    """Rename the columns of a Kafka source to the envelope used here."""
    return df.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )


def _text(df: DataFrame) -> DataFrame:
    txt = F.col("msg_value").cast("string")
    # an object inside a value may repeat a key
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # as the only element of an array, the text cannot go on after its object unnoticed
    items = F.from_json(F.concat(F.lit("["), txt, F.lit("]")), "array<map<string,variant>>", JSON_OPTIONS)
    trimmed = F.trim(txt, F.lit(" \t\r\n"))
    looks_object = trimmed.startswith("{") & trimmed.endswith("}")
    reason = (
        F.when(F.col("msg_value").isNull(), F.lit("null_value"))
        .when(~F.expr("is_valid_utf8(cast(msg_value as string))"), F.lit("bad_encoding"))
        .when(F.col("_obj").isNull() | ~looks_object, F.lit("not_object"))
    )
    # a generated column stays where it is made, while the parser in a plain one would be
    # copied into every filter and column that refers to it
    parsed = df.select("*", F.explode(F.array(items)).alias("_items"))
    obj = F.when(F.size("_items") == 1, F.get("_items", F.lit(0)))
    return parsed.withColumn("_obj", obj).drop("_items").withColumn("_reason", reason)


def json_kind(value: Column) -> Column:
    """The JSON type of a parsed value: string, number, boolean, null, object or array."""
    name = F.schema_of_variant(value)
    kind = F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
    for written, plain in _KINDS.items():
        kind = kind.when(name == written, plain)
    return kind.otherwise("number")


def _number(obj: Column, key: str) -> Column:
    """Absent key -> 0; null, NaN, infinite or not a JSON number -> null.

    Only a finite number has a JSON text that reads as a double: text, NaN and
    infinities are quoted.  So the value's type need not be looked up.
    """
    v = F.to_json(obj.getItem(key)).try_cast("double")
    return F.when(~F.map_contains_key(obj, key), F.lit(0.0)).otherwise(v)


def _integer(obj: Column, key: str) -> Column:
    d = _number(obj, key)
    return F.when(d == F.floor(d), d.try_cast("int"))


def parse_messages(raw: DataFrame) -> DataFrame:
    """The envelope plus the parsed object and the reject reason (null when accepted).

    Parse once and derive both :func:`decode_messages` and
    :func:`reject_messages` from it (pass ``parsed=True``) when both are needed.
    """
    return _text(raw)


def decode_messages(
    raw: DataFrame, features: Sequence[str] = FEATURES5, label: str = "target", parsed: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Accepted messages as typed rows (see the module docstring), with the raw columns ``keep``."""
    t = (raw if parsed else _text(raw)).where(F.col("_reason").isNull())
    return t.select(*_typed(features, label), *keep)


def typed_messages(
    raw: DataFrame, features: Sequence[str] = FEATURES5, label: str = "target", keep: Sequence[str] = ()
) -> DataFrame:
    """All messages with the columns of :func:`decode_messages`, and those of :func:`reject_messages` for the rest.

    ``reason`` is null for accepted messages.  This takes less room than the text, so it
    can be kept where both kinds are needed.
    """
    n_bytes = F.octet_length("msg_value").cast("int").alias("n_bytes")
    return _text(raw).select(*_typed(features, label), F.col("_reason").alias("reason"), n_bytes, *keep)


def _typed(features: Sequence[str], label: str) -> list:
    obj = F.col("_obj")
    ts = obj.getItem("timestamp")
    ts_text = F.when(F.schema_of_variant(ts) == "STRING", F.try_variant_get(ts, "$", "string"))
    event_ts = F.when(~F.map_contains_key(obj, "timestamp"), F.col("msg_ts")).otherwise(
        F.try_to_timestamp(ts_text)
    )
    return [
        "topic",
        "msg_partition",
        "msg_offset",
        F.col("msg_key").cast("string").alias("msg_key"),
        "msg_ts",
        *[_number(obj, f).alias(f) for f in features],
        _integer(obj, label).alias(label),
        event_ts.alias("event_ts"),
    ]


def key_types(raw: DataFrame) -> DataFrame:
    """One row per accepted message, top-level key and JSON type of its values: ``json_key, json_type, msg_ts``.

    A key that one object repeats counts once per type.  Each message also gives one row
    with a null key, so that counts by key can be set against all messages.
    """
    parsed = _text(raw).where(F.col("_reason").isNull())

    def pair(entry: Column) -> Column:
        return F.struct(entry["key"].alias("json_key"), json_kind(entry["value"]).alias("json_type"))

    none = F.array(F.struct(F.lit(None).cast("string").alias("json_key"), F.lit(None).cast("string").alias("json_type")))
    return parsed.select("msg_ts", F.inline(F.concat(none, F.array_distinct(F.transform(F.map_entries("_obj"), pair)))))


def reject_messages(raw: DataFrame, parsed: bool = False) -> DataFrame:
    """Messages that cannot be decoded, with the reason and the value's byte length."""
    return (raw if parsed else _text(raw)).where(F.col("_reason").isNotNull()).select(
        *ENVELOPE,
        "msg_ts",
        F.col("_reason").alias("reason"),
        F.octet_length("msg_value").cast("int").alias("n_bytes"),
    )


def iso_micros(ts: Column) -> Column:
    """A timestamp as zone-less ISO text with microseconds (session zone UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def json_number(c: Column) -> Column:
    """A double as JSON number text; NaN as NaN, null as null (never omitted)."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c == F.lit(float("inf")), F.lit("Infinity"))
        .when(c == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(c.cast("double").cast("string"))
    )


def json_string(c: Column) -> Column:
    """Text as a quoted, escaped JSON string; null as null."""
    arr = F.to_json(F.array(c))
    return F.when(c.isNull(), F.lit("null")).otherwise(F.substring(arr, F.lit(2), F.length(arr) - 2))


def json_object(fields: Sequence[tuple[str, Column]]) -> Column:
    """Build JSON object text from (key, already-encoded JSON value text) pairs."""
    parts = []
    for i, (k, v) in enumerate(fields):
        prefix = ("{" if i == 0 else ",") + '"' + k + '":'
        parts.extend([F.lit(prefix), v])
    parts.append(F.lit("}"))
    return F.concat(*parts)


def encode_feature_messages(
    df: DataFrame, key: str, features: Sequence[str], label: str, ts: str, id_col: str
) -> DataFrame:
    """One keyed JSON message per row: features, label and ISO timestamp.

    Null is written as JSON null and NaN as NaN, so decoding gives back the
    row's values exactly (``to_json`` would drop nulls and truncate times).
    """
    fields = [(f, json_number(F.col(f))) for f in features]
    fields.append((label, F.when(F.col(label).isNull(), F.lit("null")).otherwise(F.col(label).cast("string"))))
    fields.append(("timestamp", json_string(iso_micros(F.col(ts)))))
    return df.select(id_col, F.col(key).alias("msg_key"), json_object(fields).alias("msg_value"))


def write_messages(df: DataFrame, path: str, fmt: str = "json", options: dict | None = None) -> dict:
    """Publish ``msg_key, msg_value`` rows to a folder (or a Kafka topic) and count them.

    Rows attempted are counted with ``observe`` during the write itself.  Rows sent
    are counted in the folder afterwards; a Kafka write only returns once the
    brokers have acknowledged every row, and raises otherwise.
    """
    from pyspark.sql import Observation

    obs = Observation("sent")
    observed = df.observe(obs, F.count(F.lit(1)).alias("attempted"))
    if fmt == "kafka":
        keyed = observed.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        keyed.write.options(**(options or {})).format("kafka").save()
    else:
        observed.write.options(**(options or {})).mode("overwrite").format(fmt).save(path)
    attempted = int(obs.get.get("attempted", 0))
    if fmt == "kafka":
        return {"attempted": attempted, "sent": attempted}
    arrived = df.sparkSession.read.schema(df.schema).options(**(options or {})).format(fmt).load(path)
    return {"attempted": attempted, "sent": arrived.count()}


def message_source(spark, fmt: str, options: dict, schema: str | None = None, path: str | None = None) -> DataFrame:
    """Subscribe to a topic as a stream from its earliest record, as envelope columns.

    ``fmt`` "kafka" uses Spark's Kafka source (``subscribe`` / bootstrap servers
    in ``options``); any file format reads a folder of topic dumps with the
    envelope ``schema``.  Progress is kept by the query's checkpoint, so a
    restart resumes after the last committed batch.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **options}
        return kafka_envelope(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.format(fmt).options(**options)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def publish_batch(rows: DataFrame, batch_id: int, path: str | None = None, options: dict | None = None) -> None:
    """Publish one micro-batch of keyed messages to a topic folder, or to Kafka without ``path``.

    In a folder the batch replaces what an earlier try of the same batch wrote, so a
    replay sends nothing twice.  Kafka can only promise at least once: with the source
    position in the columns ``topic, msg_partition, msg_offset``, it travels as headers,
    by which readers can tell a message that was sent again.
    """
    if path:
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        return
    headers = F.array(*[
        F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
        for c in ENVELOPE
        if c in rows.columns
    ])
    sent = rows.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), headers.alias("headers"))
    sent.write.format("kafka").options(**(options or {})).save()

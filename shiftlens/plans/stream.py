"""Jobs over the feature topic: decoding, count windows, windowed drift, lag.

Messages are read from ``feature_messages`` (a dump of the topic), one per
(topic, msg_partition, msg_offset): redelivered copies count once.  Accepted
messages are numbered ``seq = 1, 2, ...`` in order of msg_ts, topic,
msg_partition, msg_offset with the distributed row numbering, so neither the
global order nor a hot producer key is ever held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.functions.status import drift_status
from shiftlens.operators import windows
from shiftlens.operators.alerts import held_episodes
from shiftlens.operators.combine import one_row
from shiftlens.operators.profile import bin_of, equal_width_edges, long_form
from shiftlens.operators.psi import profile_bins
from shiftlens.operators.ranking import number_rows
from shiftlens.session import cut_lineage, run_dir, stored, use_utc
from shiftlens.sources.messages import decode_messages, key_types, message_source, reject_messages, typed_messages
from shiftlens.sources.tables import FEATURES5, RECORD_KEYS, SCHEMAS, file_status, is_dir, read_once, read_table, table_path

ORDER = ["msg_ts", "topic", "msg_partition", "msg_offset"]
BINS = 10


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_once(spark, data_dir, "feature_messages")


def decoded(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Accepted messages, once per position, with all or some of their ``columns``.

    Messages are dealt out by position before they are decoded: all tasks share the
    decoding, however few files the topic is kept in, and copies meet in one task.
    """
    use_utc(spark)
    position = RECORD_KEYS["feature_messages"]
    msgs = decode_messages(read_table(spark, data_dir, "feature_messages").repartition(*position))
    return (msgs if columns is None else msgs.select(*columns)).dropDuplicates(position)


def numbered(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = (), columns: Sequence[str] = FEATURES5
) -> DataFrame:
    """Accepted messages numbered in arrival order (per key when ``by`` is given), with some of their ``columns``.

    The numbering reads its input twice, to find the ranges and to sort by them, so the
    decoded messages are stored first.
    """
    msgs = stored(decoded(spark, data_dir, [*ORDER, *by, *columns]), "decoded_messages")
    if by:
        msgs = msgs.where(F.col(by[0]).isNotNull())
    return number_rows(msgs, ORDER, list(by), name="seq")


def baseline_profile(spark: SparkSession, data_dir: str, features=FEATURES5) -> tuple[DataFrame, DataFrame]:
    """Equal-width edges and binned shares of the baseline (once per row_id).

    The profile is computed once and stored (a few rows per feature), so every
    window, check and micro-batch scores against the same stored table.
    """
    base = read_once(spark, data_dir, "baseline_rows")
    base_long = long_form(base, list(features))
    edges = cut_lineage(equal_width_edges(base_long, bins=BINS))
    return edges, cut_lineage(profile_bins(base_long, edges, max_buckets=BINS))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages as typed rows; rejects are written to a quarantine table."""
    raw = raw_messages(spark, data_dir)
    reject_messages(raw).write.mode("overwrite").parquet(f"{run_dir(spark, 'message_decode')}/quarantine")
    return decode_messages(raw)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of undecodable messages, written as a table and read back."""
    path = f"{run_dir(spark, 'message_rejects')}/quarantine"
    reject_messages(raw_messages(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.count_windows(numbered(spark, data_dir, columns=()), size=1000, every=100, min_rows=100)


def _windowed(
    spark: SparkSession, data_dir: str, size: int, every: int, by: tuple[str, ...] = (), messages: DataFrame | None = None
) -> DataFrame:
    edges, base_bins = baseline_profile(spark, data_dir)
    if messages is None:
        messages = numbered(spark, data_dir, by)
    return windows.windowed_psi(messages, FEATURES5, edges, base_bins, size, every, 100, list(by))


def windowed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 500-message window (every 50): PSI per feature, the mean and its status."""
    w = _windowed(spark, data_dir, 500, 50)
    return w.select(
        "check_no", "feature", "first_seq", "last_seq", "psi", "mean_psi", F.col("mean_status").alias("status")
    )


def windowed_drift_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-window drift per producer key; a hot key is spread over many tasks."""
    w = _windowed(spark, data_dir, 500, 50, ("msg_key",))
    return (
        w.groupBy("msg_key", "check_no")
        .agg(
            F.first("first_seq").alias("first_seq"),
            F.first("last_seq").alias("last_seq"),
            F.first("n_cur").alias("n_rows"),
            F.first("mean_psi").alias("mean_psi"),
        )
        .withColumn("status", drift_status("mean_psi"))
        .select("msg_key", "check_no", "first_seq", "last_seq", F.col("n_rows").cast("long"), "mean_psi", "status")
    )


def monitor_checks(
    spark: SparkSession, data_dir: str, size: int = 1000, every: int = 100, messages: DataFrame | None = None
) -> DataFrame:
    """The checks of the stream monitor in batch form: one row per check, PSIs pivoted.

    ``messages`` are the numbered messages, if the caller has them already.
    """
    w = _windowed(spark, data_dir, size, every, messages=messages)
    wide = w.groupBy("check_no", "first_seq", "last_seq", "last_msg_ts", "mean_psi").pivot("feature", FEATURES5).agg(
        F.first("psi")
    )
    return wide.select(
        "check_no",
        "first_seq",
        "last_seq",
        "last_msg_ts",
        *[F.col(f).alias(f"psi_{f}") for f in FEATURES5],
        "mean_psi",
        drift_status("mean_psi").alias("status"),
    )


def drift_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks per status and the latest check's mean PSI.

    The checks are first reduced to one row per status (at most four), so the
    'latest' pick runs over that tiny table.
    """
    checks = monitor_checks(spark, data_dir)
    per = checks.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.max("check_no").alias("_last"),
        F.max_by("mean_psi", "check_no").alias("_psi"),
    )
    w = Window.partitionBy()
    latest = F.max_by("_psi", "_last").over(w)
    return per.select("status", "n_checks", latest.alias("latest_mean_psi"))


def monitor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages seen, window fill, last check and baseline size, as one row."""
    messages = numbered(spark, data_dir)
    msgs = messages.agg(F.count(F.lit(1)).alias("message_count"))
    checks = monitor_checks(spark, data_dir, messages=messages).agg(
        F.max_by("last_msg_ts", "check_no").alias("last_check_ts"),
        F.max_by("mean_psi", "check_no").alias("last_mean_psi"),
        F.max_by("status", "check_no").alias("last_status"),
    )
    base = read_once(spark, data_dir, "baseline_rows").agg(F.count(F.lit(1)).alias("baseline_size"))
    return one_row(msgs, checks, base).select(
        F.col("message_count").cast("long"),
        F.lit(1000).alias("window_size"),
        F.least(F.col("message_count"), F.lit(1000)).cast("long").alias("window_fill"),
        "last_check_ts",
        F.col("baseline_size").cast("long"),
        "last_mean_psi",
        "last_status",
    )


def progress_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.progress_marks(numbered(spark, data_dir, columns=()), every=100, size=500)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """End offset minus each group's latest committed position, per partition.

    The output is by definition every consumer group for every partition, so the
    two lists of names are crossed after all rows have been aggregated.
    """
    use_utc(spark)
    msgs = read_table(spark, data_dir, "feature_messages")
    ends = msgs.groupBy("topic", "msg_partition").agg((F.max("msg_offset") + 1).alias("end_offset"))
    offs = read_table(spark, data_dir, "consumer_offsets")
    latest = offs.groupBy("group_id", "topic", "msg_partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed_offset")
    )
    pairs = ends.crossJoin(offs.select("group_id").distinct())
    out = pairs.join(latest, ["group_id", "topic", "msg_partition"], "left")
    return out.select(
        "group_id",
        "topic",
        "msg_partition",
        F.col("end_offset").cast("long"),
        "committed_offset",
        (F.col("end_offset") - F.coalesce(F.col("committed_offset"), F.lit(0))).cast("long").alias("lag"),
    )


def hourly_counts(msgs: DataFrame, edges: DataFrame, ts: str, features=FEATURES5) -> DataFrame:
    """Bin counts per (hour of ``ts``, feature, bin) against the baseline edges."""
    lf = msgs.select(F.date_trunc("hour", F.col(ts)).alias("window_start"), *features).unpivot(
        ["window_start"], list(features), "feature", "value"
    )
    j = lf.join(F.broadcast(edges.select("feature", "edges", "n_buckets")), "feature")
    b = bin_of(F.col("value"), F.col("edges"), F.col("n_buckets"), BINS)
    return j.groupBy("window_start", "feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))


def stream_psi_timeline_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly PSI per feature on arrival time (batch form of the streaming job)."""
    edges, base_bins = baseline_profile(spark, data_dir)
    counts = hourly_counts(decoded(spark, data_dir), edges, "msg_ts")
    out = windows.score_groups(base_bins, counts, ["window_start"])
    return out.select("window_start", "feature", F.col("n_cur").alias("n_rows"), "psi", "status")


def late_flags(spark: SparkSession, data_dir: str, lateness_s: int = 3600) -> DataFrame:
    """Accepted messages with event_ts, numbered, and flagged late (see the streaming helper)."""
    from shiftlens.streaming.monitor import late_flags as flag

    msgs = cut_lineage(decode_messages(raw_messages(spark, data_dir)).where(F.col("event_ts").isNotNull()))
    return flag(msgs, lateness_s)


def event_time_drift_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly PSI by event time over on-time messages, with late messages counted per hour."""
    edges, base_bins = baseline_profile(spark, data_dir)
    flagged = late_flags(spark, data_dir)
    on_time = flagged.where(~F.col("late"))
    counts = hourly_counts(on_time, edges, "event_ts")
    scored = windows.score_groups(base_bins, counts, ["window_start"])
    late = (
        flagged.where(F.col("late"))
        .groupBy(F.date_trunc("hour", "event_ts").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_late"))
    )
    hours = scored.select("window_start").unionByName(late.select("window_start")).distinct()
    # every hour that holds a message gets a row per feature
    grid = hours.select("window_start", F.explode(F.array(*[F.lit(f) for f in FEATURES5])).alias("feature"))
    out = (
        grid.join(scored, ["window_start", "feature"], "left")
        .join(late, "window_start", "left")
        .select(
            "window_start",
            "feature",
            F.coalesce(F.col("n_cur"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.col("n_late"), F.lit(0)).cast("long").alias("n_late"),
            "psi",
        )
    )
    return out.withColumn("status", drift_status("psi"))


# ---------------------------------------------------------------- streaming jobs


ANY_ORDER_FILES = 64  # files in one micro-batch of jobs whose result does not depend on the order


def topic_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A topic dump (one file, or a folder that files arrive in) as a stream from its earliest record.

    Files are taken in order of their modification times, ``max_files`` in one micro-batch.
    """
    use_utc(spark)
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    if not is_dir(spark, path):
        path, _, name = path.rpartition("/")
        options["pathGlobFilter"] = name
    return message_source(spark, "parquet", options, SCHEMAS["feature_messages"], path)


def _stream_source(spark: SparkSession, data_dir: str, messages: DataFrame | None, max_files: int | None = None) -> DataFrame:
    """``messages`` if given (such as a Kafka subscription), else the topic dump of ``data_dir``."""
    use_utc(spark)
    return messages if messages is not None else topic_stream(spark, table_path(data_dir, "feature_messages"), max_files)


def lasting_profile(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The baseline profile kept in ``folder``: made by the first run, only read by later ones."""
    paths = [f"{folder}/profile/edges", f"{folder}/profile/bins"]
    if file_status(spark, f"{paths[1]}/_SUCCESS") is None:
        for frame, path in zip(baseline_profile(spark, data_dir), paths):
            frame.write.mode("overwrite").parquet(path)
    return tuple(spark.read.parquet(p) for p in paths)


def run_count_monitor(
    spark: SparkSession,
    data_dir: str,
    size: int,
    every: int,
    by: tuple[str, ...] = (),
    state_dir: str | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Run the count-window monitor as a stream over all available messages; return all its checks.

    ``state_dir`` keeps the baseline profile, the windows, the checks and the place in the
    topic.  A later run with the same folder goes on from there.  Without it the run
    starts from the earliest message in a folder of its own.
    """
    from shiftlens.streaming.monitor import CountWindowMonitor, run_available

    out = state_dir or run_dir(spark, "count_monitor")
    source = _stream_source(spark, data_dir, messages)
    edges, base_bins = lasting_profile(spark, data_dir, out)
    mon = CountWindowMonitor(out, edges, base_bins, size, every, 100, by)
    run_available(source, mon.process, f"{out}/checkpoint", prepare=mon.prepare)
    return mon.checks(spark)


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Every 100 messages, PSI of the last 1,000 against the baseline, computed as a stream.

    The checks of each micro-batch are appended to the monitor's drift log
    (one folder per batch id); this returns the whole log, one row per check.
    With a ``state_dir`` the monitor can be stopped and run again over what has arrived
    since; no check is lost, repeated or changed.  ``messages`` can be any stream of
    message envelopes, such as a Kafka subscription; by default it is the topic dump.
    """
    w = run_count_monitor(spark, data_dir, 1000, 100, (), state_dir, messages)
    wide = w.groupBy("check_no", "first_seq", "last_seq", "last_msg_ts", "mean_psi").pivot("feature", FEATURES5).agg(
        F.first("psi")
    )
    return wide.select(
        F.col("check_no").cast("long"),
        "first_seq",
        "last_seq",
        "last_msg_ts",
        *[F.col(f).alias(f"psi_{f}") for f in FEATURES5],
        "mean_psi",
        drift_status("mean_psi").alias("status"),
    )


def windowed_drift_by_key_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Per-key count windows (500 every 50) kept as stream state across micro-batches and runs."""
    w = run_count_monitor(spark, data_dir, 500, 50, ("msg_key",), state_dir, messages)
    return (
        w.groupBy("msg_key", "check_no")
        .agg(
            F.first("first_seq").alias("first_seq"),
            F.first("last_seq").alias("last_seq"),
            F.first("n_rows").alias("n_rows"),
            F.first("mean_psi").alias("mean_psi"),
        )
        .withColumn("status", drift_status("mean_psi"))
        .select("msg_key", F.col("check_no").cast("long"), "first_seq", "last_seq", F.col("n_rows").cast("long"), "mean_psi", "status")
    )


def stream_psi_timeline(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Hourly PSI per feature on arrival time, counted by a stream (resumed from ``state_dir``) and scored on the sums."""
    from shiftlens.streaming.monitor import HourlyCounts, run_available

    out = state_dir or run_dir(spark, "stream_psi_timeline")
    edges, base_bins = lasting_profile(spark, data_dir, out)
    job = HourlyCounts(out, edges, "msg_ts")
    run_available(_stream_source(spark, data_dir, messages, ANY_ORDER_FILES), job.process, f"{out}/checkpoint")
    scored = windows.score_groups(base_bins, job.totals(spark), ["window_start"])
    return scored.select("window_start", "feature", F.col("n_cur").alias("n_rows"), "psi", "status")


def event_time_drift(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Hourly PSI by event time of on-time messages; late messages kept aside and counted."""
    from shiftlens.streaming.monitor import EventTimeCounts, run_available

    out = state_dir or run_dir(spark, "event_time_drift")
    edges, base_bins = lasting_profile(spark, data_dir, out)
    job = EventTimeCounts(out, edges, 3600)
    run_available(_stream_source(spark, data_dir, messages), job.process, f"{out}/checkpoint")
    scored = windows.score_groups(base_bins, job.totals(spark), ["window_start"])
    late = job.late_totals(spark)
    hours = scored.select("window_start").unionByName(late.select("window_start")).distinct()
    grid = hours.select("window_start", F.explode(F.array(*[F.lit(f) for f in FEATURES5])).alias("feature"))
    res = (
        grid.join(scored, ["window_start", "feature"], "left")
        .join(late, "window_start", "left")
        .select(
            "window_start",
            "feature",
            F.coalesce(F.col("n_cur"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.col("n_late"), F.lit(0)).cast("long").alias("n_late"),
            "psi",
        )
    )
    return res.withColumn("status", drift_status("psi"))


def score_feature_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Score every decoded message with the trained forest, as a stream with an exactly-once sink.

    A later run with the same ``state_dir`` scores what has arrived since.
    """
    from shiftlens.plans.models import FEATURES, fitted_model
    from shiftlens.operators.models import score
    from shiftlens.streaming.monitor import run_available

    model = fitted_model(spark, data_dir)  # loaded once for the whole stream
    out = state_dir or run_dir(spark, "score_feature_stream")

    def features(batch: DataFrame) -> DataFrame:  # null for messages that cannot be decoded
        known = [F.when(F.col("reason").isNull(), F.col(f)).alias(f) for f in FEATURES]
        return typed_messages(batch, FEATURES).select(*RECORD_KEYS["feature_messages"], *known)

    def write_scores(batch: DataFrame, batch_id: int) -> None:
        scored = score(model, batch.dropna(subset=FEATURES)).select("topic", "msg_partition", "msg_offset", "prediction", "confidence")
        scored.write.mode("overwrite").parquet(f"{out}/scores/batch={batch_id}")

    run_available(_stream_source(spark, data_dir, messages, ANY_ORDER_FILES), write_scores, f"{out}/checkpoint", prepare=features)
    return spark.read.schema(
        "topic string, msg_partition int, msg_offset long, prediction int, confidence double"
    ).parquet(f"{out}/scores")


def clean_topic_relay(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Relay the topic to a clean topic and a dead-letter topic; report counts per source partition.

    A later run with the same ``state_dir`` relays what has arrived since.
    """
    from shiftlens.streaming.monitor import run_available
    from shiftlens.streaming.relay import TopicRelay

    out = state_dir or run_dir(spark, "clean_topic_relay")
    relay = TopicRelay(out)
    run_available(_stream_source(spark, data_dir, messages, ANY_ORDER_FILES), relay.process, f"{out}/checkpoint", once=False)
    return relay.report(spark)


def message_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level key in the accepted messages with its JSON types, spread and time span.

    Keys come from the messages themselves, so a new one shows up by itself.
    """
    baseline = spark.read.parquet(table_path(data_dir, "baseline_rows")).columns
    seen = key_types(raw_messages(spark, data_dir))
    # the number of messages travels as a row without a key, so messages are read once
    per = seen.groupBy("json_key", "json_type").agg(
        F.count("*").alias("n_messages"), F.min("msg_ts").alias("first_msg_ts"), F.max("msg_ts").alias("last_msg_ts")
    )
    per = cut_lineage(per)
    total = per.where("json_key IS NULL").agg(F.max("n_messages")).first()[0]
    return per.where("json_key IS NOT NULL").select(
        "json_key",
        "json_type",
        "n_messages",
        (F.col("n_messages") / F.lit(total)).alias("share"),
        "first_msg_ts",
        "last_msg_ts",
        F.col("json_key").isin(baseline).alias("in_baseline"),
    )


def check_metrics(checks: DataFrame) -> DataFrame:
    """The scores of stream checks as metric samples, each holding from its check to the next.

    ``metric, label, feature, check_no, sample_ts, value``: the mean PSI of a check, and the
    PSI of each feature; ``label`` names the label that carries the feature.
    """
    scores = [("drift_detection_psi_score", "feature", "overall", "mean_psi")]
    scores += [("feature_drift_psi_score", "feature_name", f, f"psi_{f}") for f in FEATURES5]
    samples = [
        F.struct(F.lit(m).alias("metric"), F.lit(k).alias("label"), F.lit(f).alias("feature"), F.col(c).alias("value"))
        for m, k, f, c in scores
    ]
    return checks.select("check_no", F.col("last_msg_ts").alias("sample_ts"), F.inline(F.array(*samples)))


def drift_incidents(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Alert episodes of the stream monitor's own checks under the drift rules.

    The checks' scores are published as metric samples and the episodes as a table, both
    under ``state_dir`` (by default a folder of this run).
    """
    out = state_dir or run_dir(spark, "drift_incidents")
    check_metrics(stream_drift_monitor(spark, data_dir, f"{out}/monitor")).write.mode("overwrite").parquet(f"{out}/samples")
    episodes = held_episodes(spark.read.parquet(f"{out}/samples"), read_table(spark, data_dir, "rule_specs"))
    episodes.write.mode("overwrite").parquet(f"{out}/incidents")
    return spark.read.parquet(f"{out}/incidents")


# Reference SQL (DuckDB, tables as views under their names), used by the tests.

CONSUMER_LAG_SQL = """
WITH ends AS (
  SELECT topic, msg_partition, max(msg_offset) + 1 AS end_offset FROM feature_messages GROUP BY ALL
),
groups AS (SELECT DISTINCT group_id FROM consumer_offsets),
latest AS (
  SELECT group_id, topic, msg_partition,
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM consumer_offsets GROUP BY ALL
)
SELECT g.group_id, e.topic, e.msg_partition, e.end_offset, l.committed_offset,
       e.end_offset - coalesce(l.committed_offset, 0) AS lag
FROM ends e CROSS JOIN groups g
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = e.topic AND l.msg_partition = e.msg_partition
"""

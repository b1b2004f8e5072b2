"""Metric time series as DataFrames: observations, totals, lookups, ranges, rates.

A series is a metric name plus its labels; labels are compared as sets of
entries, so they are kept as canonical compact JSON text with sorted keys.
Times are handled as epoch microseconds (``_us``) so grid arithmetic is exact.

Grid lookups ("latest value within the lookback at each 15 s step") and
trailing ranges ("samples in (t - range, t]") are built by expanding each
sample to the grid steps it can affect (at most lookback / step of them) and
aggregating per (series, step).  No series is held whole by one task; only
the pair deltas of counters use a per-series window (lag), whose size is
bounded by scrape rate times retention.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

US = 1_000_000
STEP_S = 15
LOOKBACK_S = 300

LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0]
DURATION_BOUNDS = [1.0, 5.0, 15.0, 30.0, 60.0, 120.0, 300.0, 600.0, 1800.0]
# Histogram bucket bounds by metric (then +Inf for all).
HISTOGRAM_BOUNDS = {
    "kafka_message_latency_seconds": LATENCY_BOUNDS,
    "model_prediction_latency_seconds": LATENCY_BOUNDS,
    "prefect_flow_duration_seconds": DURATION_BOUNDS,
    "pipeline_stage_duration_seconds": DURATION_BOUNDS,
}


def label_map(labels: Column | str) -> Column:
    c = F.col(labels) if isinstance(labels, str) else labels
    return F.from_json(c, "map<string,string>")


def canonical_labels(m: Column) -> Column:
    """Compact JSON object text of a label map, keys sorted."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))


def labels_json(pairs: Sequence[tuple[str, Column]]) -> Column:
    """Compact JSON text of the given (name, value) labels, keys sorted; null values become ''."""
    items = sorted(pairs, key=lambda kv: kv[0])
    args = []
    for k, v in items:
        args.extend([F.lit(k), F.coalesce(v, F.lit(""))])
    return F.to_json(F.create_map(*args))


# ---------------------------------------------------------------- observations


def _num(attrs: Column, key: str) -> Column:
    return attrs.getItem(key).try_cast("double")


def metric_observations(records: DataFrame) -> DataFrame:
    """Expand operational records into labelled counter (c), gauge (g) and histogram (h) rows.

    Output: record_id, recorded_at, metric, mtype, labels, value.  An absent or
    unreadable number drops only the observation that needs it.
    """
    a = F.from_json(F.col("attrs"), "map<string,string>")
    one = F.lit(1.0)

    def at(key: str) -> Column:
        return a.getItem(key)

    def obs(metric: str, mtype: str, labels: Column, value: Column, present: Column = F.lit(True)) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            F.lit(mtype).alias("mtype"),
            labels.alias("labels"),
            value.cast("double").alias("value"),
            (present & value.isNotNull()).alias("present"),
        )

    kind = F.col("kind")
    op = at("operation")
    kafka = F.array(
        obs("kafka_producer_messages_total", "counter", labels_json([("topic", at("topic")), ("status", at("status"))]), one, op == "produce"),
        obs(
            "kafka_consumer_messages_total",
            "counter",
            labels_json([("topic", at("topic")), ("group_id", F.coalesce(at("group_id"), F.lit("default")))]),
            one,
            op == "consume",
        ),
        obs("kafka_message_latency_seconds", "histogram", labels_json([("topic", at("topic")), ("operation", op)]), _num(a, "latency")),
    )
    feat = at("feature")
    drift = F.array(
        obs("drift_detection_psi_score", "gauge", labels_json([("feature", feat), ("model_name", at("model_name"))]), _num(a, "psi_score")),
        obs(
            "feature_drift_psi_score",
            "gauge",
            labels_json([("feature_name", feat), ("model_name", at("model_name"))]),
            _num(a, "psi_score"),
            F.coalesce(feat != "overall", F.lit(True)),
        ),
        obs(
            "drift_detection_alerts_total",
            "counter",
            labels_json([("severity", at("severity")), ("model_name", at("model_name"))]),
            one,
            at("severity").isNotNull(),
        ),
    )
    mv = [("model_name", at("model_name")), ("version", at("version"))]
    model = F.array(
        obs("model_accuracy", "gauge", labels_json(mv), _num(a, "accuracy")),
        obs("model_confidence_score", "gauge", labels_json(mv), _num(a, "confidence")),
        obs("model_prediction_latency_seconds", "histogram", labels_json(mv), _num(a, "latency")),
        obs("model_predictions_total", "counter", labels_json(mv + [("status", at("status"))]), one),
    )
    flow = F.array(
        obs("prefect_flow_runs_total", "counter", labels_json([("flow_name", at("flow_name")), ("status", at("status"))]), one),
        obs("prefect_flow_duration_seconds", "histogram", labels_json([("flow_name", at("flow_name"))]), _num(a, "duration")),
    )
    pipeline = F.array(
        obs(
            "pipeline_stage_duration_seconds",
            "histogram",
            labels_json([("stage_name", at("stage_name")), ("pipeline_name", at("pipeline_name"))]),
            _num(a, "duration"),
        )
    )
    registry = F.array(
        obs("model_registry_operations_total", "counter", labels_json([("operation", op), ("status", at("status"))]), one),
        obs("model_registry_total_models", "gauge", labels_json([("status", at("model_status"))]), _num(a, "total_models")),
    )
    quality = F.array(
        obs("data_quality_score", "gauge", labels_json([("dataset", at("dataset")), ("metric", at("metric"))]), _num(a, "score"))
    )
    impact = F.array(
        obs("business_impact_score", "gauge", labels_json([("metric", at("metric")), ("model_name", at("model_name"))]), _num(a, "score"))
    )
    arr = (
        F.when(kind == "kafka", kafka)
        .when(kind == "drift", drift)
        .when(kind == "model", model)
        .when(kind == "flow", flow)
        .when(kind == "pipeline", pipeline)
        .when(kind == "registry", registry)
        .when(kind == "data_quality", quality)
        .when(kind == "business_impact", impact)
    )
    return (
        records.select("record_id", "recorded_at", F.inline_outer(arr))
        .where(F.col("present"))
        .select("record_id", "recorded_at", "metric", "mtype", "labels", "value")
    )


def counter_totals(obs: DataFrame) -> DataFrame:
    return (
        obs.where(F.col("mtype") == "counter")
        .groupBy("metric", "labels")
        .agg(F.sum("value").alias("total"), F.max("recorded_at").alias("last_recorded_at"))
    )


def gauge_latest(obs: DataFrame) -> DataFrame:
    g = obs.where(F.col("mtype") == "gauge").groupBy("metric", "labels").agg(
        F.max_by(F.struct("value", "recorded_at"), F.struct("recorded_at", "record_id")).alias("_l")
    )
    return g.select("metric", "labels", "_l.value", "_l.recorded_at")


def duration_histogram(obs: DataFrame) -> DataFrame:
    """Cumulative buckets per series: one aggregate pass, buckets counted by position."""
    h = obs.where(F.col("mtype") == "histogram")
    width = max(len(b) for b in HISTOGRAM_BOUNDS.values())
    bounds = F.lit(None).cast("array<double>")
    for metric, b in HISTOGRAM_BOUNDS.items():
        bounds = F.when(F.col("metric") == metric, F.array(*[F.lit(x) for x in b])).otherwise(bounds)
    h = h.withColumn("_bounds", bounds).where(F.col("_bounds").isNotNull())
    aggs = [
        F.count_if(F.col("value") <= F.try_element_at("_bounds", F.lit(i + 1))).alias(f"_b{i}") for i in range(width)
    ]
    g = h.groupBy("metric", "labels").agg(
        F.first("_bounds").alias("_bounds"),
        F.sum("value").alias("sum"),
        F.count(F.lit(1)).alias("count"),
        *aggs,
    )
    entries = [
        F.struct(F.try_element_at("_bounds", F.lit(i + 1)).alias("le"), F.col(f"_b{i}").alias("bucket_count"))
        for i in range(width)
    ] + [F.struct(F.lit(float("inf")).alias("le"), F.col("count").alias("bucket_count"))]
    out = g.select("metric", "labels", "sum", "count", F.inline(F.array(*entries))).where(F.col("le").isNotNull())
    return out.select(
        "metric",
        "labels",
        "le",
        F.col("bucket_count").cast("long"),
        "sum",
        F.col("count").cast("long"),
        (F.col("sum") / F.col("count")).alias("mean"),
    )


def metrics_summary(obs: DataFrame) -> DataFrame:
    """Twelve headline values in one aggregate; a metric without observations gives 0."""
    m = F.col("metric")
    order = F.struct("recorded_at", "record_id")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(m == name, F.col("value"))), F.lit(0.0))

    def latest(name: str) -> Column:
        return F.coalesce(F.max_by("value", F.when(m == name, order)), F.lit(0.0))

    def mean(name: str) -> Column:
        return F.coalesce(F.avg(F.when(m == name, F.col("value"))), F.lit(0.0))

    return obs.agg(
        total("kafka_producer_messages_total").alias("producer_messages"),
        total("kafka_consumer_messages_total").alias("consumer_messages"),
        mean("kafka_message_latency_seconds").alias("avg_kafka_latency"),
        latest("drift_detection_psi_score").alias("current_psi"),
        total("drift_detection_alerts_total").alias("drift_alerts"),
        latest("model_accuracy").alias("accuracy"),
        latest("model_confidence_score").alias("confidence"),
        total("model_predictions_total").alias("predictions"),
        total("prefect_flow_runs_total").alias("flow_runs"),
        mean("prefect_flow_duration_seconds").alias("avg_flow_duration"),
        latest("model_registry_total_models").alias("total_models"),
        total("model_registry_operations_total").alias("registry_operations"),
    )


# ---------------------------------------------------------------- samples


def prepare_samples(samples: DataFrame) -> DataFrame:
    """Exact repeats once; add the label map, canonical labels and epoch micros."""
    s = samples.dropDuplicates(["metric", "labels", "sample_ts"])
    lm = label_map("labels")
    return s.withColumn("_lm", lm).withColumn("_key", canonical_labels(lm)).withColumn("_us", F.unix_micros("sample_ts"))


def _steps(start_us: Column, end_excl_us: Column, step_s: int) -> Column:
    """Grid steps (multiples of ``step_s``) t with start <= t < end, as an array of micros."""
    step = step_s * US
    first = F.ceil(start_us / F.lit(step)).cast("long") * F.lit(step)
    last = end_excl_us - F.lit(1)
    return F.when(last >= first, F.sequence(first, last, F.lit(step).cast("long")))


def grid_lookup(samples: DataFrame, keys: Sequence[str], step_s: int = STEP_S, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Latest sample per (keys..., step) within (t - lookback, t]; NaN values give no row.

    A sample is laid out only on the steps before the next one, so each step of a
    series is made once.  Output: keys..., step_us, value, sample_us.
    """
    following = F.lead("_us").over(Window.partitionBy(*keys).orderBy("_us", "value"))
    until = F.least(F.col("_us") + F.lit(lookback_s * US), F.col("_next_us"))
    return (
        samples.select(*keys, "_us", "value")
        .withColumn("_next_us", following)
        .where(~F.isnan("value"))
        .select(*keys, F.explode(_steps(F.col("_us"), until, step_s)).alias("step_us"), "value", F.col("_us").alias("sample_us"))
    )


def sample_series(
    samples: DataFrame,
    metric: str,
    matchers: dict[str, str] | None = None,
    step_s: int = STEP_S,
    lookback_s: int = LOOKBACK_S,
    start=None,
    end=None,
) -> DataFrame:
    """Series of ``metric`` whose labels equal ``matchers``: latest value at each grid step.

    ``samples`` come from :func:`prepare_samples`.  Output: metric, labels,
    step_ts, value; ``start`` / ``end`` (timestamps) narrow the steps.
    """
    s = samples.where(F.col("metric") == metric)
    for k, v in (matchers or {}).items():
        s = s.where(F.col("_lm").getItem(k) == F.lit(v))
    got = grid_lookup(s.select("metric", "labels", "_us", "value"), ["metric", "labels"], step_s, lookback_s)
    out = got.select("metric", "labels", F.timestamp_micros("step_us").alias("step_ts"), "value")
    if start is not None:
        out = out.where(F.col("step_ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        out = out.where(F.col("step_ts") <= F.lit(end).cast("timestamp"))
    return out


def pair_deltas(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the previous sample's time and value, and the counter growth of that pair.

    Growth is next - previous, or next alone when the counter fell (a reset).
    """
    w = Window.partitionBy(*keys).orderBy("_us")
    s = samples.withColumn("_prev_us", F.lag("_us").over(w)).withColumn("_prev_v", F.lag("value").over(w))
    d = F.when(F.col("value") >= F.col("_prev_v"), F.col("value") - F.col("_prev_v")).otherwise(F.col("value"))
    return s.withColumn("_delta", F.when(F.col("_prev_us").isNotNull(), d))


def counter_increase(samples: DataFrame, range_s: int = LOOKBACK_S) -> DataFrame:
    """Growth of each counter over (t - range, t] at every sample, resets counted as growth.

    The pair growths summed are those whose earlier sample is inside the range;
    a range frame of each series sums them.
    """
    keys = ["metric", "_key"]
    d = pair_deltas(samples, keys)
    r = range_s * US
    # A pair (j-1, j) counts at sample i when t_{j-1} > t_i - range and t_j <= t_i.
    # Pairs are attributed to their later sample j; a pair inside the frame of i
    # whose earlier sample fell outside is the first pair of the frame, and only
    # when the frame's first sample has a predecessor.
    w = Window.partitionBy(*keys).orderBy("_us").rangeBetween(-(r - 1), 0)
    s = (
        d.withColumn("n", F.count(F.lit(1)).over(w))
        .withColumn("first_us", F.min("_us").over(w))
        .withColumn("_sum", F.sum(F.coalesce(F.col("_delta"), F.lit(0.0))).over(w))
        .withColumn("_first_delta", F.first(F.coalesce(F.col("_delta"), F.lit(0.0))).over(w))
    )
    inc = F.when(F.col("n") >= 2, F.col("_sum") - F.col("_first_delta"))
    span = (F.col("_us") - F.col("first_us")) / F.lit(float(US))
    return s.withColumn("increase", inc).withColumn(
        "rate", F.when(F.col("n") >= 2, F.try_divide(F.col("increase"), span))
    )


def instant_rates(samples: DataFrame, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """irate at every sample from the series' last two samples in (t - lookback, t]."""
    keys = ["metric", "_key"]
    d = pair_deltas(samples, keys)
    within = F.col("_prev_us") > F.col("_us") - F.lit(lookback_s * US)
    secs = (F.col("_us") - F.col("_prev_us")) / F.lit(float(US))
    growth = F.when(F.col("value") < F.col("_prev_v"), F.col("value")).otherwise(F.col("value") - F.col("_prev_v"))
    return d.withColumn("irate", F.when(F.col("_prev_us").isNotNull() & within, growth / secs))


def quantile_from_buckets(b: Column, q: float | Column) -> Column:
    """Quantile from an array of cumulative buckets struct(le, v) sorted by le.

    Linear interpolation inside the first bucket whose count reaches q * total
    (the first bucket starts at 0); the +Inf bucket gives the highest finite
    bound; no +Inf bucket or a total of 0 gives null.
    """
    inf = F.lit(float("inf"))
    total = F.element_at(F.filter(b, lambda x: x["le"] == inf), 1)["v"]
    rank = (q if isinstance(q, Column) else F.lit(q)) * total
    idx = F.array_position(F.transform(b, lambda x: x["v"] >= rank), F.lit(True))
    cur = F.when(idx > 0, F.element_at(b, idx.cast("int")))
    prev = F.when(idx > 1, F.element_at(b, (idx - 1).cast("int")))
    lower = F.coalesce(prev["le"], F.lit(0.0))
    prev_v = F.coalesce(prev["v"], F.lit(0.0))
    finite_max = F.array_max(F.transform(F.filter(b, lambda x: x["le"] != inf), lambda x: x["le"]))
    interp = lower + (cur["le"] - lower) * F.try_divide(rank - prev_v, cur["v"] - prev_v)
    return (
        F.when(total.isNull() | (total <= 0) | cur.isNull(), F.lit(None).cast("double"))
        .when(cur["le"] == inf, finite_max)
        .when(cur["v"] == prev_v, cur["le"])
        .otherwise(interp)
    )


def histogram_quantile(samples: DataFrame, q: float = 0.95) -> DataFrame:
    """q-quantile of each histogram (bucket set at one scrape), interpolated linearly."""
    b = samples.where(F.col("metric").endswith("_bucket"))
    le_txt = F.col("_lm").getItem("le")
    le = F.when(le_txt == "+Inf", F.lit(float("inf"))).otherwise(le_txt.try_cast("double"))
    rest = canonical_labels(F.map_filter("_lm", lambda k, v: k != "le"))
    g = (
        b.withColumn("_le", le)
        .withColumn("_rest", rest)
        .groupBy(F.regexp_replace("metric", "_bucket$", "").alias("metric"), F.col("_rest").alias("labels"), "sample_ts")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("_le").alias("le"), F.col("value").alias("v")))).alias("_b"))
    )
    value = quantile_from_buckets(F.col("_b"), q)
    return g.select("metric", "labels", "sample_ts", value.alias("quantile"))


def series_ratio(samples: DataFrame, left: str, right: str) -> DataFrame:
    """left / right for samples with equal label sets and equal times; null when right is 0."""
    l = samples.where(F.col("metric") == left).select("_key", "sample_ts", F.col("value").alias("_l"))
    r = samples.where(F.col("metric") == right).select("_key", "sample_ts", F.col("value").alias("_r"))
    return l.join(r, ["_key", "sample_ts"]).select(
        F.col("_key").alias("labels"),
        "sample_ts",
        F.when(F.col("_r") == 0, F.lit(None).cast("double")).otherwise(F.col("_l") / F.col("_r")).alias("ratio"),
    )

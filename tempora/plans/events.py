"""Batch queries over the event topic.

Every query reads the landed event topic, keeps the valid events (strict
schema, each message once) and aggregates them with the window operators.
Aggregations are combined map-side before their shuffle, so hot ids (one
id may hold a large share of the events) cost no more than their number of
windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators import windows as W
from tempora.operators.ingest import parse_events, rejected_events
from tempora.operators.rollup import block_sums, range_totals
from tempora.operators.sketches import approx_distinct_exact_small, heavy_hitters, window_quantiles
from tempora.plans.tables import EVENT_TOPIC, topic, valid_events
from tempora.sources.sinks import stage, written
from tempora.session import scratch_path
from tempora.sources.topics import MESSAGE_ID, captured_start_offsets, distinct_messages, end_offsets, from_start_offsets

TUMBLE_MS = 10 * W.SECOND_MS
SLIDE_MS = 5 * W.SECOND_MS
GAP_MS = 30 * W.SECOND_MS
DELAY_MS = 2 * W.SECOND_MS


def _keyed(ev: DataFrame) -> DataFrame:
    return ev.withColumnRenamed("id", "key")


# -- ingest ---------------------------------------------------------------

def ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events under the strict event schema, each message once."""
    ev = valid_events(spark, folder)
    return ev.select("partition", "offset", "id", "event_time", "value", "arrival")


def event_rejects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Messages the strict event schema rejects, with their raw text, written to the quarantine."""
    rej = rejected_events(topic(spark, folder, EVENT_TOPIC))
    return written(spark, rej.select("partition", "offset", "arrival", "raw"), output, "event-rejects")


def reject_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of arrival, how many messages the strict event schema rejects for which first fault."""
    rejects = parse_events(topic(spark, folder, EVENT_TOPIC), causes=True).where(~F.col("accepted")).select(*MESSAGE_ID, "arrival", "cause")
    return rejects.distinct().groupBy(F.date_trunc("hour", "arrival").alias("hour"), "cause").agg(F.count("*").alias("messages"))


# -- windows --------------------------------------------------------------

def tumbling_sum(spark: SparkSession, folder: str, size_ms: int = TUMBLE_MS) -> DataFrame:
    """Per key, the value sum of each epoch-aligned tumbling window of event time."""
    return W.window_sum(_keyed(valid_events(spark, folder)), ["key"], "event_time", size_ms)


def sliding_sum(spark: SparkSession, folder: str, size_ms: int = TUMBLE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per key, the value sum of each sliding window (size every slide) of event time."""
    return W.window_sum(_keyed(valid_events(spark, folder)), ["key"], "event_time", size_ms, slide_ms)


def session_sum(spark: SparkSession, folder: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Per key, the value sum of each event-time session closed by an inactivity gap."""
    return W.session_sum(_keyed(valid_events(spark, folder)), ["key"], "event_time", gap_ms)


def daily_key_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the value total of each UTC day of event time."""
    return tumbling_sum(spark, folder, size_ms=W.DAY_MS)


def coarse_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, sessions that close after six hours without an event."""
    return W.session_sum(_keyed(valid_events(spark, folder)), ["key"], "event_time", 6 * W.HOUR_MS)


def key_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the total value and number of valid events."""
    ev = _keyed(valid_events(spark, folder))
    return ev.groupBy("key").agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("events"))


def trailing_key_totals(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each key's total over the last hour and the last day, at every minute in which it is active.

    ``output`` keeps the sums that answer any other range of whole minutes; see
    :mod:`tempora.operators.rollup`.
    """
    stored = written(spark, block_sums(_keyed(valid_events(spark, folder))), output, "key-sums")
    active = stored.where("level = 0").select("key", F.col("block").alias("minute"))
    spans = F.explode(F.array(F.lit(60), F.lit(24 * 60))).alias("span")
    ranges = active.select("key", "minute", spans).select("*", (F.col("minute") + 1 - F.col("span")).alias("first"), (F.col("minute") + 1).alias("end"))
    over = lambda span, column: F.max(F.when(F.col("span") == span, F.col(column)))
    totals = range_totals(stored, ranges).groupBy("key", "minute").agg(
        over(60, "value").alias("value_1h"), over(24 * 60, "value").alias("value_24h"), over(24 * 60, "events").alias("events_24h")
    )
    return totals.withColumn("minute", F.timestamp_millis(F.col("minute") * W.MINUTE_MS))


def global_event_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events and value per 10-second event-time window, across all keys."""
    ev = valid_events(spark, folder)
    return W.window_sum(ev, [], "event_time", TUMBLE_MS, measures={"events": F.count(F.lit(1)), "value": F.sum("value")})


def active_keys_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct keys, events and value per one-minute event-time window."""
    ev = valid_events(spark, folder)
    # Two-step distinct: (window, id) pairs are reduced first, so a hot id
    # costs one row per window, then each window counts its ids.
    per_key = W.window_sum(
        ev, ["id"], "event_time", W.MINUTE_MS, measures={"events": F.count(F.lit(1)), "value": F.sum("value")}
    )
    return per_key.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("events").alias("events"), F.sum("value").alias("value")
    )


def approx_active_keys_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys per one-hour window (within 5 %, exact up to 100 keys)."""
    ev = valid_events(spark, folder)
    return approx_distinct_exact_small(ev, "event_time", W.HOUR_MS, "id")


def top_keys_per_minute(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k keys with the largest value sum in each one-minute event-time window."""
    per_key = W.window_sum(_keyed(valid_events(spark, folder)), ["key"], "event_time", W.MINUTE_MS)
    w = Window.partitionBy("window_start").orderBy(F.col("value").desc(), F.col("key").asc())
    ranked = per_key.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("window_start", F.col("rank").cast("int"), "key", "value")


def window_sum_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: number of 10-second window sums, and their approximate median and p99."""
    sums = tumbling_sum(spark, folder)
    return window_quantiles(sums, "key", "value", [0.5, 0.99], ["p50", "p99"])


def session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: sessions, events, total and longest session length, value."""
    ev = _keyed(valid_events(spark, folder))
    sessions = W.session_sum(
        ev, ["key"], "event_time", GAP_MS,
        [W.Measure("value", F.col("value"), "sum"), W.Measure("events", F.lit(1), "count")],
    )
    length = F.unix_millis("window_end") - F.unix_millis("window_start")
    return sessions.groupBy("key").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum(length).alias("total_ms"),
        F.max(length).alias("longest_ms"),
        F.sum("value").alias("value"),
    )


def approx_heavy_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Ids holding more than ``share`` of the valid events, with estimated counts."""
    return heavy_hitters(valid_events(spark, folder), "id", share)


def arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour: how far event time trails arrival (for the watermark delay)."""
    ev = valid_events(spark, folder)
    lag = F.unix_millis("arrival") - F.unix_millis("event_time")
    ev = ev.select(F.date_trunc("hour", "arrival").alias("hour"), lag.alias("lag"))
    return ev.groupBy("hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lag") > 2000, 1)).alias("behind_2s"),
        F.count(F.when(F.col("lag") > 3_600_000, 1)).alias("behind_1h"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("ahead"),
        F.max("lag").alias("max_lag_ms"),
        F.min("lag").alias("min_lag_ms"),
    )


def results_union(spark: SparkSession, folder: str) -> DataFrame:
    """Tumbling, sliding and session sums as one labelled result table.

    The valid events feed three aggregations; they are staged once so the
    topic is parsed once.
    """
    ev = _keyed(stage(spark, valid_events(spark, folder), "events"))
    parts = [
        W.window_result(W.window_sum(ev, ["key"], "event_time", TUMBLE_MS), W.TUMBLING),
        W.window_result(W.window_sum(ev, ["key"], "event_time", TUMBLE_MS, SLIDE_MS), W.SLIDING),
        W.window_result(W.session_sum(ev, ["key"], "event_time", GAP_MS), W.SESSION),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return W.label_topic(out).select("topic", "window_type", "key", "window_start", "window_end", "value")


def closed_windows(spark: SparkSession, folder: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """Tumbling sums of the windows the watermark has closed by the end of the table.

    Each window also keeps its largest event time. The largest of those is how
    far event time has come, so the topic is read once.
    """
    measures = {"value": F.sum("value"), "last": F.max("event_time")}
    sums = stage(spark, W.window_sum(_keyed(valid_events(spark, folder)), ["key"], "event_time", TUMBLE_MS, measures=measures), "window-sums")
    closed = F.col("window_end") + F.expr(f"INTERVAL {delay_ms} MILLISECONDS") <= sums.agg(F.max("last")).scalar()
    return sums.where(closed).drop("last")


# -- topic level ----------------------------------------------------------

def distinct_event_messages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The event topic with landing copies removed, all six columns kept, written as a new table."""
    return written(spark, distinct_messages(topic(spark, folder, EVENT_TOPIC)), output, "distinct-messages")


def repeated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a producer sent more than once: equal key and payload bytes in one partition.

    Payload bytes never cross a shuffle in bulk. A first pass groups the
    messages by (partition, 64-bit digest of key and value), carrying only
    ids, times and digests; groups with two or more messages are candidates.
    Only candidate rows are then grouped by their exact bytes, so a digest
    collision can never merge two different payloads. Null equals null.
    """
    raw = topic(spark, folder, EVENT_TOPIC)
    digest = F.xxhash64(F.coalesce(F.col("key"), F.lit(b"")), F.col("key").isNull(), F.coalesce(F.col("value"), F.lit(b"")), F.col("value").isNull())
    slim = distinct_messages(raw.select("topic", "partition", "offset", "timestamp", digest.alias("_h")))
    candidates = slim.groupBy("partition", "_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("partition", "_h")
    rows = raw.withColumn("_h", digest).join(candidates, ["partition", "_h"], "left_semi")
    msgs = distinct_messages(rows.select("topic", "partition", "offset", "timestamp", "key", "value"))
    # Aggregates are combined map-side, so a payload repeated at a huge
    # number of offsets still reduces to one row per task before the shuffle.
    grouped = msgs.groupBy("partition", "key", "value").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
        (F.max(F.unix_millis("timestamp")) - F.min(F.unix_millis("timestamp"))).alias("span_ms"),
    )
    return grouped.where(F.col("copies") >= 2).select("partition", "first_offset", "last_offset", "copies", "span_ms")


def scan_from_latest(
    spark: SparkSession, folder: str, start: str = "2024-03-05T00:00:00Z", checkpoint: str | None = None
) -> DataFrame:
    """Messages a reader started at ``start`` with latest offsets would see.

    The per-partition start offsets are captured once into the reader's
    checkpoint folder and reused from there.
    """
    msgs = distinct_messages(topic(spark, folder, EVENT_TOPIC).select("topic", "partition", "offset", "timestamp"))
    checkpoint = checkpoint or scratch_path(spark, "scan-from-latest")
    starts = captured_start_offsets(spark, msgs, F.lit(start).cast("timestamp"), checkpoint)
    return from_start_offsets(msgs, starts).select("partition", "offset", F.col("timestamp").alias("arrival"))


def all_topic_end_offsets(spark: SparkSession, folder: str, names: tuple[str, ...]) -> DataFrame:
    """First/last offset, message count and last arrival per topic partition."""
    frames = [end_offsets(topic(spark, folder, n)) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def topic_end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """End offsets of the event, input and result topics, per partition."""
    return all_topic_end_offsets(spark, folder, (EVENT_TOPIC, "message_topic", "result_topic"))


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests.

DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM event_topic
"""

REPEATED_PAYLOADS_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", timestamp, key, value FROM event_topic)
SELECT partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*)::BIGINT AS copies,
       (epoch_ms(max(timestamp)) - epoch_ms(min(timestamp)))::BIGINT AS span_ms
FROM m GROUP BY partition, key, value HAVING count(*) >= 2
"""

SCAN_FROM_LATEST_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", timestamp FROM event_topic),
s AS (
  SELECT partition,
         coalesce(max(CASE WHEN timestamp <= TIMESTAMPTZ '2024-03-05 00:00:00+00' THEN "offset" END) + 1,
                  min("offset")) AS start_offset
  FROM m GROUP BY partition)
SELECT m.partition, m."offset", m.timestamp AS arrival
FROM m JOIN s USING (partition) WHERE m."offset" >= s.start_offset
"""

TOPIC_END_OFFSETS_SQL = """
WITH m AS (
  SELECT DISTINCT topic, partition, "offset", timestamp FROM event_topic
  UNION ALL SELECT DISTINCT topic, partition, "offset", timestamp FROM message_topic
  UNION ALL SELECT DISTINCT topic, partition, "offset", timestamp FROM result_topic)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*)::BIGINT AS messages, max(timestamp) AS last_arrival
FROM m GROUP BY topic, partition
"""

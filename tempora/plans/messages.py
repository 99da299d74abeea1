"""Queries and jobs over the input topic: text scan, actions, processing-time counts.

Processing time is the record (arrival) timestamp, so results are
repeatable; every message counts whatever its payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.operators import reports as R
from tempora.operators import windows as W
from tempora.operators.ingest import parse_actions
from tempora.operators.ordering import with_position
from tempora.plans.tables import MESSAGE_TOPIC, topic, topic_stream
from tempora.session import scratch_path
from tempora.sources.sinks import written
from tempora.sources.topics import distinct_messages, topic_text
from tempora.streaming.consumers import start_running_count
from tempora.streaming.count_windows import start_window_counts, window_count_lines
from tempora.streaming.restart import run_with_restart

TUMBLE_MS = 10 * W.SECOND_MS
SLIDE_MS = 5 * W.SECOND_MS
GAP_MS = 30 * W.SECOND_MS
# Runs a live job over everything that has landed, then stops it.
TO_THE_END = {"availableNow": True}


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_messages(topic(spark, folder, MESSAGE_TOPIC))


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The input topic as text, one row per message."""
    return topic_text(_messages(spark, folder))


def _actions(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient readings, one per message: parsed first, then de-duplicated on narrow rows."""
    acts = parse_actions(topic(spark, folder, MESSAGE_TOPIC))
    return acts.select("topic", "partition", "offset", "arrival", "user_id", "action").dropDuplicates(
        ["topic", "partition", "offset"]
    )


def ingest_actions(spark: SparkSession, folder: str) -> DataFrame:
    """User id and action of every message, read leniently."""
    return _actions(spark, folder).select("partition", "offset", "arrival", "user_id", "action")


def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    msgs = _messages(spark, folder).select("partition", "offset", F.col("timestamp").alias("arrival"))
    return msgs


def tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per 10-second processing-time window."""
    return W.window_sum(_arrivals(spark, folder), [], "arrival", TUMBLE_MS, measures={"events": F.count(F.lit(1))})


def sliding_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per 10-second processing-time window, every 5 seconds."""
    return W.window_sum(
        _arrivals(spark, folder), [], "arrival", TUMBLE_MS, SLIDE_MS, measures={"events": F.count(F.lit(1))}
    )


def user_session_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per user in processing-time sessions with a 30-second gap."""
    acts = _actions(spark, folder)
    out = W.session_sum(acts, ["user_id"], "arrival", GAP_MS, [W.Measure("events", F.lit(1), "count")])
    return out.withColumn("events", F.col("events").cast("bigint"))


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's 1-based position in arrival order, labelled TotalMessages."""
    ranked = with_position(_arrivals(spark, folder), "arrival", ["partition", "offset"], "count")
    return ranked.select("partition", "offset", F.lit(R.RUNNING_METRIC).alias("metric"), "count")


def export_metrics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Running counts as JSON metrics, stamped with the message's record time and written as messages."""
    ranked = with_position(_arrivals(spark, folder), "arrival", ["partition", "offset"], "count")
    messages = ranked.select("partition", "offset", "count", R.metric_payload(F.col("count"), F.col("arrival")).alias("payload"))
    return written(spark, messages, output, "export-metrics", line="payload")


def running_count_job(spark: SparkSession, folder: str, output: str | None = None, clock: Column | None = None) -> DataFrame:
    """The running-count job, run over the landed topic to its end: count, log line and metric JSON per message.

    ``output`` gets the metrics, the log and the job's checkpoint; a later
    call with the same folder continues with the messages that are new.
    """
    output = output or scratch_path(spark, "running-count")
    stream = topic_stream(spark, folder, MESSAGE_TOPIC)
    start_running_count(spark, stream, f"{output}/results", f"{output}/checkpoint", TO_THE_END, clock).awaitTermination()
    return spark.read.parquet(f"{output}/results/counts").drop("batch")


def resume_running_count(spark: SparkSession, folder: str, stop_at: str = "2024-03-05T00:00:00Z", output: str | None = None) -> DataFrame:
    """The running-count job stopped at ``stop_at`` and restarted on its checkpoint, where it goes on counting."""
    output = output or scratch_path(spark, "resume-running-count")

    def start(stream: DataFrame) -> StreamingQuery:
        return start_running_count(spark, stream, f"{output}/results", f"{output}/checkpoint", TO_THE_END)

    run_with_restart(spark, topic(spark, folder, MESSAGE_TOPIC), stop_at, f"{output}/landing", start)
    return spark.read.parquet(f"{output}/results/counts").select("partition", "offset", F.lit(R.RUNNING_METRIC).alias("metric"), "count")


def processing_time_windows_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The processing-time job, run over the landed topic to its end, with its count lines written as text."""
    output = output or scratch_path(spark, "count-windows")
    stream = topic_stream(spark, folder, MESSAGE_TOPIC)
    start_window_counts(stream, f"{output}/partial", f"{output}/checkpoint", TO_THE_END).awaitTermination()
    return written(spark, window_count_lines(spark, f"{output}/partial"), output, "count-windows", line="line", by="window_type")


def count_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All count lines the jobs print, with their kind, written as text."""
    counts = R.count_lines(tumbling_count(spark, folder), sliding_count(spark, folder), user_session_count(spark, folder))
    windows = counts.select(F.col("window_type").alias("kind"), "line")
    running = running_count(spark, folder).select(F.lit("Running").alias("kind"), R.running_line(F.col("count")).alias("line"))
    return written(spark, windows.unionByName(running), output, "count-report", line="line", by="kind")


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests.

TUMBLING_COUNT_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM message_topic),
t AS (SELECT epoch_us(timestamp) // 1000 AS ms FROM m)
SELECT make_timestamp((ms // 10000 * 10000) * 1000) AS window_start,
       make_timestamp((ms // 10000 * 10000 + 10000) * 1000) AS window_end,
       count(*)::BIGINT AS events
FROM t GROUP BY 1, 2
"""

SLIDING_COUNT_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM message_topic),
t AS (SELECT epoch_us(timestamp) // 1000 AS ms FROM m)
SELECT make_timestamp(((ms // 5000 - i) * 5000) * 1000) AS window_start,
       make_timestamp(((ms // 5000 - i) * 5000 + 10000) * 1000) AS window_end,
       count(*)::BIGINT AS events
FROM t, range(2) r(i) GROUP BY 1, 2
"""

RUNNING_COUNT_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM message_topic)
SELECT partition, "offset", 'TotalMessages' AS metric,
       row_number() OVER (ORDER BY timestamp, partition, "offset")::BIGINT AS count
FROM m
"""

"""The processing-time job on a live topic: message counts per window and per user session.

Processing time is the record time, and files land in any order, so messages
of one window can reach the job in several micro-batches. Each batch therefore
writes partial counts of its own, once per batch id, and reading them merges
what belongs together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators import lateness as L
from tempora.operators import reports as R
from tempora.operators import windows as W
from tempora.operators.ingest import parse_actions
from tempora.sources.topics import MESSAGE_ID
from tempora.streaming.offsets import new_messages, remember_messages

SIZE_MS, SLIDE_MS = L.SLIDING_10S_5S.size_ms, L.SLIDING_10S_5S.slide_ms
GAP_MS = L.SESSION_30S.gap_ms


def tally_batch(batch: DataFrame, batch_id: int, output: str, checkpoint: str) -> None:
    """Count one micro-batch per 5-second pane and per stretch of a user's session."""
    spark = batch.sparkSession
    actions = parse_actions(batch).select(*MESSAGE_ID, "arrival", "user_id")
    actions = new_messages(spark, actions, batch_id, checkpoint).persist()
    try:
        panes = W.window_sum(actions, [], "arrival", SLIDE_MS, measures={"events": F.count(F.lit(1))})
        panes.write.mode("overwrite").parquet(f"{output}/panes/batch={batch_id}")
        stretches = W.local_sessions(actions, ["user_id"], "arrival", GAP_MS, [_events()])
        stretches.write.mode("overwrite").parquet(f"{output}/stretches/batch={batch_id}")
        remember_messages(spark, actions, batch_id, checkpoint)
    finally:
        actions.unpersist()


def _events() -> W.Measure:
    return W.Measure("events", F.lit(1), "count")


def start_window_counts(topic_stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Count the messages of a topic stream; every message counts, whatever its payload."""
    return (
        topic_stream.writeStream.option("checkpointLocation", f"{checkpoint}/offsets")
        .foreachBatch(lambda df, bid: tally_batch(df, bid, output, checkpoint))
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def window_count_lines(spark: SparkSession, output: str) -> DataFrame:
    """The job's count lines for everything counted so far; see :func:`reports.count_lines`."""
    panes, total = spark.read.parquet(f"{output}/panes"), {"events": F.sum("events")}
    sessions = W.session_intervals(spark.read.parquet(f"{output}/stretches"), ["user_id"], "start_ms", "last_ms", GAP_MS, [_events()])
    return R.count_lines(
        W.window_sum(panes, [], "window_start", SIZE_MS, measures=total),
        W.window_sum(panes, [], "window_start", SIZE_MS, SLIDE_MS, measures=total),
        sessions.select("user_id", F.timestamp_millis("start_ms").alias("window_start"), F.timestamp_millis(F.col("last_ms") + GAP_MS).alias("window_end"), "events"),
    )

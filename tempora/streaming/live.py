"""Live forms of the processing-time jobs and the running count.

These run Structured Streaming queries over landed topics (one new file is one
batch of new messages) and return what the sink received:

* :func:`landed_offset_ranges` -- which messages have landed, as ranges of
  offsets per topic partition;
* :func:`micro_batch_running_count` -- the running count, one row per
  micro-batch;
* :func:`live_arrival_counts` -- message counts per 10-second window of the
  engine's own clock, updated while input continues;
* :func:`idle_session_close` -- per-user sessions closed by a wall-clock
  timeout through ``applyInPandasWithState``, even when no message follows.

Landing copies of a message are told by the offset ranges already seen. They
stay a handful of rows however many messages a topic gets, and a partition that
lands hours late is still counted in full.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tempora.operators.ingest import parse_actions
from tempora.operators.reports import RUNNING_METRIC
from tempora.plans.tables import EVENT_TOPIC, MESSAGE_TOPIC, RESULT_TOPIC, topic_stream
from tempora.session import scratch_path
from tempora.sources.sinks import read_table_or_none
from tempora.sources.topics import MESSAGE_ID
from tempora.streaming.offsets import new_messages, processed_ranges, remember_messages


def _drain(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Process all that has landed, one call per micro-batch."""
    writer = stream.writeStream.option("checkpointLocation", f"{checkpoint}/cp").foreachBatch(process)
    writer.trigger(availableNow=True).start().awaitTermination()


def landed_offset_ranges(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    """Unbroken ranges of landed offsets per topic partition, and how many rows in them are repeats.

    A gap between two ranges is lost messages. ``checkpoint`` holds the ranges
    after each micro-batch; a later call with the same folder goes on from there.
    """
    checkpoint = checkpoint or scratch_path(spark, "landed-offsets")
    tables = [topic_stream(spark, folder, name).select(*MESSAGE_ID) for name in (EVENT_TOPIC, MESSAGE_TOPIC, RESULT_TOPIC)]
    _drain(tables[0].unionByName(tables[1]).unionByName(tables[2]), checkpoint, lambda df, batch_id: remember_messages(spark, df, batch_id, checkpoint))
    batches = spark.read.parquet(f"{checkpoint}/processed").agg(F.max("batch")).first()[0]
    if batches is None:
        return spark.createDataFrame([], "topic string, partition int, first_offset long, last_offset long, repeats long")
    ranges = processed_ranges(spark, checkpoint, batches)
    repeats = F.col("rows") - (F.col("last") - F.col("first") + 1)
    return ranges.select("topic", "partition", F.col("first").alias("first_offset"), F.col("last").alias("last_offset"), repeats.alias("repeats"))


def micro_batch_running_count(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    """Running message count, emitted once per micro-batch."""
    checkpoint = checkpoint or scratch_path(spark, "micro-batch-running-count")

    def count(df: DataFrame, batch_id: int) -> None:
        remember_messages(spark, df, batch_id, checkpoint)
        messages = F.coalesce(F.sum(F.col("last") - F.col("first") + 1), F.lit(0)).alias("count")
        total = processed_ranges(spark, checkpoint, batch_id).agg(messages)
        total.select(F.lit(RUNNING_METRIC).alias("metric"), "count").write.mode("overwrite").parquet(f"{checkpoint}/out/batch_id={batch_id}")

    _drain(topic_stream(spark, folder, MESSAGE_TOPIC).select(*MESSAGE_ID), checkpoint, count)
    return spark.read.schema("batch_id int, metric string, count long").parquet(f"{checkpoint}/out").select("batch_id", "metric", "count")


COUNTS = "window_start timestamp, window_end timestamp, events long"


def live_arrival_counts(spark: SparkSession, folder: str, checkpoint: str | None = None, window: str = "10 seconds") -> DataFrame:
    """Message counts per window of the engine's clock at read time, as they stand after each micro-batch."""
    checkpoint = checkpoint or scratch_path(spark, "live-arrival-counts")
    out = f"{checkpoint}/out"

    def count(df: DataFrame, batch_id: int) -> None:
        messages = new_messages(spark, df, batch_id, checkpoint).withColumn("read_at", F.current_timestamp())
        own = messages.groupBy(F.window("read_at", window).alias("w")).agg(F.count("*").alias("events"))
        own = own.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")
        if batch_id:
            # A window that has ended by the clock gets no more messages.
            before = spark.read.schema(COUNTS).parquet(f"{out}/batch_id={batch_id - 1}")
            own = own.unionByName(before.where(F.col("window_end") > F.current_timestamp()))
        own.groupBy("window_start", "window_end").agg(F.sum("events").alias("events")).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        remember_messages(spark, df, batch_id, checkpoint)

    _drain(topic_stream(spark, folder, MESSAGE_TOPIC).select(*MESSAGE_ID), checkpoint, count)
    return spark.read.schema(f"batch_id int, {COUNTS}").parquet(out).select("batch_id", "window_start", "window_end", "events")


SESSION_OUT = "user_id string, events long, first_arrival timestamp, last_arrival timestamp, closed_at timestamp"
SESSION_STATE = "events long, first_arrival timestamp, last_arrival timestamp, batch int"
TALLIES = "user_id string, events long, first_arrival timestamp, last_arrival timestamp, batch int"


def _close_idle(timeout_ms: int):
    def step(key, batches, state: GroupState):
        (user,) = key
        if state.hasTimedOut:
            events, first, last, _ = state.get
            state.remove()
            yield pd.DataFrame(
                {
                    "user_id": [user],
                    "events": [events],
                    "first_arrival": [first],
                    "last_arrival": [last],
                    "closed_at": [pd.Timestamp.now(tz="UTC").tz_localize(None)],
                }
            )
            return
        events, first, last, upto = state.get if state.exists else (0, None, None, -1)
        tallies = pd.concat(batches).sort_values("batch")
        # A batch written again after a failure has been counted.
        for tally in tallies[tallies["batch"] > upto].itertuples():
            events += tally.events
            first = tally.first_arrival if first is None else min(first, tally.first_arrival)
            last = tally.last_arrival if last is None else max(last, tally.last_arrival)
            upto = tally.batch
        state.update((events, first, last, upto))
        state.setTimeoutDuration(timeout_ms)
        return
        yield

    return step


def idle_session_close(
    spark: SparkSession,
    folder: str,
    checkpoint: str | None = None,
    timeout_ms: int = 30_000,
) -> DataFrame:
    """Per-user processing-time sessions, each emitted when the user has been idle for the timeout.

    Runs with a one-second processing-time trigger so that timeouts fire on
    empty batches after the input stops, and stops once every open session
    has been closed.
    """
    checkpoint = checkpoint or scratch_path(spark, "idle-session-close")

    def tally(df: DataFrame, batch_id: int) -> None:
        """One row per user and micro-batch, so a busy user costs the session state no more than a quiet one."""
        actions = parse_actions(df).select(*MESSAGE_ID, "user_id", "arrival")
        users = new_messages(spark, actions, batch_id, f"{checkpoint}/tally").groupBy("user_id")
        tallies = users.agg(F.count("*").alias("events"), F.min("arrival").alias("first_arrival"), F.max("arrival").alias("last_arrival"), F.lit(batch_id).alias("batch"))
        tallies.write.mode("overwrite").parquet(f"{checkpoint}/tallies/{batch_id}")
        remember_messages(spark, df, batch_id, f"{checkpoint}/tally")

    _drain(topic_stream(spark, folder, MESSAGE_TOPIC), f"{checkpoint}/tally", tally)
    tallies = spark.readStream.schema(TALLIES).option("recursiveFileLookup", True).parquet(f"{checkpoint}/tallies")
    sessions = tallies.groupBy("user_id").applyInPandasWithState(
        _close_idle(timeout_ms), SESSION_OUT, SESSION_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
    out = os.path.join(checkpoint, "out")
    q = (
        sessions.writeStream.outputMode("append")
        .option("checkpointLocation", os.path.join(checkpoint, "cp"))
        .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        while q.isActive:
            time.sleep(1.0)
            progress = q.lastProgress
            if not progress:
                continue
            still_open = sum(op.get("numRowsTotal", 0) for op in progress.get("stateOperators") or [])
            if still_open == 0 and progress.get("numInputRows", 0) == 0:
                break
        if q.exception():
            raise q.exception()
    finally:
        q.stop()
    if read_table_or_none(spark, out) is None:
        return spark.createDataFrame([], SESSION_OUT)
    return spark.read.parquet(out).select("user_id", "events", "first_arrival", "last_arrival", "closed_at")

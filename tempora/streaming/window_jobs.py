"""Event-time window jobs on a live topic, with exact lateness per message.

Spark's built-in streaming watermark advances once per micro-batch, so rows
inside one batch never see each other's progress. These jobs read the event
feed instead (:mod:`tempora.streaming.event_feed`), where every event carries
the progress of all earlier arrivals, and run
:func:`tempora.operators.lateness.job_step` on it. There is one job per window
shape. Each has its own checkpoint, which holds the batches it has read and the
windows still open, so it stops and restarts on its own. Outputs are written
per batch id with overwrite: a batch repeated after a failure rewrites the same
files, and each closed window is published exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.operators import lateness as L
from tempora.operators.reports import result_payload
from tempora.operators.windows import TOPIC_OF
from tempora.sources.sinks import read_table_or_none
from tempora.streaming.event_feed import batch_stream, events_of, start_event_feed


def _last_state(spark: SparkSession, checkpoint: str, before: int | None = None) -> tuple[DataFrame | None, DataFrame | None, int]:
    """Progress and open windows after a job's latest batch, or its latest one ``before`` another, and their place.

    Two places take turns, so the checkpoint stays small, and a batch that is
    repeated after a failure still finds the state it started from.
    """
    latest, high, place = -1, None, 1
    for number in (0, 1):
        found = read_table_or_none(spark, f"{checkpoint}/state/{number}/high")
        batch = -1 if found is None else found.first()["batch"]
        if batch > latest and (before is None or batch < before):
            latest, high, place = batch, found, number
    return high, None if high is None else spark.read.parquet(f"{checkpoint}/state/{place}/open"), place


def process_batch(spark: SparkSession, announced: DataFrame, batch_id: int, feed: str, output: str, checkpoint: str, shape: L.Shape, delay_ms: int = L.DEFAULT_DELAY_MS, exact: bool = False) -> None:
    """Fold newly announced feed batches into one window job."""
    high, still_open, place = _last_state(spark, checkpoint, before=batch_id)
    read_upto = -1 if high is None else high.first()["feed_batch"]
    new = sorted(r.batch for r in announced.select("batch").distinct().collect() if r.batch > read_upto)
    if not new:
        return
    progress, split = events_of(spark, feed, new), ()
    if exact:
        progress, split = L.in_parts(progress), ("bin",)
    step = L.job_step(spark, None, shape, prev_open=still_open, delay_ms=delay_ms, progress=progress, split=split)
    rows = L.as_result_rows(L.put_together(step.emitted) if exact else step.emitted)
    rows.select(result_payload(rows).alias("value")).write.mode("overwrite").text(f"{output}/{TOPIC_OF[shape.window_type]}/batch={batch_id}")
    state = f"{checkpoint}/state/{1 - place}"
    step.open.write.mode("overwrite").parquet(f"{state}/open")
    # Written last: the state counts from then on.
    step.high.select("high_ms", F.lit(new[-1]).alias("feed_batch"), F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(f"{state}/high")


def start_window_job(spark: SparkSession, feed: str, output: str, checkpoint: str, shape: L.Shape, trigger: dict | None = None, exact: bool = False) -> StreamingQuery:
    """Start one window job on an event feed.

    ``trigger`` defaults to a 10-second processing-time trigger (the
    checkpoint interval); pass ``{"availableNow": True}`` to drain and stop.
    With ``exact``, sums are kept as whole numbers and rounded once when a
    window is published, so batching and restarts change no bit of them.
    """
    return (
        batch_stream(spark, feed).writeStream.option("checkpointLocation", f"{checkpoint}/offsets")
        .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, feed, output, checkpoint, shape, exact=exact))
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def job_checkpoint(output: str, shape: L.Shape) -> str:
    """Where :func:`run_window_jobs` keeps a job's checkpoint."""
    return f"{output}/jobs/{shape.window_type.lower()}"


def run_window_jobs(spark: SparkSession, topic_stream: DataFrame, output: str, shapes=L.DEFAULT_SHAPES, exact: bool = False) -> None:
    """Feed all that has landed in a topic, run the window jobs on it side by side, and stop.

    ``output`` gets the feed with its quarantine, the results by topic and a
    checkpoint per job. A later call with the same folder reads on from there.
    """
    once = {"availableNow": True}
    start_event_feed(spark, topic_stream, f"{output}/feed", once).awaitTermination()
    jobs = [start_window_job(spark, f"{output}/feed", f"{output}/results", job_checkpoint(output, shape), shape, once, exact) for shape in shapes]
    for job in jobs:
        job.awaitTermination()


def publish_closed_sessions(spark: SparkSession, output: str, checkpoint: str, shape: L.Shape = L.SESSION_30S) -> None:
    """Publish the sessions that had closed when the input ended for good.

    While input continues, a closed session is held back until no event that
    is still on time could join it. Call this after the last batch; if input
    goes on after all, the next call replaces what this one published.
    """
    high, still_open, _ = _last_state(spark, checkpoint)
    if high is None:
        return
    closed = L.closed_at_end(still_open, shape, high)
    rows = L.as_result_rows(L.put_together(closed) if "bin" in closed.columns else closed)
    rows.select(result_payload(rows).alias("value")).write.mode("overwrite").text(os.path.join(output, TOPIC_OF[shape.window_type], "batch=end"))


def open_windows(spark: SparkSession, checkpoint: str, shape: L.Shape, delay_ms: int = L.DEFAULT_DELAY_MS) -> DataFrame:
    """The windows still open in a job's checkpoint, as result rows with their sums so far.

    Reads the checkpoint only, and leaves it as it is. A job that has read
    nothing has no open windows.
    """
    high, still_open, _ = _last_state(spark, checkpoint)
    if high is None:
        return spark.createDataFrame([], "key string, window_start timestamp, window_end timestamp, value double, window_type string")
    bounds = ("start_ms", F.col("last_ms") + shape.gap_ms) if shape.is_session else ("ws_ms", F.col("we_ms"))
    windows = still_open.withColumns({"ws_ms": F.col(bounds[0]), "we_ms": bounds[1], "window_type": F.lit(shape.window_type)})
    windows = L.put_together(windows) if "bin" in windows.columns else windows
    # A closed session may wait in the state until no event can join it.
    return L.as_result_rows(windows.where(F.col("we_ms") + delay_ms > high.agg(F.max("high_ms")).scalar()))


def published_results(spark: SparkSession, output: str, shapes=L.DEFAULT_SHAPES) -> DataFrame:
    """The JSON results that the jobs have published, as typed result rows."""
    lines = spark.read.text([os.path.join(output, TOPIC_OF[shape.window_type]) for shape in shapes], recursiveFileLookup=True)
    fields = F.from_json("value", "key string, value double, windowStart timestamp, windowEnd timestamp, windowType string")
    return lines.select(fields.alias("r")).select(
        "r.key", F.col("r.windowStart").alias("window_start"), F.col("r.windowEnd").alias("window_end"), "r.value", F.col("r.windowType").alias("window_type")
    )


def watermarked_window_sums(
    events: DataFrame, shape: L.Shape, delay: str = "2 seconds", key: str = "id"
) -> DataFrame:
    """The built-in streaming form of a window job: watermark plus window aggregation.

    Use with append output mode: each window is emitted once when the
    watermark (largest event time seen, minus ``delay``) passes its end.
    Spark advances the watermark once per micro-batch, so rows of one batch
    never make each other late; :func:`start_window_jobs` applies the exact
    per-message rule instead. Sessions need a grouping key and append mode.
    """
    from tempora.operators.windows import floor_to_millis

    ev = events.withColumn("event_time", floor_to_millis("event_time")).withWatermark("event_time", delay)
    if shape.is_session:
        w = F.session_window("event_time", f"{shape.gap_ms} milliseconds")
    elif shape.slide_ms:
        w = F.window("event_time", f"{shape.size_ms} milliseconds", f"{shape.slide_ms} milliseconds")
    else:
        w = F.window("event_time", f"{shape.size_ms} milliseconds")
    agg = ev.groupBy(F.col(key).alias("key"), w.alias("w")).agg(F.sum("value").alias("value"))
    return agg.select(
        "key",
        "value",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.lit(shape.window_type).alias("window_type"),
    )

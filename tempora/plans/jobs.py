"""The event-time window jobs, stated by their final results, and audits.

A window job reads the event topic in arrival order, drops (event, window)
pairs whose window had closed before the event arrived, and emits each
window once the event-time progress passes its end plus a 2-second delay.
The job queries run :mod:`tempora.streaming.window_jobs` over the landed topic
to its end; :func:`fanout` computes the same results in batch.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.operators import lateness as L
from tempora.operators import windows as W
from tempora.operators.ingest import parse_results
from tempora.plans.tables import EVENT_TOPIC, topic, topic_stream, valid_events
from tempora.session import scratch_path
from tempora.sources.sinks import merge_window_range, stage, written
from tempora.streaming.event_feed import start_event_feed
from tempora.streaming.restart import landed_in_parts
from tempora.streaming.window_jobs import job_checkpoint, open_windows, publish_closed_sessions, published_results, run_window_jobs, start_window_job

RESULT_COLUMNS = ["topic", "key", "window_start", "window_end", "value", "window_type"]


def _streamed(spark: SparkSession, folder: str, shapes: tuple[L.Shape, ...], output: str | None) -> DataFrame:
    """Run window jobs over the landed topic as streams, to its end, and read their results back.

    ``output`` gets the JSON results by topic, the quarantined messages and
    a checkpoint per job. All files landed so far form one micro-batch, since
    files need not lie in arrival order; a later call with the same folder
    continues with the files that are new.
    """
    output = output or scratch_path(spark, "window-jobs")
    run_window_jobs(spark, topic_stream(spark, folder, EVENT_TOPIC), output, shapes)
    return _job_results(spark, shapes, output)


def _job_results(spark: SparkSession, shapes: tuple[L.Shape, ...], output: str) -> DataFrame:
    """All results of jobs whose input has ended, read back from what they published."""
    for shape in shapes:
        if shape.is_session:
            publish_closed_sessions(spark, f"{output}/results", job_checkpoint(output, shape), shape)
    return W.label_topic(published_results(spark, f"{output}/results", shapes)).select(*RESULT_COLUMNS)


def tumbling_window_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Closed 10-second tumbling sums per key, late pairs dropped."""
    return _streamed(spark, folder, (L.TUMBLING_10S,), output).drop("topic")


def sliding_window_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Closed 10-second sliding sums (every 5 seconds) per key, late pairs dropped."""
    return _streamed(spark, folder, (L.SLIDING_10S_5S,), output).drop("topic")


def session_window_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Closed 30-second-gap sessions per key, late events dropped."""
    return _streamed(spark, folder, (L.SESSION_30S,), output).drop("topic")


def fanout(spark: SparkSession, events: DataFrame, shapes=L.DEFAULT_SHAPES, exact: bool = False) -> DataFrame:
    """The three jobs off one event input, each labelled with its output topic.

    The input is read and annotated with its progress once; the three shapes
    share that staged copy.
    """
    progress = L.prepare(spark, events)
    frames = [L.window_job(spark, events, s, progress=progress, exact=exact) for s in shapes]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return W.label_topic(out).select(*RESULT_COLUMNS)


def window_fanout(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Tumbling, sliding and session job results from one stream of the event topic."""
    return _streamed(spark, folder, L.DEFAULT_SHAPES, output)


def backfill_window_results(
    spark: SparkSession,
    folder: str,
    start: str = "2024-03-04T06:00:00Z",
    end: str = "2024-03-04T18:00:00Z",
    table: str | None = None,
) -> DataFrame:
    """Recompute the results whose window starts in [start, end) from all history and merge them into a table."""
    table = table or scratch_path(spark, "window-results")
    merge_window_range(spark, fanout(spark, valid_events(spark, folder)), table, start, end)
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    stored = spark.read.schema("topic string, key string, window_start timestamp, window_end timestamp, value double, window_type string, day date").parquet(table)
    return stored.select(*RESULT_COLUMNS).where((F.col("window_start") >= lo) & (F.col("window_start") < hi))


def resume_window_jobs(spark: SparkSession, folder: str, stop_at: str = "2024-03-05T00:00:00Z", output: str | None = None) -> DataFrame:
    """The three jobs stopped at ``stop_at`` and restarted on their checkpoints; the results equal one run's."""
    output = output or scratch_path(spark, "resume-window-jobs")
    for stream in landed_in_parts(spark, topic(spark, folder, EVENT_TOPIC), stop_at, f"{output}/landing"):
        run_window_jobs(spark, stream, output)
    return _job_results(spark, L.DEFAULT_SHAPES, output)


def restart_one_window_job(
    spark: SparkSession, folder: str, stop_at: str = "2024-03-05T00:00:00Z", stopped: L.Shape = L.SESSION_30S, output: str | None = None
) -> DataFrame:
    """One job stopped at ``stop_at`` and restarted once the other two, which run on, have finished."""
    output = output or scratch_path(spark, "restart-one-job")
    feed, once = f"{output}/feed", {"availableNow": True}

    def start(shape: L.Shape, trigger: dict) -> StreamingQuery:
        return start_window_job(spark, feed, f"{output}/results", job_checkpoint(output, shape), shape, trigger)

    running: list[StreamingQuery] = []
    for stream in landed_in_parts(spark, topic(spark, folder, EVENT_TOPIC), stop_at, f"{output}/landing"):
        start_event_feed(spark, stream, feed, once).awaitTermination()
        if not running:
            running = [start(shape, {"processingTime": "1 second"}) for shape in L.DEFAULT_SHAPES if shape != stopped]
            start(stopped, once).awaitTermination()
    for job in running:
        job.processAllAvailable()
        job.stop()
    start(stopped, once).awaitTermination()
    return _job_results(spark, L.DEFAULT_SHAPES, output)


def reproducible_window_results(spark: SparkSession, folder: str, stop_at: str = "2024-03-05T00:00:00Z", output: str | None = None) -> DataFrame:
    """The three jobs' results with exact sums, from streams stopped at ``stop_at`` and restarted.

    The batch form must give the same bits. Windows that differ or exist on one
    side only go to ``differences`` in ``output``, with a warning.
    """
    output = output or scratch_path(spark, "reproducible-results")
    for stream in landed_in_parts(spark, topic(spark, folder, EVENT_TOPIC), stop_at, f"{output}/landing"):
        run_window_jobs(spark, stream, output, exact=True)
    streamed = written(spark, _job_results(spark, L.DEFAULT_SHAPES, output), f"{output}/read", "reproducible-results")
    # Grouping takes NaN as equal to itself and compares all other values bit by bit.
    sides = streamed.withColumn("side", F.lit(1)).unionByName(fanout(spark, valid_events(spark, folder), exact=True).withColumn("side", F.lit(-1)))
    sides.groupBy(*RESULT_COLUMNS).agg(F.sum("side").alias("only_in")).where("only_in <> 0").write.mode("overwrite").parquet(f"{output}/differences")
    if differing := spark.read.parquet(f"{output}/differences").count():
        warnings.warn(f"{differing} rows of window results differ between stream and batch; see {output}/differences")
    return streamed


def open_windows_in_checkpoint(spark: SparkSession, folder: str, stop_at: str = "2024-03-05T00:00:00Z", output: str | None = None) -> DataFrame:
    """The windows still open in the checkpoints of the three jobs, stopped at ``stop_at``, with their sums so far."""
    output = output or scratch_path(spark, "stopped-window-jobs")
    run_window_jobs(spark, next(landed_in_parts(spark, topic(spark, folder, EVENT_TOPIC), stop_at, f"{output}/landing")), output)
    found = [open_windows(spark, job_checkpoint(output, shape), shape) for shape in L.DEFAULT_SHAPES]
    return found[0].unionByName(found[1]).unionByName(found[2]).select("window_type", "key", "window_start", "window_end", "value")


# -- lateness audits --------------------------------------------------------

def _events_with_progress(spark: SparkSession, folder: str) -> DataFrame:
    return L.events_with_progress(spark, valid_events(spark, folder))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every (event, window) pair dropped as late, for the three window shapes."""
    pairs = L.late_pairs(_events_with_progress(spark, folder))
    return pairs.select(
        "partition",
        "offset",
        "window_type",
        F.timestamp_millis("ws_ms").alias("window_start"),
        F.col("id").alias("key"),
        "event_time",
        F.timestamp_millis("we_ms").alias("window_end"),
        "value",
    )


def late_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: late tumbling pairs, their value, and how far behind they were."""
    pairs = L.late_pairs(_events_with_progress(spark, folder), shapes=(L.TUMBLING_10S,))
    return pairs.groupBy(F.col("id").alias("key")).agg(
        F.count(F.lit(1)).alias("late_events"),
        F.sum("value").alias("late_value"),
        F.max(F.col("high_before") - F.col("t_ms")).alias("max_behind_ms"),
    )


def stream_batch_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Closed windows whose streaming result lost late events (or is missing)."""
    ev = _events_with_progress(spark, folder)
    high = ev.agg(F.max("t_ms")).scalar()
    tumble = L.window_pairs(ev, L.TUMBLING_10S).withColumnRenamed("id", "key")
    late = L.is_late(L.DEFAULT_DELAY_MS)
    per_window = tumble.groupBy("key", "ws_ms", "we_ms").agg(
        F.sum("value").alias("batch_value"),
        F.sum(F.when(~late, F.col("value"))).alias("stream_value"),
        F.count(F.when(late, 1)).alias("lost_events"),
    )
    closed = per_window.where(F.col("we_ms") + L.DEFAULT_DELAY_MS <= high)
    return closed.where(F.col("lost_events") > 0).select(
        "key", F.timestamp_millis("ws_ms").alias("window_start"), "batch_value", "stream_value", "lost_events"
    )


def stream_batch_diff_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Closed sliding windows and sessions whose streamed results lost late events.

    A session without its late events may be shorter, split or gone, so all
    streamed results inside a batch session are counted and summed.
    """
    events = valid_events(spark, folder)
    progress = L.prepare(spark, events)
    late, gap = L.is_late(L.DEFAULT_DELAY_MS), L.SESSION_30S.gap_ms
    sliding = L.window_pairs(progress.events, L.SLIDING_10S_5S).groupBy(F.col("id").alias("key"), "ws_ms", "we_ms").agg(
        F.sum("value").alias("batch_value"),
        F.sum(F.when(~late, F.col("value"))).alias("stream_value"),
        F.max(F.when(late, 0).otherwise(1)).cast("long").alias("stream_rows"),
        F.count(F.when(late, 1)).alias("lost_events"),
    )
    measures = [
        W.Measure("batch_value", F.col("value"), "sum"),
        W.Measure("stream_value", F.lit(None).cast("double"), "sum"),
        W.Measure("stream_rows", F.lit(None), "count"),
        W.Measure("lost_events", F.when(late, 1), "count"),
    ]
    sent = L.window_pairs(progress.events, L.SESSION_30S).withColumnRenamed("id", "key")
    emitted = L.final_results(L.job_step(spark, events, L.SESSION_30S, progress=progress), L.SESSION_30S)
    # A streamed session lies inside one batch session, so merging intervals brings them together.
    streamed = emitted.select(
        "key", F.col("ws_ms").alias("start_ms"), (F.col("we_ms") - gap).alias("last_ms"), F.lit(None).cast("double").alias("batch_value"),
        F.col("value").alias("stream_value"), F.lit(1).cast("long").alias("stream_rows"), F.lit(0).cast("long").alias("lost_events"),
    )
    intervals = W.local_sessions(sent, ["key"], "event_time", gap, measures).unionByName(streamed)
    sessions = W.session_intervals(intervals, ["key"], "start_ms", "last_ms", gap, measures)
    sessions = sessions.withColumnRenamed("start_ms", "ws_ms").withColumn("we_ms", F.col("last_ms") + gap).drop("last_ms")
    both = sliding.withColumn("window_type", F.lit(W.SLIDING)).unionByName(sessions.withColumn("window_type", F.lit(W.SESSION)))
    closed = F.col("we_ms") + L.DEFAULT_DELAY_MS <= progress.high.agg(F.max("high_ms")).scalar()
    return both.where(closed & (F.col("lost_events") > 0)).select(
        "window_type", "key", F.timestamp_millis("ws_ms").alias("window_start"), F.timestamp_millis("we_ms").alias("window_end"),
        "batch_value", "stream_value", "stream_rows", "lost_events",
    )


def job_outputs_json(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The window jobs' results as a reader of their JSON outputs gets them, checked against the batch form.

    Results that differ or exist on one side only go to ``differences`` in
    ``output``, with a warning. JSON has no number for an infinite sum, so
    such a result is no row here.
    """
    output = output or scratch_path(spark, "job-outputs")
    window_fanout(spark, folder, output)
    finite = F.abs("value") < float("inf")
    lines = [
        spark.read.text(f"{output}/results/{name}", recursiveFileLookup=True).select(F.lit(name).alias("topic"), F.col("value").cast("binary").alias("value"))
        for name in W.TOPIC_OF.values()
    ]
    sent = lines[0].unionByName(lines[1]).unionByName(lines[2])
    messages = sent.select("topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"), "value")
    read = written(spark, parse_results(messages).where(F.col("accepted") & finite).select(*RESULT_COLUMNS), f"{output}/read", "job-outputs")

    window = ["topic", "window_type", "key", "window_start", "window_end"]
    sides = read.withColumn("side", F.lit("read")).unionByName(fanout(spark, valid_events(spark, folder)).where(finite).withColumn("side", F.lit("expected")))
    value = lambda side: F.sum(F.when(F.col("side") == side, F.col("value"))).alias(side)
    compared = sides.groupBy(*window).agg(value("read"), value("expected"), F.count("*").alias("results"))
    equal = F.abs(F.col("read") - F.col("expected")) <= 1e-9 * F.greatest(F.abs("expected"), F.lit(1.0))
    compared.where((F.col("results") != 2) | ~F.coalesce(equal, F.lit(False))).write.mode("overwrite").parquet(f"{output}/differences")
    if differing := spark.read.parquet(f"{output}/differences").count():
        warnings.warn(f"{differing} window results differ from the batch form; see {output}/differences")
    return read


def window_close_times(spark: SparkSession, folder: str) -> DataFrame:
    """For each emitted tumbling window: the arrival that closed it and the delay."""
    progress = L.prepare(spark, valid_events(spark, folder))
    step = L.job_step(spark, progress.events, L.TUMBLING_10S, progress=progress)
    return L.close_times(progress.events, step.emitted, L.TUMBLING_10S.size_ms)


def watermark_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival minute: events, the watermark after the minute, late tumbling pairs."""
    ev = _events_with_progress(spark, folder)
    tumble = L.window_pairs(ev, L.TUMBLING_10S)
    per_minute = tumble.groupBy(F.date_trunc("minute", "arrival").alias("minute")).agg(
        F.count(F.lit(1)).alias("events"),
        F.max("t_ms").alias("_high"),
        F.count(F.when(L.is_late(L.DEFAULT_DELAY_MS), 1)).alias("late_pairs"),
    )
    # One row per arrival minute: bounded by the span in minutes.
    upto = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_minute.select(
        "minute",
        "events",
        F.timestamp_millis(F.max("_high").over(upto) - L.DEFAULT_DELAY_MS).alias("watermark"),
        "late_pairs",
    )


def slowest_partition_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """The tumbling job when progress follows the slowest topic partition."""
    parts = topic(spark, folder, EVENT_TOPIC).select("partition").distinct()
    events = stage(spark, valid_events(spark, folder), "events")
    out = L.slowest_partition_windows(events, parts, L.TUMBLING_10S.size_ms)
    return out.select("key", "window_start", "window_end", "value", "window_type")


def late_audit_by_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Per window type and key: late pairs dropped, their value, and the largest lag behind progress.

    The tumbling rows equal late_data_audit; the sliding and session rows
    show what the other two jobs lose to the same delay.
    """
    pairs = L.late_pairs(_events_with_progress(spark, folder))
    return pairs.groupBy("window_type", F.col("id").alias("key")).agg(
        F.count(F.lit(1)).alias("late_events"),
        F.sum("value").alias("late_value"),
        F.max(F.col("high_before") - F.col("t_ms")).alias("max_behind_ms"),
    )


def partition_progress_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival minute: how far the slowest topic partition's event-time progress trails the fastest.

    A partition's progress after a minute is the largest event time of its
    valid events that arrived up to the end of that minute. ``skew_ms`` is
    the fastest minus the slowest progress among partitions that have any;
    it is what a job following its slowest partition waits for.
    """
    ev = L.with_event_millis(valid_events(spark, folder))
    per = ev.groupBy(F.date_trunc("minute", "arrival").alias("minute"), "partition").agg(F.max("t_ms").alias("_m"))
    # Carry each partition's progress forward into the minutes in which only others had arrivals.
    parts = per.agg(F.collect_set("partition")).scalar()
    grid = per.select("minute").distinct().withColumn("_parts", parts).select("minute", F.explode("_parts").alias("partition"))
    filled = grid.join(per.withColumnRenamed("_m", "_p"), ["minute", "partition"], "left")
    carry = Window.partitionBy("partition").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = filled.withColumn("_p", F.max("_p").over(carry)).where("_p is not null")
    return filled.groupBy("minute").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.timestamp_millis(F.max("_p")).alias("fastest"),
        F.timestamp_millis(F.min("_p")).alias("slowest"),
        (F.max("_p") - F.min("_p")).alias("skew_ms"),
    )


def _between(least: int, below: int) -> Callable[[Column], Column]:
    return lambda lag: (lag >= least) & (lag < below)


def late_gap_profile(spark: SparkSession, folder: str, delays_s: tuple[int, ...] = (5, 10, 30, 60)) -> DataFrame:
    """Per window type: events and event-window pairs that a longer watermark delay would keep.

    One pass counts them for all delays at once.
    """
    events = _events_with_progress(spark, folder)
    rows, counts = [], []
    for shape in L.DEFAULT_SHAPES:
        # How far progress was past each window's end; an event is lost once all of its windows are.
        behind = F.transform(L.windows_of((shape,)), lambda w: F.col("high_before") - w["we_ms"])
        for delay in delays_s:
            gained = _between(L.DEFAULT_DELAY_MS, 1000 * delay)
            name = f"{shape.window_type}_{delay}"
            counts += [F.count_if(gained(F.array_min(behind))).alias(f"e_{name}"), F.coalesce(F.sum(F.size(F.filter(behind, gained))), F.lit(0)).alias(f"p_{name}")]
            rows.append(F.struct(F.lit(shape.window_type).alias("window_type"), F.lit(delay).alias("delay_s"), F.col(f"e_{name}").alias("more_events"), F.col(f"p_{name}").alias("more_pairs")))
    return events.agg(*counts).select(F.inline(F.array(*rows)))


# Accuracy of a delay sketch: its quantiles are off by about 0.01 % of the ranks.
SKETCH_SIZE = 65_535


def delay_sketches(events: DataFrame) -> DataFrame:
    """Per UTC day of arrival and window type: a sketch of the delays that event-window pairs would have needed.

    ``events`` carry ``t_ms`` and ``high_before``. Sketches can be merged, so
    any days together need neither the events nor a new pass.
    """
    pairs = events.select(F.date_trunc("day", "arrival").alias("day"), "high_before", F.inline(L.windows_of()))
    needed = F.greatest(F.coalesce(F.col("high_before") - F.col("we_ms") + 1, F.lit(0)), F.lit(0))
    return pairs.groupBy("day", "window_type").agg(F.count("*").alias("pairs"), F.kll_sketch_agg_bigint(needed, F.lit(SKETCH_SIZE)).alias("delays"))


def watermark_delay_quantiles(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The watermark delay that keeps 99 % and 99.9 % of event-window pairs, per day and window type.

    ``output`` keeps the sketches from which the delays are read.
    """
    sketches = written(spark, delay_sketches(_events_with_progress(spark, folder)), output, "delay-sketches")
    return sketches.select("day", "window_type", "pairs", *_kept_shares("delays"))


def delays_over_days(sketches: DataFrame) -> DataFrame:
    """The same delays for all days of a table of sketches together."""
    merged = sketches.groupBy("window_type").agg(F.sum("pairs").alias("pairs"), F.kll_merge_agg_bigint("delays").alias("delays"))
    return merged.select("window_type", "pairs", *_kept_shares("delays"))


def _kept_shares(sketch: str) -> list[Column]:
    return [F.kll_sketch_get_quantile_bigint(sketch, F.lit(share)).alias(name) for share, name in ((0.99, "delay_99_ms"), (0.999, "delay_999_ms"))]

"""Event-time progress, late data and closed windows.

The window jobs share one notion of progress: the largest event time among
valid events that arrived earlier (arrival order is record time, then
partition, then offset). A (event, window) pair is late when the window's
end plus the delay is at or below that value, and a window is emitted once
the largest event time of all events reaches its end plus the delay.

:func:`with_high_before` computes the progress each event sees with the
hierarchical prefix of :mod:`tempora.operators.ordering`. On top of it,
:func:`job_step` runs one increment of a window job: it takes the state left
by earlier input (largest event time so far and the windows still open),
folds in new events, emits the windows that closed, and returns the new
state. A whole-table run is one step from an empty state; a restarted job
is two steps sharing state written to its checkpoint folder; a streaming
job calls the step once per micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators import windows as W
from tempora.operators.exact_sums import rounded_sum, whole_parts
from tempora.operators.ordering import smallest_from, with_prior

ARRIVAL_ORDER_TIES = ["partition", "offset"]
# Window-sized buckets are summed up in parents of this many.
BUCKET_LEVELS = (10_000,)


@dataclass(frozen=True)
class Shape:
    """A window shape: tumbling (size), sliding (size, slide) or session (gap)."""

    window_type: str
    size_ms: int = 0
    slide_ms: int = 0
    gap_ms: int = 0

    @property
    def is_session(self) -> bool:
        return self.window_type == W.SESSION


TUMBLING_10S = Shape(W.TUMBLING, size_ms=10_000)
SLIDING_10S_5S = Shape(W.SLIDING, size_ms=10_000, slide_ms=5_000)
SESSION_30S = Shape(W.SESSION, gap_ms=30_000)
DEFAULT_SHAPES = (TUMBLING_10S, SLIDING_10S_5S, SESSION_30S)
DEFAULT_DELAY_MS = 2_000


def with_event_millis(ev: DataFrame) -> DataFrame:
    """Add ``t_ms``, the event time in epoch milliseconds."""
    return ev.withColumn("t_ms", F.unix_millis("event_time"))


def with_high_before(ev: DataFrame, floor: Column | None = None) -> DataFrame:
    """Add ``high_before``: largest ``t_ms`` among events that arrived earlier.

    ``floor`` is the largest event time left by earlier input (null when
    there is none); it is folded in so a later increment continues where
    the previous one stopped.
    """
    out = with_prior(ev, "arrival", ARRIVAL_ORDER_TIES, "high_before", "max", "t_ms")
    if floor is not None:
        out = out.withColumn("high_before", F.greatest(F.col("high_before"), floor))
    return out


def window_pairs(ev: DataFrame, shape: Shape) -> DataFrame:
    """Each event once per window of the shape: adds ``ws_ms``, ``we_ms``, ``window_type``.

    For sessions the pair is the event's own window ``[t, t + gap)``.
    """
    if shape.is_session:
        out = ev.withColumn("ws_ms", F.col("t_ms")).withColumn("we_ms", F.col("t_ms") + shape.gap_ms)
    else:
        out = W.assign_windows(ev, "t_ms", shape.size_ms, shape.slide_ms or None)
    return out.withColumn("window_type", F.lit(shape.window_type))


def is_late(delay_ms: int) -> Column:
    """The pair's window closed before the event arrived."""
    return F.col("high_before").isNotNull() & (F.col("we_ms") + delay_ms <= F.col("high_before"))


def windows_of(shapes=DEFAULT_SHAPES) -> Column:
    """All windows of an event as an array of ``window_type, ws_ms, we_ms``, from its ``t_ms``."""
    found = []
    for shape in shapes:
        slide = shape.slide_ms or shape.size_ms
        starts = [F.col("t_ms")]
        if not shape.is_session:
            starts = [F.floor(F.col("t_ms") / slide) * slide - k * slide for k in range(-(-shape.size_ms // slide))]
        length = shape.gap_ms if shape.is_session else shape.size_ms
        found += [F.struct(F.lit(shape.window_type).alias("window_type"), start.alias("ws_ms"), (start + length).alias("we_ms")) for start in starts]
    # The earliest window of a size that is no multiple of the slide may have ended before the event.
    return F.filter(F.array(*found), lambda w: F.col("t_ms") < w["we_ms"])


def late_pairs(ev: DataFrame, shapes=DEFAULT_SHAPES, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """All late (event, window) pairs of the given shapes.

    ``ev`` carries ``t_ms`` and ``high_before``.
    """
    late = F.filter(windows_of(shapes), lambda w: w["we_ms"] + delay_ms <= F.col("high_before"))
    return ev.select("*", F.inline(late))


def events_with_progress(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Valid events with ``t_ms`` and ``high_before``, for a plan that uses them once.

    The events are staged, since their order and its summary both read them.
    """
    from tempora.sources.sinks import stage

    return with_high_before(stage(spark, with_event_millis(events), "events"))


def _high_of(ev: DataFrame) -> Column:
    """The largest ``t_ms`` of a DataFrame, as a scalar subquery."""
    return ev.agg(F.max("t_ms")).scalar()


@dataclass
class StepResult:
    """Output of one job increment."""

    emitted: DataFrame  # key, window_type, ws_ms, we_ms, value
    open: DataFrame  # key, ws_ms, we_ms (or start_ms, last_ms), value
    high: DataFrame  # one row: high_ms


@dataclass
class Progress:
    """Events annotated with the progress each one saw, and the new progress."""

    events: DataFrame  # valid events with t_ms and high_before
    high: DataFrame  # one row: high_ms


def prepare(spark: SparkSession, new_events: DataFrame, prev_high: DataFrame | None = None, staged: bool = True) -> Progress:
    """Annotate new events with the progress they saw (and compute the new progress).

    With ``staged`` the annotated events are written once to the checkpoint
    folder, so several window shapes can share them without recomputing the
    arrival-order prefix or re-reading the topic.
    """
    from tempora.sources.sinks import stage

    ev = with_event_millis(new_events)
    if staged:
        ev = stage(spark, ev, "events")
    floor = prev_high.agg(F.max("high_ms")).scalar() if prev_high is not None else None
    # The new progress needs only the events' largest time, not their order.
    new_high_col = F.greatest(F.max("t_ms"), floor) if floor is not None else F.max("t_ms")
    high = ev.agg(new_high_col.alias("high_ms"))
    ev = with_high_before(ev, floor)
    if staged:
        ev = stage(spark, ev, "events-progress")
        high = stage(spark, high, "progress")
    return Progress(ev, high)


def job_step(
    spark: SparkSession,
    new_events: DataFrame,
    shape: Shape,
    prev_high: DataFrame | None = None,
    prev_open: DataFrame | None = None,
    delay_ms: int = DEFAULT_DELAY_MS,
    progress: Progress | None = None,
    split: tuple[str, ...] = (),
) -> StepResult:
    """One increment of an event-time window job.

    ``new_events`` are valid events (key column ``id``) that arrived after
    everything folded into the state. Late pairs are dropped against the
    progress the event saw; the surviving values are added to the open
    windows; windows whose end plus delay is at or below the new progress
    are emitted; the rest stay open. Pass ``progress`` (from
    :func:`prepare`) to share the annotated events between shapes. Columns to
    ``split`` by keep a window's value apart in several rows.
    """
    progress = progress or prepare(spark, new_events, prev_high)
    ev, high = progress.events, progress.high
    high_now = high.agg(F.max("high_ms")).scalar()
    if shape.is_session:
        return _session_step(ev, shape, prev_open, high, high_now, delay_ms, split)
    pairs = window_pairs(ev, shape).where(~is_late(delay_ms))
    window = ["key", "ws_ms", "we_ms", *split]
    partial = pairs.withColumnRenamed("id", "key").groupBy(*window).agg(F.sum("value").alias("value"))
    if prev_open is not None:
        partial = partial.unionByName(prev_open.select(*window, "value"))
        partial = partial.groupBy(*window).agg(F.sum("value").alias("value"))
    closed = F.col("we_ms") + delay_ms <= high_now
    emitted = partial.where(closed).withColumn("window_type", F.lit(shape.window_type))
    still_open = partial.where(~closed | high_now.isNull())
    return StepResult(emitted.select("key", "window_type", "ws_ms", "we_ms", *split, "value"), still_open, high)


def _session_step(ev, shape: Shape, prev_open, high, high_now, delay_ms, split) -> StepResult:
    gap = shape.gap_ms
    # A session event is late when its own window [t, t + gap) had closed.
    kept = ev.where(~(F.col("high_before").isNotNull() & (F.col("t_ms") + gap + delay_ms <= F.col("high_before"))))
    measures = [W.Measure("value", F.col("value"), "sum")]
    local = W.local_sessions(kept.withColumnRenamed("id", "key"), ["key", *split], "event_time", gap, measures)
    if prev_open is not None:
        local = local.unionByName(prev_open.select("key", *split, "start_ms", "last_ms", "value"))
    sessions = W.session_intervals(local, ["key"], "start_ms", "last_ms", gap, measures, split)
    # Emitted sessions are closed; they are final once no event that is
    # still on time can reach them (last + 2 * gap + delay <= progress).
    final = F.col("last_ms") + 2 * gap + delay_ms <= high_now
    emitted = sessions.where(final).select(
        "key", F.lit(shape.window_type).alias("window_type"),
        F.col("start_ms").alias("ws_ms"), (F.col("last_ms") + gap).alias("we_ms"), *split, "value",
    )
    still_open = sessions.where(~final | high_now.isNull())
    return StepResult(emitted, still_open, high)


def closed_at_end(open_windows: DataFrame, shape: Shape, high: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Windows of the final state that are closed by the final progress."""
    high_now = high.agg(F.max("high_ms")).scalar()
    if shape.is_session:
        out = open_windows.select(
            *open_windows.columns, F.col("start_ms").alias("ws_ms"), (F.col("last_ms") + shape.gap_ms).alias("we_ms")
        ).drop("start_ms", "last_ms")
    else:
        out = open_windows
    return out.where(F.col("we_ms") + delay_ms <= high_now).withColumn("window_type", F.lit(shape.window_type))


def final_results(step: StepResult, shape: Shape, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Everything a job has emitted once its input is exhausted.

    Windows emitted during the run, plus sessions that are closed but were
    held back because a later on-time event could still have joined them.
    """
    out = step.emitted
    if shape.is_session:
        out = out.unionByName(closed_at_end(step.open, shape, step.high, delay_ms))
    return out


def as_result_rows(df: DataFrame) -> DataFrame:
    """Millisecond bounds to the result record: key, window_start, window_end, value, window_type."""
    return df.select(
        "key",
        F.timestamp_millis("ws_ms").alias("window_start"),
        F.timestamp_millis("we_ms").alias("window_end"),
        "value",
        "window_type",
    )


def in_parts(progress: Progress) -> Progress:
    """The same events with their values split into whole numbers, for job steps that are split by ``bin``."""
    return Progress(progress.events.select("*", F.inline(whole_parts(F.col("value")))).drop("value").withColumnRenamed("part", "value"), progress.high)


def put_together(rows: DataFrame) -> DataFrame:
    """One row per window again, with the exact sum of its parts rounded once."""
    parts = F.collect_list(F.struct("bin", F.col("value").alias("part")))
    windows = rows.groupBy("key", "window_type", "ws_ms", "we_ms").agg(parts.alias("parts"))
    return windows.select("key", "window_type", "ws_ms", "we_ms", rounded_sum("parts").alias("value"))


def window_job(
    spark: SparkSession,
    events: DataFrame,
    shape: Shape,
    delay_ms: int = DEFAULT_DELAY_MS,
    progress: Progress | None = None,
    exact: bool = False,
) -> DataFrame:
    """Final result of a window job over a whole event table; ``exact`` sums are rounded only once."""
    if exact:
        step = job_step(spark, events, shape, delay_ms=delay_ms, progress=in_parts(progress or prepare(spark, events)), split=("bin",))
        return as_result_rows(put_together(final_results(step, shape, delay_ms)))
    step = job_step(spark, events, shape, delay_ms=delay_ms, progress=progress)
    return as_result_rows(final_results(step, shape, delay_ms))


def close_times(ev: DataFrame, emitted: DataFrame, size_ms: int, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """When each emitted tumbling window closed.

    ``closed_at`` is the arrival of the first event (arrival order) whose
    event time reaches ``window_end + delay``: from that event on, the
    progress is past the window. Event times are bucketed on the window
    grid shifted by the delay, so the threshold of window end ``k * size``
    is exactly the start of bucket ``k``; the first arrival in buckets
    ``>= k`` is a suffix minimum over the buckets that hold an event or a
    threshold, however far apart they lie.
    """
    ev = with_event_millis(ev)
    order = F.struct("arrival", "partition", "offset")
    bucket = F.floor((F.col("t_ms") - delay_ms) / size_ms)
    per_bucket = ev.groupBy(bucket.alias("b")).agg(F.min(order).alias("first"))
    wins = emitted.withColumn("b", F.floor(F.col("we_ms") / size_ms))
    # Thresholds without events of their own need the first arrival of any later bucket.
    needed = wins.select("b").distinct().join(per_bucket, "b", "full").select("b", F.col("first").alias("m"))
    filled = smallest_from(needed, "b", BUCKET_LEVELS).withColumnRenamed("from_here", "first_from")
    out = wins.join(filled, "b", "left")
    closed_at = F.col("first_from.arrival")
    return out.where(closed_at.isNotNull()).select(
        "key",
        F.timestamp_millis("ws_ms").alias("window_start"),
        F.timestamp_millis("we_ms").alias("window_end"),
        closed_at.alias("closed_at"),
        (F.unix_millis(closed_at) - F.col("we_ms")).alias("delay_ms"),
    )


def slowest_partition_windows(
    ev: DataFrame, partitions: DataFrame, size_ms: int, delay_ms: int = DEFAULT_DELAY_MS
) -> DataFrame:
    """Tumbling job whose progress is that of the slowest topic partition.

    Before a message, each partition's progress is the largest event time of
    its own earlier valid events, and the watermark is the smallest of them
    (none until every partition of ``partitions`` has one). A pair with
    window end ``e`` is late when every partition already had an event at or
    after ``X = e + delay`` before it arrived, that is, when the latest of the
    partitions' first arrivals reaching ``X`` precedes the event. Windows are
    emitted once every partition has reached ``X``.

    With ``X`` on the window grid shifted by the delay, "first arrival
    reaching X" is a suffix minimum per partition over event-time buckets;
    the bucket table has a row per topic partition and bucket that occurs.
    """
    ev = with_event_millis(ev)
    order = F.struct("arrival", "partition", "offset")
    bucket = F.floor((F.col("t_ms") - delay_ms) / size_ms)
    per_pb = ev.groupBy("partition", bucket.alias("b")).agg(F.min(order).alias("first"))
    pairs = window_pairs(ev, Shape(TUMBLING_10S.window_type, size_ms=size_ms)).withColumn("b", F.floor(F.col("we_ms") / size_ms))
    needed = pairs.select("b").union(per_pb.select("b")).distinct()
    all_parts = partitions.agg(F.collect_set("partition")).scalar()
    every = needed.withColumn("_parts", all_parts).select("b", F.explode("_parts").alias("partition"))
    filled = every.join(per_pb, ["partition", "b"], "left")
    suffix = Window.partitionBy("partition").orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = filled.withColumn("reach", F.min("first").over(suffix))
    n_parts = partitions.agg(F.count_distinct("partition")).scalar()
    reach_all = filled.groupBy("b").agg(
        F.max("reach").alias("reach_all"), F.count("reach").alias("_n")
    ).where(F.col("_n") == n_parts).select("b", "reach_all")
    pairs = pairs.join(reach_all, "b", "left")
    late = F.col("reach_all").isNotNull() & (F.col("reach_all") < order)
    sums = pairs.where(~late).groupBy(F.col("id").alias("key"), "ws_ms", "we_ms", "b").agg(F.sum("value").alias("value"))
    emitted = sums.join(reach_all, "b").select("key", F.lit(W.TUMBLING).alias("window_type"), "ws_ms", "we_ms", "value")
    return as_result_rows(emitted)

"""Window operators: tumbling, sliding and session aggregation.

Windows are epoch-aligned and half-open, ``[start, start + size)``, on a
timestamp column floored to the millisecond. Tumbling and sliding windows
use Spark's ``window`` expression, so a keyed sum plans as a partial
aggregate, one hash exchange on (key, window) and a final aggregate; the
same call works on a streaming DataFrame with a watermark.

Sessions use a two-level plan instead of ``session_window`` in batch. The
built-in batch plan shuffles on the key alone and sorts every event of a key
in one task, which a key holding a large share of the rows cannot survive.
Here events are first sessionised within (key, time chunk) groups, which
spreads a hot key over many tasks; then the per-chunk sessions of each key,
at most about ``span / chunk + span / gap`` rows per key however many events
it has, are merged across chunk borders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TUMBLING = "Tumbling"
SLIDING = "Sliding"
SESSION = "Session"

TOPIC_OF = {
    TUMBLING: "tumbling_window_out",
    SLIDING: "sliding_window_out",
    SESSION: "session_window_out",
}

MS = 1000
SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, floored."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)


def floor_to_millis(ts: Column | str) -> Column:
    """A timestamp floored to the millisecond."""
    return F.timestamp_millis(millis(ts))


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def window_sum(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size_ms: int,
    slide_ms: int | None = None,
    measures: dict[str, Column] | None = None,
) -> DataFrame:
    """Aggregate per key and epoch-aligned tumbling (or sliding) window.

    ``measures`` maps output names to aggregate columns; by default
    ``value = sum(value)``. Returns ``keys..., window_start, window_end,
    measures...``; windows without rows give no row.
    """
    measures = measures or {"value": F.sum("value")}
    if slide_ms and slide_ms != size_ms:
        w = F.window(ts, _interval(size_ms), _interval(slide_ms))
    else:
        w = F.window(ts, _interval(size_ms))
    agg = df.groupBy(*keys, w.alias("_w")).agg(*[c.alias(n) for n, c in measures.items()])
    return agg.select(
        *keys,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *measures.keys(),
    )


@dataclass(frozen=True)
class Measure:
    """A mergeable session measure: input column and how partials combine."""

    name: str
    column: Column
    kind: str  # "sum", "count", "min" or "max"

    def partial(self) -> Column:
        if self.kind == "count":
            return F.count(self.column).alias(self.name)
        return getattr(F, self.kind)(self.column).alias(self.name)

    def merge(self) -> Column:
        fn = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}[self.kind]
        return fn(self.name).alias(self.name)


def session_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_ms: str,
    last_ms: str,
    gap_ms: int,
    measures: Sequence[Measure],
    split: Sequence[str] = (),
) -> DataFrame:
    """Merge intervals of each key whose distance is at most ``gap_ms``.

    Input rows are intervals ``[start_ms, last_ms]`` carrying partial
    measures (already aggregated under each measure's name); a single event
    is the interval ``[t, t]``. Two intervals join one session when the later
    one starts no more than ``gap_ms`` after the earlier ones end. Returns
    ``keys..., start_ms, last_ms, measures...``. With columns to ``split`` by, a
    session gives one row for each of their values, all with its full bounds.
    """
    w = Window.partitionBy(*keys).orderBy(start_ms, last_ms)
    prev_last = F.max(last_ms).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_last.isNull() | (F.col(start_ms) - prev_last > gap_ms), 1).otherwise(0)
    flagged = df.withColumn("_o", opens)
    tagged = flagged.withColumn("_sid", F.sum("_o").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if split:
        session = Window.partitionBy(*keys, "_sid")
        tagged = tagged.withColumns({start_ms: F.min(start_ms).over(session), last_ms: F.max(last_ms).over(session)})
    return tagged.groupBy(*keys, "_sid", *split).agg(
        F.min(start_ms).alias(start_ms),
        F.max(last_ms).alias(last_ms),
        *[m.merge() for m in measures],
    ).drop("_sid")


def local_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_ms: int,
    measures: Sequence[Measure],
    chunk_ms: int | None = None,
) -> DataFrame:
    """First level: each key's events of one time chunk as one interval.

    A chunk is never wider than the gap, so its events always share a session
    and a plain aggregation combines them, before the shuffle and without a
    sort. Returns ``keys..., start_ms, last_ms, measures...``; intervals of
    neighbouring chunks may still have to be merged by
    :func:`session_intervals`.
    """
    t = millis(ts)
    chunk = F.floor(t / min(chunk_ms or gap_ms, gap_ms)).alias("_chunk")
    return df.groupBy(*keys, chunk).agg(F.min(t).alias("start_ms"), F.max(t).alias("last_ms"), *[m.partial() for m in measures]).drop("_chunk")


def session_sum(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_ms: int,
    measures: Sequence[Measure] | None = None,
    chunk_ms: int | None = None,
) -> DataFrame:
    """Event-time sessions per key with an inactivity gap, in batch.

    A session starts at a key's first event and wherever the time since the
    previous event exceeds ``gap_ms`` (equal to the gap still joins). Returns
    ``keys..., window_start (first event), window_end (last event + gap),
    measures...``.
    """
    measures = list(measures or [Measure("value", F.col("value"), "sum")])
    local = local_sessions(df, keys, ts, gap_ms, measures, chunk_ms)
    merged = session_intervals(local, keys, "start_ms", "last_ms", gap_ms, measures)
    return merged.select(
        *keys,
        F.timestamp_millis(F.col("start_ms")).alias("window_start"),
        F.timestamp_millis(F.col("last_ms") + gap_ms).alias("window_end"),
        *[m.name for m in measures],
    )


def window_result(df: DataFrame, window_type: str, key: str = "key", value: str = "value") -> DataFrame:
    """Project aggregated windows onto the result record with its type label."""
    return df.select(
        F.col(key).alias("key"),
        F.col(value).alias("value"),
        "window_start",
        "window_end",
        F.lit(window_type).alias("window_type"),
    )


def label_topic(df: DataFrame, type_col: str = "window_type") -> DataFrame:
    """Add the output topic of each result row, by its window type."""
    expr = F.when(F.col(type_col) == TUMBLING, TOPIC_OF[TUMBLING]).when(
        F.col(type_col) == SLIDING, TOPIC_OF[SLIDING]
    ).when(F.col(type_col) == SESSION, TOPIC_OF[SESSION])
    return df.withColumn("topic", expr)


def assign_windows(df: DataFrame, t_ms: str, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """Each row once per window containing it: adds ``ws_ms`` and ``we_ms``.

    Epoch-aligned windows ``[s, s + size)`` with ``s`` a multiple of the
    slide; with no slide (tumbling) each row has exactly one window.
    """
    slide = slide_ms or size_ms
    per_row = -(-size_ms // slide)
    last_start = F.floor(F.col(t_ms) / slide) * slide
    if per_row == 1:
        return df.withColumn("ws_ms", last_start).withColumn("we_ms", F.col("ws_ms") + size_ms)
    k = F.explode(F.sequence(F.lit(0), F.lit(per_row - 1)))
    out = df.withColumn("_k", k).withColumn("ws_ms", last_start - F.col("_k") * slide)
    out = out.withColumn("we_ms", F.col("ws_ms") + size_ms)
    return out.where(F.col(t_ms) < F.col("we_ms")).drop("_k")

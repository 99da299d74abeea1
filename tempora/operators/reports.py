"""Text and JSON renderings of results and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.text import human_utc, iso_compact_millis, iso_millis, two_decimals
from tempora.operators import windows as W

RUNNING_METRIC = "TotalMessages"


def _with_infinite_values(payload: Column) -> Column:
    """Write infinite values as numbers, which JSON readers take as infinite again."""
    for sign in ("", "-"):
        payload = F.replace(payload, F.lit(f'"value":"{sign}Infinity"'), F.lit(f'"value":{sign}1e999'))
    return payload


def result_payload(df: DataFrame) -> Column:
    """A window result as its JSON message: key, value, windowStart, windowEnd, windowType."""
    fields = F.struct(
        F.col("key").alias("key"),
        F.col("value").alias("value"),
        iso_millis(F.col("window_start")).alias("windowStart"),
        iso_millis(F.col("window_end")).alias("windowEnd"),
        F.col("window_type").alias("windowType"),
    )
    return _with_infinite_values(F.to_json(fields))


def event_payload() -> Column:
    """An event as its JSON message: id, timestamp (RFC 3339, ms), value."""
    fields = F.struct(F.col("id").alias("id"), iso_millis(F.col("event_time")).alias("timestamp"), F.col("value").alias("value"))
    return _with_infinite_values(F.to_json(fields))


def metric_payload(count: Column, emitted_at: Column, metric: str = RUNNING_METRIC) -> Column:
    """A running count as {"metric":..,"count":N,"timestamp":"..Z"} with no spaces."""
    return F.to_json(
        F.struct(
            F.lit(metric).alias("metric"),
            count.cast("bigint").alias("count"),
            iso_compact_millis(emitted_at).alias("timestamp"),
        )
    )


def tumbling_line(events: Column) -> Column:
    return F.format_string("TUMBLING [10s]: Total events = %d", events)


def sliding_line(events: Column) -> Column:
    return F.format_string("SLIDING [10s/5s]: Total events = %d", events)


def session_line(user: Column, events: Column) -> Column:
    return F.concat(F.lit("SESSION ["), user, F.lit(", gap=30s]: events = "), events.cast("string"))


def running_line(count: Column) -> Column:
    return F.concat(F.lit("Analytics Result: count="), count.cast("string"))


def report_fields(df: DataFrame) -> DataFrame:
    """Display fields of accepted results: value to two decimals, readable UTC bounds."""
    return df.select(
        "topic",
        "partition",
        "offset",
        "window_type",
        "key",
        two_decimals(F.col("value")).alias("value_text"),
        human_utc(F.col("window_start")).alias("start_text"),
        human_utc(F.col("window_end")).alias("end_text"),
    )


def report_block(df: DataFrame) -> Column:
    """The consumer's five-line block for one accepted result."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("--- New Result from topic: '"), F.col("topic"), F.lit("' ---")),
        F.concat(F.lit("  Type:    "), F.col("window_type")),
        F.concat(F.lit("  Key:     "), F.col("key")),
        F.concat(F.lit("  Value:   "), two_decimals(F.col("value"))),
        F.concat(F.lit("  Window:  "), human_utc(F.col("window_start")), F.lit(" -> "), human_utc(F.col("window_end"))),
    )


def consumer_rows(parsed: DataFrame) -> DataFrame:
    """What the results reader shows of parsed result messages: a report block, or the raw text of a rejected one."""
    return parsed.select(
        "topic", "partition", "offset", "accepted",
        F.when(F.col("accepted"), report_block(parsed)).alias("report"),
        F.when(~F.col("accepted"), F.col("raw")).alias("raw"),
    )


def count_lines(tumbling: DataFrame, sliding: DataFrame, sessions: DataFrame) -> DataFrame:
    """Processing-time counts with their text lines: all messages per window, and each user's sessions."""
    events = F.col("events")
    kinds = [
        (tumbling, W.TUMBLING, F.lit("all"), tumbling_line(events)),
        (sliding, W.SLIDING, F.lit("all"), sliding_line(events)),
        (sessions, W.SESSION, F.col("user_id"), session_line(F.col("user_id"), events)),
    ]
    rows = [df.select(F.lit(kind).alias("window_type"), key.alias("key"), "window_start", "window_end", "events", line.alias("line")) for df, kind, key, line in kinds]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])

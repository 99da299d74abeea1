"""Typed records from topic payloads.

Three readers, one per payload kind:

* :func:`parse_events` -- strict event ingest. A payload is accepted only
  when it is UTF-8 text holding one JSON object whose fields are ``id``,
  ``timestamp`` and ``value`` (a repeated field keeps its last value), with
  ``id`` a string, number or boolean, ``timestamp`` a zoned ISO-8601 text or
  epoch seconds with up to nine decimals, and ``value`` a number, a numeric
  string, null or absent (0.0). Everything else is rejected and kept aside
  with its raw text.
* :func:`parse_actions` -- lenient action ingest. Every message yields a row;
  missing fields and unparseable payloads become ``unknown``.
* :func:`parse_results` -- window-result ingest. All five result fields are
  required, none null or repeated; extra fields are ignored.

All three are column expressions over the topic rows, so they run inside
whole-stage code generation on tables and streams alike.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions import jsonparse as J
from tempora.functions.text import is_utf8, utf8_text

EVENT_FIELDS = ["id", "timestamp", "value"]
ACTION_FIELDS = ["userId", "action"]
RESULT_FIELDS = ["key", "value", "windowStart", "windowEnd", "windowType"]
UNKNOWN = "unknown"


def _time(v: Column, kind: Column, text: Column, pattern: str = J.ISO_ZONED_PATTERN) -> Column:
    """Date-time text or epoch-seconds number as a timestamp, floored to the millisecond."""
    return F.timestamp_millis(F.coalesce(J.text_millis(kind, text, pattern), J.epoch_seconds_millis(v, kind)))


def _once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Evaluate expensive expressions exactly once per row.

    The expressions are produced by a one-row generator, so the optimizer
    cannot copy them into filters pushed down from later steps (a pushed
    filter would otherwise re-parse the payload once per reference).
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def parse_events(df: DataFrame, forgiving: bool = False, causes: bool = False) -> DataFrame:
    """Add the strict event reading of each topic row.

    Output columns: the message id (topic, partition, offset), ``arrival``
    (record time), ``accepted``, ``id``, ``event_time`` (floored to the
    millisecond), ``value`` and ``raw`` (payload as UTF-8 with U+FFFD for bad
    bytes; null for a null payload). A ``forgiving`` reading ignores extra
    fields and takes a time without zone as UTC. With ``causes`` there is also
    ``cause``, the first fault of a rejected message: ``empty``, ``encoding``,
    ``json`` (not one object), ``field`` (one too many), ``id``, ``timestamp`` or
    ``value``.
    """
    ids = ["topic", "partition", "offset", "arrival"]
    text = F.col("value").cast("string")
    ok_utf8 = is_utf8(F.col("value"))
    topic = df.withColumnRenamed("timestamp", "arrival")
    if causes:
        topic, ids = topic.withColumn("_encoding", ~F.coalesce(ok_utf8, F.lit(True))), [*ids, "_encoding"]
    parsed = topic.select(
        *ids,
        utf8_text(F.col("value")).alias("raw"),
        F.when(ok_utf8, J.parse_wrapped(text, EVENT_FIELDS)).alias("_w"),
        F.when(ok_utf8, J.top_level_keys(text)).alias("_keys"),
    ).withColumn("_j", J.single_object(F.col("_w")))
    # Field types and the time text, each evaluated once.
    typed = _once(
        parsed,
        ids + ["raw", "_j", "_keys"],
        _tid=J.json_type(F.col("_j.id")),
        _tts=J.json_type(F.col("_j.timestamp")),
        _tval=J.json_type(F.col("_j.value")),
        _tstext=F.try_variant_get(F.col("_j.timestamp"), "$", "string"),
        _valtext=F.try_variant_get(F.col("_j.value"), "$", "string"),
    )
    tid, tts, tval = F.col("_tid"), F.col("_tts"), F.col("_tval")
    id_ok = tid.isin("STRING", "BOOLEAN") | J.is_number(tid)
    time_pattern = f"{J.ISO_ZONED_PATTERN}|{J.ISO_LOCAL_PATTERN}" if forgiving else J.ISO_ZONED_PATTERN
    value = (
        F.when(F.col("_j.value").isNull() | (tval == "VOID"), F.lit(0.0))
        .when(J.is_number(tval), F.try_variant_get(F.col("_j.value"), "$", "double"))
        .when((tval == "STRING") & F.col("_valtext").rlike(J.DECIMAL_TEXT_PATTERN), F.col("_valtext").try_cast("double"))
    )
    # A step of its own: the JVM does not compile the code of a step that holds much more.
    timed = _once(typed, typed.columns, event_time=_time(F.col("_j.timestamp"), tts, F.col("_tstext"), time_pattern))
    fields = _once(
        timed,
        ids + ["raw", "event_time"] + ["_j", "_keys"] * causes,
        id=F.when(id_ok, J.scalar_text(F.col("_j.id"), F.col("raw"), "id", tid)),
        value=value,
        _shape_ok=F.col("_j").isNotNull() & (F.lit(forgiving) | J.only_keys(F.col("_keys"), EVENT_FIELDS)),
    )
    accepted = (
        F.col("_shape_ok")
        & F.col("id").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("value").isNotNull()
    )
    cause = (
        F.when(F.coalesce(F.length("raw"), F.lit(0)) == 0, "empty")
        .when(F.col("_encoding"), "encoding")
        .when(F.col("_j").isNull(), "json")
        .when(~F.col("_shape_ok"), "field")
        .when(F.col("id").isNull(), "id")
        .when(F.col("event_time").isNull(), "timestamp")
        .when(F.col("value").isNull(), "value")
    ) if causes else None
    found = [*ids, "raw", F.coalesce(accepted, F.lit(False)).alias("accepted"), "id", "event_time", "value"]
    return fields.select(*found, cause.alias("cause")).drop("_encoding") if causes else fields.select(*found)


def accepted_events(df: DataFrame) -> DataFrame:
    """Valid events, one row per message: partition, offset, id, event_time, value, arrival.

    Landing copies are removed after parsing, on the narrow typed rows, so
    the de-duplicating shuffle carries a few dozen bytes per event instead of
    the raw payload.
    """
    ev = parse_events(df).where(F.col("accepted"))
    ev = ev.select("topic", "partition", "offset", "id", "event_time", "value", "arrival")
    # Copies are equal in every column; distinct() hashes them where dropDuplicates() would sort.
    return ev.distinct()


def rejected_events(df: DataFrame) -> DataFrame:
    """Messages the strict event schema rejects, with their raw text."""
    ev = parse_events(df).where(~F.col("accepted"))
    ev = ev.select("topic", "partition", "offset", "arrival", "raw")
    return ev.distinct()


def recovered_events(df: DataFrame) -> DataFrame:
    """Events among the rejected messages whose only faults are extra fields or a time without zone."""
    # Bytes that are not UTF-8 cannot be recovered; of all others, the raw text is the payload.
    rejects = rejected_events(df.where(is_utf8(F.col("value"))))
    again = rejects.select("topic", "partition", "offset", F.col("arrival").alias("timestamp"), F.col("raw").cast("binary").alias("value"))
    return parse_events(again, forgiving=True).where("accepted").select("topic", "partition", "offset", "id", "event_time", "value")


def _lenient_text(v: Column, text: Column, field: str) -> Column:
    """A field's text: strings as is, numbers/booleans as JSON text, null as 'null', containers ''."""
    return (
        F.when(v.isNull(), F.lit(UNKNOWN))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(J.is_container(v), F.lit(""))
        .otherwise(J.scalar_text(v, text, field))
    )


def parse_actions(df: DataFrame) -> DataFrame:
    """Lenient user-action reading: one row per topic row, never dropped.

    A payload that is one JSON object gives the text of ``userId`` and
    ``action`` (absent -> unknown); anything else gives unknown for both.
    """
    text = utf8_text(F.col("value"))
    parsed = _once(
        df.withColumnRenamed("timestamp", "arrival"),
        ["topic", "partition", "offset", "arrival"],
        _text=F.coalesce(text, F.lit("")),
        _w=J.parse_wrapped(F.coalesce(text, F.lit("")), ACTION_FIELDS),
    ).withColumn("_j", J.single_object(F.col("_w")))
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "arrival",
        F.when(F.col("_j").isNull(), F.lit(UNKNOWN)).otherwise(_lenient_text(F.col("_j.userId"), F.col("_text"), "userId")).alias("user_id"),
        F.when(F.col("_j").isNull(), F.lit(UNKNOWN)).otherwise(_lenient_text(F.col("_j.action"), F.col("_text"), "action")).alias("action"),
    )


def parse_results(df: DataFrame) -> DataFrame:
    """Window-result reading: accepted flag, typed fields and raw text.

    ``raw`` is the payload as UTF-8 text, or the empty string when the
    payload is null or not valid UTF-8 (the consumer never shows bad bytes).
    """
    valid = is_utf8(F.col("value"))
    text = F.col("value").cast("string")
    parsed = df.withColumnRenamed("timestamp", "arrival").select(
        "topic", "partition", "offset", "arrival",
        F.when(valid, text).otherwise(F.lit("")).alias("raw"),
        F.when(valid, J.parse_wrapped(text, RESULT_FIELDS)).alias("_w"),
        F.when(valid, J.top_level_keys(text)).alias("_keys"),
    ).withColumn("_j", J.single_object(F.col("_w")))
    once = reduce(and_, [J.key_count(F.col("_keys"), f) == 1 for f in RESULT_FIELDS])
    # Field types and texts, each evaluated once.
    typed = _once(
        parsed,
        ["topic", "partition", "offset", "arrival", "raw", "_j", "_keys"],
        **{f"_t_{f}": J.json_type(F.col(f"_j.{f}")) for f in RESULT_FIELDS},
        **{f"_{f}": F.try_variant_get(F.col(f"_j.{f}"), "$", "string") for f in RESULT_FIELDS if f != "value"},
    )
    string = lambda f: F.when(F.col(f"_t_{f}") == "STRING", F.col(f"_{f}"))
    # One step per time: the JVM does not compile the code of a step that holds much more.
    for name, f in {"window_start": "windowStart", "window_end": "windowEnd"}.items():
        typed = _once(typed, typed.columns, **{name: _time(F.col(f"_j.{f}"), F.col(f"_t_{f}"), F.col(f"_{f}"))})
    fields = _once(
        typed,
        ["topic", "partition", "offset", "arrival", "raw", "window_start", "window_end"],
        _shape_ok=F.col("_j").isNotNull() & once,
        key=string("key"),
        value=F.when(J.is_number(F.col("_t_value")), F.try_variant_get(F.col("_j.value"), "$", "double")),
        window_type=string("windowType"),
    )
    accepted = F.col("_shape_ok")
    for c in ["key", "value", "window_start", "window_end", "window_type"]:
        accepted = accepted & F.col(c).isNotNull()
    return fields.select(
        "topic", "partition", "offset", "arrival", "raw",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        "key", "value", "window_start", "window_end", "window_type",
    )

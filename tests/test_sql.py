"""Queries compared with their reference SQL run by DuckDB on the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from tempora.plans import events, messages

CASES = [
    ("distinct_messages", events.distinct_event_messages, events.DISTINCT_MESSAGES_SQL),
    ("repeated_payloads", events.repeated_payloads, events.REPEATED_PAYLOADS_SQL),
    ("scan_from_latest", events.scan_from_latest, events.SCAN_FROM_LATEST_SQL),
    ("topic_end_offsets", events.topic_end_offsets, events.TOPIC_END_OFFSETS_SQL),
    ("tumbling_count", messages.tumbling_count, messages.TUMBLING_COUNT_SQL),
    ("sliding_count", messages.sliding_count, messages.SLIDING_COUNT_SQL),
    ("running_count", messages.running_count, messages.RUNNING_COUNT_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return round((v - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, name, query, sql):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for t in ("event_topic", "message_topic", "result_topic"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    df = query(spark, folder)
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == expected

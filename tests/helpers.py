"""Small builders for test inputs."""

import datetime as dt

from tempora.sources.topics import TOPIC_SCHEMA

BASE = dt.datetime(2024, 1, 1)


def at(ms: int) -> dt.datetime:
    """2024-01-01T00:00:00Z plus ``ms`` milliseconds (naive UTC)."""
    return BASE + dt.timedelta(milliseconds=ms)


def ms_of(ts: dt.datetime) -> int:
    return round((ts - BASE).total_seconds() * 1000)


def topic_rows(spark, payloads, topic="t", arrivals=None, keys=None, partition=0):
    """Topic rows with the given payload bytes (offsets 0, 1, ...)."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, str):
            p = p.encode("utf-8")
        arrival = at(arrivals[i]) if arrivals else at(i * 1000)
        key = keys[i] if keys else None
        rows.append((topic, partition, i, arrival, key, p))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def events_df(spark, triples, arrivals=None):
    """Valid events from (key, ms, value) triples, arriving in the given order."""
    rows = []
    for i, (k, t, v) in enumerate(triples):
        arrival = at(arrivals[i]) if arrivals else at(i)
        rows.append(("t", 0, i, k, at(t), float(v), arrival))
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, id string, event_time timestamp, value double, arrival timestamp"
    )

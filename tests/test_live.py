"""Live queries over the smallest message topic."""

import pytest

import bruteforce as B
from helpers import at
from tempora.sources.topics import TOPIC_SCHEMA
from tempora.streaming import live


def _messages(small):
    return len(B.dedup(B.load(small, "message_topic")))


def test_micro_batch_running_count_counts_each_message_once(spark, small, tmp_path):
    rows = live.micro_batch_running_count(spark, small, checkpoint=str(tmp_path / "c")).collect()
    assert rows[-1]["count"] == _messages(small)
    assert all(r.metric == "TotalMessages" for r in rows)


def test_live_arrival_counts_cover_every_message(spark, small, tmp_path):
    rows = live.live_arrival_counts(spark, small, checkpoint=str(tmp_path / "c")).collect()
    latest = {}
    for r in sorted(rows, key=lambda r: r.batch_id):
        latest[r.window_start] = r.events
    assert sum(latest.values()) == _messages(small)


def test_idle_sessions_close_without_further_input(spark, small, tmp_path):
    rows = live.idle_session_close(spark, small, checkpoint=str(tmp_path / "c"), timeout_ms=2000).collect()
    assert sum(r.events for r in rows) == _messages(small)
    assert all(r.closed_at is not None and r.first_arrival <= r.last_arrival for r in rows)


@pytest.mark.parametrize("query", [live.micro_batch_running_count, live.live_arrival_counts])
def test_partition_that_lands_hours_late_is_counted(spark, tmp_path, query):
    """The topic is a folder; its second file brings an old partition and a copy, after a first run."""
    topic, checkpoint = str(tmp_path / "message_topic.parquet"), str(tmp_path / "c")
    rows = [("t", 0, i, at(36_000_000 + i), None, b"x") for i in range(6)]
    late = [("t", 1, i, at(i), None, b"x") for i in range(6)] + rows[:2]
    for some in (rows, late):
        spark.createDataFrame(some, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        found = query(spark, str(tmp_path), checkpoint=checkpoint).collect()
    if query is live.micro_batch_running_count:
        assert max(r["count"] for r in found) == 12
    else:
        latest = {r.window_start: r.events for r in sorted(found, key=lambda r: r.batch_id)}
        assert sum(latest.values()) == 12

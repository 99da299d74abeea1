"""Recovered and replayed events, and what streamed results lose against batch ones."""

import warnings

import pytest
from pyspark.sql import functions as F

from helpers import at, topic_rows
from tempora.operators.ingest import recovered_events
from tempora.plans import events, jobs, replays


def rows(df, *columns):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect())


def test_only_extra_fields_and_missing_zones_are_forgiven(spark):
    payloads = [
        '{"id":"a","timestamp":"2024-01-01T00:00:01","value":1}',
        '{"id":"a","timestamp":"2024-01-01 00:00:01.123456789","value":1,"more":{"id":"b"}}',
        '{"id":"a","timestamp":"2024-01-01T00:00:01Z","value":1}',
        '{"id":"a","timestamp":"2024-01-01","value":1}',
        '{"id":"a","timestamp":"2024-01-01T00:00:01Z","value":true,"more":1}',
        '{"timestamp":"2024-01-01T00:00:01"}',
        b'{"id":"\xff","timestamp":"2024-01-01T00:00:01"}',
        None,
    ]
    found = recovered_events(topic_rows(spark, payloads))
    assert rows(found, "offset", "id", "event_time", "value") == [(0, "a", at(1000), 1.0), (1, "a", at(1123), 1.0)]


def test_recovered_events_are_accepted_when_read_again(spark, small, tmp_path):
    recovered = replays.recover_rejected_events(spark, small, output=str(tmp_path))
    columns = ["partition", "offset", "id", "event_time", "value"]
    assert recovered.count() > 0
    assert rows(events.ingest_events(spark, str(tmp_path)), *columns) == rows(recovered, *columns)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() + recovered.count() == events.event_rejects(spark, small).count()


def test_replay_loses_nothing_to_lateness(spark, small, tmp_path):
    replayed = replays.replay_in_event_order(spark, small, output=str(tmp_path))
    by_offset = sorted(replayed.collect(), key=lambda r: (r.partition, r.offset))
    for one, after in zip(by_offset, by_offset[1:]):
        if one.partition == after.partition:
            assert after.offset == one.offset + 1 and after.timestamp >= one.timestamp
        else:
            assert after.offset == 0
    assert jobs.late_events(spark, str(tmp_path)).isEmpty()
    columns = ["key", "window_start", "value"]
    assert rows(jobs.tumbling_window_job(spark, str(tmp_path)), *columns) == rows(events.closed_windows(spark, small), *columns)


def test_streamed_results_differ_by_the_late_events(spark, small):
    found = jobs.stream_batch_diff_sliding(spark, small).collect()
    late = jobs.late_events(spark, small).collect()
    batch = {"Sliding": events.sliding_sum(spark, small), "Session": events.session_sum(spark, small)}
    streamed = {"Sliding": jobs.sliding_window_job(spark, small).collect(), "Session": jobs.session_window_job(spark, small).collect()}
    high = events.ingest_events(spark, small).agg(F.max("event_time")).first()[0]
    expected = {}
    for kind, windows in batch.items():
        for w in windows.where(F.col("window_end") + F.expr("INTERVAL 2 SECONDS") <= F.lit(high)).collect():
            inside = lambda r: r.key == w.key and w.window_start <= r.window_start and r.window_end <= w.window_end
            lost = [r for r in late if r.window_type == kind and inside(r)]
            if lost:
                values = [r.value for r in streamed[kind] if inside(r)]
                expected[kind, w.key, w.window_start, w.window_end] = (pytest.approx(w.value), pytest.approx(sum(values)) if values else None, len(values), len(lost))
    assert expected and {tuple(r[:4]): tuple(r[4:]) for r in found} == expected


def test_job_outputs_read_back_without_difference(spark, small, tmp_path):
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        read = jobs.job_outputs_json(spark, small, output=str(tmp_path))
    assert read.count() > 0 and spark.read.parquet(f"{tmp_path}/differences").isEmpty()

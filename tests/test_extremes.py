"""Rare but valid input: times far apart, odd ids, unordered record times, values beyond a double."""

import datetime as dt
import json

import pytest

from helpers import at, events_df, ms_of, topic_rows
from tempora.operators import lateness as L
from tempora.operators.ingest import parse_actions, parse_results
from tempora.operators.reports import result_payload
from tempora.operators.sketches import approx_distinct_exact_small, heavy_hitters
from tempora.plans import jobs
from tempora.session import checkpoint_root
from tempora.sources.sinks import merge_window_range
from tempora.sources.topics import TOPIC_SCHEMA

YEAR_1, YEAR_1970, YEAR_9999 = (ms_of(dt.datetime(y, 3, 1)) for y in (1, 1970, 9999))


def test_close_times_with_events_ages_apart(spark):
    times = [YEAR_1, YEAR_1970, 0, 5_000, 12_500, YEAR_9999]
    events = events_df(spark, [("a", t, 1) for t in times])
    step = L.job_step(spark, events, L.TUMBLING_10S)
    closed = {r.window_start: r.closed_at for r in L.close_times(events, step.emitted, 10_000).collect()}
    window = lambda t: at(t - (t - ms_of(dt.datetime(1970, 1, 1))) % 10_000)
    # The n-th event arrives at millisecond n; a window closes with the first event 2 s past its end.
    assert closed == {window(YEAR_1): at(1), window(YEAR_1970): at(2), window(0): at(4), window(12_500): at(5)}


def test_slowest_partition_with_events_ages_apart(spark):
    rows = [("t", i % 2, i, "a", at(t), 1.0, at(i)) for i, t in enumerate([YEAR_1, YEAR_1, YEAR_1970, 0, YEAR_9999, YEAR_9999])]
    events = spark.createDataFrame(rows, "topic string, partition int, offset long, id string, event_time timestamp, value double, arrival timestamp")
    found = L.slowest_partition_windows(events, events.select("partition"), 10_000).collect()
    assert sorted(r.value for r in found) == [1.0, 1.0, 2.0]


def test_partition_skew_with_arrivals_ages_apart(spark, tmp_path):
    payload = lambda t: json.dumps({"id": "a", "timestamp": at(t).strftime("%Y-%m-%dT%H:%M:%SZ"), "value": 1}).encode()
    rows = [("t", 0, 0, dt.datetime(1970, 1, 2), None, payload(0)), ("t", 1, 0, at(0), None, payload(60_000)), ("t", 0, 1, at(120_000), None, payload(30_000))]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{tmp_path}/event_topic.parquet")
    found = {r.minute: (r.partitions, r.skew_ms) for r in jobs.partition_progress_skew(spark, str(tmp_path)).collect()}
    assert found == {dt.datetime(1970, 1, 2): (1, 0), at(0): (2, 60_000), at(120_000): (2, 30_000)}


def test_empty_id_counts_as_an_id(spark):
    events = events_df(spark, [("", 0, 1), ("a", 1, 1), ("", 2, 1)])
    assert approx_distinct_exact_small(events, "event_time", 3_600_000, "id").first().approx_keys == 2


def test_all_heavy_keys_are_found_at_a_small_share(spark):
    events = spark.range(40_000).selectExpr("cast(id % 2000 as string) AS id")
    assert heavy_hitters(events, "id", 1 / 2001).count() == 2000


@pytest.mark.parametrize(
    ("payload", "user"),
    [
        ('{"userId":1.5,"action":"x","meta":{"userId":2.5}}', "1.5"),
        ('{"userId":1.50,"list":[{"userId":3.5}, "}"],"action":"x"}', "1.50"),
        ('{"meta":{"deep":{"userId":9.5}},"userId":0.0}', "0.0"),
        ('{"userId":1.5,"userId":2.50}', "2.50"),
    ],
)
def test_number_of_a_nested_field_is_not_taken(spark, payload, user):
    assert parse_actions(topic_rows(spark, [payload])).first().user_id == user


def test_backfill_removes_windows_of_a_day_left_empty(spark, tmp_path):
    schema = "key string, window_start timestamp, window_end timestamp, value double, window_type string"
    row = lambda day: ("a", dt.datetime(2024, 3, day), dt.datetime(2024, 3, day, 0, 0, 10), 1.0, "Tumbling")
    table = f"{tmp_path}/results"
    merge = lambda days: merge_window_range(spark, spark.createDataFrame([row(d) for d in days], schema), table, "2024-03-04T00:00:00Z", "2024-03-06T00:00:00Z")
    merge([4, 5])
    merge([5])
    assert [r.window_start.day for r in spark.read.parquet(table).collect()] == [5]


def test_infinite_values_survive_the_round_trip(spark):
    rows = [("a", at(0), at(10_000), float(v), "Tumbling") for v in ("inf", "-inf", "1.5")]
    table = spark.createDataFrame(rows, "key string, window_start timestamp, window_end timestamp, value double, window_type string")
    payloads = [r[0] for r in table.select(result_payload(table)).collect()]
    back = parse_results(topic_rows(spark, payloads)).orderBy("offset").collect()
    assert [(r.accepted, r.value) for r in back] == [(True, float("inf")), (True, float("-inf")), (True, 1.5)]


def test_cluster_without_shared_folder_is_refused():
    class Session:
        class conf:
            get = staticmethod(lambda key, default=None: "spark://host:7077" if key == "spark.master" else default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)

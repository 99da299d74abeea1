"""Queries about arrival, progress and keys against plain-Python models on the smallest tables."""

import collections
import datetime as dt
import math

import pytest

import bruteforce as B
from tempora.plans import events, jobs, messages

MINUTE, HOUR = 60_000, 3_600_000


def millis(time):
    return round(time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def close(a, b):
    return a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def arrived(small):
    """The valid events in arrival order, each with the progress it saw, and the final progress."""
    return B.with_high_before(B.valid_events(small))


def window(e):
    return e["t"] // 10_000 * 10_000


def is_late(e):
    return e["mb"] is not None and window(e) + 12_000 <= e["mb"]


def test_topic_as_text(spark, small):
    text = lambda value: None if value is None else bytes(value).decode("utf-8", "replace")
    expected = {(r[0], r[1], r[2]): (r[3], text(r[4]), text(r[5])) for r in B.load(small, "message_topic")}
    found = messages.topic_scan(spark, small).collect()
    assert len(found) == len(expected)
    assert {(r.topic, r.partition, r.offset): (millis(r.arrival), r.key_text, r.text) for r in found} == expected


def test_lag_behind_arrival(spark, small, arrived):
    hours = collections.defaultdict(list)
    for e in arrived[0]:
        hours[e["arrival"] // HOUR * HOUR].append(e["arrival"] - e["t"])
    expected = {
        hour: (len(lags), sum(x > 2000 for x in lags), sum(x > HOUR for x in lags), sum(x < 0 for x in lags), max(lags), min(lags)) for hour, lags in hours.items()
    }
    found = events.arrival_lag_profile(spark, small).collect()
    assert {millis(r.hour): (r.events, r.behind_2s, r.behind_1h, r.ahead, r.max_lag_ms, r.min_lag_ms) for r in found} == expected


def test_active_keys(spark, small, arrived):
    minutes = collections.defaultdict(list)
    for e in arrived[0]:
        minutes[e["t"] // MINUTE * MINUTE].append(e)
    found = {millis(r.window_start): r for r in events.active_keys_per_window(spark, small).collect()}
    assert found.keys() == minutes.keys()
    for start, own in minutes.items():
        r = found[start]
        assert (r["keys"], r.events) == (len({e["id"] for e in own}), len(own)) and close(r.value, sum(e["value"] for e in own))


def test_quantiles_of_window_sums(spark, small, arrived):
    sums = collections.defaultdict(lambda: collections.defaultdict(float))
    for e in arrived[0]:
        sums[e["id"]][window(e)] += e["value"]
    found = {r.key: r for r in events.window_sum_quantiles(spark, small).collect()}
    assert found.keys() == sums.keys()
    for key, windows in sums.items():
        values, r = sorted(windows.values()), found[key]
        assert r.windows == len(values)
        slack = 0 if len(values) <= 100 else max(1, len(values) // 100)
        for share, value in ((0.5, r.p50), (0.99, r.p99)):
            rank = math.ceil(share * len(values)) - 1
            near = values[max(0, rank - slack) : rank + slack + 1]
            assert near[0] - 1e-6 <= value <= near[-1] + 1e-6


def test_what_streamed_windows_lose(spark, small, arrived):
    order, high = arrived
    windows = collections.defaultdict(lambda: [0.0, None, 0])
    for e in order:
        w = windows[e["id"], window(e)]
        w[0] += e["value"]
        if is_late(e):
            w[2] += 1
        else:
            w[1] = (w[1] or 0.0) + e["value"]
    expected = {k: w for k, w in windows.items() if w[2] and k[1] + 12_000 <= high}
    found = {(r.key, millis(r.window_start)): r for r in jobs.stream_batch_diff(spark, small).collect()}
    assert expected and found.keys() == expected.keys()
    for k, (batch, stream, lost) in expected.items():
        assert found[k].lost_events == lost and close(found[k].batch_value, batch) and close(found[k].stream_value, stream)


def test_arrival_that_closes_a_window(spark, small, arrived):
    order, high = arrived
    emitted = {(e["id"], window(e)) for e in order if not is_late(e) and window(e) + 12_000 <= high}
    closed, waiting = {}, sorted({start for _, start in emitted}, reverse=True)
    for e in order:
        while waiting and waiting[-1] + 12_000 <= max(e["t"], e["mb"] or e["t"]):
            closed[waiting.pop()] = e["arrival"]
    found = jobs.window_close_times(spark, small).collect()
    assert len(found) == len(emitted)
    assert {(r.key, millis(r.window_start)): (millis(r.closed_at), r.delay_ms) for r in found} == {
        (key, start): (closed[start], closed[start] - start - 10_000) for key, start in emitted
    }


def test_progress_per_minute(spark, small, arrived):
    expected = collections.defaultdict(lambda: [0, None, 0])
    for e in arrived[0]:
        minute = expected[e["arrival"] // MINUTE * MINUTE]
        minute[0] += 1
        minute[1] = max(e["t"], e["mb"] if e["mb"] is not None else e["t"]) - 2000
        minute[2] += is_late(e)
    found = jobs.watermark_progress(spark, small).collect()
    assert {millis(r.minute): [r.events, millis(r.watermark), r.late_pairs] for r in found} == expected


@pytest.mark.parametrize("partitions", ["as landed", "three"])
def test_progress_of_the_slowest_partition(spark, small, tmp_path, arrived, partitions):
    order, folder = arrived[0], small
    if partitions == "three":
        # The smallest topic may have a single partition, so its messages are dealt out to three.
        spark.read.parquet(f"{small}/event_topic.parquet").selectExpr("topic", "int(offset % 3) partition", "offset", "timestamp", "key", "value").write.parquet(
            f"{tmp_path}/event_topic.parquet"
        )
        folder = str(tmp_path)
        order = B.with_high_before([dict(e, partition=e["offset"] % 3) for e in order])[0]
    table = spark.read.parquet(f"{folder}/event_topic.parquet")
    reached = {r.partition: -math.inf for r in table.select("partition").distinct().collect()}
    sums = collections.defaultdict(float)
    for e in order:
        if window(e) + 12_000 > min(reached.values()):
            sums[e["id"], window(e)] += e["value"]
        reached[e["partition"]] = max(reached[e["partition"]], e["t"])
    expected = {k: v for k, v in sums.items() if k[1] + 12_000 <= min(reached.values())}
    found = {(r.key, millis(r.window_start)): r.value for r in jobs.slowest_partition_tumbling(spark, folder).collect()}
    assert expected and found.keys() == expected.keys() and all(close(found[k], v) for k, v in expected.items())

"""The live window jobs: micro-batches in arrival order give the whole-table result."""

import datetime as dt
import json
import random

import pytest

from helpers import at
from tempora.operators import lateness as L
from tempora.operators.ingest import accepted_events
from tempora.plans import jobs
from tempora.plans.jobs import fanout
from tempora.sources.topics import TOPIC_SCHEMA, read_topic_stream
from tempora.streaming.event_feed import start_event_feed
from tempora.streaming.window_jobs import job_checkpoint, open_windows, process_batch, publish_closed_sessions, published_results, run_window_jobs


def _payload(key, t_ms, value):
    ts = at(t_ms).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
    return json.dumps({"id": key, "timestamp": ts, "value": value}).encode()


def test_stream_in_three_batches_equals_batch(spark, tmp_path):
    rnd = random.Random(21)
    rows = []
    for i in range(240):
        arrival = i * 600
        t = arrival + rnd.choice([0, 0, -300, -5000, -40000, 800])
        rows.append(("events", i % 2, i, at(arrival), b"k", _payload(rnd.choice(["a", "b", "guest"]), t, rnd.randint(1, 9))))
    # Junk that the strict schema rejects, made up for the test.
    rows.append(("events", 0, 1000, at(240 * 600), None, b"not json"))
    src = tmp_path / "topic"
    for n, lo in enumerate((0, 80, 160)):
        part = [r for r in rows if lo <= r[2] < lo + 80] + ([rows[-1], *rows[:20]] if n == 2 else [])
        spark.createDataFrame(part, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(str(src / f"batch{n}"))
    stream = read_topic_stream(spark, str(src / "*"), max_files_per_trigger=1)
    run_window_jobs(spark, stream, str(tmp_path))
    out = tmp_path / "results"
    publish_closed_sessions(spark, str(out), job_checkpoint(str(tmp_path), L.SESSION_30S))
    batch = fanout(spark, accepted_events(spark.createDataFrame(rows, TOPIC_SCHEMA)))
    expected = {}
    for r in batch.collect():
        expected[(r.window_type, r.key, r.window_start)] = r.value
    got = {}
    for name in ("tumbling_window_out", "sliding_window_out", "session_window_out"):
        for line in spark.read.text(str(out / name)).collect():
            m = json.loads(line.value)
            start = m["windowStart"]
            got[(m["windowType"], m["key"], start)] = m["value"]
    expected = {(t, k, s.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"): v for (t, k, s), v in expected.items()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    assert spark.read.parquet(str(tmp_path / "feed" / "quarantine")).count() == 1


def late_topic(rnd, count):
    """Messages of which some are late, made up for the test."""
    rows = []
    for i in range(count):
        t = i * 900 + rnd.choice([0, 0, -300, -5000, -40000, 800])
        rows.append(("events", i % 2, i, at(i * 900), b"k", _payload(rnd.choice(["a", "b", "guest"]), t, rnd.randint(1, 9))))
    return rows


def by_window(rows):
    found = {(r.window_type, r.key, r.window_start, r.window_end): r.value for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("shape", [L.TUMBLING_10S, L.SESSION_30S])
def test_repeated_batches_start_from_the_state_before_them(spark, tmp_path, shape):
    rows, feed = late_topic(random.Random(7), 160), str(tmp_path / "feed")
    for n in range(4):
        part = spark.createDataFrame(rows[40 * n : 40 * n + 40], TOPIC_SCHEMA).coalesce(1)
        part.write.parquet(str(tmp_path / "topic" / str(n)))
        start_event_feed(spark, read_topic_stream(spark, str(tmp_path / "topic" / "*")), feed, {"availableNow": True}).awaitTermination()
    for batch in (0, 0, 1, 2, 2, 2, 3, 3):
        announced = spark.createDataFrame([(batch, None)], "batch int, high_ms long")
        process_batch(spark, announced, batch, feed, str(tmp_path / "out"), str(tmp_path / "job"), shape)
    if shape.is_session:
        publish_closed_sessions(spark, str(tmp_path / "out"), str(tmp_path / "job"), shape)
    expected = fanout(spark, accepted_events(spark.createDataFrame(rows, TOPIC_SCHEMA)), (shape,))
    assert by_window(published_results(spark, str(tmp_path / "out"), (shape,)).collect()) == by_window(expected.collect())
    assert len(list((tmp_path / "job" / "state").iterdir())) == 2


@pytest.mark.parametrize("stopped", [L.SESSION_30S, L.SLIDING_10S_5S])
def test_one_job_restarts_while_the_others_run_on(spark, tmp_path, stopped):
    rows = late_topic(random.Random(5), 200)
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(str(tmp_path / "event_topic.parquet"))
    found = jobs.restart_one_window_job(spark, str(tmp_path), "2024-01-01T00:01:30Z", stopped, str(tmp_path / "out")).collect()
    assert by_window(found) == by_window(fanout(spark, accepted_events(spark.createDataFrame(rows, TOPIC_SCHEMA))).collect())


def test_open_windows_are_those_that_a_restart_completes(spark, tmp_path):
    rows = late_topic(random.Random(6), 200)
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(str(tmp_path / "event_topic.parquet"))
    stop, output = "2024-01-01T00:01:30Z", str(tmp_path / "out")
    found = jobs.open_windows_in_checkpoint(spark, str(tmp_path), stop, output).collect()
    read = L.prepare(spark, accepted_events(spark.createDataFrame(rows[:100], TOPIC_SCHEMA)))
    high = read.high.first()["high_ms"]
    kept = {}
    for shape in (L.TUMBLING_10S, L.SLIDING_10S_5S):
        for r in L.window_pairs(read.events, shape).where(~L.is_late(2000)).collect():
            if r.we_ms + 2000 > high:
                place = (shape.window_type, r.id, r.ws_ms)
                kept[place] = kept.get(place, 0) + r.value
    start = lambda r: round(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert {(r.window_type, r.key, start(r)): r.value for r in found if r.window_type != "Session"} == kept
    assert {r.key for r in found if r.window_type == "Session"} == {"a", "b", "guest"}
    # The checkpoints are as good as before: the rest of the topic completes the results.
    spark.createDataFrame(rows[100:], TOPIC_SCHEMA).write.mode("append").parquet(f"{output}/landing")
    run_window_jobs(spark, read_topic_stream(spark, f"{output}/landing"), output)
    done = {(r.window_type, r.key, start(r)) for r in published_results(spark, f"{output}/results").collect()}
    still = {(r.window_type, r.key, start(r)) for s in L.DEFAULT_SHAPES for r in open_windows(spark, job_checkpoint(output, s), s).collect()}
    assert set(kept) <= done | still


def test_builtin_watermark_stream_emits_closed_windows(spark, tmp_path):
    from tempora.streaming.window_jobs import watermarked_window_sums

    # Ordered input plus a far-future row that closes every earlier window.
    triples = [("a", 0, 1), ("a", 4999, 2), ("a", 5000, 4), ("b", 7000, 64), ("a", 9999, 8), ("a", 10000, 16), ("a", 40000, 32), ("z", 500000, 0)]
    rows = [(k, at(t), float(v)) for k, t, v in triples]
    src = tmp_path / "events"
    spark.createDataFrame(rows, "id string, event_time timestamp, value double").write.parquet(str(src))
    stream = spark.readStream.schema("id string, event_time timestamp, value double").parquet(str(src))
    sums = watermarked_window_sums(stream, L.TUMBLING_10S)
    out = tmp_path / "out"
    q = (
        sums.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", str(tmp_path / "ckpt")).option("path", str(out))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = {(r.key, r.window_start): r.value for r in spark.read.parquet(str(out)).collect()}
    assert got == {("a", at(0)): 15.0, ("b", at(0)): 64.0, ("a", at(10000)): 16.0, ("a", at(40000)): 32.0}


def test_stream_from_latest_skips_messages_landed_before_the_start(spark, tmp_path):
    from tempora.sources.topics import read_topic_stream_from

    rows = [("input-topic", i % 2, i // 2, at(1000 * i), None, b"x") for i in range(20)]
    src = tmp_path / "topic"
    spark.createDataFrame(rows[:10], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(str(src))
    ckpt = tmp_path / "ckpt"
    stream = read_topic_stream_from(spark, str(src), "latest", str(ckpt))
    spark.createDataFrame(rows[10:], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(str(src))
    out = tmp_path / "out"
    q = (
        stream.writeStream.format("parquet").option("path", str(out))
        .option("checkpointLocation", str(ckpt / "stream")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(str(out)).collect())
    assert got == sorted((i % 2, i // 2) for i in range(10, 20))

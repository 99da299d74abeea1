"""Window boundaries, two-level sessions and the global-order prefix."""

import random

from pyspark.sql import functions as F

from helpers import at, events_df, ms_of
from tempora.operators import windows as W
from tempora.operators.ordering import with_position, with_prior

# Values are powers of two, so each sum names its rows.
F1 = [("a", 0, 1), ("a", 4999, 2), ("a", 5000, 4), ("b", 7000, 64), ("a", 9999, 8), ("a", 10000, 16), ("a", 40000, 32), ("a", 70001, 128)]


def _by_start(rows, value="value"):
    return {(r.key, ms_of(r.window_start)): r[value] for r in rows}


def test_tumbling_boundaries(spark):
    ev = events_df(spark, F1).withColumnRenamed("id", "key")
    got = _by_start(W.window_sum(ev, ["key"], "event_time", 10_000).collect())
    assert got == {("a", 0): 15, ("a", 10000): 16, ("a", 40000): 32, ("a", 70000): 128, ("b", 0): 64}


def test_sliding_boundaries(spark):
    ev = events_df(spark, F1).withColumnRenamed("id", "key")
    got = _by_start(W.window_sum(ev, ["key"], "event_time", 10_000, 5_000).collect())
    assert got == {
        ("a", -5000): 3, ("a", 0): 15, ("a", 5000): 28, ("a", 10000): 16, ("a", 35000): 32,
        ("a", 40000): 32, ("a", 65000): 128, ("a", 70000): 128, ("b", 0): 64, ("b", 5000): 64,
    }


def test_session_boundaries_30000_joins_30001_splits(spark):
    ev = events_df(spark, F1).withColumnRenamed("id", "key")
    rows = W.session_sum(ev, ["key"], "event_time", 30_000, [W.Measure("value", F.col("value"), "sum"), W.Measure("n", F.lit(1), "count")]).collect()
    got = {(r.key, ms_of(r.window_start), ms_of(r.window_end)): (r.value, r.n) for r in rows}
    assert got == {("a", 0, 70000): (63, 6), ("a", 70001, 100001): (128, 1), ("b", 7000, 37000): (64, 1)}


def test_sessions_are_independent_of_chunk_width(spark):
    rnd = random.Random(5)
    triples = []
    t = 0
    for _ in range(400):
        t += rnd.choice([1, 500, 29_999, 30_000, 30_001, 45_000, 0])
        triples.append((rnd.choice(["a", "b", "guest"]), t, rnd.randint(1, 9)))
    ev = events_df(spark, triples).withColumnRenamed("id", "key")
    results = []
    for chunk in (1_000, 7_000, 60_000, 10**12):
        rows = W.session_sum(ev, ["key"], "event_time", 30_000, chunk_ms=chunk).collect()
        results.append(sorted((r.key, ms_of(r.window_start), ms_of(r.window_end), r.value) for r in rows))
    assert all(r == results[0] for r in results)
    # Sessions of a key never overlap or touch.
    by_key = {}
    for k, s, e, _ in results[0]:
        by_key.setdefault(k, []).append((s, e))
    for spans in by_key.values():
        spans.sort()
        assert all(b[0] > a[1] for a, b in zip(spans, spans[1:]))
    assert sum(r[3] for r in results[0]) == sum(v for _, _, v in triples)


def test_prefix_over_global_order_matches_a_scan(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        # Many equal arrival instants, spread over several seconds and hours.
        arrival = rnd.choice([0, 1, 999, 1000, 1001, 3_599_999, 3_600_000, 86_400_000]) + rnd.randint(0, 3) * 250
        rows.append((rnd.randint(0, 2), i, at(arrival), rnd.randint(-10**6, 10**6)))
    df = spark.createDataFrame(rows, "partition int, offset long, arrival timestamp, m long")
    got = with_prior(df, "arrival", ["partition", "offset"], "before", "max", "m")
    got = with_position(got, "arrival", ["partition", "offset"], "pos").collect()
    order = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    expect = {}
    high = None
    for pos, r in enumerate(order, 1):
        expect[(r[0], r[1])] = (high, pos)
        high = r[3] if high is None else max(high, r[3])
    assert {(r.partition, r.offset): (r.before, r.pos) for r in got} == expect

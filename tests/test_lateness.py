"""Late pairs, closing and restart of the window jobs on small timelines."""

import random

from pyspark.sql import functions as F

from helpers import events_df, ms_of
from tempora.operators import lateness as L


def _job(spark, triples, shape):
    rows = L.window_job(spark, events_df(spark, triples), shape).collect()
    return {(r.key, ms_of(r.window_start)): r.value for r in rows}


def test_lateness_belongs_to_the_window(spark):
    # Arrival order: a@1000, a@12000, a@7000, a@8000, z@100000.
    triples = [("a", 1000, 1), ("a", 12000, 2), ("a", 7000, 4), ("a", 8000, 8), ("z", 100000, 0)]
    tumbling = _job(spark, triples, L.TUMBLING_10S)
    assert tumbling[("a", 0)] == 1 and tumbling[("a", 10000)] == 2
    sliding = _job(spark, triples, L.SLIDING_10S_5S)
    assert sliding[("a", -5000)] == 1 and sliding[("a", 0)] == 1
    assert sliding[("a", 5000)] == 14 and sliding[("a", 10000)] == 2
    assert ("z", 100000) not in tumbling  # never closed


def test_late_session_event_is_dropped_before_sessions_form(spark):
    triples = [("a", 0, 1), ("a", 50000, 2), ("b", 51000, 0), ("a", 25000, 4), ("a", 1000, 8), ("z", 200000, 0)]
    got = _job(spark, triples, L.SESSION_30S)
    # a@1000 is late (its own window [1000, 31000) closed at 51000); the
    # rest of a forms one session [0, 80000).
    assert got == {("a", 0): 7, ("b", 51000): 0}


def test_closing_needs_end_plus_delay(spark):
    assert _job(spark, [("a", 1000, 1), ("a", 11999, 2)], L.TUMBLING_10S) == {}
    assert _job(spark, [("a", 1000, 1), ("a", 12000, 2)], L.TUMBLING_10S) == {("a", 0): 1}


def test_late_pairs_are_the_dropped_value(spark):
    rnd = random.Random(9)
    triples = [(rnd.choice("ab"), i * 500 + rnd.choice([0, -20000]), 1) for i in range(200)]
    ev = L.with_high_before(L.with_event_millis(events_df(spark, triples)))
    late = L.late_pairs(ev, shapes=(L.TUMBLING_10S,)).count()
    job = L.window_job(spark, events_df(spark, triples), L.TUMBLING_10S)
    closed_total = job.agg(F.sum("value")).first()[0]
    high = max(t for _, t, _ in triples)
    on_time_closed = sum(1 for _, t, _ in triples if (t // 10000) * 10000 + 12000 <= high)
    assert closed_total + late >= on_time_closed

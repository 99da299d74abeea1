"""Properties of the window operators on generated timelines."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import events_df
from tempora.operators import windows as W

timeline = st.lists(
    st.tuples(st.sampled_from(["a", "b", " a", "A"]), st.integers(-50_000, 200_000), st.integers(0, 1000)),
    min_size=1,
    max_size=60,
)


def _total(rows):
    return sum(r.value for r in rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(timeline)
def test_sums_conserve_or_double_the_total(spark, triples):
    ev = events_df(spark, triples).withColumnRenamed("id", "key")
    total = sum(v for _, _, v in triples)
    assert math.isclose(_total(W.window_sum(ev, ["key"], "event_time", 10_000).collect()), total)
    assert math.isclose(_total(W.window_sum(ev, ["key"], "event_time", 10_000, 5_000).collect()), 2 * total)
    sessions = W.session_sum(ev, ["key"], "event_time", 30_000, chunk_ms=7_000).collect()
    assert math.isclose(_total(sessions), total)
    by_key = {}
    for r in sessions:
        by_key.setdefault(r.key, []).append((r.window_start, r.window_end))
    for spans in by_key.values():
        spans.sort()
        assert all(b[0] > a[1] for a, b in zip(spans, spans[1:]))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(timeline, st.randoms())
def test_row_order_does_not_matter(spark, triples, rnd):
    shuffled = list(triples)
    rnd.shuffle(shuffled)
    a = events_df(spark, triples).withColumnRenamed("id", "key")
    b = events_df(spark, shuffled).withColumnRenamed("id", "key").repartition(3)
    ra = sorted(tuple(r) for r in W.session_sum(a, ["key"], "event_time", 30_000).select("key", "window_start", "window_end", F.round("value", 6)).collect())
    rb = sorted(tuple(r) for r in W.session_sum(b, ["key"], "event_time", 30_000).select("key", "window_start", "window_end", F.round("value", 6)).collect())
    assert ra == rb

"""Session queries against plain loops over the rows they build on."""

from collections import defaultdict

import pytest

from tempora.plans import events, jobs, messages, sessions


@pytest.fixture(scope="module")
def small(data_root):
    """The smallest table set has no event inside a user session; this one has."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def user_sessions(spark, small):
    return messages.user_session_count(spark, small).collect()


def test_abandoned_carts(spark, small, user_sessions):
    actions = defaultdict(list)
    for r in messages.ingest_actions(spark, small).collect():
        actions[r.user_id].append((r.arrival, r.partition, r.offset, r.action))
    expected = set()
    for s in user_sessions:
        added = []
        for arrival, _, _, action in sorted(a for a in actions[s.user_id] if s.window_start <= a[0] < s.window_end):
            added = [] if action == "purchase" else [*added, arrival] if action == "add_to_cart" else added
        if added:
            expected.add((s.user_id, s.window_start, s.window_end, len(added), added[-1]))
    found = [tuple(r) for r in sessions.abandoned_carts(spark, small).collect()]
    assert len(found) == len(expected) > 0 and set(found) == expected


def test_user_session_value(spark, small, user_sessions):
    sent = defaultdict(list)
    for r in events.ingest_events(spark, small).collect():
        sent[r.id].append((r.event_time, r.value))
    found = {(r.user_id, r.window_start): (r.window_end, r.messages, r.events, round(r.value, 6)) for r in sessions.user_session_value(spark, small).collect()}
    expected = {}
    for s in user_sessions:
        own = [v for t, v in sent[s.user_id] if s.window_start <= t < s.window_end]
        expected[s.user_id, s.window_start] = (s.window_end, s.events, len(own), round(sum(own), 6))
    assert found == expected and any(v[2] for v in expected.values())


def test_late_session_audit(spark, small):
    whole = defaultdict(list)
    for r in events.session_sum(spark, small).collect():
        whole[r.key].append((r.window_start, r.window_end))
    lost = defaultdict(lambda: [set(), 0, 0.0])
    for r in jobs.late_events(spark, small).where("window_type = 'Session'").collect():
        held, = [s for s in whole[r.key] if s[0] <= r.event_time < s[1]]
        lost[r.key][0].add(held)
        lost[r.key][1] += 1
        lost[r.key][2] += r.value
    found = {r.key: (r.sessions, r.late_events, round(r.late_value, 6)) for r in sessions.late_session_audit(spark, small).collect()}
    assert found == {k: (len(s), n, round(v, 6)) for k, (s, n, v) in lost.items()} and found

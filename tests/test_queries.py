"""Whole queries on the smallest tables against plain-Python models."""

import collections
import datetime as dt
import math

import pytest

import bruteforce as B
from tempora.plans import events, jobs, messages


def tsms(t):
    return round((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


@pytest.fixture(scope="module")
def model(small):
    ev = B.valid_events(small)
    order, high = B.with_high_before(ev)
    return {"ev": ev, "order": order, "high": high}


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_ingest_events_and_rejects_partition_the_messages(spark, small, model):
    got = {(r.partition, r.offset): (r.id, tsms(r.event_time), r.value) for r in events.ingest_events(spark, small).collect()}
    exp = {(e["partition"], e["offset"]): (e["id"], e["t"], e["value"]) for e in model["ev"]}
    assert got == exp
    rejects = {(r.partition, r.offset) for r in events.event_rejects(spark, small).collect()}
    assert not rejects & set(got)
    total = {(r[1], r[2]) for r in B.dedup(B.load(small, "event_topic"))}
    assert rejects | set(got) == total


def test_tumbling_and_key_totals(spark, small, model):
    exp = collections.defaultdict(float)
    for e in model["ev"]:
        exp[(e["id"], e["t"] // 10000 * 10000)] += e["value"]
    got = {(r.key, tsms(r.window_start)): r.value for r in events.tumbling_sum(spark, small).collect()}
    assert got.keys() == exp.keys() and all(close(got[k], exp[k]) for k in exp)
    totals = {r.key: (r.value, r.events) for r in events.key_totals(spark, small).collect()}
    assert sum(n for _, n in totals.values()) == len(model["ev"])


def test_session_sum(spark, small, model):
    exp = B.sessions(model["ev"], "id", 30000)
    got = {(r.key, tsms(r.window_start)): (tsms(r.window_end), r.value) for r in events.session_sum(spark, small).collect()}
    assert got.keys() == exp.keys()
    assert all(got[k][0] == exp[k][0] and close(got[k][1], exp[k][1]) for k in exp)


def test_tumbling_job_drops_late_pairs(spark, small, model):
    exp = collections.defaultdict(float)
    for e in model["order"]:
        ws = e["t"] // 10000 * 10000
        if e["mb"] is not None and ws + 12000 <= e["mb"]:
            continue
        exp[(e["id"], ws)] += e["value"]
    exp = {k: v for k, v in exp.items() if k[1] + 12000 <= model["high"]}
    got = {(r.key, tsms(r.window_start)): r.value for r in jobs.tumbling_window_job(spark, small).collect()}
    assert got.keys() == exp.keys() and all(close(got[k], exp[k]) for k in exp)


def test_running_count_is_arrival_position(spark, small):
    msgs = sorted(B.dedup(B.load(small, "message_topic")), key=lambda r: (r[3], r[1], r[2]))
    exp = {(r[1], r[2]): i + 1 for i, r in enumerate(msgs)}
    got = {(r.partition, r.offset): r["count"] for r in messages.running_count(spark, small).collect()}
    assert got == exp


def test_heavy_keys_and_distinct_estimates(spark, small, model):
    counts = collections.Counter(e["id"] for e in model["ev"])
    n = len(model["ev"])
    got = {r.key: r.approx_events for r in events.approx_heavy_keys(spark, small).collect()}
    for k, c in counts.items():
        if c > 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert k not in got
    per_hour = collections.defaultdict(set)
    for e in model["ev"]:
        per_hour[e["t"] // 3_600_000].add(e["id"])
    for r in events.approx_active_keys_per_hour(spark, small).collect():
        exact = len(per_hour[tsms(r.window_start) // 3_600_000])
        assert abs(r.approx_keys - exact) <= 0.05 * exact
        if exact <= 100:
            assert r.approx_keys == exact


def test_partition_progress_skew(spark, small, model):
    ordered = sorted(model["ev"], key=lambda e: e["arrival"])
    minutes = sorted({e["arrival"] // 60000 * 60000 for e in ordered})
    prog, exp, i = {}, {}, 0
    for m in minutes:
        while i < len(ordered) and ordered[i]["arrival"] < m + 60000:
            e = ordered[i]
            prog[e["partition"]] = max(prog.get(e["partition"], e["t"]), e["t"])
            i += 1
        exp[m] = (len(prog), max(prog.values()) - min(prog.values()))
    got = {tsms(r.minute): (r.partitions, r.skew_ms) for r in jobs.partition_progress_skew(spark, small).collect()}
    assert got == exp


def test_late_audit_by_shape_agrees_with_tumbling_audit(spark, small):
    by_shape = {r.key: (r.late_events, r.late_value, r.max_behind_ms) for r in jobs.late_audit_by_shape(spark, small).collect() if r.window_type == "Tumbling"}
    audit = {r.key: (r.late_events, r.late_value, r.max_behind_ms) for r in jobs.late_data_audit(spark, small).collect()}
    assert by_shape == audit


def test_late_events_and_all_three_jobs(spark, small, model):
    order, high = model["order"], model["high"]
    late, tumbling, sliding = set(), collections.defaultdict(float), collections.defaultdict(float)
    for e in order:
        mb = e["mb"]
        ws = e["t"] // 10000 * 10000
        if mb is not None and ws + 12000 <= mb:
            late.add((e["partition"], e["offset"], "Tumbling", ws))
        else:
            tumbling[(e["id"], ws)] += e["value"]
        for k in range(2):
            ws = (e["t"] // 5000 - k) * 5000
            if mb is not None and ws + 12000 <= mb:
                late.add((e["partition"], e["offset"], "Sliding", ws))
            else:
                sliding[(e["id"], ws)] += e["value"]
        if mb is not None and e["t"] + 32000 <= mb:
            late.add((e["partition"], e["offset"], "Session", e["t"]))
    got = {(r.partition, r.offset, r.window_type, tsms(r.window_start)) for r in jobs.late_events(spark, small).collect()}
    assert got == late
    kept = [e for e in order if not (e["mb"] is not None and e["t"] + 32000 <= e["mb"])]
    sessions = {k: v for k, v in B.sessions(kept, "id", 30000).items() if v[0] + 2000 <= high}
    expected = {("Tumbling",) + k: v for k, v in tumbling.items() if k[1] + 12000 <= high}
    expected.update({("Sliding",) + k: v for k, v in sliding.items() if k[1] + 12000 <= high})
    expected.update({("Session",) + k: v[1] for k, v in sessions.items()})
    got = {(r.window_type, r.key, tsms(r.window_start)): r.value for r in jobs.window_fanout(spark, small).collect()}
    assert got.keys() == expected.keys() and all(close(got[k], expected[k]) for k in expected)


def test_export_metrics_text(spark, small):
    msgs = sorted(B.dedup(B.load(small, "message_topic")), key=lambda r: (r[3], r[1], r[2]))

    def stamp(ms):
        t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        return t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ms % 1000:03d}" if ms % 1000 else "") + "Z"

    expected = {(r[1], r[2]): '{"metric":"TotalMessages","count":%d,"timestamp":"%s"}' % (i + 1, stamp(r[3])) for i, r in enumerate(msgs)}
    got = {(r.partition, r.offset): r.payload for r in messages.export_metrics(spark, small).collect()}
    assert got == expected


def test_session_stats_and_coarse_sessions(spark, small, model):
    fine = B.sessions(model["ev"], "id", 30000)
    stats = collections.defaultdict(lambda: [0, 0, 0, 0])
    for (k, start), (end, _value, n) in fine.items():
        s = stats[k]
        s[0] += 1
        s[1] += n
        s[2] += end - start
        s[3] = max(s[3], end - start)
    got = {r.key: [r.sessions, r.events, r.total_ms, r.longest_ms] for r in events.session_stats(spark, small).collect()}
    assert got == dict(stats)
    coarse = B.sessions(model["ev"], "id", 6 * 3_600_000)
    got = {(r.key, tsms(r.window_start)): tsms(r.window_end) for r in events.coarse_sessions(spark, small).collect()}
    assert got == {k: v[0] for k, v in coarse.items()}


def test_daily_totals_global_rate_and_closed_windows(spark, small, model):
    daily, rate, tumbling = collections.defaultdict(float), collections.defaultdict(lambda: [0, 0.0]), collections.defaultdict(float)
    for e in model["ev"]:
        daily[(e["id"], e["t"] // 86_400_000 * 86_400_000)] += e["value"]
        g = rate[e["t"] // 10000 * 10000]
        g[0] += 1
        g[1] += e["value"]
        tumbling[(e["id"], e["t"] // 10000 * 10000)] += e["value"]
    got = {(r.key, tsms(r.window_start)): r.value for r in events.daily_key_totals(spark, small).collect()}
    assert got.keys() == daily.keys() and all(close(got[k], daily[k]) for k in daily)
    got = {tsms(r.window_start): (r.events, r.value) for r in events.global_event_rate(spark, small).collect()}
    assert got.keys() == rate.keys() and all(got[k][0] == rate[k][0] and close(got[k][1], rate[k][1]) for k in rate)
    closed = {k: v for k, v in tumbling.items() if k[1] + 12000 <= model["high"]}
    got = {(r.key, tsms(r.window_start)): r.value for r in events.closed_windows(spark, small).collect()}
    assert got.keys() == closed.keys() and all(close(got[k], closed[k]) for k in closed)

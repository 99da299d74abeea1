"""Strict event ingest, lenient action ingest and result ingest on crafted payloads."""

import pytest

from helpers import ms_of, topic_rows
from tempora.operators.ingest import parse_actions, parse_events, parse_results

GOOD = '{"id":"user-a","timestamp":"2024-01-01T00:00:01.123456789Z","value":42.5}'

EVENT_CASES = [
    (GOOD, ("user-a", 1123, 42.5)),
    ('{"id":"a","timestamp":"2024-01-01T02:00:01+02:00","value":1}', ("a", 1000, 1.0)),
    ('{"id":"a","timestamp":1704067201,"value":1}', ("a", 1000, 1.0)),
    ('{"id":"a","timestamp":1704067201.999999999,"value":1}', ("a", 1999, 1.0)),
    ('{"id":"a","timestamp":1704067201.9999999999,"value":1}', None),
    ('{"id":"a","timestamp":"2024-01-01 00:00:01","value":1}', None),
    ('{"id":"a","timestamp":99999999999999999999,"value":1}', None),
    ('{"id":"a","timestamp":-99999999999999.5,"value":1}', None),
    ('{"id":"a","timestamp":1e9,"value":1}', None),
    ('{"id":"a","timestamp":"2024-02-30T00:00:01Z","value":1}', None),
    ('{"id":"a","timestamp":"2024-01-01T00:00:01Z","value":1e400}', ("a", 1000, float("inf"))),
    ('{"id":"a","value":1}', None),
    ('{"id":"a","timestamp":null,"value":1}', None),
    ('{"timestamp":"2024-01-01T00:00:01Z","value":1}', None),
    ('{"id":null,"timestamp":"2024-01-01T00:00:01Z","value":1}', None),
    ('{"id":7,"timestamp":"2024-01-01T00:00:01Z","value":1}', ("7", 1000, 1.0)),
    ('{"id":0.0,"timestamp":"2024-01-01T00:00:01Z","value":1}', ("0.0", 1000, 1.0)),
    ('{"id":1.50,"id":2.5e3,"timestamp":"2024-01-01T00:00:01Z"}', ("2.5e3", 1000, 0.0)),
    ('{"id":true,"timestamp":"2024-01-01T00:00:01Z"}', ("true", 1000, 0.0)),
    ('{"id":{"x":1},"timestamp":"2024-01-01T00:00:01Z"}', None),
    ('{"id":"a","timestamp":"2024-01-01T00:00:01Z","value":null}', ("a", 1000, 0.0)),
    ('{"id":"a","timestamp":"2024-01-01T00:00:01Z","value":"2.5"}', ("a", 1000, 2.5)),
    ('{"id":"a","timestamp":"2024-01-01T00:00:01Z","value":true}', None),
    ('{"id":"a","timestamp":"2024-01-01T00:00:01Z","value":"abc"}', None),
    ('{"id":"a","timestamp":"2024-01-01T00:00:01Z","value":1,"extra":1}', None),
    ("{'id':'a','timestamp':'2024-01-01T00:00:01Z','value':1}", None),
    ('{"id":"a","timestamp":"2024-01-01T00:00:01Z","value":1} trailing', None),
    ('{"id":"a","timestamp":"2024-01-01T00:00:01Z","value":1}{"id":"b"}', None),
    ('[{"id":"a","timestamp":"2024-01-01T00:00:01Z","value":1}]', None),
    ('{"id":"a","timestamp":"2024-01-01T00:0', None),
    ("plain text", None),
    ("", None),
    (None, None),
    (b'{"id":"a\xff","timestamp":"2024-01-01T00:00:01Z","value":1}', None),
    ('{"id":"x","id":"b","timestamp":"2024-01-01T00:00:01Z","value":3}', ("b", 1000, 3.0)),
    ('{\n  "id" : " Zoë ",\n  "timestamp" : "2024-01-01T00:00:01.5Z",\n  "value" : 1\n}', (" Zoë ", 1500, 1.0)),
]


def test_strict_event_ingest(spark):
    df = topic_rows(spark, [c[0] for c in EVENT_CASES])
    rows = {r.offset: r for r in parse_events(df).collect()}
    for i, (payload, expected) in enumerate(EVENT_CASES):
        r = rows[i]
        if expected is None:
            assert not r.accepted, payload
        else:
            assert r.accepted, payload
            assert (r.id, ms_of(r.event_time), r.value) == expected, payload


def test_rejects_keep_raw_text_with_replacement_character(spark):
    df = topic_rows(spark, [b"ab\xffcd", None, b""])
    rows = {r.offset: r for r in parse_events(df).collect()}
    assert rows[0].raw == "ab�cd"
    assert rows[1].raw is None
    assert rows[2].raw == ""
    assert not any(r.accepted for r in rows.values())


ACTION_CASES = [
    ('{"userId":"u1","action":"click"}', ("u1", "click")),
    ('{"action":"view"}', ("unknown", "view")),
    ('{"userId":42}', ("42", "unknown")),
    ('{"userId":1.0,"action":-0.50}', ("1.0", "-0.50")),
    ('{"userId":true}', ("true", "unknown")),
    ('{"userId":null}', ("null", "unknown")),
    ('{"userId":{"a":1}}', ("", "unknown")),
    ('{"userId":[1]}', ("", "unknown")),
    ('{"userId":"a","userId":"b"}', ("b", "unknown")),
    ('{"userId":"a","action":', ("unknown", "unknown")),
    ('[{"userId":"a"}]', ("unknown", "unknown")),
    ("{'userId':'a'}", ("unknown", "unknown")),
    ("status ping 17 from loadgen", ("unknown", "unknown")),
    ("", ("unknown", "unknown")),
    (None, ("unknown", "unknown")),
    ('{"userId":" Guest ","action":"CLICK","x":1}', (" Guest ", "CLICK")),
]


def test_lenient_action_ingest_never_drops(spark):
    df = topic_rows(spark, [c[0] for c in ACTION_CASES])
    rows = {r.offset: (r.user_id, r.action) for r in parse_actions(df).collect()}
    assert len(rows) == len(ACTION_CASES)
    for i, (payload, expected) in enumerate(ACTION_CASES):
        assert rows[i] == expected, payload


RESULT_OK = '{"key":"user-a","value":15.0,"windowStart":"2024-01-01T00:00:00.000Z","windowEnd":"2024-01-01T00:00:10.000Z","windowType":"Tumbling"}'

RESULT_CASES = [
    (RESULT_OK, True),
    (RESULT_OK[:-1] + ',"jobName":"x"}', True),
    ('{"key":"a","value":1.5,"windowStart":1704067200.000000000,"windowEnd":1704067210.000000000,"windowType":"Sliding"}', True),
    (RESULT_OK.replace('"value":15.0', '"value":"15"'), False),
    (RESULT_OK.replace('"key":"user-a"', '"key":7'), False),
    (RESULT_OK.replace('"windowType":"Tumbling"', '"windowType":null'), False),
    (RESULT_OK.replace(',"windowType":"Tumbling"', ""), False),
    (RESULT_OK.replace('"key":"user-a"', '"key":"a","key":"b"'), False),
    (RESULT_OK[:40], False),
    (None, False),
    (b"\xff", False),
    ("", False),
]


def test_result_ingest(spark):
    df = topic_rows(spark, [c[0] for c in RESULT_CASES])
    rows = {r.offset: r for r in parse_results(df).collect()}
    for i, (payload, ok) in enumerate(RESULT_CASES):
        assert rows[i].accepted == ok, payload
    assert rows[0].key == "user-a" and rows[0].value == 15.0
    assert ms_of(rows[2].window_end) == 10_000
    assert rows[9].raw == "" and rows[10].raw == ""
    assert rows[8].raw == RESULT_OK[:40]


@pytest.mark.parametrize("bad", [b"\xc0\xaf", b"\xed\xa0\x80", b"\xe2\x82"])
def test_invalid_utf8_sequences_decode_like_python(spark, bad):
    from tempora.sources.topics import topic_text

    df = topic_rows(spark, [bad])
    assert topic_text(df).collect()[0].text == bad.decode("utf-8", "replace")

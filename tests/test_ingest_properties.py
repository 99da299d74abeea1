"""Generated event payloads: the strict reading agrees with the plain-Python model."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import bruteforce as B
from helpers import ms_of, topic_rows
from tempora.operators.ingest import parse_events

EPOCH_2024_MS = 1_704_067_200_000

scalar = st.one_of(
    st.text(max_size=6),
    st.integers(-10**6, 10**12),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.booleans(),
    st.none(),
    st.just({"x": 1}),
    st.just([1, 2]),
)
time_text = st.sampled_from([
    "2024-01-01T00:00:01Z", "2024-01-01T00:00:01.123456789Z", "2024-01-01T02:00:01+02:00",
    "2024-01-01T00:00:01.5-04:30", "2024-01-01 00:00:01", "2024-01-01T00:00Z", "2024-13-01T00:00:01Z",
])
epoch_text = st.sampled_from(["1704067201", "1704067201.999999999", "1704067201.5", "1704067201.1234567891", "-5", "1.7e9"])
value_text = st.sampled_from(['"42.17"', '"n/a"', '""', "7", "0.1", "true", "null", '"1e3"'])


@st.composite
def payload(draw):
    fields = []
    for name in draw(st.lists(st.sampled_from(["id", "timestamp", "value", "extra"]), max_size=5)):
        if name == "timestamp":
            raw = draw(st.one_of(time_text.map(json.dumps), epoch_text, scalar.map(json.dumps)))
        elif name == "value":
            raw = draw(st.one_of(value_text, scalar.map(json.dumps)))
        else:
            raw = json.dumps(draw(scalar))
        fields.append(f"{json.dumps(name)}{draw(st.sampled_from([':', ' : ']))}{raw}")
    text = "{" + ",".join(fields) + "}"
    cut = draw(st.sampled_from([None, None, None, "trunc", "tail", "quote"]))
    if cut == "trunc" and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif cut == "tail":
        text = text + draw(st.sampled_from([" ", "x", "{}", "\n"]))
    elif cut == "quote":
        text = text.replace('"', "'")
    return text


@settings(max_examples=int(__import__("os").environ.get("PARSE_EXAMPLES", "6")), deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payload(), min_size=20, max_size=40))
def test_strict_reading_matches_model(spark, payloads):
    rows = {r.offset: r for r in parse_events(topic_rows(spark, payloads)).collect()}
    for i, text in enumerate(payloads):
        expected = B.strict_event(text.encode("utf-8"))
        r = rows[i]
        if expected is None:
            assert not r.accepted, text
        else:
            assert r.accepted, text
            assert r.id == expected[0], text
            assert ms_of(r.event_time) + EPOCH_2024_MS == expected[1], text
            assert r.value == expected[2], text


@st.composite
def result_payload(draw):
    fields = []
    required = ["key", "value", "windowStart", "windowEnd", "windowType"]
    if draw(st.booleans()):
        # Complete results, shuffled, sometimes with an extra or repeated field.
        names = draw(st.permutations(required)) + draw(st.lists(st.sampled_from(required + ["jobName"]), max_size=1))
        good = True
    else:
        names = draw(st.lists(st.sampled_from(required + ["jobName"]), min_size=3, max_size=7))
        good = False
    for name in names:
        if good and name == "key":
            raw = json.dumps(draw(st.text(max_size=5)))
        elif good and name == "value":
            raw = draw(st.sampled_from(["15.0", "331.85999999999996", "0", "-2.5", "1e3"]))
        elif good and name == "windowType":
            raw = json.dumps(draw(st.sampled_from(["Tumbling", "Sliding", "Session"])))
        elif name in ("windowStart", "windowEnd"):
            raw = draw(st.one_of(time_text.map(json.dumps), epoch_text, scalar.map(json.dumps)))
        elif name == "value":
            raw = draw(st.one_of(value_text, scalar.map(json.dumps)))
        else:
            raw = json.dumps(draw(scalar))
        fields.append(f"{json.dumps(name)}:{raw}")
    text = "{" + ",".join(fields) + "}"
    if draw(st.booleans()) and len(text) > 2 and draw(st.booleans()):
        text = text[: draw(st.integers(1, len(text) - 1))]
    return text


@settings(max_examples=int(__import__("os").environ.get("PARSE_EXAMPLES", "6")), deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(result_payload(), min_size=20, max_size=40))
def test_result_reading_matches_model(spark, payloads):
    from tempora.operators.ingest import parse_results

    rows = {r.offset: r for r in parse_results(topic_rows(spark, payloads)).collect()}
    for i, text in enumerate(payloads):
        expected = B.strict_result(text.encode("utf-8"))
        r = rows[i]
        if expected is None:
            assert not r.accepted, text
        else:
            assert r.accepted, text
            got = (r.key, r.value, ms_of(r.window_start) + EPOCH_2024_MS, ms_of(r.window_end) + EPOCH_2024_MS, r.window_type)
            assert got == expected, text

"""Text renderings: two-decimal values, readable UTC bounds, metric JSON and lines."""

import json

from pyspark.sql import functions as F

from helpers import at
from tempora.functions.text import human_utc, iso_compact_millis, iso_millis, two_decimals
from tempora.operators import reports as R


def test_two_decimals_rounds_exact_binary_half_even(spark):
    df = spark.createDataFrame([(15.0,), (1234.5,), (2.675,), (0.125,), (-1.5,), (1e6,)], "v double")
    got = [r[0] for r in df.select(two_decimals(F.col("v"))).collect()]
    assert got == ["15.00", "1234.50", "2.67", "0.12", "-1.50", "1000000.00"]


def test_time_texts(spark):
    df = spark.createDataFrame([(at(0),), (at(123),)], "t timestamp")
    rows = df.select(human_utc(F.col("t")), iso_millis(F.col("t")), iso_compact_millis(F.col("t"))).collect()
    assert tuple(rows[0]) == ("2024-01-01 00:00:00 UTC", "2024-01-01T00:00:00.000Z", "2024-01-01T00:00:00Z")
    assert tuple(rows[1]) == ("2024-01-01 00:00:00.123 UTC", "2024-01-01T00:00:00.123Z", "2024-01-01T00:00:00.123Z")


def test_metric_payload_and_lines(spark):
    df = spark.createDataFrame([(3, at(5000), "a b")], "n long, t timestamp, u string")
    r = df.select(
        R.metric_payload(F.col("n"), F.col("t")).alias("p"),
        R.tumbling_line(F.col("n")).alias("t1"),
        R.sliding_line(F.lit(12345)).alias("t2"),
        R.session_line(F.col("u"), F.col("n")).alias("t3"),
        R.running_line(F.col("n")).alias("t4"),
    ).first()
    assert r.p == '{"metric":"TotalMessages","count":3,"timestamp":"2024-01-01T00:00:05Z"}'
    assert json.loads(r.p)["count"] == 3
    assert r.t1 == "TUMBLING [10s]: Total events = 3"
    assert r.t2 == "SLIDING [10s/5s]: Total events = 12345"
    assert r.t3 == "SESSION [a b, gap=30s]: events = 3"
    assert r.t4 == "Analytics Result: count=3"


def test_result_payload_round_trips_unusual_keys(spark):
    # Keys with quotes, control characters and non-ASCII letters, made up for the test.
    keys = ['a"b', "tab\there", "zoë-1", "日本", "x" * 3000]
    df = spark.createDataFrame([(k, 1.5, at(0), at(10000), "Tumbling") for k in keys], "key string, value double, window_start timestamp, window_end timestamp, window_type string")
    out = [json.loads(r[0]) for r in df.select(R.result_payload(df)).collect()]
    assert [o["key"] for o in out] == keys
    assert out[0]["windowStart"] == "2024-01-01T00:00:00.000Z" and out[0]["value"] == 1.5

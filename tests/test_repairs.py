"""Published results put right, and windows in SQL."""

import pytest

from helpers import at
from tempora.operators.reports import result_payload
from tempora.plans import events, repairs
from tempora.plans.jobs import fanout
from tempora.plans.sql_functions import register_sql
from tempora.plans.tables import valid_events

WINDOW = "window_type string, key string, window_start timestamp, window_end timestamp, value double"


def window(key, value):
    return ("Tumbling", key, at(0), at(10_000), value)


def test_wrong_missing_and_needless_results(spark):
    inf, nan = float("inf"), float("nan")
    published = {"same": 3.0, "rounded": 0.1 + 0.2, "wrong": 1.0, "needless": 2.0, "zero": 0.0, "not zero": 1e-12, "endless": inf, "Case": 1.0, "no number": 5.0}
    expected = {"same": 3.0, "rounded": 0.3, "wrong": 2.0, "missing": 4.0, "zero": 0.0, "not zero": 0.0, "endless": 7.0, "case": 1.0, "no number": nan, "too large": inf}
    frame = lambda side: spark.createDataFrame([window(k, v) for k, v in side.items()], WINDOW)
    found = {r.key: (r.published_value, r.expected_value) for r in repairs.wrong_results(frame(published), frame(expected)).collect()}
    assert found == {
        "wrong": (1.0, 2.0), "needless": (2.0, None), "missing": (None, 4.0), "not zero": (1e-12, 0.0), "endless": (inf, 7.0), "Case": (1.0, None), "case": (None, 1.0),
    }


@pytest.mark.parametrize(
    "sql, query",
    [
        ("tumbling_sums(10000)", events.tumbling_sum),
        ("sliding_sums(10000, 5000)", events.sliding_sum),
        ("sliding_sums(10000, 4000)", lambda spark, folder: events.sliding_sum(spark, folder, slide_ms=4000)),
        ("session_sums(30000)", events.session_sum),
    ],
)
def test_windows_in_sql(spark, small, sql, query):
    register_sql(spark, small)
    rows = lambda df: sorted((r.key, r.window_start, r.window_end, round(r.value, 6)) for r in df.collect())
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange")
    found, expected = spark.sql(f"SELECT * FROM {sql}"), query(spark, small)
    assert shuffles(found) == shuffles(expected)
    assert rows(found) == rows(expected)

"""Windows in SQL: the event topic as a view, and its window sums as table functions.

After :func:`register_sql`, any SQL of the session can use them::

    SELECT key, max(value) FROM tumbling_sums(10000) GROUP BY key
    SELECT * FROM session_sums(30000) JOIN users USING (key)

Sizes, slides and gaps are milliseconds. The functions are plain SQL, so filters
on keys and unused columns reach the scan of the topic.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tempora.plans.tables import valid_events

WINDOWS = "TABLE(key STRING, window_start TIMESTAMP, window_end TIMESTAMP, value DOUBLE)"

TUMBLING_SUMS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION tumbling_sums(size BIGINT) RETURNS {WINDOWS}
RETURN
  SELECT id, timestamp_millis(start), timestamp_millis(start + size), sum(value)
  FROM (SELECT id, value, unix_millis(event_time) - pmod(unix_millis(event_time), size) AS start FROM valid_events)
  GROUP BY id, start
"""

SLIDING_SUMS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION sliding_sums(size BIGINT, slide BIGINT) RETURNS {WINDOWS}
RETURN
  SELECT id, timestamp_millis(start), timestamp_millis(start + size), sum(value)
  FROM (
    SELECT id, value, explode(sequence(t - pmod(t, slide), t - size + 1, -slide)) AS start
    FROM (SELECT id, value, unix_millis(event_time) AS t FROM valid_events))
  GROUP BY id, start
"""

# Events of one gap-wide stretch always share a session, so they are summed before a key's stretches are put in order.
SESSION_SUMS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION session_sums(gap BIGINT) RETURNS {WINDOWS}
RETURN
  WITH stretches AS (
    SELECT id, min(t) AS first, max(t) AS last, sum(value) AS value
    FROM (SELECT id, value, unix_millis(event_time) AS t FROM valid_events)
    GROUP BY id, t - pmod(t, gap)
  ), opened AS (
    SELECT *, CASE WHEN first - lag(last) OVER (PARTITION BY id ORDER BY first) <= gap THEN 0 ELSE 1 END AS opens FROM stretches
  ), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY first) AS session FROM opened
  )
  SELECT id, timestamp_millis(min(first)), timestamp_millis(max(last) + gap), sum(value) FROM numbered GROUP BY id, session
"""


def register_sql(spark: SparkSession, folder: str) -> None:
    """Make the view ``valid_events`` and the table functions ``tumbling_sums``, ``sliding_sums`` and ``session_sums``."""
    valid_events(spark, folder).createOrReplaceTempView("valid_events")
    for function in (TUMBLING_SUMS, SLIDING_SUMS, SESSION_SUMS):
        spark.sql(function)

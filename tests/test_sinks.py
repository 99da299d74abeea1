"""Persistent results table: merging deliveries is idempotent."""

from helpers import at

COLS = "topic string, partition int, offset long, arrival timestamp, key string, value double, window_start timestamp, window_end timestamp, window_type string"


def test_backfill_merge_replaces_only_the_range(spark, tmp_path):
    from tempora.sources.sinks import merge_window_range

    cols = "topic string, key string, window_start timestamp, window_end timestamp, value double, window_type string"
    table = str(tmp_path / "fanout")
    day = 86_400_000
    old = spark.createDataFrame(
        [
            ("t", "a", at(0), at(10000), 1.0, "Tumbling"),
            ("t", "a", at(3_600_000), at(3_610_000), 7.0, "Tumbling"),
            ("t", "b", at(3_600_000), at(3_610_000), 5.0, "Tumbling"),
            ("t", "a", at(day + 5000), at(day + 15000), 3.0, "Tumbling"),
        ],
        cols,
    )
    merge_window_range(spark, old, table, at(-day).isoformat(), at(3 * day).isoformat())
    new = spark.createDataFrame([("t", "a", at(3_600_000), at(3_610_000), 9.0, "Tumbling")], cols)
    start, end = at(3_600_000).isoformat(), at(7_200_000).isoformat()
    merge_window_range(spark, new, table, start, end)
    merge_window_range(spark, new, table, start, end)
    got = sorted((r.key, r.window_start, r.value) for r in spark.read.parquet(table).collect())
    assert got == [("a", at(0), 1.0), ("a", at(3_600_000), 9.0), ("a", at(day + 5000), 3.0)]

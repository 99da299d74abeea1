"""What the queries write is what they return."""

import pytest

from tempora.plans import events, jobs, messages


@pytest.mark.parametrize(
    ("query", "line"),
    [
        (events.distinct_event_messages, None),
        (events.event_rejects, None),
        (messages.export_metrics, "payload"),
        (messages.count_report, "line"),
    ],
)
def test_written_rows_and_messages(spark, small, tmp_path, query, line):
    returned = query(spark, small, output=str(tmp_path))
    rows = spark.read.parquet(f"{tmp_path}/rows")
    assert rows.count() == returned.count() > 0
    assert rows.exceptAll(returned).isEmpty()
    if line:
        text = spark.read.option("recursiveFileLookup", "true").text(f"{tmp_path}/messages")
        assert text.exceptAll(returned.select(line)).isEmpty() and text.count() == returned.count()


def test_streamed_jobs_equal_the_batch_form(spark, small, tmp_path):
    from tempora.plans.tables import valid_events

    def keyed(rows):
        return {(r.topic, r.key, r.window_start, r.window_end): round(r.value, 6) for r in rows.collect()}

    expected = keyed(jobs.fanout(spark, valid_events(spark, small)))
    assert keyed(jobs.window_fanout(spark, small, output=str(tmp_path / "out"))) == expected
    # A second run on the same checkpoint finds nothing new and changes nothing.
    assert keyed(jobs.window_fanout(spark, small, output=str(tmp_path / "out"))) == expected

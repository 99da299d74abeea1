"""Published window results checked against the events, and put right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators import reports as R
from tempora.operators import windows as W
from tempora.plans.jobs import fanout
from tempora.plans.results import WINDOW_ID, ingest_results, latest_per_window
from tempora.plans.tables import valid_events
from tempora.session import scratch_path
from tempora.sources.sinks import write_json_outputs, written

# Sums that differ by no more than this share of the expected one differ in rounding only.
TOLERANCE = 1e-9


def wrong_results(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Windows whose published value is missing, wrong or not expected at all.

    Both sides hold one ``value`` per window. JSON has no number for a sum
    that is infinite or undefined, so windows that expect one give no row.
    """
    none = F.lit(None).cast("double")
    sides = published.select(*WINDOW_ID, F.col("value").alias("published_value"), none.alias("expected_value")).unionByName(
        expected.select(*WINDOW_ID, none.alias("published_value"), F.col("value").alias("expected_value"))
    )
    # An aggregation instead of an outer join: both sides meet in one shuffle on the whole window.
    windows = sides.groupBy(*WINDOW_ID).agg(F.max("published_value").alias("published_value"), F.max("expected_value").alias("expected_value"))
    size, off = F.abs("expected_value"), F.abs(F.col("published_value") - F.col("expected_value"))
    wrong = (size < float("inf")) & (F.col("published_value").isNull() | (off > TOLERANCE * size))
    return windows.where(F.col("expected_value").isNull() | wrong)


def repair_published_results(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Windows published wrongly, needlessly or not at all, with a correct result written for each expected one.

    ``output`` gets the corrections as JSON messages, in one folder per result
    topic. Published messages stay as they are: delivered after them, a
    correction replaces the value of its window.
    """
    output = output or scratch_path(spark, "repaired-results")
    published = latest_per_window(ingest_results(spark, folder))
    found = written(spark, wrong_results(published, fanout(spark, valid_events(spark, folder))), output, "repaired-results")
    results = W.label_topic(found.where("expected_value is not null").withColumnRenamed("expected_value", "value"))
    write_json_outputs(results.withColumn("payload", R.result_payload(results)), f"{output}/messages", by="topic", payload="payload")
    return found

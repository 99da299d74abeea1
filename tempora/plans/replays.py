"""Event history put right: recovered rejects, and a replay in event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators import reports as R
from tempora.operators.ingest import recovered_events, rejected_events
from tempora.plans.tables import EVENT_TOPIC, table_path, topic, valid_events
from tempora.session import scratch_path
from tempora.sources.sinks import stage, written
from tempora.sources.topics import MESSAGE_ID, TOPIC_SCHEMA


def _write_event_topic(events: DataFrame, folder: str) -> None:
    """Write events as keyed JSON messages to a topic table that the window jobs can read."""
    key, value = F.col("id").cast("binary").alias("key"), R.event_payload().cast("binary").alias("value")
    messages = events.select("topic", "partition", "offset", "timestamp", key, value)
    messages.select(*TOPIC_SCHEMA.names).write.mode("overwrite").parquet(table_path(folder, EVENT_TOPIC))


def recover_rejected_events(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rejected events that a forgiving reading accepts, republished in the clean format.

    ``output`` gets them as an event topic, under their old message ids, and
    the messages that stay rejected in ``quarantine`` with their raw text.
    """
    output = output or scratch_path(spark, "recovered-events")
    landed = topic(spark, folder, EVENT_TOPIC)
    recovered = written(spark, recovered_events(landed), output, "recovered-events")
    _write_event_topic(recovered.withColumn("timestamp", F.col("event_time")), output)
    rejected_events(landed).join(recovered, MESSAGE_ID, "left_anti").write.mode("overwrite").parquet(f"{output}/quarantine")
    return recovered.drop("topic")


def replay_in_event_order(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The valid events as a new topic in which every partition runs in event-time order.

    Window jobs replayed over the topic in ``output`` lose nothing to
    lateness. Each partition is numbered by minutes that are then placed end
    to end, so that no task has to sort a whole partition.
    """
    output = output or scratch_path(spark, "replay")
    events = stage(spark, valid_events(spark, folder).withColumn("minute", F.date_trunc("minute", "event_time")), "events")
    part = ["topic", "partition"]
    counts = events.groupBy(*part, "minute").count()
    before = counts.select(*part, "minute", (F.sum("count").over(Window.partitionBy(*part).orderBy("minute")) - F.col("count")).alias("before"))
    inside = F.row_number().over(Window.partitionBy(*part, "minute").orderBy("event_time", "offset"))
    numbered = events.withColumn("inside", inside - 1).join(before, [*part, "minute"])
    replayed = numbered.select(
        *part, (F.col("before") + F.col("inside")).alias("offset"), F.col("event_time").alias("timestamp"), F.col("offset").alias("source_offset"), "id", "value"
    )
    done = written(spark, replayed, output, "replay")
    _write_event_topic(done.withColumn("event_time", F.col("timestamp")), output)
    return done.drop("topic")

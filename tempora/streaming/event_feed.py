"""The event feed: one stream parses the topic for any number of window jobs.

A window job needs each event together with the progress that it saw on
arrival. The feed works that out once and keeps it as a table with a folder per
micro-batch. Every finished batch is announced by one small file in
``batches``; window jobs stream those announcements, each from a checkpoint of
its own, and can stop and restart without the feed or one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.operators import lateness as L
from tempora.operators.ingest import parse_events
from tempora.sources.sinks import read_table_or_none
from tempora.streaming.offsets import new_messages, remember_messages

BATCHES = "batch int, high_ms long"


def _announced(spark: SparkSession, feed: str) -> DataFrame:
    return spark.read.schema(BATCHES).parquet(f"{feed}/batches")


def feed_batch(spark: SparkSession, batch: DataFrame, batch_id: int, feed: str) -> None:
    """Parse one micro-batch of topic rows, set rejects aside and pass the events on.

    A batch that is repeated after a failure writes the same rows again, and
    one that has been announced is left alone.
    """
    earlier = _announced(spark, feed)
    if not earlier.where(F.col("batch") == batch_id).isEmpty():
        return
    # Only rejects keep their text, so what is held between the two writes is narrow.
    narrow = parse_events(batch).withColumn("raw", F.when(~F.col("accepted"), F.col("raw")))
    parsed = new_messages(spark, narrow, batch_id, f"{feed}/checkpoint").persist()
    try:
        rejects = parsed.where(~F.col("accepted")).select("topic", "partition", "offset", "arrival", "raw")
        rejects.write.mode("overwrite").parquet(f"{feed}/quarantine/batch={batch_id}")
        events = L.with_event_millis(parsed.where("accepted"))
        seen = L.with_high_before(events, earlier.agg(F.max("high_ms")).scalar())
        seen.select("id", "event_time", "value", "t_ms", "high_before").write.mode("overwrite").parquet(f"{feed}/events/batch={batch_id}")
        remember_messages(spark, parsed, batch_id, f"{feed}/checkpoint")
        high = events.agg(F.lit(batch_id).alias("batch"), F.max("t_ms").alias("high_ms"))
        high.coalesce(1).write.mode("append").parquet(f"{feed}/batches")
    finally:
        parsed.unpersist()


def start_event_feed(spark: SparkSession, topic_stream: DataFrame, feed: str, trigger: dict | None = None) -> StreamingQuery:
    """Feed the events of a topic stream to the folder ``feed``, which also holds the checkpoint and the quarantine."""
    if read_table_or_none(spark, f"{feed}/batches") is None:
        spark.createDataFrame([], BATCHES).coalesce(1).write.mode("append").parquet(f"{feed}/batches")
    return (
        topic_stream.writeStream.option("checkpointLocation", f"{feed}/checkpoint/offsets")
        .foreachBatch(lambda df, batch_id: feed_batch(spark, df, batch_id, feed))
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def batch_stream(spark: SparkSession, feed: str) -> DataFrame:
    """The announcements of finished batches as a stream."""
    return spark.readStream.schema(BATCHES).parquet(f"{feed}/batches")


def events_of(spark: SparkSession, feed: str, batches: list[int]) -> L.Progress:
    """The events of some batches, and the largest event time up to the last of them."""
    events = spark.read.parquet(*[f"{feed}/events/batch={number}" for number in batches])
    high = _announced(spark, feed).where(F.col("batch") <= max(batches)).agg(F.max("high_ms").alias("high_ms"))
    return L.Progress(events, high)

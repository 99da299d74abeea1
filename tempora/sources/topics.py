"""Topic logs as DataFrames.

A topic row has Kafka's record columns: ``topic, partition, offset,
timestamp, key, value``. A landed topic is a parquet folder (or file) with
those columns; a live topic is Kafka itself. Both are read with the same
declared schema, so no job ever infers one.

The landing is at-least-once: one message, named by ``(topic, partition,
offset)``, may appear in several rows that are exact copies. Every message
level query removes those copies first with :func:`distinct_messages`, a
shuffle on the message id, which spreads evenly however skewed the payload
keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.text import utf8_text

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

MESSAGE_ID = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed topic folder or file with the declared topic schema.

    Parsing payloads is CPU-bound, and a landing that is one unsplittable file
    parses on one core. ``spark.tempora.scanTasks`` spreads the rows over that
    many tasks; it is off unless set, since a landing of many files needs no
    such exchange.
    """
    return _spread(spark.read.schema(TOPIC_SCHEMA).parquet(path))


def _spread(df: DataFrame) -> DataFrame:
    tasks = df.sparkSession.conf.get("spark.tempora.scanTasks", None)
    return df.repartition(int(tasks)) if tasks else df


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed topic folder as a stream; new files are new messages."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _spread(reader.load(path))


def kafka_options(bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for ``format("kafka")`` that yield the same topic columns.

    Kafka's source produces ``key, value, topic, partition, offset,
    timestamp, timestampType``; :func:`from_kafka` keeps the topic columns.
    The Kafka connector is not bundled with plain PySpark, so this path is
    only a mapping of options.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
    }


def from_kafka(df: DataFrame) -> DataFrame:
    """Project a Kafka source DataFrame onto the topic columns."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields])


def distinct_messages(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Keep each message once: rows equal in (topic, partition, offset) are copies.

    Rows that differ in the message id stay apart even when key and value
    are equal (a payload sent twice is two messages).
    """
    return df.dropDuplicates(id_cols or MESSAGE_ID)


def topic_text(df: DataFrame) -> DataFrame:
    """One row per message with key and payload decoded as UTF-8 text."""
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("text"),
    )


def end_offsets(df: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, message count, last arrival.

    The input may hold landing copies; they are removed before counting, and
    the per-partition aggregation is combined map-side before its shuffle, so
    a partition holding most of the rows costs no more than any other.
    """
    msgs = distinct_messages(df.select("topic", "partition", "offset", "timestamp"))
    return msgs.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.max("timestamp").alias("last_arrival"),
    )


def start_offsets(df: DataFrame, start: Column) -> DataFrame:
    """Where a reader started at ``start`` with latest offsets begins, per partition.

    One more than the largest offset whose record time is <= start; the
    partition's smallest offset when nothing was appended by then. One row
    per (topic, partition): the table is as small as the topic's partition
    list, which is what a job stores with its checkpoint.
    """
    return df.groupBy("topic", "partition").agg(
        F.coalesce(
            F.max(F.when(F.col("timestamp") <= start, F.col("offset"))) + F.lit(1),
            F.min("offset"),
        ).alias("start_offset")
    )


def from_start_offsets(df: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after each partition's start offset.

    ``starts`` has one row per topic partition. Adaptive execution measures
    it at run time and broadcasts it when it is small; a topic with very many
    partitions falls back to a shuffled join.
    """
    return df.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))


def captured_start_offsets(spark: SparkSession, df: DataFrame, start: Column, checkpoint: str) -> DataFrame:
    """Start offsets captured once and kept with a job's checkpoint.

    The first call computes them (see :func:`start_offsets`) and writes them
    under ``checkpoint``; later calls, such as a restarted job, read the
    stored offsets instead of recomputing them against a topic that has
    grown in the meantime.
    """
    from tempora.sources.sinks import read_table_or_none

    path = checkpoint.rstrip("/") + "/start-offsets"
    stored = read_table_or_none(spark, path)
    if stored is None:
        start_offsets(df, start).write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
    return stored


def read_topic_stream_from(spark: SparkSession, path: str, starting: str, checkpoint: str) -> DataFrame:
    """A landed topic as a stream, from the earliest or the latest offsets.

    File sources have no notion of "latest": for ``starting="latest"`` each
    partition's next offset is captured once, when the job first starts, and
    kept under ``checkpoint``; a restarted job reuses the stored offsets, so
    it neither skips nor repeats messages. Messages before those offsets are
    filtered out by a join with the (partition-sized) offsets table.
    """
    stream = read_topic_stream(spark, path)
    if starting == "earliest":
        return stream
    if starting != "latest":
        raise ValueError(f"starting must be 'earliest' or 'latest', not {starting!r}")
    from tempora.sources.sinks import read_table_or_none

    where = checkpoint.rstrip("/") + "/start-offsets"
    stored = read_table_or_none(spark, where)
    if stored is None:
        landed = spark.read.schema(TOPIC_SCHEMA).parquet(path)
        nxt = landed.groupBy("topic", "partition").agg((F.max("offset") + F.lit(1)).alias("start_offset"))
        nxt.write.mode("overwrite").parquet(where)
        stored = spark.read.parquet(where)
    # Partitions created after the capture start at their first offset.
    joined = stream.join(stored, ["topic", "partition"], "left")
    kept = joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
    return kept.drop("start_offset")

"""Where a folder of landed topics keeps each table, and shared inputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tempora.operators.ingest import accepted_events
from tempora.session import ensure_utc
from tempora.sources.topics import read_topic, read_topic_stream

EVENT_TOPIC = "event_topic"
MESSAGE_TOPIC = "message_topic"
RESULT_TOPIC = "result_topic"


def table_path(folder: str, name: str) -> str:
    """Path of a landed topic table inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")


def topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_topic(spark, table_path(folder, name))


def topic_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed topic table of a folder, read as a stream with its declared schema."""
    ensure_utc(spark)
    # Written as a pattern, the path may be a folder of files or one file.
    return read_topic_stream(spark, f"{table_path(folder, name)[:-1]}[t]")


def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    """The valid events of the event topic, one row per message."""
    return accepted_events(topic(spark, folder, EVENT_TOPIC))

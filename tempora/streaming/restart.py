"""Stopping a live job midway and starting it again on its checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.session import remove_at_exit
from tempora.sources.topics import read_topic_stream


def landed_in_parts(spark: SparkSession, messages: DataFrame, stop_at: str, landing: str) -> Iterator[DataFrame]:
    """Land the messages recorded before ``stop_at``, then the rest, with a stream of the topic after each.

    The second stream finds both parts in the folder ``landing``: only a job's
    checkpoint tells it what is new.
    """
    before = F.col("timestamp") < F.lit(stop_at).cast("timestamp")
    for part in (messages.where(before), messages.where(~before)):
        part.write.mode("append").parquet(landing)
        yield read_topic_stream(spark, landing)
    remove_at_exit(spark, landing)


def run_with_restart(spark: SparkSession, messages: DataFrame, stop_at: str, landing: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Run a job on the messages recorded before ``stop_at``, then again once the rest has landed.

    ``start`` starts the job on a topic stream, always with the same checkpoint.
    """
    for stream in landed_in_parts(spark, messages, stop_at, landing):
        start(stream).awaitTermination()

"""Which messages a live job has already processed.

A landed topic may repeat a message in a later file, and a slow partition may
land hours after the others, so neither files nor record times tell new
messages from old ones. The jobs keep the processed offsets of every topic
partition as ranges: offsets have few gaps, so this stays a handful of rows
however long the job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators.windows import Measure, session_intervals
from tempora.sources.sinks import read_table_or_none
from tempora.sources.topics import MESSAGE_ID

PARTITION = ["topic", "partition"]
# Offsets of one partition are joined into ranges in parts of this many.
PART_OFFSETS = 100_000


def _ranges_before(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame | None:
    for earlier in range(batch_id - 1, -1, -1):
        found = read_table_or_none(spark, os.path.join(checkpoint, "processed", f"batch={earlier}"))
        if found is not None:
            return found
    return None


def new_messages(spark: SparkSession, batch: DataFrame, batch_id: int, checkpoint: str) -> DataFrame:
    """The batch's rows whose message no earlier batch has processed, each once.

    Copies of a message must be equal in all columns of ``batch``, which holds
    the message id. Parse or narrow the rows first: they are shuffled here.
    """
    messages = batch.distinct()
    done = _ranges_before(spark, checkpoint, batch_id)
    if done is None:
        return messages
    same = [messages[c] == done[c] for c in PARTITION]
    return messages.join(done, [*same, messages["offset"].between(done["first"], done["last"])], "left_anti")


def offset_ranges(rows: DataFrame) -> DataFrame:
    """Unbroken ranges of offsets per topic partition: ``first``, ``last`` and the number of ``rows`` in them.

    Ranges that lie in different parts of a partition may still touch.
    """
    part = F.floor(F.col("offset") / PART_OFFSETS)
    number = F.row_number().over(Window.partitionBy(*PARTITION, part).orderBy("offset"))
    offsets = rows.groupBy(*MESSAGE_ID).agg(F.count("*").alias("rows")).withColumn("_run", F.col("offset") - number)
    ranges = offsets.groupBy(*PARTITION, part.alias("_part"), "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.sum("rows").alias("rows"))
    return ranges.drop("_part", "_run")


def remember_messages(spark: SparkSession, batch: DataFrame, batch_id: int, checkpoint: str) -> None:
    """Add the processed messages' offsets to the ranges; repeating a batch changes nothing."""
    ranges, done = offset_ranges(batch), _ranges_before(spark, checkpoint, batch_id)
    if done is not None:
        ranges = ranges.unionByName(done)
    merged = session_intervals(ranges, PARTITION, "first", "last", 1, [Measure("rows", F.col("rows"), "sum")])
    merged.write.mode("overwrite").parquet(os.path.join(checkpoint, "processed", f"batch={batch_id}"))


def processed_ranges(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Topic, partition, first and last offset and number of rows of every range after a batch."""
    return _ranges_before(spark, checkpoint, batch_id + 1)

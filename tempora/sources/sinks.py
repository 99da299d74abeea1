"""Writers: topic-shaped folders, JSON and text outputs, replaceable tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.session import remove_at_exit, scratch_path
from tempora.sources.topics import TOPIC_SCHEMA


def write_topic_folder(df: DataFrame, path: str, partitions: int) -> None:
    """Append messages to a topic-shaped parquet folder.

    Keyed messages go to partition ``hash(key) mod partitions`` (unkeyed ones
    are spread round-robin); offsets rise within each partition in write
    order, continuing after the partition's last existing offset.
    """
    spark = df.sparkSession
    existing = read_table_or_none(spark, path)
    part = F.when(F.col("key").isNull(), F.floor(F.rand(7) * partitions)).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions))
    ).cast("int")
    staged = df.withColumn("partition", part).withColumn("_seq", F.monotonically_increasing_id())
    from pyspark.sql import Window

    w = Window.partitionBy("topic", "partition").orderBy("_seq")
    numbered = staged.withColumn("_n", F.row_number().over(w))
    if existing is not None:
        last = existing.groupBy("topic", "partition").agg(F.max("offset").alias("_last"))
        numbered = numbered.join(last, ["topic", "partition"], "left")
    else:
        numbered = numbered.withColumn("_last", F.lit(None).cast("bigint"))
    out = numbered.withColumn("offset", F.coalesce(F.col("_last"), F.lit(-1)) + F.col("_n"))
    out = out.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMA.fields])
    out.write.mode("append").parquet(path)


def write_json_outputs(df: DataFrame, path: str, by: str, payload: str) -> None:
    """Write payload text lines to one output folder per value of ``by``."""
    df.select(by, F.col(payload).alias("value")).write.mode("overwrite").partitionBy(by).text(path)


def written(spark: SparkSession, rows: DataFrame, output: str | None, name: str, line: str | None = None, by: str | None = None) -> DataFrame:
    """Write a query's rows to its output folder and return them as written.

    ``rows/`` holds them as a table. With ``line``, that column is also
    written as text to ``messages/``, in one folder per value of ``by`` if
    given. Without ``output`` the folder lies under the checkpoint folder.
    """
    output = output or scratch_path(spark, name)
    rows.write.mode("overwrite").parquet(f"{output}/rows")
    done = spark.read.parquet(f"{output}/rows")
    if line and by:
        write_json_outputs(done, f"{output}/messages", by, line)
    elif line:
        write_text(done, f"{output}/messages", line)
    return done


def write_text(df: DataFrame, path: str, line: str) -> None:
    """Write one line per row to a text output folder."""
    df.select(F.col(line).alias("value")).write.mode("overwrite").text(path)


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A parquet table if it exists at ``path``, else None (any file system)."""
    try:
        df = spark.read.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


RESULT_PARTITIONS = ["window_type", "day"]


def merge_window_range(spark: SparkSession, rows: DataFrame, table: str, start: str, end: str) -> None:
    """Replace the windows of a results table that start in [start, end).

    The table is laid out by window type and UTC day of ``window_start``;
    only the day partitions the range touches are rewritten (dynamic
    partition overwrite), so a backfill costs the size of its range, not of
    the table. Windows outside the range are kept as they are, and running
    the same merge twice leaves the table unchanged. The new content of the
    touched partitions is staged before it replaces them, so the merge may
    read the partitions it rewrites.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    in_range = (F.col("window_start") >= lo) & (F.col("window_start") < hi)
    touched = (F.col("day") >= F.to_date(lo)) & (F.col("day") <= F.to_date(hi - F.expr("INTERVAL 1 MILLISECOND")))
    merged = rows.where(in_range).withColumn("day", F.to_date("window_start"))
    current = read_table_or_none(spark, table)
    if current is not None:
        kept = current.where(touched & ~in_range)
        merged = kept.unionByName(merged.select(*kept.columns))
    staged = stage(spark, merged, "backfill")
    if current is not None:
        # Dynamic overwrite leaves a partition alone that gets no rows; write those empty.
        old, new = (df.where(touched).select(*RESULT_PARTITIONS).distinct() for df in (current, staged))
        for r in old.join(new, RESULT_PARTITIONS, "left_anti").collect():
            empty = staged.drop(*RESULT_PARTITIONS).limit(0)
            empty.write.mode("overwrite").parquet(f"{table}/window_type={r.window_type}/day={r.day}")
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*RESULT_PARTITIONS)
        .parquet(table)
    )


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Used where one input feeds several branches of a plan: each branch prunes
    different columns, so Spark cannot share their exchanges and would
    re-scan and re-parse the source per branch. The staged parquet copy is
    read column-pruned by every branch, and it cuts the lineage, so a lost
    executor costs a re-read instead of a recomputation from the topic. The
    copy is removed when the application ends.
    """
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    remove_at_exit(spark, path)
    return spark.read.parquet(path)

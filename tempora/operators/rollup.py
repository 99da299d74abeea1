"""Sums over any time range from stored partial sums.

Time is cut into blocks of one minute, two minutes, four minutes and so on, each
on multiples of its width. Every event is in one block of each width, and every
range of whole minutes is a union of at most two blocks per width. So a range
is answered by a few stored rows however many events it holds, and a late event
changes one row per width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.operators.windows import MINUTE_MS

# Widths from 2^0 to 2^11 minutes (about 34 hours); longer ranges take several of the widest blocks.
TOP_LEVEL = 11
BLOCK = ["key", "level", "block"]


def minute_of(time: Column) -> Column:
    """Whole minutes since the epoch."""
    return F.floor(F.unix_millis(time) / MINUTE_MS)


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*BLOCK).agg(F.sum("value").alias("value"), F.sum("events").alias("events"))


def block_sums(events: DataFrame) -> DataFrame:
    """``key, level, block, value, events`` for all blocks that hold any of the events ``key, event_time, value``.

    The minutes are summed first; wider blocks are built from those.
    """
    minutes = events.groupBy("key", minute_of(F.col("event_time")).alias("minute")).agg(F.sum("value").alias("value"), F.count("*").alias("events"))
    blocks = F.transform(F.sequence(F.lit(0), F.lit(TOP_LEVEL)), lambda level: F.struct(level.alias("level"), F.floor(F.col("minute") / F.pow(F.lit(2), level)).alias("block")))
    return _totals(minutes.select("key", F.inline(blocks), "value", "events"))


def with_more_events(stored: DataFrame, events: DataFrame) -> DataFrame:
    """The stored sums after further events, late ones included; other blocks stay as they are."""
    return _totals(stored.unionByName(block_sums(events)))


def blocks_of_range(first: Column, end: Column) -> Column:
    """The blocks that make up the minutes from ``first`` up to but not including ``end``, as ``level, block``."""
    found = []
    block = lambda level, number: F.struct(F.lit(level).alias("level"), number.alias("block"))
    low, high = first, end
    for level in range(TOP_LEVEL):
        # A block that is the later half of its parent on the left, or the earlier half on the right, stands alone.
        found += [F.when((low < high) & (low % 2 != 0), block(level, low)), F.when((low < high) & (high % 2 != 0), block(level, high - 1))]
        low, high = F.ceil(first / 2 ** (level + 1)), F.floor(end / 2 ** (level + 1))
    widest = F.when(low < high, F.transform(F.sequence(low, F.greatest(high - 1, low)), lambda number: block(TOP_LEVEL, number)))
    return F.concat(F.array_compact(F.array(*found)), F.coalesce(widest, F.array().cast(f"array<struct<level: int, block: bigint>>")))


def range_totals(stored: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (key, first, end and any other columns) with the ``value`` and ``events`` of each; none if no event is in it.

    ``first`` and ``end`` are minutes since the epoch. Equal rows are answered once.
    """
    asked = ranges.select("*", F.inline(blocks_of_range(F.col("first"), F.col("end"))))
    return asked.join(stored, BLOCK).groupBy(*ranges.columns).agg(F.sum("value").alias("value"), F.sum("events").alias("events"))

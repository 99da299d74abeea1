"""Reproducible shuffle of a whole table into equal shards.

Every row gets a global number from 0 to N-1, and a keyed permutation of that
range gives its place in the shuffled order. Shard and slot follow from the
place by arithmetic alone, so any reader can compute where a numbered row
went, or which number a slot holds, without an index.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered in so many independent parts, which are then placed end to end.
NUMBERING_PARTS = 8192
FEISTEL_ROUNDS = 6


def grid_sides(total: int) -> tuple[int, int]:
    """Sides a, b of a near-square grid with a*b >= total and the fewest spare cells."""
    root = math.isqrt(max(total, 1) - 1) + 1
    a = min(range(root, min(2 * root, root + 20_000) + 1), key=lambda x: (-(-total // x) * x - total, x))
    return a, max(1, -(-total // a))


def permuted(number: Column, total: int, seed: int) -> Column:
    """Place of row ``number`` in a keyed permutation of 0..total-1.

    A Feistel network over the two coordinates of a grid permutes the grid's
    cells. A row that lands on a spare cell walks on along its cycle until it
    reaches a real one. A cycle can hold at most all spare cells in a row, so
    that many further steps always suffice.
    """
    a, b = grid_sides(total)

    def step(state: Column, turn: Column) -> Column:
        left, right = state["left"], state["right"]
        moved_left = (left + F.pmod(F.xxhash64(right, turn, F.lit(seed)), F.lit(a))) % a
        moved_right = (right + F.pmod(F.xxhash64(left, turn, F.lit(seed)), F.lit(b))) % b
        even = turn % 2 == 0
        return F.struct(F.when(even, moved_left).otherwise(left).alias("left"), F.when(even, right).otherwise(moved_right).alias("right"))

    def encrypt(cell: Column) -> Column:
        start = F.struct(F.floor(cell / b).cast("long").alias("left"), (cell % b).alias("right"))
        turns = F.array(*[F.lit(i) for i in range(FEISTEL_ROUNDS)])
        return F.aggregate(turns, start, step, lambda s: s["left"] * b + s["right"])

    place = encrypt(number.cast("long"))
    if a * b > total:
        walk = F.sequence(F.lit(1), F.lit(a * b - total))
        place = F.aggregate(walk, place, lambda at, _: F.when(at >= total, encrypt(at)).otherwise(at))
    return place


def numbered(rows: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Add a gapless global row number that depends on the rows alone.

    Rows are dealt by the hash of the first ``order`` column into
    NUMBERING_PARTS parts, numbered inside each by ``order``, and shifted by
    the size of the parts before. Neither file layout nor the number of tasks
    matters. Rows equal in all of ``order`` are interchangeable.
    """
    part = F.pmod(F.xxhash64(order[0]), F.lit(NUMBERING_PARTS)).cast("int")
    sizes = rows.select(part.alias("_part")).groupBy("_part").count()
    before = sizes.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        rows.withColumn("_part", part)
        .withColumn("_inside", inside - 1)
        .join(before, "_part")
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_part", "_before", "_inside")
    )


def shard_documents(documents: DataFrame, shards: int = 16, seed: int = 20240304) -> DataFrame:
    """Shard and slot of every document, with shard counts at most one apart.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns doc_id,
    size (UTF-8 bytes of the text plus 1), text_crc32, shard and slot (gapless
    from 0 in each shard). Only these narrow columns are shuffled, never the
    text. A null text counts as empty; repeated rows each get a slot of their
    own; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    total = documents.count()
    place = permuted(F.col("row_number"), total, seed)
    return (
        numbered(rows, ["doc_id", "size", "text_crc32"])
        .withColumn("place", place)
        .select("doc_id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).cast("long").alias("slot"))
    )

"""Fixity audit of web archives: find damaged records by comparing hash trees.

Each replica's records are hashed, then the ordered records of every stretch
of an archive, then the ordered stretches of ever larger ranges up to one root
per archive. Two replicas are compared from the roots down, and only ranges
that differ are opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.lineage import cut

# The lowest ranges span 2^20 bytes; each level above joins 2^4 ranges.
STRETCH_BITS = 20
FAN_BITS = 4


def content_digest(content: Column) -> Column:
    """A record's digest, from its bytes and their number; null counts as empty."""
    known = F.coalesce(content.cast("binary"), F.lit(b""))
    return F.concat_ws(":", F.octet_length(known), F.sha2(known, 256))


def record_digests(records: DataFrame) -> DataFrame:
    """``archive, offset, digest`` of every record; ``digest`` is taken from the content unless it is there."""
    digest = F.col("digest") if "digest" in records.columns else content_digest(F.col("content"))
    return records.select(F.coalesce("archive", F.lit("")).alias("archive"), F.coalesce("offset", F.lit(-1)).cast("long").alias("offset"), digest.alias("digest")).distinct()


def range_digests(parts: DataFrame, bits: int) -> DataFrame:
    """Hash the ordered ``digest`` values of each range of 2^``bits`` offsets."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "digest")))
    spelled = F.array_join(F.transform(ordered, lambda p: F.concat_ws("=", p["offset"], p["digest"])), ",")
    return parts.groupBy("archive", F.shiftright("offset", bits).alias("offset")).agg(F.sha2(spelled.cast("binary"), 256).alias("digest"))


def hash_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """Record digests first, then the digests of every level up to the roots."""
    tree = [cut(record_digests(records))]
    for level in range(levels):
        tree.append(cut(range_digests(tree[-1], FAN_BITS if level else STRETCH_BITS)))
    return tree


def differences(one: DataFrame, other: DataFrame) -> DataFrame:
    """``archive, offset, expected, found`` where the two levels do not hold the same digest.

    Every digest that one side lacks is in one row. Where several share an
    offset, those of the two sides are paired in order.
    """
    sides = one.withColumn("expected", F.lit(True)).unionByName(other.withColumn("expected", F.lit(False)))
    alone = sides.groupBy("archive", "offset", "digest").agg(F.count_if("expected").alias("here"), F.count_if(~F.col("expected")).alias("there")).where("here = 0 or there = 0")
    digest = lambda side: F.max(F.when(F.col(side) > 0, F.col("digest")))
    place = F.row_number().over(Window.partitionBy("archive", "offset", F.col("here") > 0).orderBy("digest"))
    pairs = alone.withColumn("place", place).groupBy("archive", "offset", "place")
    return pairs.agg(digest("here").alias("expected"), digest("there").alias("found")).drop("place")


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Every record that differs between two replicas of the same archives.

    Both hold ``archive``, ``offset`` and ``content``, or instead of that its
    ``digest`` by :func:`content_digest`. Returns archive,
    offset, status (``missing`` from the replica, ``extra`` in it, or
    ``changed``) and the two digests (length and SHA-256), null where there is
    no record. Null content counts as empty; a record without archive or
    offset is listed under archive "" or offset -1; repeated rows count once;
    two empty tables give an empty result.
    """
    farthest = original.select("offset").unionByName(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels = 1 + -(-max(0, int(farthest).bit_length() - STRETCH_BITS) // FAN_BITS)
    trees = [hash_tree(side, levels) for side in (original, replica)]
    found = differences(*(tree[-1] for tree in trees))
    for level in range(levels - 1, -1, -1):
        bits = FAN_BITS if level else STRETCH_BITS
        opened = found.select("archive", F.col("offset").alias("range")).distinct()
        inside: Column = F.shiftright("offset", bits) == F.col("range")
        found = differences(*(tree[level].join(opened, (tree[level]["archive"] == opened["archive"]) & inside, "left_semi") for tree in trees))
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return found.select("archive", "offset", status.alias("status"), "expected", "found")

"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.components import connected_components
from tempora.llm.lineage import cut

HASH_SEED = 42
# Shingles whose bits are counted at a time, which bounds memory on very long texts.
COUNT_BLOCK = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned integer.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text of fewer words than a shingle is one shingle; a text
    without words has fingerprint zero. A bit is set if it is set in more than
    half of the shingles' hashes, repeats included.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[s:e], HASH_SEED) for s, e in spans]), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNT_BLOCK):
        counts += np.unpackbits(hashes[at : at + COUNT_BLOCK], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every whole text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t or "", shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def _ball(value: Column, bits: int, radius: int) -> Column:
    """The values within ``radius`` bits of a segment's value, from one side of each pair.

    Two different values within the radius differ in some set of bits, and
    exactly one of them has a 0 at the lowest of those. Only that one flips
    them, which halves the probes and still meets every pair.
    """
    masks = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]
    flips = F.array(*[F.lit(m).cast("long") for m in masks])
    kept = F.filter(flips, lambda m: value.bitwiseAND(m).bitwiseAND(-m) == 0)
    return F.transform(kept, lambda m: value.bitwiseXOR(m))


def close_fingerprints(prints: DataFrame, max_distance: int, segments: int = 2) -> DataFrame:
    """Pairs of different fingerprints at most ``max_distance`` bits apart.

    ``prints`` holds distinct ``fingerprint`` values with a ``node`` each;
    returns the nodes of each pair as ``a, b`` (a pair may repeat).

    If two fingerprints differ in at most d bits, then one of their m segments
    differs in at most d/m (rounded down). So each fingerprint is filed under
    its segments' values, every small ball around each segment value is
    looked up in that table, and matches are compared over all 64 bits. Two
    32-bit segments keep the lists short up to billions of documents.
    """
    bits = 64 // segments

    def segment(i: int) -> Column:
        return F.shiftrightunsigned("fingerprint", i * bits).bitwiseAND(F.lit((1 << bits) - 1))

    # A segment's number and value together are the key: one join serves all tables.
    def key(i: int, value: Column) -> Column:
        return F.struct(F.lit(i).cast("tinyint").alias("segment"), value.alias("value"))

    filed = prints.select(F.col("node").alias("a"), F.col("fingerprint").alias("of_a"), F.explode(F.array(*[key(i, segment(i)) for i in range(segments)])).alias("key"))
    def around(i: int) -> Column:
        return F.transform(_ball(segment(i), bits, max_distance // segments), lambda value: key(i, value))

    wanted = F.flatten(F.array(*[around(i) for i in range(segments)]))
    probes = prints.select(F.col("node").alias("b"), F.col("fingerprint").alias("of_b"), F.explode(wanted).alias("key"))
    apart = F.bit_count(F.col("of_a").bitwiseXOR(F.col("of_b")))
    return filed.join(probes, (filed["key"] == probes["key"]) & (F.col("of_a") != F.col("of_b")) & (apart <= max_distance)).select("a", "b")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Fingerprint and duplicate group of every document.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns doc_id,
    fingerprint (long) and component_id, the smallest doc_id reachable over
    links between fingerprints at most ``max_distance`` bits apart. Documents
    with equal fingerprints form one class, which is compared once, so large
    groups of copies cost no pairs. A null text counts as empty; texts without
    words share fingerprint zero and so one group; repeated rows stay.
    """
    prints = cut(fingerprints(documents, shingle))
    classes = cut(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(close_fingerprints(classes, max_distance))
    labelled = classes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")

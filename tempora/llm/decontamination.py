"""Benchmark decontamination: find test passages in documents with Wu-Manber search.

Every run of ten words of a benchmark item is a test string. They are looked
for in all documents at once: a document is read in steps, and the pair of
words under the end of the search window says how far it can move on before any
test string could end there. Only pairs that end a test string select the few
that may match; those are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.lineage import cut

WINDOW_WORDS = 10
# Test strings searched at a time, as bytes of text; each block of them costs one pass over the documents.
BLOCK_BYTES = 16 << 20
# Words of ASCII letters, digits and all characters beyond ASCII; everything else parts them.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
HITS = "array<struct<start: long, end: long>>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TO_WORDS).split()


class PassageSearch:
    """Shift and suffix tables for test strings of one length."""

    def __init__(self, strings: set[tuple[bytes, ...]], length: int):
        self.length, self.block = length, min(2, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        # Test strings by their last block, then by their first one.
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[tuple[bytes, ...]]]] = defaultdict(lambda: defaultdict(list))
        for string in strings:
            for end in range(self.block, length + 1):
                block = string[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, length), length - end)
            self.ending[string[-self.block :]][string[: self.block]].append(string)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Every occurrence, as its first word's number and the test string."""
        end, block, length, shift, farthest = self.length, self.block, self.length, self.shift, self.farthest
        while end <= len(words):
            last = tuple(words[end - block : end])
            if step := shift.get(last, farthest):
                end += step
                continue
            start = end - length
            for string in self.ending[last].get(tuple(words[start : start + block]), ()):
                if tuple(words[start:end]) == string:
                    yield start, string
            end += 1


class Benchmark:
    """A block of test strings with the items they come from."""

    def __init__(self, rows: list[tuple[bytes, str]]):
        self.items: dict[tuple[bytes, ...], list[str]] = defaultdict(list)
        for string, item in rows:
            self.items[tuple(bytes(string).split())].append(item)
        by_length = defaultdict(set)
        for string in self.items:
            by_length[len(string)].add(string)
        self.searches = [PassageSearch(strings, length) for length, strings in sorted(by_length.items())]

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of words inside occurrences, and the items that occur."""
        found = [(start, string) for search in self.searches for start, string in search.search(words)]
        items = {item for string in {string for _, string in found} for item in self.items[string]}
        return joined([(start, start + len(string)) for start, string in found]), items


@lru_cache(maxsize=1)
def benchmark_of(rows: Broadcast) -> Benchmark:
    """The search tables of a block, built once per Python worker and kept until the next block."""
    return Benchmark(rows.value)


def joined(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching stretches made one, in order."""
    done: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if done and start <= done[-1][1]:
            done[-1] = (done[-1][0], max(done[-1][1], end))
        else:
            done.append((start, end))
    return done


def passages(items: DataFrame, width: int) -> DataFrame:
    """``string, item_id``: every run of ``width`` words of an item, or all its words if they are fewer."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if words := words_of(text):
                    own = sorted({b" ".join(words[at : at + width]) for at in range(max(1, len(words) - width + 1))})
                    yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), pa.array([item] * len(own), pa.string())], ["string", "item_id"])

    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text"))
    return named.mapInArrow(strings, "string binary, item_id string").distinct()


def _search(documents: DataFrame, block: Broadcast, keep_text: bool) -> DataFrame:
    """Add a block's occurrences to ``hits`` and ``items``."""
    schema = f"doc_id long, n_words long, hits {HITS}, items array<string>" + ", text string" * keep_text
    hits_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = benchmark_of(block)
        for batch in batches:
            rows = []
            for text, hits, items in zip(*(batch.column(name).to_pylist() for name in ("text", "hits", "items"))):
                words = words_of(text)
                new_hits, new_items = benchmark.hits(words)
                hits = joined([(h["start"], h["end"]) for h in hits] + new_hits)
                rows.append((len(words), [{"start": a, "end": b} for a, b in hits], sorted(new_items.union(items))))
            n_words, hits, items = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(hits, hits_type), pa.array(items, pa.list_(pa.string()))]
            names = ["doc_id", "n_words", "hits", "items"]
            if keep_text:
                columns, names = [*columns, batch.column("text")], [*names, "text"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select("doc_id", "text", "hits", "items").mapInArrow(searched, schema)


def find_test_passages(documents: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where benchmark items occur in documents, for every whole document text.

    Reads ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Returns doc_id, n_words, ``hits`` (stretches of words, numbered from 0, end
    exclusive, that lie inside an occurrence of ``width`` consecutive words of
    an item) and ``items`` (the sorted ids, as text, of the items that occur).
    An item of fewer words occurs only as a whole; one without words, or a null
    text, never does. Repeated documents stay and repeated items count once; an
    item without id is listed under an empty one.

    The test strings are searched in blocks of about ``block_bytes``, so a
    benchmark of any size fits the memory of a task.
    """
    strings = cut(passages(items, width))
    size = strings.agg(F.sum(F.octet_length("string") + F.octet_length("item_id"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.array().cast(HITS).alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        own = strings.where(F.pmod(F.xxhash64("string", "item_id"), F.lit(blocks)) == block).collect()
        found = _search(found, documents.sparkSession.sparkContext.broadcast([tuple(row) for row in own]), block + 1 < blocks)
        if block + 1 < blocks:
            # Between blocks the documents are written, so that tasks hold one block's tables at a time.
            found = cut(found)
    return found.select("doc_id", "n_words", "hits", "items")

"""Spelling variants: group words that differ by one letter, rare forms under the usual one.

Most of the words one edit away from a word do not exist. Each task generates
them as hashes and looks them up in Bloom filters of the vocabulary, one filter
per word length. Only what the filters let through is spelled out and joined
with the vocabulary, which removes their false positives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.lineage import cut

# The letters of words: a-z and U+00C0 to U+00FF, all of them single bytes in Latin-1.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
# Distinct words a task counts before it passes them on.
WORDS_AT_A_TIME = 500_000
# Size of a filter, and how many are broadcast together: 16 filters of 3 MB.
WORDS_PER_FILTER, BITS_PER_WORD, FILTERS_AT_A_TIME = 1 << 20, 24, 16
# Words longer than this share a filter.
LONGEST = 64
EDITS_AT_A_TIME = 1 << 21
BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2^64
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))


def word_counts(documents: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` for the words of all texts, A-Z lower-cased.

    A word is an unbroken run of A-Z, a-z and U+00C0 to U+00FF, of at least
    ``min_length`` letters and with ``min_count`` occurrences. Reads ``text``
    only; null texts have no words and repeated rows count again.
    """
    run = re.compile(rf"[a-zÀ-ÿ]{{{min_length},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(run.findall((text or "").encode().lower().decode()))
            if len(seen) > WORDS_AT_A_TIME:
                yield _counts(seen)
                seen = Counter()
        yield _counts(seen)

    words = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counts(seen: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])


def powers(count: int) -> np.ndarray:
    factors = np.full(count, BASE, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def word_hashes(words: list[str]) -> np.ndarray:
    """Hash of each word: its letters as digits of a number to the base BASE, modulo 2^64."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    return np.add.reduceat(letters * powers(int(sizes.max()))[place], starts)


def scattered(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every input bit spread over all output bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):  # multipliers of MurmurHash3's last step
        hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(33))


def filter_places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of each scattered hash and the five bits it sets there."""
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(5):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def build_filter(words: list[str]) -> np.ndarray:
    """Blocked Bloom filter of some words."""
    blocks = np.zeros(len(words) * BITS_PER_WORD // 64 + 1, np.uint64)
    np.bitwise_or.at(blocks, *filter_places(scattered(word_hashes(words)), len(blocks)))
    return blocks


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of a length's filters a scattered hash belongs to."""
    return (hashes * np.uint64(BASE) >> np.uint64(40)) % np.uint64(parts)


class Filters:
    """Bloom filters of the vocabulary by word length; a length with very many words has several parts."""

    def __init__(self, blocks: dict[tuple[int, int], bytes], parts: int):
        self.blocks = {place: np.frombuffer(own, np.uint64) for place, own in blocks.items()}
        self.parts = parts

    def let_through(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Positions of the hashes of strings of this length that may be words."""
        found = [np.zeros(0, np.int64)]
        hashes = scattered(hashes)
        for part in range(self.parts):
            blocks = self.blocks.get((min(length, LONGEST), part))
            if blocks is not None:
                own = np.flatnonzero(part_of(hashes, self.parts) == part)
                place, bits = filter_places(hashes[own], len(blocks))
                found.append(own[blocks[place] & bits == bits])
        return np.concatenate(found)


def known_edits(words: list[str], filters: Filters) -> Iterator[tuple[int, str]]:
    """Numbers of words, each with a string one edit away that may be a word.

    All words have the same length. An edit leaves one letter out or replaces
    it by a later one, so just one of two near words leads to the other.
    """
    size = len(words[0])
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, size).astype(np.uint64)
    factors = powers(size)
    terms = letters * factors
    upto = np.cumsum(terms, axis=1)
    whole = upto[:, -1:]
    # Leaving out either letter of a double one gives the same string.
    first = np.concatenate([np.ones((len(words), 1), bool), letters[:, 1:] != letters[:, :-1]], axis=1)
    rows, places = np.nonzero(first)
    shorter = (upto - terms + (whole - upto) * INVERSE)[first]
    for i in filters.let_through(shorter, size - 1).tolist():
        word, at = words[rows[i]], places[i]
        yield int(rows[i]), word[:at] + word[at + 1 :]
    step = max(1, EDITS_AT_A_TIME // letters.size)
    for some in (LETTERS[at : at + step] for at in range(0, len(LETTERS), step)):
        new, rows, places = np.nonzero(some[:, None, None] > letters)
        changed = whole[rows, 0] + (some[new] - letters[rows, places]) * factors[places]
        for i in filters.let_through(changed, size).tolist():
            word, at = words[rows[i]], places[i]
            yield int(rows[i]), word[:at] + chr(some[new[i]]) + word[at + 1 :]


def vocabulary_filters(vocabulary: DataFrame) -> Iterator[Filters]:
    """Filters of all words, a bounded number at a time."""
    shard = F.least(F.length("word"), F.lit(LONGEST))
    largest = vocabulary.groupBy(shard).count().agg(F.max("count")).first()[0] or 0
    parts = max(1, -(-largest // WORDS_PER_FILTER))

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = part_of(scattered(word_hashes(batch.column(0).to_pylist())), parts).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], ["word", "shard", "part"])

    def built(key: tuple, words: pa.Table) -> pa.Table:
        blocks = build_filter(words["word"].to_pylist())
        return pa.table({"shard": [key[0].as_py()], "part": [key[1].as_py()], "blocks": [blocks.tobytes()]}, pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("blocks", pa.binary())]))

    words = vocabulary.select("word", shard.cast("int").alias("shard")).mapInArrow(located, "word string, shard int, part int")
    filters = cut(words.groupBy("shard", "part").applyInArrow(built, "shard int, part int, blocks binary"))
    places = sorted((r.shard, r.part) for r in filters.select("shard", "part").collect())
    for at in range(0, len(places), FILTERS_AT_A_TIME):
        first, last = places[at], places[at : at + FILTERS_AT_A_TIME][-1]
        rows = filters.where(F.struct("shard", "part").between(F.struct(*map(F.lit, first)), F.struct(*map(F.lit, last)))).collect()
        yield Filters({(r.shard, r.part): bytes(r.blocks) for r in rows}, parts)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every two words of ``vocabulary(word, n)`` that differ by one letter, both ways round."""
    context = vocabulary.sparkSession.sparkContext

    def probed(filters: Filters) -> DataFrame:
        shared = context.broadcast(filters)

        def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, counts = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy()
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                for size in np.unique(sizes):
                    same = np.flatnonzero(sizes == size)
                    step = max(1, EDITS_AT_A_TIME // (len(LETTERS) * int(size)))
                    for some in (same[at : at + step] for at in range(0, len(same), step)):
                        found = list(known_edits(words[some].tolist(), shared.value))
                        rows = some[[row for row, _ in found]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(words[rows], pa.string()), pa.array(counts[rows], pa.int64()), pa.array([edit for _, edit in found], pa.string())], ["word", "n", "near"]
                        )

        return vocabulary.select("word", "n").mapInArrow(edited, "word string, n long, near string")

    links = None
    for filters in vocabulary_filters(vocabulary):
        more = probed(filters).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        links = more if links is None else links.unionByName(more)
    if links is None:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    links = cut(links.select("word", "n", "near", "near_n"))
    return links.unionByName(links.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``forms(word, form)`` from every word ends.

    Each round doubles the steps that a word has taken.
    """
    roots = cut(forms.select("word", F.col("form").alias("root")))
    moving = True
    while moving:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        further = cut(roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")))
        moving = not further.where("moved").isEmpty()
        roots = further.select("word", "root")
    return roots


def spelling_variants(vocabulary: DataFrame, dominance: float = 2.0) -> DataFrame:
    """The usual form of every word of ``vocabulary(word, n)``.

    Two words are near if one letter inserted, deleted or replaced turns one
    into the other. A word's ``form`` is its most frequent near word (ties go
    to the first in code-point order) if that occurs at least ``dominance``
    times as often, else null. Returns word, form, ``root`` (the last word when
    following forms; the word itself if it has none), n, n_near and form_n.
    Words hold letters of LETTERS only and must be distinct; an empty
    vocabulary gives an empty result.
    """
    vocabulary = cut(vocabulary.select("word", "n"))
    near = near_words(vocabulary)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best")
    known = near.groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= dominance * F.col("n")
    judged = cut(vocabulary.join(known, "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")
    ))
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

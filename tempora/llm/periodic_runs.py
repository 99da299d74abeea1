"""Periodic runs of words, found by internal pattern matching.

A stretch of words with period q repeats every block inside it q words later.
So the texts are covered with blocks of dyadic lengths, and each block asks
where it occurs again in the neighbouring windows. The occurrences are an
interval of the suffix array, in which a wavelet tree finds those of a window;
inside a window they form an arithmetic progression, so the first, the last and
their number give all of them. Every distance is a candidate period, which is
extended as far as the words repeat.

Each task works on many texts at once, laid end to end with a mark of its own
after each, which no repetition can cross.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
# Texts are worked on together up to about this size.
BYTES_AT_A_TIME = 2_000_000
# The shortest blocks have 2^2 words, which finds every run of twelve words or more.
FIRST_LEVEL = 2


class Suffixes(NamedTuple):
    """Suffix array of a sequence, with the classes of equal blocks of every dyadic length."""

    order: np.ndarray
    # classes[k][i] is where the suffixes that start with the same 2^k symbols as i begin in ``order``.
    classes: list[np.ndarray]


def group_starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys: whether each differs from the one before."""
    return np.concatenate([[True], keys[1:] != keys[:-1]])


def sort_suffixes(symbols: np.ndarray) -> Suffixes:
    """Prefix doubling: order by one symbol, then by two, four, ... until all suffixes differ.

    The last symbol must occur once.
    """
    order = np.argsort(symbols, kind="stable")
    first = group_starts(symbols[order])
    slots = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int32)
    ranks[order] = np.maximum.accumulate(np.where(first, slots, 0))
    classes, width = [ranks], 1
    # Slots of suffixes that still share their class with others.
    open_slots = np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(open_slots):
        suffixes = order[open_slots]
        keys = ranks[suffixes].astype(np.int64) << 32 | ranks[suffixes + width]
        by_key = np.argsort(keys, kind="stable")
        order[open_slots] = suffixes = suffixes[by_key]
        first = group_starts(keys[by_key])
        ranks = ranks.copy()
        ranks[suffixes] = np.maximum.accumulate(np.where(first, open_slots, 0))
        classes.append(ranks)
        width *= 2
        open_slots = open_slots[~(first & np.append(first[1:], True))]
    return Suffixes(order, classes)


class WaveletTree:
    """Answers, for many intervals of a sequence at once, how many values are smaller and which is the n-th smallest."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            high = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~high, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~high], values[high]])

    def count_below(self, start: np.ndarray, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Number of values below ``bound`` in each interval."""
        below = np.where(bound >= 1 << len(self.levels), end - start, 0)
        start, end = np.where(below > 0, 0, start), np.where(below > 0, 0, end)
        for bit, zeros in self.levels:
            low_start, low_end = zeros[start], zeros[end]
            high = (bound >> bit & 1).astype(bool)
            below = below + np.where(high, low_end - low_start, 0)
            start = np.where(high, zeros[-1] + start - low_start, low_start)
            end = np.where(high, zeros[-1] + end - low_end, low_end)
        return below

    def smallest(self, start: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value that has ``n`` smaller ones in its interval."""
        value = np.zeros(len(start), np.int64)
        for bit, zeros in self.levels:
            low_start, low_end = zeros[start], zeros[end]
            lower = low_end - low_start
            high = n >= lower
            value |= high.astype(np.int64) << bit
            n = np.where(high, n - lower, n)
            start = np.where(high, zeros[-1] + start - low_start, low_start)
            end = np.where(high, zeros[-1] + end - low_end, low_end)
        return value


def common_after(classes: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal symbols from positions ``a`` and ``b`` on."""
    size = np.zeros(len(a), np.int64)
    for level in range(len(classes) - 1, -1, -1):
        ranks = classes[level]
        size += (ranks[a + size] == ranks[b + size]).astype(np.int64) << level
    return size


def common_before(classes: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal symbols right before positions ``a < b``."""
    size = np.zeros(len(a), np.int64)
    for level in range(len(classes) - 1, -1, -1):
        ranks, step = classes[level], size + (1 << level)
        inside = a >= step
        equal = inside & (ranks[np.where(inside, a - step, 0)] == ranks[np.where(inside, b - step, 0)])
        size += equal.astype(np.int64) << level
    return size


def candidate_periods(suffixes: Suffixes, tree: WaveletTree, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of 2^``level`` symbols, each with a distance at which the block occurs again.

    A run of period q holds at least ``max(q, MIN_WORDS - q)`` symbols that
    recur q later. Blocks of b symbols start at every multiple of b/2, so such
    a stretch holds a whole one if it has 1.5b - 1 symbols. That leaves the
    distances from there to 3b - 2 to this level (from 1 for the first level).
    """
    block = 1 << level
    ranks = suffixes.classes[level]
    sizes = np.bincount(ranks, minlength=len(ranks))
    starts = np.arange(0, len(ranks), block // 2)
    starts = starts[sizes[ranks[starts]] > 1]
    low, high = (1 if level == FIRST_LEVEL else block * 3 // 2 - 1), 3 * block - 2
    middle = (low + high + 1) // 2
    found = []
    begin = ranks[starts].astype(np.int64)
    end = begin + sizes[begin]
    below = [tree.count_below(begin, end, starts + distance) for distance in (low, middle, high + 1)]
    # Occurrences that start within a block's length of each other form one arithmetic progression.
    for before, upto in zip(below, below[1:]):
        some = np.flatnonzero(upto > before)
        at, number = starts[some], (upto - before)[some]
        nearest = tree.smallest(begin[some], end[some], before[some]) - at
        farthest = tree.smallest(begin[some], end[some], upto[some] - 1) - at
        step = (farthest - nearest) // np.maximum(number - 1, 1)
        # If the text repeats every ``step`` symbols up to an occurrence, its distance is no smallest period.
        several = np.flatnonzero(number > 1)
        reach = np.zeros(len(at), np.int64)
        reach[several] = step[several] + common_after(suffixes.classes, at[several], at[several] + step[several])
        covered = np.where(step > 0, np.clip((reach - block - nearest) // np.maximum(step, 1) + 1, 0, number), 0)
        # The step itself, seen as a distance, is the one that the others are multiples of.
        own = np.flatnonzero((nearest == step) & (covered > 0))
        found.append((at[own], step[own]))
        left = number - covered
        place = np.repeat(np.arange(len(at)), left)
        turn = np.arange(len(place)) - np.repeat(np.cumsum(left) - left, left) + covered[place]
        found.append((at[place], nearest[place] + turn * step[place]))
    return tuple(np.concatenate(column) for column in zip(*found))


def find_runs(symbols: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """``start, end, period`` of every maximal repetition, ordered by start, then period.

    Those are the stretches of at least ``min_words`` symbols (12 or more) and
    two smallest periods that no neighbouring symbol extends.
    """
    suffixes = sort_suffixes(symbols)
    runs = [np.zeros((0, 3), np.int64)]
    if len(suffixes.classes) > FIRST_LEVEL:
        tree = WaveletTree(suffixes.order)
        for level in range(FIRST_LEVEL, len(suffixes.classes)):
            at, period = candidate_periods(suffixes, tree, level)
            start = at - common_before(suffixes.classes, at, at + period)
            end = at + period + common_after(suffixes.classes, at, at + period)
            long = end - start >= np.maximum(2 * period, min_words)
            runs.append(np.unique(np.column_stack([start, end, period])[long], axis=0))
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # A stretch found with several periods repeats with the smallest; the others are its multiples.
    found = found[group_starts(found[:, 0] << 32 | found[:, 1])] if len(found) else found
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def read_words(texts: list[bytes], min_words: int) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words, where they start in the joined sequence, all runs there, and which symbols they make superfluous."""
    words = [text.split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1)
    text = np.repeat(np.arange(len(words)), sizes + 1)
    symbols = text << 32
    codes = pa.array([word for own in words for word in own], pa.binary()).dictionary_encode().indices.to_numpy()
    inside = np.ones(len(symbols), bool)
    inside[ends - 1] = False
    symbols[inside] += codes + 1
    runs = find_runs(symbols, min_words)
    opened = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(symbols) + 1) - np.bincount(runs[:, 1], minlength=len(symbols) + 1)
    return words, ends - sizes - 1, runs, np.cumsum(opened) > 0


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _described(ids: list[int], texts: list[bytes], min_words: int) -> pa.RecordBatch:
    words, starts, runs, dropped = read_words(texts, min_words)
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    columns = [runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
    spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(RUNS.value_type))
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    repeats = np.diff(offsets) > 0
    collapsed = [b" ".join(compress(own, (~dropped[at : at + len(own)]).tolist()) if some else own) for own, at, some in zip(words, starts.tolist(), repeats.tolist())]
    lists = pa.ListArray.from_arrays(pa.array(offsets), spans)
    n_words = pa.array([len(own) for own in words], pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), n_words, lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Stretches of every whole text in which the same words come round again and again.

    Words are what white space (ASCII) parts, numbered from 0. A run repeats
    with its smallest period over at least ``min_words`` words (12 or more) and
    two periods, and ends where the repetition does. Reads ``doc_id, text``; other
    columns are ignored. Returns doc_id, n_words, ``runs`` (start, length and
    period, by start, then period) and ``collapsed``, the text with only the
    first period of each run, its words joined by one blank. A null text counts
    as empty: no runs, and an empty collapsed text. Repeated rows stay.
    """
    if min_words < MIN_WORDS:
        raise ValueError(f"min_words must be at least {MIN_WORDS}")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                ids.append(doc_id)
                texts.append(text or b"")
                size += len(texts[-1])
                if size > BYTES_AT_A_TIME:
                    yield _described(ids, texts, min_words)
                    ids, texts, size = [], [], 0
        if ids:
            yield _described(ids, texts, min_words)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(found, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

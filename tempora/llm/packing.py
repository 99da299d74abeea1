"""Packing tokenized documents into as few training sequences as possible.

Every document becomes one or more pieces no longer than a sequence, and the
pieces are packed in large groups that need nothing from one another. In a
group, bins are filled around the largest piece left (bin completion), which
is searched by branch and bound on the space that stays empty.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.byte_pairs import WORD_PATTERN
from tempora.llm.words import PartwiseEncoder

# Documents packed together. A group wastes at most about one sequence more than all documents at once would.
GROUP_DOCUMENTS = 8192
# Fillings tried in a group beyond the first complete solution.
SEARCH_STEPS = 2000
TEXTS_AT_A_TIME = 2000


@cache
def tokenizer(file: str) -> PartwiseEncoder:
    """Encoder for a byte-level BPE vocabulary in the JSON format of the tokenizers library.

    The spelling of a special token in a text gives that token, as it does in that library.
    """
    with open(file, encoding="utf-8") as lines:
        content = json.load(lines)
    # The file spells bytes as visible characters: printable ones as themselves, the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
    library = tiktoken.Encoding("documents", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(part: str) -> list[int]:
        return library.encode(part, allowed_special="all") if any(name in part for name in special) else library.encode_ordinary(part)

    return PartwiseEncoder(lambda parts: [array("i", encode(part)).tobytes() for part in parts])


def document_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Every document's tokens and ``end_id``, cut only if longer than ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids_crc32 (of the ids as
    little-endian 32-bit integers), and the ``ids`` themselves if asked for.
    The first piece of a long document is the shorter one. A null text counts
    as empty and gives one piece that holds only ``end_id``.
    """
    end = array("i", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_file)
        for batch in batches:
            for some in (batch.slice(at, TEXTS_AT_A_TIME) for at in range(0, batch.num_rows, TEXTS_AT_A_TIME)):
                encoded = encoder.encode(some.column(1).fill_null(""))
                ids, ends = memoryview(encoded.flatten().to_numpy().astype("<i4").tobytes()), encoded.offsets.to_numpy()
                rows = []
                for doc_id, a, b in zip(some.column(0).to_pylist(), ends.tolist(), ends[1:].tolist()):
                    tokens = b"".join([ids[4 * a : 4 * b], end])
                    size = b - a + 1
                    first = size % capacity or capacity
                    starts = [0, *range(first, size, capacity)]
                    for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], size])):
                        own = tokens[4 * start : 4 * stop]
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), np.frombuffer(own, "<i4")))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns[: None if with_ids else 5], (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: None if with_ids else 5],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


class Stock:
    """How many pieces of each length are left, with the largest length up to any bound."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.left = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.below = [0] * (capacity + 1)  # a length's nearest smaller one that may be in stock
        last = 0
        for length in range(1, capacity + 1):
            self.below[length] = last
            if self.left[length]:
                last = length

    def largest(self, bound: int) -> int:
        """Largest length in stock that is at most ``bound``; 0 if there is none."""
        at = bound if self.left[bound] else self.below[bound]
        while at and not self.left[at]:
            at = self.below[at]
        return at


def completions(stock: Stock, room: int, width: int = 4) -> list[tuple[int, ...]]:
    """The best undominated ways to fill ``room`` from the stock, least empty space first.

    One piece that fills the room exactly dominates every other filling. Else
    fillings start from each of the largest pieces that fit and are completed
    by the best fit for what remains. Equal space goes to the filling with the
    larger pieces, since small ones are easier to place later.
    """
    first = stock.largest(room)
    if first in (0, room):
        return [(first,)] if first else [()]
    found = []
    tried = 0
    while first and tried < 64:
        stock.left[first] -= 1
        filling, rest = [first], room - first
        while rest and (nxt := stock.largest(min(rest, first))):
            # Two pieces that close the gap exactly beat the single best fit.
            if nxt < rest and (pair := closing_pair(stock, rest, nxt)):
                filling += pair
                stock.left[pair[0]] -= 1
                stock.left[pair[1]] -= 1
                rest = 0
                break
            filling.append(nxt)
            stock.left[nxt] -= 1
            rest -= nxt
        for length in filling:
            stock.left[length] += 1
        found.append((rest, tuple(filling)))
        if not rest:
            break
        tried += 1
        first = stock.largest(first - 1)
    found.sort(key=lambda f: (f[0], [-x for x in f[1]]))
    return [filling for _, filling in found[:width]]


def closing_pair(stock: Stock, rest: int, largest: int, tries: int = 16) -> list[int]:
    """Two stocked lengths that add up to ``rest`` exactly, the larger as large as possible."""
    for _ in range(tries):
        other = rest - largest
        if largest < other or not largest:
            break
        if other and stock.left[other] > (largest == other):
            return [largest, other]
        largest = stock.largest(largest - 1)
    return []


def complete_bins(lengths: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> list[tuple[int, ...]]:
    """Lengths of the pieces in each bin, for as few bins as the search finds.

    Depth-first over the fillings around the largest piece left. The first
    dive always takes the best fit and gives the incumbent; later ones are
    given up as soon as the space they leave empty rules out a better
    solution. The search ends when the incumbent meets the lower bound, when
    nothing is left to try, or after ``steps`` further fillings.
    """
    stock, total = Stock(lengths, capacity), int(lengths.sum())
    bound = max(-(-total // capacity), int((2 * lengths > capacity).sum()))
    bins: list[tuple[int, ...]] = []
    options: list[list[tuple[int, ...]]] = []
    best: list[tuple[int, ...]] | None = None
    empty, spent = 0, 0
    while True:
        largest = stock.largest(capacity)
        allowed = (len(best) - 1) * capacity - total if best is not None else total * capacity
        if not largest and (best is None or len(bins) < len(best)):
            best = list(bins)
            if len(best) <= bound:
                return best
        if largest and empty <= allowed:
            stock.left[largest] -= 1
            options.append([(largest, *rest) for rest in completions(stock, capacity - largest)][::-1])
            stock.left[largest] += 1
        else:
            options.append([])
        while options and not options[-1]:
            options.pop()
            if bins:
                for length in (undone := bins.pop()):
                    stock.left[length] += 1
                empty -= capacity - sum(undone)
        if not options or (best is not None and (spent := spent + 1) > steps):
            return best or []
        chosen = options[-1].pop()
        for length in chosen:
            stock.left[length] -= 1
        bins.append(chosen)
        empty += capacity - sum(chosen)


def pack_pieces(pieces: DataFrame, documents: int, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``documents`` is the number of documents, which sets the number of groups.
    Pieces fill a sequence gapless from 0. Groups are dealt by the hash of
    doc_id and packed in a fixed order, so a repeated task gives the same
    result. An empty input gives an empty result.
    """
    groups = max(1, documents // GROUP_DOCUMENTS)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = table["length"].to_numpy()
        waiting = np.searchsorted(-lengths, -np.arange(capacity + 1)).tolist()  # next row of each length
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, filling in enumerate(complete_bins(lengths, capacity)):
            at = 0
            for length in filling:
                row = waiting[length]
                waiting[length] += 1
                sequence[row], offset[row] = number, at
                at += length
        first = key[0].as_py() << 40
        return table.select(names).append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    group = F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group")
    return pieces.select(*names, group).groupBy("group").applyInArrow(packed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place of every piece of every document in the packed sequences; see the functions above."""
    return pack_pieces(document_pieces(documents, tokenizer_file, capacity, end_id), documents.count(), capacity)


def sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The packed training sequences, ``sequence_id, ids``, from pieces with their ids and places."""
    placed = pieces.select("doc_id", "piece", "ids").join(places.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))

"""Byte-level BPE in SQL: DuckDB contracts token rows inside each Spark task.

A task works through its texts in batches. Words it has not met before become
rows of one token per byte; a recursive query joins neighbouring tokens with
the merge table and contracts the leftmost pair of lowest rank in every word,
until no word has a pair left. Decoding joins the ids with the vocabulary and
aggregates their bytes in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.words import PartwiseEncoder

# How a text falls into words before any merge (the split pattern of the rank files).
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer words are merged in pieces first.
PIECE_LETTERS = 64
ROWS_PER_QUERY = 8_000_000
TOKENS_PER_QUERY = 1_000_000

ENCODE_WORDS = """
WITH RECURSIVE steps AS (
    SELECT word, position, id, next_position, next_id, 0 AS step FROM letters
    UNION ALL
    SELECT
        word,
        if(position = right_position, left_position, position),
        if(position = right_position, merged, id),
        next_position,
        if(next_position = left_position, merged, next_id),
        step + 1
    FROM steps JOIN (
        SELECT
            word,
            min(m.merged::BIGINT << 32 | position) AS best,
            best >> 32 AS merged,
            best & 4294967295 AS left_position,
            arg_min(next_position, m.merged::BIGINT << 32 | position) AS right_position
        FROM steps JOIN merges m ON m.left_id = id AND m.right_id = next_id
        GROUP BY word
    ) USING (word)
    WHERE position <> left_position
)
SELECT word, id
FROM steps JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step)
ORDER BY word, position
"""

DECODE_TEXTS = """
SELECT text, unhex(string_agg(hex, '' ORDER BY position)) AS bytes
FROM tokens JOIN vocabulary USING (id)
GROUP BY text
ORDER BY text
"""


class BytePairs:
    """Encoder and decoder for one vocabulary of ranked tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.spelled = {rank: token for token, rank in ranks.items()}
        self.letter_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pattern = regex.compile(WORD_PATTERN)
        self.encode = PartwiseEncoder(self._encode_parts).encode
        merges = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        left, right, merged = np.array(merges or np.zeros((0, 3)), np.int32).T
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB"})
        self._load("merges", left_id=left, right_id=right, merged=merged)
        self._load("vocabulary", id=np.fromiter(ranks.values(), np.int32), hex=[token.hex() for token in ranks])

    def _load(self, name: str, **columns) -> None:
        self.db.register("loaded", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
        self.db.unregister("loaded")

    def _rows(self, query: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        rows = self.db.sql(query).to_arrow_table()
        self.db.unregister(name)
        return rows

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        words = [self.pattern.findall(part) for part in parts]
        ids = self._encode_words(sorted({word for some in words for word in some}))
        return [b"".join([ids[word] for word in some]) for some in words]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        spelled = [w.encode("utf-8", "surrogatepass") for w in words]
        # A word that is a token is taken whole, whatever its merges would give.
        known = {w: np.int32(self.ranks[s]).tobytes() for w, s in zip(words, spelled) if s in self.ranks}
        short = [(w, s) for w, s in zip(words, spelled) if w not in known and len(w) <= PIECE_LETTERS]
        known.update(zip((w for w, _ in short), self._contract([s for _, s in short])))
        long = [w for w in words if w not in known]
        known.update(zip(long, self._encode_long(long)))
        return known

    def _contract(self, spelled: list[bytes]) -> list[bytes]:
        """Ids of byte strings, each merged as a whole."""
        asked, spelled = spelled, list(dict.fromkeys(spelled))
        encoded: list[bytes] = []
        # The recursion keeps about half a row per pair of bytes in a string.
        rows = np.cumsum([len(s) ** 2 for s in spelled], dtype=np.int64) // ROWS_PER_QUERY
        starts = np.flatnonzero(np.diff(rows, prepend=-1)).tolist()
        for some in (spelled[a:b] for a, b in zip(starts, [*starts[1:], len(spelled)])):
            sizes = np.array([len(s) for s in some])
            ends = np.cumsum(sizes)
            ids = self.letter_ids[np.frombuffer(b"".join(some), np.uint8)]
            position = (np.arange(len(ids)) - np.repeat(ends - sizes, sizes)).astype(np.int32)
            next_id, next_position = np.append(ids[1:], np.int32(-1)), position + np.int32(1)
            next_id[ends - 1] = next_position[ends - 1] = -1
            word = np.repeat(np.arange(len(some), dtype=np.int32), sizes)
            found = self._rows(ENCODE_WORDS, "letters", word=word, position=position, id=ids, next_position=next_position, next_id=next_id)
            bounds = 4 * np.searchsorted(found["word"].to_numpy(), np.arange(len(some) + 1))
            merged = found["id"].to_numpy().astype("<i4").tobytes()
            encoded += [merged[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        merged_as = dict(zip(spelled, encoded))
        return [merged_as[s] for s in asked]

    def _encode_long(self, words: list[str]) -> list[bytes]:
        """Ids of long words, in time that grows with their length.

        A word's pieces are merged on their own and then joined two by two, all
        words at once. Only tokens near a joint can differ from those of the
        whole word.
        """
        pieces = [[w[at : at + PIECE_LETTERS].encode("utf-8", "surrogatepass") for at in range(0, len(w), PIECE_LETTERS)] for w in words]
        merged = iter(self._contract([piece for own in pieces for piece in own]))
        parts = [[np.frombuffer(next(merged), "<i4") for _ in own] for own in pieces]
        while any(len(own) > 1 for own in parts):
            joints = iter(self._join([(own[i], own[i + 1]) for own in parts for i in range(0, len(own) - 1, 2)]))
            parts = [[next(joints) if i + 1 < len(own) else own[i] for i in range(0, len(own), 2)] for own in parts]
        return [own[0].tobytes() for own in parts]

    def _join(self, sides: list[tuple[np.ndarray, np.ndarray]], reach: int = 1) -> list[np.ndarray]:
        """Ids of each two neighbouring strings taken together.

        Ids are those of the whole string if every two neighbours are what
        merging just these two gives. So the last ids of the left side and the
        first of the right one are merged anew; if the outermost of them come
        out as they were, all others hold. Else more of them are taken.
        """
        windows = [b"".join([self.spelled[i] for i in (*left[-reach:].tolist(), *right[:reach].tolist())]) for left, right in sides]
        joined, open_sides = [], []
        for number, ((left, right), merged) in enumerate(zip(sides, self._contract(windows))):
            ids = np.frombuffer(merged, "<i4")
            holds = (reach >= len(left) or ids[0] == left[-reach]) and (reach >= len(right) or ids[-1] == right[reach - 1])
            joined.append(np.concatenate([left[:-reach], ids, right[reach:]]))
            if not holds:
                open_sides.append(number)
        if open_sides:
            for number, ids in zip(open_sides, self._join([sides[n] for n in open_sides], 2 * reach)):
                joined[number] = ids
        return joined

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """The bytes that each text's ids stand for."""
        sizes = np.diff(encoded.offsets.to_numpy()).astype(np.int64)
        ids = encoded.flatten().to_numpy()
        ends = np.cumsum(sizes)
        decoded: list[bytes] = [b""] * len(encoded)
        for query in np.unique(ends // TOKENS_PER_QUERY):
            some = np.flatnonzero((ends // TOKENS_PER_QUERY == query) & (sizes > 0))
            if len(some):
                own = ids[ends[some[0]] - sizes[some[0]] : ends[some[-1]]]
                rows = self._rows(DECODE_TEXTS, "tokens", text=np.repeat(some, sizes[some]), position=np.arange(len(own)), id=own)
                for text, found in zip(rows["text"].to_pylist(), rows["bytes"].to_pylist()):
                    decoded[text] = found
        return pa.array(decoded, pa.binary())


@cache
def byte_pairs(rank_file: str) -> BytePairs:
    """The codec of a ``.tiktoken`` rank file, built once per Python worker."""
    with open(rank_file, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_documents(documents: DataFrame, rank_file: str, texts_at_a_time: int = 2000) -> DataFrame:
    """``doc_id, token_ids`` and ``decoded``, the bytes that the ids decode to, of every whole text.

    ``rank_file`` must be readable at the same path on every executor. A null
    text counts as empty; an empty text has no ids and decodes to no bytes.
    Repeated rows stay; other columns are ignored.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_pairs(rank_file)
        for batch in batches:
            for some in (batch.slice(at, texts_at_a_time) for at in range(0, batch.num_rows, texts_at_a_time)):
                encoded = codec.encode(some.column(1).fill_null(""))
                yield pa.RecordBatch.from_arrays([some.column(0), encoded, codec.decode(encoded)], ["doc_id", "token_ids", "decoded"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(coded, "doc_id long, token_ids array<int>, decoded binary")

"""Tokenizing texts by their repeated parts.

Byte-level split patterns let a blank lead the word after it and never join a
word to the blank that follows. A text can therefore be cut at every blank
between two words, its parts tokenized one by one, and the ids put together
again. Parts repeat a lot, so most of them are only looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MARK = "\0"
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# A blank beside other white space or at the end of the text, or the mark itself.
IRREGULAR = rf" {SPACE}|{SPACE} | $|\x00"
WORD_START = re.compile(r"(?<=\S)(?= \S)")


def cut_at_blanks(texts: pa.Array) -> pa.ListArray:
    """The parts of each text, all but the first starting at a blank between two words."""
    irregular = pc.match_substring_regex(texts, IRREGULAR)
    marked = pc.replace_substring(pc.if_else(irregular, "", texts), " ", MARK + " ")
    parts = pc.split_pattern(marked, MARK)
    if not pc.any(irregular).as_py():
        return parts
    rows = np.flatnonzero(irregular.to_numpy(zero_copy_only=False))
    special = pa.array([WORD_START.split(t) for t in texts.take(pa.array(rows)).to_pylist()], parts.type)
    source = np.arange(len(texts))
    source[rows] = len(texts) + np.arange(len(rows))
    return pa.concat_arrays([parts, special]).take(pa.array(source))


class PartwiseEncoder:
    """Turns texts into token ids through ``encode_parts``, which is asked once per remembered part.

    ``encode_parts`` takes new parts and returns each one's ids as
    little-endian 32-bit integers. The memory is emptied once it holds more
    than ``remembered`` parts.
    """

    def __init__(self, encode_parts: Callable[[list[str]], list[bytes]], remembered: int = 400_000):
        self.encode_parts = encode_parts
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; the texts must not be null."""
        if len(self.known) > self.remembered:
            self.known = {}
        cut = cut_at_blanks(texts)
        parts = cut.flatten().dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        new = [part for part in distinct if part not in self.known]
        self.known.update(zip(new, self.encode_parts(new)))
        encoded = [self.known[part] for part in distinct]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        pool = pa.ListArray.from_arrays(_offsets(sizes), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
        before = np.concatenate([[0], np.cumsum(sizes[parts.indices.to_numpy()])])
        ends = before[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pool.take(parts.indices).flatten())


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))

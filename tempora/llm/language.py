"""Language identification with bit-sliced Bloom filters over character n-grams.

All languages share one filter. Each of its slots is a bitmask with one bit
per language, so a lookup ANDs a few slots and yields every language that
contains the n-gram at once. A text's language is the one that contains most
of its n-grams, after taking out the hits that false positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
GRAM = 4
SLOT_BITS = 21
PROBES = 3
# Characters of a text that are looked up at a time, which bounds memory on very long texts.
LOOKUP_BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[s]`` holds one bit per language, packed into bytes."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_hits: np.ndarray

    def judge(self, text: str | None) -> tuple[str, float]:
        """Best language of a normalised text and the share of its n-grams that the language explains."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        total, hits = 0, np.zeros(len(self.languages))
        for at in range(0, len(text), LOOKUP_BLOCK):
            grams = gram_hashes(text[at : at + LOOKUP_BLOCK + GRAM - 1])
            masks = self.slots[slot_numbers(grams, 0)]
            for probe in range(1, PROBES):
                masks &= self.slots[slot_numbers(grams, probe)]
            for byte in range(masks.shape[1]):
                seen = np.bincount(masks[:, byte], minlength=256)
                ours = slice(8 * byte, min(8 * byte + 8, len(hits)))
                hits[ours] += (seen @ BITS_OF_BYTE)[: ours.stop - ours.start]
            total += len(grams)
        share = np.clip((hits / total - self.false_hits) / (1 - self.false_hits), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def normalised(text: Column) -> Column:
    """Lower-case letters, with each run of anything else as one blank; null if no letter is left."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))
    return F.when(words != "", F.concat(F.lit(" "), words, F.lit(" ")))


def gram_hashes(text: str) -> np.ndarray:
    """One 64-bit hash for each run of GRAM characters; a shorter text is padded with blanks."""
    points = np.frombuffer(text.ljust(GRAM).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    windows = len(points) - GRAM + 1
    grams = points[:windows].copy()
    for i in range(1, GRAM):
        grams *= np.uint64(0x100000001B3)
        grams += points[i : i + windows]
    grams *= np.uint64(0x9E3779B97F4A7C15)
    return grams ^ (grams >> np.uint64(32))


def slot_numbers(grams: np.ndarray, probe: int) -> np.ndarray:
    factor = np.uint64((0xD6E8FEB86659FD93 + 2 * probe * 0xA0761D6478BD642F) % 2**64 | 1)
    return ((grams * factor) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def build_filter(languages: list[str], grams: np.ndarray, owner: np.ndarray) -> LanguageFilter:
    """Filter in which n-gram ``grams[i]`` belongs to language number ``owner[i]``."""
    slots = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 8))), np.uint8)
    for number in range(len(languages)):
        own = grams[owner == number]
        for probe in range(PROBES):
            slots[slot_numbers(own, probe), number // 8] |= np.uint8(1 << number % 8)
    filled = np.array([np.mean(slots[:, i // 8] >> (i % 8) & 1) for i in range(len(languages))])
    return LanguageFilter(tuple(languages), slots, filled**PROBES)


def learn_languages(labelled: DataFrame, documents_per_language: int = 1500, grams_per_language: int = 30_000) -> LanguageFilter:
    """Fit the filter on ``text`` and ``lang``; rows without either are ignored.

    The model is fitted on a bounded sample: about ``documents_per_language``
    different texts of each language, picked by the hash of the whole text, so
    that repeated fits agree; however many copies a text has, it counts once. A language's n-grams are its
    ``grams_per_language`` most frequent ones that are not at least four times
    as frequent in another language, which keeps quoted foreign words out.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    digest = F.xxhash64("text")
    sizes = {r["lang"]: r for r in known.groupBy("lang").agg(F.count("*").alias("rows"), F.count_distinct(digest).alias("texts")).collect()}
    languages = sorted(sizes, key=lambda name: (-sizes[name]["rows"], name))
    if not languages:
        return build_filter([], np.zeros(0, np.uint64), np.zeros(0, np.int64))
    draw = F.pmod(digest, F.lit(1 << 40)) / (1 << 40)
    rate = F.create_map(*[F.lit(x) for name in languages for x in (name, documents_per_language / sizes[name]["texts"])])
    sample = known.where(draw < rate[F.col("lang")]).distinct().select("lang", normalised(F.col("text")).alias("words")).where("words is not null").distinct()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for name in sorted(set(names)):
                grams, times = np.unique(np.concatenate([gram_hashes(t) for n, t in zip(names, texts) if n == name]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams)), pa.array(grams.view(np.int64)), pa.array(times)], ["lang", "gram", "times"])

    counts = sample.mapInArrow(counted, "lang string, gram long, times long").groupBy("gram").pivot("lang", languages).agg(F.sum("times")).na.fill(0)
    counts = counts.toDF("gram", *[f"n{i}" for i in range(len(languages))]).where(F.greatest(*[F.col(f"n{i}") for i in range(len(languages))], F.lit(0)) > 1)
    table = counts.toPandas().sort_values("gram")
    grams = table.pop("gram").to_numpy().view(np.uint64)
    shares = table.to_numpy(np.float64) / np.maximum(1, table.to_numpy(np.float64).sum(axis=0))
    owned = (shares > 0) & (4 * shares > shares.max(axis=1, keepdims=True))
    chosen = []
    for i in range(len(languages)):
        own = np.flatnonzero(owned[:, i])
        chosen.append(own[np.argsort(-shares[own, i], kind="stable")[:grams_per_language]])
    return build_filter(languages, np.concatenate([grams[c] for c in chosen]), np.repeat(np.arange(len(languages)), [len(c) for c in chosen]))


def language_of(text: Column, model: LanguageFilter) -> Column:
    """Language and score of a whole text, as a struct ``lang_pred, score``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language. Ties go to the language with more
    labelled texts.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def judged(words: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.judge(w) for w in words], columns=["lang_pred", "score"])

    # So marked, it runs once for each text, however many expressions use its result.
    return judged.asNondeterministic()(normalised(text))


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from the text alone.

    See :func:`language_of`; repeated rows stay and other columns are ignored.
    """
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")

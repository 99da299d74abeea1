"""Personal data found by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
scheme marks and words that announce an identifier. At each anchor a small
parser finds the boundaries of the e-mail address, number or login around it
and validates it. Text without anchors is never looked at twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "account", "login")
BASE_KINDS = KINDS[:4]

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# An identifier after its cue: a few joining characters, then letters and digits in groups.
ACCOUNT = re.compile(r"(?: ?(?:no\.?|number|nr\.?))?[ :#=]{1,3}([A-Za-z0-9]+(?:[ -][A-Za-z0-9]*[0-9][A-Za-z0-9]*)*)")
LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@[A-Za-z0-9.-]+")
# Words that announce an account or identity number, matched in lower, upper and title case.
CUES = ("account", "iban", "konto", "compte", "cuenta", "passport", "ssn")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "+", *"0123456789", "://"):
        found.add_word(sign, sign)
    for cue in CUES:
        for spelled in (cue, cue.upper(), cue.title()):
            found.add_word(spelled, "cue")
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_personal_data(text: str) -> list[Span]:
    """All spans of a text by start, then kind; offsets are code points, end exclusive.

    ``email``, ``ip``, ``card`` and ``phone`` are found from left to right
    without overlap inside a kind; a candidate that fails validation is passed
    over as a whole. ``account`` (an identifier after a cue word, at least six
    digits) and ``login`` (user and password in a url, with the host) are added
    to those, which they may overlap: a login's password and host often look
    like an address.
    """
    spans: list[Span] = []
    free = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start
    size = len(text)
    for last, anchor in anchors().iter(text):
        if anchor == "@":
            start = last
            while start > free["email"] and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                spans.append(Span("email", start, m.end()))
                free["email"] = m.end()
        elif anchor == "+":
            if last >= free["phone"] and (m := PHONE.match(text, last)):
                free["phone"] = m.end()
                if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                    spans.append(Span("phone", last, m.end()))
        elif anchor == "://":
            if m := LOGIN.match(text, last + 1):
                spans.append(Span("login", last + 1, m.end()))
        elif anchor == "cue":
            if (last + 1 == size or not text[last + 1].isalpha()) and (m := ACCOUNT.match(text, last + 1)) and sum(map(str.isdigit, m[1])) >= 6:
                spans.append(Span("account", m.start(1), m.end(1)))
        else:
            if last >= free["card"] and (m := CARD.match(text, last)):
                free["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append(Span("card", last, m.end()))
            # Inside a run of digits a match can only start where the one before ended.
            if last >= free["ip"] and (last == free["ip"] or not "0" <= text[last - 1] <= "9") and (m := IP.match(text, last)):
                free["ip"] = m.end()
                parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
                if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                    spans.append(Span("ip", last, m.end()))
    return sorted(set(spans), key=lambda s: (s.start, KINDS.index(s.kind)))


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, done = [], 0
    for s in spans:
        if s.start >= done:
            parts += [text[done : s.start], f"[{s.kind.upper()}]"]
        done = max(done, s.end)
    return "".join([*parts, text[done:]])


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` (array of kind, start, end) for every whole text.

    A null text counts as empty and gives an empty array; repeated rows stay;
    other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in find_personal_data(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(found, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, with personal data in ``text`` replaced by its kind.

    ``n_chars`` is set to the new length where there is such a column. Texts
    without personal data, null and empty ones included, stay as they are.
    """

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(lambda t: None if t is None else masked(t, find_personal_data(t)))

    kept = documents.withColumn("text", mask(F.col("text").cast("string")))
    return kept.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else kept

"""Strict JSON reading with native Spark expressions.

Payloads are parsed once with ``from_json`` into ``variant`` fields, which
keeps each field's JSON type (string, number, boolean, null, object, array)
so that type rules can be checked exactly. Two details make the parse strict:

* the text is wrapped as ``[ text ]`` and read as an array of objects: a lone
  object gives one element, while trailing content, a second object, a
  top-level array or scalar, or broken JSON fail the parse (``from_json``
  alone ignores whatever follows the first value);
* single quotes and non-numeric numbers (NaN) are switched off.

A repeated field keeps its last value. ``json_object_keys`` lists the raw
top-level keys (with repeats) for field-set and duplicate checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

# Date-time text with a zone: 2024-03-04T00:00:01.123456789Z or ...+02:00.
ISO_ZONED_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# The same without a zone, with T or a blank before the time.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

# A decimal number held in a JSON string, such as "42.17".
DECIMAL_TEXT_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_wrapped(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``[ text ]`` as an array of objects with the given variant fields.

    Evaluate this once per row and pass the result to :func:`single_object`.
    """
    schema = "array<struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">>"
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, STRICT_JSON_OPTIONS)


def single_object(wrapped: Column) -> Column:
    """The one object of a wrapped parse, or null unless the text held exactly one.

    Inside the struct a field is SQL null when absent and a variant null
    when given as ``null``.
    """
    return F.when(F.size(wrapped) == 1, wrapped.getItem(0))


def top_level_keys(text: Column) -> Column:
    """The object's top-level keys, repeats included (null if not an object)."""
    return F.json_object_keys(text)


def only_keys(keys: Column, allowed: Sequence[str]) -> Column:
    """True when every key is one of ``allowed``."""
    return F.size(F.array_except(keys, F.array(*map(F.lit, allowed)))) == 0


def key_count(keys: Column, name: str) -> Column:
    """How often ``name`` occurs among the keys."""
    return F.size(keys) - F.size(F.array_remove(keys, name))


def json_type(v: Column) -> Column:
    """The JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_number(kind: Column) -> Column:
    """True for the types (see :func:`json_type`) of JSON numbers."""
    return kind.isin(*INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def is_container(v: Column) -> Column:
    t = json_type(v)
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def as_text(v: Column) -> Column:
    """A scalar variant as text: strings as is, integers and booleans as JSON text."""
    return F.variant_get(v, "$", "string")


def _nested_pattern(depth: int = 12) -> str:
    """Pattern of a JSON object or array that nests at most ``depth`` levels deep."""
    pattern = ""
    for _ in range(depth):
        inner = f"|{pattern}" if pattern else ""
        pattern = r'[\[{](?:[^\[\]{}"]++|"(?:[^"\\]++|\\.)*+"' + inner + r")*+[\]}]"
    return "(?s)" + pattern


def raw_number_text(text: Column, field: str) -> Column:
    """The JSON text of the last number given for ``field`` in an object's text.

    Variants normalise decimals (0.0 reads back as 0), so a non-integer
    number's own spelling is taken from the payload. Nested objects and arrays
    are taken out first, since they may hold a field of the same name. The
    greedy prefix picks the last occurrence, matching the last-wins rule for
    repeated fields.
    """
    inside = F.regexp_extract(text, r"(?s)^\s*\{(.*)\}\s*$", 1)
    text = F.regexp_replace(inside, _nested_pattern(), "null")
    pattern = r'(?s).*"' + field + r'"\s*:\s*(-?\d[0-9.eE+-]*)'
    return F.regexp_extract(text, pattern, 1)


def scalar_text(v: Column, text: Column, field: str, kind: Column | None = None) -> Column:
    """A scalar field as its JSON text: strings as is, numbers as written, booleans.

    ``kind`` is the field's type, if a column has it already.
    """
    t = json_type(v) if kind is None else kind
    fractional = t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return F.when(fractional, raw_number_text(text, field)).otherwise(as_text(v))


def epoch_seconds_millis(v: Column, kind: Column) -> Column:
    """Epoch seconds (integer or up to nine decimals) floored to epoch milliseconds.

    Null unless ``kind``, the variant's type, is an integer or a decimal with scale <= 9.
    """
    scale = F.regexp_extract(kind, r"^DECIMAL\(\d+,(\d+)\)$", 1).try_cast("int")
    ok = kind.isin(*INTEGER_TYPES) | (kind.startswith("DECIMAL") & (scale <= 9))
    seconds = F.try_variant_get(v, "$", "decimal(38,9)")
    return in_timestamp_range(F.when(ok, F.floor(seconds * F.lit(1000)).try_cast("bigint")))


# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z:
# the instants a timestamp column can hold.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def in_timestamp_range(ms: Column) -> Column:
    """Epoch milliseconds kept only when a timestamp can hold them (else null)."""
    return F.when((ms >= MIN_EPOCH_MS) & (ms <= MAX_EPOCH_MS), ms)


def text_millis(kind: Column, text: Column, pattern: str = ISO_ZONED_PATTERN) -> Column:
    """Date-time text of a pattern, by default ISO-8601 ending in Z or +hh:mm/-hh:mm, floored to epoch ms.

    ``kind`` is the field's type. Null for any other text (zoneless times, dates only, bad calendar values).
    """
    return F.when((kind == "STRING") & text.rlike(pattern), F.unix_millis(F.try_to_timestamp(text)))

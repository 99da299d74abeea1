"""Column expressions for text: UTF-8 decoding and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8; each invalid byte sequence becomes U+FFFD.

    Null stays null and empty bytes give the empty string. Nothing is
    trimmed or normalised.
    """
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def is_utf8(col: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null input)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def iso_millis(ts: Column) -> Column:
    """RFC 3339 UTC text with three fraction digits: 2024-03-04T00:00:10.000Z."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def iso_compact_millis(ts: Column) -> Column:
    """RFC 3339 UTC text that shows .mmm only when milliseconds are nonzero."""
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(_millis_of_second(ts) != 0, F.date_format(ts, ".SSS")).otherwise(F.lit("")),
        F.lit("Z"),
    )


def human_utc(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS UTC', with .mmm before ' UTC' when milliseconds are nonzero."""
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(_millis_of_second(ts) != 0, F.date_format(ts, ".SSS")).otherwise(F.lit("")),
        F.lit(" UTC"),
    )


def two_decimals(value: Column) -> Column:
    """Round a double to two decimals from its exact binary value, ties to even.

    ``format_number`` with an explicit pattern formats the exact binary value
    with half-even rounding and no grouping (2.675 -> 2.67, 0.125 -> 0.12).
    """
    return F.call_function("format_number", value, F.lit("0.00"))


def _millis_of_second(ts: Column) -> Column:
    return F.pmod(F.unix_millis(ts), F.lit(1000))

"""Sums of doubles that do not depend on the order of adding.

Adding doubles rounds at every step, so the same values can give sums that
differ in the last bits, depending on how rows were batched and shuffled. Here a
value is first turned into a whole number of units of 2^(27 * bin). Whole
numbers add without rounding, per bin and in any order; the sum is rounded once,
when it is read. Values from 0.5 to 67 million share a bin, so most windows have
only one.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

BIN_BITS = 27
# Where 1.0 lies. Zero fits any bin and is put there.
USUAL_BIN = -2
# A part is below 2^80; its sums have room for 38 digits.
PART = "decimal(25,0)"
LOW_BITS = 40
TINY_SHIFT = 20
INFINITE, NOT_A_NUMBER = 1000, 2000
# Sums of one bin up to this are normal doubles, so scaling them is exact.
PLAIN_BIN = 30


def whole_parts(value: Column) -> Column:
    """A double as an array with one ``bin, part``, the part being whole."""
    tiny = F.abs(value) < 2.0**-500
    # Powers of two change no digit; they keep the units of tiny values within reach.
    scaled = F.when(tiny, value * 2.0 ** (BIN_BITS * TINY_SHIFT)).otherwise(value)
    # The last of the 53 bits counts whole units, even where the logarithm is rounded up.
    number = F.floor((F.log2(F.abs(scaled)) - 53) / BIN_BITS).cast("int")
    units = scaled / F.pow(F.lit(2.0), number * BIN_BITS)
    high = (units / 2.0**LOW_BITS).cast("long")
    low = (units - high * 2.0**LOW_BITS).cast("long")
    part = high.cast("decimal(20,0)") * F.lit(1 << LOW_BITS).cast("decimal(13,0)") + low
    one = lambda number, part: F.array(F.struct(F.lit(number).cast("int").alias("bin"), F.lit(part).cast(PART).alias("part")))
    return (
        F.when(F.isnan(value), one(NOT_A_NUMBER, 1))
        .when(value == float("inf"), one(INFINITE, 1))
        .when(value == float("-inf"), one(-INFINITE, 1))
        .when(value == 0, one(USUAL_BIN, 0))
        .when(value.isNotNull(), one(number - F.when(tiny, TINY_SHIFT).otherwise(0), part))
    )


def rounded(parts: list[dict]) -> float:
    """The double nearest to the sum of all parts; equal bins may come several times."""
    bins = {p["bin"] for p in parts}
    if NOT_A_NUMBER in bins or {INFINITE, -INFINITE} <= bins:
        return float("nan")
    if bins & {INFINITE, -INFINITE}:
        return float("inf") if INFINITE in bins else float("-inf")
    lowest = min(0, min(bins))
    total = reduce(lambda sum_, p: sum_ + (int(p["part"]) << BIN_BITS * (p["bin"] - lowest)), parts, 0)
    try:
        return total / (1 << -BIN_BITS * lowest)
    except OverflowError:
        return float("inf") if total > 0 else float("-inf")


@F.pandas_udf(DoubleType())
def _rounded(parts: pd.Series) -> pd.Series:
    return parts.map(rounded, na_action="ignore").astype("float64")


def rounded_sum(parts: Column | str) -> Column:
    """Column form of :func:`rounded`, for an array of parts."""
    parts = F.col(parts) if isinstance(parts, str) else parts
    only = F.get(parts, F.lit(0))
    # One whole number is rounded by turning it into a double; only sums over several bins go to Python.
    plain = (F.size(parts) == 1) & only["bin"].between(-PLAIN_BIN, PLAIN_BIN)
    # Arrow takes NaN from pandas as null.
    several = F.coalesce(_rounded(F.when(~plain, parts)), F.lit(float("nan")))
    return F.when(plain, only["part"].cast("double") * F.pow(F.lit(2.0), only["bin"] * BIN_BITS)).otherwise(several)

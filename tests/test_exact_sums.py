"""Sums that agree in every bit, against exact fractions."""

import math
import random
import struct
from fractions import Fraction

from pyspark.sql import functions as F

import bruteforce as B
from tempora.operators.exact_sums import rounded_sum, whole_parts
from tempora.plans import jobs


def nearest(values):
    """The exact sum, rounded once."""
    if any(map(math.isnan, values)) or {math.inf, -math.inf} <= set(values):
        return math.nan
    if any(map(math.isinf, values)):
        return next(v for v in values if math.isinf(v))
    total = sum(map(Fraction, values))
    try:
        return total.numerator / total.denominator
    except OverflowError:
        return math.inf if total > 0 else -math.inf


def bits(value):
    return "nan" if math.isnan(value) else struct.pack("d", value)


def test_sums_of_all_kinds_of_doubles(spark):
    rnd = random.Random(1)
    any_double = lambda: struct.unpack("d", rnd.randbytes(8))[0]
    powers = [s * m * 2.0**e for e in range(-1074, 1024, 9) for m in (1, 1 - 2**-53, 1 + 2**-52) for s in (1, -1)]
    groups = [[v] for v in powers]
    groups += [[any_double() for _ in range(rnd.randrange(1, 9))] for _ in range(300)]
    groups += [[round(rnd.uniform(-1e6, 1e6), 2) for _ in range(50)] for _ in range(30)]
    groups += [[0.0, -0.0], [1e308, 1e308], [-1e308, -1e308, 1.0], [math.inf, 1.0], [math.inf, -math.inf], [1e16, 1.0, -1e16], [5e-324] * 3, [2.0**53, 1.0, 2.0**-1000]]
    rows = spark.createDataFrame([(i, v) for i, values in enumerate(groups) for v in values], "g int, v double")
    parts = rows.select("g", F.inline(whole_parts(F.col("v")))).groupBy("g", "bin").agg(F.sum("part").alias("part"))
    found = {r.g: r.s for r in parts.groupBy("g").agg(F.collect_list(F.struct("bin", "part")).alias("p")).select("g", rounded_sum("p").alias("s")).collect()}
    assert {g: bits(s) for g, s in found.items()} == {i: bits(nearest(values)) for i, values in enumerate(groups)}


def test_usual_values_have_one_part_in_a_common_bin(spark):
    values = spark.createDataFrame([(v,) for v in (0.0, 0.5, 1.0, 42.17, -99.99, 1e6)], "v double")
    assert [r.bin for r in values.select(F.inline(whole_parts(F.col("v")))).collect()] == [-2] * 6


def test_streamed_results_have_the_bits_of_the_batch_form(spark, small, tmp_path):
    found = jobs.reproducible_window_results(spark, small, output=str(tmp_path)).collect()
    assert spark.read.parquet(f"{tmp_path}/differences").count() == 0
    events, high = B.with_high_before(B.valid_events(small))
    windows = {}
    for e in events:
        start = e["t"] // 10_000 * 10_000
        if e["mb"] is None or start + 12_000 > e["mb"]:
            windows.setdefault((e["id"], start), []).append(e["value"])
    expected = sorted((key, bits(nearest(values))) for (key, start), values in windows.items() if start + 12_000 <= high)
    assert sorted((r.key, bits(r.value)) for r in found if r.window_type == "Tumbling") == expected

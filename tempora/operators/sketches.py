"""Bounded-memory summaries: distinct counts, heavy hitters, quantiles.

All three are mergeable sketches evaluated as ordinary aggregate functions,
so each task builds a partial sketch of its rows and only the sketches cross
the shuffle. Memory per group is fixed by the sketch size, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketch size (log2 of nominal entries): exact below 16,384 distinct
# values, about 0.8 % relative standard error above.
THETA_LG_NOMINAL = 14
# Frequent-items sketch: items tracked for each item that can hold the share.
HEAVY_TRACKED = 160
# Quantile sketch accuracy: rank error at most n / accuracy, exact for small n.
QUANTILE_ACCURACY = 10000


def approx_distinct_exact_small(df: DataFrame, ts: str, size_ms: int, col: str) -> DataFrame:
    """Per epoch-aligned window: exact row count and an estimated distinct count.

    The estimate comes from a theta sketch, which keeps exact hashes until it
    is full, so small windows are counted exactly.
    """
    w = F.window(ts, f"{size_ms} milliseconds")
    agg = df.groupBy(w.alias("_w")).agg(
        F.count(F.lit(1)).alias("events"),
        # The sketch skips empty strings, so every value gets a leading character.
        F.theta_sketch_agg(F.concat(F.lit("="), F.col(col)), THETA_LG_NOMINAL).alias("_sk"),
    )
    return agg.select(
        F.col("_w.start").alias("window_start"),
        "events",
        F.theta_sketch_estimate("_sk").cast("double").alias("approx_keys"),
    )


def heavy_hitters(df: DataFrame, col: str, share: float) -> DataFrame:
    """Items of ``col`` holding more than ``share`` of the rows, with estimated counts.

    One pass builds a frequent-items sketch per task and merges them; its
    count error is a small fraction of the row count (well under a tenth of
    ``share``). Candidates are cut at 95 % of the share so every item above
    the share is kept and none far below it.
    """
    # At most this many items can hold 95 % of the share each.
    possible = math.ceil(1 / (0.95 * share)) + 1
    summary = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{col}`, {2 * possible}, {HEAVY_TRACKED * possible})").alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("key"), F.col("t.count").cast("double").alias("approx_events")
    )
    return items.where(F.col("approx_events") >= F.col("n") * F.lit(share * 0.95)).select("key", "approx_events")


def window_quantiles(
    df: DataFrame, key: str, value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per key: number of rows and approximate quantiles of ``value``."""
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("windows"),
        F.percentile_approx(value, list(probs), QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(key, "windows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])

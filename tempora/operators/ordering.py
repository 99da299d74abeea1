"""Running values in a global order, without a single-partition window.

Several rules look at "everything that arrived earlier": the watermark a
message sees (the largest event time among earlier messages) and a message's
1-based position in arrival order. A window function ordered over the whole
table would move every row into one task. Instead the order key's leading
timestamp is cut into a hierarchy of time buckets:

* rows are scanned in order inside their second (a window partitioned by the
  second);
* one summary row per second and per day is built by aggregation, and each
  level's prefix is a window partitioned by its parent bucket, so no window
  partition holds more than the rows of one second, the 86,400 seconds of a
  day, or (at the top) the number of days spanned;
* prefixes are joined back to the rows; there is one per second that occurs,
  and adaptive execution broadcasts them when their measured size allows.

The heavy input is shuffled once, on the second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parent bucket widths, each in units of the level below: seconds -> days.
_LEVELS = (86_400,)


def _agg(kind: str, c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}[kind](col)


def _combine(kind: str, a: Column, b: Column) -> Column:
    if kind in ("max", "min"):
        return F.greatest(a, b) if kind == "max" else F.least(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def _prefix_table(t: DataFrame, key: str, kind: str, levels: Sequence[int]) -> DataFrame:
    """For a table (key, m) with distinct keys: ``before`` = combine of m over smaller keys."""
    if not levels:
        w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        return t.select(key, _agg(kind, "m").over(w).alias("before"))
    width = levels[0]
    parent = f"{key}_p"
    with_parent = t.withColumn(parent, F.floor(F.col(key) / width))
    summary = with_parent.groupBy(parent).agg(_agg(kind, "m").alias("m"))
    parent_prefix = _prefix_table(summary, parent, kind, levels[1:]).withColumnRenamed("before", "_pb")
    w = Window.partitionBy(parent).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    inside = with_parent.withColumn("_wb", _agg(kind, "m").over(w))
    joined = inside.join(parent_prefix, parent, "left")
    return joined.select(key, _combine(kind, F.col("_pb"), F.col("_wb")).alias("before"))


def smallest_from(t: DataFrame, key: str, levels: Sequence[int]) -> DataFrame:
    """For a table (key, m) with distinct whole-number keys: ``from_here``, the smallest m over keys >= key.

    ``levels`` are bucket widths as in the module's hierarchy; nulls in m are
    passed over.
    """
    turned = t.select((-F.col(key)).alias("_turned"), "m")
    before = _prefix_table(turned, "_turned", "min", levels)
    return turned.join(before, "_turned").select((-F.col("_turned")).alias(key), F.least("m", "before").alias("from_here"))


def with_prior(
    df: DataFrame,
    order_ts: str,
    tie_cols: Sequence[str],
    out: str,
    kind: str,
    measure: str | None = None,
) -> DataFrame:
    """Add ``out``: an aggregate over all rows strictly earlier in the order.

    The order is ``(order_ts, *tie_cols)`` and must be total. ``kind`` is
    ``"max"`` (largest ``measure`` among earlier rows, null for the first)
    or ``"count"`` (number of earlier rows).
    """
    second = "_second"
    base = df.withColumn(second, F.unix_seconds(F.col(order_ts)))
    w = Window.partitionBy(second).orderBy(order_ts, *tie_cols).rowsBetween(Window.unboundedPreceding, -1)
    if kind == "max":
        within = F.max(measure).over(w)
        per_second = F.max(measure)
    elif kind == "count":
        within = F.count(F.lit(1)).over(w)
        per_second = F.count(F.lit(1))
    else:
        raise ValueError(f"unknown kind {kind!r}")
    ranked = base.withColumn("_within", within)
    # The summary is a partial aggregate of the input itself, so the heavy
    # rows are shuffled only once (for the ranking window).
    summary = base.groupBy(second).agg(per_second.alias("m"))
    prefix = _prefix_table(summary, second, kind, _LEVELS).withColumnRenamed("before", "_before")
    joined = ranked.join(prefix, second, "left")
    return joined.withColumn(out, _combine(kind, F.col("_before"), F.col("_within"))).drop(second, "_within", "_before")


def with_position(df: DataFrame, order_ts: str, tie_cols: Sequence[str], out: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the total order (order_ts, *tie_cols)."""
    return with_prior(df, order_ts, tie_cols, out, "count").withColumn(out, F.col(out) + F.lit(1))

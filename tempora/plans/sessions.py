"""Queries that look into user and event sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators import lateness as L
from tempora.operators import windows as W
from tempora.plans.events import GAP_MS
from tempora.plans.messages import ingest_actions, user_session_count
from tempora.plans.tables import valid_events


def in_sessions(rows: DataFrame, key: str, time: str, sessions: DataFrame) -> DataFrame:
    """Each row with the session of its key that holds its time, if there is one.

    ``sessions`` has ``user_id, window_start, window_end`` from a session
    aggregation with gap GAP_MS. Both sides meet per key and stretch of time
    as long as the gap: a session has activity in every second stretch at
    least, so this adds few rows, and a busy key is spread over its stretches.
    """
    stretch = lambda ms: F.floor(ms / GAP_MS)
    all_stretches = F.sequence(stretch(F.unix_millis("window_start")), stretch(F.unix_millis("window_end") - 1))
    parts = sessions.select(F.col("user_id").alias("_user"), "window_start", "window_end", F.explode(all_stretches).alias("_part"))
    same = (F.col(key) == F.col("_user")) & (stretch(F.unix_millis(time)) == F.col("_part"))
    inside = (F.col(time) >= F.col("window_start")) & (F.col(time) < F.col("window_end"))
    return rows.join(parts, same & inside).withColumn("user_id", F.col("_user")).drop("_user", "_part")


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """User sessions in which something was added to the cart and no purchase followed."""
    sessions = user_session_count(spark, folder)
    actions = ingest_actions(spark, folder).where(F.col("action").isin("add_to_cart", "purchase"))
    placed = in_sessions(actions, "user_id", "arrival", sessions).withColumn("order", F.struct("arrival", "partition", "offset"))
    session = ["user_id", "window_start", "window_end"]
    bought = placed.where("action = 'purchase'").groupBy(*session).agg(F.max("order").alias("bought"))
    left = placed.where("action = 'add_to_cart'").join(bought, session, "left").where(F.col("bought").isNull() | (F.col("order") > F.col("bought")))
    return left.groupBy(*session).agg(F.count("*").alias("items"), F.max("arrival").alias("last_added"))


def user_session_value(spark: SparkSession, folder: str) -> DataFrame:
    """For each user session of actions, the events that user sent during it and their value."""
    sessions = user_session_count(spark, folder)
    sent = in_sessions(valid_events(spark, folder).select("id", "event_time", "value"), "id", "event_time", sessions)
    totals = sent.groupBy("user_id", "window_start").agg(F.count("*").alias("sent"), F.sum("value").alias("total"))
    return sessions.join(totals, ["user_id", "window_start"], "left").select(
        "user_id", "window_start", "window_end", F.col("events").alias("messages"), F.coalesce("sent", F.lit(0)).alias("events"), F.coalesce("total", F.lit(0.0)).alias("value")
    )


def late_session_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: event sessions that lost events to lateness, the dropped events and their value.

    Sessions are formed over all valid events, with the dropped ones counted
    as they go, so no event has to be matched to its session afterwards.
    """
    events = L.window_pairs(L.prepare(spark, valid_events(spark, folder)).events, L.SESSION_30S).withColumnRenamed("id", "key")
    late = L.is_late(L.DEFAULT_DELAY_MS)
    measures = [
        W.Measure("late_events", F.when(late, 1), "count"),
        W.Measure("late_value", F.when(late, F.col("value")), "sum"),
        W.Measure("max_behind_ms", F.when(late, F.col("high_before") - F.col("t_ms")), "max"),
    ]
    sessions = W.session_sum(events, ["key"], "event_time", GAP_MS, measures).where("late_events > 0")
    return sessions.groupBy("key").agg(
        F.count("*").alias("sessions"), F.sum("late_events").alias("late_events"), F.sum("late_value").alias("late_value"), F.max("max_behind_ms").alias("max_behind_ms")
    )


def cart_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of arrival: user sessions with a cart, and how many of them end in a purchase.

    The last addition and the last purchase of a session are found while the
    sessions form, so no action has to be matched to its session afterwards.
    """
    order = F.struct("arrival", "partition", "offset")
    last = lambda action, name: W.Measure(name, F.when(F.col("action") == action, order), "max")
    sessions = W.session_sum(ingest_actions(spark, folder), ["user_id"], "arrival", GAP_MS, [last("add_to_cart", "added"), last("purchase", "bought")])
    carts = sessions.where("added is not null").groupBy(F.date_trunc("hour", "window_start").alias("hour"))
    counted = carts.agg(F.count("*").alias("carts"), F.count_if(F.coalesce(F.col("bought") > F.col("added"), F.lit(False))).alias("purchased"))
    return counted.withColumn("share", F.col("purchased") / F.col("carts"))

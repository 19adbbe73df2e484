"""Joins of the event log with per-box tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewpulse.sources.tables import EVENT_COLUMNS


def join_subscriber_events(subscribers: DataFrame, events: DataFrame) -> DataFrame:
    """Events of subscribed boxes: one row per matching (subscriber row, event row) pair.

    NULL user ids never match. Spark picks the join and splits the partition of a box that sends a large
    share of the events (spark.sql.adaptive.skewJoin.enabled).
    """
    subs = subscribers.select("user_id", "device_type", "days")
    return subs.join(events, "user_id", "inner").select(
        "user_id", "device_type", "days", *[c for c in EVENT_COLUMNS if c != "user_id"])

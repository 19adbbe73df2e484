"""Data-quality reports over the event log: names outside the taxonomy, boxes that send an outsized share
of the rows, and rows dated where they can't belong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.taxonomy import OTHER, SERVICE_EVENTS, service_of
from viewpulse.functions.timeparts import day_of, year_of

TOP_BOXES = 20
LAKE_START = "2026-03-01"


def unknown_event_names(events: DataFrame) -> DataFrame:
    """Event names outside the taxonomy (NULL and '' included) with their rows and distinct boxes,
    and the taxonomy name each equals after trimming spaces and ignoring case (NULL if none)."""
    norm = F.lower(F.trim(F.col("event")))
    match = None
    for names in SERVICE_EVENTS.values():
        for name in names:
            cond = norm == F.lit(name.lower())
            match = F.when(cond, F.lit(name)) if match is None else match.when(cond, F.lit(name))
    return (
        events.filter(service_of(F.col("event")) == F.lit(OTHER))
        .groupBy("event")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("boxes"))
        .withColumn("taxonomy_match", match)
    )


def box_activity_share(events: DataFrame, k: int = TOP_BOXES) -> DataFrame:
    """The k boxes (the NULL box included) with the most rows: rows, share of all rows, first and
    last session time. Ties go to the smaller box id, NULL last."""
    per_box = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("session_ts").alias("first_ts"), F.max("session_ts").alias("last_ts")
    )
    total = events.select(F.count(F.lit(1))).scalar()
    top = per_box.orderBy(F.col("events").desc(), F.col("user_id").asc_nulls_last()).limit(k)
    return top.select("user_id", "events", (F.col("events") / total).alias("event_share"), "first_ts", "last_ts")


def late_rows_by_day(events: DataFrame, lake_start: str = LAKE_START) -> DataFrame:
    """Per day and box: rows of the lake's year dated before its span, and rows of any other year."""
    ts = F.col("session_ts")
    fault = year_of(ts) != int(lake_start[:4])
    return (
        events.filter(fault | (ts < F.lit(lake_start).cast("timestamp_ntz")))
        .groupBy(day_of(ts).alias("day"), "user_id")
        .agg(F.count_if(~fault).alias("late_rows"), F.count_if(fault).alias("clock_fault_rows"))
    )

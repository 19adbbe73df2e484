"""Viewers over any span of days, from one small summary per day.

A summary is a sketch of the boxes active on a day, of 16 KB at most. Sketches of several days merge into one of
the same size, in which a box counts once, so no span needs the log again. New days and late rows are merged into
the table in the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.timeparts import day_of

#: Sketches have 2 ** SKETCH_BITS registers; their standard error is below 1 %.
SKETCH_BITS = 14


def summarise_days(events: DataFrame) -> DataFrame:
    """(day, boxes): a sketch of the known boxes with events on each day."""
    known = events.filter("user_id IS NOT NULL AND session_ts IS NOT NULL")
    return known.groupBy(day_of(F.col("session_ts")).alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("boxes"))


def add_events(summaries: DataFrame, events: DataFrame) -> DataFrame:
    """The summaries with further events merged in, on known days or new ones."""
    return summaries.unionByName(summarise_days(events)).groupBy("day").agg(F.hll_union_agg("boxes").alias("boxes"))


def viewers_by_span(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Viewers of every span of consecutive days from first to last: first_day, last_day, viewers.

    For each first day, the sketches of the days that follow are merged one after the other.
    """
    spark = summaries.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    starts = days.join(summaries, "day", "left").select(
        F.explode(F.sequence(F.lit(first), F.col("day"))).alias("first_day"), F.col("day").alias("last_day"), "boxes")
    until = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    merged = starts.withColumn("span", F.hll_union_agg("boxes").over(until))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("span"), F.lit(0)).alias("viewers"))

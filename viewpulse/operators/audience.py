"""Audience reports over time: who watches what at the same moment, where viewers go next, and sittings.

Boxes with a broken clock date events in other years. A pair between two such dates would stay open for
decades, so these reports look at one calendar year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.taxonomy import EXPLORE_EVENTS, PAIR_SERVICE
from viewpulse.functions.timeparts import day_of, hour_index, hour_start, just_before, minute_index, year_of
from viewpulse.operators.events import next_event

YEAR = 2026

# Events that start a programme, live or on demand.
PLAY_EVENTS: tuple[str, ...] = ("PlayVOD", "StartVOD", "StartChannel", "StartTimeshift")

# Minutes without an event after which a viewer counts as gone, unless a programme was running.
BREAK_MINUTES = 30


def _named(column: str) -> Column:
    return F.coalesce(F.col(column) != "", F.lit(False))


def _within(year: int) -> Column:
    return (year_of(F.col("session_ts")) == year) & (year_of(F.col("next_ts")) == year)


def channel_concurrency_by_hour(paired: DataFrame, year: int = YEAR) -> DataFrame:
    """Distinct boxes per channel and clock hour in which they had the channel open.

    A pair is open up to, but not including, its stop; one of zero seconds counts in its hour.
    """
    first = hour_index(F.col("session_ts"))
    last = F.greatest(first, hour_index(just_before(F.col("next_ts"))))
    watched = paired.filter(F.col("iptv_session_sec").isNotNull() & F.col("user_id").isNotNull() & _named("item_id") & _within(year))
    return (watched.select("item_id", "user_id", F.explode(F.sequence(first, last)).alias("hour"))
            .groupBy("item_id", "hour").agg(F.count_distinct("user_id").alias("boxes"))
            .select("item_id", hour_start(F.col("hour")).alias("hour_start"), "boxes"))


def channel_switches(events: DataFrame) -> DataFrame:
    """How often, and on how many boxes, a stop of one channel was directly followed by a start of another."""
    known = next_event(events.filter("user_id IS NOT NULL"), also=("item_id",))
    switch = (
        (F.col("event") == "StopChannel") & (F.col("next_event") == "StartChannel")
        & F.col("session_ts").isNotNull() & F.col("next_ts").isNotNull()
        & _named("item_id") & _named("next_item_id") & (F.col("item_id") != F.col("next_item_id"))
    )
    return (known.filter(switch)
            .groupBy(F.col("item_id").alias("from_item_id"), F.col("next_item_id").alias("to_item_id"))
            .agg(F.count("*").alias("switches"), F.count_distinct("user_id").alias("boxes")))


def peak_streams_by_day(paired: DataFrame, year: int = YEAR) -> DataFrame:
    """The most streams of each service that were open at once on each day, and the first moment of that.

    Starts and stops are netted per moment before they are put in order, so a day's window holds at most
    one row per second however many streams there are.
    """
    service = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(s)) for name, s in PAIR_SERVICE.items()])
    streams = paired.filter(F.col("user_id").isNotNull() & _within(year) & (F.col("next_ts") > F.col("session_ts"))).select(
        service.alias("service"), "session_ts", "next_ts").filter("service IS NOT NULL")
    days = F.sequence(day_of(F.col("session_ts")), day_of(just_before(F.col("next_ts"))))
    by_day = streams.withColumn("day", F.explode(days))
    start = F.struct(F.greatest("session_ts", F.col("day").cast("timestamp_ntz")).alias("ts"), F.lit(1).alias("step"))
    stop = F.when(day_of(F.col("next_ts")) == F.col("day"), F.struct(F.col("next_ts").alias("ts"), F.lit(-1).alias("step")))
    steps = (by_day.select("day", "service", F.explode(F.array_compact(F.array(start, stop))).alias("x"))
             .groupBy("day", "service", F.col("x.ts").alias("ts")).agg(F.sum("x.step").alias("step")))
    open_now = F.sum("step").over(Window.partitionBy("day", "service").orderBy("ts"))
    peak = F.min(F.struct((-F.col("open")).alias("least"), "ts"))
    return (steps.withColumn("open", open_now).groupBy("day", "service").agg(peak.alias("peak"))
            .select("day", "service", (-F.col("peak.least")).alias("peak_streams"), F.col("peak.ts").alias("peak_ts")))


def ends_sitting(break_minutes: int) -> Column:
    """Whether a row of the paired log is the last before a break: no event for so long, and no programme running."""
    gap = F.col("next_ts") >= F.col("session_ts") + F.make_dt_interval(mins=F.lit(break_minutes))
    return F.coalesce(gap, F.lit(False)) & F.coalesce(*PAIR_SERVICE).isNull()


def viewing_sittings(paired: DataFrame, year: int = YEAR, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """Each box's sittings with their events, catalogue searches and plays.

    A sitting ends where the next event comes break_minutes later or more, unless a programme ran in
    between. Rows of one slot of that length always belong together, so slots are summed first and only
    they are put in order: a box has at most one row per slot, however many events it sends.
    """
    ends = ends_sitting(break_minutes)
    slots = (
        paired.filter(F.col("user_id").isNotNull() & (year_of(F.col("session_ts")) == year))
        .groupBy("user_id", F.floor(minute_index(F.col("session_ts")) / break_minutes).alias("slot"))
        .agg(F.min("session_ts").alias("first"), F.max("session_ts").alias("last"), F.max(ends).alias("ends"),
             F.count("*").alias("n"), F.count_if(F.col("event").isin(*EXPLORE_EVENTS)).alias("explore"),
             F.count_if(F.col("event").isin(*PLAY_EVENTS)).alias("play"))
    )
    before = Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    sitting = F.coalesce(F.count_if("ends").over(before), F.lit(0))
    return (
        slots.withColumn("sitting", sitting).groupBy("user_id", "sitting")
        .agg(F.min("first").alias("start_ts"), F.max("last").alias("end_ts"), F.sum("n").alias("events"),
             F.sum("explore").alias("explore_events"), F.sum("play").alias("plays"))
        .drop("sitting")
    )

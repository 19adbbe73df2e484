"""Event enrichment and start/stop pairing.

``next_event`` looks one event ahead within each user. A plain window partitioned by user would send all
of one box's rows to one task, and a single demo or faulty box can send a large share of the log. So every
user's timeline is cut into buckets: days of session time and, for rows without a time, ranges of the
fields that order them. Each bucket is windowed on its own, and the first row of the following bucket is
fed back in as a sentinel row, so the last row of every bucket still sees its true successor. The result
is identical to an unsplit window for any bucket length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.taxonomy import PAIR_RULES, service_of
from viewpulse.functions.timeparts import hour_of, minute_index, month_of, seconds_between, weekday_of

# Order of a user's events: time first, then the fields that break ties between rows of one second.
# Rows equal in all of these are identical in every column, so any order among them gives one result.
EVENT_ORDER: tuple[str, ...] = ("session_ts", "millis", "log_id", "event", "item_id", "play_sec", "app_name")


# A day holds few rows even of a box that sends a large share of the log, and shorter buckets need more sentinel rows.
BUCKET_MINUTES = 24 * 60

# Rows without a time come first, by millis. Their buckets lie below any real minute, in the same order.
_NO_TIME = -3_000_000_000_000_000_000
_NO_TIME_NO_MILLIS = -4_000_000_000_000_000_000
_NO_TIME_NAN_MILLIS = -2_000_000_000_000_000_000
_MILLIS_CLAMP = 100_000_000_000_000_000.0
# Unreadable log lines give rows without any value but zero seconds played. They are alike, so any of these buckets
# will do. The bucket before them and the one after hold the few rows that differ from them only in play_sec and app_name.
_EMPTY_ROW_BUCKETS = 256


def service_classify(events: DataFrame) -> DataFrame:
    """Add ``service``: VOD, IPTV, Timeshift, System or Other, by exact event name."""
    return events.withColumn("service", service_of(F.col("event")))


def calendar_parts(events: DataFrame) -> DataFrame:
    """Add service, hour (0-23), weekday (Monday 0) and month (1-12) of the wall-clock session time."""
    ts = F.col("session_ts")
    return service_classify(events).select(
        "*", hour_of(ts).alias("hour"), weekday_of(ts).alias("weekday"), month_of(ts).alias("month")
    )


def _bucket(minutes: int, spread_by: Column | None = None) -> Column:
    """Bucket of a row within its user, non-decreasing along EVENT_ORDER.

    spread_by: a number that deals out the rows without any value; by default a row's place in its partition.
    """
    number = F.monotonically_increasing_id() if spread_by is None else spread_by
    ts, millis = F.col("session_ts"), F.col("millis")
    empty = F.coalesce("log_id", "event", "item_id").isNull()
    clamped = F.greatest(F.least(millis, F.lit(_MILLIS_CLAMP)), F.lit(-_MILLIS_CLAMP))
    spread = 1 + F.pmod(number, F.lit(_EMPTY_ROW_BUCKETS))
    by_play = (F.when(F.coalesce(F.col("play_sec") < 0, F.lit(True)), 0)
               .when((F.col("play_sec") == 0) & F.col("app_name").isNull(), spread).otherwise(_EMPTY_ROW_BUCKETS + 1))
    no_millis = F.when(empty, by_play).otherwise(
        _EMPTY_ROW_BUCKETS + 2 + F.when(F.col("log_id").isNull(), 0).otherwise(1 + F.ascii("log_id")))
    no_time = (
        F.when(millis.isNull(), F.lit(_NO_TIME_NO_MILLIS) + no_millis)
        .when(F.isnan(millis), F.lit(_NO_TIME_NAN_MILLIS))
        .otherwise(F.lit(_NO_TIME) + F.floor(clamped).cast("bigint"))
    )
    return F.when(ts.isNull(), no_time).otherwise(F.floor(minute_index(ts) / minutes).cast("bigint"))


def next_event(events: DataFrame, bucket_minutes: int = BUCKET_MINUTES, also: tuple[str, ...] = ()) -> DataFrame:
    """Add next_event and next_ts: the event and time of the same user's next row in EVENT_ORDER.

    NULL user_ids form one user. Both columns are NULL on a user's last row. The input's columns are
    kept unchanged and in order. also: further columns to take from the next row, as next_<column>.
    """
    cols = events.columns
    order = [F.col(c).asc_nulls_first() for c in EVENT_ORDER]
    nxt_struct = F.struct("event", "session_ts", *also)
    tagged = events.withColumn("_b", _bucket(bucket_minutes)).withColumn("_sentinel", F.lit(0))
    # First row of every bucket, and the next bucket's first row.
    firsts = tagged.groupBy("user_id", "_b").agg(
        F.min(F.struct(*EVENT_ORDER, *[c for c in also if c not in EVENT_ORDER])).alias("_row"))
    firsts = firsts.select("user_id", "_b", F.struct(*[f"_row.{c}" for c in ("event", "session_ts", *also)]).alias("_first"))
    by_bucket = Window.partitionBy("user_id").orderBy("_b")
    sentinels = (
        firsts.select("user_id", "_b", F.lead("_first").over(by_bucket).alias("_nx"))
        .filter(F.col("_nx").isNotNull())
        .select(
            "user_id", "_b",
            *[F.col(f"_nx.{c}").alias(c) for c in ("event", "session_ts", *also)],
            F.lit(1).alias("_sentinel"),
        )
    )
    rows = tagged.select(*cols, "_b", "_sentinel").unionByName(sentinels, allowMissingColumns=True)
    w = Window.partitionBy("user_id", "_b").orderBy(F.col("_sentinel").asc(), *order)
    nxt = F.lead(nxt_struct).over(w)
    return (
        rows.select(*cols, "_sentinel", nxt.alias("_next"))
        .filter(F.col("_sentinel") == 0)
        .select(*cols, F.col("_next.event").alias("next_event"), F.col("_next.session_ts").alias("next_ts"),
                *[F.col(f"_next.{c}").alias(f"next_{c}") for c in also])
    )


def pair_durations(df: DataFrame) -> DataFrame:
    """Add the three pair durations and session_sec to rows that carry next_event and next_ts.

    A duration is set on a start row whose next event is the matching stop: the whole seconds between
    the two times, NULL if either is NULL. session_sec is the first duration set, else play_sec.
    """
    gap = seconds_between(F.col("session_ts"), F.col("next_ts"))
    durations = []
    for name, starts, stop in PAIR_RULES:
        cond = F.col("event").isin(*starts) & (F.col("next_event") == F.lit(stop))
        durations.append(F.when(cond, gap).alias(name))
    out = df.select("*", *durations)
    return out.withColumn(
        "session_sec", F.coalesce(*[F.col(name) for name, _, _ in PAIR_RULES], F.col("play_sec"))
    )


def paired_sessions(events: DataFrame, bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """The paired event log: calendar parts, next event and the duration of each adjacent pair.

    Calendar parts follow from a row's own columns, so they are added once the rows have been moved and put in order.
    """
    linked = calendar_parts(next_event(events, bucket_minutes))
    return pair_durations(linked.select(*events.columns, "service", "hour", "weekday", "month", "next_event", "next_ts"))

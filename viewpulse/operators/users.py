"""Per-user metrics, features and segments.

A user is a user_id exactly as stored: NULL user_ids form one user, case and white space matter. All
per-user metrics are single-pass grouped aggregates, so Spark combines them map-side before the
shuffle and a heavy user costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.rules import DEFAULT_RULES, DEFAULT_TENURE, NO_LOG_SEGMENT, SegmentRules, TenureRules
from viewpulse.functions.taxonomy import (
    EXPLORE_EVENTS, IPTV, IPTV_FUNNEL, OTHER, SYSTEM, TIMESHIFT, VOD, VOD_FUNNEL, service_of,
)
from viewpulse.functions.timeparts import day_of

# Per-user service count columns, in output order.
SERVICE_COUNT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("vod", VOD), ("iptv", IPTV), ("timeshift", TIMESHIFT), ("system", SYSTEM), ("other", OTHER),
)
# Ratio columns and the count each is taken from.
RATIO_COLUMNS: tuple[tuple[str, str], ...] = (("vod_ratio", "vod"), ("iptv_ratio", "iptv"), ("ts_ratio", "timeshift"))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _service(df: DataFrame) -> Column:
    return F.col("service") if "service" in df.columns else service_of(F.col("event"))


def _service_counts(service: Column) -> list[Column]:
    counts = [_count_if(service == F.lit(s)).alias(name) for name, s in SERVICE_COUNT_COLUMNS]
    return counts + [F.count(F.lit(1)).alias("total_events")]


def _with_ratios(df: DataFrame) -> DataFrame:
    total = F.col("total_events")
    return df.select(
        "*",
        *[F.when(total > 0, F.col(n) / total).otherwise(F.lit(0.0)).alias(r) for r, n in RATIO_COLUMNS],
    )


def user_service_counts(events: DataFrame) -> DataFrame:
    """Each user's rows per service (vod, iptv, timeshift, system, other) and their total."""
    return events.groupBy("user_id").agg(*_service_counts(_service(events)))


def user_service_ratios(events: DataFrame) -> DataFrame:
    """user_service_counts plus vod_ratio, iptv_ratio and ts_ratio (0.0 when a user has no events)."""
    return _with_ratios(user_service_counts(events))


def _funnel(events: DataFrame, service: str, steps: tuple[tuple[str, str], ...]) -> DataFrame:
    return (
        events.filter(_service(events) == F.lit(service))
        .groupBy("user_id")
        .agg(*[_count_if(F.col("event") == F.lit(ev)).alias(name) for name, ev in steps])
    )


def vod_funnel(events: DataFrame) -> DataFrame:
    """Per-user counts of EnterVOD, StartVOD, PlayVOD and StopVOD, for users with any VOD event."""
    return _funnel(events, VOD, VOD_FUNNEL)


def iptv_funnel(events: DataFrame) -> DataFrame:
    """Per-user counts of EnterIPTV, StartChannel and StopChannel, for users with any IPTV event."""
    return _funnel(events, IPTV, IPTV_FUNNEL)


def funnel(events: DataFrame, service: str) -> DataFrame:
    """The funnel of one service; only VOD and IPTV have funnels."""
    if service == VOD:
        return vod_funnel(events)
    if service == IPTV:
        return iptv_funnel(events)
    raise ValueError(f"no funnel is defined for service {service!r}; use 'VOD' or 'IPTV'")


def _explore_counts() -> list[Column]:
    return [
        _count_if(F.col("event").isin(*EXPLORE_EVENTS)).alias("explore_events"),
        _count_if(F.col("event") == F.lit("PlayVOD")).alias("play_vod_cnt"),
    ]


def explore_play(events: DataFrame) -> DataFrame:
    """Per-user counts of catalogue exploring events and of PlayVOD."""
    return events.groupBy("user_id").agg(*_explore_counts())


def _session_stats(rules: SegmentRules) -> list[Column]:
    return [
        F.sum("session_sec").alias("total_watch_sec"),
        F.avg("session_sec").alias("avg_session_sec"),
        F.count("session_sec").alias("num_sessions"),
        _count_if(F.col("iptv_session_sec") < F.lit(rules.zap_seconds)).alias("zapping_sessions"),
    ]


def user_sessions(paired: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Per-user sum, mean and count of session_sec and the number of zaps (channel pairs under 60 s)."""
    return paired.groupBy("user_id").agg(*_session_stats(rules))


def iptv_session_count(paired: DataFrame) -> DataFrame:
    """Per-user number of completed channel pairs."""
    return paired.groupBy("user_id").agg(F.count("iptv_session_sec").alias("iptv_sessions"))


def zapping_ratio(paired: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Per-user channel pairs, zaps among them, and the zap share (0.0 without channel pairs)."""
    agg = paired.groupBy("user_id").agg(
        F.count("iptv_session_sec").alias("iptv_sessions"),
        _count_if(F.col("iptv_session_sec") < F.lit(rules.zap_seconds)).alias("zapping_sessions"),
    )
    return agg.withColumn("zapping_ratio", _zap_share())


def _zap_share() -> Column:
    n = F.col("iptv_sessions")
    return F.when(n > 0, F.col("zapping_sessions") / n).otherwise(F.lit(0.0))


def pair_only_user_sessions(paired: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Per-user session figures from completed pairs only, without falling back to play time."""
    pair = F.coalesce(F.col("vod_session_sec"), F.col("iptv_session_sec"), F.col("ts_session_sec"))
    return paired.groupBy("user_id").agg(
        F.count(pair).alias("num_pairs"),
        F.coalesce(F.sum(pair), F.lit(0.0)).alias("total_pair_sec"),
        F.avg(pair).alias("avg_pair_sec"),
        _count_if(F.col("iptv_session_sec") < F.lit(rules.zap_seconds)).alias("zapping_sessions"),
    )


# Feature columns that come from joins on user_id in the feature table: the NULL user never matches,
# so they are 0 for it.
_JOINED_FEATURES: tuple[tuple[str, object], ...] = (
    ("total_watch_sec", 0.0), ("avg_session_sec", 0.0), ("num_sessions", 0), ("zapping_sessions", 0),
    ("explore_events", 0), ("play_vod_cnt", 0), ("iptv_sessions", 0),
)


def user_aggregates(paired: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Every per-user figure of the behaviour tables in one grouped aggregate over the paired log:
    service counts and total, session statistics, explore and play counts, channel pairs, and the
    VOD and channel funnel step counts. One row per user, the NULL user included as its own group.

    The per-user tables of a job are projections of this one result, so the paired log is shuffled
    once for all of them.
    """
    steps = [_count_if(F.col("event") == F.lit(ev)).alias(name) for name, ev in (*VOD_FUNNEL, *IPTV_FUNNEL)]
    return paired.groupBy("user_id").agg(
        *_service_counts(_service(paired)),
        *_session_stats(rules),
        *_explore_counts(),
        F.count("iptv_session_sec").alias("iptv_sessions"),
        *steps,
    )


def behavior_from_aggregates(agg: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Behaviour features and segment from user_aggregates, with the joined features of the NULL
    user set to 0."""
    known = F.col("user_id").isNotNull()
    zeroed = agg.select(
        "user_id", "vod", "iptv", "timeshift", "system", "other", "total_events",
        *[F.when(known, F.col(c)).otherwise(F.lit(z)).alias(c) for c, z in _JOINED_FEATURES],
    )
    return _with_ratios(zeroed).withColumn("zapping_ratio", _zap_share()).withColumn("segment", rules.segment())


def user_behavior(paired: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """One row per user with all behaviour features and the segment, before any subscriber join."""
    return behavior_from_aggregates(user_aggregates(paired, rules), rules)


def service_ratios_from_aggregates(agg: DataFrame) -> DataFrame:
    return _with_ratios(agg.select("user_id", *[n for n, _ in SERVICE_COUNT_COLUMNS], "total_events"))


def sessions_from_aggregates(agg: DataFrame) -> DataFrame:
    return agg.select("user_id", "total_watch_sec", "avg_session_sec", "num_sessions", "zapping_sessions")


def explore_from_aggregates(agg: DataFrame) -> DataFrame:
    return agg.select("user_id", "explore_events", "play_vod_cnt")


def funnels_from_aggregates(agg: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The VOD and channel funnel tables: users with any event of the service, and their step counts."""
    vod = agg.filter(F.col("vod") > 0).select("user_id", *[n for n, _ in VOD_FUNNEL])
    iptv = agg.filter(F.col("iptv") > 0).select("user_id", *[n for n, _ in IPTV_FUNNEL])
    return vod, iptv


FEATURE_COLUMNS: tuple[str, ...] = (
    "user_id", "vod", "iptv", "timeshift", "system", "other", "total_events", "vod_ratio", "iptv_ratio",
    "ts_ratio", "total_watch_sec", "avg_session_sec", "num_sessions", "zapping_sessions", "device_type",
    "days", "explore_events", "play_vod_cnt", "iptv_sessions", "zapping_ratio", "segment",
)


def user_features(paired: DataFrame, subscribers: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """The feature table: behaviour features with device_type and days of each subscriber row.

    A user with k subscriber rows gets k rows; a user without one gets one row with NULL attributes.
    The subscriber side grows with the data, so the join is left to the planner (broadcast only when
    Spark's size estimate allows it, otherwise a shuffle join that AQE can split when skewed).
    """
    return features_from_behavior(user_behavior(paired, rules), subscribers)


def features_from_behavior(behavior: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Join one-row-per-user behaviour features to every subscriber row of the user."""
    subs = subscribers.select("user_id", "device_type", "days")
    return behavior.join(subs, "user_id", "left").select(*FEATURE_COLUMNS)


def behavior_segment(paired: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """One behaviour segment per user of the event log."""
    return user_behavior(paired, rules).select("user_id", "segment")


def event_users(events: DataFrame) -> DataFrame:
    """Distinct user ids of the event log (NULL included as one value)."""
    return events.select("user_id").distinct()


def subscribers_without_events(subscribers: DataFrame, events: DataFrame) -> DataFrame:
    """Subscriber rows whose user_id never appears in the event log, labelled inactive_no_log."""
    return (
        subscribers.select("user_id", "device_type", "days")
        .join(event_users(events), "user_id", "left_anti")
        .withColumn("segment", F.lit(NO_LOG_SEGMENT))
    )


def segment_summary(features: DataFrame, no_log: DataFrame) -> DataFrame:
    """Rows per segment over the feature table and the no-log subscribers, largest first."""
    both = features.select("user_id", "segment").unionByName(no_log.select("user_id", "segment"))
    return (
        both.groupBy("segment").agg(F.count(F.lit(1)).alias("user_count"))
        .orderBy(F.col("user_count").desc(), F.col("segment").asc())
    )


def tenure_segment(subscribers: DataFrame, tenure: TenureRules = DEFAULT_TENURE) -> DataFrame:
    """Subscriber rows with customer_segment: new_user, mid_user or loyal_user (NULL days are loyal)."""
    return subscribers.withColumn("customer_segment", tenure.bucket(F.col("days")))


def tenure_segment_count(subscribers: DataFrame, tenure: TenureRules = DEFAULT_TENURE) -> DataFrame:
    """Distinct subscribers per tenure bucket."""
    return (
        tenure_segment(subscribers, tenure).groupBy("customer_segment")
        .agg(F.count_distinct("user_id").alias("number_of_customer"))
    )


def segment_by_tenure(
    subscribers: DataFrame, segments: DataFrame, tenure: TenureRules = DEFAULT_TENURE
) -> DataFrame:
    """Subscriber rows and distinct users per (behaviour segment, tenure bucket)."""
    seg = segments.select("user_id", F.col("segment").alias("_seg"))
    joined = tenure_segment(subscribers, tenure).join(seg, "user_id", "left")
    return (
        joined.withColumn("segment", F.coalesce(F.col("_seg"), F.lit(NO_LOG_SEGMENT)))
        .groupBy("segment", "customer_segment")
        .agg(F.count(F.lit(1)).alias("subscriber_rows"), F.count_distinct("user_id").alias("users"))
    )


def session_gaps(linked: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per box, gaps in seconds between consecutive events that both have a time: their number, an
    approximate median and 90th percentile (rank error at most 1/accuracy), and the exact maximum.

    ``linked`` carries next_ts (see events.next_event). The quantiles come from mergeable summaries,
    combined map-side, so a box with a very long log is never gathered into one task.
    """
    gap = (F.col("next_ts") - F.col("session_ts")).cast("bigint").cast("double")
    timed = linked.filter(F.col("session_ts").isNotNull() & F.col("next_ts").isNotNull()).select("user_id", gap.alias("gap"))
    agg = timed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap", [0.5, 0.9], accuracy).alias("_q"),
        F.max("gap").alias("max_gap_sec"),
    )
    return agg.select("user_id", "gaps", F.col("_q")[0].alias("median_gap_sec"), F.col("_q")[1].alias("p90_gap_sec"),
                      "max_gap_sec")


def usage_by_user(events: DataFrame) -> DataFrame:
    """Total reported play time per user."""
    return events.groupBy("user_id").agg(F.sum(F.coalesce("play_sec", F.lit(0.0))).alias("total_playing_time"))


def usage_by_app(events: DataFrame) -> DataFrame:
    """Play time and non-NULL event count per application name (NULL is its own group)."""
    return events.groupBy("app_name").agg(
        F.sum(F.coalesce("play_sec", F.lit(0.0))).alias("total_playing_time"),
        F.count("event").alias("num_events"),
    )


def user_event_counts(events: DataFrame) -> DataFrame:
    """Rows per (user, event name); a NULL name is its own value."""
    return events.groupBy("user_id", "event").agg(F.count(F.lit(1)).alias("event_count"))


def active_days(events: DataFrame) -> DataFrame:
    """Distinct calendar days with events per user (0 when all of a user's times are NULL)."""
    return events.groupBy("user_id").agg(F.count_distinct(day_of(F.col("session_ts"))).alias("active_days"))


def content_diversity(events: DataFrame) -> DataFrame:
    """Distinct non-NULL item ids per user over events of any kind."""
    return events.groupBy("user_id").agg(F.count_distinct("item_id").alias("unique_items_watched"))


def unsubscribed_viewers(events: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Boxes that send events but have no subscriber row, with their row count and time span.

    Events are reduced to one row per user before the anti-join, so the join never sees a hot key.
    """
    per_user = events.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("session_ts").alias("first_ts"),
        F.max("session_ts").alias("last_ts"),
    )
    return per_user.join(subscribers.select("user_id"), "user_id", "left_anti")


def usage_by_device_type(events: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Viewers, event rows and play time per subscriber device type.

    Events are pre-aggregated per user before joining the distinct (user, device type) pairs, so the
    shuffle carries one row per user instead of one per event.
    """
    per_user = events.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("play_sec").alias("p")
    )
    pairs = subscribers.select("user_id", "device_type").distinct()
    return (
        pairs.join(per_user, "user_id", "inner")
        .groupBy("device_type")
        .agg(
            F.count_distinct("user_id").alias("viewers"),
            F.sum("n").alias("num_events"),
            F.sum("p").alias("total_playing_time"),
        )
    )

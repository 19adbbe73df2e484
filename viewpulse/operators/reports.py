"""Summary reports over the enriched event log and the per-user tables.

Rates are rounded half away from zero on the exact quotient, computed in integer arithmetic so the
result does not depend on floating-point representation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.taxonomy import IPTV, OTHER, SYSTEM, TIMESHIFT, VOD
from viewpulse.functions.timeparts import day_of, month_of, year_of

# Service columns of the pivoted hour and weekday reports (Other has no column).
PIVOT_SERVICES: tuple[tuple[str, str], ...] = (("iptv", IPTV), ("system", SYSTEM), ("timeshift", TIMESHIFT), ("vod", VOD))

TOP_K = 10


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def rounded_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den for non-negative integers, rounded half up to ``digits`` decimals; NULL when den is 0.

    floor((2 * 10^digits * num + den) / (2 * den)) is the exactly rounded count of 10^-digits units.
    """
    scale = 10 ** digits
    n, d = num.cast("long"), den.cast("long")
    units = F.call_function("div", n * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(d > 0, units.cast("double") / F.lit(float(scale)))


def _pivot_counts() -> list[Column]:
    known = F.col("user_id").isNotNull()
    return [_count_if((F.col("service") == F.lit(s)) & known).alias(name) for name, s in PIVOT_SERVICES]


def events_by_hour_service(base: DataFrame) -> DataFrame:
    """Rows per (hour, service), NULL hour and the Other service included."""
    return base.groupBy("hour", "service").agg(F.count(F.lit(1)).alias("event_count"))


def events_by_key(base: DataFrame, key: str) -> DataFrame:
    """Rows with a known user per service column, for every value of key (NULL included)."""
    return base.groupBy(key).agg(*_pivot_counts())


def usage_by_key(base: DataFrame, key: str) -> DataFrame:
    """events_by_key without the NULL key, plus distinct known users of any service per key."""
    return (
        base.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*_pivot_counts(), F.count_distinct("user_id").alias("user_count"))
    )


def usage_by_user_and_time(base: DataFrame) -> DataFrame:
    """Rows per service column for each box and (year, month, weekday, hour): what the time reports need."""
    return base.groupBy("user_id", year_of(F.col("session_ts")).alias("year"), "month", "weekday", "hour").agg(*_pivot_counts())


def usage_by_item_and_user(events: DataFrame) -> DataFrame:
    """play_sec summed per item and box: what the item reports need."""
    return events.filter(_real_item()).groupBy("item_id", "user_id").agg(F.sum("play_sec").alias("play_sec"))


def _summed_pivots() -> list[Column]:
    return [F.sum(name).alias(name) for name, _ in PIVOT_SERVICES]


def summed_events_by_key(times: DataFrame, key: str) -> DataFrame:
    """events_by_key from the rows of usage_by_user_and_time."""
    return times.groupBy(key).agg(*_summed_pivots())


def summed_usage_by_key(times: DataFrame, key: str) -> DataFrame:
    """usage_by_key from the rows of usage_by_user_and_time."""
    return times.filter(F.col(key).isNotNull()).groupBy(key).agg(
        *_summed_pivots(), F.count_distinct("user_id").alias("user_count"))


def users_by_month(events: DataFrame) -> DataFrame:
    """Distinct known users per (year, month) of session time; NULL times form one group."""
    ts = F.col("session_ts")
    return (
        events.groupBy(year_of(ts).alias("year"), month_of(ts).alias("month"))
        .agg(F.count_distinct("user_id").alias("user_count"))
    )


def service_totals(events: DataFrame) -> DataFrame:
    """One row of event totals per service; all NULL on empty input."""
    svc = F.col("service")
    names = (("total_vod_events", VOD), ("total_iptv_events", IPTV), ("total_ts_events", TIMESHIFT),
             ("total_system_events", SYSTEM), ("total_other_events", OTHER))
    return events.agg(
        *[F.sum(F.when(svc == F.lit(s), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(n) for n, s in names]
    )


def service_totals_from_counts(counts: DataFrame) -> DataFrame:
    """service_totals from the per-box service counts."""
    names = (("total_vod_events", "vod"), ("total_iptv_events", "iptv"), ("total_ts_events", "timeshift"),
             ("total_system_events", "system"), ("total_other_events", "other"))
    return counts.agg(*[F.sum(column).alias(name) for name, column in names])


def avg_service_ratios(ratios: DataFrame) -> DataFrame:
    """Unweighted mean of each user's service shares, rounded half up to 3 decimals.

    The shares are summed as exact decimals of the count quotients, so rounding sees the true mean
    rather than a float approximation. Rounding to 15 decimals first restores means such as 1/16 that
    repeating shares (1/3) miss by their last digit.
    """
    out = []
    total = F.col("total_events").cast("decimal(20,0)")
    for col_name, count_col in (("avg_vod_ratio", "vod"), ("avg_iptv_ratio", "iptv"), ("avg_ts_ratio", "timeshift")):
        share = F.when(total > 0, F.col(count_col).cast("decimal(20,0)") / total).otherwise(F.lit(0).cast("decimal(20,0)"))
        # 13 integer digits hold the sum of shares over any realistic number of boxes.
        out.append(F.avg(share.cast("decimal(38,25)")).alias(col_name))
    avg = ratios.agg(*out)
    return avg.select(*[F.round(F.round(F.col(c), 15), 3).cast("double").alias(c) for c in avg.columns])


def conversion(funnel: DataFrame, steps: tuple[str, ...], rates: tuple[tuple[str, str, str], ...],
               users: tuple[str, ...], by: tuple[str, ...] = ()) -> DataFrame:
    """Users with a positive count at each step, and step-to-step rates rounded to 4 decimals;
    one row overall, or one row per value of the ``by`` columns."""
    counts = [_count_if(F.col(s) > 0).alias(u) for s, u in zip(steps, users)]
    counted = funnel.groupBy(*by).agg(*counts) if by else funnel.agg(*counts)
    return counted.select(
        *by, *users, *[rounded_ratio(F.col(num), F.col(den), 4).alias(name) for name, num, den in rates]
    )


def vod_conversion(vod_funnel: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return conversion(
        vod_funnel,
        ("enter_vod", "start_vod", "play_vod", "stop_vod"),
        (("enter_to_start", "users_start", "users_enter"), ("start_to_play", "users_play", "users_start"),
         ("play_to_stop", "users_stop", "users_play")),
        ("users_enter", "users_start", "users_play", "users_stop"),
        by,
    )


def vod_conversion_by_device_type(vod_funnel: DataFrame, subscribers: DataFrame) -> DataFrame:
    """VOD funnel conversion per subscriber device type.

    Each funnel user counts under every device type it has a subscriber row for (repeated rows
    once); users without a subscription drop out. The funnel has one row per user, so the join
    never meets a heavy key.
    """
    pairs = subscribers.select("user_id", "device_type").distinct()
    return vod_conversion(vod_funnel.join(pairs, "user_id", "inner"), by=("device_type",))


def iptv_conversion(iptv_funnel: DataFrame) -> DataFrame:
    return conversion(
        iptv_funnel,
        ("enter_iptv", "start_ch", "stop_ch"),
        (("enter_to_start", "users_start", "users_enter"), ("start_to_stop", "users_stop", "users_start")),
        ("users_enter", "users_start", "users_stop"),
    )


def _real_item() -> Column:
    item = F.col("item_id")
    return item.isNotNull() & (item != F.lit(""))


def top_k(df: DataFrame, value: str, k: int = TOP_K, key: str = "item_id", key_nulls_last: bool = False) -> DataFrame:
    """The k rows with the largest value, ties broken by key ascending (binary string order).

    orderBy + limit plans as a TakeOrderedAndProject: each partition keeps its own top k and only
    those rows reach the final merge, so no full sort of the groups happens.
    """
    key_order = F.col(key).asc_nulls_last() if key_nulls_last else F.col(key).asc()
    return df.orderBy(F.col(value).desc(), key_order).limit(k)


def top_items_by_playtime(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Items (non-NULL, non-empty ids) with the most summed play time."""
    per_item = events.filter(_real_item()).groupBy("item_id").agg(F.sum("play_sec").alias("total_playing"))
    return top_k(per_item, "total_playing", k)


def top_items_by_playtime_with_null(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """As top_items_by_playtime, but rows without an item compete as one NULL item."""
    item = F.when(_real_item(), F.col("item_id")).alias("item_id")
    per_item = events.groupBy(item).agg(F.sum("play_sec").alias("total_playing"))
    return top_k(per_item, "total_playing", k, key_nulls_last=True)


def top_items_by_users(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Items reached by the most distinct known users."""
    per_item = events.filter(_real_item()).groupBy("item_id").agg(F.count_distinct("user_id").alias("total_user"))
    return top_k(per_item, "total_user", k)


def top_channels_by_viewing(paired: DataFrame, k: int = TOP_K) -> DataFrame:
    """Channels with the most paired live viewing seconds."""
    per_item = (
        paired.filter(F.col("iptv_session_sec").isNotNull() & _real_item())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("iptv_session_sec").alias("channel_sec"))
    )
    return top_k(per_item, "channel_sec", k)


def top_channels_by_hour(paired: DataFrame, k: int = 5) -> DataFrame:
    """For each hour of day, the k channels with the most paired live viewing seconds.

    Pairs are first summed per (hour, channel), so the ranking window sees one row per channel and
    hour (at most the channel count per hour), never the events themselves. Ties go to the smaller
    channel id.
    """
    per_channel = (
        paired.filter(F.col("iptv_session_sec").isNotNull() & _real_item())
        .groupBy("hour", "item_id")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("iptv_session_sec").alias("channel_sec"))
    )
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.col("channel_sec").desc(), F.col("item_id").asc()))
    return per_channel.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "hour", "rank", "item_id", "pairs", "channel_sec"
    )


def zaps_by_hour(paired: DataFrame, zap_seconds: float = 60.0) -> DataFrame:
    """Channel pairs and zaps per hour of the start row, and the zap share."""
    agg = (
        paired.filter(F.col("iptv_session_sec").isNotNull())
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("iptv_pairs"),
            _count_if(F.col("iptv_session_sec") < F.lit(zap_seconds)).alias("zaps"),
        )
    )
    return agg.withColumn("zap_share", F.col("zaps") / F.col("iptv_pairs"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct known users and event rows per calendar day of session time."""
    return (
        events.filter(F.col("session_ts").isNotNull())
        .groupBy(day_of(F.col("session_ts")).alias("day"))
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def hourly_service_users(base: DataFrame) -> DataFrame:
    """Distinct known users and rows per (hour, service), for rows with a time."""
    return (
        base.filter(F.col("hour").isNotNull())
        .groupBy("hour", "service")
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def active_days_histogram(active_days: DataFrame) -> DataFrame:
    """Known users per number of active days, by active days ascending."""
    return (
        active_days.groupBy("active_days").agg(F.count("user_id").alias("user_count"))
        .orderBy(F.col("active_days").asc_nulls_last())
    )

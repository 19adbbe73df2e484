"""Behaviour and usage reports over the lake tables tv_events and subscribers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import approx, audience, churn, events as ev, quality, reports as rp, titles, users as us
from viewpulse.operators.joins import join_subscriber_events
from viewpulse.sources.tables import read_events, read_subscribers


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_events(spark, root)


def _subs(spark: SparkSession, root: str) -> DataFrame:
    return read_subscribers(spark, root)


def _base(spark: SparkSession, root: str) -> DataFrame:
    return ev.calendar_parts(_events(spark, root))


def _paired(spark: SparkSession, root: str) -> DataFrame:
    return ev.paired_sessions(_events(spark, root))


# Event enrichment and pairing.

def service_classify(spark: SparkSession, root: str) -> DataFrame:
    """Every event row with its service (VOD, IPTV, Timeshift, System or Other)."""
    return ev.service_classify(_events(spark, root))


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every event row with service, hour, weekday (Monday 0) and month: the base event table."""
    return _base(spark, root)


def next_event(spark: SparkSession, root: str) -> DataFrame:
    """Every event row with the event name and time of the same box's next event."""
    return ev.next_event(_events(spark, root))


def paired_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The paired event log: base columns, next event and the duration of each start/stop pair."""
    return _paired(spark, root)


def subscriber_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of subscribed users, one row per matching (subscriber row, event row) pair."""
    return join_subscriber_events(_subs(spark, root), _events(spark, root))


# Per-user tables.

def user_service_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per box: events per service and the total."""
    return us.user_service_counts(_events(spark, root))


def user_service_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per box: events per service, the total, and the VOD, IPTV and Timeshift shares."""
    return us.user_service_ratios(_events(spark, root))


def vod_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per box with any VOD event: counts of EnterVOD, StartVOD, PlayVOD and StopVOD."""
    return us.vod_funnel(_events(spark, root))


def iptv_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per box with any IPTV event: counts of EnterIPTV, StartChannel and StopChannel."""
    return us.iptv_funnel(_events(spark, root))


def explore_play(spark: SparkSession, root: str) -> DataFrame:
    """Per box: catalogue-exploring events and VOD plays."""
    return us.explore_play(_events(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per box: total, mean and count of session seconds, and channel zaps."""
    return us.user_sessions(_paired(spark, root))


def iptv_session_count(spark: SparkSession, root: str) -> DataFrame:
    """Per box: completed channel pairs."""
    return us.iptv_session_count(_paired(spark, root))


def zapping_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per box: channel pairs, zaps among them, and the zap share."""
    return us.zapping_ratio(_paired(spark, root))


def pair_only_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per box: session figures from completed pairs only, ignoring reported play time."""
    return us.pair_only_user_sessions(_paired(spark, root))


def user_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table: behaviour features and segment with each subscriber row's attributes."""
    return us.user_features(_paired(spark, root), _subs(spark, root))


def behavior_segment(spark: SparkSession, root: str) -> DataFrame:
    """One behaviour segment per box of the event log."""
    return us.behavior_segment(_paired(spark, root))


def subscribers_without_events(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber rows of boxes that sent no event, labelled inactive_no_log."""
    return us.subscribers_without_events(_subs(spark, root), _events(spark, root))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Boxes per behaviour segment, subscribers without events included, largest first."""
    events, subs = _events(spark, root), _subs(spark, root)
    features = us.user_features(ev.paired_sessions(events), subs)
    return us.segment_summary(features, us.subscribers_without_events(subs, events))


def segment_by_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber rows and distinct boxes per (behaviour segment, tenure bucket)."""
    return us.segment_by_tenure(_subs(spark, root), us.behavior_segment(_paired(spark, root)))


def tenure_segment(spark: SparkSession, root: str) -> DataFrame:
    """Every subscriber row with its tenure bucket."""
    return us.tenure_segment(_subs(spark, root))


def tenure_segment_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subscribers per tenure bucket."""
    return us.tenure_segment_count(_subs(spark, root))


def unsubscribed_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Boxes that send events without a subscription, with row count and time span."""
    return us.unsubscribed_viewers(_events(spark, root), _subs(spark, root))


def usage_by_device_type(spark: SparkSession, root: str) -> DataFrame:
    """Viewers, events and play time per subscriber device type."""
    return us.usage_by_device_type(_events(spark, root), _subs(spark, root))


def usage_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Total reported play time per box."""
    return us.usage_by_user(_events(spark, root))


def usage_by_app(spark: SparkSession, root: str) -> DataFrame:
    """Play time and event count per application name."""
    return us.usage_by_app(_events(spark, root))


def user_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (box, event name)."""
    return us.user_event_counts(_events(spark, root))


def active_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct calendar days with events per box."""
    return us.active_days(_events(spark, root))


def content_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct content items per box, browsing included."""
    return us.content_diversity(_events(spark, root))


# Summary reports.

def active_days_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Known boxes per number of active days."""
    return rp.active_days_histogram(us.active_days(_events(spark, root)))


def events_by_hour_service(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (hour, service), in long form."""
    return rp.events_by_hour_service(_base(spark, root))


def events_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a known box per hour, one column per main service."""
    return rp.events_by_key(_base(spark, root), "hour")


def events_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a known box per weekday, one column per main service."""
    return rp.events_by_key(_base(spark, root), "weekday")


def usage_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: rows per main service and distinct active boxes."""
    return rp.usage_by_key(_base(spark, root), "hour")


def usage_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Per weekday: rows per main service and distinct active boxes."""
    return rp.usage_by_key(_base(spark, root), "weekday")


def users_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active boxes per (year, month)."""
    return rp.users_by_month(_events(spark, root))


def service_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row of event totals per service."""
    return rp.service_totals(ev.service_classify(_events(spark, root)))


def avg_service_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean over boxes of each main service's share, to 3 decimals."""
    return rp.avg_service_ratios(us.user_service_counts(_events(spark, root)))


def vod_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Boxes reaching each VOD funnel step and step-to-step conversion."""
    return rp.vod_conversion(us.vod_funnel(_events(spark, root)))


def vod_conversion_by_device_type(spark: SparkSession, root: str) -> DataFrame:
    """VOD funnel conversion per subscriber device type."""
    return rp.vod_conversion_by_device_type(us.vod_funnel(_events(spark, root)), _subs(spark, root))


def iptv_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Boxes reaching each live-channel funnel step and step-to-step conversion."""
    return rp.iptv_conversion(us.iptv_funnel(_events(spark, root)))


def top_items_by_playtime(spark: SparkSession, root: str) -> DataFrame:
    """The ten items with the most reported play time."""
    return rp.top_items_by_playtime(_events(spark, root))


def top_items_by_playtime_with_null(spark: SparkSession, root: str) -> DataFrame:
    """The ten items with the most play time, rows without an item competing as NULL."""
    return rp.top_items_by_playtime_with_null(_events(spark, root))


def top_items_by_users(spark: SparkSession, root: str) -> DataFrame:
    """The ten items reached by the most distinct boxes."""
    return rp.top_items_by_users(_events(spark, root))


def top_channels_by_viewing(spark: SparkSession, root: str) -> DataFrame:
    """The ten channels with the most paired live viewing seconds."""
    return rp.top_channels_by_viewing(_paired(spark, root))


def top_channels_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """For each hour, the five channels with the most paired live viewing seconds."""
    return rp.top_channels_by_hour(_paired(spark, root))


def session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per box: number, approximate median and 90th percentile, and maximum of gaps between events."""
    return us.session_gaps(ev.next_event(_events(spark, root)))


def zaps_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Channel pairs, zaps and zap share per hour."""
    return rp.zaps_by_hour(_paired(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct known boxes and rows per calendar day."""
    return rp.daily_active_users(_events(spark, root))


def hourly_service_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct known boxes and rows per (hour, service)."""
    return rp.hourly_service_users(_base(spark, root))


# Approximate reports.

def approx_usage_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """usage_by_hour with sketched distinct-box counts, for very large logs."""
    return approx.approx_usage_by_key(_base(spark, root), "hour")


def approx_users_by_month(spark: SparkSession, root: str) -> DataFrame:
    """users_by_month with sketched distinct-box counts."""
    return approx.approx_users_by_month(_events(spark, root))


def approx_top_items_by_users(spark: SparkSession, root: str) -> DataFrame:
    """The ten items reached by the most boxes, by sketched distinct counts."""
    return approx.approx_top_items_by_users(_events(spark, root))


def session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Pair count and approximate median, 90th and 99th percentile of pair durations per service."""
    return approx.session_length_quantiles(_paired(spark, root))


# Data quality.

def unknown_event_names(spark: SparkSession, root: str) -> DataFrame:
    """Event names outside the taxonomy with rows, boxes and their closest taxonomy spelling."""
    return quality.unknown_event_names(_events(spark, root))


def box_activity_share(spark: SparkSession, root: str) -> DataFrame:
    """The twenty boxes sending the most rows, with their share of all rows."""
    return quality.box_activity_share(_events(spark, root))


def late_rows_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day and box, rows dated before the lake's span or in years that only a faulty clock gives."""
    return quality.late_rows_by_day(_events(spark, root))


# The audience over time.

def channel_concurrency_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct boxes that had each channel open, per clock hour: the live audience curve."""
    return audience.channel_concurrency_by_hour(_paired(spark, root))


def channel_switches(spark: SparkSession, root: str) -> DataFrame:
    """How often viewers went from one channel straight to another, to order the channel list."""
    return audience.channel_switches(_events(spark, root))


def peak_streams_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The most streams open at once, per day and service, to plan network capacity."""
    return audience.peak_streams_by_day(_paired(spark, root))


def viewing_sittings(spark: SparkSession, root: str) -> DataFrame:
    """Each box's sittings at the TV, with events, catalogue searches and plays."""
    return audience.viewing_sittings(_paired(spark, root))


# Titles and customers.

def related_titles(spark: SparkSession, root: str) -> DataFrame:
    """For each video title, the ten titles most often played by the same boxes."""
    return titles.related_titles(_events(spark, root))


def churn_scores(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2026, 5, 1)) -> DataFrame:
    """Each active box's likelihood of falling silent in the month from cutoff, and whether it did."""
    return churn.churn_scores(_events(spark, root), cutoff)

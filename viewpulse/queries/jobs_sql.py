"""Expected-result SQL (DuckDB dialect) for the sinks and jobs whose results SQL can state: a sink's
read-back equals the rows published, and a job's result lists the row count of each table."""

from viewpulse.queries import analytics_sql as A


def _counts(tables: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in tables
    )


LAKE_EVENTS_SQL = "SELECT user_id, app_name, log_id, event, item_id, play_sec, session_ts, millis FROM tv_events"

PUBLISHED_EVENT_COUNTS_SQL = A.USER_EVENT_COUNTS_SQL

PUBLISHED_UNSUBSCRIBED_VIEWERS_SQL = A.UNSUBSCRIBED_VIEWERS_SQL

REPLACED_ACTIVE_DAYS_SUMMARY_SQL = A.ACTIVE_DAYS_HISTOGRAM_SQL

BEHAVIOR_JOB_COUNTS_SQL = _counts([
    ("dw_base_svc", A.CALENDAR_PARTS_SQL),
    ("dw_user_service_cnt", A.USER_SERVICE_RATIOS_SQL),
    ("dw_vod_funnel_user", A.VOD_FUNNEL_SQL),
    ("dw_iptv_funnel_user", A.IPTV_FUNNEL_SQL),
    ("dw_paired_log", A.PAIRED_SESSIONS_SQL),
    ("dw_user_sessions", A.USER_SESSIONS_SQL),
    ("dw_explore_play", A.EXPLORE_PLAY_SQL),
    ("dw_features", A.USER_FEATURES_SQL),
    ("dw_inactive_hard", A.SUBSCRIBERS_WITHOUT_EVENTS_SQL),
])

USAGE_JOB_COUNTS_SQL = _counts([
    ("dw_usage_by_user", A.USAGE_BY_USER_SQL),
    ("dw_usage_by_device", A.USAGE_BY_APP_SQL),
    ("dw_user_segment_count", A.TENURE_SEGMENT_COUNT_SQL),
    ("dw_event_count", A.USER_EVENT_COUNTS_SQL),
    ("dw_active_days", A.ACTIVE_DAYS_SQL),
    ("dw_content_diversity", A.CONTENT_DIVERSITY_SQL),
])

SUMMARY_REFRESH_COUNTS_SQL = _counts([
    ("dw_active_days_summary", A.ACTIVE_DAYS_HISTOGRAM_SQL),
    ("dw_events_by_hour", A.EVENTS_BY_HOUR_SQL),
    ("dw_usage_by_hour", A.USAGE_BY_HOUR_SQL),
    ("dw_events_by_weekday", A.EVENTS_BY_WEEKDAY_SQL),
    ("dw_usage_by_weekday", A.USAGE_BY_WEEKDAY_SQL),
    ("dw_user_count_by_month", A.USERS_BY_MONTH_SQL),
    ("dw_top_items_by_playtime", A.TOP_ITEMS_BY_PLAYTIME_SQL),
    ("dw_top_items_by_userid", A.TOP_ITEMS_BY_USERS_SQL),
    ("dw_total_events_by_service", A.SERVICE_TOTALS_SQL),
    ("dw_avg_ratio_by_service", A.AVG_SERVICE_RATIOS_SQL),
    ("dw_vod_conv", A.VOD_CONVERSION_SQL),
    ("dw_iptv_conv", A.IPTV_CONVERSION_SQL),
    ("dw_user_segment_summary", A.SEGMENT_SUMMARY_SQL),
])

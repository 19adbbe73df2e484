"""Expected-result SQL (DuckDB dialect) for the streaming reports: once every row has arrived, each equals
the batch report over the whole table."""

from viewpulse.queries import analytics_sql as A

STREAMED_EVENTS_BY_HOUR_SERVICE_SQL = A.EVENTS_BY_HOUR_SERVICE_SQL

STREAMED_DAILY_ACTIVE_USERS_SQL = A.DAILY_ACTIVE_USERS_SQL

STREAMED_PAIRED_SESSIONS_SQL = f"""
WITH {A.PAIRED_CTE}
SELECT user_id, event, session_ts, millis, log_id, item_id, play_sec, next_event, next_ts,
       vod_session_sec, iptv_session_sec, ts_session_sec, session_sec
FROM paired"""

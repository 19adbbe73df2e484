"""Expected-result SQL (DuckDB dialect) for the analytics reports, over views named after the input tables.

Each constant states what one report returns, independently of the DataFrame code, and the tests
compare the two. Names are the reports' names with an _SQL suffix.
"""

# Service of an event name: the taxonomy written out in full.
SERVICE_CASE = """CASE
  WHEN event IN ('StartVOD', 'PlayVOD', 'StopVOD', 'PauseVOD', 'NextVOD', 'PreviousVOD', 'EnterVOD',
                 'EnterDetailVOD', 'EnterFolderVOD', 'EnterSearchVOD', 'SearchVOD', 'ChangeModule',
                 'RemoveFavorite', 'InsertFavorite') THEN 'VOD'
  WHEN event IN ('EnterIPTV', 'StartChannel', 'StopChannel', 'ShowChannelList', 'ExitChannelList',
                 'FavouriteChannelList', 'ShowEPG', 'ExitEPG', 'Show schedule', 'ExitSchedule', 'PiPSwitch',
                 'ExitPIP') THEN 'IPTV'
  WHEN event IN ('StartTimeshift', 'StopTimeshift') THEN 'Timeshift'
  WHEN event IN ('Standby', 'Turn on from Stanby', 'SetAlarm', 'GetDRMKeySuccessful', 'GetDRMKeyFailed') THEN 'System'
  ELSE 'Other' END"""

BASE_CTE = f"""base AS (
  SELECT user_id, app_name, log_id, event, item_id, play_sec, session_ts, millis,
         {SERVICE_CASE} AS service,
         CAST(hour(session_ts) AS INTEGER) AS hour,
         CAST(isodow(session_ts) - 1 AS INTEGER) AS weekday,
         CAST(month(session_ts) AS INTEGER) AS month
  FROM tv_events)"""

PAIRED_CTE = BASE_CTE + """,
nx AS (
  SELECT *, lead(event) OVER w AS next_event, lead(session_ts) OVER w AS next_ts
  FROM base
  WINDOW w AS (PARTITION BY user_id ORDER BY session_ts ASC NULLS FIRST, millis ASC NULLS FIRST,
               log_id ASC NULLS FIRST, event ASC NULLS FIRST, item_id ASC NULLS FIRST,
               play_sec ASC NULLS FIRST, app_name ASC NULLS FIRST)),
paired AS (
  SELECT *, coalesce(vod_session_sec, iptv_session_sec, ts_session_sec, play_sec) AS session_sec FROM (
    SELECT *,
      CASE WHEN event IN ('PlayVOD', 'StartVOD') AND next_event = 'StopVOD'
           THEN CAST(date_diff('second', session_ts, next_ts) AS DOUBLE) END AS vod_session_sec,
      CASE WHEN event = 'StartChannel' AND next_event = 'StopChannel'
           THEN CAST(date_diff('second', session_ts, next_ts) AS DOUBLE) END AS iptv_session_sec,
      CASE WHEN event = 'StartTimeshift' AND next_event = 'StopTimeshift'
           THEN CAST(date_diff('second', session_ts, next_ts) AS DOUBLE) END AS ts_session_sec
    FROM nx))"""

COUNTS_CTE = BASE_CTE + """,
counts AS (
  SELECT user_id,
    CAST(count(*) FILTER (WHERE service = 'VOD') AS BIGINT) AS vod,
    CAST(count(*) FILTER (WHERE service = 'IPTV') AS BIGINT) AS iptv,
    CAST(count(*) FILTER (WHERE service = 'Timeshift') AS BIGINT) AS timeshift,
    CAST(count(*) FILTER (WHERE service = 'System') AS BIGINT) AS system,
    CAST(count(*) FILTER (WHERE service = 'Other') AS BIGINT) AS other,
    CAST(count(*) AS BIGINT) AS total_events
  FROM base GROUP BY user_id),
ratios AS (
  SELECT *,
    CASE WHEN total_events > 0 THEN vod / total_events ELSE 0.0 END AS vod_ratio,
    CASE WHEN total_events > 0 THEN iptv / total_events ELSE 0.0 END AS iptv_ratio,
    CASE WHEN total_events > 0 THEN timeshift / total_events ELSE 0.0 END AS ts_ratio
  FROM counts)"""

FEATURES_CTE = PAIRED_CTE + """,
counts AS (
  SELECT user_id,
    CAST(count(*) FILTER (WHERE service = 'VOD') AS BIGINT) AS vod,
    CAST(count(*) FILTER (WHERE service = 'IPTV') AS BIGINT) AS iptv,
    CAST(count(*) FILTER (WHERE service = 'Timeshift') AS BIGINT) AS timeshift,
    CAST(count(*) FILTER (WHERE service = 'System') AS BIGINT) AS system,
    CAST(count(*) FILTER (WHERE service = 'Other') AS BIGINT) AS other,
    CAST(count(*) AS BIGINT) AS total_events
  FROM base GROUP BY user_id),
ratios AS (
  SELECT *,
    CASE WHEN total_events > 0 THEN vod / total_events ELSE 0.0 END AS vod_ratio,
    CASE WHEN total_events > 0 THEN iptv / total_events ELSE 0.0 END AS iptv_ratio,
    CASE WHEN total_events > 0 THEN timeshift / total_events ELSE 0.0 END AS ts_ratio
  FROM counts),
sess AS (
  SELECT user_id, sum(session_sec) AS total_watch_sec, avg(session_sec) AS avg_session_sec,
         CAST(count(session_sec) AS BIGINT) AS num_sessions,
         CAST(count(*) FILTER (WHERE iptv_session_sec < 60) AS BIGINT) AS zapping_sessions
  FROM paired GROUP BY user_id),
explore AS (
  SELECT user_id,
    CAST(count(*) FILTER (WHERE event IN ('EnterSearchVOD', 'EnterFolderVOD', 'SearchVOD', 'EnterDetailVOD')) AS BIGINT) AS explore_events,
    CAST(count(*) FILTER (WHERE event = 'PlayVOD') AS BIGINT) AS play_vod_cnt
  FROM base GROUP BY user_id),
chan AS (SELECT user_id, CAST(count(iptv_session_sec) AS BIGINT) AS iptv_sessions FROM paired GROUP BY user_id),
behavior AS (
  SELECT r.*,
    coalesce(s.total_watch_sec, 0.0) AS total_watch_sec, coalesce(s.avg_session_sec, 0.0) AS avg_session_sec,
    coalesce(s.num_sessions, 0) AS num_sessions, coalesce(s.zapping_sessions, 0) AS zapping_sessions,
    coalesce(e.explore_events, 0) AS explore_events, coalesce(e.play_vod_cnt, 0) AS play_vod_cnt,
    coalesce(c.iptv_sessions, 0) AS iptv_sessions
  FROM ratios r
  LEFT JOIN sess s ON r.user_id = s.user_id
  LEFT JOIN explore e ON r.user_id = e.user_id
  LEFT JOIN chan c ON r.user_id = c.user_id),
segmented AS (
  SELECT *, CASE
      WHEN vod_ratio >= 0.6 AND play_vod_cnt >= 10 THEN 'heavy_vod'
      WHEN iptv_ratio >= 0.6 AND iptv_sessions >= 10 THEN 'heavy_iptv'
      WHEN iptv_sessions >= 10 AND zapping_ratio >= 0.7 THEN 'zapper'
      WHEN explore_events >= 5 AND play_vod_cnt <= 5 THEN 'explorer'
      WHEN total_events < 5 THEN 'inactive'
      ELSE 'mixed' END AS segment
  FROM (SELECT *, CASE WHEN iptv_sessions > 0 THEN zapping_sessions / iptv_sessions ELSE 0.0 END AS zapping_ratio
        FROM behavior)),
features AS (
  SELECT g.user_id, vod, iptv, timeshift, system, other, total_events, vod_ratio, iptv_ratio, ts_ratio,
         total_watch_sec, avg_session_sec, num_sessions, zapping_sessions, u.device_type, u.days,
         explore_events, play_vod_cnt, iptv_sessions, zapping_ratio, segment
  FROM segmented g LEFT JOIN subscribers u ON g.user_id = u.user_id),
no_log AS (
  SELECT user_id, device_type, days, 'inactive_no_log' AS segment FROM subscribers s
  WHERE NOT EXISTS (SELECT 1 FROM tv_events e WHERE e.user_id = s.user_id))"""

SERVICE_CLASSIFY_SQL = f"""
SELECT user_id, app_name, log_id, event, item_id, play_sec, session_ts, millis, {SERVICE_CASE} AS service
FROM tv_events"""

CALENDAR_PARTS_SQL = f"WITH {BASE_CTE} SELECT * FROM base"

SUBSCRIBER_EVENTS_SQL = """
SELECT s.user_id, s.device_type, s.days, e.app_name, e.log_id, e.event, e.item_id, e.play_sec, e.session_ts, e.millis
FROM subscribers s JOIN tv_events e ON s.user_id = e.user_id"""

TENURE_CASE = """CASE WHEN days < 30 THEN 'new_user' WHEN days >= 30 AND days < 180 THEN 'mid_user' ELSE 'loyal_user' END"""

TENURE_SEGMENT_SQL = f"SELECT user_id, device_type, days, {TENURE_CASE} AS customer_segment FROM subscribers"

TENURE_SEGMENT_COUNT_SQL = f"""
SELECT {TENURE_CASE} AS customer_segment, CAST(count(DISTINCT user_id) AS BIGINT) AS number_of_customer
FROM subscribers GROUP BY 1"""

USER_EVENT_COUNTS_SQL = """
SELECT user_id, event, CAST(count(*) AS BIGINT) AS event_count FROM tv_events GROUP BY user_id, event"""

USAGE_BY_USER_SQL = """
SELECT user_id, sum(play_sec) AS total_playing_time FROM tv_events GROUP BY user_id"""

USAGE_BY_APP_SQL = """
SELECT app_name, sum(play_sec) AS total_playing_time, CAST(count(event) AS BIGINT) AS num_events
FROM tv_events GROUP BY app_name"""

ACTIVE_DAYS_SQL = """
SELECT user_id, CAST(count(DISTINCT CAST(session_ts AS DATE)) AS BIGINT) AS active_days FROM tv_events GROUP BY user_id"""

CONTENT_DIVERSITY_SQL = """
SELECT user_id, CAST(count(DISTINCT item_id) AS BIGINT) AS unique_items_watched FROM tv_events GROUP BY user_id"""

USER_SERVICE_COUNTS_SQL = f"WITH {COUNTS_CTE} SELECT * FROM counts"

USER_SERVICE_RATIOS_SQL = f"WITH {COUNTS_CTE} SELECT * FROM ratios"

VOD_FUNNEL_SQL = f"""
WITH {BASE_CTE}
SELECT user_id,
  CAST(count(*) FILTER (WHERE event = 'EnterVOD') AS BIGINT) AS enter_vod,
  CAST(count(*) FILTER (WHERE event = 'StartVOD') AS BIGINT) AS start_vod,
  CAST(count(*) FILTER (WHERE event = 'PlayVOD') AS BIGINT) AS play_vod,
  CAST(count(*) FILTER (WHERE event = 'StopVOD') AS BIGINT) AS stop_vod
FROM base WHERE service = 'VOD' GROUP BY user_id"""

IPTV_FUNNEL_SQL = f"""
WITH {BASE_CTE}
SELECT user_id,
  CAST(count(*) FILTER (WHERE event = 'EnterIPTV') AS BIGINT) AS enter_iptv,
  CAST(count(*) FILTER (WHERE event = 'StartChannel') AS BIGINT) AS start_ch,
  CAST(count(*) FILTER (WHERE event = 'StopChannel') AS BIGINT) AS stop_ch
FROM base WHERE service = 'IPTV' GROUP BY user_id"""

EXPLORE_PLAY_SQL = """
SELECT user_id,
  CAST(count(*) FILTER (WHERE event IN ('EnterSearchVOD', 'EnterFolderVOD', 'SearchVOD', 'EnterDetailVOD')) AS BIGINT) AS explore_events,
  CAST(count(*) FILTER (WHERE event = 'PlayVOD') AS BIGINT) AS play_vod_cnt
FROM tv_events GROUP BY user_id"""

NEXT_EVENT_SQL = """
SELECT user_id, app_name, log_id, event, item_id, play_sec, session_ts, millis,
       lead(event) OVER w AS next_event, lead(session_ts) OVER w AS next_ts
FROM tv_events
WINDOW w AS (PARTITION BY user_id ORDER BY session_ts ASC NULLS FIRST, millis ASC NULLS FIRST,
             log_id ASC NULLS FIRST, event ASC NULLS FIRST, item_id ASC NULLS FIRST,
             play_sec ASC NULLS FIRST, app_name ASC NULLS FIRST)"""

PAIRED_SESSIONS_SQL = f"WITH {PAIRED_CTE} SELECT * FROM paired"

USER_SESSIONS_SQL = f"""
WITH {PAIRED_CTE}
SELECT user_id, sum(session_sec) AS total_watch_sec, avg(session_sec) AS avg_session_sec,
       CAST(count(session_sec) AS BIGINT) AS num_sessions,
       CAST(count(*) FILTER (WHERE iptv_session_sec < 60) AS BIGINT) AS zapping_sessions
FROM paired GROUP BY user_id"""

IPTV_SESSION_COUNT_SQL = f"""
WITH {PAIRED_CTE}
SELECT user_id, CAST(count(iptv_session_sec) AS BIGINT) AS iptv_sessions FROM paired GROUP BY user_id"""

ZAPPING_RATIO_SQL = f"""
WITH {PAIRED_CTE}
SELECT user_id, iptv_sessions, zapping_sessions,
       CASE WHEN iptv_sessions > 0 THEN zapping_sessions / iptv_sessions ELSE 0.0 END AS zapping_ratio
FROM (SELECT user_id, CAST(count(iptv_session_sec) AS BIGINT) AS iptv_sessions,
             CAST(count(*) FILTER (WHERE iptv_session_sec < 60) AS BIGINT) AS zapping_sessions
      FROM paired GROUP BY user_id)"""

PAIR_ONLY_USER_SESSIONS_SQL = f"""
WITH {PAIRED_CTE}
SELECT user_id,
  CAST(count(coalesce(vod_session_sec, iptv_session_sec, ts_session_sec)) AS BIGINT) AS num_pairs,
  coalesce(sum(coalesce(vod_session_sec, iptv_session_sec, ts_session_sec)), 0.0) AS total_pair_sec,
  avg(coalesce(vod_session_sec, iptv_session_sec, ts_session_sec)) AS avg_pair_sec,
  CAST(count(*) FILTER (WHERE iptv_session_sec < 60) AS BIGINT) AS zapping_sessions
FROM paired GROUP BY user_id"""

USER_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

BEHAVIOR_SEGMENT_SQL = f"WITH {FEATURES_CTE} SELECT user_id, segment FROM segmented"

SUBSCRIBERS_WITHOUT_EVENTS_SQL = """
SELECT user_id, device_type, days, 'inactive_no_log' AS segment FROM subscribers s
WHERE NOT EXISTS (SELECT 1 FROM tv_events e WHERE e.user_id = s.user_id)"""

SEGMENT_SUMMARY_SQL = f"""
WITH {FEATURES_CTE}
SELECT segment, CAST(count(*) AS BIGINT) AS user_count
FROM (SELECT user_id, segment FROM features UNION ALL SELECT user_id, segment FROM no_log)
GROUP BY segment ORDER BY user_count DESC, segment"""

SEGMENT_BY_TENURE_SQL = f"""
WITH {FEATURES_CTE}
SELECT coalesce(g.segment, 'inactive_no_log') AS segment,
       CASE WHEN s.days < 30 THEN 'new_user' WHEN s.days >= 30 AND s.days < 180 THEN 'mid_user' ELSE 'loyal_user' END AS customer_segment,
       CAST(count(*) AS BIGINT) AS subscriber_rows, CAST(count(DISTINCT s.user_id) AS BIGINT) AS users
FROM subscribers s LEFT JOIN segmented g ON s.user_id = g.user_id
GROUP BY 1, 2"""

UNSUBSCRIBED_VIEWERS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS event_count, min(session_ts) AS first_ts, max(session_ts) AS last_ts
FROM tv_events e
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.user_id = e.user_id)
GROUP BY user_id"""

USAGE_BY_DEVICE_TYPE_SQL = """
SELECT p.device_type, CAST(count(DISTINCT e.user_id) AS BIGINT) AS viewers, CAST(count(*) AS BIGINT) AS num_events,
       sum(e.play_sec) AS total_playing_time
FROM (SELECT DISTINCT user_id, device_type FROM subscribers) p JOIN tv_events e ON p.user_id = e.user_id
GROUP BY p.device_type"""

TOP_CHANNELS_BY_VIEWING_SQL = f"""
WITH {PAIRED_CTE}
SELECT item_id, CAST(count(*) AS BIGINT) AS pairs, sum(iptv_session_sec) AS channel_sec
FROM paired WHERE iptv_session_sec IS NOT NULL AND item_id IS NOT NULL AND item_id <> ''
GROUP BY item_id ORDER BY channel_sec DESC, item_id LIMIT 10"""

ZAPS_BY_HOUR_SQL = f"""
WITH {PAIRED_CTE}
SELECT hour, iptv_pairs, zaps, zaps / iptv_pairs AS zap_share
FROM (SELECT hour, CAST(count(*) AS BIGINT) AS iptv_pairs,
             CAST(count(*) FILTER (WHERE iptv_session_sec < 60) AS BIGINT) AS zaps
      FROM paired WHERE iptv_session_sec IS NOT NULL GROUP BY hour)"""

ACTIVE_DAYS_HISTOGRAM_SQL = """
SELECT active_days, CAST(count(user_id) AS BIGINT) AS user_count
FROM (SELECT user_id, CAST(count(DISTINCT CAST(session_ts AS DATE)) AS BIGINT) AS active_days FROM tv_events GROUP BY user_id)
GROUP BY active_days ORDER BY active_days"""

EVENTS_BY_HOUR_SERVICE_SQL = f"""
WITH {BASE_CTE}
SELECT hour, service, CAST(count(*) AS BIGINT) AS event_count FROM base GROUP BY hour, service"""

_PIVOT = """
  CAST(count(*) FILTER (WHERE service = 'IPTV' AND user_id IS NOT NULL) AS BIGINT) AS iptv,
  CAST(count(*) FILTER (WHERE service = 'System' AND user_id IS NOT NULL) AS BIGINT) AS system,
  CAST(count(*) FILTER (WHERE service = 'Timeshift' AND user_id IS NOT NULL) AS BIGINT) AS timeshift,
  CAST(count(*) FILTER (WHERE service = 'VOD' AND user_id IS NOT NULL) AS BIGINT) AS vod"""

EVENTS_BY_HOUR_SQL = f"WITH {BASE_CTE} SELECT hour, {_PIVOT} FROM base GROUP BY hour"

EVENTS_BY_WEEKDAY_SQL = f"WITH {BASE_CTE} SELECT weekday, {_PIVOT} FROM base GROUP BY weekday"

USAGE_BY_HOUR_SQL = f"""
WITH {BASE_CTE}
SELECT hour, {_PIVOT}, CAST(count(DISTINCT user_id) AS BIGINT) AS user_count
FROM base WHERE hour IS NOT NULL GROUP BY hour"""

USAGE_BY_WEEKDAY_SQL = f"""
WITH {BASE_CTE}
SELECT weekday, {_PIVOT}, CAST(count(DISTINCT user_id) AS BIGINT) AS user_count
FROM base WHERE weekday IS NOT NULL GROUP BY weekday"""

USERS_BY_MONTH_SQL = """
SELECT CAST(year(session_ts) AS INTEGER) AS year, CAST(month(session_ts) AS INTEGER) AS month,
       CAST(count(DISTINCT user_id) AS BIGINT) AS user_count
FROM tv_events GROUP BY 1, 2"""

SERVICE_TOTALS_SQL = f"""
WITH {BASE_CTE}
SELECT CAST(sum(CASE WHEN service = 'VOD' THEN 1 ELSE 0 END) AS BIGINT) AS total_vod_events,
       CAST(sum(CASE WHEN service = 'IPTV' THEN 1 ELSE 0 END) AS BIGINT) AS total_iptv_events,
       CAST(sum(CASE WHEN service = 'Timeshift' THEN 1 ELSE 0 END) AS BIGINT) AS total_ts_events,
       CAST(sum(CASE WHEN service = 'System' THEN 1 ELSE 0 END) AS BIGINT) AS total_system_events,
       CAST(sum(CASE WHEN service = 'Other' THEN 1 ELSE 0 END) AS BIGINT) AS total_other_events
FROM base"""

AVG_SERVICE_RATIOS_SQL = f"""
WITH {COUNTS_CTE}
SELECT round(avg(vod_ratio), 3) AS avg_vod_ratio, round(avg(iptv_ratio), 3) AS avg_iptv_ratio,
       round(avg(ts_ratio), 3) AS avg_ts_ratio
FROM ratios"""

# Half-up rounding of n / d to 4 decimals in integer arithmetic: floor((20000 n + d) / (2 d)) / 10000.
VOD_CONVERSION_SQL = f"""
WITH f AS ({VOD_FUNNEL_SQL}),
u AS (SELECT CAST(count(*) FILTER (WHERE enter_vod > 0) AS BIGINT) AS users_enter,
             CAST(count(*) FILTER (WHERE start_vod > 0) AS BIGINT) AS users_start,
             CAST(count(*) FILTER (WHERE play_vod > 0) AS BIGINT) AS users_play,
             CAST(count(*) FILTER (WHERE stop_vod > 0) AS BIGINT) AS users_stop FROM f)
SELECT users_enter, users_start, users_play, users_stop,
  CASE WHEN users_enter > 0 THEN ((20000 * users_start + users_enter) // (2 * users_enter)) / 10000.0 END AS enter_to_start,
  CASE WHEN users_start > 0 THEN ((20000 * users_play + users_start) // (2 * users_start)) / 10000.0 END AS start_to_play,
  CASE WHEN users_play > 0 THEN ((20000 * users_stop + users_play) // (2 * users_play)) / 10000.0 END AS play_to_stop
FROM u"""

IPTV_CONVERSION_SQL = f"""
WITH f AS ({IPTV_FUNNEL_SQL}),
u AS (SELECT CAST(count(*) FILTER (WHERE enter_iptv > 0) AS BIGINT) AS users_enter,
             CAST(count(*) FILTER (WHERE start_ch > 0) AS BIGINT) AS users_start,
             CAST(count(*) FILTER (WHERE stop_ch > 0) AS BIGINT) AS users_stop FROM f)
SELECT users_enter, users_start, users_stop,
  CASE WHEN users_enter > 0 THEN ((20000 * users_start + users_enter) // (2 * users_enter)) / 10000.0 END AS enter_to_start,
  CASE WHEN users_start > 0 THEN ((20000 * users_stop + users_start) // (2 * users_start)) / 10000.0 END AS start_to_stop
FROM u"""

TOP_ITEMS_BY_PLAYTIME_SQL = """
SELECT item_id, sum(play_sec) AS total_playing FROM tv_events
WHERE item_id IS NOT NULL AND item_id <> ''
GROUP BY item_id ORDER BY total_playing DESC, item_id LIMIT 10"""

TOP_ITEMS_BY_PLAYTIME_WITH_NULL_SQL = """
SELECT nullif(item_id, '') AS item_id, sum(play_sec) AS total_playing FROM tv_events
GROUP BY 1 ORDER BY total_playing DESC, item_id ASC NULLS LAST LIMIT 10"""

TOP_ITEMS_BY_USERS_SQL = """
SELECT item_id, CAST(count(DISTINCT user_id) AS BIGINT) AS total_user FROM tv_events
WHERE item_id IS NOT NULL AND item_id <> ''
GROUP BY item_id ORDER BY total_user DESC, item_id LIMIT 10"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(session_ts AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS events
FROM tv_events WHERE session_ts IS NOT NULL GROUP BY 1"""

HOURLY_SERVICE_USERS_SQL = f"""
WITH {BASE_CTE}
SELECT hour, service, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS events
FROM base WHERE hour IS NOT NULL GROUP BY hour, service"""

UNKNOWN_EVENT_NAMES_SQL = f"""
WITH {BASE_CTE},
names(name) AS (VALUES ('StartVOD'), ('PlayVOD'), ('StopVOD'), ('PauseVOD'), ('NextVOD'), ('PreviousVOD'),
  ('EnterVOD'), ('EnterDetailVOD'), ('EnterFolderVOD'), ('EnterSearchVOD'), ('SearchVOD'), ('ChangeModule'),
  ('RemoveFavorite'), ('InsertFavorite'), ('EnterIPTV'), ('StartChannel'), ('StopChannel'), ('ShowChannelList'),
  ('ExitChannelList'), ('FavouriteChannelList'), ('ShowEPG'), ('ExitEPG'), ('Show schedule'), ('ExitSchedule'),
  ('PiPSwitch'), ('ExitPIP'), ('StartTimeshift'), ('StopTimeshift'), ('Standby'), ('Turn on from Stanby'),
  ('SetAlarm'), ('GetDRMKeySuccessful'), ('GetDRMKeyFailed')),
unknown AS (
  SELECT event, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS boxes
  FROM base WHERE service = 'Other' GROUP BY event)
SELECT u.event, u.rows, u.boxes, n.name AS taxonomy_match
FROM unknown u LEFT JOIN names n ON lower(trim(u.event, ' ')) = lower(n.name)"""

BOX_ACTIVITY_SHARE_SQL = """
SELECT user_id, events, events / (SELECT count(*) FROM tv_events) AS event_share, first_ts, last_ts
FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS events, min(session_ts) AS first_ts, max(session_ts) AS last_ts
      FROM tv_events GROUP BY user_id)
ORDER BY events DESC, user_id ASC NULLS LAST LIMIT 20"""

TOP_CHANNELS_BY_HOUR_SQL = f"""
WITH {PAIRED_CTE},
per_channel AS (
  SELECT hour, item_id, CAST(count(*) AS BIGINT) AS pairs, sum(iptv_session_sec) AS channel_sec
  FROM paired WHERE iptv_session_sec IS NOT NULL AND item_id IS NOT NULL AND item_id <> ''
  GROUP BY hour, item_id)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY channel_sec DESC, item_id) AS INTEGER) AS rank,
       item_id, pairs, channel_sec
FROM per_channel
QUALIFY rank <= 5"""

VOD_CONVERSION_BY_DEVICE_TYPE_SQL = f"""
WITH f AS ({VOD_FUNNEL_SQL}),
p AS (SELECT DISTINCT user_id, device_type FROM subscribers),
u AS (SELECT p.device_type,
             CAST(count(*) FILTER (WHERE enter_vod > 0) AS BIGINT) AS users_enter,
             CAST(count(*) FILTER (WHERE start_vod > 0) AS BIGINT) AS users_start,
             CAST(count(*) FILTER (WHERE play_vod > 0) AS BIGINT) AS users_play,
             CAST(count(*) FILTER (WHERE stop_vod > 0) AS BIGINT) AS users_stop
      FROM f JOIN p ON f.user_id = p.user_id GROUP BY p.device_type)
SELECT device_type, users_enter, users_start, users_play, users_stop,
  CASE WHEN users_enter > 0 THEN ((20000 * users_start + users_enter) // (2 * users_enter)) / 10000.0 END AS enter_to_start,
  CASE WHEN users_start > 0 THEN ((20000 * users_play + users_start) // (2 * users_start)) / 10000.0 END AS start_to_play,
  CASE WHEN users_play > 0 THEN ((20000 * users_stop + users_play) // (2 * users_play)) / 10000.0 END AS play_to_stop
FROM u"""

LATE_ROWS_BY_DAY_SQL = """
SELECT CAST(session_ts AS DATE) AS day, user_id,
       CAST(count(*) FILTER (WHERE year(session_ts) = 2026) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE year(session_ts) <> 2026) AS BIGINT) AS clock_fault_rows
FROM tv_events WHERE year(session_ts) <> 2026 OR session_ts < TIMESTAMP '2026-03-01'
GROUP BY 1, 2"""

CHANNEL_CONCURRENCY_BY_HOUR_SQL = f"""
WITH {PAIRED_CTE},
hours AS (
  SELECT item_id, user_id, unnest(generate_series(
    date_trunc('hour', session_ts), greatest(session_ts, next_ts - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
  FROM paired
  WHERE iptv_session_sec IS NOT NULL AND user_id IS NOT NULL AND item_id <> ''
    AND year(session_ts) = 2026 AND year(next_ts) = 2026)
SELECT item_id, hour_start, CAST(count(DISTINCT user_id) AS BIGINT) AS boxes FROM hours GROUP BY 1, 2"""

CHANNEL_SWITCHES_SQL = """
WITH nx AS (
  SELECT *, lead(event) OVER w AS next_event, lead(session_ts) OVER w AS next_ts, lead(item_id) OVER w AS next_item
  FROM tv_events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY session_ts ASC NULLS FIRST, millis ASC NULLS FIRST,
               log_id ASC NULLS FIRST, event ASC NULLS FIRST, item_id ASC NULLS FIRST,
               play_sec ASC NULLS FIRST, app_name ASC NULLS FIRST))
SELECT item_id AS from_item_id, next_item AS to_item_id, CAST(count(*) AS BIGINT) AS switches,
       CAST(count(DISTINCT user_id) AS BIGINT) AS boxes
FROM nx
WHERE event = 'StopChannel' AND next_event = 'StartChannel' AND session_ts IS NOT NULL AND next_ts IS NOT NULL
  AND item_id <> '' AND next_item <> '' AND item_id <> next_item
GROUP BY 1, 2"""

PEAK_STREAMS_BY_DAY_SQL = f"""
WITH {PAIRED_CTE},
streams AS (
  SELECT CASE WHEN vod_session_sec IS NOT NULL THEN 'VOD' WHEN iptv_session_sec IS NOT NULL THEN 'IPTV' ELSE 'Timeshift' END AS service,
         session_ts AS a, next_ts AS b
  FROM paired
  WHERE coalesce(vod_session_sec, iptv_session_sec, ts_session_sec) IS NOT NULL AND user_id IS NOT NULL
    AND year(session_ts) = 2026 AND year(next_ts) = 2026 AND next_ts > session_ts),
moments AS (
  SELECT service, a AS t FROM streams
  UNION SELECT service, unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM streams),
counts AS (
  SELECT m.service, m.t, count(*) AS n FROM moments m JOIN streams s ON s.service = m.service AND s.a <= m.t AND m.t < s.b GROUP BY 1, 2)
SELECT CAST(t AS DATE) AS day, service, CAST(n AS BIGINT) AS peak_streams, t AS peak_ts
FROM counts QUALIFY row_number() OVER (PARTITION BY CAST(t AS DATE), service ORDER BY n DESC, t) = 1"""

VIEWING_SITTINGS_SQL = f"""
WITH {PAIRED_CTE},
taken AS (SELECT * FROM paired WHERE user_id IS NOT NULL AND year(session_ts) = 2026),
gaps AS (
  SELECT *, session_ts >= lag(session_ts) OVER w + INTERVAL 30 MINUTE
            AND lag(coalesce(vod_session_sec, iptv_session_sec, ts_session_sec)) OVER w IS NULL AS fresh
  FROM taken
  WINDOW w AS (PARTITION BY user_id ORDER BY session_ts, millis ASC NULLS FIRST, log_id ASC NULLS FIRST, event ASC NULLS FIRST,
               item_id ASC NULLS FIRST, play_sec ASC NULLS FIRST, app_name ASC NULLS FIRST)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY user_id ORDER BY session_ts) AS sitting FROM gaps)
SELECT user_id, min(session_ts) AS start_ts, max(session_ts) AS end_ts, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event IN ('EnterSearchVOD', 'EnterFolderVOD', 'SearchVOD', 'EnterDetailVOD')) AS BIGINT) AS explore_events,
       CAST(count(*) FILTER (WHERE event IN ('PlayVOD', 'StartVOD', 'StartChannel', 'StartTimeshift')) AS BIGINT) AS plays
FROM numbered GROUP BY user_id, sitting"""

RELATED_TITLES_SQL = """
WITH plays AS (SELECT DISTINCT user_id, item_id FROM tv_events
               WHERE event IN ('PlayVOD', 'StartVOD') AND user_id IS NOT NULL AND item_id <> ''),
audience AS (SELECT item_id, count(*) AS boxes FROM plays GROUP BY 1),
shared AS (SELECT a.item_id, b.item_id AS related_item_id, count(*) AS shared_boxes
           FROM plays a JOIN plays b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2)
SELECT s.item_id, s.related_item_id,
       CAST(row_number() OVER (PARTITION BY s.item_id ORDER BY shared_boxes DESC, boxes, s.related_item_id) AS INTEGER) AS position,
       CAST(shared_boxes AS BIGINT) AS shared_boxes
FROM shared s JOIN audience a ON a.item_id = s.related_item_id
QUALIFY position <= 10"""

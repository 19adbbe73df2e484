"""Expected-result SQL (DuckDB dialect) for the landing-file reports that SQL can state exactly."""

LOG_FILE_SCAN_SQL = """
SELECT file_name, line_no, line FROM log_lines
WHERE starts_with(file_name, 'log') AND NOT contains(file_name, '/')"""

SUBSCRIBER_FILE_SCAN_SQL = r"""
WITH parts AS (
  SELECT line_no, string_split(replace(line, '\t', chr(9)), chr(9)) AS f FROM subscriber_lines),
fields AS (
  SELECT line_no, f[1] AS device_id,
         regexp_replace(f[2], '^[\s[:cntrl:]]+|[\s[:cntrl:]]+$', '', 'g') AS days_text
  FROM parts)
SELECT line_no, device_id,
       CASE WHEN regexp_full_match(days_text, '[+-]?[0-9]+') THEN TRY_CAST(days_text AS INTEGER) END AS days
FROM fields"""

CLEAN_SUBSCRIBERS_SQL = f"""
SELECT substr(device_id, 5, 12) AS user_id, substr(device_id, 1, 4) AS device_type, days
FROM ({SUBSCRIBER_FILE_SCAN_SQL}) WHERE length(device_id) = 16"""

RESENT_LOG_FILES_SQL = """
WITH files AS (
  SELECT file_name, min(file_mtime) AS landed, list([CAST(line_no AS VARCHAR), line] ORDER BY line_no, line) AS content
  FROM log_lines WHERE starts_with(file_name, 'log') AND NOT contains(file_name, '/') GROUP BY file_name),
ranked AS (
  SELECT file_name, CAST(len(content) AS BIGINT) AS line_count, first(file_name) OVER (PARTITION BY content ORDER BY landed, file_name) AS original_file
  FROM files)
SELECT file_name, original_file, line_count FROM ranked WHERE file_name <> original_file"""

SUBSCRIBER_SNAPSHOT_MERGE_SQL = f"""
WITH snapshot AS (SELECT user_id, device_type, max(days) AS days FROM ({CLEAN_SUBSCRIBERS_SQL}) GROUP BY ALL),
listed AS (SELECT user_id, device_type, max(days) AS days FROM subscribers GROUP BY ALL)
SELECT coalesce(s.user_id, l.user_id) AS user_id, coalesce(s.device_type, l.device_type) AS device_type,
       CASE WHEN s.user_id IS NULL THEN l.days ELSE s.days END AS days,
       CASE WHEN s.user_id IS NULL THEN 'removed' WHEN l.user_id IS NULL THEN 'added' ELSE 'kept' END AS change
FROM snapshot s FULL JOIN listed l ON s.user_id = l.user_id AND s.device_type = l.device_type"""

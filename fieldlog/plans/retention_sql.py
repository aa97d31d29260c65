"""Reference SQL (DuckDB dialect) stating what the retention queries return,
with the default run time 2025-04-01 00:00 (US/Eastern wall time)."""

_TAGS = r"""
WITH ids AS (
  SELECT DISTINCT CAST(archive_series_id AS VARCHAR) AS o FROM series
  WHERE archive_series_id IS NOT NULL AND archive_series_id <> 0
),
tagged AS (
  SELECT e.*,
    CASE
      WHEN coalesce(user_name = 'svc_api_loader', false) THEN 1
      WHEN coalesce(event_type = 'Automated Processing' AND user_name = 'SYSTEM@ARCHIVE' AND origin IN (SELECT o FROM ids), false) THEN 2
      WHEN coalesce(task_name = 'Default.RESTFul_SyncJob' AND event_time < TIMESTAMP '2025-03-18 00:00:00', false) THEN 3
      WHEN coalesce(task_name = 'Default.USGSOGC_SyncJob' AND event_time < TIMESTAMP '2025-03-18 00:00:00', false) THEN 4
      WHEN coalesce(task_name = 'Default.USGSWaterServices_SyncJob' AND event_time < TIMESTAMP '2025-03-18 00:00:00', false) THEN 5
      WHEN coalesce(task_name = 'Default.EventLogCleanup' AND event_time < TIMESTAMP '2025-03-18 00:00:00', false) THEN 6
      WHEN coalesce(task_name = 'Default.OutgoingNotificationCleanup' AND event_time < TIMESTAMP '2025-03-18 00:00:00', false) THEN 7
      WHEN coalesce(event_type = 'INFO' AND task_name LIKE 'Notification.%.Ruleset.%' AND event_time < TIMESTAMP '2025-03-31 18:00:00', false) THEN 8
      WHEN coalesce(event_type = 'Notification Event' AND event_time < TIMESTAMP '2025-03-29 00:00:00', false) THEN 9
      WHEN coalesce(message = '0 data points were appended.' AND event_time < TIMESTAMP '2025-03-29 00:00:00', false) THEN 10
      WHEN coalesce(message = 'No data points have been appended.' AND event_time < TIMESTAMP '2025-03-29 00:00:00', false) THEN 11
      WHEN coalesce(event_type = 'Automated Processing' AND user_name = 'SYSTEM@ARCHIVE' AND event_time < TIMESTAMP '2025-01-01 00:00:00', false) THEN 12
    END AS rule
  FROM event_log e
)"""

APPLY_RETENTION = _TAGS + "\nSELECT event_id, event_time, rule FROM tagged"

RETAINED_EVENT_LOG = _TAGS + """
SELECT event_id, event_time, user_name, event_type, origin, task_name, message FROM tagged WHERE rule IS NULL"""

RETENTION_SUMMARY = _TAGS + """
SELECT 'before' AS line, count(*) AS n FROM tagged
UNION ALL SELECT 'after', count(*) FROM tagged WHERE rule IS NULL
UNION ALL SELECT 'rule_' || r, (SELECT count(*) FROM tagged WHERE rule = r) FROM range(1, 13) t(r)
UNION ALL SELECT 'rule_2:' || origin, count(*) FROM tagged WHERE rule = 2 GROUP BY origin"""

EVENT_LOG_DAILY_RULES = _TAGS + """
SELECT CAST(event_time AS DATE) AS day, rule, count(*) AS n FROM tagged GROUP BY 1, 2"""

EXPIRE_BY_USER = "SELECT event_id, event_time, user_name FROM event_log WHERE user_name = 'svc_api_loader'"

EXPIRE_STREAMED_SERIES_EVENTS = """
SELECT event_id, event_time, origin FROM event_log
WHERE event_type = 'Automated Processing' AND user_name = 'SYSTEM@ARCHIVE'
  AND origin IN (SELECT CAST(archive_series_id AS VARCHAR) FROM series WHERE archive_series_id IS NOT NULL AND archive_series_id <> 0)"""

EXPIRE_TASK_EVENTS = """
SELECT event_id, event_time, task_name,
  CASE task_name WHEN 'Default.RESTFul_SyncJob' THEN 3 WHEN 'Default.USGSOGC_SyncJob' THEN 4
    WHEN 'Default.USGSWaterServices_SyncJob' THEN 5 WHEN 'Default.EventLogCleanup' THEN 6 ELSE 7 END AS rule
FROM event_log
WHERE task_name IN ('Default.RESTFul_SyncJob', 'Default.USGSOGC_SyncJob', 'Default.USGSWaterServices_SyncJob',
                    'Default.EventLogCleanup', 'Default.OutgoingNotificationCleanup')
  AND event_time < TIMESTAMP '2025-03-18 00:00:00'"""

EXPIRE_NOTIFICATIONS = """
SELECT event_id, event_time,
  CASE WHEN event_type = 'INFO' AND task_name LIKE 'Notification.%.Ruleset.%' AND event_time < TIMESTAMP '2025-03-31 18:00:00' THEN 8 ELSE 9 END AS rule
FROM event_log
WHERE (event_type = 'INFO' AND task_name LIKE 'Notification.%.Ruleset.%' AND event_time < TIMESTAMP '2025-03-31 18:00:00')
   OR (event_type = 'Notification Event' AND event_time < TIMESTAMP '2025-03-29 00:00:00')"""

EXPIRE_EMPTY_APPENDS = """
SELECT event_id, event_time, CASE WHEN message = '0 data points were appended.' THEN 10 ELSE 11 END AS rule
FROM event_log
WHERE message IN ('0 data points were appended.', 'No data points have been appended.')
  AND event_time < TIMESTAMP '2025-03-29 00:00:00'"""

EXPIRE_PROCESSING_EVENTS = """
SELECT event_id, event_time, origin FROM event_log
WHERE event_type = 'Automated Processing' AND user_name = 'SYSTEM@ARCHIVE' AND event_time < TIMESTAMP '2025-01-01 00:00:00'"""

"""Reference SQL (DuckDB dialect) stating what the archive and portal
payload queries return with the extraction defaults."""

from fieldlog.plans.extraction_sql import _READINGS, _SERIES_CLOCK, _WINDOWS, _with

_OBS = """,
obs AS (SELECT * FROM counted WHERE n_values > 0)"""

_ZONES = """,
zones AS (
  SELECT p.archive_series_id, p.location_id,
         (a.archive_series_id IS NOT NULL AND l.location_id IS NOT NULL AND (p.location_id = 0 OR a.location_id = p.location_id)) AS resolved,
         round_even(l.utc_offset_hours, 0) AS off
  FROM (SELECT DISTINCT archive_series_id, location_id FROM windows) p
  LEFT JOIN archive_series a ON p.archive_series_id = a.archive_series_id
  LEFT JOIN locations l ON a.location_id = l.location_id
),
localized AS (
  SELECT o.*, o.ts + to_hours(CAST(z.off AS BIGINT)) AS local_ts
  FROM obs o JOIN zones z ON o.archive_series_id = z.archive_series_id AND o.location_id = z.location_id
  WHERE z.resolved
),
lines AS (
  SELECT *, strftime(local_ts, '%Y-%m-%d %H:%M:%S') || ',' || coalesce(CAST(value AS VARCHAR), '') || ',,,,,' AS line FROM localized
)"""


def _archive(required: str = "archive_series_id") -> str:
    return _with(_SERIES_CLOCK, _WINDOWS, _READINGS, required=required) + _OBS + _ZONES


RESOLVE_TARGET_ZONE = _archive() + """
SELECT archive_series_id, location_id, coalesce(resolved, false) AS resolved,
       CASE WHEN resolved THEN off END AS utc_offset_hours,
       CASE WHEN resolved THEN 'Etc/GMT' || CASE WHEN -off >= 0 THEN '+' ELSE '-' END || CAST(abs(CAST(off AS BIGINT)) AS VARCHAR) END AS zone
FROM zones"""

LOCALIZE_OBSERVATIONS = _archive() + "\nSELECT series_id, archive_series_id, ts, local_ts, value FROM localized"

FORMAT_APPEND_ROWS = _archive() + "\nSELECT series_id, archive_series_id, local_ts, line FROM lines"

SERIES_CSV_PAYLOADS = _archive() + """
SELECT archive_series_id, count(*) AS n_points, min(local_ts) AS first_ts, max(local_ts) AS last_ts,
       string_agg(line || chr(10), '' ORDER BY local_ts, series_id, value NULLS LAST) AS payload
FROM lines GROUP BY archive_series_id"""

MONTHLY_CSV_PAYLOADS = _archive() + """
SELECT archive_series_id, year(local_ts) AS year, month(local_ts) AS month, count(*) AS n_points,
       string_agg(line || chr(10), '' ORDER BY local_ts, series_id, value NULLS LAST) AS payload
FROM lines WHERE value IS NOT NULL GROUP BY 1, 2, 3"""

ARCHIVE_SYNC_PLAN = _archive() + """
SELECT o.archive_series_id, bool_and(coalesce(z.resolved, false)) AS resolved, count(DISTINCT o.series_id) AS n_series,
       count(*) AS n_points, count(o.value) AS n_values, min(o.ts) AS first_ts, max(o.ts) AS last_ts
FROM obs o LEFT JOIN zones z ON o.archive_series_id = z.archive_series_id AND o.location_id = z.location_id
GROUP BY o.archive_series_id"""

_PORTAL = _with(_SERIES_CLOCK, _WINDOWS, _READINGS, required="series_guid") + _OBS + """,
pobs AS (SELECT * FROM obs WHERE portal_token IS NOT NULL AND feature_guid IS NOT NULL AND series_guid IS NOT NULL),
winners AS (
  SELECT portal_token, feature_guid, ts, series_guid, value FROM (
    SELECT *, row_number() OVER (PARTITION BY portal_token, feature_guid, ts, series_guid
              ORDER BY epoch(ts) - time_correction_s + server_offset_s DESC, value DESC NULLS LAST) AS rn FROM pobs)
  WHERE rn = 1
),
docs AS (
  SELECT portal_token, feature_guid, ts, count(*) AS n_values,
         '{"sampling_feature":' || to_json(feature_guid) || ',"timestamp":"' || strftime(ts - INTERVAL 5 HOUR, '%Y-%m-%dT%H:%M:%S') || '-05:00",'
         || string_agg(to_json(series_guid) || ':' || coalesce(CAST(value AS VARCHAR), 'null'), ',') || '}' AS document
  FROM winners GROUP BY 1, 2, 3
),
marked AS (
  SELECT p.*, CASE WHEN CAST(epoch(p.ts) AS BIGINT) % 7 = 0 THEN 400 WHEN CAST(epoch(p.ts) AS BIGINT) % 11 = 0 THEN 500 ELSE 201 END AS status
  FROM pobs p
)"""

SITE_JSON_PAYLOADS = _PORTAL + "\nSELECT * FROM docs"

MARK_DELIVERY = _PORTAL + """
SELECT series_id, feature_guid, ts, value, status, status <= 205 AS delivered, status > 205 AS failed FROM marked"""

SITE_DELIVERY_TOTALS = _PORTAL + """
SELECT series_id, feature_guid, ts, status <= 205 AS delivered,
       count(*) FILTER (WHERE status <= 205) OVER (PARTITION BY portal_token, feature_guid) AS site_delivered,
       count(*) FILTER (WHERE status > 205) OVER (PARTITION BY portal_token, feature_guid) AS site_failed
FROM marked"""

PORTAL_DELIVERY_SUMMARY = _PORTAL + """
SELECT feature_guid, arg_min(site_code, (table_name, ts, series_id)) AS site_code, min(table_name) AS table_name,
       count(*) FILTER (WHERE status <= 205) AS delivered, count(*) FILTER (WHERE status > 205) AS failed,
       max(server_offset_s) AS max_offset_s, max(time_correction_s) AS max_correction_s
FROM marked GROUP BY portal_token, feature_guid"""

ARCHIVE_RECEIPT_HISTORY = """
WITH r AS (SELECT DISTINCT * FROM archive_receipts),
s AS (SELECT archive_series_id, max(run_at) AS last_success_at FROM r WHERE append_token <> 0 GROUP BY 1)
SELECT r.archive_series_id, run_id, min(run_at) AS run_at, CAST(sum(coalesce(points_sent, 0)) AS BIGINT) AS points_sent,
       CAST(sum(coalesce(points_appended, 0)) AS BIGINT) AS points_appended,
       bool_or(coalesce(append_token, 0) <> 0) AS succeeded, any_value(last_success_at) AS last_success_at
FROM r LEFT JOIN s ON r.archive_series_id = s.archive_series_id GROUP BY 1, 2"""

RESUME_ARCHIVE_SYNC = _archive() + """,
sent AS (SELECT archive_series_id, max(run_at) AS sent_until FROM archive_receipts WHERE append_token <> 0 GROUP BY 1)
SELECT l.archive_series_id, any_value(sent_until) AS sent_until, count(*) AS n_points, min(local_ts) AS first_ts, max(local_ts) AS last_ts,
       string_agg(line || chr(10), '' ORDER BY local_ts, series_id, value NULLS LAST) AS payload
FROM lines l LEFT JOIN sent s ON l.archive_series_id = s.archive_series_id
WHERE sent_until IS NULL OR server_time > sent_until GROUP BY 1"""

ARCHIVE_DAILY_STATISTICS = _archive() + """,
instants AS (
  SELECT archive_series_id, CAST(local_ts AS DATE) AS day, value,
         row_number() OVER (PARTITION BY archive_series_id, ts ORDER BY server_time DESC, value DESC) AS nth
  FROM localized WHERE value IS NOT NULL AND NOT isnan(value) AND value <> -9999
)
SELECT archive_series_id, day, count(*) AS n_values, min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM instants WHERE nth = 1 GROUP BY 1, 2"""

_OUTCOMES = _PORTAL + """,
outcomes AS (
  SELECT feature_guid, document_time + INTERVAL 5 HOUR AS ts, max(sent_at) FILTER (WHERE status <= 205) AS accepted_at, true AS requested
  FROM portal_receipts GROUP BY 1, 2
)"""

PORTAL_STATUS_REPLAY = _OUTCOMES + """
SELECT p.feature_guid, arg_min(site_code, (table_name, p.ts, series_id)) AS site_code, min(table_name) AS table_name,
       count(accepted_at) AS delivered, count(*) FILTER (WHERE accepted_at IS NULL) AS failed,
       count(*) FILTER (WHERE requested IS NULL) AS unsent,
       max(server_offset_s) AS max_offset_s, max(time_correction_s) AS max_correction_s
FROM pobs p LEFT JOIN outcomes o ON p.feature_guid = o.feature_guid AND p.ts = o.ts GROUP BY 1"""

RESUME_PORTAL_SYNC = _OUTCOMES + """,
arrivals AS (SELECT portal_token, feature_guid, ts, max(server_time) AS latest_arrival FROM pobs GROUP BY 1, 2, 3)
SELECT d.portal_token, d.feature_guid, d.ts,
       CASE WHEN requested IS NULL THEN 'never_sent' WHEN accepted_at IS NULL THEN 'refused' ELSE 'outdated' END AS reason,
       latest_arrival, n_values, document
FROM docs d JOIN arrivals a ON d.portal_token = a.portal_token AND d.feature_guid = a.feature_guid AND d.ts = a.ts
LEFT JOIN outcomes o ON d.feature_guid = o.feature_guid AND d.ts = o.ts
WHERE accepted_at IS NULL OR accepted_at < latest_arrival"""

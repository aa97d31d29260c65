"""Reference SQL (DuckDB dialect) stating what the extraction queries return.

Each constant runs over views named after the input tables and uses the
queries' default parameters. Instants are naive UTC timestamps here.
"""

# Catalog side: rounded offset, parsed validity bounds as UTC instants.
_SERIES_CLOCK = r"""
series_clock AS (
  SELECT s.*,
         round_even(coalesce(s.utc_offset_hours, -5.0), 0) AS h,
         CASE WHEN regexp_full_match(s.valid_from, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(s.valid_from, '%Y-%m-%d %H:%M:%S') END AS vf_wall,
         CASE WHEN regexp_full_match(s.valid_to, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(s.valid_to, '%Y-%m-%d %H:%M:%S') END AS vt_wall
  FROM series s
),
series_inst AS (
  SELECT *, vf_wall - to_hours(CAST(h AS BIGINT)) AS vf_ts, vt_wall - to_hours(CAST(h AS BIGINT)) AS vt_ts
  FROM series_clock
)"""

_WINDOWS = r"""
windows AS (
  SELECT s.series_id, s.site_id, p.site_code, s.table_name, s.column_name, s.h AS utc_offset_hours,
         'Etc/GMT' || CASE WHEN -s.h >= 0 THEN '+' ELSE '-' END || CAST(abs(CAST(s.h AS BIGINT)) AS VARCHAR) AS zone,
         s.vf_ts AS valid_from, s.vt_ts AS valid_to,
         CASE WHEN s.vf_ts IS NULL OR s.vf_ts < TIMESTAMP '2024-10-01 05:00:00' THEN TIMESTAMP '2024-10-01 05:00:00' ELSE s.vf_ts END AS query_start,
         CASE WHEN s.vt_ts IS NULL OR s.vt_ts > TIMESTAMP '2025-03-01 05:00:00' THEN TIMESTAMP '2025-03-01 05:00:00' ELSE s.vt_ts END AS query_end,
         s.archive_series_id, s.series_guid, coalesce(p.location_id, 0) AS location_id, p.portal_token, p.feature_guid
  FROM (SELECT DISTINCT * FROM series_inst WHERE {required} IS NOT NULL) s
  JOIN (SELECT DISTINCT site_id, site_code, location_id, portal_token, feature_guid FROM sites
        WHERE location_id IS NOT NULL OR portal_token IS NOT NULL) p ON s.site_id = p.site_id
  WHERE (s.vt_ts IS NULL OR s.vt_ts >= TIMESTAMP '2024-10-01 05:00:00')
    AND (s.vf_ts IS NULL OR s.vf_ts <= TIMESTAMP '2025-03-01 05:00:00')
)"""

_READINGS = r"""
long_rows AS (
  SELECT table_name, logger_time, server_time, column_name, value
  FROM (SELECT table_name, logger_time, server_time, ctd_depth, ctd_temp, ctd_cond, turb_low, turb_high, board_temp,
               battery, signal_percent, rssi, do_percent, do_ppm, do_temp_c FROM logger_rows)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (ctd_depth, ctd_temp, ctd_cond, turb_low, turb_high, board_temp,
                                                  battery, signal_percent, rssi, do_percent, do_ppm, do_temp_c))
),
distinct_rows AS (
  SELECT DISTINCT table_name, column_name, logger_time, server_time, value
  FROM long_rows WHERE server_time IS NOT NULL AND logger_time IS NOT NULL
),
matched AS (
  SELECT w.*, r.logger_time, r.server_time, r.value, r.server_time + INTERVAL 5 HOUR AS arrival,
         make_timestamp((r.logger_time + 946684800 - CAST(w.utc_offset_hours AS BIGINT) * 3600) * 1000000) AS device_ts
  FROM distinct_rows r JOIN windows w
    ON r.table_name = w.table_name AND r.column_name = w.column_name
   AND r.server_time + INTERVAL 5 HOUR BETWEEN w.query_start AND w.query_end
),
offsets AS (
  SELECT *, CAST(floor(epoch_us(arrival) / 1000000.0) AS BIGINT) - CAST(floor(epoch_us(device_ts) / 1000000.0) AS BIGINT) AS server_offset_s
  FROM matched
),
corrected AS (
  SELECT *, CASE WHEN abs(server_offset_s) > 300 THEN server_offset_s - (((server_offset_s % 300) + 300) % 300) ELSE 0 END AS time_correction_s
  FROM offsets
),
trimmed AS (
  SELECT *, device_ts + to_seconds(time_correction_s) AS ts FROM corrected
  WHERE device_ts + to_seconds(time_correction_s) BETWEEN query_start AND query_end
),
counted AS (
  SELECT *, count(value) OVER (PARTITION BY series_id) AS n_values, count(*) OVER (PARTITION BY series_id) AS n_rows FROM trimmed
)"""


def _with(*parts: str, required: str = "archive_series_id") -> str:
    return "WITH " + ",".join(p.replace("{required}", required) for p in parts)


SERIES_WINDOWS = _with(_SERIES_CLOCK, _WINDOWS) + "\nSELECT * FROM windows"

EXTRACT_OBSERVATIONS = _with(_SERIES_CLOCK, _WINDOWS, _READINGS) + """
SELECT series_id, site_id, site_code, table_name, column_name, archive_series_id, series_guid, ts, value,
       server_offset_s, time_correction_s, n_values
FROM counted WHERE n_values > 0"""

DROP_EMPTY_SERIES = _with(_SERIES_CLOCK, _WINDOWS, _READINGS) + """
SELECT series_id, ts, value, server_offset_s, time_correction_s, n_values
FROM counted WHERE n_values > 0"""

SERIES_ROW_COUNTS = _with(_SERIES_CLOCK, _WINDOWS, _READINGS) + """
SELECT series_id, any_value(site_id) AS site_id, any_value(table_name) AS table_name, any_value(column_name) AS column_name,
       any_value(archive_series_id) AS archive_series_id, count(*) AS n_rows, count(value) AS n_values
FROM trimmed GROUP BY series_id"""

TRIM_TO_WINDOW = _with(_SERIES_CLOCK, _WINDOWS, _READINGS) + """
SELECT series_id, ts, value, server_offset_s, time_correction_s FROM trimmed"""

ASSIGN_READINGS_TO_SERIES = _with(_SERIES_CLOCK, _WINDOWS, _READINGS) + """
SELECT series_id, table_name, column_name, logger_time, arrival, value FROM matched"""

DISTINCT_READINGS = "WITH " + _READINGS.split("matched AS")[0].rstrip().rstrip(",") + """
SELECT table_name, column_name, logger_time, server_time, value FROM distinct_rows"""

CORRECT_CLOCK_DRIFT = "WITH " + _READINGS.split("matched AS")[0].rstrip().rstrip(",") + r""",
clocked AS (
  SELECT *, make_timestamp((logger_time + 946684800 + 18000) * 1000000) AS device_ts,
         CAST(floor(epoch_us(server_time + INTERVAL 5 HOUR) / 1000000.0) AS BIGINT) - (logger_time + 946684800 + 18000) AS server_offset_s
  FROM distinct_rows
),
corrected AS (
  SELECT *, CASE WHEN abs(server_offset_s) > 300 THEN server_offset_s - (((server_offset_s % 300) + 300) % 300) ELSE 0 END AS time_correction_s
  FROM clocked
)
SELECT table_name, column_name, logger_time, server_time, value, server_offset_s, time_correction_s,
       device_ts + to_seconds(time_correction_s) AS ts
FROM corrected"""

LOCALIZE_SERIES = _with(_SERIES_CLOCK) + r"""
SELECT series_id, h AS utc_offset_hours,
       'Etc/GMT' || CASE WHEN -h >= 0 THEN '+' ELSE '-' END || CAST(abs(CAST(h AS BIGINT)) AS VARCHAR) AS zone,
       vf_ts AS valid_from, vt_ts AS valid_to
FROM series_inst"""

ENCODE_LOGGER_CLOCK = _with(_SERIES_CLOCK) + """
SELECT series_id, table_name, h AS utc_offset_hours,
       CAST(epoch(vf_wall) AS BIGINT) - 946684800 AS rtc_from,
       CAST(epoch(vt_wall) AS BIGINT) - 946684800 AS rtc_to
FROM series_clock"""

DECODE_LOGGER_CLOCK = _with(_SERIES_CLOCK) + """
SELECT s.series_id, r.table_name, r.logger_time, r.server_time,
       make_timestamp((r.logger_time + 946684800 - CAST(s.h AS BIGINT) * 3600) * 1000000) AS device_ts
FROM logger_rows r JOIN series_clock s ON r.table_name = s.table_name"""

NORMALIZE_CLOCKS = """
SELECT table_name, logger_time, server_time, server_time + INTERVAL 5 HOUR AS arrival,
       make_timestamp((logger_time + 946684800 + 18000) * 1000000) AS device_ts,
       CAST(floor(epoch_us(server_time + INTERVAL 5 HOUR) / 1000000.0) AS BIGINT) - (logger_time + 946684800 + 18000) AS offset_s
FROM logger_rows"""

SERIES_OVERLAPPING = _with(_SERIES_CLOCK) + r"""
SELECT series_id, vf_ts AS valid_from, vt_ts AS valid_to FROM series_inst
WHERE (vt_ts IS NULL OR vt_ts >= TIMESTAMP '2024-10-01 05:00:00') AND (vf_ts IS NULL OR vf_ts <= TIMESTAMP '2025-03-01 05:00:00')"""

CLAMP_SERIES_WINDOW = _with(_SERIES_CLOCK) + r"""
SELECT series_id,
       CASE WHEN vf_ts IS NULL OR vf_ts < TIMESTAMP '2025-03-30 05:00:00' THEN TIMESTAMP '2025-03-30 05:00:00' ELSE vf_ts END AS query_start,
       CASE WHEN vt_ts IS NULL OR vt_ts > TIMESTAMP '2025-04-02 05:00:00' THEN TIMESTAMP '2025-04-02 05:00:00' ELSE vt_ts END AS query_end
FROM series_inst"""

SELECT_SERIES = "SELECT DISTINCT * FROM series WHERE archive_series_id IS NOT NULL"

PUBLISHABLE_SITES = """
SELECT DISTINCT site_id, site_code, coalesce(location_id, 0) AS location_id, portal_token, feature_guid
FROM sites WHERE location_id IS NOT NULL OR portal_token IS NOT NULL"""

SERIES_WITH_SITES = """
SELECT s.series_id, s.site_id, p.site_code, s.table_name, s.column_name, s.archive_series_id, s.series_guid,
       p.location_id, p.portal_token, p.feature_guid
FROM series s JOIN (SELECT DISTINCT site_id, site_code, coalesce(location_id, 0) AS location_id, portal_token, feature_guid
                    FROM sites WHERE location_id IS NOT NULL OR portal_token IS NOT NULL) p ON s.site_id = p.site_id"""

UNPIVOT_READINGS = """
SELECT table_name, logger_time, server_time, column_name, value FROM (
  SELECT table_name, logger_time, server_time, column_name, value
  FROM (SELECT table_name, logger_time, server_time, ctd_depth, ctd_temp, ctd_cond, turb_low, turb_high, board_temp,
               battery, signal_percent, rssi, do_percent, do_ppm, do_temp_c FROM logger_rows)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (ctd_depth, ctd_temp, ctd_cond, turb_low, turb_high, board_temp,
                                                  battery, signal_percent, rssi, do_percent, do_ppm, do_temp_c)))"""

ORDER_OBSERVATIONS = _with(_SERIES_CLOCK, _WINDOWS, _READINGS) + """
SELECT row_number() OVER (ORDER BY table_name ASC NULLS LAST, valid_from ASC NULLS LAST, column_name ASC NULLS LAST,
                                   ts ASC NULLS LAST, series_id ASC NULLS LAST, value ASC NULLS LAST,
                                   server_offset_s ASC NULLS LAST) AS seq,
       series_id, table_name, column_name, ts, value, server_offset_s
FROM counted WHERE n_values > 0"""

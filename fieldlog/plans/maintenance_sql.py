"""Reference SQL (DuckDB dialect) stating what the maintenance and logger
diagnostic queries return, at run time 2025-04-01 00:00 UTC-5."""

from fieldlog.plans.extraction_sql import EXTRACT_OBSERVATIONS

_EXTENTS = """
extents AS (
  SELECT table_name, min(server_time) AS first_arrival, max(server_time) AS last_arrival, count(*) AS n_uploads
  FROM logger_rows WHERE server_time IS NOT NULL GROUP BY table_name
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(valid_from, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(valid_from, '%Y-%m-%d %H:%M:%S') END AS vf,
    CASE WHEN regexp_full_match(valid_to, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(valid_to, '%Y-%m-%d %H:%M:%S') END AS vt
  FROM series
),
starts AS (
  SELECT p.series_id, p.table_name, date_trunc('hour', e.first_arrival) - INTERVAL 1 HOUR AS new_valid_from
  FROM parsed p JOIN extents e USING (table_name) WHERE p.vf IS NULL
),
ends AS (
  SELECT p.series_id, p.table_name, e.last_arrival, date_trunc('hour', e.last_arrival) + INTERVAL 1 HOUR AS new_valid_to
  FROM parsed p JOIN extents e USING (table_name)
  WHERE p.vt IS NULL AND e.last_arrival < TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 14 DAY
)"""

LOGGER_ARRIVAL_EXTENT = "WITH " + _EXTENTS + "\nSELECT * FROM extents"

INFER_SERIES_START = "WITH " + _EXTENTS + "\nSELECT * FROM starts"

CLOSE_STALE_SERIES = "WITH " + _EXTENTS + "\nSELECT * FROM ends"

UPDATE_SERIES_DATES = "WITH " + _EXTENTS + """
SELECT s.series_id, s.site_id, s.variable_id, s.table_name, s.column_name, s.utc_offset_hours,
       coalesce(strftime(st.new_valid_from, '%Y-%m-%d %H:%M:%S'), s.valid_from) AS valid_from,
       coalesce(strftime(en.new_valid_to, '%Y-%m-%d %H:%M:%S'), s.valid_to) AS valid_to,
       s.archive_series_id, s.series_guid, (st.series_id IS NOT NULL OR en.series_id IS NOT NULL) AS updated
FROM series s LEFT JOIN starts st USING (series_id) LEFT JOIN ends en USING (series_id)"""

_SHIFTS = """
offsets AS (
  SELECT table_name, logger_time,
         CAST(floor(epoch_us(server_time + INTERVAL 5 HOUR) / 1000000.0) AS BIGINT) - (logger_time + 946684800 + 18000) AS offset_s
  FROM logger_rows WHERE server_time IS NOT NULL AND logger_time IS NOT NULL
),
shifts AS (
  SELECT table_name, CAST(31536000 AS BIGINT) AS shift_s FROM (
    SELECT table_name, count(*) AS n, quantile_disc(offset_s, 0.5) AS med FROM offsets GROUP BY table_name)
  WHERE med > 360 * 86400 ORDER BY n DESC, table_name LIMIT 1
)"""

SHIFT_LOGGER_CLOCK = "WITH " + _SHIFTS + """
SELECT r.table_name, r.logger_time, make_timestamp((r.logger_time + 946684800 + 18000) * 1000000) AS device_ts,
       make_timestamp((r.logger_time + 946684800 + 18000 + coalesce(s.shift_s, 0)) * 1000000) AS shifted_ts
FROM logger_rows r LEFT JOIN shifts s USING (table_name) WHERE r.logger_time IS NOT NULL"""

SENSOR_TIME_EXTENT = "WITH " + _SHIFTS + """,
long_rows AS (
  SELECT table_name, logger_time, column_name, value
  FROM (SELECT table_name, logger_time, ctd_depth, ctd_temp, ctd_cond, turb_low, turb_high, board_temp,
               battery, signal_percent, rssi, do_percent, do_ppm, do_temp_c FROM logger_rows)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (ctd_depth, ctd_temp, ctd_cond, turb_low, turb_high, board_temp,
                                                  battery, signal_percent, rssi, do_percent, do_ppm, do_temp_c))
),
kept AS (
  SELECT l.table_name, l.column_name,
         make_timestamp((l.logger_time + 946684800 + 18000 + coalesce(s.shift_s, 0)) * 1000000) AS ts
  FROM long_rows l LEFT JOIN shifts s USING (table_name)
  WHERE l.value IS NOT NULL AND l.logger_time IS NOT NULL
    AND make_timestamp((l.logger_time + 946684800 + 18000) * 1000000)
        BETWEEN TIMESTAMP '2000-01-01 05:00:00' AND TIMESTAMP '2025-04-02 05:00:00'
)
SELECT table_name, column_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_values FROM kept GROUP BY 1, 2"""

SERIES_DAILY_COVERAGE = (
    "WITH obs AS ("
    + EXTRACT_OBSERVATIONS
    + """)
SELECT series_id, CAST(ts - INTERVAL 5 HOUR AS DATE) AS day, count(*) AS n_rows, count(DISTINCT ts) AS n_instants
FROM obs GROUP BY 1, 2"""
)

_SENSORS = "ctd_depth, ctd_temp, ctd_cond, turb_low, turb_high, board_temp, battery, signal_percent, rssi, do_percent, do_ppm, do_temp_c"

LOGGER_UPLOAD_HEALTH = f"""
WITH totals AS (
  SELECT table_name, count(*) AS n_uploads, count(*) FILTER (WHERE server_time IS NULL) AS n_no_arrival,
         count(*) FILTER (WHERE server_time IS NOT NULL AND logger_time IS NULL) AS n_no_device_clock,
         min(server_time) AS first_arrival, max(server_time) AS last_arrival
  FROM logger_rows GROUP BY table_name
),
dist AS (SELECT table_name, count(*) AS n FROM (SELECT DISTINCT table_name, logger_time, server_time, {_SENSORS} FROM logger_rows) GROUP BY 1),
clocked AS (SELECT * FROM logger_rows WHERE logger_time IS NOT NULL AND server_time IS NOT NULL),
readings AS (SELECT table_name, count(*) AS n FROM (SELECT DISTINCT table_name, logger_time, {_SENSORS} FROM clocked) GROUP BY 1),
cdist AS (SELECT table_name, count(*) AS n FROM (SELECT DISTINCT table_name, logger_time, server_time, {_SENSORS} FROM clocked) GROUP BY 1)
SELECT t.table_name, t.n_uploads, t.n_no_arrival, t.n_no_device_clock,
       t.n_uploads - coalesce(d.n, 0) AS n_exact_repeats, coalesce(c.n, 0) - coalesce(r.n, 0) AS n_retransmissions,
       t.first_arrival, t.last_arrival
FROM totals t LEFT JOIN dist d USING (table_name) LEFT JOIN readings r USING (table_name) LEFT JOIN cdist c USING (table_name)"""

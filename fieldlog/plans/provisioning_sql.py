"""Reference SQL (DuckDB dialect) stating what the provisioning queries return."""

VALID_DEPLOYMENTS = """
SELECT site_code, logger_id, name, latitude, longitude, elevation_m FROM deployment_sheet
WHERE site_code IS NOT NULL AND logger_id IS NOT NULL"""

_MERGED = """
merged AS (
  SELECT coalesce(d.site_code, m.site_code) AS site_code, d.logger_id, d.name, d.latitude, d.longitude, d.elevation_m,
         m.location_id, m.depth_series_id, m.temp_series_id, m.conductivity_series_id, m.turb_low_series_id,
         m.turb_high_series_id, m.board_temp_series_id, m.battery_series_id, m.signal_percent_series_id,
         m.signal_strength_series_id, m.do_pct_series_id, m.do_ppm_series_id, m.do_temp_series_id
  FROM (SELECT * FROM deployment_sheet WHERE site_code IS NOT NULL AND logger_id IS NOT NULL) d
  FULL OUTER JOIN id_map m ON d.site_code = m.site_code
)"""

_MATCHED_SITES = _MERGED + """,
site_matches AS (
  SELECT g.*, s.site_id, s.site_name, s.latitude AS stored_latitude, s.longitude AS stored_longitude,
         s.elevation_m AS stored_elevation_m, s.location_id AS stored_location_id
  FROM merged g LEFT JOIN sites s ON g.site_code = s.site_code
),
reconciled AS (
  SELECT site_code, logger_id, site_id,
         coalesce(name, site_name, site_code, logger_id, '0') AS name,
         coalesce(latitude, stored_latitude, 0.0) AS latitude,
         coalesce(longitude, stored_longitude, 0.0) AS longitude,
         coalesce(elevation_m, stored_elevation_m, 0.0) AS elevation_m,
         coalesce(location_id, stored_location_id, 0) AS location_id
  FROM site_matches
)"""

MERGE_DEPLOYMENT_SOURCES = "WITH " + _MERGED + "\nSELECT * FROM merged"

MATCH_SITES = "WITH " + _MATCHED_SITES + """
SELECT site_code, logger_id, site_id, site_name, stored_latitude, stored_longitude, stored_elevation_m, stored_location_id
FROM site_matches"""

RECONCILE_SITE_ATTRIBUTES = "WITH " + _MATCHED_SITES + "\nSELECT * FROM reconciled"

_UPSERT_SITES = _MATCHED_SITES + """,
chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY logger_id DESC NULLS LAST, name DESC NULLS LAST,
           latitude DESC NULLS LAST, longitude DESC NULLS LAST, elevation_m DESC NULLS LAST, location_id DESC NULLS LAST) AS rn
    FROM reconciled WHERE site_code IS NOT NULL) WHERE rn = 1
),
new_sites AS (
  SELECT s.site_id, s.site_code,
         CASE WHEN c.site_code IS NULL THEN s.site_name ELSE c.name END AS site_name,
         CASE WHEN c.site_code IS NULL THEN s.latitude ELSE round(c.latitude, 6) END AS latitude,
         CASE WHEN c.site_code IS NULL THEN s.longitude ELSE round(c.longitude, 6) END AS longitude,
         CASE WHEN c.site_code IS NULL THEN s.elevation_m ELSE round(c.elevation_m, 6) END AS elevation_m,
         CASE WHEN c.site_code IS NULL THEN s.datum ELSE 'WGS84' END AS datum,
         CASE WHEN c.site_code IS NULL THEN s.location_id ELSE c.location_id END AS location_id,
         s.portal_token, s.feature_guid,
         CASE WHEN c.site_code IS NULL THEN 'unchanged' ELSE 'updated' END AS action
  FROM sites s LEFT JOIN chosen c ON s.site_code = c.site_code
  UNION ALL
  SELECT (SELECT coalesce(max(site_id), 0) FROM sites) + row_number() OVER (ORDER BY c.site_code),
         c.site_code, c.name, round(c.latitude, 6), round(c.longitude, 6), round(c.elevation_m, 6), 'WGS84', c.location_id,
         NULL, NULL, 'inserted'
  FROM chosen c WHERE c.site_code NOT IN (SELECT site_code FROM sites)
)"""

UPSERT_SITES = "WITH " + _UPSERT_SITES + "\nSELECT * FROM new_sites"

_VARIABLES = """
variables(id_column, column_name, variable_id) AS (
  VALUES ('depth_series_id', 'ctd_depth', 1), ('temp_series_id', 'ctd_temp', 2), ('conductivity_series_id', 'ctd_cond', 3),
         ('turb_low_series_id', 'turb_low', 4), ('turb_high_series_id', 'turb_high', 5), ('board_temp_series_id', 'board_temp', 6),
         ('battery_series_id', 'battery', 16), ('signal_percent_series_id', 'signal_percent', 77),
         ('signal_strength_series_id', 'rssi', 78), ('do_pct_series_id', 'do_percent', 36), ('do_ppm_series_id', 'do_ppm', 37),
         ('do_temp_series_id', 'do_temp_c', 38)
),
melted AS (
  SELECT site_code, logger_id, id_column, archive_series_id FROM (
    SELECT site_code, logger_id, depth_series_id, temp_series_id, conductivity_series_id, turb_low_series_id,
           turb_high_series_id, board_temp_series_id, battery_series_id, signal_percent_series_id, signal_strength_series_id
    FROM merged)
  UNPIVOT INCLUDE NULLS (archive_series_id FOR id_column IN (depth_series_id, temp_series_id, conductivity_series_id,
        turb_low_series_id, turb_high_series_id, board_temp_series_id, battery_series_id, signal_percent_series_id,
        signal_strength_series_id))
  WHERE archive_series_id > 0
),
mapped AS (
  SELECT m.site_code, m.logger_id, v.column_name, v.variable_id, m.archive_series_id FROM melted m JOIN variables v USING (id_column)
)"""


def _series_match(site_table: str) -> str:
    return f""",
sites_series AS (
  SELECT s.site_id, s.site_code, r.series_id, r.table_name, r.column_name, r.variable_id, r.archive_series_id
  FROM {site_table} s LEFT JOIN series r ON s.site_id = r.site_id
),
matched AS (
  SELECT p.site_code, p.logger_id, st.site_id, p.column_name, p.variable_id, p.archive_series_id,
         w.series_id, w.table_name AS stored_table_name, w.archive_series_id AS stored_archive_series_id
  FROM mapped p
  LEFT JOIN {site_table} st ON p.site_code = st.site_code
  LEFT JOIN sites_series w ON st.site_id = w.site_id AND p.site_code = w.site_code
                          AND p.column_name = w.column_name AND p.variable_id = w.variable_id
),
conflicts AS (
  SELECT series_id, site_code, column_name, 'archive_id' AS kind, CAST(stored_archive_series_id AS VARCHAR) AS stored,
         CAST(archive_series_id AS VARCHAR) AS incoming
  FROM matched WHERE series_id IS NOT NULL AND stored_archive_series_id IS NOT NULL
    AND stored_archive_series_id IS DISTINCT FROM archive_series_id
  UNION ALL
  SELECT series_id, site_code, column_name, 'logger', stored_table_name, logger_id
  FROM matched WHERE series_id IS NOT NULL AND stored_table_name IS NOT NULL AND stored_table_name IS DISTINCT FROM logger_id
),
updates AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY archive_series_id DESC NULLS LAST, logger_id DESC NULLS LAST,
           column_name DESC NULLS LAST, site_id DESC NULLS LAST, variable_id DESC NULLS LAST) AS rn
    FROM matched WHERE site_id IS NOT NULL AND series_id IS NOT NULL) WHERE rn = 1
),
inserts AS (
  SELECT DISTINCT logger_id, column_name, site_id, variable_id, archive_series_id FROM matched
  WHERE site_id IS NOT NULL AND series_id IS NULL
),
new_series AS (
  SELECT s.series_id,
         CASE WHEN u.series_id IS NULL THEN s.site_id ELSE u.site_id END AS site_id,
         CASE WHEN u.series_id IS NULL THEN s.variable_id ELSE u.variable_id END AS variable_id,
         CASE WHEN u.series_id IS NULL THEN s.table_name ELSE u.logger_id END AS table_name,
         CASE WHEN u.series_id IS NULL THEN s.column_name ELSE u.column_name END AS column_name,
         CASE WHEN u.series_id IS NULL THEN s.utc_offset_hours ELSE -5.0 END AS utc_offset_hours,
         s.valid_from, s.valid_to,
         CASE WHEN u.series_id IS NULL THEN s.archive_series_id ELSE u.archive_series_id END AS archive_series_id,
         s.series_guid,
         CASE WHEN u.series_id IS NULL THEN 'unchanged' ELSE 'updated' END AS action
  FROM series s LEFT JOIN updates u ON s.series_id = u.series_id
  UNION ALL
  SELECT (SELECT coalesce(max(series_id), 0) FROM series)
           + row_number() OVER (ORDER BY logger_id NULLS FIRST, column_name NULLS FIRST, site_id NULLS FIRST,
                                variable_id NULLS FIRST, archive_series_id NULLS FIRST),
         site_id, variable_id, logger_id, column_name, -5.0, NULL, NULL, archive_series_id, NULL, 'inserted'
  FROM inserts
)"""


UNPIVOT_SERIES_IDS = "WITH " + _MERGED + "," + _VARIABLES + "\nSELECT * FROM melted"

MAP_VARIABLES = "WITH " + _MERGED + "," + _VARIABLES + "\nSELECT * FROM mapped"

SITES_WITH_SERIES = """
SELECT s.site_id, s.site_code, r.series_id, r.table_name, r.column_name, r.variable_id, r.archive_series_id
FROM sites s LEFT JOIN series r ON s.site_id = r.site_id"""

MATCH_SERIES = "WITH " + _MERGED + "," + _VARIABLES + _series_match("sites") + "\nSELECT * FROM matched"

CATALOG_CONFLICTS = "WITH " + _MERGED + "," + _VARIABLES + _series_match("sites") + "\nSELECT * FROM conflicts"

UPSERT_SERIES = "WITH " + _MERGED + "," + _VARIABLES + _series_match("sites") + "\nSELECT * FROM new_series"

PROVISION_CATALOG = (
    "WITH "
    + _UPSERT_SITES
    + ", site_table AS (SELECT * EXCLUDE (action) FROM new_sites),"
    + _VARIABLES
    + _series_match("site_table")
    + """
SELECT 'sites_updated' AS line, count(*) FILTER (WHERE action = 'updated') AS n FROM new_sites
UNION ALL SELECT 'sites_inserted', count(*) FILTER (WHERE action = 'inserted') FROM new_sites
UNION ALL SELECT 'series_updated', count(*) FILTER (WHERE action = 'updated') FROM new_series
UNION ALL SELECT 'series_inserted', count(*) FILTER (WHERE action = 'inserted') FROM new_series
UNION ALL SELECT 'series_conflicts', count(*) FROM conflicts
UNION ALL SELECT 'unknown_sites', count(DISTINCT site_code) + coalesce(max(CASE WHEN site_code IS NULL THEN 1 ELSE 0 END), 0) FROM matched WHERE site_id IS NULL"""
)

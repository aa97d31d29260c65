"""Reference SQL (DuckDB) for the compaction queries that need no XML parsing."""

DESCRIBE_ARCHIVE_SERIES = """
SELECT a.archive_series_id, a.label, l.location_code, a.parameter_id, p.parameter,
       p.parameter || '.' || a.label || '@' || l.location_code AS text_id
FROM archive_series a
LEFT JOIN locations l ON a.location_id = l.location_id
LEFT JOIN parameters p ON a.parameter_id = p.parameter_id"""

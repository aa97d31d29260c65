"""Weather-station extraction: arrival clocks in US/Pacific wall time.

Arrival instants are computed independently with Python's zoneinfo (an
ambiguous fall-back time takes the first, daylight, offset; a time in the
spring-forward gap is read with the offset before the change, which is the
same instant as moving it forward one hour), then the rest of the query is
stated in SQL and run on DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pytest

from fieldlog.plans import extraction
from fieldlog.plans.extraction_sql import _SERIES_CLOCK, _WINDOWS, _with
from tests.compare import _norm, spark_rows

PACIFIC = ZoneInfo("America/Los_Angeles")

_WEATHER_REST = r""",
long_rows AS (
  SELECT table_name, device_utc, server_time, arrival, column_name, value
  FROM weather_arrivals
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (air_temp_c, rel_humidity, wind_speed_ms, wind_dir_deg, rain_mm, baro_hpa, solar_wm2))
),
distinct_rows AS (
  SELECT DISTINCT table_name, column_name, device_utc, server_time, arrival, value
  FROM long_rows WHERE server_time IS NOT NULL AND device_utc IS NOT NULL
),
matched AS (
  SELECT w.*, r.device_utc, r.server_time, r.value, r.arrival, r.device_utc AS device_ts
  FROM distinct_rows r JOIN windows w
    ON r.table_name = w.table_name AND r.column_name = w.column_name AND r.arrival BETWEEN w.query_start AND w.query_end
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
counted AS (SELECT *, count(value) OVER (PARTITION BY series_id) AS n_values FROM trimmed)
SELECT series_id, site_id, table_name, column_name, archive_series_id, series_guid, ts, value, server_offset_s, time_correction_s, n_values
FROM counted WHERE n_values > 0"""


def _pacific_to_utc(wall):
    if wall is None:
        return None
    return wall.replace(tzinfo=PACIFIC, fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_pacific_reading_of_transition_hours():
    assert _pacific_to_utc(dt.datetime(2023, 11, 5, 1, 30)) == dt.datetime(2023, 11, 5, 8, 30)
    assert _pacific_to_utc(dt.datetime(2024, 3, 10, 2, 30)) == dt.datetime(2024, 3, 10, 10, 30)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_weather_extraction_matches_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("series", "sites"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{Path(tables) / (name + '.parquet')}')")
    weather = con.execute(f"SELECT * FROM read_parquet('{Path(tables) / 'weather_rows.parquet'}')").df()
    weather["arrival"] = [_pacific_to_utc(None if v is None or v != v else v.to_pydatetime()) for v in weather["server_time"]]
    weather = weather.astype({"arrival": "datetime64[us]"})
    con.register("weather_arrivals", weather)
    sql = _with(_SERIES_CLOCK, _WINDOWS) + _WEATHER_REST
    want = Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    got = spark_rows(extraction.run_extract_weather_observations(spark, tables))
    assert got == want

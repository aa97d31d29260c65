"""Declared schemas and fixed column lists of the input tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Sensor columns of a field data logger upload, in table order.
LOGGER_SENSORS = (
    "ctd_depth",
    "ctd_temp",
    "ctd_cond",
    "turb_low",
    "turb_high",
    "board_temp",
    "battery",
    "signal_percent",
    "rssi",
    "do_percent",
    "do_ppm",
    "do_temp_c",
)

# Sensor columns of a weather-station upload, in table order.
WEATHER_SENSORS = (
    "air_temp_c",
    "rel_humidity",
    "wind_speed_ms",
    "wind_dir_deg",
    "rain_mm",
    "baro_hpa",
    "solar_wm2",
)


def _doubles(names):
    return [T.StructField(n, T.DoubleType(), True) for n in names]


LOGGER_ROWS = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("logger_time", T.LongType(), True),
        T.StructField("server_time", T.TimestampNTZType(), True),
        *_doubles(LOGGER_SENSORS),
    ]
)

WEATHER_ROWS = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("device_utc", T.TimestampNTZType(), True),
        T.StructField("server_time", T.TimestampNTZType(), True),
        *_doubles(WEATHER_SENSORS),
    ]
)

SERIES = T.StructType(
    [
        T.StructField("series_id", T.LongType(), True),
        T.StructField("site_id", T.LongType(), True),
        T.StructField("variable_id", T.IntegerType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("utc_offset_hours", T.DoubleType(), True),
        T.StructField("valid_from", T.StringType(), True),
        T.StructField("valid_to", T.StringType(), True),
        T.StructField("archive_series_id", T.LongType(), True),
        T.StructField("series_guid", T.StringType(), True),
    ]
)

SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType(), True),
        T.StructField("site_code", T.StringType(), True),
        T.StructField("site_name", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("elevation_m", T.DoubleType(), True),
        T.StructField("datum", T.StringType(), True),
        T.StructField("location_id", T.LongType(), True),
        T.StructField("portal_token", T.StringType(), True),
        T.StructField("feature_guid", T.StringType(), True),
    ]
)

# Destination-id columns of the hand-kept id map, in file order.
ID_MAP_ID_COLUMNS = (
    "depth_series_id",
    "temp_series_id",
    "conductivity_series_id",
    "turb_low_series_id",
    "turb_high_series_id",
    "board_temp_series_id",
    "battery_series_id",
    "signal_percent_series_id",
    "signal_strength_series_id",
    "do_pct_series_id",
    "do_ppm_series_id",
    "do_temp_series_id",
)

ID_MAP = T.StructType(
    [
        T.StructField("site_code", T.StringType(), True),
        T.StructField("location_id", T.LongType(), True),
        *[T.StructField(c, T.LongType(), True) for c in ID_MAP_ID_COLUMNS],
        T.StructField("i", T.LongType(), True),
    ]
)

DEPLOYMENT_SHEET = T.StructType(
    [
        T.StructField("site_code", T.StringType(), True),
        T.StructField("logger_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("elevation_m", T.DoubleType(), True),
    ]
)

EVENT_LOG = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("user_name", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("origin", T.StringType(), True),
        T.StructField("task_name", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)

METADATA = T.StructType(
    [
        T.StructField("meta_id", T.StringType(), True),
        T.StructField("archive_series_id", T.LongType(), True),
        T.StructField("type_name", T.StringType(), True),
        T.StructField("start_time", T.TimestampNTZType(), True),
        T.StructField("end_time", T.TimestampNTZType(), True),
        T.StructField("date_applied", T.TimestampNTZType(), True),
        T.StructField("date_modified", T.TimestampNTZType(), True),
        T.StructField("xml_blob", T.StringType(), True),
    ]
)

"""Operators on raw uploads: reshaping, clocks, matching to series, drift
correction and trimming.

Uploads are the fact table, so every operator here is narrow (a projection or
filter that stays in one whole-stage-codegen span) except the repeat removal,
which shuffles on the full reading key and therefore spreads even a logger
that holds a third of all rows across every task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlog import schemas
from fieldlog.functions import clocks
from fieldlog.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast


@dataclass(frozen=True)
class UploadKind:
    """How one kind of upload table carries its clocks.

    ``device_column`` holds the device clock; ``arrival`` reads the arrival
    wall time as an instant and ``device`` reads the device clock as an
    instant, given the series' whole-hour UTC offset.
    """

    name: str
    sensors: tuple
    device_column: str

    def arrival(self) -> Column:
        if self.name == "weather":
            return clocks.zone_wall_to_instant(F.col("server_time"), clocks.PACIFIC_ZONE)
        return clocks.wall_to_instant(F.col("server_time"), clocks.DEFAULT_OFFSET_HOURS)

    def device(self, offset_hours) -> Column:
        if self.name == "weather":
            return clocks.utc_wall_to_instant(F.col(self.device_column))
        return clocks.decode_logger_clock(F.col(self.device_column), offset_hours)

    def arrival_wall_bounds(self, start: dt.datetime, end: dt.datetime) -> tuple[Column, Column]:
        """Literal wall-time bounds on ``server_time`` that contain every
        arrival in [start, end]; they let the filter reach the file scan."""
        start, end = clocks.to_utc(start), clocks.to_utc(end)
        if self.name == "weather":
            lo = start.replace(tzinfo=None) - dt.timedelta(days=1)
            hi = end.replace(tzinfo=None) + dt.timedelta(days=1)
        else:
            shift = dt.timedelta(hours=clocks.DEFAULT_OFFSET_HOURS)
            lo = start.replace(tzinfo=None) + shift
            hi = end.replace(tzinfo=None) + shift
        return clocks.wall_lit(lo), clocks.wall_lit(hi)


LOGGER = UploadKind("logger", schemas.LOGGER_SENSORS, "logger_time")
WEATHER = UploadKind("weather", schemas.WEATHER_SENSORS, "device_utc")


def unpivot_readings(wide: DataFrame, sensors=schemas.LOGGER_SENSORS, device_column: str = "logger_time") -> DataFrame:
    """One (column_name, value) row per upload and sensor; nulls and repeats
    are kept. Rows stay where they are, so a partitioning on the clocks holds."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in sensors]
    return wide.select("table_name", device_column, "server_time", F.inline(F.array(*pairs)))


def distinct_readings(long: DataFrame, device_column: str = "logger_time") -> DataFrame:
    """Exact repeats removed per sensor; a retransmission (later arrival) is a
    separate reading. Rows lacking either clock are dropped."""
    key = ["table_name", "column_name", device_column, "server_time", "value"]
    return (
        long.where(F.col("server_time").isNotNull() & F.col(device_column).isNotNull())
        .select(*key)
        .dropDuplicates(key)
    )


def normalize_clocks(wide: DataFrame) -> DataFrame:
    """Arrival and device instants of every logger upload at the default
    offset, and their difference in seconds."""
    arrival = LOGGER.arrival()
    device = LOGGER.device(clocks.DEFAULT_OFFSET_HOURS)
    return wide.select(
        "table_name",
        "logger_time",
        "server_time",
        arrival.alias("arrival"),
        device.alias("device_ts"),
        clocks.seconds_between(arrival, device).alias("offset_s"),
    )


def normalize_weather_clocks(wide: DataFrame) -> DataFrame:
    """Arrival instant from US/Pacific wall time and device instant from UTC."""
    arrival = WEATHER.arrival()
    device = WEATHER.device(None)
    return wide.select(
        "table_name",
        "device_utc",
        "server_time",
        arrival.alias("arrival"),
        device.alias("device_ts"),
        clocks.seconds_between(arrival, device).alias("offset_s"),
    )


def decode_series_clocks(wide: DataFrame, series: DataFrame) -> DataFrame:
    """Each upload paired with every series reading its table, with the device
    clock decoded at that series' offset. The catalog side is broadcast
    within the row bound, so uploads of a busy logger are not shuffled."""
    s = series.select("series_id", "table_name", clocks.round_offset(F.col("utc_offset_hours")).alias("h"))
    return wide.join(bounded_broadcast(s), "table_name").select(
        "series_id",
        "table_name",
        "logger_time",
        "server_time",
        clocks.decode_logger_clock(F.col("logger_time"), F.col("h")).alias("device_ts"),
    )


def encode_series_bounds(series: DataFrame) -> DataFrame:
    """Device-clock bounds of each series' validity interval."""
    h = clocks.round_offset(F.col("utc_offset_hours"))
    start = clocks.wall_to_instant(clocks.parse_wall_text(F.col("valid_from")), h)
    end = clocks.wall_to_instant(clocks.parse_wall_text(F.col("valid_to")), h)
    return series.select(
        "series_id",
        "table_name",
        h.alias("utc_offset_hours"),
        clocks.encode_logger_clock(start, h).alias("rtc_from"),
        clocks.encode_logger_clock(end, h).alias("rtc_to"),
    )


def correct_clock_drift(df: DataFrame, arrival: str = "arrival", device: str = "device_ts", tolerance_s: int = 300, step_s: int = 300) -> DataFrame:
    """Add the arrival-minus-device offset, the drift correction and the
    corrected time ``ts``."""
    offset = clocks.seconds_between(F.col(arrival), F.col(device))
    return (
        df.withColumn("server_offset_s", offset)
        .withColumn("time_correction_s", clocks.drift_correction(F.col("server_offset_s"), tolerance_s, step_s))
        .withColumn("ts", F.timestamp_add("SECOND", F.col("time_correction_s"), F.col(device)))
    )


def trim_to_window(df: DataFrame) -> DataFrame:
    """Drop rows whose corrected time left the series' query window."""
    return df.where(F.col("ts").between(F.col("query_start"), F.col("query_end")))


def assign_readings_to_series(readings: DataFrame, windows: DataFrame, kind: UploadKind = LOGGER, window_rows: int | None = None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Interval join of readings to every series whose window holds the
    reading's arrival; overlapping deployments each get the row.

    The window table is broadcast when its size is within bounds, so uploads
    never shuffle for the match; beyond that AQE splits hot loggers.
    """
    w = windows.select(
        "series_id",
        F.col("table_name").alias("w_table"),
        F.col("column_name").alias("w_column"),
        F.col("utc_offset_hours").alias("h"),
        "query_start",
        "query_end",
    )
    w = bounded_broadcast(w, max_broadcast_rows, window_rows)
    r = readings.withColumn("arrival", kind.arrival())
    cond = (
        (r["table_name"] == w["w_table"])
        & (r["column_name"] == w["w_column"])
        & (r["arrival"] >= w["query_start"])
        & (r["arrival"] <= w["query_end"])
    )
    return r.join(w, cond, "inner").drop("w_table", "w_column")


def count_series_rows(rows: DataFrame) -> DataFrame:
    """Rows and non-null values per series (partial aggregation first, so a
    hot series costs no more than any other)."""
    return rows.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_values"))


def drop_empty_series(rows: DataFrame, counts: DataFrame, count_rows: int | None = None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Keep rows of series with at least one non-null value and tag them with
    that count. The per-series counts are joined back (broadcast when small)
    instead of a window over the series, which would put a hot series in one
    task."""
    keep = counts.where(F.col("n_values") > 0).select("series_id", "n_values")
    return rows.join(bounded_broadcast(keep, max_broadcast_rows, count_rows), "series_id", "inner")



def stack_series(frames: list[DataFrame]) -> DataFrame:
    """Stack per-source readings into one frame (a union by column name;
    columns a source lacks are null)."""
    stacked = frames[0]
    for df in frames[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    return stacked


def match_wide_readings(
    wide: DataFrame,
    windows: DataFrame,
    sensors: list[str],
    kind: UploadKind = LOGGER,
    window_rows: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The same matches as unpivoting and then :func:`assign_readings_to_series`,
    without materializing one row per sensor.

    Wide uploads are matched to the series of their table whose window holds
    the arrival (a broadcast hash join on the table name), and each match
    picks its series' sensor value. Only (reading, series) pairs that match
    are produced, instead of one row per sensor column first. Series whose
    column is not one of ``sensors`` match nothing, as with the unpivot.
    """
    w = windows.where(F.col("column_name").isin(*sensors)).select(
        "series_id",
        F.col("table_name").alias("w_table"),
        F.col("column_name").alias("w_column"),
        F.col("utc_offset_hours").alias("h"),
        "query_start",
        "query_end",
    )
    w = bounded_broadcast(w, max_broadcast_rows, window_rows)
    r = wide.withColumn("arrival", kind.arrival())
    cond = (r["table_name"] == w["w_table"]) & (r["arrival"] >= w["query_start"]) & (r["arrival"] <= w["query_end"])
    pick = None
    for name in sensors:
        hit = F.col("w_column") == F.lit(name)
        pick = F.when(hit, F.col(name)) if pick is None else pick.when(hit, F.col(name))
    joined = r.join(w, cond, "inner")
    return joined.select(
        "series_id",
        "table_name",
        F.col("w_column").alias("column_name"),
        kind.device_column,
        "server_time",
        "arrival",
        pick.cast("double").alias("value"),
        "h",
        "query_start",
        "query_end",
    )

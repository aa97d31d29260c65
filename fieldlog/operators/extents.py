"""Upload extents and clock diagnostics per logger.

Everything here is a grouped aggregate over the uploads with partial
(map-side) aggregation, so a logger holding a large share of all rows is
combined in every task before the shuffle. Quantiles use the bounded-memory
approximate percentile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlog import schemas
from fieldlog.functions import clocks
from fieldlog.operators.readings import LOGGER, unpivot_readings
from fieldlog.session import bounded_broadcast

# A logger whose median clock offset exceeds this is a year off.
YEAR_OFF_THRESHOLD_S = 360 * 86400
YEAR_SHIFT_S = 365 * 86400
# Earliest plausible device time: 2000-01-01 00:00 at UTC-5.
EARLIEST_DEVICE_TIME = dt.datetime(2000, 1, 1, 5, 0, tzinfo=dt.timezone.utc)
# Accuracy of approximate percentiles: rank error at most 1/10000 of the rows.
PERCENTILE_ACCURACY = 10000


def logger_arrival_extent(uploads: DataFrame, *by: str) -> DataFrame:
    """First and last arrival wall time and upload count per logger table (and
    the columns ``by``)."""
    return (
        uploads.where(F.col("server_time").isNotNull())
        .groupBy("table_name", *by)
        .agg(F.min("server_time").alias("first_arrival"), F.max("server_time").alias("last_arrival"), F.count(F.lit(1)).alias("n_uploads"))
    )


def _offsets(uploads: DataFrame) -> DataFrame:
    arrival = LOGGER.arrival()
    device = LOGGER.device(clocks.DEFAULT_OFFSET_HOURS)
    return uploads.where(F.col("server_time").isNotNull() & F.col("logger_time").isNotNull()).withColumn(
        "offset_s", clocks.seconds_between(arrival, device)
    )


def clock_offset_quantiles(uploads: DataFrame) -> DataFrame:
    """Per logger: rows, 1st/50th/99th percentile of the arrival-minus-device
    offset and the share of rows a drift correction would move."""
    pct = F.percentile_approx("offset_s", [0.01, 0.5, 0.99], PERCENTILE_ACCURACY)
    return (
        _offsets(uploads)
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            pct.alias("p"),
            F.avg(F.when(F.abs(F.col("offset_s")) > 300, 1.0).otherwise(0.0)).alias("share_corrected"),
        )
        .select("table_name", "n_rows", F.col("p")[0].alias("p01"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p99"), "share_corrected")
    )


def year_off_shifts(uploads: DataFrame) -> DataFrame:
    """Default known clock errors: the logger with the most rows among those
    whose median offset exceeds 360 days, shifted forward by 365 days."""
    stats = _offsets(uploads).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("offset_s", 0.5, PERCENTILE_ACCURACY).alias("median")
    )
    top = stats.where(F.col("median") > YEAR_OFF_THRESHOLD_S).orderBy(F.col("n").desc(), F.col("table_name")).limit(1)
    return top.select("table_name", F.lit(YEAR_SHIFT_S).cast("long").alias("shift_s"))


def shift_logger_clock(uploads: DataFrame, shifts: DataFrame) -> DataFrame:
    """Device time at UTC-5 and the same time after the logger's known shift.
    The shift table has at most one row per logger and is broadcast within
    the row bound."""
    device = LOGGER.device(clocks.DEFAULT_OFFSET_HOURS)
    rows = uploads.where(F.col("logger_time").isNotNull()).select("table_name", "logger_time", device.alias("device_ts"))
    return rows.join(bounded_broadcast(shifts), "table_name", "left").select(
        "table_name",
        "logger_time",
        "device_ts",
        F.timestamp_add("SECOND", F.coalesce(F.col("shift_s"), F.lit(0).cast("long")), F.col("device_ts")).alias("shifted_ts"),
    )


def sensor_time_extent(uploads: DataFrame, shifts: DataFrame, now: dt.datetime) -> DataFrame:
    """First and last device time with a value per logger sensor column,
    within 2000-01-01 and ``now`` + 1 day, then shifted by known errors.
    No drift correction is applied."""
    long = unpivot_readings(uploads, schemas.LOGGER_SENSORS).where(F.col("value").isNotNull() & F.col("logger_time").isNotNull())
    device = LOGGER.device(clocks.DEFAULT_OFFSET_HOURS)
    upper = clocks.instant_lit(clocks.to_utc(now) + dt.timedelta(days=1))
    kept = long.withColumn("device_ts", device).where(F.col("device_ts").between(clocks.instant_lit(EARLIEST_DEVICE_TIME), upper))
    shifted = kept.join(bounded_broadcast(shifts), "table_name", "left").withColumn(
        "ts", F.timestamp_add("SECOND", F.coalesce(F.col("shift_s"), F.lit(0).cast("long")), F.col("device_ts"))
    )
    return shifted.groupBy("table_name", "column_name").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_values")
    )


def _open_bound(column: str):
    return clocks.parse_wall_text(F.col(column)).isNull()


def infer_series_start(series: DataFrame, extents: DataFrame) -> DataFrame:
    """New start for series without a readable start: the hour of the
    logger's first upload, minus one hour."""
    return (
        series.where(_open_bound("valid_from"))
        .join(extents, "table_name")
        .select("series_id", "table_name", clocks.hour_floor_wall(F.col("first_arrival"), -1).alias("new_valid_from"))
    )


def close_stale_series(series: DataFrame, extents: DataFrame, now: dt.datetime, days: int = 14) -> DataFrame:
    """New end for open series whose logger has been silent more than
    ``days`` days at wall time ``now``: the hour after the last upload."""
    cutoff = clocks.wall_lit(now - dt.timedelta(days=days))
    return (
        series.where(_open_bound("valid_to"))
        .join(extents, "table_name")
        .where(F.col("last_arrival") < cutoff)
        .select("series_id", "table_name", "last_arrival", clocks.hour_floor_wall(F.col("last_arrival"), 1).alias("new_valid_to"))
    )


def update_series_dates(series: DataFrame, starts: DataFrame, ends: DataFrame) -> DataFrame:
    """The whole catalog with inferred starts and ends written as text."""
    s = starts.select("series_id", clocks.format_wall(F.col("new_valid_from")).alias("_from"))
    e = ends.select("series_id", clocks.format_wall(F.col("new_valid_to")).alias("_to"))
    joined = series.join(s, "series_id", "left").join(e, "series_id", "left")
    return joined.select(
        "series_id",
        "site_id",
        "variable_id",
        "table_name",
        "column_name",
        "utc_offset_hours",
        F.coalesce(F.col("_from"), F.col("valid_from")).alias("valid_from"),
        F.coalesce(F.col("_to"), F.col("valid_to")).alias("valid_to"),
        "archive_series_id",
        "series_guid",
        (F.col("_from").isNotNull() | F.col("_to").isNotNull()).alias("updated"),
    )


def logger_upload_health(uploads: DataFrame) -> DataFrame:
    """Per logger table: uploads, rows without arrival or device clock, exact
    repeats, retransmissions (same device clock and values, later arrival)
    and arrival extent, to find loggers whose uploads need attention.

    Repeats and retransmissions are counted from distinct rows; each distinct
    shuffles on a key that includes the device clock, so a busy logger is
    spread over all tasks, and the per-logger counts that follow are partial
    aggregations."""
    values = [F.col(c) for c in schemas.LOGGER_SENSORS]
    rows = uploads.select("table_name", "logger_time", "server_time", *values)
    distinct_rows = rows.distinct().groupBy("table_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    clocked = rows.where(F.col("logger_time").isNotNull() & F.col("server_time").isNotNull())
    readings = (
        clocked.select("table_name", "logger_time", *values)
        .distinct()
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )
    clocked_distinct = clocked.distinct().groupBy("table_name").agg(F.count(F.lit(1)).alias("n_clocked_distinct"))
    totals = uploads.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count_if(F.col("server_time").isNull()).alias("n_no_arrival"),
        F.count_if(F.col("server_time").isNotNull() & F.col("logger_time").isNull()).alias("n_no_device_clock"),
        F.min("server_time").alias("first_arrival"),
        F.max("server_time").alias("last_arrival"),
    )
    joined = totals.join(distinct_rows, "table_name", "left").join(readings, "table_name", "left").join(clocked_distinct, "table_name", "left")
    return joined.select(
        "table_name",
        "n_uploads",
        "n_no_arrival",
        "n_no_device_clock",
        (F.col("n_uploads") - F.coalesce(F.col("n_distinct"), F.lit(0))).alias("n_exact_repeats"),
        (F.coalesce(F.col("n_clocked_distinct"), F.lit(0)) - F.coalesce(F.col("n_readings"), F.lit(0))).alias("n_retransmissions"),
        "first_arrival",
        "last_arrival",
    )

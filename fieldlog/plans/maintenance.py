"""Catalog maintenance and logger diagnostics: deployment dates from upload
extents, clock shifts, sensor extents, clock-offset quantiles and daily
coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlog.functions import clocks
from fieldlog.operators import extents
from fieldlog.plans import extraction
from fieldlog.session import scratch_path
from fieldlog.sources.loaders import read_logger_rows, write_load
from fieldlog.sources.snapshots import write_snapshot
from fieldlog.sources.tables import read_table, table_path
from fieldlog.sources.upload_extents import refresh_arrival_extents

# Default run time of date maintenance, wall time at UTC-5.
DEFAULT_NOW_WALL = dt.datetime(2025, 4, 1, 0, 0)
# The same moment as an instant.
DEFAULT_NOW = dt.datetime(2025, 4, 1, 5, 0, tzinfo=dt.timezone.utc)
STALE_DAYS = 14


def series_dates(series: DataFrame, uploads: DataFrame, now_wall: dt.datetime = DEFAULT_NOW_WALL, days: int = STALE_DAYS) -> DataFrame:
    """Whole catalog with missing starts filled and stale open deployments
    closed; ``updated`` marks changed rows."""
    return dates_from_extents(series, extents.logger_arrival_extent(uploads), now_wall, days)


def dates_from_extents(series: DataFrame, ext: DataFrame, now_wall: dt.datetime = DEFAULT_NOW_WALL, days: int = STALE_DAYS) -> DataFrame:
    """:func:`series_dates` from arrival extents that are known already."""
    starts = extents.infer_series_start(series, ext)
    ends = extents.close_stale_series(series, ext, now_wall, days)
    return extents.update_series_dates(series, starts, ends)


def run_and_write(series: DataFrame, uploads: DataFrame, out_root: str, now_wall: dt.datetime = DEFAULT_NOW_WALL) -> dict:
    """Write the updated catalog as a new snapshot and report how many starts
    were filled and ends set."""
    updated = series_dates(series, uploads, now_wall)
    path = write_snapshot(updated.drop("updated"), out_root, "series")
    written = updated.sparkSession.read.parquet(path).alias("n")
    old = series.alias("o")
    changed = written.join(old, "series_id").agg(
        F.count_if(~F.col("n.valid_from").eqNullSafe(F.col("o.valid_from"))).alias("starts_filled"),
        F.count_if(~F.col("n.valid_to").eqNullSafe(F.col("o.valid_to"))).alias("ends_set"),
    ).collect()[0]
    return {"series": path, "starts_filled": changed["starts_filled"], "ends_set": changed["ends_set"]}


def run_logger_arrival_extent(spark: SparkSession, root: str) -> DataFrame:
    return extents.logger_arrival_extent(read_table(spark, root, "logger_rows"))


def run_infer_series_start(spark: SparkSession, root: str) -> DataFrame:
    uploads = read_table(spark, root, "logger_rows")
    return extents.infer_series_start(read_table(spark, root, "series"), extents.logger_arrival_extent(uploads))


def run_close_stale_series(spark: SparkSession, root: str) -> DataFrame:
    uploads = read_table(spark, root, "logger_rows")
    return extents.close_stale_series(read_table(spark, root, "series"), extents.logger_arrival_extent(uploads), DEFAULT_NOW_WALL, STALE_DAYS)


def run_update_series_dates(spark: SparkSession, root: str) -> DataFrame:
    return series_dates(read_table(spark, root, "series"), read_table(spark, root, "logger_rows"))


def run_refresh_series_dates(spark: SparkSession, root: str) -> DataFrame:
    """Load the uploads into files by logger and day, summarize the new files,
    and update the catalog's dates from the summaries."""
    written = write_load(read_logger_rows(spark, table_path(root, "logger_rows")), scratch_path(spark, "uploads"), "logger_rows")
    ext = refresh_arrival_extents(spark, written["logger_rows"], scratch_path(spark, "arrival-extents"))
    return dates_from_extents(read_table(spark, root, "series"), ext)


def run_clock_offset_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return extents.clock_offset_quantiles(read_table(spark, root, "logger_rows"))


def run_shift_logger_clock(spark: SparkSession, root: str) -> DataFrame:
    uploads = read_table(spark, root, "logger_rows")
    return extents.shift_logger_clock(uploads, extents.year_off_shifts(uploads))


def run_sensor_time_extent(spark: SparkSession, root: str) -> DataFrame:
    uploads = read_table(spark, root, "logger_rows")
    return extents.sensor_time_extent(uploads, extents.year_off_shifts(uploads), DEFAULT_NOW)


def series_daily_coverage(observations: DataFrame) -> DataFrame:
    """Rows and distinct instants per series and UTC-5 day. The distinct count
    is exact: Spark first groups on (series, day, ts), so no group is held
    whole in one task."""
    day = F.to_date(clocks.instant_to_wall(F.col("ts"), clocks.DEFAULT_OFFSET_HOURS))
    return observations.groupBy("series_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ts").alias("n_instants")
    )


def run_series_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    return series_daily_coverage(extraction.run_extract_observations(spark, root))


def run_logger_upload_health(spark: SparkSession, root: str) -> DataFrame:
    return extents.logger_upload_health(read_table(spark, root, "logger_rows"))

"""Extraction job: catalog plus raw uploads to clock-corrected observations.

Plan shape (one lazy plan):

1. The catalog side (series, sites) is reduced to one window row per selected
   series. It is small, so it is counted and broadcast when within bounds.
2. Uploads are filtered on arrival with literal bounds (pushed to the parquet
   scan, which reads only the sensor columns the catalog names), matched to
   the windows of their table by a broadcast hash join with a range
   condition, given their series' sensor value, corrected and trimmed; none of
   this shuffles, and no row is made per unused sensor.
3. Repeats are removed with one shuffle of the uploads on their two clocks,
   before the match; the result is written once under the shared checkpoint
   folder.
4. Per-series counts are a partial aggregation; they are joined back by
   broadcast to drop series without values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlog.functions import clocks
from fieldlog.operators import catalog, readings
from fieldlog.operators.readings import LOGGER, WEATHER, UploadKind
from fieldlog.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast, number_in_order, scratch_path, spread, write_scratch
from fieldlog.sources.observation_files import write_observations
from fieldlog.sources.tables import read_table

# Request used when a caller names none: October 2024 through February 2025 at UTC-5.
DEFAULT_START = dt.datetime(2024, 10, 1, 5, 0, tzinfo=dt.timezone.utc)
DEFAULT_END = dt.datetime(2025, 3, 1, 5, 0, tzinfo=dt.timezone.utc)

OBSERVATION_COLUMNS = (
    "series_id",
    "site_id",
    "site_code",
    "table_name",
    "column_name",
    "archive_series_id",
    "series_guid",
    "ts",
    "value",
    "server_offset_s",
    "time_correction_s",
    "n_values",
)

SERIES_COUNT_COLUMNS = ("series_id", "site_id", "table_name", "column_name", "archive_series_id", "n_rows", "n_values")


@dataclass
class Extraction:
    """Result of an extraction.

    ``windows``: the selected series with zone and query window.
    ``matched``: distinct readings matched to series, before correction.
    ``trimmed``: corrected rows inside their window (all-null series kept).
    ``series``: per selected series with rows, ``n_rows`` and ``n_values``.
    ``observations``: trimmed rows of series with values, with ``n_values``
    and the series columns.
    """

    windows: DataFrame
    matched: DataFrame
    trimmed: DataFrame
    series: DataFrame
    observations: DataFrame


def sensor_plan(windows: DataFrame, kind: UploadKind) -> tuple[list[str], int]:
    """Sensors the selected series read and the number of windows.

    One small action over the catalog: it prunes the upload scan to the
    sensor columns in use and sizes the broadcast of the window table.
    """
    per_column = windows.groupBy("column_name").count().collect()
    used = {r["column_name"] for r in per_column}
    sensors = [c for c in kind.sensors if c in used]
    return sensors, sum(r["count"] for r in per_column)


def extract_observations(
    uploads: DataFrame,
    series: DataFrame,
    sites: DataFrame,
    required: str = "archive_series_id",
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
    table: str | None = None,
    column: str | None = None,
    kind: UploadKind = LOGGER,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    materialize: bool = True,
) -> Extraction:
    """Clock-corrected long observations of every selected series within the
    request window.

    ``uploads`` is a wide logger (or, with ``kind=WEATHER``, weather) table.
    Series are those of :func:`catalog.series_windows`. A reading matches a
    series when its table and column are equal and its arrival lies in the
    series' query window; the device clock is read at the series offset, the
    drift correction is applied and rows whose corrected time leaves the
    window are dropped. Series without any non-null value are dropped.

    With ``materialize`` the corrected rows are written once (eagerly) to a
    new folder under the shared checkpoint folder, so the uploads are read
    once.
    """
    windows = catalog.series_windows(series, sites, start, end, required, table, column)
    if materialize:
        # The windows feed the match, the counts and the output columns.
        windows = write_scratch(windows, "series-windows")
    sensors, n_windows = sensor_plan(windows, kind)
    matched, trimmed = match_and_correct(uploads, windows, sensors, n_windows, start, end, kind, max_broadcast_rows)
    if materialize:
        # The corrected rows feed both the per-series counts and the output.
        # Writing them once as a table in the shared checkpoint folder keeps
        # the scan and the repeat-removal shuffle from running twice and cuts
        # lineage, so a lost executor does not redo the extraction.
        trimmed = write_scratch(trimmed, "corrected-readings")
    series_counts, kept = finish_observations(windows, trimmed, n_windows, max_broadcast_rows)
    return Extraction(windows=windows, matched=matched, trimmed=trimmed, series=series_counts, observations=kept)


def match_and_correct(
    uploads: DataFrame,
    windows: DataFrame,
    sensors: list[str],
    n_windows: int,
    start: dt.datetime,
    end: dt.datetime,
    kind: UploadKind = LOGGER,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Distinct readings matched to windows, and the corrected rows that stay
    inside their window. Works on a whole table or on one micro-batch."""
    device_col = kind.device_column
    lo, hi = kind.arrival_wall_bounds(start, end)
    base = uploads.where(
        F.col("server_time").isNotNull()
        & F.col(device_col).isNotNull()
        & F.col("table_name").isNotNull()
        & kind.arrival().isNotNull()
        & (F.col("server_time") >= lo)
        & (F.col("server_time") <= hi)
    )
    # Repeats of a reading share both clocks. Uploads are shuffled on these while
    # they are wide, one row for all sensors, and each task removes its repeats.
    base = spread(base, "server_time", device_col, rows_each=len(sensors) or 1)
    # With no known sensor in the catalog the window filter leaves nothing.
    joined = readings.match_wide_readings(base, windows, sensors or list(kind.sensors), kind, n_windows, max_broadcast_rows)
    matched = joined.select("series_id", "table_name", "column_name", device_col, "server_time", "arrival", "value").distinct()
    corrected = readings.correct_clock_drift(joined.withColumn("device_ts", kind.device(F.col("h"))))
    # The distinct removes repeats on the full reading key (the corrected
    # columns depend on it alone). A series reads exactly one (table, column), so
    # the series id stands in for both; they are joined back from the catalog.
    trimmed = (
        readings.trim_to_window(corrected)
        .select("series_id", device_col, "server_time", "value", "ts", "server_offset_s", "time_correction_s")
        .distinct()
    )
    return matched, trimmed


SERIES_INFO_COLUMNS = (
    "series_id",
    "site_id",
    "site_code",
    "table_name",
    "column_name",
    "archive_series_id",
    "series_guid",
    "location_id",
    "portal_token",
    "feature_guid",
    "valid_from",
)


def finish_observations(windows: DataFrame, trimmed: DataFrame, n_windows: int, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """Per-series counts and the observations of series with values."""
    counts = readings.count_series_rows(trimmed)
    series_counts = windows.join(counts, "series_id", "inner")
    info = bounded_broadcast(windows.select(*SERIES_INFO_COLUMNS), max_broadcast_rows, n_windows)
    kept = readings.drop_empty_series(trimmed, counts, n_windows, max_broadcast_rows).join(info, "series_id", "inner")
    return series_counts, kept


def observations_table(extraction: Extraction) -> DataFrame:
    """The observation columns of an extraction."""
    return extraction.observations.select(*OBSERVATION_COLUMNS)


def series_row_counts(extraction: Extraction) -> DataFrame:
    return extraction.series.select(*SERIES_COUNT_COLUMNS)


def extract_weather_observations(uploads: DataFrame, series: DataFrame, sites: DataFrame, **kwargs) -> Extraction:
    """As :func:`extract_observations` for weather-station tables: the device
    clock is UTC and the arrival clock US/Pacific."""
    return extract_observations(uploads, series, sites, kind=WEATHER, **kwargs)


def order_observations(observations: DataFrame, layout: str = "archive") -> DataFrame:
    """Number observations 1..n in a delivery order, so order survives as data.

    Orders, ascending with nulls last: ``extract`` by table, column and time;
    ``archive`` by table, deployment start, column and time; ``portal`` by
    table, token, feature and time. Ties fall to series, value and offset.

    Numbering runs in parallel (:func:`fieldlog.session.number_in_order`).
    """
    layouts = {
        "extract": ["table_name", "column_name", "ts"],
        "archive": ["table_name", "valid_from", "column_name", "ts"],
        "portal": ["table_name", "portal_token", "feature_guid", "ts"],
    }
    keys = layouts[layout] + ["series_id", "value", "server_offset_s"]
    return number_in_order(observations, [F.col(k).asc_nulls_last() for k in keys], "seq", "ordered-observations")


def distinct_logger_readings(uploads: DataFrame) -> DataFrame:
    """Distinct readings of all sensors. Repeats share both clocks, so uploads are
    shuffled on these, before each becomes a row for every sensor."""
    clocked = uploads.where(F.col("server_time").isNotNull() & F.col("logger_time").isNotNull())
    wide = spread(clocked, "server_time", "logger_time", rows_each=len(LOGGER.sensors))
    return readings.distinct_readings(readings.unpivot_readings(wide))


# Runs over a folder of tables. Each takes (spark, tables_dir) and returns the
# result with the job's default parameters.


def _extraction(spark: SparkSession, root: str, **kwargs) -> Extraction:
    return extract_observations(read_table(spark, root, "logger_rows"), read_table(spark, root, "series"), read_table(spark, root, "sites"), **kwargs)


def run_series_windows(spark: SparkSession, root: str) -> DataFrame:
    return catalog.series_windows(read_table(spark, root, "series"), read_table(spark, root, "sites"), DEFAULT_START, DEFAULT_END)


def run_unpivot_readings(spark: SparkSession, root: str) -> DataFrame:
    return readings.unpivot_readings(read_table(spark, root, "logger_rows"))


def run_distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    return distinct_logger_readings(read_table(spark, root, "logger_rows"))


def run_assign_readings_to_series(spark: SparkSession, root: str) -> DataFrame:
    windows = run_series_windows(spark, root)
    matched, _ = match_and_correct(read_table(spark, root, "logger_rows"), windows, *sensor_plan(windows, LOGGER), DEFAULT_START, DEFAULT_END)
    return matched.select("series_id", "table_name", "column_name", "logger_time", "arrival", "value")


def run_extract_observations(spark: SparkSession, root: str) -> DataFrame:
    return observations_table(_extraction(spark, root))


def run_observation_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all observations clustered by series and time; which file holds what."""
    return write_observations(run_extract_observations(spark, root), scratch_path(spark, "observations"))


def run_extract_weather_observations(spark: SparkSession, root: str) -> DataFrame:
    ex = extract_weather_observations(read_table(spark, root, "weather_rows"), read_table(spark, root, "series"), read_table(spark, root, "sites"))
    return ex.observations.select(*[c for c in OBSERVATION_COLUMNS if c != "site_code"])


def run_series_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return series_row_counts(_extraction(spark, root))


def run_drop_empty_series(spark: SparkSession, root: str) -> DataFrame:
    return _extraction(spark, root).observations.select("series_id", "ts", "value", "server_offset_s", "time_correction_s", "n_values")


def run_trim_to_window(spark: SparkSession, root: str) -> DataFrame:
    return _extraction(spark, root).trimmed.select("series_id", "ts", "value", "server_offset_s", "time_correction_s")


def run_order_observations(spark: SparkSession, root: str) -> DataFrame:
    columns = ["series_id", "table_name", "valid_from", "column_name", "ts", "value", "server_offset_s"]
    ordered = order_observations(_extraction(spark, root).observations.select(*columns), "archive")
    return ordered.select("seq", "series_id", "table_name", "column_name", "ts", "value", "server_offset_s")


def run_decode_logger_clock(spark: SparkSession, root: str) -> DataFrame:
    return readings.decode_series_clocks(read_table(spark, root, "logger_rows"), read_table(spark, root, "series"))


def run_encode_logger_clock(spark: SparkSession, root: str) -> DataFrame:
    return readings.encode_series_bounds(read_table(spark, root, "series"))


def run_localize_series(spark: SparkSession, root: str) -> DataFrame:
    return catalog.localize_series(read_table(spark, root, "series"))


def run_normalize_clocks(spark: SparkSession, root: str) -> DataFrame:
    return readings.normalize_clocks(read_table(spark, root, "logger_rows"))


def run_normalize_weather_clocks(spark: SparkSession, root: str) -> DataFrame:
    return readings.normalize_weather_clocks(read_table(spark, root, "weather_rows"))


def run_correct_clock_drift(spark: SparkSession, root: str) -> DataFrame:
    distinct = distinct_logger_readings(read_table(spark, root, "logger_rows"))
    with_clocks = distinct.withColumn("arrival", LOGGER.arrival()).withColumn("device_ts", LOGGER.device(clocks.DEFAULT_OFFSET_HOURS))
    return readings.correct_clock_drift(with_clocks).select(
        "table_name", "column_name", "logger_time", "server_time", "value", "server_offset_s", "time_correction_s", "ts"
    )


def run_select_series(spark: SparkSession, root: str) -> DataFrame:
    return catalog.select_series(read_table(spark, root, "series"))


def run_series_overlapping(spark: SparkSession, root: str) -> DataFrame:
    return catalog.series_overlapping(read_table(spark, root, "series"), DEFAULT_START, DEFAULT_END)


def run_publishable_sites(spark: SparkSession, root: str) -> DataFrame:
    return catalog.publishable_sites(read_table(spark, root, "sites"))


# Look-back request of the clamp query: the 48 hours before 2025-04-01 00:00 at UTC-5.
CLAMP_NOW = dt.datetime(2025, 4, 1, 5, 0, tzinfo=dt.timezone.utc)
CLAMP_HOURS = 48


def run_clamp_series_window(spark: SparkSession, root: str) -> DataFrame:
    return catalog.clamp_series_window(read_table(spark, root, "series"), hours=CLAMP_HOURS, now=CLAMP_NOW)


def run_series_with_sites(spark: SparkSession, root: str) -> DataFrame:
    joined = catalog.series_with_sites(read_table(spark, root, "series"), read_table(spark, root, "sites"))
    return joined.select(
        "series_id", "site_id", "site_code", "table_name", "column_name", "archive_series_id", "series_guid", "location_id", "portal_token", "feature_guid"
    )

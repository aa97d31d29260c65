"""Maintenance and logger diagnostics compared with reference SQL or exact
computations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldlog.functions import clocks
from fieldlog.operators import extents
from fieldlog.plans import maintenance, maintenance_sql
from fieldlog.sources.tables import read_table
from tests.compare import assert_same

CASES = [
    (maintenance.run_logger_arrival_extent, maintenance_sql.LOGGER_ARRIVAL_EXTENT),
    (maintenance.run_infer_series_start, maintenance_sql.INFER_SERIES_START),
    (maintenance.run_close_stale_series, maintenance_sql.CLOSE_STALE_SERIES),
    (maintenance.run_update_series_dates, maintenance_sql.UPDATE_SERIES_DATES),
    (maintenance.run_shift_logger_clock, maintenance_sql.SHIFT_LOGGER_CLOCK),
    (maintenance.run_sensor_time_extent, maintenance_sql.SENSOR_TIME_EXTENT),
    (maintenance.run_series_daily_coverage, maintenance_sql.SERIES_DAILY_COVERAGE),
    (maintenance.run_logger_upload_health, maintenance_sql.LOGGER_UPLOAD_HEALTH),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, run, sql):
    tables = request.getfixturevalue(which)
    assert_same(run(spark, tables), sql, tables)


def test_hour_arithmetic_crosses_month_edges(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 20), dt.datetime(2024, 1, 31, 23, 10))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(clocks.hour_floor_wall(F.col("a"), -1).alias("s"), clocks.hour_floor_wall(F.col("b"), 1).alias("e")).collect()[0]
    assert row["s"] == dt.datetime(2024, 2, 29, 23, 0) and row["e"] == dt.datetime(2024, 2, 1, 0, 0)


def test_second_date_update_changes_nothing(spark, small_dir):
    series, uploads = read_table(spark, small_dir, "series"), read_table(spark, small_dir, "logger_rows")
    once = maintenance.series_dates(series, uploads).drop("updated").cache()
    twice = maintenance.series_dates(once, uploads)
    assert twice.where(F.col("updated")).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_offset_quantiles_within_one_percent_of_rank(spark, request, which):
    tables = request.getfixturevalue(which)
    uploads = read_table(spark, tables, "logger_rows")
    got = {r["table_name"]: r for r in extents.clock_offset_quantiles(uploads).collect()}
    offsets = extents._offsets(uploads).select("table_name", "offset_s").toPandas()
    for name, grp in offsets.groupby("table_name"):
        values = sorted(grp["offset_s"].tolist())
        n = len(values)
        row = got[name]
        assert row["n_rows"] == n
        for q, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            lo = sum(v < row[col] for v in values)
            hi = sum(v <= row[col] for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
        share = sum(abs(v) > 300 for v in values) / n
        assert abs(row["share_corrected"] - share) < 1e-9

"""Plan shape of the flagship extraction: filters reach the scan, only the
sensor columns in use are read, the catalog is broadcast and no Python runs."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F
from fieldlog.plans import extraction
from fieldlog.sources.tables import read_table


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_flagship_plan_pushes_filters_and_broadcasts(spark, small_dir):
    uploads = read_table(spark, small_dir, "logger_rows")
    series = read_table(spark, small_dir, "series").where(F.col("column_name") == "battery")
    sites = read_table(spark, small_dir, "sites")
    ex = extraction.extract_observations(uploads, series, sites, materialize=False)
    plan = _plan(ex.trimmed)
    assert "PushedFilters: [IsNotNull(server_time), IsNotNull(logger_time)" in plan
    assert "GreaterThanOrEqual(server_time" in plan and "LessThanOrEqual(server_time" in plan
    assert "ReadSchema: struct<table_name:string,logger_time:bigint,server_time:timestamp_ntz,battery:double>" in plan
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_request_bounds_are_wall_times_at_utc_minus_five(spark, small_dir):
    uploads = read_table(spark, small_dir, "logger_rows")
    ex = extraction.extract_observations(
        uploads,
        read_table(spark, small_dir, "series"),
        read_table(spark, small_dir, "sites"),
        start=dt.datetime(2024, 12, 1, 5, tzinfo=dt.timezone.utc),
        end=dt.datetime(2024, 12, 2, 5, tzinfo=dt.timezone.utc),
        materialize=False,
    )
    plan = _plan(ex.trimmed)
    assert "GreaterThanOrEqual(server_time,2024-12-01T00:00)" in plan
    assert "LessThanOrEqual(server_time,2024-12-02T00:00)" in plan


def test_uploads_are_shuffled_before_they_become_readings(spark, small_dir):
    plan = _plan(extraction.run_distinct_readings(spark, small_dir))
    assert plan.count("hashpartitioning(") == 1 and "hashpartitioning(server_time" in plan
    uploads, series, sites = (read_table(spark, small_dir, name) for name in ("logger_rows", "series", "sites"))
    plan = _plan(extraction.extract_observations(uploads, series, sites, materialize=False).trimmed)
    assert plan.count("hashpartitioning(server_time") == 1 and "hashpartitioning(series_id" not in plan

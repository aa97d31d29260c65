"""Sources and table rewrites: scans, fleet reads, keyed change sets."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from fieldlog import schemas
from fieldlog.operators.readings import stack_series
from fieldlog.plans import compaction
from fieldlog.sources import  tables
from fieldlog.sources.keyed_table import ConflictingChanges, KeyedTable


def test_logger_column_scan_keeps_null_values_inside_bounds(spark, small_dir):
    logger = tables.read_table(spark, small_dir, "logger_rows")
    lo, hi = dt.datetime(2024, 10, 1), dt.datetime(2024, 11, 1)
    scanned = tables.scan_logger_column(logger, "battery", F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))
    want = logger.where(F.col("server_time").isNotNull() & F.col("server_time").between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")))
    assert scanned.count() == want.count()
    assert scanned.columns == ["table_name", "logger_time", "server_time", "value"]


def test_fleet_is_one_scan_of_the_named_loggers(spark, tmp_path):
    root = str(tmp_path)
    a = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1.0)], "logger_time long, server_time timestamp_ntz, battery double")
    b = spark.createDataFrame([(2, dt.datetime(2024, 1, 2), 7.0)], "logger_time long, server_time timestamp_ntz, rssi double")
    a.write.parquet(f"{root}/table_name=LA/arrival_date=2024-01-01")
    b.write.parquet(f"{root}/table_name=0012/arrival_date=2024-01-02")
    a.write.parquet(f"{root}/table_name=not asked for")
    fleet = tables.scan_logger_fleet(spark, root, ["LA", "0012", "no such logger", "LA"])
    rows = {r["table_name"]: r for r in fleet.collect()}
    assert rows.keys() == {"LA", "0012"}
    assert rows["LA"]["battery"] == 1.0 and rows["LA"]["rssi"] is None and rows["0012"]["rssi"] == 7.0
    assert fleet.schema.names == schemas.LOGGER_ROWS.names
    assert tables.scan_logger_fleet(spark, root, ["no such logger"]).count() == 0
    assert tables.scan_logger_fleet(spark, f"{root}/none", ["LA"]).count() == 0


def test_large_fleets_plan_quickly(spark, tmp_path):
    row = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1.0)], "logger_time long, server_time timestamp_ntz, battery double")
    row.coalesce(1).write.parquet(str(tmp_path / "one"))
    (file,) = (tmp_path / "one").glob("*.parquet")
    names = [f"LG{i:07d}" for i in range(10_000)]
    for name in names:
        (tmp_path / "fleet" / f"table_name={name}").mkdir(parents=True)
        (tmp_path / "fleet" / f"table_name={name}" / "part.parquet").hardlink_to(file)
    began = time.monotonic()
    fleet = tables.scan_logger_fleet(spark, str(tmp_path / "fleet"), names)
    fleet.where("table_name = 'LG0000007'")._jdf.queryExecution().executedPlan()
    assert time.monotonic() - began < 60
    assert fleet.where("table_name = 'LG0000007'").count() == 1


def test_changes_rewrite_only_their_buckets(spark, tmp_path):
    rows = spark.range(1000).select("id", F.lit("old").alias("v"))
    table = KeyedTable.create(rows, str(tmp_path / "t"), ["id"], buckets=20)
    before, reading = table.bucket_folders(), table.read()
    assert len(before) == 20 and table.read().count() == 1000
    changes = "id long, v string, action string"
    assert table.apply(spark.createDataFrame([(5, "new", "update")], changes)) == 1
    after = table.bucket_folders()
    assert sum(before[b] != after[b] for b in before) == 1
    assert {r.v for r in table.read().where("id = 5").collect()} == {"new"}
    assert reading.where("v = 'new'").count() == 0  # a frame keeps the version it was made from
    assert table.apply(spark.createDataFrame([(1, None, "delete"), (2000, "added", "insert"), (3000, None, "delete")], changes)) <= 3
    assert table.read().count() == 1000
    with pytest.raises(ConflictingChanges):
        table.apply(spark.createDataFrame([(5, "a", "update"), (5, None, "delete")], changes))
    assert table.apply(spark.createDataFrame([], changes)) == 0
    assert table.apply(table.read().withColumn("action", F.lit("delete"))) == 20
    assert table.read().count() == 0 and table.read().columns == ["id", "v"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_applied_changes_equal_the_compacted_table(spark, request, which):
    folder = request.getfixturevalue(which)
    got, want = compaction.run_apply_metadata_changes(spark, folder), compaction.run_compact_metadata(spark, folder)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stack_series_is_a_union_all(spark):
    a = spark.createDataFrame([(1, 1.0), (1, 1.0)], "series_id long, value double")
    b = spark.createDataFrame([(2, "x")], "series_id long, note string")
    stacked = stack_series([a, b])
    assert stacked.count() == 3 and set(stacked.columns) == {"series_id", "value", "note"}

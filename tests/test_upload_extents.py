"""Stored arrival extents equal a scan of all uploads, and read new files only."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from fieldlog.operators.extents import logger_arrival_extent
from fieldlog.plans import maintenance
from fieldlog.sources import upload_extents
from fieldlog.sources.tables import read_table


def test_refresh_reads_new_files_only(spark, small_dir, tmp_path, monkeypatch):
    uploads, stored = str(tmp_path / "up loads"), str(tmp_path / "extents")
    rows = read_table(spark, small_dir, "logger_rows")
    read = []
    count = upload_extents.logger_arrival_extent
    monkeypatch.setattr(upload_extents, "logger_arrival_extent", lambda df, *by: read.append(len(df.inputFiles())) or count(df, *by))

    def refreshed():
        return sorted(tuple(r) for r in upload_extents.refresh_arrival_extents(spark, uploads, stored).collect())

    def scanned():
        return sorted(tuple(r) for r in logger_arrival_extent(spark.read.parquet(uploads)).collect())

    part = F.pmod(F.hash("server_time"), F.lit(3))
    for turn in range(3):
        batch = rows.where((part == turn) | (F.col("server_time").isNull() & (turn == 1))).repartition(2)
        batch.write.mode("append").partitionBy("table_name").parquet(uploads)
        files = len(spark.read.parquet(uploads).inputFiles())
        assert refreshed() == scanned() != []
        assert sum(read) == files  # each file was read once
    assert refreshed() == scanned() and len(read) == 3
    shutil.rmtree(next((tmp_path / "up loads").glob("table_name=*")))
    assert refreshed() == scanned() and len(read) == 3


def test_dates_from_summaries_equal_a_full_run(spark, odd_dir):
    got, want = maintenance.run_refresh_series_dates(spark, odd_dir), maintenance.run_update_series_dates(spark, odd_dir)
    assert want.where("updated").count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

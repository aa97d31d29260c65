"""Streaming extraction equals the batch job however the input is split and
wherever the stream is stopped and restarted."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fieldlog.plans import extraction
from fieldlog.sources.tables import read_table
from fieldlog.streaming import incremental as inc
from fieldlog.streaming.segments import SegmentedTable


def _split_uploads(spark, tables, parts):
    """Write the uploads as several files; repeated rows land in different
    files because the split is by a hash of the arrival time."""
    root = tempfile.mkdtemp(prefix="fieldlog-stream-src-")
    uploads = read_table(spark, tables, "logger_rows")
    bucket = F.abs(F.xxhash64("server_time", "logger_time")) % parts
    paths = []
    for i in range(parts):
        path = f"{root}/part{i}"
        uploads.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, target):
    import shutil

    for src in paths:
        for name in sorted(__import__("os").listdir(src)):
            if name.endswith(".parquet"):
                shutil.copy(f"{src}/{name}", f"{target}/{src.rsplit('/', 1)[1]}-{name}")


def test_stream_with_restart_equals_batch(spark, small_dir):
    paths = _split_uploads(spark, small_dir, 4)
    inbox = tempfile.mkdtemp(prefix="fieldlog-stream-in-")
    work = tempfile.mkdtemp(prefix="fieldlog-stream-work-")
    series, sites = read_table(spark, small_dir, "series"), read_table(spark, small_dir, "sites")
    job = inc.plan_incremental(series, sites, f"{work}/store")

    _feed(paths[:2], inbox)
    inc.start_stream(spark, inbox, job, f"{work}/ckpt", max_files_per_trigger=1).awaitTermination()
    _feed(paths[2:], inbox)
    inc.start_stream(spark, inbox, job, f"{work}/ckpt", max_files_per_trigger=1).awaitTermination()
    stored_before = job.read_store(spark).count()
    inc.start_stream(spark, inbox, job, f"{work}/ckpt").awaitTermination()
    assert job.read_store(spark).count() == stored_before

    got = job.observations(spark).select(*extraction.OBSERVATION_COLUMNS)
    want = extraction.run_extract_observations(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replayed_batch_adds_nothing(spark, small_dir):
    work = tempfile.mkdtemp(prefix="fieldlog-stream-replay-")
    series, sites = read_table(spark, small_dir, "series"), read_table(spark, small_dir, "sites")
    job = inc.plan_incremental(series, sites, f"{work}/store")
    uploads = read_table(spark, small_dir, "logger_rows")
    job.append_batch(uploads, 0)
    n = job.read_store(spark).count()
    job.append_batch(uploads, 0)
    assert job.read_store(spark).count() == n


def _same(got, want):
    want = want.select(*got.columns)
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merged_segments_replace_those_they_cover(spark, tmp_path):
    table = SegmentedTable(str(tmp_path / "t"), ["day"], ["day", "x"], merge_at=3)
    readers, merges = [], 0
    for batch in range(30):
        table.append(spark.createDataFrame([(batch, batch % 2), (-batch, 0)], "x int, day int"), batch)
        before = sorted(tuple(r) for r in table.read(spark).collect())
        readers.append((table.read(spark), 2 * batch + 2))
        merges += table.merge(spark, batch)
        assert sorted(tuple(r) for r in table.read(spark).collect()) == before
        live, _ = table._segments(spark)
        assert len(live) <= 2 * 4 and len(table.read(spark).inputFiles()) <= 6 * len(live)
    assert merges == 10
    assert all(frame.count() == n for frame, n in readers)  # frames made before a merge still work
    assert len(table.superseded(spark)) >= 27
    # A merge that broke off is not read, and the next try is not in its way.
    (tmp_path / "t" / "segment=0000000027-0000000032-0").mkdir()
    assert table.read(spark).count() == 60


def test_stored_rows_are_sorted_within_their_files(spark, tmp_path):
    table = SegmentedTable(str(tmp_path / "store"), ["day"], ["day", "series_id", "ts"])
    table.append(spark.range(3000).selectExpr("id % 3 day", "id * 7 % 11 series_id", "id * 1009 % 3001 ts").repartition(5), 0)
    stored = table.read(spark)
    assert stored.count() == 3000
    for file in stored.inputFiles():
        rows = [tuple(row) for row in spark.read.parquet(file).select("series_id", "ts").collect()]
        assert rows == sorted(rows)

"""Jobs that write new snapshots: outputs land beside, never over, inputs,
and what they write matches the planned result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fieldlog.plans import compaction, extraction, maintenance, provisioning, retention
from fieldlog.sources.observation_files import read_observations, write_observations
from fieldlog.sources.tables import read_table


def _same(spark, path, df):
    written = spark.read.parquet(path)
    cols = [c for c in df.columns if c in written.columns]
    return written.select(*cols).exceptAll(df.select(*cols)).count() == 0 and df.select(*cols).exceptAll(written.select(*cols)).count() == 0


def test_retention_and_compaction_write_snapshots(spark, small_dir, tmp_path):
    out = str(tmp_path)
    log, series = read_table(spark, small_dir, "event_log"), read_table(spark, small_dir, "series")
    paths = retention.run_and_write(log, series, out)
    assert _same(spark, paths["event_log"], retention.apply_retention(log, series).retained)
    meta = read_table(spark, small_dir, "metadata")
    catalog = [read_table(spark, small_dir, n) for n in ("archive_series", "locations", "parameters")]
    paths = compaction.run_and_write(meta, *catalog, out)
    assert _same(spark, paths["metadata"], compaction.compact_metadata(meta, *catalog).cleaned)
    changes = spark.read.parquet(paths["metadata_changes"])
    assert {r[0] for r in changes.select("action").distinct().collect()} <= {"delete", "update"}
    for p in paths.values():
        assert p.startswith(out) and os.path.isdir(p)


def test_catalog_jobs_write_snapshots(spark, small_dir, tmp_path):
    out = str(tmp_path)
    sheet, id_map, sites, series = [read_table(spark, small_dir, n) for n in ("deployment_sheet", "id_map", "sites", "series")]
    paths = provisioning.run_and_write(sheet, id_map, sites, series, out)
    planned = provisioning.provision_catalog(sheet, id_map, sites, series)
    assert _same(spark, paths["sites"], planned.sites.drop("action"))
    assert _same(spark, paths["series"], planned.series.drop("action"))
    uploads = read_table(spark, small_dir, "logger_rows")
    result = maintenance.run_and_write(series, uploads, out)
    planned = maintenance.series_dates(series, uploads)
    assert _same(spark, result["series"], planned.drop("updated"))
    assert result["starts_filled"] + result["ends_set"] >= planned.where("updated").count()


def test_observation_files_follow_the_data(spark, small_dir, tmp_path):
    obs = extraction.run_extract_observations(spark, small_dir)
    n = obs.count()
    path = str(tmp_path / "observations")
    ranges = write_observations(obs.repartition(50), path, rows_per_file=n // 5).collect()
    files = [name for _, _, names in os.walk(f"{path}/rows") for name in names if name.endswith(".parquet")]
    assert len(files) == len(ranges) <= 6
    assert sum(r.n_rows for r in ranges) == n
    assert max(r.n_rows for r in ranges) < n / 2  # a large series spans files
    assert _same(spark, f"{path}/rows", obs)

    by_size = [r[0] for r in obs.groupBy("series_id").count().orderBy("count").collect()]
    for series in (by_size[:1], by_size[-1:], [by_size[0], by_size[-1]], [-1], []):
        found = read_observations(spark, path, series)
        want = obs.where(F.col("series_id").isin(series))
        assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
    smallest = read_observations(spark, path, by_size[:1])
    assert len({r[0] for r in smallest.select(F.input_file_name()).collect()}) <= 2
    start, end = (r for r in obs.agg(F.expr("percentile_approx(ts, 0.4)"), F.expr("percentile_approx(ts, 0.5)")).first())
    assert read_observations(spark, path, start=start, end=end).count() == obs.where(F.col("ts").between(start, end)).count()


def test_no_observations(spark, small_dir, tmp_path):
    none = extraction.run_extract_observations(spark, small_dir).where("false")
    assert write_observations(none, str(tmp_path / "none")).count() == 0

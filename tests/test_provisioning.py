"""Provisioning queries compared with reference SQL, plus upsert laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldlog.operators import provision as pv
from fieldlog.plans import provisioning, provisioning_sql
from fieldlog.sources.tables import read_id_map_csv, read_table
from tests.compare import assert_same

CASES = [
    (provisioning.run_valid_deployments, provisioning_sql.VALID_DEPLOYMENTS),
    (provisioning.run_merge_deployment_sources, provisioning_sql.MERGE_DEPLOYMENT_SOURCES),
    (provisioning.run_match_sites, provisioning_sql.MATCH_SITES),
    (provisioning.run_reconcile_site_attributes, provisioning_sql.RECONCILE_SITE_ATTRIBUTES),
    (provisioning.run_upsert_sites, provisioning_sql.UPSERT_SITES),
    (provisioning.run_unpivot_series_ids, provisioning_sql.UNPIVOT_SERIES_IDS),
    (provisioning.run_map_variables, provisioning_sql.MAP_VARIABLES),
    (provisioning.run_sites_with_series, provisioning_sql.SITES_WITH_SERIES),
    (provisioning.run_match_series, provisioning_sql.MATCH_SERIES),
    (provisioning.run_catalog_conflicts, provisioning_sql.CATALOG_CONFLICTS),
    (provisioning.run_upsert_series, provisioning_sql.UPSERT_SERIES),
    (provisioning.run_provision_catalog, provisioning_sql.PROVISION_CATALOG),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, run, sql):
    tables = request.getfixturevalue(which)
    assert_same(run(spark, tables), sql, tables)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_second_run_inserts_nothing(spark, request, which):
    tables = request.getfixturevalue(which)
    sheet, id_map, sites, series = [read_table(spark, tables, n) for n in ("deployment_sheet", "id_map", "sites", "series")]
    first = provisioning.provision_catalog(sheet, id_map, sites, series)
    sites2 = first.sites.drop("action").cache()
    series2 = first.series.drop("action").cache()
    second = provisioning.provision_catalog(sheet, id_map, sites2, series2)
    report = {r["line"]: r["n"] for r in second.report.collect()}
    assert report["sites_inserted"] == 0 and report["series_inserted"] == 0
    first_report = {r["line"]: r["n"] for r in first.report.collect()}
    assert report["sites_updated"] == first_report["sites_updated"] + first_report["sites_inserted"]
    assert second.sites.drop("action").exceptAll(sites2).count() == 0


def test_new_site_without_values_gets_defaults(spark):
    sheet = spark.createDataFrame([("NEW1", "LG9", None, None, None, None)], "site_code string, logger_id string, name string, latitude double, longitude double, elevation_m double")
    id_map = spark.createDataFrame([], "site_code string, location_id long, " + ", ".join(f"{c} long" for c in pv.MELTED_ID_COLUMNS + ("do_pct_series_id", "do_ppm_series_id", "do_temp_series_id")) + ", i long")
    sites = spark.createDataFrame([(3, "OLD", "Old", 1.0, 2.0, 3.0, "NAD83", 7, None, None)],
                                  "site_id long, site_code string, site_name string, latitude double, longitude double, elevation_m double, datum string, location_id long, portal_token string, feature_guid string")
    merged = provisioning.merged_sources(sheet, id_map)
    new = pv.upsert_sites(sites, pv.reconcile_site_attributes(pv.match_sites(merged, sites)))
    row = new.where(F.col("action") == "inserted").collect()[0]
    assert (row["site_id"], row["site_name"], row["latitude"], row["datum"]) == (4, "NEW1", 0.0, "WGS84")


def test_id_map_reads_back_from_headered_text(spark, small_dir, tmp_path):
    id_map = read_table(spark, small_dir, "id_map")
    path = str(tmp_path / "id_map_csv")
    id_map.write.csv(path, header=True)
    back = read_id_map_csv(spark, path)
    assert back.exceptAll(id_map).count() == 0 and id_map.exceptAll(back).count() == 0

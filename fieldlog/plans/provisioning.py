"""Catalog provisioning job: upsert sites, then series, from the deployment
sheet and the destination id map, and report conflicts and unknown sites."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlog.operators import provision as pv
from fieldlog.sources.snapshots import write_snapshot
from fieldlog.sources.tables import read_table


@dataclass
class Provisioning:
    sites: DataFrame
    series: DataFrame
    conflicts: DataFrame
    unknown_sites: DataFrame
    report: DataFrame


def merged_sources(sheet: DataFrame, id_map: DataFrame) -> DataFrame:
    return pv.merge_deployment_sources(pv.valid_deployments(sheet), id_map)


def series_matches(sheet: DataFrame, id_map: DataFrame, sites: DataFrame, series: DataFrame) -> DataFrame:
    mapped = pv.map_variables(pv.unpivot_series_ids(merged_sources(sheet, id_map)))
    return pv.match_series(mapped, sites, series)


def provision_catalog(sheet: DataFrame, id_map: DataFrame, sites: DataFrame, series: DataFrame) -> Provisioning:
    """Upsert sites first; series then match against the new sites table, so
    sites inserted by this run are known."""
    merged = merged_sources(sheet, id_map)
    new_sites = pv.upsert_sites(sites, pv.reconcile_site_attributes(pv.match_sites(merged, sites)))
    site_table = new_sites.drop("action")
    matched = pv.match_series(pv.map_variables(pv.unpivot_series_ids(merged)), site_table, series)
    new_series = pv.upsert_series(series, matched)
    conflicts = pv.catalog_conflicts(matched)
    unknown = pv.unknown_sites(matched)

    def count_action(df, action, line):
        return df.where(F.col("action") == action).agg(F.count(F.lit(1)).alias("n")).select(F.lit(line).alias("line"), "n")

    report = (
        count_action(new_sites, "updated", "sites_updated")
        .unionByName(count_action(new_sites, "inserted", "sites_inserted"))
        .unionByName(count_action(new_series, "updated", "series_updated"))
        .unionByName(count_action(new_series, "inserted", "series_inserted"))
        .unionByName(conflicts.agg(F.count(F.lit(1)).alias("n")).select(F.lit("series_conflicts").alias("line"), "n"))
        .unionByName(unknown.agg(F.count(F.lit(1)).alias("n")).select(F.lit("unknown_sites").alias("line"), "n"))
    )
    return Provisioning(sites=new_sites, series=new_series, conflicts=conflicts, unknown_sites=unknown, report=report)


def run_and_write(sheet: DataFrame, id_map: DataFrame, sites: DataFrame, series: DataFrame, out_root: str) -> dict:
    """Write sites, then series (matched against the written sites), then the
    conflicts and unknown sites, each as a new snapshot."""
    spark = sites.sparkSession
    merged = merged_sources(sheet, id_map)
    new_sites = pv.upsert_sites(sites, pv.reconcile_site_attributes(pv.match_sites(merged, sites)))
    sites_path = write_snapshot(new_sites.drop("action"), out_root, "sites")
    written_sites = spark.read.parquet(sites_path)
    matched = pv.match_series(pv.map_variables(pv.unpivot_series_ids(merged)), written_sites, series)
    series_path = write_snapshot(pv.upsert_series(series, matched).drop("action"), out_root, "series")
    return {
        "sites": sites_path,
        "series": series_path,
        "catalog_conflicts": write_snapshot(pv.catalog_conflicts(matched), out_root, "catalog_conflicts"),
        "unknown_sites": write_snapshot(pv.unknown_sites(matched), out_root, "unknown_sites"),
    }


def _inputs(spark: SparkSession, root: str):
    return [read_table(spark, root, n) for n in ("deployment_sheet", "id_map", "sites", "series")]


def run_provision_catalog(spark: SparkSession, root: str) -> DataFrame:
    return provision_catalog(*_inputs(spark, root)).report


def run_valid_deployments(spark: SparkSession, root: str) -> DataFrame:
    return pv.valid_deployments(read_table(spark, root, "deployment_sheet"))


def run_merge_deployment_sources(spark: SparkSession, root: str) -> DataFrame:
    return merged_sources(read_table(spark, root, "deployment_sheet"), read_table(spark, root, "id_map"))


def _site_matches(spark: SparkSession, root: str) -> DataFrame:
    merged = run_merge_deployment_sources(spark, root)
    return pv.match_sites(merged, read_table(spark, root, "sites"))


def run_match_sites(spark: SparkSession, root: str) -> DataFrame:
    return _site_matches(spark, root).select(
        "site_code", "logger_id", "site_id", "site_name", "stored_latitude", "stored_longitude", "stored_elevation_m", "stored_location_id"
    )


def run_reconcile_site_attributes(spark: SparkSession, root: str) -> DataFrame:
    return pv.reconcile_site_attributes(_site_matches(spark, root))


def run_upsert_sites(spark: SparkSession, root: str) -> DataFrame:
    return pv.upsert_sites(read_table(spark, root, "sites"), pv.reconcile_site_attributes(_site_matches(spark, root)))


def run_unpivot_series_ids(spark: SparkSession, root: str) -> DataFrame:
    return pv.unpivot_series_ids(run_merge_deployment_sources(spark, root))


def run_map_variables(spark: SparkSession, root: str) -> DataFrame:
    return pv.map_variables(run_unpivot_series_ids(spark, root))


def run_sites_with_series(spark: SparkSession, root: str) -> DataFrame:
    return pv.sites_with_series(read_table(spark, root, "sites"), read_table(spark, root, "series"))


def run_match_series(spark: SparkSession, root: str) -> DataFrame:
    sheet, id_map, sites, series = _inputs(spark, root)
    return series_matches(sheet, id_map, sites, series)


def run_catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return pv.catalog_conflicts(run_match_series(spark, root))


def run_upsert_series(spark: SparkSession, root: str) -> DataFrame:
    return pv.upsert_series(read_table(spark, root, "series"), run_match_series(spark, root))

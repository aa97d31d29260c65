"""Catalog provisioning: merge the hand-kept deployment sheet with the
destination id map, then upsert sites and series.

All inputs are catalog-sized. Upserts produce a whole new table with an
``action`` column ('updated', 'inserted', 'unchanged'); writing it is left to
:mod:`fieldlog.sources.snapshots`. New ids are the current maximum plus a rank
over the new rows in natural-key order, so reruns assign the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlog import schemas
from fieldlog.session import number_in_order

# Destination-id column of the id map -> (logger sensor column, variable id).
VARIABLE_MAP = (
    ("depth_series_id", "ctd_depth", 1),
    ("temp_series_id", "ctd_temp", 2),
    ("conductivity_series_id", "ctd_cond", 3),
    ("turb_low_series_id", "turb_low", 4),
    ("turb_high_series_id", "turb_high", 5),
    ("board_temp_series_id", "board_temp", 6),
    ("battery_series_id", "battery", 16),
    ("signal_percent_series_id", "signal_percent", 77),
    ("signal_strength_series_id", "rssi", 78),
    ("do_pct_series_id", "do_percent", 36),
    ("do_ppm_series_id", "do_ppm", 37),
    ("do_temp_series_id", "do_temp_c", 38),
)

# Id columns melted by default; the three dissolved-oxygen columns are not.
MELTED_ID_COLUMNS = tuple(c for c, _, _ in VARIABLE_MAP[:9])

# Datum written for every provisioned site and the offset of new series.
SITE_DATUM = "WGS84"
NEW_SERIES_OFFSET_HOURS = -5.0

SHEET_COLUMNS = ("site_code", "logger_id", "name", "latitude", "longitude", "elevation_m")
MERGED_COLUMNS = SHEET_COLUMNS + ("location_id",) + schemas.ID_MAP_ID_COLUMNS


def _with_scalar(rows: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast)."""
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(scalar.withColumn("_one", F.lit(1))), "_one").drop("_one")


def valid_deployments(sheet: DataFrame) -> DataFrame:
    """Sheet rows with both a site code and a logger id (empty text counts)."""
    return sheet.where(F.col("site_code").isNotNull() & F.col("logger_id").isNotNull()).select(*SHEET_COLUMNS)


def merge_deployment_sources(deployments: DataFrame, id_map: DataFrame) -> DataFrame:
    """Full outer match of usable sheet rows and id-map rows on site code."""
    d = deployments.withColumnRenamed("site_code", "_sheet_code")
    m = id_map.drop("i").withColumnRenamed("site_code", "_map_code")
    merged = d.join(m, d["_sheet_code"] == m["_map_code"], "full")
    return merged.withColumn("site_code", F.coalesce(F.col("_sheet_code"), F.col("_map_code"))).select(*MERGED_COLUMNS)


def match_sites(merged: DataFrame, sites: DataFrame) -> DataFrame:
    """Each merged row with the stored site of its code (one row per match)."""
    stored = sites.select(
        F.col("site_code").alias("_code"),
        "site_id",
        "site_name",
        F.col("latitude").alias("stored_latitude"),
        F.col("longitude").alias("stored_longitude"),
        F.col("elevation_m").alias("stored_elevation_m"),
        F.col("location_id").alias("stored_location_id"),
    )
    m = merged.withColumnRenamed("location_id", "map_location_id")
    return m.join(stored, m["site_code"] == stored["_code"], "left").drop("_code")


def reconcile_site_attributes(matched: DataFrame) -> DataFrame:
    """One set of site attributes per matched row: sheet value, else stored
    value, else a default (0, or for the name the code, then the logger)."""
    zero = F.lit(0.0)
    return matched.select(
        "site_code",
        "logger_id",
        "site_id",
        F.coalesce(F.col("name"), F.col("site_name"), F.col("site_code"), F.col("logger_id"), F.lit("0")).alias("name"),
        F.coalesce(F.col("latitude"), F.col("stored_latitude"), zero).alias("latitude"),
        F.coalesce(F.col("longitude"), F.col("stored_longitude"), zero).alias("longitude"),
        F.coalesce(F.col("elevation_m"), F.col("stored_elevation_m"), zero).alias("elevation_m"),
        F.coalesce(F.col("map_location_id"), F.col("stored_location_id"), F.lit(0).cast("long")).alias("location_id"),
    )


def upsert_sites(sites: DataFrame, reconciled: DataFrame) -> DataFrame:
    """New sites table: sites named by code are updated, new codes inserted.

    One attribute set per code wins, the one with the largest logger id. The
    coordinates are rounded half-up to six decimals and the datum set."""
    pick = F.max(
        F.struct(
            F.col("logger_id").isNotNull().alias("has_logger"),
            F.col("logger_id"),
            F.col("name"),
            F.col("latitude"),
            F.col("longitude"),
            F.col("elevation_m"),
            F.col("location_id"),
        )
    )
    chosen = (
        reconciled.where(F.col("site_code").isNotNull())
        .groupBy("site_code")
        .agg(pick.alias("w"))
        .select(
            F.col("site_code").alias("_code"),
            F.col("w.name").alias("_name"),
            F.round(F.col("w.latitude"), 6).alias("_lat"),
            F.round(F.col("w.longitude"), 6).alias("_lon"),
            F.round(F.col("w.elevation_m"), 6).alias("_elev"),
            F.col("w.location_id").alias("_loc"),
        )
    )
    joined = sites.join(chosen, sites["site_code"] == chosen["_code"], "left")
    hit = F.col("_code").isNotNull()
    updated = joined.select(
        "site_id",
        "site_code",
        F.when(hit, F.col("_name")).otherwise(F.col("site_name")).alias("site_name"),
        F.when(hit, F.col("_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(hit, F.col("_lon")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(hit, F.col("_elev")).otherwise(F.col("elevation_m")).alias("elevation_m"),
        F.when(hit, F.lit(SITE_DATUM)).otherwise(F.col("datum")).alias("datum"),
        F.when(hit, F.col("_loc")).otherwise(F.col("location_id")).alias("location_id"),
        "portal_token",
        "feature_guid",
        F.when(hit, F.lit("updated")).otherwise(F.lit("unchanged")).alias("action"),
    )
    base = sites.agg(F.coalesce(F.max("site_id"), F.lit(0).cast("long")).alias("_max"))
    new = chosen.join(sites.select(F.col("site_code").alias("_stored")), chosen["_code"] == F.col("_stored"), "left_anti")
    numbered = number_in_order(_with_scalar(new, base), ["_code"], "_rank", "inserted-sites")
    inserted = numbered.select(
        (F.col("_max") + F.col("_rank")).cast("long").alias("site_id"),
        F.col("_code").alias("site_code"),
        F.col("_name").alias("site_name"),
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        F.col("_elev").alias("elevation_m"),
        F.lit(SITE_DATUM).alias("datum"),
        F.col("_loc").alias("location_id"),
        F.lit(None).cast("string").alias("portal_token"),
        F.lit(None).cast("string").alias("feature_guid"),
        F.lit("inserted").alias("action"),
    )
    return updated.unionByName(inserted)


def unpivot_series_ids(merged: DataFrame, id_columns=MELTED_ID_COLUMNS) -> DataFrame:
    """One row per merged row and destination id above 0."""
    long = merged.unpivot(["site_code", "logger_id"], list(id_columns), "id_column", "archive_series_id")
    return long.where(F.col("archive_series_id") > 0)


def variable_map(spark) -> DataFrame:
    return spark.createDataFrame(list(VARIABLE_MAP), "id_column string, column_name string, variable_id int")


def map_variables(melted: DataFrame) -> DataFrame:
    """Each melted id with the logger column and variable it stands for."""
    vm = F.broadcast(variable_map(melted.sparkSession))
    return melted.join(vm, "id_column").select("site_code", "logger_id", "column_name", "variable_id", "archive_series_id")


def sites_with_series(sites: DataFrame, series: DataFrame) -> DataFrame:
    """Every site with each stored series; sites without series kept."""
    s = series.select("site_id", "series_id", "table_name", "column_name", "variable_id", "archive_series_id")
    return sites.select("site_id", "site_code").join(s, "site_id", "left").select(
        "site_id", "site_code", "series_id", "table_name", "column_name", "variable_id", "archive_series_id"
    )


def match_series(mapped: DataFrame, sites: DataFrame, series: DataFrame) -> DataFrame:
    """Stored series for each mapped id, matched on site id, site code,
    logger column and variable (one row per match; null when none)."""
    codes = sites.select(F.col("site_code").alias("_code"), "site_id")
    with_site = mapped.join(codes, mapped["site_code"] == codes["_code"], "left").drop("_code")
    stored = sites_with_series(sites, series).select(
        F.col("site_id").alias("_sid"),
        F.col("site_code").alias("_scode"),
        F.col("column_name").alias("_col"),
        F.col("variable_id").alias("_var"),
        "series_id",
        F.col("table_name").alias("stored_table_name"),
        F.col("archive_series_id").alias("stored_archive_series_id"),
    )
    cond = (
        (with_site["site_id"] == stored["_sid"])
        & (with_site["site_code"] == stored["_scode"])
        & (with_site["column_name"] == stored["_col"])
        & (with_site["variable_id"] == stored["_var"])
    )
    return with_site.join(stored, cond, "left").select(
        "site_code",
        "logger_id",
        "site_id",
        "column_name",
        "variable_id",
        "archive_series_id",
        "series_id",
        "stored_table_name",
        "stored_archive_series_id",
    )


def catalog_conflicts(matched: DataFrame) -> DataFrame:
    """Stored series whose destination id or logger differs from the sheet."""
    m = matched.where(F.col("series_id").isNotNull())
    archive = m.where(
        F.col("stored_archive_series_id").isNotNull() & ~F.col("stored_archive_series_id").eqNullSafe(F.col("archive_series_id"))
    ).select(
        "series_id",
        "site_code",
        "column_name",
        F.lit("archive_id").alias("kind"),
        F.col("stored_archive_series_id").cast("string").alias("stored"),
        F.col("archive_series_id").cast("string").alias("incoming"),
    )
    logger = m.where(F.col("stored_table_name").isNotNull() & ~F.col("stored_table_name").eqNullSafe(F.col("logger_id"))).select(
        "series_id",
        "site_code",
        "column_name",
        F.lit("logger").alias("kind"),
        F.col("stored_table_name").alias("stored"),
        F.col("logger_id").alias("incoming"),
    )
    return archive.unionByName(logger)


def unknown_sites(matched: DataFrame) -> DataFrame:
    """Distinct site codes that match no stored site."""
    return matched.where(F.col("site_id").isNull()).select("site_code").distinct()


def upsert_series(series: DataFrame, matched: DataFrame) -> DataFrame:
    """New series table: matched series repointed to the sheet's logger and
    destination id (largest id wins), unmatched ids inserted."""
    placed = matched.where(F.col("site_id").isNotNull())
    pick = F.max(F.struct("archive_series_id", "logger_id", "column_name", "site_id", "variable_id"))
    updates = (
        placed.where(F.col("series_id").isNotNull())
        .groupBy("series_id")
        .agg(pick.alias("w"))
        .select(
            F.col("series_id").alias("_sid"),
            F.col("w.logger_id").alias("_table"),
            F.col("w.column_name").alias("_col"),
            F.col("w.site_id").alias("_site"),
            F.col("w.variable_id").alias("_var"),
            F.col("w.archive_series_id").alias("_aid"),
        )
    )
    joined = series.join(updates, series["series_id"] == updates["_sid"], "left")
    hit = F.col("_sid").isNotNull()
    updated = joined.select(
        "series_id",
        F.when(hit, F.col("_site")).otherwise(F.col("site_id")).alias("site_id"),
        F.when(hit, F.col("_var")).otherwise(F.col("variable_id")).alias("variable_id"),
        F.when(hit, F.col("_table")).otherwise(F.col("table_name")).alias("table_name"),
        F.when(hit, F.col("_col")).otherwise(F.col("column_name")).alias("column_name"),
        F.when(hit, F.lit(NEW_SERIES_OFFSET_HOURS)).otherwise(F.col("utc_offset_hours")).alias("utc_offset_hours"),
        "valid_from",
        "valid_to",
        F.when(hit, F.col("_aid")).otherwise(F.col("archive_series_id")).alias("archive_series_id"),
        "series_guid",
        F.when(hit, F.lit("updated")).otherwise(F.lit("unchanged")).alias("action"),
    )
    key = ["logger_id", "column_name", "site_id", "variable_id", "archive_series_id"]
    new = placed.where(F.col("series_id").isNull()).select(*key).distinct()
    base = series.agg(F.coalesce(F.max("series_id"), F.lit(0).cast("long")).alias("_max"))
    numbered = number_in_order(_with_scalar(new, base), key, "_rank", "inserted-series")
    inserted = numbered.select(
        (F.col("_max") + F.col("_rank")).cast("long").alias("series_id"),
        F.col("site_id"),
        F.col("variable_id").cast("int").alias("variable_id"),
        F.col("logger_id").alias("table_name"),
        "column_name",
        F.lit(NEW_SERIES_OFFSET_HOURS).alias("utc_offset_hours"),
        F.lit(None).cast("string").alias("valid_from"),
        F.lit(None).cast("string").alias("valid_to"),
        "archive_series_id",
        F.lit(None).cast("string").alias("series_guid"),
        F.lit("inserted").alias("action"),
    )
    return updated.unionByName(inserted)

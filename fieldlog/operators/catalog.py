"""Series and site catalog operators.

The catalog is small next to the uploads, so these plans are cheap; they fix
which (table, column) pairs an extraction reads and the window of each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlog.functions import clocks

# Request defaults: an absent start means 2000-01-01 00:00 at UTC-5.
DEFAULT_REQUEST_START = dt.datetime(2000, 1, 1, 5, 0, tzinfo=dt.timezone.utc)

SERIES_COLUMNS = (
    "series_id",
    "site_id",
    "variable_id",
    "table_name",
    "column_name",
    "utc_offset_hours",
    "valid_from",
    "valid_to",
    "archive_series_id",
    "series_guid",
)


def select_series(series: DataFrame, required: str = "archive_series_id", table: str | None = None, column: str | None = None) -> DataFrame:
    """Distinct catalog rows whose required destination column is set (0 counts
    as set), optionally for one logger table or column (exact text)."""
    cond = F.col(required).isNotNull()
    if table is not None:
        cond = cond & (F.col("table_name") == F.lit(table))
    if column is not None:
        cond = cond & (F.col("column_name") == F.lit(column))
    return series.where(cond).select(*SERIES_COLUMNS).distinct()


def with_series_clock(series: DataFrame) -> DataFrame:
    """Add the rounded offset ``h``, its fixed zone name and the validity
    bounds as instants (``valid_from_ts``, ``valid_to_ts``)."""
    h = clocks.round_offset(F.col("utc_offset_hours"))
    return (
        series.withColumn("h", h)
        .withColumn("zone", clocks.fixed_zone_name(F.col("h")))
        .withColumn("valid_from_ts", clocks.wall_to_instant(clocks.parse_wall_text(F.col("valid_from")), F.col("h")))
        .withColumn("valid_to_ts", clocks.wall_to_instant(clocks.parse_wall_text(F.col("valid_to")), F.col("h")))
    )


def localize_series(series: DataFrame) -> DataFrame:
    """Every series with its filled, rounded offset, zone name and validity
    bounds as instants; unparseable bounds are null."""
    return with_series_clock(series).select(
        "series_id",
        F.col("h").alias("utc_offset_hours"),
        "zone",
        F.col("valid_from_ts").alias("valid_from"),
        F.col("valid_to_ts").alias("valid_to"),
    )


def overlap_condition(start: dt.datetime, end: dt.datetime) -> F.Column:
    s, e = clocks.instant_lit(start), clocks.instant_lit(end)
    return (F.col("valid_to_ts").isNull() | (F.col("valid_to_ts") >= s)) & (
        F.col("valid_from_ts").isNull() | (F.col("valid_from_ts") <= e)
    )


def series_overlapping(series: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Deployments overlapping [start, end]; open ends are unbounded and the
    instants are compared inclusively."""
    return (
        with_series_clock(series)
        .where(overlap_condition(start, end))
        .select("series_id", F.col("valid_from_ts").alias("valid_from"), F.col("valid_to_ts").alias("valid_to"))
    )


def publishable_sites(sites: DataFrame) -> DataFrame:
    """Sites with an archive location or a portal token; a null location
    becomes 0."""
    return (
        sites.where(F.col("location_id").isNotNull() | F.col("portal_token").isNotNull())
        .select(
            "site_id",
            "site_code",
            F.coalesce(F.col("location_id"), F.lit(0).cast("long")).alias("location_id"),
            "portal_token",
            "feature_guid",
        )
        .distinct()
    )


def series_with_sites(series: DataFrame, sites: DataFrame) -> DataFrame:
    """Inner match of series and publishable sites on site_id."""
    return series.join(publishable_sites(sites), "site_id", "inner")


def clamp_series_window(
    series: DataFrame,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    hours: float | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Intersect a request with each series' validity interval.

    ``hours`` looks back from ``now`` and applies only when neither bound is
    given. An absent start is 2000-01-01 00:00 at UTC-5 and an absent end is
    ``now`` plus one day. Null validity bounds are ignored.
    """
    return with_query_window(with_series_clock(series), start, end, hours, now).select("series_id", "query_start", "query_end")


def resolve_request(start, end, hours, now):
    now = clocks.to_utc(now or dt.datetime.now(dt.timezone.utc))
    if hours is not None and start is None and end is None:
        start = now - dt.timedelta(hours=hours)
    start = clocks.to_utc(start) if start is not None else DEFAULT_REQUEST_START
    end = clocks.to_utc(end) if end is not None else now + dt.timedelta(days=1)
    return start, end


def with_query_window(clocked: DataFrame, start=None, end=None, hours=None, now=None) -> DataFrame:
    start, end = resolve_request(start, end, hours, now)
    return clocked.withColumn("query_start", F.greatest(clocks.instant_lit(start), F.col("valid_from_ts"))).withColumn(
        "query_end", F.least(clocks.instant_lit(end), F.col("valid_to_ts"))
    )


WINDOW_COLUMNS = (
    "series_id",
    "site_id",
    "site_code",
    "table_name",
    "column_name",
    "utc_offset_hours",
    "zone",
    "valid_from",
    "valid_to",
    "query_start",
    "query_end",
    "archive_series_id",
    "series_guid",
    "location_id",
    "portal_token",
    "feature_guid",
)


def series_windows(
    series: DataFrame,
    sites: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    required: str = "archive_series_id",
    table: str | None = None,
    column: str | None = None,
) -> DataFrame:
    """The series an extraction reads, each with its zone and query window.

    Selected by required column, overlap with [start, end] and a publishable
    site; ``query_start``/``query_end`` clamp the request to the deployment.
    """
    chosen = with_series_clock(select_series(series, required, table, column)).where(overlap_condition(start, end))
    windowed = with_query_window(series_with_sites(chosen, sites), start, end)
    return windowed.select(
        "series_id",
        "site_id",
        "site_code",
        "table_name",
        "column_name",
        F.col("h").alias("utc_offset_hours"),
        "zone",
        F.col("valid_from_ts").alias("valid_from"),
        F.col("valid_to_ts").alias("valid_to"),
        "query_start",
        "query_end",
        "archive_series_id",
        "series_guid",
        "location_id",
        "portal_token",
        "feature_guid",
    )

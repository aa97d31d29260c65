"""Archive CSV and portal JSON payloads built from observations.

Bodies are assembled in two levels: lines are first sorted and joined per
destination series and local day (many small groups, in parallel), and the
day chunks are then concatenated in order. No task sorts all rows of a
series, and a month or a series body is only as large as its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlog.functions import clocks
from fieldlog.session import bounded_broadcast, spread

APPEND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Quality fields of an archive append line after time and value.
APPEND_QUALITY_FIELDS = ("flag", "grade", "interpolation", "approval", "note")


def resolve_target_zone(windows: DataFrame, archive_series: DataFrame, locations: DataFrame) -> DataFrame:
    """UTC offset of the location that owns each destination series.

    One row per distinct (archive_series_id, location_id) of the selected
    series. A non-zero site location must own the archive series; 0 accepts
    any. Missing or mismatched series and locations are unresolved."""
    pairs = windows.select("archive_series_id", "location_id").distinct()
    a = archive_series.select(F.col("archive_series_id").alias("_aid"), F.col("location_id").alias("_owner"))
    loc = locations.select(F.col("location_id").alias("_lid"), F.col("utc_offset_hours").alias("_offset"))
    joined = pairs.join(a, pairs["archive_series_id"] == a["_aid"], "left").join(loc, F.col("_owner") == loc["_lid"], "left")
    resolved = (
        F.col("_aid").isNotNull()
        & F.col("_lid").isNotNull()
        & ((F.col("location_id") == 0) | (F.col("_owner") == F.col("location_id")))
    )
    offset = F.bround(F.col("_offset"), 0)
    return joined.select(
        "archive_series_id",
        "location_id",
        F.coalesce(resolved, F.lit(False)).alias("resolved"),
        F.when(resolved, offset).alias("utc_offset_hours"),
        F.when(resolved, clocks.fixed_zone_name(offset)).alias("zone"),
    )


def localize_observations(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """Observations of resolved destinations with ``local_ts``, the instant as
    wall time at the destination's offset. The zone table has one row per
    destination pair (catalog-sized) and is broadcast within the row bound."""
    z = zones.where(F.col("resolved")).select("archive_series_id", "location_id", "utc_offset_hours")
    joined = observations.join(bounded_broadcast(z), ["archive_series_id", "location_id"])
    return joined.withColumn("local_ts", clocks.instant_to_wall(F.col("ts"), F.col("utc_offset_hours")))


def gather_days(localized: DataFrame) -> DataFrame:
    """Bring the observations of each destination series and local day into one
    task. Bodies built from them afterwards shuffle no lines, which as text are
    several times larger."""
    rows = localized.select("series_id", "archive_series_id", "local_ts", "value")
    return spread(rows, "archive_series_id", F.to_date("local_ts"))


def append_line(local_ts: Column, value: Column) -> Column:
    """'time,value,flag,grade,interpolation,approval,note' with empty
    quality fields and an empty field for a null value."""
    fields = [F.date_format(local_ts, APPEND_TIME_FORMAT), F.coalesce(value.cast("string"), F.lit(""))]
    fields += [F.lit("")] * len(APPEND_QUALITY_FIELDS)
    return F.concat_ws(",", *fields)


def format_append_rows(localized: DataFrame) -> DataFrame:
    return localized.select("series_id", "archive_series_id", "local_ts", "value", append_line(F.col("local_ts"), F.col("value")).alias("line"))


def _day_chunks(keys: list, lines: DataFrame) -> DataFrame:
    """The lines of each key and local day as one text, ordered by local time,
    series and value (nulls last), one newline after each line."""
    entry = F.struct(
        F.col("local_ts"), F.col("series_id"), F.col("value").isNull().alias("null_value"), F.col("value"), F.col("line")
    )
    dated = lines.select(*keys, "series_id", "local_ts", "value", "line", F.to_date("local_ts").alias("day"))
    return dated.groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("local_ts").alias("first_ts"),
        F.max("local_ts").alias("last_ts"),
        F.concat(F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["line"]), "\n"), F.lit("\n")).alias("payload"),
    )


def _ordered_body(keys: list, lines: DataFrame) -> DataFrame:
    """Join the day chunks of each key into one body."""
    return _day_chunks(keys, lines).groupBy(*keys).agg(
        F.sum("n_points").alias("n_points"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("day", "payload"))), lambda x: x["payload"]), "").alias("payload"),
    )


def series_csv_chunks(lines: DataFrame) -> DataFrame:
    """The bodies of :func:`series_csv_payloads` cut at local midnight: one row
    per destination series and ``day``. Joined in order of ``day`` the chunks are
    the whole body, which as one value could not grow past 2 GB."""
    return _day_chunks(["archive_series_id"], lines)


def series_csv_payloads(lines: DataFrame) -> DataFrame:
    """One headerless CSV body per destination series, all deployments that
    feed it merged in time order; duplicate lines are kept."""
    body = _ordered_body(["archive_series_id"], lines)
    return body.select("archive_series_id", "n_points", "first_ts", "last_ts", "payload")


def monthly_csv_payloads(lines: DataFrame) -> DataFrame:
    """Backfill bodies: null values dropped, one body per destination series
    and local calendar month."""
    dated = lines.where(F.col("value").isNotNull()).withColumn("year", F.year("local_ts")).withColumn("month", F.month("local_ts"))
    body = _ordered_body(["archive_series_id", "year", "month"], dated)
    return body.select("archive_series_id", "year", "month", "n_points", "payload")


def archive_sync_plan(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """Per destination series: whether every (series, location) pair feeding
    it resolves, deployments, points, values and time span; nothing is sent."""
    z = zones.select("archive_series_id", "location_id", "resolved")
    joined = observations.join(bounded_broadcast(z), ["archive_series_id", "location_id"], "left")
    return joined.groupBy("archive_series_id").agg(
        F.bool_and(F.coalesce(F.col("resolved"), F.lit(False))).alias("resolved"),
        F.count_distinct("series_id").alias("n_series"),
        F.count(F.lit(1)).alias("n_points"),
        F.count("value").alias("n_values"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def portal_observations(observations: DataFrame) -> DataFrame:
    """Observations a portal document can carry: token, feature and GUID set."""
    return observations.where(F.col("portal_token").isNotNull() & F.col("feature_guid").isNotNull() & F.col("series_guid").isNotNull())


PORTAL_OFFSET_HOURS = -5.0
PORTAL_TIME_SUFFIX = "-05:00"


def portal_timestamp(ts: Column) -> Column:
    wall = clocks.instant_to_wall(ts, PORTAL_OFFSET_HOURS)
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(PORTAL_TIME_SUFFIX))


def site_json_payloads(observations: DataFrame) -> DataFrame:
    """One JSON document per (token, feature, instant): 'sampling_feature',
    'timestamp', then one key per series GUID with its value or null.

    Per GUID the latest arrival wins, then the largest value. A document
    carries only the series of one site at one instant, so each group is
    small."""
    arrival_s = F.unix_seconds(F.col("ts")) - F.col("time_correction_s") + F.col("server_offset_s")
    per_guid = (
        portal_observations(observations)
        .groupBy("portal_token", "feature_guid", "ts", "series_guid")
        .agg(F.max(F.struct(arrival_s.alias("arrival_s"), F.col("value").alias("value"))).getField("value").alias("value"))
    )
    grouped = per_guid.groupBy("portal_token", "feature_guid", "ts").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("series_guid", "value")))).alias("_values"),
    )
    head = F.to_json(F.struct(F.col("feature_guid").alias("sampling_feature"), portal_timestamp(F.col("ts")).alias("timestamp")))
    values = F.to_json(F.col("_values"), {"ignoreNullFields": "false"})
    document = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(","), F.expr("substring(_body, 2)"))
    return (
        grouped.withColumn("_head", head)
        .withColumn("_body", values)
        .select("portal_token", "feature_guid", "ts", "n_values", document.alias("document"))
    )

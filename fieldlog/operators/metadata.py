"""Interval-annotation (metadata) compaction operators.

An annotation is often stored as several pieces that differ only in ids,
ranges and modification times. Compaction groups identical pieces, keeps one
survivor per group stretched over the group's envelope, and deletes the other
pieces together with boilerplate and empty annotations.

Scale: the group key is hashed into ``group_id`` and every per-group result
(size, envelope, survivor) is one partial aggregation, so even a group holding
a large share of all rows is combined map-side instead of being sorted in one
task, as a window over the group would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlog.functions.clocks import wall_micros
from fieldlog.functions.xml_attrs import xml_root_attributes
from fieldlog.session import bounded_broadcast, fan_out

# Comments left behind by correction edits; such notes are deleted.
JUNK_NOTE_PHRASES = ("Correction was edited", "Correction was marked as undone", "Correction was marked as done")

# Attributes outside the duplicate key: ranges and per-piece ids and times.
NON_KEY_ATTRIBUTES = ("startTime", "endTime", "AQMetadataID", "LastModifiedTime")
# Attributes compared as numbers in the duplicate key.
NUMERIC_KEY_ATTRIBUTES = ("dateApplied", "dateAppliedTZBias", "modifiedPoints")

# Open-range sentinels of blob ranges.
OPEN_START = "1899-12-30 00:00:00"
OPEN_END = "4637-11-26 00:00:00"
BLOB_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_BLOB_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"

DELETE_REASONS = ("duplicate", "junk", "empty_approval", "empty_grade", "empty_interpolation")


def attr(name: str) -> Column:
    return F.try_element_at(F.col("attrs"), F.lit(name))


def expand_metadata_attributes(meta: DataFrame) -> DataFrame:
    """Every annotation with its root attributes as ``attrs`` and ``parsed``.
    Parsing runs in Python workers, so an under-split table is spread first."""
    return fan_out(meta, ["meta_id"]).withColumn("attrs", xml_root_attributes(F.col("xml_blob"))).withColumn("parsed", F.col("attrs").isNotNull())


def describe_archive_series(archive_series: DataFrame, locations: DataFrame, parameters: DataFrame) -> DataFrame:
    """Each archive series with its location code, parameter and the label
    ``parameter.label@location`` (null when any part is null)."""
    loc = locations.select("location_id", "location_code")
    par = parameters.select("parameter_id", "parameter")
    described = archive_series.join(loc, "location_id", "left").join(par, "parameter_id", "left")
    return described.select(
        "archive_series_id",
        "label",
        "location_code",
        "parameter_id",
        "parameter",
        F.concat(F.col("parameter"), F.lit("."), F.col("label"), F.lit("@"), F.col("location_code")).alias("text_id"),
    )


def with_series_flag(expanded: DataFrame, archive_series: DataFrame) -> DataFrame:
    """Add ``orphan``: the annotation's archive series is unknown."""
    known = bounded_broadcast(archive_series.select(F.col("archive_series_id").alias("_known_id")).distinct())
    joined = expanded.join(known, expanded["archive_series_id"] == known["_known_id"], "left")
    return joined.withColumn("orphan", F.col("_known_id").isNull()).drop("_known_id")


def metadata_with_series(meta: DataFrame, described: DataFrame) -> DataFrame:
    """Each annotation with its series' text id; unknown series are orphans."""
    d = bounded_broadcast(described.select(F.col("archive_series_id").alias("_sid"), "text_id"))
    joined = meta.join(d, meta["archive_series_id"] == d["_sid"], "left")
    return joined.select("meta_id", "archive_series_id", "type_name", "text_id", F.col("_sid").isNull().alias("orphan"))


def cleanable(expanded: DataFrame, archive_series: DataFrame) -> DataFrame:
    """Annotations compaction works on: known series and a well-formed blob."""
    return with_series_flag(expanded, archive_series).where(~F.col("orphan") & F.col("parsed")).drop("orphan")


def _blob_time(name: str, sentinel: str) -> Column:
    value = attr(name)
    parsed = F.when(value.rlike(_BLOB_TIME_PATTERN), value.try_cast("timestamp_ntz"))
    return F.when(value.isNull(), F.expr(f"TIMESTAMP_NTZ '{sentinel}'")).otherwise(parsed)


def type_metadata(expanded: DataFrame) -> DataFrame:
    """Blob range (open ends as sentinels) and the numeric attributes."""
    return expanded.where(F.col("parsed")).select(
        "meta_id",
        _blob_time("startTime", OPEN_START).alias("blob_start"),
        _blob_time("endTime", OPEN_END).alias("blob_end"),
        attr("dateApplied").try_cast("double").alias("date_applied_num"),
        attr("dateAppliedTZBias").try_cast("double").alias("tz_bias"),
        attr("modifiedPoints").try_cast("double").alias("modified_points"),
    )


def duplicate_key(annotations: DataFrame) -> Column:
    """Hash of the duplicate key: series, type, date applied and every blob
    attribute except ranges and per-piece ids; the numeric attributes compare
    as numbers, the others as exact text, and an absent attribute equals only
    an absent one."""
    skipped = ", ".join(f"'{a}'" for a in NON_KEY_ATTRIBUTES + NUMERIC_KEY_ATTRIBUTES)
    text_attrs = F.expr(f"array_sort(map_entries(map_filter(attrs, (k, v) -> NOT array_contains(array({skipped}), k))))")
    numeric = []
    for name in NUMERIC_KEY_ATTRIBUTES:
        raw = attr(name)
        num = raw.try_cast("decimal(38,10)")
        numeric.append(F.struct(raw.isNotNull().alias("present"), num.alias("num"), F.when(num.isNull(), raw).alias("raw")).alias(name))
    key = F.struct(
        F.col("archive_series_id"),
        F.col("type_name"),
        # JSON would keep no more than milliseconds.
        wall_micros(F.col("date_applied")).alias("date_applied"),
        text_attrs.alias("attrs"),
        *numeric,
    )
    return F.sha2(F.to_json(key), 256)


def group_summaries(keyed: DataFrame) -> DataFrame:
    """Per duplicate group: size, envelope and survivor.

    The survivor is the piece with a null start if any, else the latest
    start; ties go to a null, else the latest, modification time, then the
    largest meta_id. Nulls are ignored by the envelope."""
    rank = F.struct(
        F.col("start_time").isNull(),
        F.col("start_time"),
        F.col("date_modified").isNull(),
        F.col("date_modified"),
        F.col("meta_id"),
    )
    return keyed.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("start_time").alias("min_start"),
        F.max("end_time").alias("max_end"),
        F.max(rank).getField("meta_id").alias("survivor_meta_id"),
    )


def dedupe_metadata(clean: DataFrame) -> DataFrame:
    """Each cleanable annotation with ``group_id``, its group's size and
    envelope, and whether it is the group's survivor."""
    keyed = clean.withColumn("group_id", duplicate_key(clean))
    groups = group_summaries(keyed)
    return keyed.join(groups, "group_id").withColumn("survivor", F.col("meta_id") == F.col("survivor_meta_id"))


def metadata_envelopes(deduped: DataFrame) -> DataFrame:
    return deduped.where(F.col("survivor")).select(
        F.col("meta_id").alias("survivor_meta_id"), "archive_series_id", "type_name", "n", "min_start", "max_end"
    )


def metadata_range_updates(deduped: DataFrame) -> DataFrame:
    """Survivors whose range differs (null-safely) from the group envelope."""
    same = F.col("start_time").eqNullSafe(F.col("min_start")) & F.col("end_time").eqNullSafe(F.col("max_end"))
    return deduped.where(F.col("survivor") & ~same).select(
        "meta_id",
        F.col("start_time").alias("old_start"),
        F.col("end_time").alias("old_end"),
        F.col("min_start").alias("new_start"),
        F.col("max_end").alias("new_end"),
    )


def _root_attribute_pattern(name: str) -> str:
    return r"^(\s*(?:<\?[^?]*\?>\s*)?<[^\s>/]+(?:\s+[^\s=>/]+\s*=\s*\"[^\"]*\")*?\s+" + name + r"\s*=\s*\")[^\"]*(\")"


def rewrite_blob_range(blob: Column, new_start: Column, new_end: Column) -> Column:
    """Replace the values of the root's existing startTime and endTime
    attributes with the new bounds at millisecond precision; attributes that
    are absent stay absent and a null bound leaves its attribute as is."""
    out = blob
    for name, value in (("startTime", new_start), ("endTime", new_end)):
        text = F.date_format(value, BLOB_TIME_FORMAT)
        replaced = F.regexp_replace(out, F.lit(_root_attribute_pattern(name)), F.concat(F.lit("$1"), text, F.lit("$2")))
        out = F.when(value.isNull(), out).otherwise(replaced)
    return out


def rewrite_metadata_range(updates: DataFrame, deduped: DataFrame) -> DataFrame:
    blobs = deduped.select("meta_id", "xml_blob")
    return updates.join(blobs, "meta_id").select(
        "meta_id", "new_start", "new_end", rewrite_blob_range(F.col("xml_blob"), F.col("new_start"), F.col("new_end")).alias("new_blob")
    )


def is_junk_note() -> Column:
    return (F.col("type_name") == "NOTE") & attr("comment").isin(*JUNK_NOTE_PHRASES)


def is_empty_approval() -> Column:
    return (F.col("type_name") == "APPROVALCODE") & (attr("code") == "-1") & (attr("comment") == "")


def is_empty_grade() -> Column:
    return (F.col("type_name") == "DATAGRADE") & (attr("value") == "-1.000") & (attr("comment") == "")


def is_empty_interpolation() -> Column:
    return (F.col("type_name") == "INTERPOLATIONCODE") & (attr("comment") == "") & attr("value").isNull()


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def junk_notes(clean: DataFrame) -> DataFrame:
    return clean.where(_flag(is_junk_note())).select("meta_id", "archive_series_id", attr("comment").alias("comment"))


def empty_approvals(clean: DataFrame) -> DataFrame:
    return clean.where(_flag(is_empty_approval())).select("meta_id", "archive_series_id")


def empty_grades(clean: DataFrame) -> DataFrame:
    return clean.where(_flag(is_empty_grade())).select("meta_id", "archive_series_id")


def empty_interpolations(clean: DataFrame) -> DataFrame:
    return clean.where(_flag(is_empty_interpolation())).select("meta_id", "archive_series_id")


def classify(deduped: DataFrame) -> DataFrame:
    """Add the rule flags and ``reason``, the first deletion reason (null
    when the annotation stays)."""
    flagged = (
        deduped.withColumn("is_duplicate", ~F.col("survivor"))
        .withColumn("is_junk", _flag(is_junk_note()))
        .withColumn("is_empty_approval", _flag(is_empty_approval()))
        .withColumn("is_empty_grade", _flag(is_empty_grade()))
        .withColumn("is_empty_interpolation", _flag(is_empty_interpolation()))
    )
    flags = ["is_duplicate", "is_junk", "is_empty_approval", "is_empty_grade", "is_empty_interpolation"]
    reason = None
    for flag, label in zip(flags, DELETE_REASONS):
        reason = F.when(F.col(flag), F.lit(label)) if reason is None else reason.when(F.col(flag), F.lit(label))
    return flagged.withColumn("reason", reason)


def metadata_delete_set(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("meta_id", "archive_series_id", "reason")


def metadata_cleanup_summary(classified: DataFrame, updates: DataFrame, described: DataFrame, min_changes: int = 2) -> DataFrame:
    """Eight counts per archive series with at least ``min_changes`` changes.

    Rule counts are taken before deduplication, so they can overlap with
    duplicates. Each group has exactly one survivor, so counting survivors
    counts distinct groups without a distinct aggregate."""
    updated = updates.select("meta_id", F.lit(True).alias("is_updated"))
    rows = classified.join(updated, "meta_id", "left")
    counts = rows.groupBy("archive_series_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("survivor")).alias("unique_groups"),
        F.count_if(F.col("is_junk")).alias("junk"),
        F.count_if(F.col("is_empty_approval")).alias("empty_approvals"),
        F.count_if(F.col("is_empty_grade")).alias("empty_grades"),
        F.count_if(F.col("is_empty_interpolation")).alias("empty_interpolations"),
        F.count_if(F.coalesce(F.col("is_updated"), F.lit(False))).alias("updated"),
    ).withColumn("duplicates", F.col("total") - F.col("unique_groups"))
    changes = F.col("duplicates") + F.col("junk") + F.col("empty_approvals") + F.col("empty_grades") + F.col("empty_interpolations") + F.col("updated")
    labels = described.select("archive_series_id", "text_id")
    return counts.where(changes >= min_changes).join(labels, "archive_series_id", "left").select(
        "archive_series_id",
        "text_id",
        "total",
        "unique_groups",
        "duplicates",
        "junk",
        "empty_approvals",
        "empty_grades",
        "empty_interpolations",
        "updated",
    )


def metadata_type_profile(deduped: DataFrame) -> DataFrame:
    """Per series and type: annotations, groups, largest group and open ranges."""
    return deduped.groupBy("archive_series_id", "type_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("survivor")).alias("n_groups"),
        F.max("n").alias("max_pieces"),
        F.count_if(F.col("start_time").isNull() | F.col("end_time").isNull()).alias("open_ranges"),
    )


def orphan_metadata(expanded: DataFrame, archive_series: DataFrame) -> DataFrame:
    """Annotations compaction cannot touch, by series and reason ('orphan'
    for an unknown series, else 'malformed' for a blob that does not parse)."""
    flagged = with_series_flag(expanded, archive_series)
    reason = F.when(F.col("orphan"), F.lit("orphan")).when(~F.col("parsed"), F.lit("malformed"))
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("archive_series_id", "reason")
        .agg(F.count(F.lit(1)).alias("n"), F.min("date_modified").alias("first_modified"), F.max("date_modified").alias("last_modified"))
    )


def cleaned_metadata(meta: DataFrame, delete_set: DataFrame, rewrites: DataFrame) -> DataFrame:
    """The annotation table after compaction: deletions removed and range
    updates written into the columns and the blob; orphans and malformed
    blobs pass through unchanged."""
    kept = meta.join(delete_set.select("meta_id"), "meta_id", "left_anti")
    r = rewrites.select("meta_id", "new_start", "new_end", "new_blob", F.lit(True).alias("_updated"))
    joined = kept.join(r, "meta_id", "left")
    upd = F.coalesce(F.col("_updated"), F.lit(False))
    return joined.select(
        "meta_id",
        "archive_series_id",
        "type_name",
        F.when(upd, F.col("new_start")).otherwise(F.col("start_time")).alias("start_time"),
        F.when(upd, F.col("new_end")).otherwise(F.col("end_time")).alias("end_time"),
        "date_applied",
        "date_modified",
        F.when(upd, F.col("new_blob")).otherwise(F.col("xml_blob")).alias("xml_blob"),
    )


def change_set(delete_set: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Deletes and range updates as one keyed change table. An annotation that
    is deleted is not updated as well."""
    rewrites = rewrites.join(delete_set.select("meta_id"), "meta_id", "left_anti")
    deletes = delete_set.select(
        "meta_id",
        F.lit("delete").alias("action"),
        "reason",
        F.lit(None).cast("timestamp_ntz").alias("new_start"),
        F.lit(None).cast("timestamp_ntz").alias("new_end"),
        F.lit(None).cast("string").alias("new_blob"),
    )
    updates = rewrites.select("meta_id", F.lit("update").alias("action"), F.lit(None).cast("string").alias("reason"), "new_start", "new_end", "new_blob")
    return deletes.unionByName(updates)


def row_changes(meta: DataFrame, changes: DataFrame) -> DataFrame:
    """A change set as whole rows with an ``action``, one for each annotation."""
    new = changes.dropDuplicates(["meta_id"]).select("meta_id", "action", "new_start", "new_end", "new_blob")
    rows = meta.dropDuplicates(["meta_id"]).join(new, "meta_id").withColumns(
        {"start_time": F.col("new_start"), "end_time": F.col("new_end"), "xml_blob": F.col("new_blob")}
    )
    return rows.select(*meta.columns, "action")

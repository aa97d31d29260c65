"""Metadata compaction job: remove duplicate, boilerplate and empty
annotations and stretch survivors over their group ranges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldlog.operators import metadata as md
from fieldlog.session import scratch_path, write_scratch
from fieldlog.sources.keyed_table import KeyedTable
from fieldlog.sources.snapshots import write_snapshot
from fieldlog.sources.tables import read_table


@dataclass
class Compaction:
    expanded: DataFrame
    described: DataFrame
    classified: DataFrame
    updates: DataFrame
    rewrites: DataFrame
    delete_set: DataFrame
    cleaned: DataFrame
    changes: DataFrame
    summary: DataFrame


def compact_metadata(
    meta: DataFrame,
    archive_series: DataFrame,
    locations: DataFrame,
    parameters: DataFrame,
    expanded: DataFrame | None = None,
    materialize: bool = True,
) -> Compaction:
    """Plan the whole compaction.

    The classified annotations (parsed, grouped, flagged) feed the delete
    set, the range updates and the summary. With ``materialize`` they are
    written once to a new folder under the shared checkpoint folder, so the
    XML is parsed and the groups are shuffled once."""
    expanded = expanded if expanded is not None else md.expand_metadata_attributes(meta)
    described = md.describe_archive_series(archive_series, locations, parameters)
    clean = md.cleanable(expanded, archive_series)
    classified = md.classify(md.dedupe_metadata(clean))
    if materialize:
        classified = write_scratch(classified, "classified-annotations")
    updates = md.metadata_range_updates(classified)
    rewrites = md.rewrite_metadata_range(updates, classified)
    delete_set = md.metadata_delete_set(classified)
    cleaned = md.cleaned_metadata(meta, delete_set, rewrites)
    return Compaction(
        expanded=expanded,
        described=described,
        classified=classified,
        updates=updates,
        rewrites=rewrites,
        delete_set=delete_set,
        cleaned=cleaned,
        changes=md.change_set(delete_set, rewrites),
        summary=md.metadata_cleanup_summary(classified, updates, described),
    )


def run_and_write(meta: DataFrame, archive_series: DataFrame, locations: DataFrame, parameters: DataFrame, out_root: str) -> dict:
    """Compact and write the cleaned table, the change set and the summary as
    new snapshots. The classified annotations are written once, so the three
    writes share one parse and survive a lost executor."""
    job = compact_metadata(meta, archive_series, locations, parameters)
    return {
        "metadata": write_snapshot(job.cleaned, out_root, "metadata"),
        "metadata_changes": write_snapshot(job.changes, out_root, "metadata_changes"),
        "metadata_cleanup_summary": write_snapshot(job.summary, out_root, "metadata_cleanup_summary"),
    }


def _job(spark: SparkSession, root: str) -> Compaction:
    return compact_metadata(
        read_table(spark, root, "metadata"),
        read_table(spark, root, "archive_series"),
        read_table(spark, root, "locations"),
        read_table(spark, root, "parameters"),
    )


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return md.cleanable(md.expand_metadata_attributes(read_table(spark, root, "metadata")), read_table(spark, root, "archive_series"))


def run_describe_archive_series(spark: SparkSession, root: str) -> DataFrame:
    return md.describe_archive_series(read_table(spark, root, "archive_series"), read_table(spark, root, "locations"), read_table(spark, root, "parameters"))


def run_expand_metadata_attributes(spark: SparkSession, root: str) -> DataFrame:
    return md.expand_metadata_attributes(read_table(spark, root, "metadata")).select("meta_id", "archive_series_id", "type_name", "parsed", "attrs")


def run_type_metadata(spark: SparkSession, root: str) -> DataFrame:
    return md.type_metadata(md.expand_metadata_attributes(read_table(spark, root, "metadata")))


def run_metadata_with_series(spark: SparkSession, root: str) -> DataFrame:
    described = run_describe_archive_series(spark, root)
    return md.metadata_with_series(read_table(spark, root, "metadata"), described)


def run_dedupe_metadata(spark: SparkSession, root: str) -> DataFrame:
    return md.dedupe_metadata(_clean(spark, root)).select("meta_id", "archive_series_id", "group_id", "survivor")


def run_metadata_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return md.metadata_envelopes(md.dedupe_metadata(_clean(spark, root)))


def run_metadata_range_updates(spark: SparkSession, root: str) -> DataFrame:
    return md.metadata_range_updates(md.dedupe_metadata(_clean(spark, root)))


def run_rewrite_metadata_range(spark: SparkSession, root: str) -> DataFrame:
    deduped = md.dedupe_metadata(_clean(spark, root))
    return md.rewrite_metadata_range(md.metadata_range_updates(deduped), deduped)


def run_orphan_metadata(spark: SparkSession, root: str) -> DataFrame:
    return md.orphan_metadata(md.expand_metadata_attributes(read_table(spark, root, "metadata")), read_table(spark, root, "archive_series"))


def run_compact_metadata(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root).cleaned


def run_apply_metadata_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the compaction's change set to a keyed copy of the annotations,
    rewriting only the buckets that hold changed ones."""
    meta = read_table(spark, root, "metadata")
    table = KeyedTable.create(meta, scratch_path(spark, "keyed-annotations"), ["meta_id"], buckets=16)
    table.apply(write_scratch(md.row_changes(meta, _job(spark, root).changes), "annotation-changes"))
    return table.read()


def run_junk_notes(spark: SparkSession, root: str) -> DataFrame:
    return md.junk_notes(_clean(spark, root))


def run_empty_approvals(spark: SparkSession, root: str) -> DataFrame:
    return md.empty_approvals(_clean(spark, root))


def run_empty_grades(spark: SparkSession, root: str) -> DataFrame:
    return md.empty_grades(_clean(spark, root))


def run_empty_interpolations(spark: SparkSession, root: str) -> DataFrame:
    return md.empty_interpolations(_clean(spark, root))


def run_metadata_delete_set(spark: SparkSession, root: str) -> DataFrame:
    return md.metadata_delete_set(md.classify(md.dedupe_metadata(_clean(spark, root))))


def run_metadata_cleanup_summary(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root).summary


def run_metadata_type_profile(spark: SparkSession, root: str) -> DataFrame:
    return md.metadata_type_profile(md.dedupe_metadata(_clean(spark, root)))

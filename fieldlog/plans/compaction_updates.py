"""Compaction of new and changed annotations alone.

After a run the annotation table is compact: each group of identical annotations
has one member, and nothing in it is left to delete or stretch. Only a group that
got a new or changed member can need work again. So each run notes a short mark
for every annotation it leaves behind. The next run compares the marks, parses the
annotations that have none, and the members of their groups, and skips the rest.

Marks tell what a run left behind, not what became of its change set: annotations
whose deletion or update was never applied have no mark and are treated again. The
change set thus always equals that of a run over all annotations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlog.operators import metadata as md
from fieldlog.plans.compaction import compact_metadata
from fieldlog.session import write_scratch
from fieldlog.sources import folders

MARK = ["meta_id", "version", "orphan"]


@dataclass
class CompactionUpdate:
    """``compared``: the annotations that were parsed; ``changes``: deletes and
    range updates; ``cleaned``: the whole table after them."""

    compared: DataFrame
    changes: DataFrame
    cleaned: DataFrame


def _marks(meta: DataFrame, archive_series: DataFrame) -> DataFrame:
    """Each annotation's id, a hash of all its columns, and whether its archive
    series is unknown."""
    version = F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in meta.columns])), 256)
    return md.with_series_flag(meta.select("meta_id", "archive_series_id", version.alias("version")), archive_series).select(*MARK)


def _latest_marks(spark: SparkSession, path: str) -> DataFrame | None:
    runs = [name for name in folders.list_names(spark, path) if folders.exists(spark, f"{path}/{name}/_SUCCESS")]
    return spark.read.parquet(f"{path}/{runs[-1]}") if runs else None


def _parsed(meta: DataFrame, ids: DataFrame) -> DataFrame:
    rows = meta.join(ids, "meta_id", "left_semi")
    return write_scratch(md.expand_metadata_attributes(rows), "parsed-annotations")


def compact_updates(
    meta: DataFrame, archive_series: DataFrame, locations: DataFrame, parameters: DataFrame, path: str
) -> CompactionUpdate:
    """Compact ``meta``, parsing only what is new or changed since the last run
    that kept its marks under ``path``, and what belongs with it. Without earlier
    marks everything is new.

    The marks of unchanged annotations are compared without their blobs, so the
    work beyond one scan of the table follows the number of changes."""
    spark, path = meta.sparkSession, path.rstrip("/")
    marks, known = _marks(meta, archive_series), _latest_marks(spark, path)
    if known is None:
        known = marks.where("false").withColumn("group_id", F.lit(None).cast("string"))
    new = write_scratch(marks.join(known, MARK, "left_anti").select("meta_id").distinct(), "new-annotation-ids")
    parsed = _parsed(meta, new)
    groups = parsed.where("parsed").select(md.duplicate_key(parsed).alias("group_id")).distinct()
    unchanged = known.join(new, "meta_id", "left_anti").select("meta_id", "group_id")
    compared = parsed.unionByName(_parsed(meta, unchanged.join(groups, "group_id", "left_semi").select("meta_id")))
    job = compact_metadata(meta, archive_series, locations, parameters, expanded=compared)
    members = job.classified.select("meta_id", "group_id").union(unchanged).distinct()
    left = _marks(job.cleaned, archive_series).join(members, "meta_id", "left")
    left.write.parquet(f"{path}/run-{len(folders.list_names(spark, path)):06d}")
    return CompactionUpdate(compared=compared, changes=job.changes, cleaned=job.cleaned)

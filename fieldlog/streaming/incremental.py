"""Incremental extraction with Structured Streaming.

Uploads are read as a file stream with the declared schema. Each micro-batch
is matched to the (static) series windows, corrected and trimmed exactly like
the batch job, then appended to an observation store partitioned by the UTC
date of the corrected time. Repeats of a reading always share its corrected
time, so repeats are removed across micro-batches by an anti-join against
the store restricted to the observation dates the batch touches. There is no
lateness bound: a row arriving days late is still deduplicated and kept, and
no separate backfill is needed. Each batch reads only the store partitions of
its own dates, so its cost follows the batch, not the stored history. Progress lives in the stream checkpoint; a
replayed batch finds its own rows already stored and adds nothing.

The final observation set (per-series value counts, empty series dropped) is
computed from the store on read, so it equals the batch job's result no
matter how the input was split into batches or where the job was restarted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlog import schemas
from fieldlog.operators import catalog, payloads
from fieldlog.plans import extraction
from fieldlog.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast, scratch_path
from fieldlog.sources import folders
from fieldlog.sources.tables import read_table, table_path
from fieldlog.streaming.segments import MERGE_AT, SegmentedTable

READING_KEY = ["series_id", "logger_time", "server_time", "value"]
STORED_COLUMNS = READING_KEY + ["ts", "server_offset_s", "time_correction_s", "obs_date"]


def observation_date(ts):
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


@dataclass
class IncrementalExtraction:
    """Static side of an incremental extraction and where its state lives."""

    windows: DataFrame
    sensors: list
    n_windows: int
    start: dt.datetime
    end: dt.datetime
    store_path: str
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    # Batches whose files are merged together; see fieldlog.streaming.segments.
    merge_at: int = MERGE_AT

    @property
    def store(self) -> SegmentedTable:
        return SegmentedTable(self.store_path, ["obs_date"], ["obs_date", "series_id", "ts"], self.merge_at)

    def read_store(self, spark: SparkSession) -> DataFrame | None:
        return self.store.read(spark)

    def batch_rows(self, batch: DataFrame) -> DataFrame:
        """Corrected, trimmed rows of one micro-batch, repeats within it removed."""
        _, trimmed = extraction.match_and_correct(
            batch, self.windows, self.sensors, self.n_windows, self.start, self.end, max_broadcast_rows=self.max_broadcast_rows
        )
        return trimmed.withColumn("obs_date", observation_date(F.col("ts"))).select(*STORED_COLUMNS)

    def new_rows(self, rows: DataFrame, dates: list) -> DataFrame:
        """Rows of the batch not yet in the store. Only the store's partitions
        for the batch's observation dates (a small list) are read."""
        stored = self.read_store(rows.sparkSession)
        if stored is None or not dates:
            return rows
        seen = stored.where(F.col("obs_date").isin(dates)).select(*READING_KEY)
        return rows.join(seen, [rows[c].eqNullSafe(seen[c]) for c in READING_KEY], "left_anti")

    def append_batch(self, batch: DataFrame, batch_id: int) -> list:
        """Store the batch's new rows; return the observation dates the batch
        touches. The batch's corrected rows are persisted for the two passes
        (dates, then the anti-join and write); a lost executor recomputes its
        part from the batch's files."""
        rows = self.batch_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dates = [r[0] for r in rows.select("obs_date").distinct().collect()]
            fresh = self.new_rows(rows, dates).withColumn("batch_id", F.lit(batch_id).cast("long"))
            self.store.append(fresh, batch_id)
        finally:
            rows.unpersist()
        return dates

    def observations(self, spark: SparkSession) -> DataFrame:
        """Current observations: stored rows of series with values, with
        ``n_values`` and the series columns, as the batch job returns them."""
        stored = self.read_store(spark)
        if stored is None:
            stored = spark.createDataFrame([], extraction_store_schema())
        rows = stored.select(*READING_KEY, "ts", "server_offset_s", "time_correction_s")
        _, kept = extraction.finish_observations(self.windows, rows, self.n_windows, self.max_broadcast_rows)
        return kept


def extraction_store_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("series_id", T.LongType()),
            T.StructField("logger_time", T.LongType()),
            T.StructField("server_time", T.TimestampNTZType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("server_offset_s", T.LongType()),
            T.StructField("time_correction_s", T.LongType()),
            T.StructField("obs_date", T.DateType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )


def plan_incremental(
    series: DataFrame,
    sites: DataFrame,
    store_path: str,
    required: str = "archive_series_id",
    start: dt.datetime = extraction.DEFAULT_START,
    end: dt.datetime = extraction.DEFAULT_END,
) -> IncrementalExtraction:
    windows = catalog.series_windows(series, sites, start, end, required).cache()
    sensors, n_windows = extraction.sensor_plan(windows, extraction.LOGGER)
    return IncrementalExtraction(windows=windows, sensors=sensors, n_windows=n_windows, start=start, end=end, store_path=store_path)


def _upload_reader(spark: SparkSession, max_files_per_trigger: int | None, file_pattern: str | None):
    reader = spark.readStream.schema(schemas.LOGGER_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader


def start_stream(
    spark: SparkSession,
    uploads_path: str,
    job: IncrementalExtraction,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    on_batch=None,
    file_pattern: str | None = None,
):
    """Start the stream. With ``available_now`` it consumes what is there and
    stops; otherwise it keeps running on new files."""
    reader = _upload_reader(spark, max_files_per_trigger, file_pattern)
    stream = reader.parquet(uploads_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        job.append_batch(batch, batch_id)
        job.store.merge(spark, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Portal documents kept up to date from the same store.

DOC_KEY = ["portal_token", "feature_guid", "ts"]


@dataclass
class IncrementalDocuments:
    """Site documents rebuilt whenever values for their instant arrive.

    The observation store keeps every portal-bound row. A micro-batch
    rebuilds the documents of the instants it touched, plus every instant of
    a series that got its first non-null value in this batch (until then the
    series is left out of documents, as the batch job drops series without
    values). Documents are appended as versions; the latest version per key
    is current, and a version without a document removes the key.

    Which batch first gave each series a value is kept in a small table (one
    row per series), so a batch never aggregates the whole store. Documents
    are rebuilt from the store partitions of the touched instants' dates;
    only a series' first value makes the batch read that series' rows on
    every date, once in the series' life."""

    rows: IncrementalExtraction
    documents_path: str
    first_values_path: str | None = None

    def _first_values_path(self) -> str:
        return self.first_values_path or f"{self.documents_path.rstrip('/')}-first-values"

    @property
    def document_store(self) -> SegmentedTable:
        return SegmentedTable(self.documents_path, merge_at=self.rows.merge_at)

    @property
    def first_values(self) -> SegmentedTable:
        return SegmentedTable(self._first_values_path(), merge_at=self.rows.merge_at)

    def read_first_values(self, spark: SparkSession) -> DataFrame:
        known = self.first_values.read(spark)
        return known if known is not None else spark.createDataFrame([], "series_id long, first_batch long")

    def merge(self, spark: SparkSession, batch_id: int) -> None:
        for table in (self.rows.store, self.document_store, self.first_values):
            table.merge(spark, batch_id)

    def append_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = self.rows.append_batch(batch, batch_id)
        stored = self.rows.read_store(spark)
        if stored is None or not dates:
            return
        # Rows of this batch as written: a replayed batch finds them as well.
        fresh = stored.where(F.col("obs_date").isin(dates) & (F.col("batch_id") == batch_id))

        # A replayed batch finds its series already recorded with this batch.
        known = self.read_first_values(spark)
        first = (
            fresh.where(F.col("value").isNotNull()).select("series_id").distinct()
            .join(known, "series_id", "left_anti")
            .withColumn("first_batch", F.lit(batch_id).cast("long"))
        )
        self.first_values.append(first, batch_id)
        valued = bounded_broadcast(self.read_first_values(spark), self.rows.max_broadcast_rows)
        awakened = valued.where(F.col("first_batch") == batch_id).select("series_id")

        info = bounded_broadcast(self.rows.windows.select(*extraction.SERIES_INFO_COLUMNS), self.rows.max_broadcast_rows, self.rows.n_windows)
        touched = fresh.join(info, "series_id").select(*DOC_KEY)
        if awakened.limit(1).count() > 0:
            woken = stored.join(awakened, "series_id", "left_semi").join(info, "series_id").select(*DOC_KEY)
            touched = touched.unionByName(woken)
        touched = touched.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched_dates = [r[0] for r in touched.select(observation_date(F.col("ts")).alias("d")).distinct().collect()]
            rows = (
                stored.where(F.col("obs_date").isin(touched_dates))
                .join(valued.select("series_id"), "series_id", "left_semi")
                .join(info, "series_id")
                .join(touched, DOC_KEY, "left_semi")
            )
            docs = payloads.site_json_payloads(rows)
            versions = touched.join(docs, DOC_KEY, "left").select(
                *DOC_KEY, "n_values", "document", F.lit(batch_id).cast("long").alias("batch_id")
            )
            self.document_store.append(versions, batch_id)
        finally:
            touched.unpersist()

    def documents(self, spark: SparkSession) -> DataFrame:
        """Current documents: the latest version per key, removed keys dropped."""
        docs = self.document_store.read(spark)
        if docs is None:
            return spark.createDataFrame([], "portal_token string, feature_guid string, ts timestamp, n_values long, document string")
        latest = docs.groupBy(*DOC_KEY).agg(F.max(F.struct("batch_id", "n_values", "document")).alias("v"))
        return latest.where(F.col("v.document").isNotNull()).select(*DOC_KEY, F.col("v.n_values").alias("n_values"), F.col("v.document").alias("document"))


def start_document_stream(
    spark: SparkSession,
    uploads_path: str,
    job: IncrementalDocuments,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
):
    reader = _upload_reader(spark, max_files_per_trigger, file_pattern)

    def handle(batch: DataFrame, batch_id: int) -> None:
        job.append_batch(batch, batch_id)
        job.merge(batch.sparkSession, batch_id)

    writer = reader.parquet(uploads_path).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def uploads_source(spark: SparkSession, root: str) -> dict:
    """Where a stream finds the uploads under ``root``. A file stream reads a
    folder: the table itself if it is one, else the folder that holds its file."""
    table = table_path(root, "logger_rows")
    if folders.is_folder(spark, table):
        return {"uploads_path": table}
    return {"uploads_path": root.rstrip("/"), "file_pattern": "logger_rows.parquet"}


def run_incremental_observations(spark: SparkSession, root: str) -> DataFrame:
    """Consume the uploads as a stream into a fresh store and return the
    resulting observations."""
    work = scratch_path(spark, "incremental-observations")
    job = plan_incremental(read_table(spark, root, "series"), read_table(spark, root, "sites"), f"{work}/store")
    start_stream(spark, job=job, checkpoint_path=f"{work}/checkpoint", **uploads_source(spark, root)).awaitTermination()
    return job.observations(spark).select(
        "series_id", "site_id", "table_name", "column_name", "archive_series_id", "ts", "value", "server_offset_s", "time_correction_s", "n_values"
    )


def run_incremental_site_documents(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "incremental-documents")
    rows = plan_incremental(read_table(spark, root, "series"), read_table(spark, root, "sites"), f"{work}/store", required="series_guid")
    job = IncrementalDocuments(rows=rows, documents_path=f"{work}/documents")
    start_document_stream(spark, job=job, checkpoint_path=f"{work}/checkpoint", **uploads_source(spark, root)).awaitTermination()
    return job.documents(spark)

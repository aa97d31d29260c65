"""Arrival extents of loggers, kept up to date from new upload files alone.

Upload files never change once written, so each is summarized once: first and
last arrival and number of uploads per logger. A refresh reads the files that
have no summary yet. Summaries of files that are gone (uploads rewritten or
removed) no longer count, so the result always equals a scan of all uploads.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlog import schemas
from fieldlog.operators.extents import logger_arrival_extent
from fieldlog.sources import folders


def _summaries(spark: SparkSession, path: str) -> DataFrame | None:
    parts = [f"{path}/{name}" for name in folders.list_names(spark, path)]
    parts = [part for part in parts if folders.exists(spark, f"{part}/_SUCCESS")]
    return spark.read.parquet(*parts) if parts else None


def refresh_arrival_extents(spark: SparkSession, uploads_path: str, path: str) -> DataFrame:
    """Summarize the upload files that are new since the last refresh of
    ``path``, and return what :func:`logger_arrival_extent` gives for all."""
    path = path.rstrip("/")
    uploads = spark.read.schema(schemas.LOGGER_ROWS).parquet(uploads_path)
    files = {unquote(file): file for file in uploads.inputFiles()}
    present = spark.createDataFrame([(file,) for file in files], "file string")
    known = _summaries(spark, path)
    new = present if known is None else present.join(known.select("file").distinct(), "file", "left_anti")
    new = [row.file for row in new.collect()]
    if new:
        rows = uploads
        if len(new) < len(files):
            rows = spark.read.schema(schemas.LOGGER_ROWS).option("basePath", uploads_path).parquet(*[unquote(file) for file in new])
        rows = rows.withColumn("file", F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B"))))
        # A file without a placeable upload is noted too, so it is not read again.
        found = logger_arrival_extent(rows, "file").join(F.broadcast(spark.createDataFrame([(f,) for f in new], "file string")), "file", "right")
        found.write.parquet(f"{path}/part-{len(folders.list_names(spark, path)):06d}")
        known = _summaries(spark, path)
    if known is None:
        return logger_arrival_extent(uploads)
    return known.join(present, "file", "left_semi").where("n_uploads > 0").groupBy("table_name").agg(
        F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"), F.sum("n_uploads").alias("n_uploads")
    )

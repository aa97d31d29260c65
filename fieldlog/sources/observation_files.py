"""Observations in files clustered by series and time.

Rows are range-partitioned by series and time before they are written, so the
number of files follows the number of rows, a large series spans several files
and a file holds many small ones. A small table of file ranges tells which files
a series is in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_FILE = 1_000_000


def write_observations(observations: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write observations to a new folder and return the ranges of its files:
    file_no, first_series, last_series, first_ts, last_ts and n_rows."""
    files = max(1, -(-observations.count() // rows_per_file))
    clustered = observations.repartitionByRange(files, "series_id", "ts").withColumn("file_no", F.spark_partition_id())
    clustered = clustered.sortWithinPartitions("file_no", "series_id", "ts")
    clustered.write.partitionBy("file_no").parquet(f"{path}/rows")
    clustered.limit(0).write.parquet(f"{path}/columns")  # no rows leave no file to tell them
    ranges = _read_rows(observations.sparkSession, path).groupBy("file_no").agg(
        F.min("series_id").alias("first_series"),
        F.max("series_id").alias("last_series"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    ranges.coalesce(1).write.parquet(f"{path}/ranges")
    return file_ranges(observations.sparkSession, path)


def _read_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(f"{path}/rows")


def file_ranges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/ranges")


def read_observations(
    spark: SparkSession, path: str, series: list[int] | None = None, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Observations of some series (or all) between two instants, both included.
    Only files whose range fits are opened."""
    files, wanted = F.lit(True), F.lit(True)
    if series is not None:
        ids = F.lit(sorted(series)).cast("array<long>")
        files &= F.exists(ids, lambda i: i.between(F.col("first_series"), F.col("last_series")))
        wanted &= F.col("series_id").isin(list(series))
    if start is not None:
        files &= F.col("last_ts") >= start
        wanted &= F.col("ts") >= start
    if end is not None:
        files &= F.col("first_ts") <= end
        wanted &= F.col("ts") <= end
    rows = _read_rows(spark, path)
    if series is not None or start is not None or end is not None:
        fitting = [r.file_no for r in file_ranges(spark, path).where(files).select("file_no").collect()]
        rows = rows.where(F.col("file_no").isin(fitting) & wanted)
    return rows.drop("file_no")

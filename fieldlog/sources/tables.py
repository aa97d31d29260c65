"""Reading catalog, log and fact tables from files or a database."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlog import schemas
from fieldlog.sources import folders


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def scan_table(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    fmt: str = "parquet",
    columns: list[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read a catalog, metadata or log table from files or over JDBC.

    For JDBC, ``source`` is the URL and ``table`` the table name; a numeric
    ``partition_column`` with bounds splits the read across tasks.
    """
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").option("url", source).option("dbtable", table)
        if partition_column is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions or 1))
            )
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        df = reader.load()
    else:
        path = table_path(source, table) if table else source
        reader = spark.read.format(fmt)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        df = reader.load(path)
    return df.select(*columns) if columns else df


def scan_logger_column(logger: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Device clock, arrival time and one sensor of a logger table.

    Arrival must be non-null and within the inclusive bounds (wall times);
    null sensor values are kept. The filter reaches the parquet scan.
    """
    cond = F.col("server_time").isNotNull()
    if start is not None:
        cond = cond & (F.col("server_time") >= start)
    if end is not None:
        cond = cond & (F.col("server_time") <= end)
    return logger.where(cond).select("table_name", "logger_time", "server_time", F.col(column).alias("value"))


def scan_logger_fleet(spark: SparkSession, root: str, loggers: list[str]) -> DataFrame:
    """The uploads of many loggers as one scan.

    ``root`` holds a folder ``table_name=<logger>`` for each logger, as the
    loaders write them. Only folders of the named loggers are listed and read; a
    logger without a folder has no rows, and a sensor that its files lack is
    null."""
    held = {unquote(name.partition("=")[2]): name for name in folders.list_names(spark, root) if name.startswith("table_name=")}
    paths = [f"{root.rstrip('/')}/{held[logger]}" for logger in sorted(set(loggers) & held.keys())]
    if not paths:
        return spark.createDataFrame([], schemas.LOGGER_ROWS)
    rows = spark.read.schema(schemas.LOGGER_ROWS).option("basePath", root).parquet(*paths)
    return rows.select(*schemas.LOGGER_ROWS.names)


def read_id_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the hand-kept id map: headered text, site codes kept as strings."""
    return spark.read.csv(path, header=True, schema=schemas.ID_MAP, enforceSchema=False, mode="FAILFAST")


def read_deployment_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, header=True, schema=schemas.DEPLOYMENT_SHEET, enforceSchema=False, mode="FAILFAST")


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)

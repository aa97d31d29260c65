"""Session settings and helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (catalog) row count that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 500_000

# Rows that a task of a large shuffle groups or sorts, so that they fit its memory.
ROWS_PER_TASK = 1_000_000

# Settings a job session should carry. AQE re-plans joins at runtime, splits
# skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Folders of a large fleet are listed by this many tasks, not one for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fieldlog") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name it; only a local session without one gets a fresh
    temporary folder, so that tests can run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="fieldlog-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, known_rows: int | None = None) -> DataFrame:
    """Broadcast a dimension only when its row count is within ``max_rows``.

    Beyond the bound the frame is returned as is, so the join shuffles both
    sides and AQE splits skewed keys instead.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df


def fan_out(df: DataFrame, columns: list[str] | None = None, min_partitions: int | None = None) -> DataFrame:
    """Spread an under-split input over the cluster.

    A large table stored in few files (or few row groups) scans in few tasks,
    and every narrow step after the scan inherits that. When the scan yields
    fewer partitions than the cluster's default parallelism, the rows are
    hash-partitioned on ``columns`` (chosen to vary within any hot key, e.g.
    arrival time) into that many partitions; a well-split input is left as
    is, so at scale this adds no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *columns) if columns else df.repartition(target)


def task_count(df: DataFrame, rows_each: int = 1, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks should share ``df`` when each row makes ``rows_each`` rows.

    The session's number of shuffle partitions is fixed, so with more input its
    tasks would outgrow their memory and spill. Counts the rows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() * rows_each // rows_per_task))


def spread(df: DataFrame, *columns: str | Column, rows_each: int = 1) -> DataFrame:
    """Hash-partition ``df`` on ``columns`` into :func:`task_count` parts. Rows
    equal in them meet in one task, so grouping by these and further columns
    needs no other shuffle."""
    return df.repartition(task_count(df, rows_each), *columns)


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and
    return a frame reading it.

    Used where several parts of one job read the same intermediate result:
    it is computed once, later reads skip its lineage, and a lost executor
    re-reads files instead of recomputing the plan."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def number_in_order(df: DataFrame, order: list, name: str, scratch: str = "numbered-rows") -> DataFrame:
    """Add ``name``, numbering rows 1..n in the order given by ``order``.

    The rows are range-partitioned and sorted in parallel; each row's number
    is its position in its partition plus the sizes of earlier partitions
    (one small aggregate with a row per partition, broadcast back). The
    sorted, tagged rows are written once under the shared checkpoint folder,
    so the sizes and the numbering read the same partitions."""
    from pyspark.sql import Window

    ordered = df.repartitionByRange(task_count(df), *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    tagged = write_scratch(tagged, scratch)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + (F.col("_row") - F.col("_first")) + F.lit(1)).drop(
        "_part", "_row", "_first", "_offset"
    )

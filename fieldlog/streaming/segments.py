"""Tables that a stream appends to, kept in few files while it runs.

Each micro-batch writes a segment of its own. When enough of them have gathered,
their rows are written again as one segment that covers them all, and later
those in turn. Readers take complete segments that no larger one covers, so the
switch to a merged segment is the moment it is complete, and a frame made before
goes on reading the old files. Every row is rewritten once per level, and the
number of segments read grows with the logarithm of the number of batches.

Segments that a merged one covers are left for the cluster's own clearing; see
:meth:`SegmentedTable.superseded`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from fieldlog.session import task_count
from fieldlog.sources import folders

MERGE_AT = 8


@dataclass
class SegmentedTable:
    """Rows of batches under ``path``, partitioned and clustered as given."""

    path: str
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    merge_at: int = MERGE_AT

    def _segments(self, spark: SparkSession) -> tuple[list[str], list[str]]:
        """Names of the segments to read, and of those covered by one of them."""
        ranges = []
        for name in folders.list_names(spark, self.path):
            if name.startswith("segment="):
                first, last, *merged = map(int, name.partition("=")[2].split("-"))
                # A batch's own segment counts at once: when the batch is replayed,
                # it adds what is missing. A merged one must be complete.
                if not merged or folders.exists(spark, f"{self.path}/{name}/_SUCCESS"):
                    ranges.append((first, -last, name))
        live, covered, end = [], [], -1
        for _, last, name in sorted(ranges):
            (live if -last > end else covered).append(name)
            end = max(end, -last)
        return live, covered

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders that no new reader needs."""
        return [f"{self.path}/{name}" for name in self._segments(spark)[1]]

    def _read(self, spark: SparkSession, names: list[str]) -> DataFrame | None:
        try:
            rows = spark.read.option("basePath", self.path).parquet(*[f"{self.path}/{name}" for name in names])
        except AnalysisException:  # segments of batches without rows hold no file
            return None
        return rows.drop("segment")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All rows, or None before the first."""
        names, _ = self._segments(spark)
        return self._read(spark, names) if names else None

    def _write(self, rows: DataFrame, name: str) -> None:
        if self.cluster_by:
            # Each task gets a contiguous slice, so a segment that spans many
            # partitions has about one file in each, not one per task.
            # Sorted, neighbours are alike and take less room.
            rows = rows.repartitionByRange(task_count(rows), *self.cluster_by).sortWithinPartitions(*self.cluster_by)
        rows.write.mode("append").partitionBy(*self.partition_by).parquet(f"{self.path}/{name}")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, f"segment={batch_id:010d}-{batch_id:010d}")

    def merge(self, spark: SparkSession, batch_id: int) -> bool:
        """After batch ``batch_id``, merge the segments that are due, if any."""
        span = 1
        while (batch_id + 1) % (span * self.merge_at) == 0:
            span *= self.merge_at
        first = batch_id + 1 - span
        live, _ = self._segments(spark)
        due = [name for name in live if first <= int(name.partition("=")[2].split("-")[0]) <= batch_id]
        if span == 1 or len(due) < 2:
            return False
        rows = self._read(spark, due)
        if rows is None:
            return False
        # Another try gets a name of its own and so never meets half-written files.
        tries = sum(name.startswith(f"segment={first:010d}-{batch_id:010d}-") for name in folders.list_names(spark, self.path))
        self._write(rows, f"segment={first:010d}-{batch_id:010d}-{tries}")
        return True

"""Tables that take keyed changes and rewrite only what these touch.

Rows are kept in buckets by a hash of their key. A set of changes rewrites the
buckets that hold changed keys, into a new version folder, and then publishes a
new list of bucket folders. Readers take the latest complete list, so they see
all changes of a set or none, and a frame that is being read stays valid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlog.sources import folders
from fieldlog.sources.snapshots import apply_changes

BUCKETS = 256


class ConflictingChanges(ValueError):
    """Several changes name the same key."""


@dataclass
class KeyedTable:
    spark: SparkSession
    path: str
    key: list[str]

    @classmethod
    def create(cls, rows: DataFrame, path: str, key: list[str], buckets: int = BUCKETS) -> KeyedTable:
        """Write ``rows`` as the first version of a new table."""
        table = cls(rows.sparkSession, path.rstrip("/"), key)
        rows.limit(0).write.parquet(f"{table.path}/columns")
        table._publish(rows, buckets, {})
        return table

    def _lists(self) -> list[str]:
        names = folders.list_names(self.spark, f"{self.path}/lists")
        return [n for n in names if folders.exists(self.spark, f"{self.path}/lists/{n}/_SUCCESS")]

    def bucket_folders(self) -> dict[int, str | None]:
        """The folder that holds each bucket now, None for an empty bucket."""
        latest = self.spark.read.parquet(f"{self.path}/lists/{self._lists()[-1]}")
        return {r.bucket: r.folder for r in latest.collect()}

    def _bucket(self, buckets: int):
        return F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("int")

    def _publish(self, rows: DataFrame, buckets: int, now: dict[int, str | None]) -> None:
        """Write the buckets of ``rows`` and list them in place of those in ``now``."""
        version = f"version-{len(folders.list_names(self.spark, f'{self.path}/rows')):08d}"
        folder = f"{self.path}/rows/{version}"
        rows.withColumn("bucket", self._bucket(buckets)).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        written = [n for n in folders.list_names(self.spark, folder) if n.startswith("bucket=")]
        held = {b: None for b in range(buckets)} | now | {int(n.partition("=")[2]): f"{version}/{n}" for n in written}
        listed = self.spark.createDataFrame(sorted(held.items()), "bucket int, folder string")
        listed.coalesce(1).write.parquet(f"{self.path}/lists/{version}")

    def _read(self, parts: list[str | None]) -> DataFrame:
        columns = self.spark.read.parquet(f"{self.path}/columns")
        paths = [f"{self.path}/rows/{part}" for part in parts if part]
        return self.spark.read.schema(columns.schema).parquet(*paths) if paths else columns

    def read(self) -> DataFrame:
        return self._read(list(self.bucket_folders().values()))

    def apply(self, changes: DataFrame) -> int:
        """Apply inserts, updates and deletes (column ``action``) and return the
        number of buckets rewritten. Two changes for one key are refused."""
        if not changes.groupBy(*self.key).count().where("count > 1").isEmpty():
            raise ConflictingChanges(f"several changes for one {', '.join(self.key)}")
        now = self.bucket_folders()
        touched = [r[0] for r in changes.select(self._bucket(len(now))).distinct().collect()]
        if touched:
            rows = apply_changes(self._read([now[b] for b in touched]), changes, self.key)
            self._publish(rows, len(now), now | {b: None for b in touched})
        return len(touched)

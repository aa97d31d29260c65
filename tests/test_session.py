"""Session helpers: ordered numbering, bounded broadcasts and scratch tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldlog.session import bounded_broadcast, number_in_order, spread, task_count, write_scratch


def _brute_numbering(rows):
    """Rows sorted by (key nulls last, tag), numbered from 1 in Python."""
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    return {tag: i + 1 for i, (_, tag) in enumerate(ordered)}


def test_number_in_order_matches_a_sort(spark):
    # Repeated keys, nulls and more partitions than some of them fill.
    rows = [(k, f"t{i:03d}") for i, k in enumerate([5, None, 3, 3, 9, None, 1, 5, 5, 0, -2, 7] * 7)]
    df = spark.createDataFrame(rows, "key int, tag string").repartition(13)
    numbered = number_in_order(df, [F.col("key").asc_nulls_last(), F.col("tag")], "seq")
    got = {r["tag"]: r["seq"] for r in numbered.collect()}
    assert got == _brute_numbering(rows)
    assert sorted(got.values()) == list(range(1, len(rows) + 1))


def test_number_in_order_of_nothing(spark):
    df = spark.createDataFrame([], "key int, tag string")
    assert number_in_order(df, ["key"], "seq").count() == 0


def test_bounded_broadcast_keeps_rows(spark):
    df = spark.range(50).withColumn("k", F.col("id") % 3)
    small = bounded_broadcast(df, max_rows=100)
    large = bounded_broadcast(df, max_rows=10)
    assert sorted(r.id for r in small.collect()) == list(range(50))
    assert sorted(r.id for r in large.collect()) == list(range(50))


def test_write_scratch_reads_back_the_same_rows(spark):
    df = spark.range(20).withColumn("half", F.col("id") / 2)
    back = write_scratch(df, "scratch-test")
    assert sorted(back.collect()) == sorted(df.collect())


def test_tasks_follow_the_rows(spark):
    df = spark.range(1000)
    least = spark.sparkContext.defaultParallelism
    assert task_count(df) == least and task_count(df, rows_per_task=10) == 100 and task_count(df, 3, 10) == 300
    parts = spread(df.withColumn("k", F.col("id") % 7), "k", rows_each=10_000)
    assert parts.rdd.getNumPartitions() == max(least, 10) and parts.count() == 1000
    assert parts.select("k", F.spark_partition_id()).distinct().count() == 7

"""Connected components of a link table, as Spark jobs.

Each round points every node at the smallest node it knows of, first for its
larger neighbours and then for its smaller ones, until nothing changes. Links
stay distributed throughout; a node with many links is pre-aggregated before
each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlog.session import write_scratch


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def _point_at_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to the
    smallest of them all."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    larger = larger.where("a <> b").distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two long columns ``a`` and ``b``, in any order and with any
    repeats; null ends and links of a node with itself are ignored. Returns
    ``node`` and ``component`` for every node except those that are their own
    component's smallest.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = write_scratch(links.where("a <> b and a is not null and b is not null").distinct(), "links")
    before = _digest(links)
    while before[0]:
        links = write_scratch(_point_at_smallest(links), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

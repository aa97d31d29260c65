"""Hard negatives for contrastive training: rows of another label that are
almost as near to an anchor as its positives.

Anchors are clustered by direction, and each cluster has one shared list of all
rows. The list is ordered by an upper bound of the score that a row can have
with any anchor of the cluster: the angle between row and cluster centre, less
the widest angle between centre and members. An anchor walks the list of its
cluster and stops as soon as the bound proves that no later row can change its
result, so results are exact.

Lists are cut into stretches, short ones first. Each step searches one stretch
for the anchors that are not done yet. Stretches and clusters are split further
into blocks of bounded size, so no task holds a whole list or cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlog.session import write_scratch

# Bound of the sample of anchors that cluster centres are fitted on. Centres only
# steer the order of the lists; every anchor and every row takes part.
SAMPLE_ANCHORS = 20_000
CLUSTERS = 16
FIT_STEPS = 8
# Anchors and rows that meet in one task, and the parts in which they are scored.
BLOCK_ANCHORS = 1 << 16
BLOCK_ROWS = 1 << 14
MEMBERS, STRIDE = 1024, 512
# Rows of the first stretch; each later one ends so many times as far down.
FIRST_STRETCH = 1 << 12
STRETCH_GROWTH = 8
# Longer vectors (in whole numbers) are left out; scores might not fit 64 bits.
LONGEST_VECTOR = 2.0**28
# No score is as high.
_ANY = 1 << 62
# Covers rounding in angles and bounds.
_SLACK = 1e-6


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, with zeros after short ones."""
    lengths = pc.list_value_length(column).to_numpy().astype(np.int64) if len(column) else np.zeros(0, np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def _whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Rows that can take part, with ``floor(scale * x)`` for each component x."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), "is_anchor")
    rows = rows.withColumn("size", size).where(F.col("size") < LONGEST_VECTOR)
    return rows.withColumn("vector", F.col("vector").cast("array<int>"))


def fit_centres(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Directions that the vectors gather around (spherical k-means)."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = (vectors / np.maximum(lengths, 1))[lengths[:, 0] > 0]
    units = np.unique(units, axis=0)
    if not len(units):
        return np.eye(1, vectors.shape[1])
    rng = np.random.default_rng(0)
    centres = units[rng.choice(len(units), min(clusters, len(units)), replace=False)]
    for _ in range(FIT_STEPS):
        nearest = np.argmax(units @ centres.T, axis=1)
        for k in range(len(centres)):
            total = units[nearest == k].sum(axis=0)
            if np.linalg.norm(total) > _SLACK:
                centres[k] = total / np.linalg.norm(total)
    return centres


def _angles(vectors: np.ndarray, sizes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centres.T / np.maximum(sizes, 1)[:, None], -1, 1))


def _with_cluster(anchors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre and the angle to it."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            angles = _angles(_matrix(batch.column("vector"), centres.shape[1]), sizes, centres)
            cluster = np.argmin(angles, axis=1) if len(sizes) else np.zeros(0, np.int64)
            angle = np.where(sizes > 0, angles[np.arange(len(sizes)), cluster], 0)  # all scores of a zero vector are 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cluster.astype(np.int32)), pa.array(angle)], [*batch.schema.names, "cluster", "angle"]
            )

    return anchors.mapInArrow(assign, "vec_id long, label long, vector array<int>, size double, cluster int, angle double")


def _with_bounds(rows: DataFrame, centres: np.ndarray, widest: np.ndarray) -> DataFrame:
    """Add each cluster's bound: no member scores higher with the row than the
    bound times the member's own length."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            angles = _angles(_matrix(batch.column("vector"), centres.shape[1]), sizes, centres)
            bounds = sizes[:, None] * (np.cos(np.maximum(angles - widest - _SLACK, 0)) + _SLACK)
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * len(centres)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bounds.astype(np.float32).ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "bounds"])

    return rows.mapInArrow(bound, "vec_id long, label long, vector array<int>, size double, bounds array<float>")


def _walk(rows: pa.Table, members: pa.Table, width: int, keep: int, same_label: bool) -> pa.Table:
    """Walk a block of a cluster's list for each of its members."""
    order = np.argsort(-rows.column("bound").to_numpy(), kind="stable")
    bounds, ids, labels = (rows.column(c).to_numpy()[order] for c in ("bound", "vec_id", "label"))
    vectors = _matrix(rows.column("vector"), width)[order]
    longest = np.linalg.norm(vectors, axis=1).max(initial=0)
    found = []
    for begin in range(0, len(members), MEMBERS):
        part = members.slice(begin, MEMBERS)
        queries, label, size, least, most = (part.column(c).to_numpy() for c in ("query", "label", "size", "least", "most"))
        own, least = _matrix(part.column("vector"), width), least.copy()
        exact = np.float64 if longest * size.max(initial=0) < 2.0**53 else np.int64
        own, others = own.astype(exact), vectors.astype(exact, copy=False)
        best = np.zeros((3, 0), dtype=np.int64)  # member, score, row
        for at in range(0, len(ids), STRIDE):
            walking = np.flatnonzero(size * bounds[at] >= least)
            if not len(walking):
                break
            scores = own[walking] @ others[at : at + STRIDE].T
            fits = (scores >= least[walking, None]) & (scores <= most[walking, None])
            fits &= (label[walking, None] == labels[at : at + STRIDE]) == same_label
            member, row = np.nonzero(fits)
            new = np.stack([walking[member], scores[member, row].astype(np.int64), ids[at + row]])
            best = np.concatenate([best, new], axis=1)
            best = best[:, np.lexsort((best[2], -best[1], best[0]))]
            place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            last = best[:, place == keep - 1]
            least[last[0]] = last[1]
            best = best[:, place < keep]
        found.append([queries[best[0]], best[1], best[2]])
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query", "score", "vec_id"), columns)))


class SharedLists:
    """All rows, ordered for each cluster of anchors."""

    def __init__(self, rows: DataFrame, anchors: DataFrame, centres: np.ndarray):
        self.width = centres.shape[1]
        widest = np.zeros(len(centres))
        for row in anchors.groupBy("cluster").agg(F.max("angle").alias("angle")).collect():
            widest[row.cluster] = row.angle
        self.rows = write_scratch(_with_bounds(rows, centres, widest), "shared-lists")
        self.clusters = range(len(centres))
        # Where the stretches of each list end, from the top. Any ends give right
        # results, so approximate quantiles do.
        total, shares = self.rows.count(), []
        while total and (share := FIRST_STRETCH * STRETCH_GROWTH ** len(shares) / total) < 1:
            shares.append(1 - share)
        each = self.rows.select(F.posexplode("bounds").alias("cluster", "bound"))
        ends = np.full((len(centres), len(shares) + 1), -np.inf)
        if shares:
            for row in each.groupBy("cluster").agg(F.percentile_approx("bound", shares, 10_000).alias("ends")).collect():
                ends[row.cluster, :-1] = row.ends
        self.ends = ends
        stretch = F.size(F.filter(self._for_each(ends.tolist()), lambda end: F.col("bound") < end))
        self.lengths = np.zeros(ends.shape, dtype=np.int64)
        for row in each.groupBy("cluster", stretch.alias("stretch")).count().collect():
            self.lengths[row.cluster, row.stretch] = row["count"]

    def _for_each(self, values: list) -> Column:
        """The value that belongs to the cluster of the row at hand."""
        return F.element_at(F.lit(values), F.col("cluster") + 1)

    def _blocks(self, numbers: list) -> Column:
        return F.sequence(F.lit(0).cast("long"), self._for_each(numbers).cast("long") - 1)

    def best(self, queries: DataFrame, keep: int, same_label: bool) -> DataFrame:
        """The ``keep`` best rows of each query, as query, score and vec_id.

        A query has a cluster, a vector and its size, a label, and the least and
        most score that a row may have. Higher scores come first, then smaller
        vec_ids. Equal rows all count."""
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        best = None
        for stretch in range(self.ends.shape[1]):
            top = self.ends[:, stretch - 1] if stretch else np.full(len(self.clusters), np.inf)
            waiting = queries
            if best is not None:
                full = best.groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("worst"))
                waiting = queries.join(full.where(F.col("n") == keep), "query", "left")
                waiting = waiting.withColumn("least", F.greatest("least", "worst")).drop("n", "worst")
                waiting = waiting.where(F.col("size") * self._for_each(top.tolist()) >= F.col("least"))
                waiting = write_scratch(waiting, "waiting-anchors")
            members = np.zeros(len(self.clusters), dtype=np.int64)
            for row in waiting.groupBy("cluster").count().collect():
                members[row.cluster] = row["count"]
            if not members.any():
                break
            member_blocks = (-(-members // BLOCK_ANCHORS)).tolist()
            row_blocks = np.maximum(1, -(-self.lengths[:, stretch] // BLOCK_ROWS)).tolist()
            here = [
                F.when((F.col("bounds")[k] >= float(self.ends[k, stretch])) & (F.col("bounds")[k] < float(top[k])), F.lit(k))
                for k in self.clusters
                if members[k]
            ]
            rows = self.rows.select("vec_id", "label", "vector", "bounds", F.explode(F.array_compact(F.array(*here))).alias("cluster"))
            rows = rows.select(
                "vec_id", "label", "vector", "cluster",
                F.col("bounds")[F.col("cluster")].cast("double").alias("bound"),
                F.pmod(F.xxhash64("vec_id", "label"), self._for_each(row_blocks)).alias("row_block"),
                F.explode(self._blocks(member_blocks)).alias("member_block"),
            )
            waiting = waiting.withColumns(
                {
                    "member_block": F.pmod(F.xxhash64("query"), self._for_each(member_blocks)),
                    "row_block": F.explode(self._blocks(row_blocks)),
                }
            )
            block = ["cluster", "row_block", "member_block"]
            width = self.width
            found = rows.groupBy(*block).cogroup(waiting.groupBy(*block)).applyInArrow(
                lambda rows, members: _walk(rows, members, width, keep, same_label), "query long, score long, vec_id long"
            )
            found = found if best is None else best.unionByName(found)
            found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place")
            best = write_scratch(found, "best-rows")
        return best if best is not None else queries.select("query", F.lit(0).cast("long").alias("score"), "vec_id").where("false")


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Near rows of other labels for every anchor and each of its positives.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` says which rows are
    anchors. Components become ``floor(scale * x)``, and a row's score is its
    inner product with the anchor. Higher scores come first, then smaller
    vec_ids. The positives of an anchor are its first ``positives`` other rows of
    the same label; for each of them, the first ``negatives`` rows of other
    labels count whose score is ``least_percent`` to ``most_percent`` percent of
    the positive's.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows without a vec_id, a label or a vector take no part,
    nor do those with a component that is null or not finite, or with vectors so
    long that scores could pass 64 bits. Short vectors are filled up with zeros.
    Repeated rows all count, so a copy of an anchor can be its positive. Other
    columns are not read.
    """
    whole = _whole_vectors(rows.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))), scale)
    anchors = whole.where("is_anchor").drop("is_anchor")
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = anchors.select("vector", "vec_id").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ANCHORS).toArrow()
    centres = fit_centres(_matrix(sample.column("vector"), width), CLUSTERS)
    anchors = _with_cluster(anchors, centres).withColumn("query", F.monotonically_increasing_id())
    anchors = write_scratch(anchors, "anchors")
    lists = SharedLists(whole.drop("is_anchor"), anchors, centres)

    every = anchors.withColumns({"least": F.lit(-_ANY), "most": F.lit(_ANY)})
    # One more than asked for, since an anchor finds itself as well.
    near = lists.best(every, positives + 1, same_label=True).withColumnsRenamed({"vec_id": "positive_id", "score": "positive_score"})
    near = near.join(anchors, "query")
    own = F.aggregate("vector", F.lit(0).cast("long"), lambda total, v: total + v.cast("long") * v)
    near = near.withColumn("itself", (F.col("positive_id") == F.col("vec_id")) & (F.col("positive_score") == own))
    order = [F.desc("positive_score"), "positive_id"]
    copies = F.row_number().over(Window.partitionBy("query", "itself").orderBy(*order))
    near = near.withColumn("copy", copies).where(~F.col("itself") | (F.col("copy") > 1))
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("place") <= positives)

    near = near.where("positive_score >= 0").withColumns(
        {
            "query": F.monotonically_increasing_id(),
            "least": F.expr(f"({least_percent} * positive_score + 99) div 100"),
            "most": F.expr(f"{most_percent} * positive_score div 100"),
        }
    )
    pairs = write_scratch(near.drop("itself", "copy", "place"), "anchor-pairs")
    found = lists.best(pairs, negatives, same_label=False).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).join(pairs, "query").select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

"""Exact Jaccard join of documents on word shingles, by vertical partitioning.

All shingles have one global order. A document needs only the first part of
its ordered set to meet every partner (with similarity ``t`` and ``n``
shingles, the first ``n - ceil(t n) + 1``); shingles that many documents share
come last in the order, so common phrases bring few documents together. For
the pairs that meet, the order is cut into fragments, the common shingles of a
pair are counted in each fragment apart, and the counts are summed.

Documents with equal sets are one class from the start. Classes first meet two
others of each shingle they share, which links nearly all of a large group;
only classes that are still apart then meet each other. So a group of copies
never yields all its pairs, yet no link between two components is missed.

In a large group, classes that are still apart meet by how they differ from one
class at its centre, not by what they share. Near copies share almost everything,
but two of them that are linked, and not both linked to the centre, must also have
many differences from it in common, and edits made apart rarely do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlog.llm.components import components
from fieldlog.llm.hash_filter import HASH_BITS, hash_filter, may_hold
from fieldlog.llm.words import lists, mix, shingle_sets, slices, split_words
from fieldlog.session import bounded_broadcast, write_scratch
from fieldlog.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Shingles counted as common come last in the order. The list only steers the
# order, so its bound changes the speed, never the result.
COMMON_DOCUMENTS = 30
COMMON_SHINGLES = 200_000
# Least length of a class's bit map, which doubles until it has two bits for each
# shingle. Each shingle flips one bit, so each differing bit of two maps proves one
# differing shingle. In maps this sparse few differences hide, so nearly all pairs
# below the similarity are ruled out without their sets.
BITMAP_LONGS = 8
BITS_PER_SHINGLE = 2
FRAGMENT_BITS = 3
# Classes that share a shingle and are more than these meet by their differences
# from a centre. Either way finds the same links.
LARGE_GROUP = 50

PREFIX_SCHEMA = "doc_id long, n_shingles long, key_a long, key_b long, shingle array<long>, left array<long>, bits array<long>"
FRAGMENT_SCHEMA = "node long, key_a long, fragment int, shingles array<long>"


def _counted(percent: int) -> np.uint64:
    """Shingles whose first ``HASH_BITS`` are below this are all counted. They make
    up most first parts, as sets are ordered by hash."""
    return np.uint64((1 << HASH_BITS) * min(100, (100 - percent) * 3 // 2) // 100)


def _recurring_shingles(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``first``, the first ``HASH_BITS`` of shingles that recur, and the number ``n``
    of their documents. Beyond :func:`_counted` only what repeats within a slice of the
    documents is counted."""
    below = _counted(percent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs, _ = shingle_sets(split_words(part.column("text"), lower=True), shingle_words)
                firsts, counts = np.unique(runs >> np.uint64(64 - HASH_BITS), return_counts=True)
                kept = (counts >= 3) | (firsts < below)
                yield pa.RecordBatch.from_arrays([pa.array(firsts[kept].view(np.int64)), pa.array(counts[kept])], ["first", "n"])

    counts = docs.select("text").mapInArrow(count, "first long, n long").groupBy("first").agg(F.sum("n").alias("n"))
    return write_scratch(counts.where("n > 1"), "recurring-shingles")


def _prefixes(docs: DataFrame, recurring: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Per document the size and two keys of its set, its bit map, and the first part
    of the ordered set: the shingles that others may share, and how many of the set
    are ``left`` from each on."""
    common = recurring.where(F.col("n") >= COMMON_DOCUMENTS).orderBy(F.desc("n"), "first").limit(COMMON_SHINGLES)
    common = np.sort(common.select("first").toArrow()["first"].to_numpy()).view(np.uint64)
    known = docs.sparkSession.sparkContext.broadcast((common, hash_filter(recurring.select("first"))))
    below = _counted(percent)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shared = known.value
        for batch in batches:
            for part in slices(batch, "text"):
                runs, bounds = shingle_sets(split_words(part.column("text"), lower=True), shingle_words)
                sizes = np.diff(bounds)
                docs_of = np.repeat(np.arange(len(sizes)), sizes)
                sums = np.zeros((2, len(runs) + 1), dtype=np.uint64)
                np.cumsum(runs, out=sums[0, 1:])
                np.cumsum(mix(runs), out=sums[1, 1:])
                keys = sums[:, bounds[1:]] - sums[:, bounds[:-1]]
                longs = BITMAP_LONGS << np.ceil(np.log2(np.maximum(sizes * BITS_PER_SHINGLE / (BITMAP_LONGS * 64), 1))).astype(np.int64)
                maps = np.concatenate([[0], np.cumsum(longs)])
                flips = maps[docs_of] * 64 + (runs % (longs[docs_of] * 64).astype(np.uint64)).astype(np.int64)
                bits = np.packbits(np.bincount(flips, minlength=maps[-1] * 64).astype(np.uint8) & 1).view(np.int64)
                firsts = runs >> np.uint64(64 - HASH_BITS)
                late = np.zeros(len(runs), dtype=bool)
                if len(last) and len(runs):
                    late = last[np.minimum(np.searchsorted(last, firsts), len(last) - 1)] == firsts
                order = np.argsort(2 * docs_of + late, kind="stable")
                need = np.where(sizes > 0, sizes + (-percent * sizes) // 100 + 1, 0)
                place = np.arange(len(runs)) - np.repeat(bounds[:-1], sizes)
                # Most shingles are in one document alone, and no other can meet it there.
                kept = (place < np.repeat(need, sizes)) & (may_hold(shared, runs) | (firsts >= below))[order]
                ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(keys[0].view(np.int64)),
                        pa.array(keys[1].view(np.int64)),
                        lists(runs[order][kept], ends),
                        lists((np.repeat(sizes, sizes) - place)[kept], ends),
                        lists(bits, maps),
                    ],
                    ["doc_id", "n_shingles", "key_a", "key_b", "shingle", "left", "bits"],
                )

    return docs.select("doc_id", "text").mapInArrow(build, PREFIX_SCHEMA)


def _differing_bits(x: pa.ListArray, y: pa.ListArray) -> np.ndarray:
    """In how many bits the maps of each pair differ. Of two maps the longer one
    is folded to the length of the other."""
    size_x, size_y = (pc.list_value_length(maps).to_numpy(zero_copy_only=False).astype(np.int64) for maps in (x, y))
    length = np.minimum(size_x, size_y)
    begins = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(begins, length)

    def folded(maps: pa.ListArray, size: np.ndarray) -> np.ndarray:
        bits = maps.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        at = np.repeat(np.cumsum(size) - size, length) + place
        out = bits[at]
        for turn in range(1, int((size // length).max())):
            more = np.repeat(size > turn * length, length)
            out[more] ^= bits[(at + turn * np.repeat(length, length))[more]]
        return out

    return np.add.reduceat(np.bitwise_count(folded(x, size_x) ^ folded(y, size_y)).astype(np.int64), begins)


def _need(n_x: str, n_y: str, percent: int) -> Column:
    """The common shingles that two sets of these sizes must have to be linked."""
    return F.ceil((F.col(n_x) + F.col(n_y)) * percent / F.lit(100 + percent))


def _pairs(met: DataFrame, one: str, other: str, percent: int) -> DataFrame:
    """Each pair once, smaller node first; ``n_nodes`` is that of the rarest
    shingle they met at.

    Linked sets have enough shingles left from the first one they share, so
    meetings further along either set, and with them many pairs, don't count."""
    enough = F.least(f"left_{one}", f"left_{other}") >= _need(f"n_{one}", f"n_{other}", percent)
    met = met.where(enough)
    ends = [F.struct(F.col(end).alias("node"), F.col(f"n_{end}").alias("n")) for end in (one, other)]
    met = met.select(F.least(*ends).alias("x"), F.greatest(*ends).alias("y"), "n_nodes")
    met = met.groupBy("x.node", "y.node", "x.n", "y.n").agg(F.min("n_nodes"))
    return met.toDF("x", "y", "n_x", "n_y", "n_nodes")


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (``x``, ``y``, their sizes ``n_x`` and ``n_y``, and
    ``n_nodes``) that bit maps do not rule out, with ``need``, the common
    shingles that the pair must have, and ``differing`` bits."""
    maps = classes.select("node", "bits")
    both = pairs.join(maps.toDF("x", "bits_x"), "x").join(maps.toDF("y", "bits_y"), "y")
    need = _need("n_x", "n_y", percent)
    both = both.select("x", "y", need.alias("need"), "n_nodes", (F.col("n_x") + F.col("n_y") - 2 * need).alias("most"), "bits_x", "bits_y")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                differing = _differing_bits(batch.column("bits_x"), batch.column("bits_y"))
                kept = batch.select(["x", "y", "need", "n_nodes"]).append_column("differing", pa.array(differing))
                yield kept.filter(pa.array(differing <= batch.column("most").to_numpy()))

    return both.mapInArrow(compare, "x long, y long, need long, n_nodes long, differing long")


def _few_partners(pairs: DataFrame) -> DataFrame:
    """Of pairs that meet in large groups only, keep each class's smallest,
    largest and closest partner. The others are met later if still apart."""
    large = pairs.where("n_nodes > 3")
    both = large.select("x", "y", "differing").union(large.select("y", "x", "differing"))
    best = both.groupBy("x").agg(F.min("y").alias("a"), F.max("y").alias("b"), F.min(F.struct("differing", "y")).alias("c"))
    best = best.select(F.col("x").alias("node"), F.explode(F.array("a", "b", "c.y")).alias("other"))
    best = best.select(F.least("node", "other").alias("x"), F.greatest("node", "other").alias("y")).distinct()
    return pairs.where("n_nodes <= 3").drop("differing", "n_nodes").union(large.drop("differing", "n_nodes").join(best, ["x", "y"]).select("x", "y", "need"))


def _linked(pairs: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """The pairs whose common shingles, counted fragment by fragment and summed,
    reach ``need``."""
    pairs = write_scratch(pairs.select("x", "y", "need"), "shingle-pairs")
    cells = _fragments(pairs.select("x").union(pairs.select("y")), docs, shingle_words)
    split = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1))))
    split = split.join(cells.select(F.col("node").alias("x"), "fragment", F.col("shingles").alias("of_x")), ["x", "fragment"])
    split = split.join(cells.select(F.col("node").alias("y"), "fragment", F.col("shingles").alias("of_y")), ["y", "fragment"])
    common = split.select("x", "y", "need", F.size(F.array_intersect("of_x", "of_y")).alias("common"))
    sums = common.groupBy("x", "y", "need").agg(F.sum("common").alias("common"))
    return sums.where("common >= need").select(F.col("x").alias("a"), F.col("y").alias("b"))


def _fragments(nodes: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """The shingles of each of ``nodes`` (one column, with any repeats), cut into
    fragments."""
    wanted = bounded_broadcast(write_scratch(nodes.toDF("doc_id").distinct(), "shingle-pair-nodes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs, bounds = shingle_sets(split_words(part.column("text"), lower=True), shingle_words)
                docs_of = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                cell = (docs_of << FRAGMENT_BITS) + (runs >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64)
                begins = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.zeros(0, int)
                owner = docs_of[begins]
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(runs)])
                keys = (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pc.take(part.column("doc_id").cast(pa.int64()), pa.array(owner)),
                        pa.array(keys[owner]),
                        pa.array((cell[begins] & ((1 << FRAGMENT_BITS) - 1)).astype(np.int32)),
                        lists(runs, np.append(begins, len(runs))),
                    ],
                    ["node", "key_a", "fragment", "shingles"],
                )

    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    cells = texts.mapInArrow(cut, FRAGMENT_SCHEMA).dropDuplicates(["node", "key_a", "fragment"])
    return write_scratch(cells, "shingle-fragments")


def _centres(near: DataFrame, links: DataFrame) -> DataFrame:
    """The class with most links of each component: ``main``, ``centre``."""
    degrees = near.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    degrees = degrees.join(links, "node", "left").withColumn("main", F.coalesce("component", "node"))
    return degrees.groupBy("main").agg(F.max_by("node", F.struct("count", -F.col("node"))).alias("centre"))


def _meet_by_difference(members: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links of classes with the centre of their group, and the pairs of classes
    that may be linked besides.

    ``members`` has ``node``, its size ``n`` and ``component``, and the ``centre`` of
    the group and its component ``main``. Sets of ``n`` and ``m`` shingles are linked
    if they differ in at most ``(n + m) (100 - percent) / (100 + percent)``. If the
    differences of two from the centre don't exceed that together, both are linked
    with the centre. Else half of the excess, at least, is common to both."""
    apart, alike = 100 - percent, 100 + percent
    members = write_scratch(members.where("node <> centre").distinct(), "group-members")
    cells = _fragments(members.select("node").union(members.select("centre")), docs, shingle_words)
    split = members.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1))))
    split = split.join(cells.select("node", "fragment", F.col("shingles").alias("own")), ["node", "fragment"], "left")
    split = split.join(cells.select(F.col("node").alias("centre"), "fragment", F.col("shingles").alias("theirs")), ["centre", "fragment"], "left")
    own, theirs = (F.coalesce(c, F.array().cast("array<long>")) for c in ("own", "theirs"))
    split = split.select(*members.columns, F.array_except(own, theirs).alias("more"), F.array_except(theirs, own).alias("less"))
    split = write_scratch(split, "group-differences")
    sizes = split.groupBy(*members.columns).agg(F.sum(F.size("more")).alias("more"), F.sum(F.size("less")).alias("less"))
    sizes = sizes.select(*members.columns, (F.col("more") + F.col("less")).alias("differ"), (F.col("n") - F.col("more") + F.col("less")).alias("n_centre"))
    links = sizes.where(F.col("differ") * alike <= (F.col("n") + F.col("n_centre")) * apart).select(F.col("node").alias("a"), F.col("centre").alias("b"))

    # Rare differences come first. So the first one that two classes share leaves enough others in both.
    rows = split.select("node", "centre", F.explode(F.concat("more", "less")).alias("shingle"))
    often = rows.groupBy("centre", "shingle").count().where("count > 1")
    rest = Window.partitionBy("centre", "node").orderBy(F.desc("count"), F.desc("shingle"))
    rows = rows.join(often, ["centre", "shingle"]).withColumn("left", F.row_number().over(rest)).join(sizes, ["centre", "node"])
    # What any partner must share, and for classes of the main component any partner outside it.
    least = F.col("differ") * percent - F.col("n") * apart <= F.col("left") * percent
    outer = F.col("differ") * alike + (F.col("n_centre") - F.col("n")) * apart < 2 * F.col("left") * alike
    rows = write_scratch(rows.where(least & ((F.col("component") != F.col("main")) | outer)), "shared-differences")
    ends = ["node", "n", "component", "differ", "left"]
    one = rows.where("component <> main").select("centre", "shingle", "main", *[F.col(c).alias(f"{c}_one") for c in ends])
    other = rows.select("centre", "shingle", *[F.col(c).alias(f"{c}_other") for c in ends])
    excess = (F.col("differ_one") + F.col("differ_other")) * alike - (F.col("n_one") + F.col("n_other")) * apart
    met = one.join(other, ["centre", "shingle"]).where("component_one <> component_other and (component_other = main or node_other > node_one)")
    met = met.where(2 * F.least("left_one", "left_other") * alike >= excess)
    ends = [F.struct(F.col(f"node_{end}").alias("node"), F.col(f"n_{end}").alias("n")) for end in ("one", "other")]
    met = met.select(F.least(*ends).alias("x"), F.greatest(*ends).alias("y")).select("x.node", "y.node", "x.n", "y.n")
    return links, met.toDF("x", "y", "n_x", "n_y").distinct()


def similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Groups of documents joined by links of at least ``percent`` similarity.

    Reads ``doc_id`` (long) and ``text``; A-Z count as a-z. Returns one row per
    document: ``doc_id``, ``n_shingles`` (distinct shingles; a text shorter
    than a shingle has one, a null or empty text none), ``component_id`` (the
    smallest doc_id reachable by links, itself included) and ``n_copies``
    (documents with the same set). A document without shingles is linked with
    nothing. Rows with a null doc_id keep a null component; rows that share a
    doc_id count as one document.
    """
    recurring = _recurring_shingles(docs, shingle_words, percent)
    sets = write_scratch(_prefixes(docs, recurring, shingle_words, percent), "shingle-prefixes")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("key_a", "key_b").agg(
        F.min("doc_id").alias("node"),
        F.count(F.lit(1)).alias("n_copies"),
        F.min_by(F.struct(F.col("n_shingles").alias("n"), "bits"), "doc_id").alias("set"),
    )
    classes = write_scratch(classes.select("key_a", "key_b", "node", "n_copies", "set.*"), "shingle-classes")

    first = filled.where(F.size("shingle") > 0).select("doc_id", "n_shingles", "key_a", "key_b", "shingle", "left").join(classes.select("key_a", "key_b", "node"), ["key_a", "key_b"])
    rows = first.where("doc_id = node").select("node", F.col("n_shingles").alias("n"), F.inline(F.arrays_zip("shingle", "left")))
    # Two hubs of each shingle, which differ from one shingle of a group to the next.
    mask = F.xxhash64("shingle").bitwiseAND(F.lit((1 << 20) - 1))
    hidden = F.struct(F.col("node").bitwiseXOR(mask).alias("node"), "n", "left")
    shared = rows.groupBy("shingle").agg(
        F.min(hidden).alias("low"), F.max(hidden).alias("high"), F.count(F.lit(1)).alias("n_nodes")
    )
    shared = shared.where("low <> high")
    met = write_scratch(rows.join(shared, "shingle"), "shared-shingles")
    hubs = met.select("node", "n", "left", "n_nodes", "shingle", F.explode(F.array("low", "high")).alias("hub"))
    hubs = hubs.select(
        F.col("node").alias("one"), F.col("n").alias("n_one"), F.col("left").alias("left_one"), "n_nodes",
        F.col("hub.node").bitwiseXOR(mask).alias("hub"), F.col("hub.n").alias("n_hub"), F.col("hub.left").alias("left_hub"),
    )
    hubs = _pairs(hubs.where("one <> hub"), "one", "hub", percent)
    hubs = write_scratch(_possible(hubs, classes, percent), "possible-pairs")
    near = write_scratch(_linked(_few_partners(hubs), docs, shingle_words), "near-classes")
    links = components(near)

    # Two hubs of a shingle meet all others, so up to three classes have met in full.
    apart = met.where("n_nodes > 3").select("node", "n", "left", "n_nodes", "shingle")
    apart = apart.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = write_scratch(apart, "apart-classes")
    # Most classes of a shingle are in one component by now; only the others look for partners.
    main = apart.groupBy("shingle").agg(F.mode("component").alias("main"), F.min("component").alias("low"), F.max("component").alias("top"))
    main = write_scratch(main.where("low <> top").select("shingle", "main"), "main-components")
    members = apart.where(F.col("n_nodes") > LARGE_GROUP).join(main, "shingle").join(_centres(near, links), "main", "left")
    members = members.select("node", "n", "component", "main", F.coalesce("centre", "main").alias("centre"))
    central, by_difference = _meet_by_difference(members, docs, shingle_words, percent)
    apart = apart.where(F.col("n_nodes") <= LARGE_GROUP)
    outside = apart.join(main, "shingle").where("component <> main")
    ends = ["node", "n", "left", "component"]
    outside = outside.select("shingle", "main", *[F.col(c).alias(f"{c}_one".removeprefix("node_")) for c in ends])
    other = apart.select("shingle", "n_nodes", *[F.col(c).alias(f"{c}_other".removeprefix("node_")) for c in ends])
    rest = outside.join(other, "shingle").where("component_other <> component_one and (component_other = main or other > one)")
    rest = _pairs(rest, "one", "other", percent)
    rest = rest.union(by_difference.withColumn("n_nodes", F.lit(0))).dropDuplicates(["x", "y"])
    more = _linked(_possible(rest, classes, percent), docs, shingle_words)
    groups = components(links.toDF("a", "b").union(central).union(more)).withColumnRenamed("node", "of")

    found = filled.select("doc_id", "key_a", "key_b").join(classes.select("key_a", "key_b", "node", "n_copies"), ["key_a", "key_b"])
    found = found.join(groups, F.col("node") == F.col("of"), "left")
    found = found.groupBy("doc_id").agg(
        F.min(F.coalesce("component", "node")).alias("component_id"), F.max("n_copies").alias("n_copies")
    )
    return sets.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_copies", F.lit(0)).alias("n_copies")
    )


def run_similar_documents(spark, tables_dir: str) -> DataFrame:
    """Groups of near-identical documents over the whole documents table."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def keep_first_of_each_group(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group."""
    groups = similar_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)

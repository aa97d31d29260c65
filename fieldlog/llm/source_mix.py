"""Mixing sources to target weights, in DataFrame operations alone.

The words of each source are packed end to end into blocks of fixed length. A
source is given as many slots of the mix as its target asks for, and every slot
is dealt to an output shard at random, so a shard's counts of each source are a
multinomial draw. A slot finds its block by a pseudorandom permutation of the
source's block numbers, a new one for each pass over the source, and blocks and
slots meet in a join on the block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlog.session import write_scratch
from fieldlog.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
TRAINING_BLOCK_WORDS = 2048
BLOCK_WORDS = 32
SHARD_WORDS = 8_000_000
# Parts of a source whose words are numbered apart, so no task numbers a whole one:
# at least so many, and more where a part would hold more than about so many words.
PARTS = 1024
PART_WORDS = 4_000_000
PERMUTATION_ROUNDS = 8
# Stands for a word of the block before, where a document begins within a block.
FILLER = "x "
SLOTS_PER_ROW = 65_536


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Share the words of all sources by weight.

    ``sizes`` has ``source`` and ``size``. Sources in order of their code
    points, null last, take the weights in turn. No target exceeds
    ``most_passes`` times the source's size; what is above it is shared among
    the others by weight. Returns one row per source: ``source``,
    ``source_id``, ``source_size``, ``weight`` and ``target``.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_id") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("source_id", rank - 1).withColumn("weight", weight)
    sources = sources.withColumn("most", F.col("source_size") * F.lit(float(most_passes)))
    # In the order of most / weight the sources that reach their limit come
    # first. ``level`` is what a unit of weight gets if all before have reached it.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_id")
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    sources = sources.withColumn("level", (total - before) / left)
    free = F.when(F.col("most") >= F.col("weight") * F.col("level"), F.col("level"))
    level = F.max(free).over(Window.partitionBy())
    target = F.least("most", F.coalesce(F.col("weight") * level, F.col("most")))
    return sources.select("source", "source_id", "source_size", "weight", target.alias("target"))


def _blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Number the words of each source and cut every document at the block
    borders: ``block``, ``from_word`` and ``n_words`` within the document, and
    its ``text`` there if the documents have one."""
    part = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(PARTS), F.ceil(F.col("source_size") / PART_WORDS)))
    docs = docs.withColumn("part", part)
    order = Window.partitionBy("source_id", "part").orderBy("doc_id", "size", "row")
    inner = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    parts = docs.groupBy("source_id", "part").agg(F.sum("size").alias("part_size"))
    ahead = F.sum("part_size").over(Window.partitionBy("source_id").orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    parts = parts.select("source_id", "part", (ahead - F.col("part_size")).alias("offset"))
    placed = docs.where("size > 0").withColumn("inner", inner).join(parts, ["source_id", "part"])
    placed = placed.withColumn("begin", F.col("offset") + F.col("inner")).withColumn("end", F.col("begin") + F.col("size"))
    first, last = F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)
    if "text" in docs.columns:
        # One pass over the text yields all its stretches; its words are split by single spaces.
        skipped = (F.col("begin") % block_words).cast("int")
        filled = F.concat(F.repeat(F.lit(FILLER), skipped), "text")
        stretches = F.regexp_extract_all(filled, F.lit(f"(?:[^ ]++ ?+){{1,{block_words}}}+"), F.lit(0))
        cut = placed.select(*[c for c in placed.columns if c != "text"], F.posexplode(stretches).alias("nth", "text"))
        text = F.when(F.col("nth") == 0, F.substr("text", skipped * len(FILLER) + 1)).otherwise(F.col("text"))
        cut = cut.withColumn("text", F.rtrim(text)).withColumn("block", first + F.col("nth"))
    else:
        cut = placed.withColumn("block", F.explode(F.sequence(first, last)))
    start = F.greatest("begin", F.col("block") * block_words)
    stop = F.least("end", (F.col("block") + 1) * block_words)
    return cut.withColumn("from_word", start - F.col("begin")).withColumn("n_words", stop - start)


def _permuted(slots: DataFrame, number: Column, seed: int) -> DataFrame:
    """Add ``block``: the slot's number sent through a permutation of
    0..n_blocks-1. Each round swaps a random half of the pairs (x, key - x)."""
    n = F.col("n_blocks")

    def swap(at: Column, turn: Column) -> Column:
        key = F.xxhash64("source_id", "pass", F.lit(seed), turn)
        mirror = F.pmod(F.pmod(key, n) - at, n)
        coin = F.xxhash64(F.greatest(at, mirror), key).bitwiseAND(F.lit(1))
        return F.when(coin == 1, mirror).otherwise(at)

    turns = F.array(*[F.lit(turn) for turn in range(PERMUTATION_ROUNDS)])
    return slots.withColumn("block", F.aggregate(turns, number.cast("long"), swap))


def _slots(sources: DataFrame, block_words: int, shard_words: int, most_passes: int, seed: int) -> DataFrame:
    """One row per slot of the mix: its source, shard and block."""
    n_blocks = F.ceil(F.col("source_size") / block_words)
    n_shards = F.ceil(F.sum("source_size").over(Window.partitionBy()) / shard_words)
    sources = sources.withColumn("n_blocks", n_blocks).withColumn("n_shards", n_shards).where("source_size > 0")
    # A source's last block may be short, so the slots are counted by mean block length.
    wanted = F.round(F.col("target") * F.col("n_blocks") / F.col("source_size"))
    sources = sources.withColumn("n_slots", F.least(wanted, F.col("n_blocks") * most_passes).cast("long")).where("n_slots > 0")
    runs = sources.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_slots") - 1) / SLOTS_PER_ROW))))
    # A run is a short row that grows into many slots, so without a fixed number Spark would merge all runs into one task.
    runs = runs.repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_id", "run")
    begin = F.col("run") * SLOTS_PER_ROW
    slot = F.explode(F.sequence(begin, F.least(begin + SLOTS_PER_ROW, "n_slots") - 1))
    slots = runs.select("source_id", "n_blocks", "n_shards", slot.alias("slot"))
    slots = slots.withColumn("pass", F.floor(F.col("slot") / F.col("n_blocks")))
    slots = slots.withColumn("shard", F.pmod(F.xxhash64("source_id", "slot", F.lit(seed)), F.col("n_shards")))
    return _permuted(slots, F.pmod("slot", "n_blocks"), seed).select("source_id", "slot", "shard", "block")


class SourceMix:
    """A mix of ``docs`` (``doc_id``, ``source``, ``text``) by source weights.

    ``documents``: every input row as ``doc_id``, ``source``, ``size`` (its
    words), ``source_size``, ``target`` and ``taken`` (words of it in the mix,
    repeats counted). ``blocks``: the mix itself, one row per stretch of a
    document in a slot, as ``shard``, ``slot``, ``source``, ``doc_id``,
    ``from_word``, ``n_words`` and, with ``with_text``, its ``text``.

    No document is taken more than ``most_passes`` times its size, and each
    source comes within a block of its target. A null or empty text has size 0
    and is never taken; null sources are one source. The same rows give the
    same mix in every run.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: tuple[int, ...] = WEIGHTS,
        most_passes: int = MOST_PASSES,
        block_words: int = BLOCK_WORDS,
        shard_words: int = SHARD_WORDS,
        seed: int = 0,
        with_text: bool = False,
    ) -> None:
        size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        words = F.array_join(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), " ")
        sized = docs.select("doc_id", "source", size.alias("size"), *([words.alias("text")] if with_text else []))
        sized = write_scratch(sized.withColumn("row", F.monotonically_increasing_id()), "sized-documents")
        sources = write_scratch(source_targets(sized, weights, most_passes), "source-targets")
        to = sources.withColumnRenamed("source", "of")
        self._rows = sized.join(to, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        blocks = _blocks(self._rows, block_words)
        columns = ["source_id", "block", "row", "source", "doc_id", "from_word", "n_words"]
        if with_text:
            columns.append("text")
        slots = _slots(sources, block_words, shard_words, most_passes, seed)
        # The slots grow out of the short table of sources, which Spark would take for small and broadcast.
        self._taken = blocks.select(*columns).join(slots.hint("merge"), ["source_id", "block"])

    @property
    def blocks(self) -> DataFrame:
        text = ["text"] if "text" in self._taken.columns else []
        return self._taken.select("shard", "slot", "source", "doc_id", "from_word", "n_words", *text)

    @property
    def documents(self) -> DataFrame:
        taken = self._taken.groupBy("row").agg(F.sum("n_words").alias("taken"))
        return self._rows.join(taken, "row", "left").select(
            "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
        )


def run_source_mix(spark, tables_dir: str) -> DataFrame:
    """How much of every document the default mix takes."""
    mix = SourceMix(read_table(spark, tables_dir, "documents"))
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")


def mixed_text(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The text of the mix in blocks of training length, as stretches that follow
    each other by ``shard`` and ``slot``."""
    return SourceMix(docs, block_words=TRAINING_BLOCK_WORDS, with_text=True).blocks

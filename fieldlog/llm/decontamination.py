"""Finding benchmark questions in documents, also with other numbers and names.

Words are brought to a template: numbers, units and capitalised words (names)
become typed placeholders, all others are lower-cased without punctuation.
Windows of template words are hashed and joined. Where a benchmark item and a
document share windows in a row, the filled-in values are compared: the match
counts only if each value of the item stands for one value of the document
throughout. Where other words interrupt a match, each side counts by itself.
Windows that are mostly placeholders say little as templates, so these match by
their actual words only, and so do items shorter than a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlog.llm.words import Words, lists, slices, split_words, windows
from fieldlog.sources.tables import read_table

WINDOW_WORDS = 8
# Words in a row that must match; shorter items must match whole.
LEAST_WORDS = 13
# Items of fewer words stand in too many texts by chance and are not looked for.
LEAST_ITEM_WORDS = 3
# Words of a window that must not be placeholders for it to match as a template.
LEAST_PLAIN_WORDS = 4
# Benchmark windows whose hashes go to every task (8 bytes each). Beyond this
# bound all windows of the documents are joined instead.
FILTER_WINDOWS = 4_000_000
UNITS = (
    "% mm cm m km inch inches foot feet mile miles g kg lb pound pounds ounce ounces ml l liter liters litre litres "
    "second seconds minute minutes hour hours day days week weeks month months year years dollar dollars euro euros "
    "cent cents degree degrees mph kmh"
)
_NUMBER, _UNIT, _NAME = (np.uint64(k) for k in (0x51, 0x52, 0x53))

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[ord(c) for c in ".,;:!?\"'()[]{}"]] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_UPPER = np.array([chr(k).isupper() for k in range(0x800)])

WINDOW_SCHEMA = "hash long, id long, first_word int, text_words int, values array<long>"


def _template(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's template hash, its value's hash and whether it is a placeholder."""
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(3):
        starts += (ends - starts > 1) & _PUNCTUATION[words.data[np.minimum(starts, len(words.data) - 1)]]
        ends -= (ends - starts > 1) & _PUNCTUATION[words.data[ends - 1]]
    lower = words.data.copy()
    lower[(lower >= ord("A")) & (lower <= ord("Z"))] += 32
    values = Words(lower, starts, ends, words.first).hashes()
    digits = np.concatenate([[0], np.cumsum(_DIGIT[words.data])])
    number = digits[ends] > digits[starts]
    lead = words.data[starts].astype(np.int64)
    following = words.data[np.minimum(starts + 1, len(words.data) - 1)].astype(np.int64)
    code = np.where((lead >= 0xC2) & (lead < 0xE0), (lead & 0x1F) << 6 | (following & 0x3F), np.where(lead < 0x80, lead, 0))
    unit = np.isin(values, split_words(pa.array([UNITS])).hashes())
    name = _UPPER[code] & ~number & ~unit
    template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, values)))
    return template, values, number | unit | name


def _emit(ids: pa.Array, texts: pa.Array, window: int, short: list[int] | None, known: np.ndarray | None) -> pa.RecordBatch:
    """Windows of each text, those in ``known`` only, and its runs of as many
    words as ``short`` lists; without such a list, a text shorter than a window
    makes one run. The values of plain words are 0."""
    words = split_words(texts)
    hashes, at, values = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sizes = np.zeros(0, np.int64)
    if len(words.starts):
        template, values, slot = _template(words)
        hashes, at = windows(words.first, template, window)
        filled = np.concatenate([[0], np.cumsum(slot)])
        dense = window - (filled[at + window] - filled[at]) < min(window, LEAST_PLAIN_WORDS)
        hashes = np.where(dense, windows(words.first, values, window)[0], hashes)
        found = [(hashes, at, np.full(len(at), window))]
        for size in range(LEAST_ITEM_WORDS, window) if short is None else short:
            runs, begins = windows(words.first, values, size)
            if short is None:
                alone = np.repeat(words.counts, words.counts)[begins] == size
                runs, begins = runs[alone], begins[alone]
            found.append((runs, begins, np.full(len(begins), size)))
        hashes, at, sizes = (np.concatenate(column) for column in zip(*found))
        values = np.where(slot, values, 0)
    if known is not None:
        keep = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes if len(known) else np.zeros(len(hashes), bool)
        hashes, at, sizes = hashes[keep], at[keep], sizes[keep]
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    cells = np.repeat(at - bounds[:-1], sizes) + np.arange(bounds[-1])
    docs = np.repeat(np.arange(len(words.counts)), words.counts)[at]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(hashes.view(np.int64)),
            pc.take(ids, pa.array(docs)),
            pa.array((at - words.first[docs]).astype(np.int32)),
            pa.array(words.counts[docs].astype(np.int32)),
            lists(values[cells], bounds),
        ],
        ["hash", "id", "first_word", "text_words", "values"],
    )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, least_words: int = LEAST_WORDS
) -> DataFrame:
    """Benchmark items that documents hold, word for word or with other values.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. An item is found where ``least_words`` of its template words in a
    row, or all if it has fewer, stand in a document with consistent values in
    the whole run. Where numbers, units and names stand so close that a window
    has fewer than ``LEAST_PLAIN_WORDS`` other words, the run goes on if it then
    holds the whole item or ``least_words`` other words. Numbers, units and
    names alone are no find. Returns one row per run: ``doc_id``, ``item_id``,
    ``first_word`` (in the document, from 0), ``n_words`` and ``n_changed``
    (values that differ). Items shorter than ``window`` words are found word for
    word. Null and empty texts hold nothing; items shorter than
    ``LEAST_ITEM_WORDS`` words, and rows with null ids, are left out.
    """

    def emitter(short, known):
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = known.value if known is not None else None
            for batch in batches:
                for part in slices(batch, "text"):
                    yield _emit(part.column("id"), part.column("text"), window, short, hashes)

        return emit

    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("id"), "text")
    asked = items.mapInArrow(emitter(None, None), WINDOW_SCHEMA)
    known = None
    short = F.collect_set(F.when(F.col("text_words") < window, F.col("text_words")))
    size = asked.agg(F.count("*").alias("windows"), short.alias("short")).first()
    if size["windows"] <= FILTER_WINDOWS:
        hashes = asked.select("hash").distinct().toPandas()["hash"].to_numpy(dtype=np.int64).view(np.uint64)
        known = docs.sparkSession.sparkContext.broadcast(np.sort(hashes))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    held = texts.mapInArrow(emitter(size["short"], known), WINDOW_SCHEMA).toDF("hash", "doc_id", "at", "doc_words", "held").drop("doc_words")
    met = held.join(asked.toDF("hash", "item_id", "item_at", "item_words", "asked"), "hash").distinct()
    met = met.withColumn("shift", F.col("at") - F.col("item_at"))
    met = met.withColumn("dense", F.size(F.filter("asked", lambda v: v == 0)) < min(window, LEAST_PLAIN_WORDS))
    # A stretch is made of windows that overlap or touch; a run within it, of
    # windows that match as templates and start at one word after the other.
    alignment = ["doc_id", "item_id", "shift"]
    aligned = Window.partitionBy(*alignment).orderBy("at")
    gap = F.coalesce((F.col("at") > F.lag("at").over(aligned) + window).cast("int"), F.lit(0))
    met = met.withColumn("gap", gap).withColumn("stretch", F.sum("gap").over(aligned))
    met = met.withColumn("run", F.col("at") - F.dense_rank().over(Window.partitionBy(*alignment, "dense").orderBy("at")))
    runs = F.when(F.col("dense"), F.array(F.lit(None).cast("int"))).otherwise(F.array(F.lit(None).cast("int"), F.col("run")))
    # A name that the document writes small has no value there, but is the same word.
    held_value = F.zip_with("asked", "held", lambda asked, held: F.when(held == 0, asked).otherwise(held))
    met = met.withColumn("held", held_value)
    words = met.withColumn("run", F.explode(runs)).select(
        *alignment, "stretch", "run", "item_words", "at", F.posexplode(F.arrays_zip("asked", "held")).alias("place", "value")
    )
    place, plain = F.col("at") + F.col("place"), F.col("value.asked") == 0
    # Values of one run, each pair once: consistent if no value of the item has two.
    found = words.groupBy(*alignment, "stretch", "run").agg(
        F.min(place).alias("first_word"),
        (F.max(place) - F.min(place) + 1).alias("n_words"),
        F.min("item_words").alias("item_words"),
        F.size(F.collect_set(F.when(plain, place))).alias("n_plain"),
        F.collect_set(F.when(~plain, F.col("value"))).alias("pairs"),
    )
    single = F.size(F.array_distinct(F.transform("pairs", lambda p: p["asked"]))) == F.size("pairs")
    whole = (F.col("n_words") >= F.col("item_words")) & (F.col("n_plain") > 0)
    enough = F.when(F.col("run").isNull(), F.col("n_plain")).otherwise(F.col("n_words")) >= least_words
    found = found.where(single & (whole | enough))
    # A stretch that counts stands for the runs within it.
    first = F.rank().over(Window.partitionBy(*alignment, "stretch").orderBy(F.col("run").isNotNull()))
    found = found.withColumn("rank", first).where("rank = 1")
    differing = F.size(F.filter("pairs", lambda p: p["asked"] != p["held"]))
    return found.select("doc_id", "item_id", "first_word", "n_words", differing.alias("n_changed"))


def run_find_benchmark_items(spark, tables_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_contaminated(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of ``tables_dir``."""
    found = find_benchmark_items(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)

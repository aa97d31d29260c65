"""Removal of passages that earlier documents already hold.

Two counting jobs confirm which runs of words recur. Every window of 13 words
has an anchor, the 5-word run in it with the smallest hash, so equal windows
have equal anchors and a document has far fewer anchors than windows. Anchors
of one document alone rule out their windows; the remaining windows are
counted themselves, which gives the first document of each.

The confirmed passages of a slice of documents are then compiled into one
Aho-Corasick automaton over word ids. Automata are thus sharded with the
documents: each holds what its own slice needs, stays small, and every
document streams through exactly one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlog.llm.hash_filter import HASH_BITS, hash_filter, may_hold
from fieldlog.llm.words import mix, slices, split_words, windows
from fieldlog.session import write_scratch
from fieldlog.sources.tables import read_table

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# Text compiled and searched at once.
AUTOMATON_BYTES = 2 << 20


def _anchored(words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each window: its hash, its anchor, its first word and its document."""
    hashes = words.hashes()
    whole, at = windows(words.first, hashes, window)
    runs = np.full(len(hashes), np.iinfo(np.uint64).max)
    grams, places = windows(words.first, hashes, anchor)
    runs[places] = grams
    span, width = window - anchor + 1, 1
    while width < span:
        step = min(width, span - width)
        runs[: len(runs) - step] = np.minimum(runs[: len(runs) - step], runs[step:])
        width += step
    docs = np.repeat(np.arange(len(words.counts)), words.counts)[at]
    return whole, runs[at], at, docs


def _ids(part: pa.RecordBatch, rows: np.ndarray) -> pa.Array:
    return pc.take(part.column("doc_id").cast(pa.int64()), pa.array(rows))


def _recurring_filter(docs: DataFrame, window: int, anchor: int) -> np.ndarray:
    """A bit array of the anchors that at least two documents hold."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, anchors, _, rows = _anchored(split_words(part.column("text")), window, anchor)
                new = np.ones(len(anchors), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
                yield pa.RecordBatch.from_arrays([pa.array((anchors[new] >> np.uint64(64 - HASH_BITS)).view(np.int64)), _ids(part, rows[new])], ["anchor", "doc_id"])

    counts = docs.mapInArrow(emit, "anchor long, doc_id long").groupBy("anchor")
    counts = counts.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low <> high")
    return hash_filter(write_scratch(counts.select("anchor"), "recurring-anchors"))


def _not_first(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document among these holds the same window."""
    order = np.argsort(hashes)
    begins = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    least = np.empty_like(docs)
    if len(docs):
        least[order] = np.repeat(np.minimum.reduceat(docs[order], begins), np.diff(begins, append=len(docs)))
    return docs > least


def _repeated_windows(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """``doc_id`` and ``span`` of the windows that also start in a document with a
    smaller doc_id. A span is a run of windows: its first word, shifted by 32 bits,
    and its number of windows.

    Where the smaller document lies in the same slice, that is known at once. So a
    passage that very many documents share sends on one document of each slice."""
    recurring = docs.sparkSession.sparkContext.broadcast(_recurring_filter(docs, window, anchor))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = recurring.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                whole, anchors, at, rows = _anchored(words, window, anchor)
                seen = may_hold(bits, anchors)
                whole, at, rows = whole[seen], at[seen], rows[seen]
                ids = _ids(part, rows).to_numpy(zero_copy_only=False)
                known = _not_first(whole, ids)
                new = ~known
                new[1:] |= ~known[:-1] | (at[1:] != at[:-1] + 1) | (rows[1:] != rows[:-1])
                begins = np.flatnonzero(new)
                spans = (at - words.first[rows])[begins] << 32 | np.diff(begins, append=len(at))
                # What is known needs no comparison: it goes by its document, with a negative span.
                keys = np.where(known[begins], mix(ids[begins].view(np.uint64)), whole[begins])
                columns = [pa.array(keys.view(np.int64)), pa.array(ids[begins]), pa.array(np.where(known[begins], -spans, spans))]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "span"])

    # One shuffle finds the first document of each window and marks the others.
    found = docs.mapInArrow(emit, "hash long, doc_id long, span long")
    first = F.first("doc_id").over(Window.partitionBy("hash").orderBy("doc_id"))
    return found.withColumn("first_doc", first).where("span < 0 or first_doc < doc_id").select("doc_id", F.abs("span").alias("span"))


def _cover(part: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Mark the words that lie in a confirmed passage and keep the others."""
    words = split_words(part.column("text"))
    _, ids = np.unique(words.hashes(), return_inverse=True)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    doc_ids = part.column("doc_id").to_pylist()
    passages = part.column("passages").to_pylist()
    for row, spans in enumerate(passages):
        if not spans:
            continue
        sizes = np.asarray(spans) & 0xFFFFFFFF
        starts = np.unique(np.repeat((np.asarray(spans) >> 32) - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()))
        breaks = np.flatnonzero(np.diff(starts) > 1)
        begins, lasts = starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]
        for begin, last in zip(begins + words.first[row], lasts + words.first[row]):
            passage = tuple(ids[begin : last + window].tolist())
            known = automaton.get(passage, None)
            if known is None or doc_ids[row] < known[1]:
                automaton.add_word(passage, (len(passage), doc_ids[row]))
    removed = np.zeros(len(ids) + 1, dtype=np.int64)
    if len(automaton):
        automaton.make_automaton()
        for row, doc_id in enumerate(doc_ids):
            begin, end = words.first[row], words.first[row + 1]
            if end - begin < window or doc_id is None:
                continue
            for last, (length, least) in automaton.iter(tuple(ids[begin:end].tolist())):
                if least <= doc_id:  # earlier documents hold it for this document too
                    removed[begin + last + 1 - length] += 1
                    removed[begin + last + 1] -= 1
    keep = np.cumsum(removed[:-1]) == 0
    kept, n_removed = [], []
    for row, text in enumerate(part.column("text").to_pylist()):
        own = keep[words.first[row] : words.first[row + 1]]
        kept.append(b" ".join(compress((text or "").encode().split(), own.tolist())).decode())
        n_removed.append(int(len(own) - own.sum()))
    new = [pa.array(words.counts.astype(np.int64)), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
    return pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *new], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS, carried: list[str] | None = None
) -> DataFrame:
    """Remove each word covered by a window of ``window`` words whose word
    sequence also starts in a document with a smaller doc_id.

    Windows are judged on the input, not on what is left. Reads ``doc_id``
    (long) and ``text``; words keep their spelling. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept
    words joined by one space (empty for a null or empty text). Rows with a
    null doc_id keep all their words and make no other document lose any; rows
    that share a doc_id never count against each other. The columns named in
    ``carried`` follow, as ``carried_0`` and so on.
    """
    extra = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carried or []) if c != "text"]
    repeated = _repeated_windows(docs.select("doc_id", "text").where("doc_id is not null"), window, anchor)
    names = ["text" if c == "text" else f"carried_{i}" for i, c in enumerate(carried or [])]
    types = "".join(f", carried_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(carried or []))
    docs = docs.select("doc_id", "text", *extra)
    passages = repeated.groupBy("doc_id").agg(F.collect_set("span").alias("passages"))
    joined = docs.join(passages, "doc_id", "left")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", AUTOMATON_BYTES):
                out = _cover(part, window)
                columns = [part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays([*out.columns, *columns], [*out.schema.names, *[f"carried_{i}" for i in range(len(names))]])

    return joined.mapInArrow(cover, f"doc_id long, n_words long, n_removed long, kept_text string{types}")


def run_remove_repeated_passages(spark, tables_dir: str) -> DataFrame:
    """Words kept of every document, as counts and a SHA-256 of the kept text."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def drop_repeated_passages(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by what no earlier document holds; documents that lose
    all their words go."""
    others = [c for c in docs.columns if c != "doc_id"]
    # The other columns go along, so texts are shuffled once.
    kept = remove_repeated_passages(docs, carried=others).where("n_removed = 0 or kept_text <> ''")
    now = {c: F.col(f"carried_{i}") for i, c in enumerate(others)} | {"doc_id": F.col("doc_id")}
    changed = F.col("n_removed") > 0
    now["text"] = F.when(changed, F.col("kept_text")).otherwise(now["text"])
    if "n_chars" in docs.columns:
        now["n_chars"] = F.when(changed, F.length("kept_text")).otherwise(now["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return kept.select(*[now[c].alias(c) for c in docs.columns])

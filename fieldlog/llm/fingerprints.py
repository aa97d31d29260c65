"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once; its hash picks a bin and competes there for the
smallest value. Empty bins copy a bin chosen by a fixed sequence of hashes
(optimal densification), the same for all documents. Of each bin only the low
bits are kept, packed as hexadecimal text; comparing two fingerprints corrects
for bins that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlog.llm.words import mix, shingle_sets, slices, split_words
from fieldlog.sources.tables import read_table

SHINGLE_WORDS = 5
BINS = 256
BITS = 8  # low bits kept of each bin: 1, 2, 4 or 8

EDITED_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def signatures(texts: pa.Array, shingle_words: int = SHINGLE_WORDS, bins: int = BINS, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """The low bits of every bin of each text, and which texts have any word."""
    runs, bounds = shingle_sets(split_words(texts, lower=True), shingle_words)
    n = len(bounds) - 1
    docs = np.repeat(np.arange(n), np.diff(bounds))
    runs = mix(runs)
    cell = docs * bins + (runs % np.uint64(bins)).astype(np.int64)
    order = np.lexsort((runs, cell)) if len(runs) else np.zeros(0, np.int64)
    cell, runs = cell[order], runs[order]
    least = np.ones(len(cell), dtype=bool)
    least[1:] = cell[1:] != cell[:-1]
    values = np.zeros(n * bins, dtype=np.uint8)
    filled = np.zeros(n * bins, dtype=bool)
    values[cell[least]] = (runs[least] >> np.uint64(32)).astype(np.uint8) & np.uint8((1 << bits) - 1)
    filled[cell[least]] = True
    some = np.diff(bounds) > 0
    empty = np.flatnonzero(~filled & np.repeat(some, bins))
    attempt = 0
    while len(empty):
        attempt += 1
        source = mix((empty % bins).astype(np.uint64) + np.uint64(attempt * bins)) % np.uint64(bins)
        source = empty - empty % bins + source.astype(np.int64)
        hit = filled[source]
        values[empty[hit]] = values[source[hit]]
        empty = empty[~hit]
    return values.reshape(n, bins), some


def pack(values: np.ndarray, some: np.ndarray, bits: int = BITS) -> list[str]:
    """Hexadecimal text of each signature; a text without words has an empty one."""
    places = np.unpackbits(values[..., None], axis=2)[..., 8 - bits :]
    packed = np.packbits(places.reshape(len(values), -1), axis=1)
    return [row.tobytes().hex() if has else "" for row, has in zip(packed, some)]


def likeness(a: np.ndarray, b: np.ndarray, has_a: np.ndarray, has_b: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Estimated Jaccard similarity: the share of equal bins, less what chance
    makes equal. Two texts without words are alike, one alone is not."""
    chance = 2.0**-bits
    close = np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1) if a.shape[1] else np.zeros(len(a))
    return np.where(has_a & has_b, close, (has_a == has_b).astype(float))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``fingerprint`` of every row of ``docs``; a
    null text counts as empty. Nothing is shuffled."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lengths = [len(t or "") for t in part.column("text").to_pylist()]
                marks = pack(*signatures(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(lengths, pa.int64()), pa.array(marks, pa.string())],
                    ["doc_id", "n_chars", "fingerprint"],
                )

    return docs.select("doc_id", "text").mapInArrow(build, "doc_id long, n_chars long, fingerprint string")


def _with_followers(docs: DataFrame) -> DataFrame:
    """Deal documents into ranges of doc_id, each with the document that follows
    its last one in descending order.

    Ranges end at ids that exist, so the document that follows the range above
    is known beforehand: the one at the range's own end. It goes to both."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [(k + 1) / parts for k in range(parts)]
    ends = docs.agg(F.percentile_approx("doc_id", shares, 10 * parts).alias("e"), F.max("doc_id").alias("m")).first()
    ends = np.array(sorted({*(ends["e"] or []), ends["m"]} - {None}), dtype=np.int64)
    schema = "doc_id long, text string, part int, follower boolean"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            known = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
            part = np.searchsorted(ends, known)
            last = np.flatnonzero(np.isin(known, ends)) if len(ends) else np.zeros(0, np.int64)
            rows = np.concatenate([np.arange(len(known)), last])
            target = np.concatenate([part, (part[last] + 1) % max(1, len(ends))]).astype(np.int32)
            take = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [ids.take(take), batch.column("text").take(take), pa.array(target), pa.array(np.arange(len(rows)) >= len(known))],
                ["doc_id", "text", "part", "follower"],
            )

    dealt = docs.select("doc_id", "text").mapInArrow(deal, schema)
    return dealt.repartitionById(max(1, len(ends)), F.col("part")).sortWithinPartitions(
        "part", "follower", F.col("doc_id").desc_nulls_last(), "text"
    )


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited form of it, to see how both react.

    The edited text has its last half (rounded down) replaced by as many code
    points from the start of the next document, in descending order of doc_id;
    the first document follows the last. Returns per row of ``docs``:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness of
    the fingerprint to those of the edited text and of the next document. A
    null text counts as empty; a null doc_id comes last; rows that share a
    doc_id are ordered by text.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []  # the last row seen, which still lacks its follower
        for batch in batches:
            for part in slices(batch, "text"):
                rows = waiting + list(
                    zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), part.column("follower").to_pylist())
                )
                ends = next((k for k, row in enumerate(rows) if row[2]), None)
                own = len(rows) - 1 if ends is None else ends
                if own > 0:
                    yield _compare_rows(rows[: own + 1], own)
                waiting = rows[-1:] if ends is None else [row for row in rows[-1:] if row[2]]

    return _with_followers(docs).select("doc_id", "text", "follower").mapInArrow(compare, EDITED_SCHEMA)


def _compare_rows(rows: list[tuple], own: int) -> pa.RecordBatch:
    """Compare each of the first ``own`` rows with the row after it."""
    texts = [row[1] or "" for row in rows]
    edited = []
    for text, following in zip(texts[:own], texts[1:]):
        half = len(text) // 2
        edited.append(text[: len(text) - half] + following[:half])
    marks, some = signatures(pa.array(texts, pa.large_string()))
    edited_marks, edited_some = signatures(pa.array(edited, pa.large_string()))
    near_edited = likeness(marks[:own], edited_marks, some[:own], edited_some)
    near_next = likeness(marks[:own], marks[1:], some[:own], some[1:])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([row[0] for row in rows[:own]], pa.int64()),
            pa.array([len(t) for t in texts[:own]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(pack(marks[:own], some[:own]), pa.string()),
            pa.array(pack(edited_marks, edited_some), pa.string()),
            pa.array(near_edited),
            pa.array(near_next),
        ],
        [field.split()[0] for field in EDITED_SCHEMA.split(", ")],
    )


def run_compare_with_edited(spark, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited form."""
    return compare_with_edited(read_table(spark, tables_dir, "documents"))

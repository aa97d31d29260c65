"""Vectorised word hashing over Arrow text columns.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. All functions work on the UTF-8 bytes of a
whole slice of documents at once, so a task spends no Python step per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; one longer document makes a slice of its own.
SLICE_BYTES = 6 << 20
# Bytes hashed by one running sum; longer words are hashed one by one.
BLOCK_BYTES = 1 << 18


def byte_table(codes: bytes) -> np.ndarray:
    """For each byte, whether it is one of ``codes``."""
    table = np.zeros(256, dtype=bool)
    table[list(codes)] = True
    return table


_IS_SPACE = byte_table(b" \t\n\v\f\r")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_BYTE_BASE = 0x9E3779B97F4A7C15
_BYTE_POWERS = _powers(_BYTE_BASE, BLOCK_BYTES)
_INVERSE_POWERS = _powers(pow(_BYTE_BASE, -1, 1 << 64), BLOCK_BYTES)
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a slice of documents.

    ``first[d]`` to ``first[d + 1]`` are the words of document ``d``; word
    ``w`` has the bytes ``data[starts[w]:ends[w]]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial in its bytes, scrambled.

        One running sum over a block of bytes holds every word's polynomial as
        a difference, shifted by the power of the word's place."""
        lengths = self.ends - self.starts
        out = np.zeros(len(lengths), dtype=np.uint64)
        at = 0
        while at < len(lengths):
            if lengths[at] >= BLOCK_BYTES:
                digest = hashlib.blake2b(self.data[self.starts[at] : self.ends[at]].tobytes(), digest_size=8).digest()
                out[at] = int.from_bytes(digest, "little")
                at += 1
                continue
            begin = self.starts[at]
            to = int(np.searchsorted(self.ends, begin + BLOCK_BYTES, "left"))
            codes = self.data[begin : self.ends[to - 1]].astype(np.uint64)
            codes += np.uint64(1)
            codes *= _BYTE_POWERS[: len(codes)]
            sums = np.zeros(len(codes) + 1, dtype=np.uint64)
            np.cumsum(codes, out=sums[1:])
            start, end = self.starts[at:to] - begin, self.ends[at:to] - begin
            out[at:to] = (sums[end] - sums[start]) * _INVERSE_POWERS[start]
            at = to
        return mix(out + lengths.astype(np.uint64))


def split_words(texts: pa.Array, lower: bool = False, between: np.ndarray = _IS_SPACE) -> Words:
    """Find the words of each text; null counts as empty. ``lower`` turns A-Z
    into a-z first and leaves all other characters as they are. ``between``
    marks the ASCII bytes that separate words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    begin, end = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, dtype=np.uint8)[begin:end] if end > begin else np.zeros(0, np.uint8)
    offsets = offsets - begin
    if lower:
        data = _LOWER[data]
    solid = ~between[data]
    inner = np.zeros(len(data) + 1, dtype=bool)  # a byte that goes on with the word before it
    inner[1:-1] = solid[1:] & solid[:-1]
    inner[offsets] = False
    starts = np.flatnonzero(solid & ~inner[:-1])
    ends = np.flatnonzero(solid & ~inner[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def windows(first: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one document, and the index
    of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k, power in enumerate(_powers(_WORD_BASE, size + 1)[1:]):
        total += hashes[k : k + n] * power
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(total[at]), at


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct runs of ``size`` words; a shorter text counts
    as one run of all its words.

    Returns the hashes, ascending within a document, and where each document's
    begin (one entry more than documents)."""
    hashes = words.hashes()
    runs, at = windows(words.first, hashes, size)
    doc_of = np.repeat(np.arange(len(words.counts)), words.counts)
    docs = doc_of[at]
    few = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(few):
        whole = np.zeros(len(few), dtype=np.uint64)
        for k, power in enumerate(_powers(_WORD_BASE, size)[1:]):
            has = words.counts[few] > k
            whole[has] += hashes[words.first[few[has]] + k] * power
        runs = np.concatenate([runs, mix(whole + words.counts[few].astype(np.uint64))])
        docs = np.concatenate([docs, few])
        order = np.argsort(docs, kind="stable")
        runs, docs = runs[order], docs[order]
    bounds = np.searchsorted(docs, np.arange(len(words.counts) + 1))
    for begin, end in zip(bounds[:-1], bounds[1:]):
        runs[begin:end].sort()
    new = np.ones(len(runs) + 1, dtype=bool)
    new[1:-1] = runs[1:] != runs[:-1]
    new[bounds] = True
    kept = np.concatenate([[0], np.cumsum(new[:-1])])
    return runs[new[:-1]], kept[bounds]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``limit`` bytes of text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = np.cumsum(sizes)
    at, done = 0, 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(at, to - at)
        at, done = to, int(ends[to - 1])


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow column of arrays: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))

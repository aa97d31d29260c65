"""A bit array that tells which 64-bit hashes may be in a set, small enough for every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# First bits of a hash that are counted; the filter needs no more.
HASH_BITS = 40
# Size of a filter: 16 bits for each hash, 32 MB at most. A fuller filter lets more
# hashes pass that are not in the set, and still all that are.
FILTER_BITS_PER_HASH = 16
FILTER_LOG2_LIMIT = 28


def hash_filter(firsts: DataFrame) -> np.ndarray:
    """The filter of a set, given the first ``HASH_BITS`` of its hashes as the only
    column. Reads it twice."""
    (first,) = firsts.columns
    log2 = min(FILTER_LOG2_LIMIT, max(10, int(firsts.count() * FILTER_BITS_PER_HASH).bit_length()))
    place = F.shiftright(first, HASH_BITS - log2)
    cells = firsts.select(F.shiftright(place, 6).alias("cell"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    cells = cells.select("cell", F.expr("shiftleft(1L, bit)").alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits"))
    rows = cells.toArrow()
    bits = np.zeros(1 << (log2 - 6), dtype=np.uint64)
    bits[rows["cell"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set that the filter was made of."""
    place = hashes >> np.uint64(64 - (len(bits).bit_length() - 1) - 6)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1

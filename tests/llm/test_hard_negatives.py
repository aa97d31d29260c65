"""Hard negatives against scoring every row for every anchor."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fieldlog.llm import hard_negatives
from fieldlog.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int"


def brute_force(rows, every, positives=5, negatives=3):
    """Each anchor's result from a full sort of all rows."""
    whole = []
    for vec_id, label, vector, *_ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            whole.append((vec_id, label, [math.floor(256 * x) for x in vector]))
    out = []
    for i, (anchor, label, vector) in enumerate(whole):
        if anchor % every:
            continue
        others = [(-sum(a * b for a, b in zip(vector, v)), vec_id, other) for j, (vec_id, other, v) in enumerate(whole) if j != i]
        others.sort(key=lambda x: x[:2])
        for p, positive, _ in [x for x in others if x[2] == label][:positives]:
            fits = [x for x in others if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p]
            out += [(anchor, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def single(values):
    """As the float column stores them."""
    import numpy as np

    return [None if x is None else float(np.float32(x)) for x in values]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:  # several stretches, clusters and blocks, also on few rows
        for name, value in {"FIRST_STRETCH": 30, "STRETCH_GROWTH": 3, "BLOCK_ROWS": 40, "BLOCK_ANCHORS": 4, "MEMBERS": 3, "STRIDE": 7}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(600):
        label = rng.randrange(5)
        rows.append((i, (label + (i % 7 == 0)) % 5, single(c + rng.gauss(0, 0.2) for c in centres[label]), 0))
    rows += [(1000 + i, i % 3, single(centres[0]), 0) for i in range(200)]  # one vector many times
    rows += [(2000, 1, [0.0] * 6, 0), (2005, 2, [0.0] * 6, 0), (2010, 77, single(centres[1]), 0)]
    rows += rows[10:12] + rows[:1]  # repeated rows, one of them an anchor
    rows += [(2015, None, [1.0] * 6, 0), (2020, 1, None, 0), (2025, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (None, 1, [1.0] * 6, 0)]
    rows += [(2030, 1, [float("nan")] * 6, 0), (2035, 1, [float("inf")] * 6, 0), (2040, 1, single([3.0, 1.0]), 0), (2045, 3, [], 0)]
    rows += [(3000, 2, single(300 * x for x in centres[2]), 0), (3001, 3, single(400 * x for x in centres[2]), 0)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 5)


def test_whole_table(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", (F.col("label") % 3).alias("label"), "embedding")
    found = mine_hard_negatives(table, F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute_force([tuple(r) for r in table.collect()], 50)


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("vec_id") % 5 == 0).count() == 0
    rows = spark.createDataFrame([(1, 1, [1.0], 0), (2, 1, [1.0], 0)], SCHEMA)
    assert mine_hard_negatives(rows, F.col("vec_id") % 5 == 0).count() == 0  # no anchor
    assert mine_hard_negatives(rows, F.col("vec_id") == 1).count() == 0  # no other label

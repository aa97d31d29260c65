"""The source mix: targets against a step-by-step sharing, amounts and permutations against their definitions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fieldlog.llm import source_mix
from fieldlog.llm.source_mix import SourceMix, _permuted, mixed_text, run_source_mix, source_targets


def _shared(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight, again and again, until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in names if s not in full]
        level = left / sum(weight[s] for s in free) if free else 0
        above = [s for s in free if weight[s] * level > most * sizes[s]]
        if not above:
            return {**full, **{s: weight[s] * level for s in free}}
        for s in above:
            full[s] = most * sizes[s]
            left -= full[s]


@pytest.mark.parametrize(
    "sizes",
    [{"a": 10, "b": 1000, "c": 5, "Z": 40}, {None: 7, "é": 900, "z": 3, "a": 0}, {"x": 0}, {"b": 5}, {f"s{k}": (k * 37) % 101 + 1 for k in range(50)}],
)
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = [(s, n) for s, n in sizes.items()]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert got == pytest.approx(_shared(sizes))


def test_every_document_is_taken_within_its_limits(spark, small_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = run_source_mix(spark, small_dir).collect()
    assert len(rows) == len(docs)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == len(re.findall("[^\x20\x09-\x0d]+", docs[r.doc_id].text)) and 0 <= r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
    assert targets == pytest.approx(_shared(sizes))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 64
    assert sorted(map(tuple, rows)) == sorted(map(tuple, run_source_mix(spark, small_dir).collect()))


def test_blocks_hold_the_words_they_name(spark):
    rows = [(1, "a", " ".join(f"x{k}" for k in range(500))), (2, None, "one  two\tthree"), (3, "b", None), (4, "b", ""), (5, "b", "z " * 90)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    words = {d: (t or "").split() for d, _, t in rows}
    seen = defaultdict(Counter)
    for r in mixed_text(spark, docs, "").collect():
        assert r.text.split(" ") == words[r.doc_id][r.from_word : r.from_word + r.n_words]
        seen[r.doc_id].update(range(r.from_word, r.from_word + r.n_words))
    assert seen and all(n <= 6 for counts in seen.values() for n in counts.values())  # two rows each, three passes
    assert SourceMix(docs.where("false")).documents.count() == 0


def test_slots_pass_through_a_permutation(spark):
    for n in (1, 2, 37, 1000):
        slots = spark.range(n).select(F.lit(3).alias("source_id"), F.lit(1).alias("pass"), F.lit(n).cast("long").alias("n_blocks"), "id")
        assert sorted(r.block for r in _permuted(slots, F.col("id"), 5).collect()) == list(range(n))


def test_parts_of_a_large_source(spark, small_dir, monkeypatch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    monkeypatch.setattr(source_mix, "PART_WORDS", 10)
    rows = source_mix.SourceMix(docs).documents.collect()
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size
    assert all(abs(taken[r.source] - r.target) <= 64 for r in rows)

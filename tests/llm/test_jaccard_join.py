"""Document groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

from fieldlog.llm import jaccard_join
from fieldlog.llm.jaccard_join import keep_first_of_each_group, run_similar_documents, similar_documents


def _shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def _brute(rows):
    sets = {}
    for doc, text in rows:
        sets[doc] = _shingles(text)
    group = {doc: doc for doc in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {(doc, len(sets[doc]), root(doc)) for doc in sets}


def _made_up_texts():
    """Made-up texts: chains of edited copies, a phrase that many texts share, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    phrase = " ".join(rng.choices(vocabulary, k=9))
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "One two"), (904, "one TWO"), (905, "one\x0btwo"), (906, "one\xa0two")]
    doc = 0
    for group in range(12):
        words = rng.choices(vocabulary, k=rng.choice([8, 40, 120]))
        for _ in range(rng.choice([1, 3, 25])):
            rows.append((doc, " ".join(words)))
            doc += 1
            words = list(words)
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    for _ in range(50):
        rows.append((doc, phrase + " " + " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 30])))))
        doc += 1
    return rows


def test_groups_equal_brute_force(spark):
    rows = _made_up_texts()
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component_id string").repartition(5)
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == _brute(rows)
    kept = keep_first_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _, c in _brute(rows) if d == c}


def test_near_copies_just_apart_are_not_all_compared(spark, monkeypatch):
    """Made-up copies of one text with up to nine words changed: half of them are
    linked, and the others are too far from nearly all."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for doc in range(300):
        words = list(base)
        for place in rng.sample(range(150), doc % 10):
            words[place] = f"x{rng.randrange(10**6)}"
        rows.append((doc, " ".join(words)))
    # Two that are linked with each other alone: they share most of their changes.
    words = [w if i % 12 else f"y{i}" for i, w in enumerate(base)]
    rows += [(1000, " ".join(words)), (1001, " ".join(["z", *words[1:]]))]
    compared, possible = [], jaccard_join._possible

    def counted(pairs, classes, percent):
        compared.append(pairs.count())
        return possible(pairs, classes, percent)

    monkeypatch.setattr(jaccard_join, "_possible", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == _brute(rows)
    assert compared[-1] < 2 * len(rows)


def test_a_common_phrase_brings_no_documents_together(spark, monkeypatch):
    """Made-up texts that share a phrase, each read by a task of its own."""
    rng = random.Random(8)
    phrase = [f"p{i}" for i in range(24)]
    rows = [(doc, " ".join(phrase + [f"w{rng.randrange(10**6)}" for _ in range(150)])) for doc in range(40)]
    compared, possible = [], jaccard_join._possible

    def counted(pairs, classes, percent):
        compared.append(pairs.count())
        return possible(pairs, classes, percent)

    monkeypatch.setattr(jaccard_join, "_possible", counted)
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect()} == _brute(rows)
    assert compared == [0, 0]


def test_groups_met_by_difference_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LARGE_GROUP", 3)
    rows = _made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect()} == _brute(rows)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f")]
    got = sorted(tuple(r)[:3] for r in similar_documents(spark.createDataFrame(rows, schema)).collect() if r.doc_id is not None)
    assert got == [(3, 2, 3), (3, 2, 3), (4, 2, 3)]


def test_small_table_equals_brute_force(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in run_similar_documents(spark, odd_dir).collect()}
    assert got == _brute(rows)

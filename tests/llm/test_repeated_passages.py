"""Passage removal against a brute-force search of every window."""

from __future__ import annotations

import hashlib
import random

from fieldlog.llm.repeated_passages import drop_repeated_passages, remove_repeated_passages, run_remove_repeated_passages


def _brute(rows, size=13):
    first = {}
    words = {d: [w.decode() for w in (t or "").encode().split()] for d, t in rows}
    for d, own in words.items():
        for i in range(len(own) - size + 1):
            key = tuple(own[i : i + size])
            first[key] = min(first.get(key, d), d)
    out = set()
    for d, own in words.items():
        gone = set()
        for i in range(len(own) - size + 1):
            if first[tuple(own[i : i + size])] < d:
                gone.update(range(i, i + size))
        out.add((d, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return out


def _made_up_texts():
    """Made-up texts that quote parts of each other, just over and under the window length."""
    rng = random.Random(3)
    rows = [(500, None), (501, ""), (502, "\n"), (503, "a " * 40), (504, "a " * 14), (505, "x\xa0y \x0bz")]
    pool = [rng.choices("abcdefghij", k=60) for _ in range(6)]
    for doc in range(80):
        words = []
        for _ in range(rng.randrange(4)):
            words += [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(20))]
            source, at = rng.choice(pool), rng.randrange(40)
            words += source[at : at + rng.choice([11, 12, 13, 14, 20])]
        rows.append((doc, rng.choice([" ", "\n", "  "]).join(words)))
    return rows


def test_removal_equals_brute_force(spark):
    rows = _made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {tuple(r) for r in remove_repeated_passages(docs).collect()}
    assert got == _brute(rows)


def test_whole_table_equals_brute_force(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = {(d, n, r, hashlib.sha256(t.encode()).hexdigest()) for d, n, r, t in _brute(rows)}
    assert {tuple(r) for r in run_remove_repeated_passages(spark, small_dir).collect()} == want


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    schema = "doc_id long, text string, passages string, n_chars int"
    docs = spark.createDataFrame([(None, text, "", 1), (2, text, "", 1), (2, text, "", 1), (7, text + " more", "p", 1)], schema)
    got = sorted((r.doc_id or -1, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect())
    assert got == [(-1, 0, text), (2, 0, text), (2, 0, text), (7, 20, "more")]
    left = drop_repeated_passages(spark, docs.where("doc_id > 2 or passages = ''").distinct(), "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text, r.n_chars) for r in left.collect()) == [(-1, text, 1), (2, text, 1), (7, "more", 4)]
    assert remove_repeated_passages(docs.where("false")).count() == 0

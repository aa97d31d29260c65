"""Fingerprints: neighbours and edits against a plain loop, likeness against true similarity."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from fieldlog.llm.fingerprints import compare_with_edited, fingerprint_documents, likeness, run_compare_with_edited, signatures


def _edited(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0), reverse=True)
    out = {}
    for k, (doc, text) in enumerate(rows):
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        out[doc] = (text[: len(text) - half] + following[:half], following, text)
    return out


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_every_document_meets_its_follower(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    want, errors = _edited(rows), []
    got = run_compare_with_edited(spark, small_dir).collect()
    assert sorted(r.doc_id for r in got) == sorted(d for d, _ in rows)
    marks = {}
    for r in got:
        edited, following, text = want[r.doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert marks.setdefault(text, r.fingerprint) == r.fingerprint
        for near, other in ((r.near_edited, edited), (r.near_next, following)):
            a, b = _shingles(text), _shingles(other)
            errors.append(near - len(a & b) / len(a | b))
    assert np.abs(errors).max() < 0.2 and np.sqrt(np.mean(np.square(errors))) < 0.04


@pytest.mark.parametrize("rows", [[], [(5, "one text")], [(None, "a b"), (1, None), (9, ""), (4, "é b c d e f g"), (-3, "x" * 70000)]])
def test_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", docs_part())
    got = {r.doc_id: (r.edited_sha256, r.n_chars) for r in compare_with_edited(docs).collect()}
    want = _edited(rows) if rows else {}
    assert got == {d: (hashlib.sha256(e.encode()).hexdigest(), len(t)) for d, (e, _, t) in want.items()}
    assert fingerprint_documents(docs).count() == len(rows)


def docs_part():
    from pyspark.sql import functions as F

    return F.lit("a column of the caller")


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_likeness_is_unbiased(bits):
    rng = np.random.default_rng(1)
    words = [f"w{k}" for k in range(3000)]
    pairs, truth = [], []
    for _ in range(200):
        base = list(rng.choice(words, 40))
        other = base[:20] + list(rng.choice(words, 20))
        pairs += [" ".join(base), " ".join(other)]
        a, b = _shingles(pairs[-2]), _shingles(pairs[-1])
        truth.append(len(a & b) / len(a | b))
    marks, some = signatures(pa.array(pairs), bits=bits)
    close = likeness(marks[::2], marks[1::2], some[::2], some[1::2], bits)
    assert abs(close.mean() - np.mean(truth)) < 0.03

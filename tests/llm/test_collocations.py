"""Collocations against reference SQL and against counting phrase by phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from fieldlog.llm import collocations
from fieldlog.llm.collocations import COLLOCATIONS, frequent_partitions, mine_collocations, run_mine_collocations


def brute_force(docs, longest, least, top, percent):
    """Count every phrase of every text in one dictionary."""
    f, total, out = defaultdict(Counter), Counter(), set()
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, count in f.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            score, _, l, r = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            longer = [q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * candidates[q] >= percent * a for q in longer):
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return out


def test_partition_sizes_are_counts():
    rng = np.random.default_rng(1)
    words = [rng.integers(1 if d == 0 else 0, 6, 500).astype(np.uint64) for d in range(4)]
    for d in range(1, 4):
        words[d][words[d - 1] == 0] = 0
    counts = rng.integers(1, 4, 500)
    want = Counter()
    for row, n in zip(zip(*(w.tolist() for w in words)), counts.tolist()):
        for size in range(1, 5):
            if row[size - 1]:
                want[row[:size]] += n
    got = {tuple(int(words[k][row]) for k in range(size)): n for size, row, n in frequent_partitions(words, counts, 7)}
    assert got == {p: n for p, n in want.items() if n >= 7}


@pytest.mark.parametrize("longest,hot_share,route_words", [(3, 1e-4, 1 << 18), (3, 0.01, 50), (4, 0.01, 50), (4, 1.0, 10)])
def test_equals_brute_force(spark, monkeypatch, longest, hot_share, route_words):
    monkeypatch.setattr(collocations, "HOT_SHARE", hot_share)
    monkeypatch.setattr(collocations, "ROUTE_WORDS", route_words)
    rng = random.Random(3)
    parts = ["a", "b", "C", "É", "new York", "new york city", "of the", "日本 語", ".", "\n", "\t", ",", "d e"]
    docs = [(rng.choice(["en", "fr", None]), " ".join(rng.choice(parts) for _ in range(rng.randrange(60)))) for _ in range(80)]
    docs += [("en", None), ("en", ""), ("xx", "once only"), ("en", "of the " * 3000)] + docs[:5]
    rows = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n int")
    got = [tuple(r) for r in mine_collocations(rows, longest, least=5, top=40, covered_percent=60).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(docs, longest, 5, 40, 60)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_equals_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = con.execute(COLLOCATIONS).fetchall()
    assert len(want) > 100
    assert sorted(tuple(r) for r in run_mine_collocations(spark, folder).collect()) == sorted(want)


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert mine_collocations(spark.createDataFrame([(None, None)], "lang string, text string")).count() == 0

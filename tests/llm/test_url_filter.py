"""URL filtering: rules against a plain loop, the trees by held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from fieldlog.llm.boosting import fit_trees
from fieldlog.llm.url_filter import RULES, filter_urls, fit_url_model, run_filter_urls


def _judge(url, rules=RULES):
    before, found, rest = (url or "").partition("://")
    rest = rest if found else ""
    cut = min((k for k in (rest.find(c) for c in "/?#") if k >= 0), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


URLS = [None, "", "no scheme/x", "http://Example.ORG/es/1", "https://a.example.org/en/12?x=1", "https://org", "https://org/", "http://x.com/de/a#b",
        "http://notexample.org/es/", "http://com/fr/", "a://b://c/d", "https://É.org/x y", "http://x.net?q=/", "http://x.org#/a", "http://..org/\n/a"]


def test_rules_equal_a_plain_loop(spark, small_dir):
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS)], "page_id long, url string, rule string")
    for frame, urls in ((filter_urls(pages), dict(enumerate(URLS))), (run_filter_urls(spark, small_dir), None)):
        if urls is None:
            urls = {r.page_id: r.url for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
        rows = frame.collect()
        assert len(rows) == len(urls)
        for r in rows:
            host, path, rule, verdict = _judge(urls[r.page_id])
            assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
            assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_without_labels_all_is_allowed(spark):
    pages = spark.createDataFrame([(1, "http://x.net/a")], "page_id long, url string")
    assert [r.verdict for r in filter_urls(pages, rules=()).collect()] == ["allow"]
    assert filter_urls(pages.where("false")).count() == 0


def test_trees_judge_unseen_urls():
    rng = np.random.default_rng(4)
    urls, blocked = [], []
    for k in range(3000):  # made-up URLs: the bad ones have long numbers and many parameters
        bad = k % 3 == 0
        tail = f"{rng.integers(10**9)}?a={rng.integers(99)}&b=1&c=2" if bad else "story-of-" + "".join(rng.choice(list("abcdefgh"), 8))
        urls.append(f"https://site{k % 40}.example/{tail}")
        blocked.append(bad)
    model = fit_url_model(urls[:2000], np.array(blocked[:2000]))
    assert ((model.blocked(urls[2000:]) >= 0.5) == np.array(blocked[2000:])).mean() > 0.97


@pytest.mark.parametrize("rows", [0, 1, 50])
def test_trees_with_few_rows(rows):
    x, y = np.zeros((rows, 3)), np.arange(rows) % 2
    assert fit_trees(x, y).log_odds(np.ones((4, 3))).shape == (4,)


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).normal(size=(4000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.log_odds(x[3000:]) > 0) == y[3000:]).mean() > 0.95

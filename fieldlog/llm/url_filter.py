"""URL filtering: rules first, then boosted trees on how the URL is written.

A rule names a host, which stands for its subdomains too, and the start of a
path. URLs that no rule fits are judged by gradient-boosted trees on lexical
features, fitted on the URLs that the rules do decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlog.llm.boosting import BoostedTrees, fit_trees
from fieldlog.llm.samples import sample_by_class
from fieldlog.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)
# URLs of each verdict that the trees are fitted on.
URLS_PER_VERDICT = 10_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or
    null. Rules are looked up by each parent domain, so a long list costs no more."""
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for rule, verdict in rules:
        name, slash, start = rule.partition("/")
        by_host.setdefault(name, []).append((slash + start, rule, verdict))
    if not by_host:
        return F.lit(None).cast("struct<rule:string,verdict:string>")

    def entry(start: str, rule: str, verdict: str) -> Column:
        named = {"size": len(rule), "start": start, "rule": rule, "verdict": verdict}
        return F.struct(*[F.lit(value).alias(name) for name, value in named.items()])

    known = F.create_map(*[x for name, own in by_host.items() for x in (F.lit(name), F.array(*[entry(*r) for r in own]))])
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    found = F.flatten(F.filter(F.transform(parents, lambda p: F.try_element_at(known, p)), lambda r: r.isNotNull()))
    best = F.array_max(F.filter(found, lambda r: F.startswith(path, r["start"])))
    return F.when(best.isNotNull(), F.struct(best["rule"].alias("rule"), best["verdict"].alias("verdict")))


def _entropy(text: str) -> float:
    shares = np.array(list(Counter(text).values())) / max(1, len(text))
    return float(-(shares * np.log2(shares)).sum())


def _split(url: str | None) -> tuple[str, str, str]:
    """Host, path and query of a URL."""
    rest = (url or "").partition("://")[2]
    cut = min((k for k in (rest.find(c) for c in "/?#") if k >= 0), default=len(rest))
    path, _, query = rest[cut:].partition("#")[0].partition("?")
    return rest[:cut].lower(), path, query


def _endings(host: str, path: str) -> tuple[str, str]:
    """The domain's ending and the first folder of the path."""
    first, slash, _ = path[1:].partition("/")
    return host.rpartition(".")[2], "/" + first if slash else "/"


def _features(url: str | None, endings: dict[str, float]) -> list[float]:
    url = url or ""
    host, path, query = _split(url)
    steps = [s for s in path.split("/") if s]
    return [
        len(url),
        len(host),
        len(path),
        len(steps),
        host.count("."),
        sum(c.isdigit() for c in url) / max(1, len(url)),
        sum(c.isdigit() for c in path),
        _entropy(host),
        _entropy(path),
        query.count("&") + bool(query),
        sum(c in "-_%" for c in url),
        len(steps[0]) if steps else 0,
        "." in steps[-1] if steps else False,
        url.startswith("https"),
        *(endings.get(key, 0.5) for key in _endings(host, path)),
    ]


@dataclass
class UrlModel:
    """Boosted trees with the share of blocked URLs by domain ending and first
    path step, as seen in the URLs they were fitted on."""

    trees: BoostedTrees
    endings: dict[str, float]

    def blocked(self, urls: list[str | None]) -> np.ndarray:
        """The probability that each URL is to be blocked."""
        if not urls:
            return np.zeros(0)
        x = np.array([_features(url, self.endings) for url in urls], dtype=float)
        return 1 / (1 + np.exp(-self.trees.log_odds(x)))


def _shares(counts: dict[str, list[int]]) -> dict[str, float]:
    return {key: (blocked + 1) / (n + 2) for key, (blocked, n) in counts.items()}


def fit_url_model(urls: list[str], blocked: np.ndarray) -> UrlModel:
    """Fit on labelled URLs. Ending statistics are drawn towards one half, and
    each is taken from the half of the URLs that it isn't used for."""
    folds: list[dict[str, list[int]]] = [{}, {}]
    for k, (url, label) in enumerate(zip(urls, blocked)):
        for key in _endings(*_split(url)[:2]):
            seen = folds[k % 2].setdefault(key, [0, 0])
            seen[0] += int(label)
            seen[1] += 1
    both: dict[str, list[int]] = {}
    for fold in folds:
        for key, (b, n) in fold.items():
            seen = both.setdefault(key, [0, 0])
            seen[0], seen[1] = seen[0] + b, seen[1] + n
    halves = [_shares(folds[1]), _shares(folds[0])]
    x = np.array([_features(url, halves[k % 2]) for k, url in enumerate(urls)], dtype=float)
    if not urls:
        x = np.zeros((0, 1))
    return UrlModel(fit_trees(x, np.asarray(blocked, dtype=float)), _shares(both))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, urls_per_verdict: int = URLS_PER_VERDICT) -> DataFrame:
    """Judge the ``url`` of every row: ``page_id``, ``host``, ``path``, ``rule``
    (null if none fits), ``verdict`` (allow or block) and ``blocked``, the
    probability given by the trees.

    The trees are fitted on about ``urls_per_verdict`` URLs of each verdict
    that rules give. A null URL, or one without ``://``, has an empty host and
    path and is judged by the trees. Where the rules decide nothing, so that
    there is nothing to learn from, all is allowed.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.where("fit is not null").select("url", F.col("fit.verdict").alias("verdict"))
    sample = sample_by_class(labelled, "url", "verdict", urls_per_verdict).toPandas().sort_values(["url", "verdict"])
    model = fit_url_model(sample["url"].tolist(), (sample["verdict"] == BLOCK).to_numpy())
    if sample.empty:
        model.trees.base = -1.0
    known = pages.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocked = pa.array(known.value.blocked(batch.column("url").to_pylist()), pa.float64())
            rules_say = batch.column("verdict")
            verdict = pc.coalesce(rules_say, pc.if_else(pc.greater_equal(blocked, 0.5), BLOCK, ALLOW))
            columns = [*(batch.column(c) for c in ("page_id", "host", "path", "rule")), verdict, blocked]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict", "blocked"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {page_id}, host string, path string, rule string, verdict string, blocked double"
    return ruled.select("page_id", "url", "host", "path", "fit.rule", "fit.verdict").mapInArrow(judge, schema)


def run_filter_urls(spark, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return filter_urls(read_table(spark, tables_dir, "pages"))

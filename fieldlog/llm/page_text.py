"""Main text of web pages, by boosted trees over the nodes of the page.

Every block element gets the probability that its own text belongs to the
article, from its place, density, siblings and attributes. The nodes are then
decided together: on the way down from the root a page goes from outside the
article into it and perhaps into a part that is left out, never back, so no
choice contradicts that of an ancestor.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldlog.llm.boosting import BoostedTrees, fit_trees
from fieldlog.llm.page_layouts import labelled_page
from fieldlog.llm.words import slices
from fieldlog.sources.tables import read_table

TRAINING_PAGES = 1_200
# Begins every word of the article in a labelled layout.
_MARK = "\ue000"

# A page that ends inside a tag ends with it; a quote that nothing closes is a
# character. No part is read in two ways, so time grows with the length alone.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?/][^>]*+>?|[^<]++|<""", re.S
)
_ATTRIBUTES = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_RAW = frozenset("script style noscript template iframe svg math object select textarea title head".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that starts ends open ones of these kinds, up to the given border.
_LINE_ENDS = frozenset(("br", "hr"))
_CLOSES = {"li": ("li", {"ul", "ol"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}), "tr": ("tr td th", {"table"}), "td": ("td th", {"tr"}), "th": ("td th", {"tr"})}

_TAG_KINDS = ("article main", "nav menu", "header", "footer", "aside", "form button label fieldset", "p", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tr td th tbody", "blockquote pre figure figcaption", "section", "div", "body html")
_KIND_OF = {tag: k for k, tags in enumerate(_TAG_KINDS) for tag in tags.split()}
# Parts of class, id and role values, by what they tell.
_NAME_KINDS = (
    "article content post entry story text body main",
    "nav menu navbar breadcrumb breadcrumbs tabs pagination",
    "header masthead top banner",
    "footer bottom copyright contentinfo",
    "sidebar side widget related popular aside complementary also recommended",
    "ad ads advert advertisement sponsored sponsor promo promotion",
    "cookie cookies notice alert consent gdpr popup modal newsletter privacy",
    "comment comments reply replies response responses disqus discussion",
    "share social tags toolbar buttons",
    "search login subscribe signup form",
)
_NAMES = {name: k for k, names in enumerate(_NAME_KINDS) for name in names.split()}
_PER_NODE = len(_TAG_KINDS) + len(_NAME_KINDS)

OUTSIDE, INSIDE, LEFT_OUT = range(3)
# What entering the article, and leaving out a part of it, costs in log odds.
_ENTER = np.array([[0.0, 2.0, 1.0], [np.inf, 0.0, 2.0], [np.inf, np.inf, 0.0]])


@lru_cache(maxsize=10_000)
def _flags(tag: str, attributes: str) -> tuple[float, ...]:
    flags = [0.0] * _PER_NODE
    if tag in _KIND_OF:
        flags[_KIND_OF[tag]] = 1.0
    for _, value in _ATTRIBUTES.findall(attributes):
        for part in re.split(r"[^a-z]+", value.lower()):
            if part in _NAMES:
                flags[len(_TAG_KINDS) + _NAMES[part]] = 1.0
    return tuple(flags)


# Elements that change what an ending like those of _CLOSES would reach.
_LISTED = frozenset(tag for closed, border in _CLOSES.values() for tag in (*closed.split(), *border))


def _outermost(tag: str, node: int, above: dict[str, int]) -> dict[str, int]:
    """For each tag of ``_CLOSES``, the outermost open element within its border
    that it would end, once ``node`` is open."""
    out = {}
    for starts, (closed, border) in _CLOSES.items():
        if tag not in border and (starts in above or tag in closed.split()):
            out[starts] = above.get(starts, node)
    return out


class Page:
    """The block elements of a page and its text in order.

    ``parents`` and ``flags`` are per node; ``texts`` holds (node, block, text),
    where a new block number means that a block began or ended in between.
    """

    def __init__(self, html: str) -> None:
        self.parents, self.flags, tags = [-1], [_flags("html", "")], ["html"]
        self.texts: list[tuple[int, int, str]] = []
        self.links: list[int] = [0]
        node, block, at, linked = 0, 0, 0, False
        open_tags: Counter = Counter()
        ends: list[dict[str, int]] = [{}]

        def leave(node: int, last: int) -> int:
            """Close elements from ``node`` up to ``last``; each is closed once."""
            above = self.parents[last]
            while node != above:
                open_tags[tags[node]] -= 1
                node = self.parents[node]
            return above

        while match := _TOKEN.match(html, at):
            at = match.end()
            tag = (match[2] or "").lower()
            if not tag:
                text = match[0]
                if text[0] != "<" or text == "<":
                    self.texts.append((node, block, unescape(text) if "&" in text else text))
                    if linked:
                        self.links[node] += len(text)
            elif tag in _RAW:
                if not match[1] and not match[3].endswith("/"):
                    if tag == "head":
                        end = re.compile(r"</head\s*>|(?=<body\b)", re.I).search(html, at)
                    else:
                        end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
                    if end or tag != "head":
                        at = end.end() if end else len(html)
            elif tag in _INLINE:
                linked = not match[1] if tag == "a" else linked
            elif match[1]:
                if open_tags[tag]:
                    last = node
                    while tags[last] != tag:
                        last = self.parents[last]
                    node = leave(node, last)
                block, linked = block + 1, False
            elif tag in _EMPTY:
                block += tag in _LINE_ENDS
            else:
                block += 1
                if tag in ("html", "body"):
                    continue
                if tags[node] == "p":
                    node = leave(node, node)
                if tag in ends[node]:
                    node = leave(node, ends[node][tag])
                self.parents.append(node)
                self.flags.append(_flags(tag, match[3]))
                self.links.append(0)
                tags.append(tag)
                open_tags[tag] += 1
                ends.append(_outermost(tag, len(ends), ends[node]) if tag in _LISTED else ends[node])
                node, linked = len(tags) - 1, False

    def features(self) -> np.ndarray:
        """One row per node."""
        n = len(self.parents)
        parents = np.array(self.parents)
        above = np.maximum(parents, 0)
        own, marks = np.zeros(n), np.zeros(n)
        for node, _, text in self.texts:
            own[node] += len(text)
            marks[node] += text.count(",") + text.count(".")
        links = np.array(self.links, dtype=float)
        sums = np.stack([own, links, marks, np.ones(n)], axis=1)
        for node in range(n - 1, 0, -1):
            sums[self.parents[node]] += sums[node]
        flags = np.array(self.flags)
        depth, within = np.zeros(n), flags.copy()
        siblings, place = np.bincount(above[1:], minlength=n), np.zeros(n)
        seen = [0] * n
        for node in range(1, n):
            parent = self.parents[node]
            depth[node] = depth[parent] + 1
            np.maximum(within[node], within[parent], out=within[node])
            place[node] = seen[parent]
            seen[parent] += 1
        text, linked, stops, nodes = sums.T
        shares = np.stack([text, text[above]], axis=1) / max(1.0, text[0])
        mine = np.stack(
            [np.log1p(own), np.log1p(text), linked / (text + 1), stops / (text + 1), text / nodes, np.log(nodes), depth, siblings[above], place / (siblings[above] + 1)],
            axis=1,
        )
        return np.concatenate([mine, shares, text[:, None] / (text[above][:, None] + 1), mine[above][:, [1, 2, 4]], flags, within[above]], axis=1)

    def decide(self, odds: np.ndarray) -> list[int]:
        """The likeliest states of all nodes together, given the log odds of
        each node's own text belonging to the article."""
        n = len(self.parents)
        cost = np.logaddexp(0, np.stack([odds, -odds, odds], axis=1))
        best = [None] * n
        for node in range(n - 1, 0, -1):
            ways = _ENTER + cost[node]
            best[node] = ways.argmin(axis=1).tolist()
            cost[self.parents[node]] += ways.min(axis=1)
        states = [OUTSIDE if cost[0, OUTSIDE] <= cost[0, INSIDE] + _ENTER[OUTSIDE, INSIDE] else INSIDE]
        for node in range(1, n):
            states.append(best[node][states[self.parents[node]]])
        return states

    def text(self, states: list[int]) -> str:
        parts, last = [], -1
        for node, block, text in self.texts:
            if states[node] == INSIDE:
                parts.append(text if block == last else " " + text)
                last = block
        return " ".join("".join(parts).split())


def fit_page_model(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Trees fitted on ``pages`` labelled layouts; nodes without text of their own
    follow what they hold most."""
    x, y = [], []
    for seed in range(pages):
        page = Page(labelled_page(seed, _MARK))
        inside, all_text = np.zeros(len(page.parents)), np.zeros(len(page.parents))
        for node, _, text in page.texts:
            inside[node] += len(text) * (_MARK in text)
            all_text[node] += len(text)
        page.texts = [(node, block, text.replace(_MARK, "")) for node, block, text in page.texts]
        known = all_text > 0
        x.append(page.features()[known])
        y.append(inside[known] > 0)
    return fit_trees(np.concatenate(x), np.concatenate(y).astype(float))


def extract_texts(html: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page."""
    pages = [Page(page or "") for page in html]
    odds = np.clip(model.log_odds(np.concatenate([page.features() for page in pages])), -8, 8) if pages else []
    out, at = [], 0
    for page in pages:
        own = odds[at : at + len(page.parents)].copy()
        at += len(own)
        spoken = np.zeros(len(own), dtype=bool)
        spoken[[node for node, _, text in page.texts if not text.isspace()]] = True
        own[~spoken] = 0  # a node without text of its own has no say
        out.append(page.text(page.decide(own)))
    return out


def extract_main_text(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """The article of every page, without menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and comments.

    Reads ``page_id``, ``url`` and ``html``. Returns per row ``page_id``,
    ``url``, ``text`` and ``n_chars``. Character references are decoded, white
    space inside a block becomes one space, and blocks follow each other with
    one space between. A null or empty page has an empty text; broken markup is
    read as far as it goes. The trees are fitted on ``training_pages`` layouts
    made for it; nothing is shuffled.
    """
    model = pages.sparkSession.sparkContext.broadcast(fit_page_model(training_pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html", 1 << 20):
                texts = extract_texts(part.column("html").to_pylist(), model.value)
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {page_id}, url string, text string, n_chars long")


def run_extract_main_text(spark, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))

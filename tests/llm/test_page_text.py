"""Main text of pages: whole tables, unseen layouts, odd markup."""

from __future__ import annotations

import re
import time
from html import unescape

import pytest

from fieldlog.llm.page_layouts import labelled_page
from fieldlog.llm.page_text import Page, extract_main_text, extract_texts, fit_page_model, run_extract_main_text


@pytest.fixture(scope="module")
def model():
    return fit_page_model()


def _article(html):
    inner = re.search(r"<article>(.*?)(</article>|\Z)", html or "", re.S)
    return " ".join(unescape(re.sub(r"<[^>]*>", " ", re.sub(r"</?b>", "", inner[1]))).split()) if inner else ""


def test_every_page_of_a_table(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    pages = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = run_extract_main_text(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        assert r.text == _article(pages[r.page_id].html) and r.n_chars == len(r.text) and r.url == pages[r.page_id].url


def test_unseen_layouts(model):
    right = total = 0
    for seed in range(50_000, 50_300):
        page = labelled_page(seed, "\ue000")
        want = re.findall("\ue000(\\S+?)(?=<|\\s)", page + " ")
        got = extract_texts([page.replace("\ue000", "QQ")], model)[0].split()
        right += 2 * min(sum(w.startswith("QQ") for w in got), len(want))
        total += len(got) + len(want)
    assert right / total > 0.97


def test_odd_rows(spark, model):
    html = '<div class="content"><p>One &amp; two&nbsp; <i>th</i>ree<br>four<script>var a = "</p>";</script><p>' + "five, " * 60 + "</div>"
    want = "One & two three four " + "five, " * 59 + "five,"
    menu = '<div id="menu"><a href="/">Home</a></div>'
    rows = [(1, "u", None), (2, None, ""), (3, "u", menu + html), (3, "u", "<nav>" + menu), (5, "u", "<<a <!-- x"), (6, "u", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [(r.page_id, r.text) for r in extract_main_text(pages).orderBy("page_id").collect()]
    assert (1, "") in got and (2, "") in got and (3, want) in got and (3, "") in got and len(got) == 6
    assert extract_main_text(pages.where("false")).count() == 0


def _article_of(body):
    return f'<article class="post"><p>{body}</p><p>{"more of the article, " * 30}</p></article>'


def test_only_line_ends_and_blocks_split_words(model):
    text = extract_texts([_article_of("foo<img>bar<wbr>baz<input>, one<br>two<hr>three")], model)[0]
    assert text.startswith("foobarbaz, one two three more of")


@pytest.mark.parametrize("end", ['<a ' + 'b="c" ' * 1000, '<a ' + "b='c\" " * 1000, "<a " * 50_000, '<p "' * 50_000, "<" * 100_000, "</" * 50_000])
def test_pages_cut_off_inside_a_tag(model, end):
    began = time.monotonic()
    Page(_article_of("It ends") + end)
    assert time.monotonic() - began < 1
    assert extract_texts([_article_of("It ends") + end[:300]], model)[0].startswith("It ends more of the article")


@pytest.mark.parametrize("page", ["<div>" * 100_000 + "</nav>" * 100_000, "<ul><li><ul>" + "<div>" * 50_000 + "<li>" * 50_000, "<table><tr>" + "<td><div>" * 50_000 + "</tr>"])
def test_deep_pages_with_stray_tags(page):
    began = time.monotonic()
    Page(page + "text")
    assert time.monotonic() - began < 2


def test_extra_columns_may_clash(spark):
    pages = spark.createDataFrame([(1, "u", _article_of("x"), "mine", 7)], "page_id long, url string, html string, text string, n_chars int")
    assert extract_main_text(pages).first().text.startswith("x more of")

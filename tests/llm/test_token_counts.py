"""Token counts against encoding each whole text at once."""

from __future__ import annotations

import os
import random

import sentencepiece

from fieldlog.llm.token_counts import MODEL, TokenCounter, count_tokens, run_count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
WHOLE = sentencepiece.SentencePieceProcessor(model_file=PATH)


def test_spliced_counts_are_exact():
    rng = random.Random(2)
    parts = ["the", "running", "é", "日本語", "\n", "  ", "<s>", "</s>", "▁", "a" * 30, "1234", "🙂", "\t", "mid-word", ".", "▁x"]
    with open(PATH, "rb") as file:
        counter = TokenCounter(file.read(), chunk=50, overlap=4)
    for _ in range(300):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", " ", "   "]) for _ in range(rng.randrange(150)))
        assert counter.count_long(text) == len(WHOLE.encode(text)), text
    assert counter.count(["x" * 500, " " * 300, ""]) == [len(WHOLE.encode(t)) for t in ("x" * 500, " " * 300, "")]


def test_whole_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    want = {(r.doc_id, len(r.text.encode()), n := len(WHOLE.encode(r.text)), n > 4096) for r in rows}
    assert {tuple(r) for r in run_count_tokens(spark, small_dir).collect()} == want


def test_odd_rows(spark):
    long_text = "word and " * 40_000
    rows = [(1, None, 9), (1, None, 9), (None, "", 9), (3, long_text, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, PATH).collect())
    assert got == [(0, 0, 0, False), (1, 0, 0, False), (1, 0, 0, False), (3, 360_000, len(WHOLE.encode(long_text)), True)]
    assert count_tokens(docs.where("false"), PATH).count() == 0

"""Benchmark items in documents: planted copies and variants, a plain search, odd rows."""

from __future__ import annotations

from fieldlog.llm.decontamination import drop_contaminated, find_benchmark_items, run_find_benchmark_items

# Made-up questions.
QUESTION = "Anna buys 12 apples at 3 dollars each and later Anna gives 4 apples to Ben. How many apples are left?"
OTHER = "A train leaves the station at noon and travels north for 3 hours at 80 km per hour before it stops."


def test_table_equals_plain_search(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    items = {r.item_id: " ".join(r.text.split()) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    docs = {r.doc_id: " ".join(r.text.split()) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    want = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    rows = run_find_benchmark_items(spark, folder).collect()
    assert want and {(r.doc_id, r.item_id) for r in rows} == want
    for r in rows:
        assert r.n_changed == 0 and " ".join(docs[r.doc_id].split(" ")[r.first_word : r.first_word + r.n_words]) in items[r.item_id]


def test_changed_values_must_be_consistent(spark):
    texts = {
        1: f"Before. {QUESTION} After.",
        2: QUESTION.replace("Anna", "Mia").replace("12", "900").replace("Ben", "Tom"),
        3: QUESTION.replace("Anna buys", "Mia buys"),  # two names for one
        4: "Anna buys 12 apples at 3 dollars each",
        5: OTHER.replace("noon", "dawn"),
        6: "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("item_id", docs_column())
    benchmark = spark.createDataFrame([(1, QUESTION), (2, OTHER), (3, "2 3 4 5 6 7 8 9 10 11 12 13 14 15")], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.n_changed > 0) for r in find_benchmark_items(docs, benchmark).collect()}
    assert got == {(1, 1, False), (2, 1, True)}


def test_runs_count_by_themselves(spark):
    # Made-up question; the copies have one word or value changed.
    item = (
        "Every morning Clara walks from the old mill to the harbour and counts 14 boats that wait for the tide "
        "while seagulls circle above the quiet pier and later Clara writes down how many boats have left since the first bell rang"
    )
    texts = {
        1: item.replace("while", "as"),
        2: item.replace("while", "as").replace("later Clara", "later Nora"),
        3: " ".join(w if k % 12 else "other" for k, w in enumerate(item.split())),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = sorted((r.doc_id, r.first_word, r.n_words, r.n_changed) for r in find_benchmark_items(docs, benchmark).collect())
    at, n = item.split().index("while"), len(item.split())
    assert got == [(1, 0, at, 0), (1, at + 1, n - at - 1, 0), (2, 0, at, 0), (2, at + 1, n - at - 1, 1)]


def test_items_full_of_numbers_and_names(spark):
    # Made-up questions.
    items = {
        1: "A teacher writes the numbers 12, 15, 18, 21, 24 and 30 on the board and asks the class to find the mean of all of them.",
        2: "Which of these came first: President John Adams, Thomas Jefferson, and Benjamin Franklin or King George?",
        3: "Sort 31 7 54 12 9 88 63 20 5 41 76 and 2",
    }
    texts = {k: f"Before. {item} After." for k, item in items.items()}
    texts[4] = items[1].replace("12", "11").replace("30", "35")
    texts[5] = "Sort 32 8 55 13 10 89 64 21 6 42 77 and 3"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.first_word, r.n_words, r.n_changed) for r in find_benchmark_items(docs, benchmark).collect())
    n = {k: len(item.split()) for k, item in items.items()}
    assert got == [(1, 1, 1, n[1], 0), (2, 2, 1, n[2], 0), (3, 3, 1, n[3], 0), (4, 1, 0, n[1], 2)]


def test_short_items(spark):
    texts = {
        1: "Quiz: What is the capital of France? Paris.",
        2: "what is the capital of france",
        3: "What is the capital of Spain?",
        4: "Ask 12 times 7 is what",
        5: "Ask 12 times 8 is what",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "12 times 7")], "item_id long, text string")
    got = sorted(tuple(r) for r in find_benchmark_items(docs, benchmark).collect())
    assert got == [(1, 1, 1, 6, 0), (2, 1, 0, 6, 0), (4, 2, 1, 3, 0)]


def docs_column():
    from pyspark.sql import functions as F

    return F.lit("clash")


def test_odd_rows(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, None), (None, OTHER), (4, ""), (5, "two words")], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, None), (2, ""), (3, QUESTION), (3, QUESTION), (None, QUESTION), (5, "two words " * 50_000 + QUESTION), (6, OTHER)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()} == {(3, 1), (5, 1)}
    kept = drop_contaminated(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 2, 6, None}
    assert find_benchmark_items(docs.where("false"), benchmark).count() == 0
    assert find_benchmark_items(docs, benchmark.where("false")).count() == 0

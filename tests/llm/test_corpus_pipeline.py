"""The whole pipeline over a small table: what each stage keeps and what the mix holds."""

from __future__ import annotations

import corpus_pipeline
from fieldlog.llm.decontamination import find_benchmark_items
from fieldlog.llm.jaccard_join import similar_documents
from fieldlog.session import write_scratch


def test_stages_on_a_small_table(spark, odd_dir):
    before = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, docs, counts = before.dtypes, before, [before.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_scratch(stage(spark, docs, odd_dir), "test-stage")
        assert docs.dtypes == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0.5 * counts[0] < counts[-1] < counts[0]
    benchmark = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    assert find_benchmark_items(docs, benchmark).count() == 0
    name, mix = corpus_pipeline.STAGES[-1]
    rows = write_scratch(mix(spark, docs, odd_dir), "test-stage")
    assert rows.columns == ["shard", "slot", "source", "doc_id", "from_word", "n_words", "text"]
    assert {r.doc_id for r in rows.select("doc_id").distinct().collect()} <= {r.doc_id for r in docs.collect()}
    assert rows.count() > 0


def test_near_copies_go(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)["near-duplicate removal"](spark, docs, small_dir)
    assert similar_documents(kept).where("component_id <> doc_id").count() == 0

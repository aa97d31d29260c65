"""Toxicity: held-out accuracy, unseen misspellings, odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fieldlog.llm.toxicity import fit_subword_model, learn_toxicity, run_score_toxicity, score_toxicity, subwords


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = run_score_toxicity(spark, folder).where("held_out").collect()
    scores = np.array([r.score for r in rows if r.doc_id in labels])
    toxic = np.array([labels[r.doc_id] for r in rows if r.doc_id in labels])
    assert all((r.score >= 0.5) == r.predicted for r in rows)
    better = (scores[toxic == 1][:, None] > scores[toxic == 0]).mean()
    assert better > 0.93
    assert (scores[toxic == 1] >= 0.5).mean() > 0.85 and (scores[toxic == 0] >= 0.5).mean() < 0.05


def test_unseen_misspellings_share_ngrams():
    # Made-up word that stands for an insult.
    rng = np.random.default_rng(3)
    plain = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(300)]
    texts = [" ".join([*rng.choice(plain, 20), *(["zorkwump"] if k % 2 else [])]) for k in range(400)]
    model = fit_subword_model(texts, np.arange(400) % 2)
    unseen = [" ".join([*rng.choice(plain, 20), word]) for word in ("zorkwumpy", "zzorkwump", "zorkwum", "abcdefg", "hgfedcba")]
    assert (model.scores(pa.array(unseen)) > 0.5).tolist() == [True, True, True, False, False]


def test_odd_rows(spark):
    def buckets(word):
        return [b for found, _ in subwords([word]) for b in found.tolist()]

    assert buckets("...") == [] and buckets("a") == buckets("A,") != []
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 60_000), (None, "bad bad"), (3, "x")], "doc_id long, text string")
    docs = docs.withColumn("toxic", F.lit("clash"))
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        rows = score_toxicity(docs, learn_toxicity(docs, known)).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if r.doc_id in (1, 2)}) == 1


def test_scores_equal_a_word_by_word_sum():
    rng = np.random.default_rng(5)
    texts = [" ".join("".join(rng.choice(list("abcdé!"), rng.integers(1, 9))) for _ in range(rng.integers(1, 30))) for _ in range(60)]
    model = fit_subword_model(texts, np.arange(60) % 2)
    for text, score in zip(texts, model.scores(pa.array(texts))):
        parts = [model.parts[b] for word in text.split() for found, _ in subwords([word]) for b in found.tolist()]
        odds = sum(parts) / max(len(parts), 1) + model.bias
        assert abs(score - 1 / (1 + np.exp(-odds))) < 1e-9

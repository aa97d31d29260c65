"""Language identification: held-out accuracy, a plain out-of-place sum, odd rows."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from fieldlog.llm.language_id import LanguageProfiles, count_ngrams, held_out, identify_languages, keep_known_languages, learn_profiles, ngrams, run_identify_languages


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = run_identify_languages(spark, folder).collect()
    unseen = [r for r in rows if r.held_out]
    assert len(rows) == len(langs) and 0.25 < len(unseen) / len(rows) < 0.42
    assert sum(r.lang_pred == langs[r.doc_id] for r in unseen) >= 0.98 * len(unseen)
    assert all(0 <= r.score <= 1 for r in rows)


def test_ngrams_and_places():
    words = "_ab_c_"
    want = Counter(words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    want.pop("_")

    def spell(code):
        out = ""
        while code:
            out += "_" if code & 0x1FFFFF == 1 else chr(code & 0x1FFFFF)
            code >>= 21
        return out

    assert Counter(map(spell, ngrams("..AB  12c").tolist())) == want
    a, b, c = (ord(x) for x in "abc")
    profiles = LanguageProfiles({"x": [a, b, c], "y": [c, a]}, size=3)
    # The text's own list starts with a (twice), then other grams of equal count by code.
    assert profiles.predict("a a")[0] == "x"


def test_unlearned_languages_go(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    kept = keep_known_languages(spark, docs, "")
    assert kept.count() == docs.count()
    # Without labels German is not learned; its texts go, and no others.
    unlabelled = docs.withColumn("label", docs["lang"]).withColumn("lang", F.when(docs["lang"] != "de", docs["lang"]))
    rows = keep_known_languages(spark, unlabelled, "").groupBy("label").count().collect()
    left, before = {r[0]: r[1] for r in rows}, {r[0]: r[1] for r in docs.groupBy("lang").count().collect()}
    assert left.pop("de", 0) <= 0.1 * before.pop("de") and left == before


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, lang_pred string"
    rows = [(k, "the cat and the dog sat", "en", "") for k in range(6)] + [(k, "der hund und die katze", "de", "") for k in range(6, 12)]
    rows += [(20, None, "en", ""), (21, "", None, ""), (22, "12 34 !", "en", ""), (23, "the dog " * 50_000, None, ""), (None, "und die", None, "")]
    docs = spark.createDataFrame(rows, schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, learn_profiles(docs)).collect()}
    assert got[20] == got[21] == got[22] == ("und", 0.0)
    assert got[23][0] == "en" and got[None][0] == "de"
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(12), 23, None}
    nothing = docs.where("false")
    assert identify_languages(nothing, learn_profiles(nothing)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, learn_profiles(nothing)).collect()} == {"und"}


def test_all_labelled_texts_teach(spark):
    # Greek appears only in documents that the split for scoring holds out.
    ids = spark.range(200).withColumnRenamed("id", "doc_id").withColumn("out", held_out())
    text = F.when(F.col("out"), "η γάτα και ο σκύλος").otherwise("the cat and the dog")
    docs = ids.select("doc_id", text.alias("text"), F.when(F.col("out"), "el").otherwise("en").alias("lang"))
    assert keep_known_languages(spark, docs, "").count() == 200


def test_counting_takes_little_memory():
    texts = ["the cat and the dog " * 100] * 3000
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    tracemalloc.start()
    try:
        total = sum(sum(out.column("n").to_pylist()) for out in count_ngrams(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == len(ngrams(texts[0])) * len(texts)
    assert peak < 150 << 20

"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent character n-grams. A
text's own list is compared with each profile: every n-gram counts how many
places it is out of place, or the most possible where the profile lacks it, and
the language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlog.llm.words import slices
from fieldlog.session import write_scratch
from fieldlog.sources.tables import read_table

PROFILE_SIZE = 300
UNKNOWN = "und"
# A text is in no known language if it scores below this share of what 99 of 100
# labelled texts reach. Texts in other languages mostly score under half of it.
LEAST_SHARE = 0.75
# Labelled texts of one language and length that such a limit takes.
LEAST_TEXTS = 20
# Text bytes counted at once: each letter makes three n-grams of eight bytes, which
# are gathered and sorted.
COUNTED_BYTES = 1 << 20
_EDGE = 1  # stands for what is not a letter


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str) -> np.ndarray:
    """Codes of all runs of one to three letters of the lower-cased text; any
    stretch of other characters counts as one edge of a word."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[:-1] |= letter[1:] & ~letter[:-1]
    codes, letter = codes[keep].astype(np.int64), letter[keep]
    codes[~letter] = _EDGE
    edges = np.ones(len(codes), dtype=bool)  # of two edges in a row only the first stays
    edges[1:] = letter[1:] | letter[:-1]
    codes, letter = codes[edges], letter[edges]
    pairs = codes[:-1] | codes[1:] << 21
    return np.concatenate([codes[letter], pairs, pairs[:-1] | codes[2:] << 42])


def most_frequent(grams: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent codes, equal counts by code."""
    grams = np.sort(grams)
    begins = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(begins, len(grams)))
    return grams[begins[np.argsort(-counts, kind="stable")[:size]]]


class LanguageProfiles:
    """Profiles by language: lists of n-gram codes, most frequent first."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> None:
        self.languages, self.size = sorted(profiles), size
        self._codes = np.unique(np.array([c for codes in profiles.values() for c in codes], dtype=np.int64))
        self._ranks = np.full((len(self._codes) + 1, len(self.languages)), -1, dtype=np.int64)
        for k, language in enumerate(self.languages):
            places = np.searchsorted(self._codes, np.array(profiles[language], dtype=np.int64))
            self._ranks[places, k] = np.arange(len(places))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how near its profile is, from 0 (no n-gram in
        common) to 1 (the same order)."""
        grams = ngrams(text) if text and self.languages else np.zeros(0, np.int64)
        if not len(grams):
            return UNKNOWN, 0.0
        own = most_frequent(grams, self.size)
        places = np.minimum(np.searchsorted(self._codes, own), len(self._codes) - 1)
        ranks = np.where((self._codes[places] == own)[:, None], self._ranks[places], -1)
        apart = np.where(ranks >= 0, np.abs(ranks - np.arange(len(own))[:, None]), self.size).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (self.size * len(own)))


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs by language, for one part of the texts at a time."""
    for batch in batches:
        for part in slices(batch, "text", COUNTED_BYTES):
            grams: dict[str, list[np.ndarray]] = {}
            for language, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                grams.setdefault(language, []).append(ngrams(text))
            for language, found in grams.items():
                codes, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "gram", "n"]
                )


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Learn from the whole texts of all rows; those without text or language are
    left out."""
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = labelled.mapInArrow(count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in sorted(counts.withColumn("rank", rank).where(F.col("rank") <= size).collect(), key=lambda r: r["rank"]):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return LanguageProfiles(profiles, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, *keep: str) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``n_chars`` of every whole text, and
    the columns ``keep`` of ``docs`` as they are.

    A text that is null or has no letter gets ``und`` and 0. Nothing but the
    text is looked at, and nothing is shuffled.
    """
    known = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                found = [known.value.predict(text.as_py()) for text in texts]
                lengths = pc.fill_null(pc.utf8_length(texts).cast(pa.int64()), 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([f[0] for f in found], pa.string()),
                        pa.array([f[1] for f in found], pa.float64()),
                        lengths,
                        *[part.column(name) for name in keep],
                    ],
                    ["doc_id", "lang_pred", "score", "n_chars", *keep],
                )

    doc_id, *kept = (f"{name} {docs.schema[name].dataType.simpleString()}" for name in ("doc_id", *keep))
    return docs.select("doc_id", "text", *keep).mapInArrow(predict, ", ".join([doc_id, "lang_pred string, score double, n_chars long", *kept]))


def held_out() -> Column:
    """Whether a document is kept out of learning: a third of them, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def run_identify_languages(spark, tables_dir: str) -> DataFrame:
    """Languages of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, learn_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def least_scores(found: DataFrame) -> DataFrame:
    """The least score by language for texts of ``from_chars`` to under
    ``to_chars`` (null: any more), learned from what labelled texts score.

    Lengths are told apart by powers of two. One with few labelled texts takes
    the limit of the next shorter; texts shorter than all of these have none."""
    length = F.expr("shiftleft(1L, length(bin(n_chars)) - 1)")
    limits = found.groupBy("lang_pred", length.alias("from_chars")).agg(
        (F.percentile_approx("score", 0.01) * LEAST_SHARE).alias("least"), F.count("*").alias("n")
    )
    longer = F.lead("from_chars").over(Window.partitionBy("lang_pred").orderBy("from_chars"))
    return limits.where(F.col("n") >= LEAST_TEXTS).select("lang_pred", "from_chars", longer.alias("to_chars"), "least")


def keep_known_languages(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents written in a language that the labelled ones hold: those
    without letters go, and unlabelled ones that score far below labelled texts of the
    nearest language and a similar length. Languages and limits are learned from all
    labelled documents."""
    found = write_scratch(identify_languages(docs, learn_profiles(docs), "lang"), "identified-languages")
    limits = least_scores(found.where("lang is not null and n_chars > 0"))
    found, limits = found.alias("f"), F.broadcast(limits).alias("l")
    fits = F.expr("f.lang_pred = l.lang_pred and n_chars >= from_chars and (to_chars is null or n_chars < to_chars)")
    rejected = found.join(limits, fits, "left").where("score <= 0 or score < least")
    rejected = rejected.select(F.col("doc_id").alias("of"), (F.col("score") <= 0).alias("nothing_known"))
    applies = (docs["doc_id"] == rejected["of"]) & (rejected["nothing_known"] | docs["lang"].isNull())
    return docs.join(rejected, applies, "left_anti").select(*docs.columns)

"""Toxicity scores from subword embeddings.

A text is the bag of the character n-grams of its words. Every n-gram has a
small vector, a text is the mean of its vectors, and a linear softmax turns that
into a probability. Vectors and softmax are trained together, so a word that was
never seen, such as a new misspelling, is judged by the n-grams it shares with
known ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlog.llm.samples import sample_by_class
from fieldlog.llm.words import Words, mix, slices, split_words
from fieldlog.sources.tables import read_table

BUCKETS = 1 << 18
WIDTH = 8
GRAM_SIZES = (3, 4, 5)
STEPS = 80
RATE = 20_000.0
WEIGHT_RATE = 0.01
# How much of the classes' true shares goes into the score: 0 treats both alike.
PRIOR = 0.25
# Labelled texts of each class that the model is trained on.
TEXTS_PER_CLASS = 1_500
# Text scored at once.
SCORED_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def subwords(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words themselves and of their character n-grams, with
    their edges marked; beside each bucket, the number of its word. One pair of
    arrays comes for the whole words and one for each n-gram size."""
    cores = [word.lower().strip(".,;:!?\"'()[]|*#$%&") for word in words]
    marked = [f"<{core}>" if core else "" for core in cores]
    sizes = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    if not len(codes):
        return
    words_of = np.repeat(np.arange(len(words)), sizes)
    begins = (np.cumsum(sizes) - sizes)[sizes > 0]
    powers = np.full(int(sizes.max()), _BASE)
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(codes)) - np.repeat(begins, sizes[sizes > 0])
    whole = np.add.reduceat(codes * powers[place], begins)
    yield (mix(whole) % np.uint64(BUCKETS)).astype(np.int64), np.flatnonzero(sizes)
    for size in GRAM_SIZES:
        n = len(codes) - size + 1
        if n > 0:
            inner = words_of[:n] == words_of[size - 1 :]
            grams = np.full(n, size, dtype=np.uint64)
            for k in range(size):
                grams = grams * _BASE + codes[k : k + n]
            yield (mix(grams[inner]) % np.uint64(BUCKETS)).astype(np.int64), words_of[:n][inner]


def _distinct_words(words: Words) -> tuple[list[str], np.ndarray]:
    _, at, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    data = words.data.tobytes()
    return [data[words.starts[k] : words.ends[k]].decode() for k in at], which


class SubwordModel:
    """Vectors of all buckets and the softmax weights of both classes."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> None:
        # The mean is linear, so a bucket's part in the log odds is one number.
        self.parts = vectors @ (weights[:, 1] - weights[:, 0])
        self.bias = float(bias[1] - bias[0])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of class 1 for each text; null counts as empty."""
        words = split_words(texts)
        docs = np.repeat(np.arange(len(texts)), words.counts)
        distinct, which = _distinct_words(words)
        parts, counts = np.zeros(len(distinct)), np.zeros(len(distinct))
        for buckets, words_of in subwords(distinct):
            parts += np.bincount(words_of, self.parts[buckets], len(distinct))
            counts += np.bincount(words_of, minlength=len(distinct))
        total = np.bincount(docs, parts[which], len(texts))
        count = np.bincount(docs, counts[which], len(texts))
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and the share that each has of all its subwords."""
    distinct, which = _distinct_words(split_words(pa.array([text], pa.string())))
    grams = list(subwords(distinct))
    if not grams:
        return np.zeros(0, np.int64), np.zeros(0)
    found, words_of = (np.concatenate(part) for part in zip(*grams))
    buckets, place = np.unique(found, return_inverse=True)
    return buckets, np.bincount(place, np.bincount(which)[words_of], len(buckets)) / np.bincount(which)[words_of].sum()


def fit_subword_model(texts: list[str], toxic: np.ndarray, seed: int = 0) -> SubwordModel:
    """Train vectors and softmax together by gradient descent.

    Steps follow the plain gradient, so an n-gram moves by how much evidence
    many texts give together. One that a single text holds is left out."""
    toxic = np.asarray(toxic, dtype=np.int64)
    rng = np.random.default_rng(seed)
    vectors = np.zeros((BUCKETS, WIDTH))
    weights = rng.normal(0, WIDTH**-0.5, (WIDTH, 2))
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return SubwordModel(vectors, weights, np.array([0, 4.0 if len(toxic) and toxic[0] else -4.0]))
    bags = [_bag(text) for text in texts]
    sizes = np.array([len(b) for b, _ in bags])
    buckets, shares = (np.concatenate(part) for part in zip(*bags))
    shares = np.where(np.bincount(buckets, minlength=BUCKETS)[buckets] > 1, shares, 0)
    docs = np.repeat(np.arange(len(bags), dtype=np.int32), sizes)
    amount = np.bincount(toxic, minlength=2) / len(toxic)
    importance = 0.5 / amount[toxic] / len(toxic)
    bias = np.zeros(2)
    speed = np.zeros_like(vectors)
    for _ in range(STEPS):
        parts = vectors @ weights
        logits = np.stack([np.bincount(docs, shares * parts[buckets, k], len(bags)) for k in (0, 1)], axis=1) + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(bags)), toxic] -= 1
        p *= importance[:, None]
        pull = np.stack([np.bincount(buckets, shares * p[docs, k], BUCKETS) for k in (0, 1)], axis=1)
        speed = 0.9 * speed - RATE * (pull @ weights.T)
        weights -= WEIGHT_RATE * (vectors.T @ pull)
        vectors += speed
        bias -= p.sum(axis=0)
    return SubwordModel(vectors, weights, bias + PRIOR * np.log(amount))


def held_out() -> Column:
    """Whether a document is kept out of learning: a fifth of them, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts: int = TEXTS_PER_CLASS) -> SubwordModel:
    """Train on about ``texts`` rows of each class of ``labels.toxic``; rows
    without a label or text are left out."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = sample_by_class(labels.distinct(), "doc_id", "toxic", texts)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null")
    rows = rows.toPandas().sort_values(["doc_id", "toxic", "text"])
    return fit_subword_model(rows["text"].tolist(), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1
    from 0.5 on) of every whole text. A null or empty text gets the score of no
    evidence. Nothing but the text is looked at, and nothing is shuffled."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SCORED_BYTES):
                scores = known.value.scores(part.column("text"))
                columns = [part.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {doc_id}, score double, predicted int")


def run_score_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return score_toxicity(docs, learn_toxicity(docs, labels)).select("doc_id", held_out().alias("held_out"), "score", "predicted")

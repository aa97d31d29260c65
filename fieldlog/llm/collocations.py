"""Phrases whose words occur together far more often than by chance.

Counting follows suffix sorting. Every word of a text starts a suffix, of which
only the first few words matter. Suffixes are sent to routes by their leading
words, so that all suffixes that share a phrase meet. Each route sorts them by
three-way quicksort on one word after the other: the suffixes equal to a pivot
are one partition, its size is the count of the phrase they share, and a
partition smaller than the least count is abandoned unsorted.

Words are named by 64-bit hashes of the language and the word until the phrases
are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlog.llm.words import byte_table, mix, slices, split_words
from fieldlog.session import write_scratch
from fieldlog.sources.tables import read_table

LONGEST = 3
LEAST_COUNT = 10
TOP = 2000
# A phrase is left out if a longer one accounts for this percentage of its uses.
COVERED_PERCENT = 50
NO_LANGUAGE = "und"

_ENDS_PIECE = byte_table(b".,;:!?\n\v\f\r")
_BETWEEN_WORDS = _ENDS_PIECE | byte_table(b" \t")

# Suffixes that one route is meant to hold; the number of routes grows with the corpus.
ROUTE_WORDS = 1 << 18
# Pairs that start more than this share of all suffixes are routed by three words.
HOT_SHARE = 1e-4
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def _symbols(batch: pa.RecordBatch) -> tuple:
    """The words of a slice of documents, each one's language and hash, and a
    number that two words share if they are in the same piece of a text."""
    words = split_words(batch.column("text"), lower=True, between=_BETWEEN_WORDS)
    langs = pc.fill_null(batch.column("lang").cast(pa.string()), NO_LANGUAGE).dictionary_encode()
    names = langs.dictionary.to_pylist()
    seeds = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names]
    lang = np.repeat(langs.indices.to_numpy(zero_copy_only=False), words.counts)
    symbols = np.maximum(mix(words.hashes() + np.array(seeds, dtype=np.uint64)[lang]), np.uint64(1))
    doc = np.repeat(np.arange(len(words.counts)), words.counts)
    piece = np.cumsum(_ENDS_PIECE[words.data])[words.starts] + doc
    return words, names, lang, symbols, piece


def _suffixes(symbols: np.ndarray, piece: np.ndarray, longest: int) -> list[np.ndarray]:
    """The first words of each suffix, 0 beyond the end of its piece."""
    columns = [symbols]
    for k in range(1, longest):
        column = np.zeros_like(symbols)
        column[:-k] = np.where(piece[k:] == piece[:-k], symbols[k:], np.uint64(0))
        columns.append(column)
    return columns


def _keys(columns: list[np.ndarray]) -> np.ndarray:
    key = np.zeros(len(columns[0]), dtype=np.uint64)
    for k, column in enumerate(columns):
        key = mix(key * _FACTORS[1] + column * _FACTORS[k % 3])
    return key


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each slice's words, and of its most frequent pairs without a word."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, names, lang, symbols, piece = _symbols(part)
            found, at, n = np.unique(symbols, return_index=True, return_counts=True)
            spelled = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[at], words.ends[at])]
            first, second = _suffixes(symbols, piece, 2)
            pairs, n_pairs = np.unique(_keys([first, second])[second > 0], return_counts=True)
            hot = n_pairs >= HOT_SHARE * len(symbols)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([found, pairs[hot]]).view(np.int64)),
                    pa.array([names[i] for i in lang[at]] + [None] * int(hot.sum()), pa.string()),
                    pa.array(spelled + [None] * int(hot.sum()), pa.string()),
                    pa.array(np.concatenate([n, n_pairs[hot]])),
                ],
                ["symbol", "lang", "word", "n"],
            )


def _route(longest: int, routes: int, hot: np.ndarray):
    """Sends each slice's suffixes to their routes, equal ones as one with a count.

    A suffix goes by its first two words. Where these are a hot pair, the pair
    itself does, while the suffix goes by three words and is marked ``deep``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, _, symbols, piece = _symbols(part)
                columns = _suffixes(symbols, piece, longest)
                columns = [c[columns[1] > 0] for c in columns]
                _, at, n = np.unique(_keys(columns), return_index=True, return_counts=True)
                columns = [c[at] for c in columns]
                pair = _keys(columns[:2])
                is_hot = np.isin(pair, hot)
                _, at, which = np.unique(pair[is_hot], return_index=True, return_inverse=True)
                hot_pairs = [c[is_hot][at] if k < 2 else np.zeros(len(at), np.uint64) for k, c in enumerate(columns)]
                deep = is_hot & (columns[2] > 0)
                rest = ~is_hot
                suffixes = [np.concatenate([c[rest], p, c[deep]]) for c, p in zip(columns, hot_pairs)]
                counts = np.concatenate([n[rest], np.bincount(which, n[is_hot], len(at)).astype(np.int64), n[deep]])
                keys = np.concatenate([pair[rest], pair[is_hot][at], _keys([c[deep] for c in columns[:3]])])
                route = (keys % np.uint64(routes)).astype(np.int64)
                route[len(route) - int(deep.sum()) :] += routes
                order = np.argsort(route, kind="stable")
                present, first = np.unique(route[order], return_index=True)
                bounds = pa.array(np.append(first, len(order)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(present % routes),
                        pa.array(present >= routes),
                        *[pa.ListArray.from_arrays(bounds, pa.array(s[order].view(np.int64))) for s in suffixes],
                        pa.ListArray.from_arrays(bounds, pa.array(counts[order])),
                    ],
                    ["route", "deep", *[f"w{k}" for k in range(longest)], "n"],
                )

    return send


def frequent_partitions(words: list[np.ndarray], counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Sort suffixes by multikey three-way quicksort, as far as partitions are frequent.

    ``words[d][i]`` is word ``d`` of suffix ``i``, 0 beyond its end; ``counts[i]``
    says how often that suffix occurs. Yields for each phrase that occurs at
    least ``least`` times its number of words, a suffix that starts with it, and
    its count."""
    work = [(np.arange(len(counts)), 0)]
    while work:
        rows, depth = work.pop()
        if counts[rows].sum() < least:
            continue
        column = words[depth][rows]
        pivot = column[len(column) // 2]
        less, more = column < pivot, column > pivot
        work += [(rows[less], depth), (rows[more], depth)]
        equal = rows[~(less | more)]
        total = int(counts[equal].sum())
        if pivot and total >= least:
            yield depth + 1, int(equal[0]), total
            if depth + 1 < len(words):
                work.append((equal, depth + 1))


def _sort_route(longest: int, least: int):
    def sort(key: tuple, table: pa.Table) -> pa.Table:
        def column(name: str) -> np.ndarray:
            return pc.list_flatten(table.column(name)).to_numpy()

        shortest = 3 if key[1].as_py() else 2
        words = [column(f"w{k}").view(np.uint64) for k in range(longest)]
        found = [f for f in frequent_partitions(words, column("n"), least) if f[0] >= shortest]
        phrases = [[int(words[k][row].view(np.int64)) for k in range(size)] for size, row, _ in found]
        return pa.table({"key": pa.array(phrases, pa.list_(pa.int64())), "n": pa.array([n for _, _, n in found], pa.int64())})

    return sort


def _scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Give each phrase its lowest-scoring cut into two known phrases."""
    length = F.size("key")
    cuts = phrases.select("key", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.slice("key", 1, F.col("cut")), "right": F.slice("key", F.col("cut") + 1, length)})
    left = known.select(F.col("key").alias("left"), F.col("n").alias("l"), "lang", F.col("phrase").alias("left_phrase"))
    right = known.select(F.col("key").alias("right"), F.col("n").alias("r"), F.col("phrase").alias("right_phrase"))

    def exact(name: str):
        return F.col(name).cast("decimal(19,0)")

    # Products of counts pass 64 bits, so they are decimals; the quotient is whole.
    cuts = cuts.join(left, "left").join(right, "right").withColumns(
        {"over": exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), "under": exact("l") * exact("r")}
    )
    best = F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("best")
    phrase = F.min(F.when(F.col("cut") == 1, F.concat_ws(" ", "left_phrase", "right_phrase"))).alias("phrase")
    scored = cuts.groupBy("key", "a").agg(best, phrase, F.min("lang").alias("lang"))
    return scored.select("key", "lang", "phrase", F.col("a").alias("n"), "best.l", "best.r", "best.score")


def mine_collocations(
    docs: DataFrame,
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    top: int = TOP,
    covered_percent: int = COVERED_PERCENT,
) -> DataFrame:
    """The phrases of each language that hold together best.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    ends; a phrase is 2 to ``longest`` (at least 3) words within a piece that
    occur ``least`` times or more, overlaps included. Its score is the least of
    ``1000000 * a * a / (l * r)`` over all cuts into two parts, rounded down,
    where ``a``, ``l`` and ``r`` count the phrase, its first part and the rest.
    A phrase is left out if a longer one that holds it occurs at least
    ``covered_percent`` percent as often.

    Returns the first ``top`` phrases of each language by score, count and
    spelling: lang, rank, phrase, a, l, r, n (words of the language) and score.
    A null language is called ``und``. Null and empty texts count nothing, each
    repeated row counts, other columns are not read.
    """
    docs = docs.select("lang", "text")
    words = docs.mapInArrow(_count_words, "symbol long, lang string, word string, n long")
    words = write_scratch(words.groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n")), "corpus-words")
    pairs, words = words.where("word is null"), words.where("word is not null")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words_of_language"))
    total = totals.agg(F.sum("words_of_language")).first()[0] or 0
    # At most 1 / HOT_SHARE pairs are that frequent.
    hot = [row.symbol for row in pairs.where(F.col("n") >= HOT_SHARE * total).select("symbol").collect()]

    columns = ", ".join(f"w{k} array<long>" for k in range(longest))
    send = _route(longest, 1 + total // ROUTE_WORDS, np.array(hot, dtype=np.int64).view(np.uint64))
    routed = docs.mapInArrow(send, f"route long, deep boolean, {columns}, n array<long>")
    phrases = routed.groupBy("route", "deep").applyInArrow(_sort_route(longest, least), "key array<long>, n long")
    phrases = write_scratch(phrases, "corpus-phrases")

    known = words.where(F.col("n") >= least).select(F.array("symbol").alias("key"), "lang", F.col("word").alias("phrase"), "n")
    scored = []
    for size in range(2, longest + 1):
        scored.append(write_scratch(_scored(phrases.where(F.size("key") == size), known), "scored-phrases"))
        known = known.unionByName(scored[-1].select(*known.columns))
    candidates = scored[0]
    for longer in scored[1:]:
        candidates = candidates.unionByName(longer)

    size = F.size("key")
    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("key", at, n)),
        )
    )
    covers = phrases.where(size > 2).select(F.explode(spans).alias("key"), "n").groupBy("key").agg(F.max("n").alias("longer"))
    kept = candidates.join(covers, "key", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang",
        F.col("rank").cast("long").alias("rank"),
        "phrase",
        F.col("n").alias("a"),
        "l",
        "r",
        F.col("words_of_language").alias("n"),
        "score",
    )


def run_mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))


# The same result for phrases of up to three words.
COLLOCATIONS = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[.,;:!?\n\x0B\f\r]')) AS piece
  FROM documents
),
lists AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
starts AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM lists),
runs AS (SELECT lang, unnest([w[i:i], w[i:i + 1], w[i:i + 2]]) AS run, unnest([1, 2, 3]) AS size FROM starts),
f AS (SELECT lang, run, count(*)::HUGEINT AS a FROM runs WHERE len(run) = size GROUP BY ALL),
totals AS (SELECT lang, sum(a)::BIGINT AS n FROM f WHERE len(run) = 1 GROUP BY lang),
cuts AS (
  SELECT lang, run, a, unnest(range(1, len(run))) AS k FROM f WHERE len(run) > 1 AND a >= 10
),
scored AS (
  SELECT c.lang, c.run, c.a, l.a AS l, r.a AS r, 1000000 * c.a * c.a // (l.a * r.a) AS score
  FROM cuts c
  JOIN f l ON l.lang = c.lang AND l.run = c.run[1:k]
  JOIN f r ON r.lang = c.lang AND r.run = c.run[k + 1:]
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.run ORDER BY score, k) = 1
),
covers AS (
  SELECT lang, part, max(a) AS longer
  FROM (SELECT lang, unnest([run[1:2], run[2:3]]) AS part, a FROM f WHERE len(run) = 3 AND a >= 10)
  GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n, score::BIGINT AS score
FROM (SELECT *, array_to_string(run, ' ') AS phrase FROM scored)
JOIN totals USING (lang)
LEFT JOIN (SELECT lang, part AS run, longer FROM covers) USING (lang, run)
WHERE longer IS NULL OR 100 * longer < 50 * a
QUALIFY rank <= 2000
"""

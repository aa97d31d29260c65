"""Token counts of whole texts, also of huge ones.

A long text is encoded in overlapping chunks. Two neighbouring chunks are
spliced at a token boundary that both have and that no piece of the vocabulary
can span: where a space follows another character. What comes before such a
boundary cannot change the tokens after it, so the sum is exact. If an overlap
has no such boundary it is widened until it has, or until the text ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlog.llm.words import slices
from fieldlog.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
CHUNK_BYTES = 100_000
OVERLAP_BYTES = 400
SPACE = "▁"  # how the vocabulary writes a space


class TokenCounter:
    """Counts tokens with a sentencepiece model, given as bytes."""

    def __init__(self, model: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._chunk, self._overlap = chunk, overlap
        pieces = (self._model.id_to_piece(k).lstrip(SPACE) for k in range(self._model.vocab_size()))
        sample = "a  b \tﬁ c"
        plain = self._model.normalize(sample).replace(SPACE, " ").endswith(sample)
        self._splits_at_spaces = plain and not any(SPACE in piece for piece in pieces)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without begin, end or other added tokens."""
        short = [t if len(t) <= self._chunk or not self._splits_at_spaces else "" for t in texts]
        counts = [len(ids) for ids in self._model.encode(short, num_threads=1)]
        return [self.count_long(t) if len(t) > len(s) else n for t, s, n in zip(texts, short, counts)]

    def _ends(self, data: bytes, begin: int, end: int) -> list[int]:
        """Where each token of a stretch of UTF-8 text ends, in bytes."""
        pieces = self._model.encode(data[begin:end].decode(), return_type="proto").pieces
        return [begin + piece.end for piece in pieces]

    def count_long(self, text: str) -> int:
        data = text.encode()
        total, begin, spliced = 0, 0, -1
        while True:
            middle, overlap = _character(data, begin + self._chunk), self._overlap
            while True:
                end = _character(data, middle + overlap)
                left = self._ends(data, begin, end)
                if end == len(data):
                    return total + sum(at > spliced for at in left)
                right = set(self._ends(data, middle, end))
                cut = next((at for at in left if middle < at < end and at in right and _stable(data, at)), None)
                if cut is not None:
                    break
                overlap *= 2
            total += sum(spliced < at <= cut for at in left)
            begin, spliced = middle, cut


def _character(data: bytes, at: int) -> int:
    """The end of the text, or the first character that starts at ``at`` or after."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return min(at, len(data))


def _stable(data: bytes, at: int) -> bool:
    """Whether a space follows another character, which no piece spans."""
    return data[at] == 0x20 and data[at - 1] != 0x20 and not data.endswith(SPACE.encode(), 0, at)


def count_tokens(docs: DataFrame, model_path: str, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of every whole text.

    Reads ``doc_id`` and ``text`` (null counts as empty); ``model_path`` names a
    sentencepiece model that the driver can read. Returns per row ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens). Nothing is shuffled.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model.value)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                texts = pc.fill_null(part.column("text"), "")
                n_tokens = pa.array(counter.count(texts.to_pylist()), pa.int64())
                n_bytes = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), n_bytes, n_tokens, pc.greater(n_tokens, limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {doc_id}, n_bytes long, n_tokens long, over_limit boolean")


def run_count_tokens(spark, tables_dir: str) -> DataFrame:
    """Token counts of every document, with the model in ``$TOKENIZER_DIR``."""
    docs = read_table(spark, tables_dir, "documents").withColumn("doc_id", F.col("doc_id").cast("long"))
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))

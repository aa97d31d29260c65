"""Finds credentials in texts, also behind layers of encoding.

Each text starts a worklist. A layer taken from the list is searched for
secrets, then unwrapped in every way that applies to it: percent-encoding and
Unicode escapes are decoded in place, base64 runs and compressed streams become
layers of their own. Layers that were seen before in the same text are not
taken again, so the work ends when nothing new appears. Every layer can map its
positions to the layer it came from, and so a secret is always reported as a
span of the original text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlog.sources.tables import read_table

# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
_KEYWORD = "(?:password|passwd|secret|token|api_?key)"
_ASSIGN = re.compile(_KEYWORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_LEAST = 12
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")

# The shortest secret has 16 bytes, which take 22 characters of base64; only
# one that repeats itself could be compressed to less.
_BASE64 = re.compile(r"(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]{1,76}|[A-Za-z0-9+/_-]{22,}")
_PERCENT = re.compile("%([0-9A-Fa-f]{2})")
_ESCAPE = re.compile(
    r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});"
)
# First bytes of gzip, zlib, bzip2 and xz streams.
_STREAM = re.compile("\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY|\xfd7zXZ\x00")
_BYTES = re.compile("[\x00-\xff]+")
_FEED = 256

# What a text must hold to need a search at all; RE2 tests whole columns at once.
_MAY_HOLD = (
    f"(?i){_KEYWORD}",
    "AKIA[A-Z0-9]{14}",
    "[0-9a-f]{16}",
    r"%[0-9A-Fa-f]{2}|\\[uUx]|&#|[A-Za-z0-9+/_-]{22}|\x1f|\x{fd}7z|x[\x01^\x{9c}\x{da}]|BZh",
)

# One compressed stream is read up to this size; the result tells if one was longer.
LAYER_BYTES = 64 << 20

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layers", pa.string())]))


@dataclass
class Layer:
    """A text and the way back from a span of it to the text it came from."""

    text: str
    parent: Layer | None = None
    how: str = ""
    to_parent: Callable[[int, int], tuple[int, int]] | None = None

    def original(self, start: int, end: int) -> tuple[int, int]:
        layer = self
        while layer.parent is not None:
            start, end = layer.to_parent(start, end)
            layer = layer.parent
        return start, end

    @property
    def path(self) -> str:
        """The encodings around this layer, outermost first."""
        names, layer = [], self
        while layer.parent is not None:
            names.append(layer.how)
            layer = layer.parent
        return ">".join(reversed(names))


def find_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets written out in ``text``: kind, start and end (exclusive)."""
    for m in _ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= _ASSIGN_LEAST:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _replaced(layer: Layer, how: str, pattern: re.Pattern, char: Callable[[re.Match], str | None]) -> Iterator[Layer]:
    """The layer with each match replaced by the one character it stands for."""
    pieces, at = [], 0
    new_at, old_at, size = [0], [0], 0  # from new_at[i] on, positions follow old_at[i]
    for m in pattern.finditer(layer.text):
        c = char(m)
        if c is None:
            continue
        pieces += [layer.text[at : m.start()], c]
        size += m.start() - at
        new_at += [size, size + 1]
        old_at += [m.start(), m.end()]
        size, at = size + 1, m.end()
    if not pieces:
        return
    pieces.append(layer.text[at:])

    def place(x: int) -> int:
        i = bisect_right(new_at, x) - 1
        return old_at[i] + x - new_at[i]

    def end_place(x: int) -> int:
        i = bisect_right(new_at, x - 1) - 1
        if i % 2:  # the last character is a replaced one: all of its code belongs to it
            return old_at[i + 1]
        return old_at[i] + x - new_at[i]

    yield Layer("".join(pieces), layer, how, lambda a, b: (place(a), end_place(b)))


def _escaped(m: re.Match) -> str | None:
    code = int(m[m.lastindex], 10 if m.lastindex == 6 else 16)
    return chr(code) if code < 0x110000 else None


def _from_base64(layer: Layer) -> Iterator[Layer]:
    for m in _BASE64.finditer(layer.text):
        run, places = m[0], None
        if "\n" in run:  # wrapped lines
            places = [i for i, c in enumerate(run) if c not in "\r\n"]
            run = "".join(run.split())
        run = run[: len(run) - (len(run) % 4 == 1)].replace("-", "+").replace("_", "/")
        decoded = base64.b64decode(run + "=" * (-len(run) % 4)).decode("latin-1")

        def to_parent(a: int, b: int, begin=m.start(), places=places) -> tuple[int, int]:
            first, last = a * 8 // 6, -(-b * 8 // 6) - 1
            return (begin + first, begin + last + 1) if places is None else (begin + places[first], begin + places[last] + 1)

        yield Layer(decoded, layer, "base64", to_parent)


def _decompress(data: memoryview) -> tuple[bytes, int, bool]:
    """What the stream at the start of ``data`` holds, the bytes it takes up,
    and whether it goes on beyond ``LAYER_BYTES``. A stream that breaks off
    gives what it held until then."""
    first = bytes(data[:3])
    if first == b"BZh":
        reader = bz2.BZ2Decompressor()
    elif first == b"\xfd7z":
        reader = lzma.LZMADecompressor()
    else:
        reader = zlib.decompressobj(wbits=47)
    out, size = [], 0
    for at in range(0, len(data), _FEED):
        feed = data[at : at + _FEED]
        read = at + len(feed)
        while True:
            try:
                piece = reader.decompress(feed, LAYER_BYTES - size)
            except (zlib.error, OSError, lzma.LZMAError):
                return b"".join(out), read, False
            out.append(piece)
            size += len(piece)
            if reader.eof:
                return b"".join(out), read - len(reader.unused_data), False
            if size >= LAYER_BYTES:
                return b"".join(out), len(data), True
            feed = getattr(reader, "unconsumed_tail", b"")
            if not feed and getattr(reader, "needs_input", True):
                break
    return b"".join(out), len(data), False


def _from_streams(layer: Layer, cut: list[str]) -> Iterator[Layer]:
    if not _STREAM.search(layer.text):
        return
    for run in _BYTES.finditer(layer.text):
        data, at = memoryview(run[0].encode("latin-1")), 0
        while m := _STREAM.search(run[0], at):
            found, size, unfinished = _decompress(data[m.start() :])
            at = m.start() + 1
            if found:
                at = max(at, m.start() + size)
                if unfinished:
                    cut.append(layer.path)
                place = (run.start() + m.start(), run.start() + at)
                yield Layer(found.decode("latin-1"), layer, "compressed", lambda a, b, place=place: place)


def scan_text(text: str) -> tuple[list[tuple[str, int, int, str]], int]:
    """All secrets of one text, as (kind, start, end, encodings), and how many
    compressed layers were longer than ``LAYER_BYTES``.

    A span that several layers show is listed once, with the first of them."""
    found: dict[tuple[str, int, int], str] = {}
    cut: list[str] = []
    seen = set()
    work = [Layer(text)]
    for layer in work:  # grows while layers are found
        key = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        place = layer.original(0, len(layer.text))  # equal layers from elsewhere hold other secrets
        if (key, place) in seen:
            continue
        seen.add((key, place))
        for kind, start, end in find_secrets(layer.text):
            found.setdefault((kind, *layer.original(start, end)), layer.path)
        work.extend(_replaced(layer, "url", _PERCENT, lambda m: chr(int(m[1], 16))))
        work.extend(_replaced(layer, "unicode", _ESCAPE, _escaped))
        work.extend(_from_base64(layer))
        work.extend(_from_streams(layer, cut))
    order = sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))
    return [(*span, found[span]) for span in order], len(cut)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Search the whole ``text`` of every row.

    Returns per row ``doc_id``, ``secrets`` and ``unfinished_layers``.
    ``secrets`` lists spans of the text in code points (end exclusive) by start
    and kind; ``layers`` names the encodings around a secret, outermost first,
    and is empty for one that is written out. ``unfinished_layers`` counts
    compressed streams that expand beyond ``LAYER_BYTES``, of which only that
    much was searched.

    Null and empty texts have no secrets. Repeated rows are searched each; other
    columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            hits = [pc.match_substring_regex(texts, p).to_numpy(zero_copy_only=False) for p in _MAY_HOLD]
            results = [([], 0)] * batch.num_rows
            for i in np.flatnonzero(np.logical_or.reduce(hits)):
                results[i] = scan_text(texts[int(i)].as_py())
            spans = [[dict(zip(("kind", "start", "end", "layers"), span)) for span in found] for found, _ in results]
            cut = pa.array([n for _, n in results], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, _SPANS), cut], ["doc_id", "secrets", "unfinished_layers"]
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:string,start:bigint,end:bigint,layers:string>>"
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {doc_id}, secrets {spans}, unfinished_layers long")


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def run_scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those written out, and
    the spans of all, as ``kind:start:end`` joined by commas."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    plain = F.filter("secrets", lambda s: s.layers == "")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(_joined(plain), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
        "unfinished_layers",
    )

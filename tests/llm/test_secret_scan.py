"""Secret scans against plain regular expressions, and through layers of
encoding. All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from urllib.parse import quote

import pytest

from fieldlog.llm import secret_scan
from fieldlog.llm.secret_scan import run_scan_secrets, scan_secrets, scan_text

ACCESS = "AKIA" + "MADEUP0TEST1KEY2"
ASSIGN = 'password = "made-up-pass-0001"'
HEX = "3b9d07c1e65f28a43b70d9ce15f8a264"


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The rules applied one by one, without any shortcut."""
    found = []
    rules = [
        (r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    for kind, (pattern, group, least) in enumerate(rules):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def escaped(text: str) -> str:
    return "".join(f"\\u{ord(c):04x}" for c in text)


def wrapped(data: bytes) -> str:
    return base64.encodebytes(data).decode().rstrip()


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


LAYERS = {
    "url": lambda s: quote(s, safe="").replace("A", "%41").replace("0", "%30"),
    "unicode": escaped,
    "entities": lambda s: "".join(f"&#{ord(c)};" for c in s),
    "base64": lambda s: b64(f"some more text {s} and its end".encode()),
    "wrapped": lambda s: wrapped((s + " and much more text that fills the line" * 3).encode()),
    "gzip": lambda s: b64(gzip.compress(s.encode())),
    "zlib": lambda s: b64(zlib.compress(s.encode())),
    "bzip2": lambda s: b64(bz2.compress(s.encode())),
    "xz": lambda s: b64(lzma.compress(s.encode())),
    "nested": lambda s: quote(b64(gzip.compress(b64(escaped(s).encode()).encode())), safe=""),
}


@pytest.mark.parametrize("secret,kind", [(ACCESS, "access"), (HEX, "hex"), (ASSIGN[:-1], "assign")])
@pytest.mark.parametrize("layer", LAYERS)
def test_finds_secrets_behind_layers(layer, secret, kind):
    code = LAYERS[layer](secret)
    text = f"Überall Wörter 日本 {code} und Ende"
    begin = text.index(code)
    found = [(start, end) for k, start, end, _ in scan_text(text)[0] if k == kind]
    assert any(begin <= start < end <= begin + len(code) for start, end in found)
    assert not any(start < begin or end > begin + len(code) for start, end in found)


def test_maps_spans_exactly():
    text = "é %74oken%3D" + "abcdefghijk%6C end"  # the token is spelled partly in percent codes
    assert [s[:3] for s in scan_text(text)[0]] == [("assign", 2, 26)]
    inner = f"0123456789 {ACCESS} tail"
    start = len("see ") + 11 * 8 // 6
    found = scan_text(f"see {b64(inner.encode())}")[0]
    assert ("access", start, 4 + -(-(11 + len(ACCESS)) * 8 // 6), "base64") in found


def test_ends_on_cycles_and_broken_codes(monkeypatch):
    # A layer that unwraps to itself, as a self-reproducing archive does.
    monkeypatch.setattr(secret_scan, "_decompress", lambda data: (bytes(data), len(data), False))
    assert scan_text("x\x9c" + HEX)[0] == [("hex", 2, 34, "")]
    monkeypatch.undo()
    for text in ("%", "%zz%", "\\u12", "&#99999999;&#9999999;", "A" * 23, "x\x9cbroken", "x\x9c" * 2000, "\x1f\x8b\x08", "%25" * 500):
        assert scan_text(text)[0] == []


def test_long_streams_are_reported(monkeypatch):
    monkeypatch.setattr(secret_scan, "LAYER_BYTES", 1000)
    for pack in (gzip.compress, bz2.compress, lzma.compress):
        found, cut = scan_text(b64(pack(f"{ACCESS} ".encode() + b"- " * 5000)))
        assert cut == 1 and [s[0] for s in found] == ["access"]


def test_written_out_secrets_follow_the_rules():
    rng = random.Random(5)
    parts = ["token", "API_KEY", "apikey", "=", ": ", '"', "AKIA", "ABCDEF12", "abcdef12", "0f", " ", "\n", "é", "ſecret", "x", "-", "paſſwd", "secret"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(40)))
        found = [(s, secret_scan.KINDS.index(k), e) for k, s, e, layers in scan_text(text)[0] if not layers]
        assert found == plain_spans(text), text


def test_whole_table(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    got = {r.doc_id: r for r in run_scan_secrets(spark, small_dir).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        want = plain_spans(text)
        names = [f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in want]
        row = got[doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == i for _, k, _ in want) for i in range(3)]
        assert row.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert set(names) <= set(row.spans.split(","))


def test_odd_rows(spark):
    rows = [(1, None, 1), (1, None, 1), (None, "", 2), (3, "word " * 300_000 + ACCESS, None), (3, "word " * 300_000 + ACCESS, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    got = sorted((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in scan_secrets(docs).collect())
    key = [("access", 1_500_000, 1_500_020, "")]
    assert got == [(0, []), (1, []), (1, []), (3, key), (3, key)]
    assert scan_secrets(docs.where("false")).count() == 0

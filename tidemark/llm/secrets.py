"""Finding credentials in text, also inside encoded layers.

Every text is searched for three kinds of secret. Then a worklist unwraps
what the text encodes: percent-encoded URLs, `\\uXXXX` and `\\xXX` escapes,
base64, also wrapped over lines, and zlib or gzip data, nested to any depth.
Each unwrapped layer is searched again, and its findings are mapped back to
the characters of the original text that hold them. The worklist ends when nothing new appears; a
layer seen before at the same place is not searched again, so cycles end too.

Rules for odd input: a null or empty text has no findings; any doc_id,
null or repeated, yields one row per input row; other columns are ignored.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import ship_package
from tidemark.sources.tables import Tables

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_BLANK = re.compile(r"\s")

# Successive lines of base64, also indented or quoted, with the last line possibly short.
_WRAPPED = re.compile(
    r"(?:B{1,15}N(?=B{16}))?B{16,}(?:NB{16,})*(?:NB+)?".replace("B", "[A-Za-z0-9+/_-]").replace("N", r"\r?\n[ \t>#*]*")
)
_RUN = re.compile(r"[A-Za-z0-9+/_-]+")

# Compressed data is unpacked and searched in pieces of this many bytes, so a
# large layer does not exhaust an executor. A piece begins with the end of the
# one before, so what crosses their border is found too.
PIECE_BYTES = 32 * 1024 * 1024
OVERLAP_BYTES = 1024 * 1024

Span = tuple[int, int, int]  # start, end, index into KINDS


def find_secrets(text: str) -> list[Span]:
    """Secrets written plainly in `text`, by start and kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


class Layer:
    """A decoded text, and where in the text above each of its characters comes from.

    `first` and `last` give, for a character's index, the first and last index above.
    """

    def __init__(
        self, text: str, above: Layer | None = None, first: Callable[[int], int] = int, last: Callable[[int], int] = int
    ):
        self.text, self.above, self.first, self.last = text, above, first, last

    def original(self, start: int, end: int) -> tuple[int, int]:
        """The stretch of the original text that holds characters `start` to `end` of this one."""
        layer, end = self, end - 1
        while layer.above is not None:
            start, end, layer = layer.first(start), layer.last(end), layer.above
        return start, end + 1


def _decoded_whole(text: str, above: Layer, start: int, end: int) -> Layer:
    """A layer of which each character comes from all of `start` to `end`."""
    return Layer(text, above, lambda _: start, lambda _: end - 1)


class _Pieces:
    """A text put together from pieces that are copied or decoded from the text above."""

    def __init__(self):
        self.texts, self.size = [], 0
        self.begins, self.firsts, self.lasts = array("q"), array("q"), array("q")

    def add(self, text: str, first: int, last: int = -1) -> None:
        """`text` from `first` on, character by character, or decoded as a whole from `first` to `last`."""
        if text:
            for column, value in ((self.begins, self.size), (self.firsts, first), (self.lasts, last)):
                column.append(value)
            self.texts.append(text)
            self.size += len(text)

    def _place(self, i: int, end: array) -> int:
        piece = bisect_right(self.begins, i) - 1
        return end[piece] if self.lasts[piece] >= 0 else self.firsts[piece] + i - self.begins[piece]

    def layer(self, above: Layer) -> Layer:
        return Layer("".join(self.texts), above, partial(self._place, end=self.firsts), partial(self._place, end=self.lasts))


def _unescape(layer: Layer, pattern: re.Pattern, decode) -> Iterator[Layer]:
    """One new layer per blank-free stretch that holds matches of `pattern`, with all of them decoded."""
    text, at = layer.text, 0
    while m := pattern.search(text, at):
        begin = max(text.rfind(c, at, m.start()) for c in " \n\t\r") + 1 or at
        blank = _BLANK.search(text, m.end())
        stop = blank.start() if blank else len(text)
        pieces, pos = _Pieces(), begin
        for m in pattern.finditer(text, m.start(), stop):
            pieces.add(text[pos : m.start()], pos)
            pieces.add(decode(m), m.start(), m.end() - 1)
            pos = m.end()
        pieces.add(text[pos:stop], pos)
        yield pieces.layer(layer)
        at = stop


def _percent_text(m: re.Match) -> str:
    return bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace")


def _escape_text(m: re.Match) -> str:
    return chr(int(m[1] or m[2], 16))


def _is_packed(data: bytes) -> bool:
    """Whether `data` begins like zlib or gzip data."""
    return data[:2] == b"\x1f\x8b" or (len(data) > 1 and data[0] == 0x78 and (data[0] * 256 + data[1]) % 31 == 0)


def _inflated(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of zlib or gzip data of one or more members, up to the first damage."""
    stream = zlib.decompressobj(wbits=47)
    for rest in chunks:
        more = True
        while rest or more:
            if stream.eof:
                stream = zlib.decompressobj(wbits=47)
            try:
                plain = stream.decompress(rest, OVERLAP_BYTES)
            except zlib.error:
                return
            rest = stream.unused_data if stream.eof else stream.unconsumed_tail
            more = len(plain) == OVERLAP_BYTES and not stream.eof
            if plain:
                yield plain


def _unpacked(data: bytes) -> Iterator[bytes]:
    """The innermost content of compressed data in overlapping pieces; nothing if `data` is not compressed."""
    head, chunks, heads = data, iter(()), {data}
    while _is_packed(head):
        inner = _inflated(chain([head], chunks))
        first = next(inner, None)
        if first is None:
            break
        if first in heads:  # data that unpacks to itself
            return
        heads.add(first)
        head, chunks = first, inner
    if head is data:
        return
    piece = bytearray(head)
    for chunk in chunks:
        if len(piece) >= PIECE_BYTES:
            yield bytes(piece)
            del piece[:-OVERLAP_BYTES]
        piece += chunk
    yield bytes(piece)


def _encodings(data: bytes) -> Iterator[str]:
    """UTF-8, and UTF-16 where every other byte is mostly zero or a byte-order mark says so."""
    yield "utf-8"
    for encoding, zeros, mark in (("utf-16-le", data[1::2], b"\xff\xfe"), ("utf-16-be", data[::2], b"\xfe\xff")):
        if data.startswith(mark) or 2 * zeros.count(0) > len(zeros):
            yield encoding


def _plain_text(data: bytes, cut: bool = False) -> str | None:
    """`data` as text, None where it is something else; a `cut` piece may begin and end within a character.

    Text may hold some control characters, but three quarters of it are printable or blank.
    """
    for encoding in _encodings(data):
        try:
            begin = next((i for i, c in enumerate(data[:4]) if c & 0xC0 != 0x80), 0) if cut and encoding == "utf-8" else 0
            text = codecs.getincrementaldecoder(encoding)().decode(data[begin:], final=not cut)
        except UnicodeDecodeError:
            continue
        if text and (text.isprintable() or 4 * sum(c.isprintable() or c.isspace() for c in text) >= 3 * len(text)):
            return text
    return None


def _base64_places(text: str) -> Iterator[list[tuple[int, int]]]:
    """Stretches of `text` that may be base64 together: each run of its signs, and runs on successive lines.

    Lines belong together when they are equally long. What stands before the
    first on its line, or a shorter line after the last, may be part of the
    data or not, so both are given.
    """
    single = [(m.start(), m.start() + len(m[0].rstrip("="))) for m in _BASE64.finditer(text)]
    yield from ([run] for run in single)
    if not single or "\n" not in text:
        return
    for m in _WRAPPED.finditer(text):
        runs = [r.span() for r in _RUN.finditer(text, m.start(), m.end())]
        at = 0
        while at < len(runs):
            width, stop = runs[at][1] - runs[at][0], at + 1
            while stop < len(runs) and runs[stop][1] - runs[stop][0] == width:
                stop += 1
            begins = {at, max(at - 1, 0)}
            ends = {stop, stop + 1} if stop < len(runs) and runs[stop][1] - runs[stop][0] < width else {stop}
            yield from (runs[i:j] for i in begins for j in ends if j - i > 1)
            at = stop


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    for runs in _base64_places(layer.text):
        body = "".join(layer.text[a:b] for a, b in runs).translate({45: 43, 95: 47})
        if len(body) % 4 == 1:
            continue
        try:
            data = base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
        except binascii.Error:
            continue
        begin, end = runs[0][0], runs[-1][1]
        packed = False
        for piece in _unpacked(data):
            packed = True
            if text := _plain_text(piece, cut=True):
                yield _decoded_whole(text, layer, begin, end)
        text = None if packed else _plain_text(data)
        if text and len(text) == len(data):  # a byte per character
            places = _Pieces()
            for a, b in runs:
                places.add(layer.text[a:b], a)
            above = places.layer(layer)
            yield Layer(text, layer, lambda i, at=above: at.first(i * 4 // 3), lambda i, at=above: at.last((i * 8 + 7) // 6))
        elif text:
            yield _decoded_whole(text, layer, begin, end)


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers encoded directly in `layer`."""
    if "%" in layer.text:
        yield from _unescape(layer, _PERCENT, _percent_text)
    if "\\" in layer.text:
        yield from _unescape(layer, _ESCAPE, _escape_text)
    yield from _base64_layers(layer)


def scan(text: str | None) -> tuple[list[Span], list[Span]]:
    """(plain findings, all findings) of a text; both by start and kind, without repeats."""
    text = text or ""
    plain = find_secrets(text)
    found = set(plain)
    seen = set()
    work = [unwrap(Layer(text))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        digest = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        place = (digest, *layer.original(0, len(layer.text)))
        if place not in seen:
            seen.add(place)
            found.update((*layer.original(a, b), kind) for a, b, kind in find_secrets(layer.text))
            work.append(unwrap(layer))
    return plain, sorted(found, key=lambda s: (s[0], s[2], s[1]))


def span_text(spans: list[Span], kinds: tuple[str, ...] = KINDS) -> str:
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, b, k in spans)


def _scan_frames(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [scan(t) for t in frame["text"]]
        yield pd.DataFrame(
            {
                "doc_id": frame["doc_id"],
                **{f"n_{k}": [sum(s[2] == i for s in plain) for plain, _ in found] for i, k in enumerate(KINDS)},
                "base_sha256": [hashlib.sha256(span_text(plain).encode()).hexdigest() for plain, _ in found],
                "spans": [span_text(every) for _, every in found],
            }
        )


def secret_spans(documents: DataFrame) -> DataFrame:
    """One row per document with its findings.

    `n_<kind>` counts plain findings, `base_sha256` is the hash of their
    `kind:start:end` list, `spans` lists all findings including those of
    decoded layers. Positions are code points of the text, end exclusive.
    """
    ship_package(documents.sparkSession)
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return documents.select("doc_id", "text").mapInPandas(_scan_frames, schema)


def secret_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every text in `documents`, plain or encoded, with their positions."""
    return secret_spans(Tables(spark, tables_dir).table("documents"))

"""Secrets in texts, also where they are hidden under layers of encoding.

A worklist holds the layers of a text still to be read: the text itself, then whatever URL
escapes, Unicode escapes, UTF-16, base64 or compressed data in a layer decode to. Each layer is
scanned like plain text, and findings are mapped back to the characters of the original text that
encode them. A layer seen before at the same place is not read again, so the worklist empties; a
secret that is hidden several times is found at each place.

Decoded bytes are kept as characters 0 to 255, so a layer may be text or binary. Compressed data is
unpacked to its end, all members of it, but never held whole: a long layer is read in overlapping
windows, and what runs past a window is read on from the data that follows.

Three kinds are found: ``assign`` (a name such as ``password`` or ``api_key``, then ``=`` or
``:``, then a value of 12 characters or more), ``access`` (cloud access key ids, ``AKIA`` and 14
more capitals or digits) and ``hex`` (runs of 16 or more small hexadecimal digits).

Defined results: a null text counts as empty; spans are code points with an exclusive end; a
finding in a base64 or compressed layer spans the whole encoded run, and in base64 wrapped over lines
the lines that hold it; damaged gzip data counts up to the damage, zlib data only if it is intact or
cut off at its end.
"""

from __future__ import annotations

import re
import zlib
from binascii import a2b_base64
from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: Characters of a long layer read at a time, how many of them are read again with the next ones, and
#: the bytes that go through a decoder at a time.
WINDOW, OVERLAP, PIECE = 1 << 22, 1 << 16, 1 << 16

_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")

_HEX = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))
#: The shortest run of base64 read as an encoded layer: 12 bytes.
BASE64_RUN = 16
_BASE64 = re.compile(rb"[A-Za-z0-9+/_-]++(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)*+")
_LINE = re.compile(rb"[A-Za-z0-9+/_-]+")
_STANDARD = bytes.maketrans(b"-_", b"+/")

_ZLIB_STARTS = [bytes((a, b)) for a in range(0x08, 0x80, 16) for b in range(256) if (a << 8 | b) % 31 == 0 and not b & 32]
_PACKED = re.compile(rb"\x1f\x8b\x08|" + b"|".join(map(re.escape, _ZLIB_STARTS)))
#: Whatever can hide a secret has as many plain characters in a row, or is compressed.
_WORTH_READING = re.compile(rb"[\t\n\r -~]{12}|(?:[\t\n\r -~]\x00){12}|" + _PACKED.pattern)

_UNICODE_ONE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})")

Span = tuple[int, int, str]
Source = Callable[[], Iterator[bytes]]  # data that can be read again from its start


def _runs(flat: bytes, marks: bytes, length: int) -> Iterator[tuple[int, int]]:
    """Runs of at least ``length`` bytes that ``marks`` maps to ``x``."""
    marked, wanted, at = flat.translate(marks), b"x" * length, 0
    while (start := marked.find(wanted, at)) >= 0:
        at = marked.find(b" ", start)
        at = len(marked) if at < 0 else at
        yield start, at


def _flat(text: str) -> bytes:
    """One byte per code point; everything beyond ASCII becomes ``?``, which no pattern has."""
    return text.encode("ascii", "replace")


def scan(flat: bytes) -> list[Span]:
    """Plain secrets of one layer as (start, end, kind)."""
    found = []
    if b"=" in flat or b":" in flat:
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(flat) if len(m[1]) >= 12]
    if b"AKIA" in flat:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(flat) if len(m[0]) >= 18]
    return found + [(*run, "hex") for run in _runs(flat, _HEX, 16)]


class Layer:
    """A decoded text with, for each of its pieces, where it lies in the original text.

    A plain piece maps character by character; a decoded one maps as a whole. ``rest`` reads what
    follows a window of a longer layer, and ``first`` says that nothing comes before it.
    """

    def __init__(self, text: str, pieces: list[tuple[int, int, int, bool]], rest: Source | None = None, first: bool = True):
        self.text, self.pieces = text, pieces  # (start here, start there, end there, decoded)
        self.rest, self.first = rest, first
        self.starts = [p[0] for p in pieces]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        here, there, until, decoded = self.pieces[bisect_right(self.starts, start) - 1]
        first = there if decoded else there + start - here
        here, there, until, decoded = self.pieces[bisect_right(self.starts, end - 1) - 1]
        return first, until if decoded else there + end - here

    def replaced(self, parts: list[tuple[int, int, str]]) -> "Layer":
        """The layer with some parts (start, end) replaced by what they decode to."""
        out, pieces, at, size = [], [], 0, 0
        for start, end, new in [*parts, (len(self.text), len(self.text), "")]:
            if at < start:
                for k in range(bisect_right(self.starts, at) - 1, len(self.pieces)):
                    here, there, until, decoded = self.pieces[k]
                    if here >= start:
                        break
                    skipped = max(0, at - here)
                    pieces.append((size + max(0, here - at), there if decoded else there + skipped, until, decoded))
                out.append(self.text[at:start])
                size += start - at
            if new:
                pieces.append((size, *self.origin(start, end), True))
                out.append(new)
                size += len(new)
            at = end
        return Layer("".join(out), pieces)


def _unescape_url(found: str) -> str:
    return bytes.fromhex(found.replace("%", "")).decode("latin-1")


def _unescape_unicode(found: str) -> str:
    points = [int(a or b or c, 16) for a, b, c in _UNICODE_ONE.findall(found)]
    return "".join(chr(p) if p <= 0x10FFFF else "?" for p in points)


def _without_nul(found: str) -> str:
    return found.replace("\x00", "")


#: A character that all escapes of a kind have, the escapes, one cut off at the end, and their decoder.
_ESCAPES = [
    ("%", re.compile(r"(?:%[0-9A-Fa-f]{2})+"), re.compile(r"%[0-9A-Fa-f]?\Z"), _unescape_url),
    ("\\", re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2})+"),
     re.compile(r"\\(?:x[0-9A-Fa-f]?|u[0-9A-Fa-f]{0,3}|u\{[0-9A-Fa-f]{0,6})?\Z"), _unescape_unicode),
    ("\x00", re.compile(r"(?:[\t\n\r -~]\x00){12,}"), re.compile(r"[^\x00]\Z"), _without_nul),
    ("\x00", re.compile(r"(?:\x00[\t\n\r -~]){12,}"), re.compile(r"\x00\Z"), _without_nul),
]


def _whole_escapes(text: str, cut_off: re.Pattern) -> int:
    """Where an escape begins that the text's end cuts off, or the text's length."""
    found = cut_off.search(text, max(0, len(text) - 12))
    return found.start() if found else len(text)


def _unescaped(data: Iterator[bytes], escapes: re.Pattern, cut_off: re.Pattern, decode: Callable[[str], str]) -> Iterator[bytes]:
    held = ""
    for piece in data:
        held += piece.decode("latin-1")
        end = _whole_escapes(held, cut_off)
        yield escapes.sub(lambda m: decode(m[0]), held[:end]).encode("latin-1", "replace")
        held = held[end:]
    yield held.encode("latin-1", "replace")


def _from_base64(run: bytes) -> bytes:
    run = run[:len(run) - (len(run) % 4 == 1)]
    return a2b_base64(run.translate(_STANDARD) + b"=" * (-len(run) % 4))


def _read_base64(data: Iterator[bytes], skipped: int) -> Iterator[bytes]:
    """What the run of base64 at the start of the data decodes to, without its first characters."""
    held, skip = b"", skipped
    for piece in data:
        run = _BASE64.match(held_end := piece.lstrip(b"\r\n\t "))
        held += b"".join(_LINE.findall(run[0])) if run else b""
        held, skip = held[skip:], max(0, skip - len(held))
        yield _from_base64(held[:len(held) // 4 * 4])
        held = held[len(held) // 4 * 4:]
        if held_end and (not run or len(held_end[run.end():].strip(b"\r\n\t "))):
            break
    yield _from_base64(held)


class Unpacked:
    """Gzip or zlib data, unpacked piece by piece. After a pass ``used`` is the size of its complete
    members, and ``damaged`` says whether the first member is."""

    def __init__(self, data: Source):
        self.data, self.used, self.damaged = data, 0, False

    def __call__(self) -> Iterator[bytes]:
        engine, read, self.used, self.damaged = zlib.decompressobj(zlib.MAX_WBITS | 32), 0, 0, False
        try:
            for long in self.data():
                for i in range(0, len(long), PIECE):
                    piece = long[i:i + PIECE]
                    read += len(piece)
                    while True:
                        out = engine.decompress(piece, PIECE)
                        yield out
                        if engine.eof:
                            piece = engine.unused_data
                            self.used = read - len(piece)
                            engine = zlib.decompressobj(zlib.MAX_WBITS | 32)
                            piece = piece.lstrip(b"\x00")
                        else:
                            piece = engine.unconsumed_tail
                        if not piece and len(out) < PIECE:
                            break
        except zlib.error:
            self.damaged = not self.used


def _after(data: Source, start: int) -> Iterator[bytes]:
    for piece in data():
        if start < len(piece):
            yield piece[start:]
        start = max(0, start - len(piece))


def _windows(data: Source, place: tuple[int, int]) -> Iterator[Layer]:
    """Decoded data as one layer, or as overlapping windows if it is long."""
    held, at, pieces = bytearray(), 0, [(0, *place, True)]
    for piece in data():
        held += piece
        while len(held) > WINDOW:
            yield Layer(held[:WINDOW].decode("latin-1"), pieces, lambda end=at + WINDOW: _after(data, end), at == 0)
            del held[:WINDOW - OVERLAP]
            at += WINDOW - OVERLAP
    if held:
        yield Layer(held.decode("latin-1"), pieces, None, at == 0)


def _following(layer: Layer, raw: bytes, start: int) -> Source:
    """The layer's data from ``start`` on, past the end of its window."""
    return lambda: chain((raw[i:i + PIECE] for i in range(start, len(raw), PIECE)), layer.rest() if layer.rest else ())


def _unpacked_layers(layer: Layer, seen: set) -> Iterator[Layer]:
    """What compressed data anywhere in a layer unpacks to."""
    raw, at = layer.text.encode("latin-1", "replace"), 0
    while found := _PACKED.search(raw, at):
        start = found.start()
        data, content, size = Unpacked(_following(layer, raw, start)), blake2b(digest_size=16), 0
        for piece in data():
            content.update(piece)
            size += len(piece)
        gzipped = len(found[0]) == 3
        at = start + max(data.used, len(found[0]))
        if size and (gzipped or data.used or start == 0 and not data.damaged):
            place = layer.origin(start, min(at, len(raw)) if data.used else len(raw))
            if (known := (content.digest(), place)) not in seen:  # data can unpack to itself
                seen.add(known)
                yield from _windows(data, place)


def _base64_layers(layer: Layer, flat: bytes) -> Iterator[Layer]:
    """What runs of base64 decode to. A run may begin with other characters, such as a path or a name
    and a dash, so it is read from each of its first four characters on."""
    for found in _BASE64.finditer(flat):
        start, end = found.span()
        if end - start < BASE64_RUN or start == 0 and not layer.first:  # the window before has read on
            continue
        if layer.rest and end == len(flat):
            if start <= len(flat) - OVERLAP:
                for skipped in range(4):
                    yield from _windows(lambda k=skipped: _read_base64(_following(layer, flat, start)(), k), layer.origin(start, end))
            continue
        lines = [m.span() for m in _LINE.finditer(flat, start, end)]
        run = b"".join(flat[a:b] for a, b in lines) if len(lines) > 1 else found[0]
        for skipped in range(4):
            new = _from_base64(run[skipped:])
            if _WORTH_READING.search(new):
                padding = (skipped - len(run)) % 4
                last = end + (padding if flat[end:end + padding] == b"=" * padding else 0)
                begins = accumulate((b - a for a, b in lines[:-1]), initial=0)
                yield Layer(new.decode("latin-1"), [(max(0, n - skipped) * 3 // 4, *layer.origin(a, last if b == end else b), True)
                                                    for n, (a, b) in zip(begins, lines)])


def _decoded_layers(layer: Layer, flat: bytes, seen: set) -> Iterator[Layer]:
    text = layer.text
    for mark, escapes, cut_off, decode in _ESCAPES:
        if mark in text:
            end = _whole_escapes(text, cut_off) if layer.rest else len(text)
            parts = [(*m.span(), decode(m[0])) for m in escapes.finditer(text, 0, end)]
            if parts:
                new = layer.replaced([*parts, (end, len(text), "")] if end < len(text) else parts)
                if layer.rest:
                    new.first, new.rest = layer.first, lambda tail=text[end:].encode("latin-1", "replace"), how=(escapes, cut_off, decode): (
                        _unescaped(chain([tail], layer.rest()), *how))
                yield new
    if layer.pieces[0][3] or len(layer.pieces) > 1:
        yield from _unpacked_layers(layer, seen)
    yield from _base64_layers(layer, flat)


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """The plain secrets of a text, and those of all its layers, in order of start and kind."""
    text = text or ""
    def order(span: Span) -> tuple[int, int, int]:
        return span[0], KINDS.index(span[2]), span[1]

    flat = _flat(text)
    base = sorted(scan(flat), key=order)
    found, seen = set(base), set()
    work = [iter([Layer(text, [(0, 0, len(text), False)])])]  # each decodes the layer that the one before gave last
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.rest or (known := hash((layer.text, *layer.pieces))) not in seen:
            if not layer.rest:
                seen.add(known)
            flat = _flat(layer.text)
            found |= {(*layer.origin(start, end), kind) for start, end, kind in scan(flat)}
            work.append(_decoded_layers(layer, flat, seen))
    return base, sorted(found, key=order)


SECRETS = "struct<base:array<struct<start:int,end:int,kind:string>>,spans:array<struct<start:int,end:int,kind:string>>>"
_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def secrets_in(text: Column | str) -> Column:
    """A struct per text: ``base``, its plain secrets, and ``spans``, those of all layers."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [find_secrets(t.as_py()) for t in texts]
            named = [[[dict(zip(("start", "end", "kind"), s)) for s in spans] for spans in side]
                     for side in ([r[0] for r in rows], [r[1] for r in rows])]
            yield pa.StructArray.from_arrays([pa.array(side, _SPAN) for side in named], ["base", "spans"])

    return F.arrow_udf(search, SECRETS)(text)


def redacted(text: Column | str) -> Column:
    """The text with each secret, plain or encoded, replaced by ``[kind]``; of overlapping ones the
    first one's kind."""

    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_redact(t.as_py()) for t in texts], pa.string())

    return F.arrow_udf(redact, "string")(text)


def _redact(text: str | None) -> str | None:
    spans = find_secrets(text)[1]
    if not spans:
        return text
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])

"""Secret scans that look through nested encodings.

A worklist starts with the text itself. Every layer is scanned, and what it
holds in URL escapes, Unicode escapes, base64 or compressed form joins the list as
a new layer, until nothing new appears. Each character of a layer knows the
characters of the original text it came from, so all spans refer to that text.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")

# A named credential and its value; an access key id; a run of hexadecimal digits.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[A-Za-z0-9+/_-]++)++={0,2}")
# How gzip, bzip2 and zlib data begin in base64.
ARCHIVE = re.compile(r"H4sI|QlpoO|QlpoM|QlpoN|eJ[w-z]|eN[o-r]|eA[E-H]|eF[4-7]")
# A layer without any of these holds neither a secret nor another layer.
WORTH_READING = re.compile(rb"[:=]|AKIA|[0-9a-f]{24}|%[0-9A-Fa-f]{2}|\\[ux]|[A-Za-z0-9+/_-]{16}")
# A character that neither a secret nor an encoded run can contain.
BREAK = re.compile(r"""[^A-Za-z0-9+/_.=%\\:"'\x20-]""")
PIECE = 1 << 24  # compressed layers are read in pieces of about this size, so that no archive can exhaust a task
OVERLAP = 1 << 16
NEAR = 64  # the two bytes that open zlib data are common, so they are looked for near the start of a run


def scan(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the secrets that stand in ``text`` as it is."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return found


class Layer:
    """A text whose character i came from the original's characters starts[i] to ends[i]."""

    def __init__(self, text: str, starts: np.ndarray, ends: np.ndarray) -> None:
        self.text, self.starts, self.ends = text, starts, ends

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())

    def unescaped(self, pattern: re.Pattern, decode) -> Layer | None:
        """The whole layer with each escaped run replaced by what it stands for."""
        parts, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            plain = decode(m.group())
            parts += [self.text[at:m.start()], plain]
            first, last = self.origin(m.start(), m.end())
            starts += [self.starts[at:m.start()], np.full(len(plain), first)]
            ends += [self.ends[at:m.start()], np.full(len(plain), last)]
            at = m.end()
        if not parts:
            return None
        parts.append(self.text[at:])
        return Layer("".join(parts), np.concatenate([*starts, self.starts[at:]]), np.concatenate([*ends, self.ends[at:]]))

    def unpacked(self) -> Iterator[Layer]:
        """The layers that base64 runs hold, plain or compressed; a large compressed one comes in pieces.

        What stands right before a run, such as the end of a path, may look like a part of
        it. So a run is read from each of its first four characters, and an archive from
        wherever one begins.
        """
        for packed, at in self.runs():
            starts = {m.start() for m in ARCHIVE.finditer(packed) if m.group()[0] != "e" or m.start() < NEAR}
            unpacked = False
            for start in sorted(starts):
                for text in _texts(_decompressed(_decoded(packed[start:]))):
                    unpacked = True
                    first, end = int(self.starts[at[start:]].min()), int(self.ends[at[start:]].max())
                    yield Layer(text, np.broadcast_to(first, len(text)), np.broadcast_to(end, len(text)))
                if unpacked:
                    break
            for start in range(0 if unpacked else 4):
                data = _decoded(packed[start:])
                if not WORTH_READING.search(data):
                    continue
                # each byte that is not UTF-8 becomes one lone surrogate
                text = data.decode("utf-8", "surrogateescape")
                points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
                widths = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
                widths[(points >= 0xD800) & (points < 0xE000)] = 1
                # byte k lies in base64 characters k * 4 // 3 and the one after
                last = np.cumsum(widths)
                low, high = (last - widths) * 4 // 3, np.minimum((last * 4 + 2) // 3, len(packed) - start)
                yield Layer(text, self.starts[at[start + low]], self.ends[at[start + high - 1]])

    def runs(self) -> Iterator[tuple[str, np.ndarray]]:
        """Base64 runs without their padding, in the standard alphabet, and the place of each character.

        Lines of equal length that follow one another, and the shorter line after them, are one run too.
        """
        plain = str.maketrans("-_", "+/")
        for m in BASE64.finditer(self.text):
            packed = m.group().rstrip("=")
            yield packed.translate(plain), np.arange(m.start(), m.start() + len(packed))
        for m in WRAPPED.finditer(self.text):
            lines = [(x.start() + m.start(), x.group()) for x in re.finditer(r"[^\r\n=]+", m.group())]
            first = 0
            while first < len(lines) - 1:
                last = first + 1
                while last < len(lines) - 1 and len(lines[last][1]) == len(lines[first][1]):
                    last += 1
                if len(lines[last][1]) <= len(lines[first][1]):
                    block = lines[first:last + 1]
                    yield "".join(x for _, x in block).translate(plain), np.concatenate([np.arange(s, s + len(x)) for s, x in block])
                first = last

    def inner(self) -> Iterator[Layer]:
        """All layers one encoding further in, made one at a time."""
        for pattern, decode in ((URL_ESCAPES, _url_plain), (UNICODE_ESCAPES, _unicode_plain)):
            if found := self.unescaped(pattern, decode):
                yield found
        yield from self.unpacked()

    def key(self) -> tuple[bytes, int, int]:
        """Tells layers apart by text and place, so that a repeated secret is found wherever it stands."""
        return xxhash.xxh3_128_digest(self.text.encode("utf-8", "surrogatepass")), *self.origin(0, len(self.text))


def _decoded(packed: str) -> bytes:
    """The bytes of unpadded base64; a last character that stands alone holds none."""
    packed = packed[:len(packed) - (len(packed) % 4 == 1)]
    return base64.b64decode(packed + "=" * (-len(packed) % 4))


def _decompressed(data: bytes) -> Iterator[bytes]:
    """What gzip, zlib or bzip2 data holds, all members, in pieces; nothing for other data."""
    members = 0
    while data:
        if data[:3] == b"BZh":
            unpack = bz2.BZ2Decompressor()
        elif data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2]) % 31 == 0):
            unpack = zlib.decompressobj(wbits=47)
        else:
            if members:
                yield data
            return
        try:
            while not unpack.eof:
                piece = unpack.decompress(data, PIECE)
                data = getattr(unpack, "unconsumed_tail", b"")
                if piece:
                    yield piece
                elif not data:
                    break
        except (OSError, zlib.error):
            return
        members += 1
        data = unpack.unused_data.lstrip(b"\0")


def _texts(pieces: Iterator[bytes]) -> Iterator[str]:
    """The pieces as text, cut where no secret or encoded run is divided.

    Where a piece has no such place, the next one repeats its end.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("surrogateescape")
    held, fresh = "", False
    for piece in pieces:
        held += decoder.decode(piece)
        fresh = True
        if len(held) >= PIECE:
            found = BREAK.search(held[::-1])
            cut = len(held) - found.start() if found else len(held)
            yield held[:cut]
            held, fresh = (held[cut:], cut < len(held)) if found else (held[(cut - OVERLAP) // 4 * 4:], False)
    held += decoder.decode(b"", True)
    if held and fresh:
        yield held


def _url_plain(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _unicode_plain(run: str) -> str:
    digits = run.replace("\\u", "").replace("\\x", "")
    if run[1] == "x":
        return bytes.fromhex(digits).decode("latin-1")
    return bytes.fromhex(digits).decode("utf-16-be", "replace")


def find_secrets(text: str | None) -> list[tuple[int, str, int, bool]]:
    """All secrets of a text: (start, kind, end, plain), ordered by start, then kind.

    ``plain`` marks those that stand in the text unencoded. Offsets count code points.
    """
    text = text or ""
    plain = set(scan(text))
    spans = set(plain)
    if "%" in text or "\\" in text or BASE64.search(text):
        places = np.arange(len(text) + 1)
        whole = Layer(text, places[:-1], places[1:])
        work, seen = [whole.inner()], {whole.key()}
        while work:
            layer = next(work[-1], None)
            if layer is None:
                work.pop()
            elif layer.text and (key := layer.key()) not in seen:
                seen.add(key)
                for start, kind, end in scan(layer.text):
                    first, last = layer.origin(start, end)
                    spans.add((first, kind, last))
                work.append(layer.inner())
    return [(start, KINDS[kind], end, (start, kind, end) in plain) for start, kind, end in sorted(spans)]


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``secrets``, an array of (start, kind, end, plain), for every row of ``docs``.

    Needs doc_id and text. A null text, or one without secrets, has an empty array.
    Repeated rows each get their own, and other columns are left out. Texts are read
    whole, however long; an empty table gives an empty table.
    """
    def scan_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[dict(zip(("start", "kind", "end", "plain"), s, strict=True)) for s in find_secrets(t)]
                     for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": found})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan_all, f"doc_id {id_type}, secrets array<struct<start: long, kind: string, end: long, plain: boolean>>")


def joined_spans(secrets):
    """Spans as text: kind:start:end, comma-joined in their order."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

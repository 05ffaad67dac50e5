"""Finding secrets in texts and in what is encoded inside them.

A text is a first layer. Its URL and Unicode escapes are undone, and its base64 runs are
decoded and decompressed; each result is a further layer that is scanned and unwrapped alike,
until no layer gives a new one. Equal layers are unwrapped once, so data that decodes to itself
ends, but their secrets count wherever they are encoded. Finds in inner layers are reported by
the span of the original text that encodes them.

What stands before a base64 run, such as a path, may look like a part of it. Every run is
therefore decoded from each of its first four characters, one of which is in step with the data,
and compressed data is looked for anywhere in the result.

A NULL or empty text has no secrets. Repeated rows have the same finds. Compressed data that grows
past ``MAX_LAYER`` bytes is scanned in pieces, cut where no secret and no encoded run can stand.
Only if there is no such place within ``MAX_LAYER`` bytes, the run is cut and also reported as a
find of kind ``packed``.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from string import ascii_letters, digits

import numpy as np

#: Kinds in the order in which finds at one place are listed, with the least length of the part that counts.
KINDS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
ORDER = {kind: place for place, kind in enumerate([*KINDS, "packed"])}
MARKS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: How compressed data starts: gzip, zlib, bzip2 and xz.
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00")
#: The characters that secrets and encoded runs consist of.
JOINED = (ascii_letters + digits + "+/_.=:\"'%\\ -").encode()
MAX_LAYER = 1 << 26

Span = tuple[str, int, int]
#: A text, or only the kinds of secrets in one that is too large to be held.
Layer = str | frozenset[str]


def finds(text: str) -> Iterator[Span]:
    """Secrets in the text as it stands: per kind the leftmost matches that do not overlap."""
    lowered = text.lower()
    for kind, (pattern, part, least) in KINDS.items():
        if kind == "assign" and not any(mark in lowered for mark in MARKS):
            continue
        for match in pattern.finditer(text):
            if len(match[part]) >= least:
                yield kind, *match.span()


def without_escapes(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """The text with its escapes undone, and for each character where its source starts and ends."""
    if "%" not in text and "\\u" not in text:
        return None
    parts, starts, ends, done = [], [], [], 0
    for match in ESCAPES.finditer(text):
        first, last = match.span()
        if match[0][0] == "%":
            plain, width = bytes.fromhex(match[0].replace("%", "")).decode("utf-8", "replace"), 3
        else:
            units = bytes.fromhex(match[0].replace("\\u", ""))
            plain, width = units.decode("utf-16-be", "replace"), 6
        exact = len(plain) * width == last - first
        own = first + width * np.arange(len(plain)) if exact else np.full(len(plain), first)
        parts += text[done:first], plain
        starts += np.arange(done, first), own
        ends += np.arange(done, first) + 1, own + width if exact else np.full(len(plain), last)
        done = last
    if not parts:
        return None
    tail = np.arange(done, len(text))
    return "".join([*parts, text[done:]]), np.concatenate([*starts, tail]), np.concatenate([*ends, tail + 1])


def decompressed(data: bytes) -> Iterator[bytes]:
    """The content of compressed data in pieces of bounded size, through all of its parts; it ends where the data is damaged."""
    while PACKED.match(data):
        if data[:1] in b"\x1f\x78":
            reader = zlib.decompressobj(wbits=47)
        else:
            reader = bz2.BZ2Decompressor() if data[:1] == b"B" else lzma.LZMADecompressor()
        while not reader.eof:
            try:
                piece = reader.decompress(data, MAX_LAYER)
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                return
            data = getattr(reader, "unconsumed_tail", b"")
            if not piece and not data and not reader.eof:
                return
            yield piece
        data = reader.unused_data


def kinds_in_pieces(pieces: Iterator[bytes]) -> frozenset[str]:
    """The kinds of secrets in data too large to be held at once."""
    kinds, rest = set(), b""
    for piece in pieces:
        rest += piece
        cut = len(rest.rstrip(JOINED))
        if not cut and len(rest) > MAX_LAYER:
            kinds.add("packed")
            cut = len(rest)
        kinds.update(*kinds_within(set(contents(rest[:cut]))).values())
        rest = rest[cut:]
    return frozenset(kinds.union(*kinds_within(set(contents(rest))).values()))


def contents(data: bytes) -> Iterator[Layer]:
    """The text of the data and of all compressed data in it, which may be compressed several times over."""
    seen, work = set(), [data]
    while work:
        data = work.pop()
        if data in seen:
            continue
        seen.add(data)
        yield data.decode("utf-8", "replace")
        done = 0
        while start := PACKED.search(data, done):
            pieces, plain = decompressed(data[start.start() :]), b""
            done = start.end()
            for piece in pieces:
                plain += piece
                if len(plain) > MAX_LAYER:
                    yield kinds_in_pieces(chain([plain], pieces))
                    break
            else:
                if plain:
                    work.append(plain)


def encoded(text: str) -> Iterator[tuple[int, int, Layer]]:
    """The span of every base64 run with each text that it encodes."""
    for match in BASE64.finditer(text):
        run = match[0].rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
        for start in range(4):
            part = run[start : len(run) - ((len(run) - start) % 4 == 1)]
            for layer in contents(base64.b64decode(part + "=" * (-len(part) % 4))):
                yield *match.span(), layer


def kinds_within(layers: set[Layer]) -> dict[Layer, set[str]]:
    """The kinds of secrets in each layer, with those in all further layers inside it."""
    kinds: dict[Layer, set[str]] = {}
    holders, work = defaultdict(list), list(layers)
    while work:
        layer = work.pop()
        if layer in kinds:
            continue
        if isinstance(layer, frozenset):
            kinds[layer] = set(layer)
            continue
        kinds[layer] = {kind for kind, _, _ in finds(layer)}
        inner = {text for _, _, text in encoded(layer)}
        if undone := without_escapes(layer):
            inner.add(undone[0])
        for text in inner:
            holders[text].append(layer)
        work += inner
    work = [layer for layer in kinds if kinds[layer]]
    while work:
        layer = work.pop()
        for holder in holders[layer]:
            if not kinds[layer] <= kinds[holder]:
                kinds[holder] |= kinds[layer]
                work.append(holder)
    return kinds


def scan(text: str | None) -> tuple[list[Span], list[Span]]:
    """The secrets in plain sight, and all secrets with those in inner layers, both in order."""
    layer = text or ""
    plain = list(finds(layer))
    found, runs, starts, ends = set(plain), list(encoded(layer)), None, None
    while undone := without_escapes(layer):
        layer, first, end = undone
        starts, ends = (first, end) if starts is None else (starts[first], ends[end - 1])
        found.update((kind, int(starts[first]), int(ends[last - 1])) for kind, first, last in finds(layer))
        runs += [(int(starts[first]), int(ends[last - 1]), inner) for first, last, inner in encoded(layer)]
    kinds = kinds_within({inner for _, _, inner in runs})
    found.update((kind, first, last) for first, last, inner in runs for kind in kinds[inner])
    in_order = lambda span: (span[1], ORDER[span[0]], span[2])
    return sorted(plain, key=in_order), sorted(found, key=in_order)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{first}:{last}" for kind, first, last in spans)

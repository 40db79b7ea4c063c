"""Decode nested encodings in a text, layer by layer, while tracking source offsets.

Layers are processed from a worklist, and each adds its nested layers to it. Compressed data is
decompressed as a stream and emitted in overlapping chunks, so memory use does not depend on the
decompressed size.
"""

from __future__ import annotations

import base64
import html
import re
import string
import unicodedata
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote, unquote_to_bytes

import xxhash
import zstandard

Span = tuple[int, int]

_ESCAPE = re.compile(
    r"""(?P<url>%[0-7][0-9a-fA-F]|%[c-fC-F][0-9a-fA-F](?:%[89abAB][0-9a-fA-F]){1,3})
      | [\\%]u(?P<hex4>[0-9a-fA-F]{4}) | \\x(?P<hex2>[0-9a-fA-F]{2})
      | \\U(?P<hex8>000[0-9a-fA-F]{5}) | \\u\{(?P<braced>[0-9a-fA-F]{1,5})\}
      | \\(?P<quoted>["'/\\])
      | (?P<entity>&(?:\#[0-9]{1,7}|\#[xX][0-9a-fA-F]{1,6}|amp|quot|apos|equals|colon|nbsp);)
      | (?P<invisible>[\u00ad\u200b-\u200d\u2060\ufeff])
      | (?P<lookalike>[\u00a0\u3000\uff01-\uff5e\U0001d400-\U0001d7ff])""",
    re.VERBOSE,
)
_ESCAPE_START = re.compile(
    r"[%\\&\u00a0\u00ad\u200b-\u200d\u2060\u3000\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]"
)

# Standard or URL-safe base64 of at least 12 bytes. Lines of 60 or more characters may wrap.
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
_NOT_TEXT = re.compile(r"[\x00-\x08\x0e-\x1f\ufffd]")
_PRINTABLE_RUN = re.compile(r"[\x20-\x7e]{12}")
_BASE64_BYTES = (string.ascii_letters + string.digits + "+/-_\r\n").encode()
_URL_TOKEN = re.compile(r"[\w.~%+/*!()'-]+", re.ASCII)

# Header bytes that identify a compressed stream.
_MAGIC_NUMBER = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<zstd>\x28\xb5\x2f\xfd)"
)

# Input bytes per decompression call, small enough to limit the output to a few megabytes.
_INFLATE_STEP = 64

# Decompressed data is scanned in overlapping chunks. The overlap grows to cover any trailing base64
# run, unless that run is too long to buffer.
CHUNK_BYTES = 1 << 20
OVERLAP_BYTES = 1 << 12
MAX_OVERLAP_BYTES = 1 << 25


@dataclass(frozen=True)
class OffsetMap:
    """Maps spans in a decoded layer to spans in the outer layer it was decoded from.

    `pieces` holds (start, end, outer start, outer end) for each range that decoding replaced; the
    text after each range was copied verbatim. With no pieces, the entire layer maps to `span` in
    the document.
    """

    span: Span
    encoding: str = ""
    outer: OffsetMap | None = None
    pieces: tuple[tuple[int, int, int, int], ...] = ()

    def encodings(self) -> list[str]:
        """Return the layer's chain of encodings, outermost first."""
        origin, names = self, []
        while origin.outer:
            names.append(origin.encoding)
            origin = origin.outer
        return names[::-1]

    def in_document(self, start: int, end: int) -> Span:
        """Map a span in this layer to its source span in the original document."""
        origin = self
        while origin.pieces:
            start = origin._source(start)[0]
            end = origin._source(end - 1)[1]
            origin = origin.outer
        return origin.span if origin.outer else (start, end)

    def is_decoded(self, start: int, end: int) -> bool:
        """Return whether a span is new in this layer: decoding changed it or its boundaries."""
        index = bisect_right(self.pieces, end, key=itemgetter(0)) - 1
        return not self.pieces or (index > 0 and self.pieces[index][1] >= start)

    def _source(self, position: int) -> Span:
        index = bisect_right(self.pieces, position, key=itemgetter(0)) - 1
        _, end, source_start, source_end = self.pieces[index]
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


class Layer(NamedTuple):
    """Decoded text and its mapping to source offsets."""

    text: str
    origin: OffsetMap


# A worklist entry: a layer, or an iterator that lazily yields more tasks.
type _Task = Layer | Iterator[_Task]


class Decoder:
    """Decodes one document repeatedly until no new layers are found.

    Content already decoded from the same span is skipped, which breaks cycles. Each span may
    produce `byte_limit` bytes in total, independently of other spans. A span that exceeds the
    limit, such as a decompression bomb, is recorded in `unfinished`.
    """

    def __init__(self, byte_limit: int | None = None):
        self.unfinished: set[Span] = set()
        self._allowance = byte_limit
        self._spent = Counter()
        self._seen = set()

    def layers(self, text: str) -> Iterator[Layer]:
        """Yield the original text and every layer that can be decoded from it."""
        worklist: list[_Task] = [Layer(text, OffsetMap((0, len(text))))]
        while worklist:
            if isinstance(task := worklist.pop(), Layer):
                yield task
                worklist += [*self._escaped_lines(task), *self._base64_blobs(task)]
            elif subtask := next(task, None):
                worklist += [task, subtask]

    def admits(self, content: bytes, span: Span) -> bool:
        """Count `content` against the span's byte limit; return whether it is new and allowed."""
        if self.is_exhausted(span):
            return False
        self._spent[span] += len(content)
        dedup_key = (xxhash.xxh3_128_digest(content), span)
        n_seen = len(self._seen)
        self._seen.add(dedup_key)
        return len(self._seen) > n_seen

    def is_exhausted(self, span: Span) -> bool:
        """Return whether a span with data left is over its limit, and if so mark it unfinished."""
        if (
            over_limit := self._allowance is not None
            and self._spent[span] > self._allowance
        ):
            self.unfinished.add(span)
        return over_limit

    def _escaped_lines(self, layer: Layer) -> Iterator[_Task]:
        """Yield each line containing URL or Unicode escapes, unescaped by one level."""
        (text, outer), end = layer, 0
        while candidate := _ESCAPE_START.search(text, end):
            start = text.rfind("\n", 0, candidate.start()) + 1
            end = text.find("\n", candidate.start())
            end = len(text) if end < 0 else end
            line = text[start:end]
            form_variant = _URL_TOKEN.sub(_plus_as_space, line) if "+" in line else line
            for variant in dict.fromkeys([line, form_variant]):
                decoded, encoding, pieces = _unescape_line(variant, start)
                if encoding and self.admits(
                    decoded.encode(), span := outer.in_document(start, end)
                ):
                    yield Layer(decoded, OffsetMap(span, encoding, outer, pieces))
            for token in (
                _URL_TOKEN.finditer(text, start, end) if "url" in encoding else ()
            ):
                for raw in map(
                    unquote_to_bytes, dict.fromkeys([token[0], _plus_as_space(token)])
                ):
                    if "%" in token[0] and (magic := _MAGIC_NUMBER.search(raw)):
                        origin = OffsetMap(
                            outer.in_document(*token.span()), "url", outer
                        )
                        yield _StreamDecoder(self, origin).close(raw[magic.start() :])

    def _base64_blobs(self, layer: Layer) -> Iterator[_Task]:
        for blob in _BASE64.finditer(layer.text):
            encoded = "".join(blob[0].split()).rstrip("=")
            is_word = encoded.isalpha() and (encoded[1:].islower() or encoded.isupper())
            if not is_word and layer.origin.is_decoded(*blob.span()):
                span = layer.origin.in_document(*blob.span())
                yield self._alignments(encoded, OffsetMap(span, "base64", layer.origin))

    def _alignments(self, encoded: str, origin: OffsetMap) -> Iterator[_Task]:
        """Try all four base64 alignments, since a path, word or other line may prefix the data."""
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            yield _StreamDecoder(self, origin).close(
                base64.urlsafe_b64decode(aligned + "==")
            )


class _StreamDecoder:
    """Incrementally decodes bytes as text, and decompresses from any magic number it finds."""

    def __init__(self, decoder: Decoder, origin: OffsetMap):
        self._decoder, self._origin = decoder, origin
        self._buffer = bytearray()
        self._n_repeated = 0
        self._position = 0
        self._inflater = self._inner = None

    def write(self, data: bytes) -> Iterator[_Task]:
        self._buffer += data
        if len(self._buffer) < max(CHUNK_BYTES, 2 * self._n_repeated):
            return
        yield from self._unwrap(chunk := bytes(self._buffer))
        base64_suffix_len = len(chunk) - len(chunk.rstrip(_BASE64_BYTES))
        if base64_suffix_len > MAX_OVERLAP_BYTES:
            self._decoder.unfinished.add(self._origin.span)
            base64_suffix_len = 0
        # Drop an even number of bytes to preserve UTF-16 alignment.
        n_consumed = max(len(chunk) - base64_suffix_len - OVERLAP_BYTES, 0) // 2 * 2
        del self._buffer[:n_consumed]
        self._n_repeated, self._position = (
            len(self._buffer),
            self._position - n_consumed,
        )

    def close(self, data: bytes = b"") -> Iterator[_Task]:
        yield from self._unwrap(bytes(self._buffer + data))
        if self._inner:
            yield self._inner.close()

    def _unwrap(self, chunk: bytes) -> Iterator[_Task]:
        is_new = chunk and self._decoder.admits(chunk, self._origin.span)
        if is_new and (text := _decode_text(chunk)):
            yield Layer(text, self._origin)
        if is_new or self._n_repeated:
            yield from self._inflate(chunk)
        self._position = max(self._position, len(chunk) - 3)

    def _inflate(self, chunk: bytes) -> Iterator[_Task]:
        retry_position = self._position
        span = self._origin.span
        while self._position < len(chunk):
            if not self._inflater:
                if not (magic := _MAGIC_NUMBER.search(chunk, self._position)):
                    return
                # Treat concatenated compressed members as a single stream.
                if not self._inner or magic.start() > self._position:
                    yield from [self._inner.close()] if self._inner else ()
                    self._inner = _StreamDecoder(
                        self._decoder, OffsetMap(span, magic.lastgroup, self._origin)
                    )
                self._inflater = _new_inflater(magic.lastgroup)
                self._position, retry_position = magic.start(), magic.start() + 1
            if self._decoder.is_exhausted(span):
                return
            compressed = chunk[self._position : self._position + _INFLATE_STEP]
            try:
                decompressed = self._inflater.decompress(compressed)
            except (zlib.error, zstandard.ZstdError):
                self._inflater, self._position = None, retry_position
                continue
            self._position += len(compressed) - len(self._inflater.unused_data)
            self._inflater = None if self._inflater.eof else self._inflater
            yield self._inner.write(decompressed)


def _new_inflater(kind: str):
    if kind == "zstd":
        return zstandard.ZstdDecompressor().decompressobj()
    return zlib.decompressobj(zlib.MAX_WBITS | 32)


def _plus_as_space(token: re.Match) -> str:
    """Replace `+` with a space in a percent-encoded token, as in URL-encoded form data."""
    return token[0].replace("+", " ") if "%" in token[0] else token[0]


def _unescape_line(line: str, offset: int) -> tuple[str, str, tuple]:
    """Return the unescaped text, encoding name and `OffsetMap` pieces of a line at `offset`."""
    parts = []
    pieces = [(0, 0, offset, offset)]
    encodings = set()
    n_consumed = 0
    for escape in _ESCAPE.finditer(line):
        if (decoded := _unescape(escape)) != escape[0]:
            start = pieces[-1][1] + escape.start() - n_consumed
            parts += [line[n_consumed : escape.start()], decoded]
            pieces.append(
                (
                    start,
                    start + len(decoded),
                    offset + escape.start(),
                    offset + escape.end(),
                )
            )
            encodings.add("url" if escape["url"] else "unicode")
            n_consumed = escape.end()
    return (
        "".join(parts) + line[n_consumed:],
        "+".join(sorted(encodings)),
        tuple(pieces),
    )


def _unescape(escape: re.Match) -> str:
    body = escape[escape.lastgroup]
    match escape.lastgroup:
        case "url":
            return unquote(body)
        case "quoted":
            return body
        case "entity":
            return html.unescape(body)
        case "invisible":
            return ""
        case "lookalike":
            return unicodedata.normalize("NFKC", body)
    code_point = int(body, 16)
    return "\ufffd" if 0xD800 <= code_point <= 0xDFFF else chr(code_point)


def _decode_text(raw: bytes) -> str:
    """Decode bytes as UTF-8 or UTF-16LE, returning an empty string if nothing is readable."""
    is_utf16 = (
        raw.startswith(b"\xff\xfe") or len(raw) > 1 and not raw[1::2].strip(b"\0")
    )
    text = raw.decode("utf-16-le" if is_utf16 else "utf-8", "replace")
    return text if not _NOT_TEXT.search(text) or _PRINTABLE_RUN.search(text) else ""

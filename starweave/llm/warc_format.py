"""Serialize and parse WARC 1.1 records of HTTP captures, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_CHUNK_BYTES = 16 << 10


def sha1_base32(content: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header section, including the terminating blank line."""
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its headers (keyed by lowercase name) and body."""
    header_section, _, body = message.partition(_BLANK_LINE)
    lines = header_section.decode(errors="replace").split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}, body


def pack_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and gzip one record, adding the content length and block digest headers."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    record = (
        format_headers("WARC/1.1", {**fields, **block_fields}) + block + _BLANK_LINE
    )
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def iter_records(stream: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield (offset, compressed length, fields, block) per record; raise `ValueError` if corrupt."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_CHUNK_BYTES)):
                raise ValueError(f"the archive ends within the record at byte {offset}")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ValueError(f"the record at byte {offset} is damaged") from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        record = b"".join(chunks)
        fields, body = parse_headers(record)
        content_length = int(fields.get("content-length", 0))
        if not record.startswith(b"WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(f"the gzip member at byte {offset} is not one WARC record")
        yield offset, length, fields, body[:content_length]
        offset += length

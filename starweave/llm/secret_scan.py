"""Detect credentials in texts, including escaped, base64-encoded and compressed content.

Documents are scanned within their input partition, without a shuffle. Results contain only
positions, never the secrets themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from starweave.llm.decoding import Decoder, Span
from starweave.llm.frames import select_texts
from starweave.llm.tasks import map_rows

# Secret kind -> (regex, capture group, minimum length of that group).
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

_SCHEMA = """doc_id long,
    secrets array<struct<kind: string, start: long, end: long, encodings: array<string>>>,
    unfinished array<struct<start: long, end: long>>"""

Secret = tuple[str, int, int, list[str]]


def scan_secrets(docs: DataFrame, bytes_per_span: int | None = 1 << 30) -> DataFrame:
    """List the secrets in each document; the list is empty for a null or empty text.

    Each secret has a `kind`, a `start` and an exclusive `end` as code point offsets in the document,
    and its enclosing `encodings`, outermost first and empty for plaintext. A secret inside base64
    is reported with the span of the whole encoded region. Secrets are sorted by start, then by
    kind, and deduplicated by span and kind.

    Texts of any length are scanned in full, and compressed layers in bounded memory. Only run time
    needs a limit, since a decompression bomb could take days to inflate. An encoded span that
    decodes to more than `bytes_per_span` is listed as `unfinished`, and secrets found in it so far
    are still reported. Pass None to disable this limit. A span is also `unfinished` if its
    decompressed data has a contiguous base64 run longer than `decoding.MAX_OVERLAP_BYTES`.
    """

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, *find_secrets(text, bytes_per_span)) for doc_id, text in rows)

    return map_rows(select_texts(docs), scan_partition, _SCHEMA)


def find_secrets(
    text: str, bytes_per_span: int | None = None
) -> tuple[list[Secret], list[Span]]:
    """Return the secrets in all decoded layers of a text, and the spans not fully scanned."""
    decoder = Decoder(bytes_per_span)
    secrets = {}
    plaintext_ends = {}
    for layer in decoder.layers(text):
        for kind, *span in _find_rule_matches(layer.text):
            (start, end), encodings = (
                layer.origin.in_document(*span),
                layer.origin.encodings(),
            )
            # Another decoding of a line may truncate a plaintext secret; skip such duplicates.
            if end > plaintext_ends.get((kind, start), start):
                # Compressors store short data verbatim, so prefer the most deeply nested match.
                key = start, list(RULES).index(kind), end
                if key not in secrets or len(encodings) > len(secrets[key][-1]):
                    secrets[key] = kind, start, end, encodings
            if not encodings:
                plaintext_ends[kind, start] = end
    return [secrets[key] for key in sorted(secrets)], sorted(decoder.unfinished)


def _find_rule_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in RULES.items():
        for match in re.finditer(pattern, text):
            if len(match[group]) >= min_length:
                yield kind, *match.span()

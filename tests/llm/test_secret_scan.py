"""All credentials in these tests are fake."""

import base64
import gzip
import random
import tracemalloc
import zlib
from itertools import product
from types import SimpleNamespace
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm import decoding
from starweave.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.corpus import (
    resolve_texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
)

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
ASSIGNMENT = 'password = "not-a-real-one'
GZIPPED_SECRET = gzip.compress(f"{ASSIGNMENT} and then some ".encode() * 5, mtime=32)
FRAGMENTS = [*"%\\&#;25u0dx8=\n ", "&#0;", "%C3", "\\ud800", "eJw", ACCESS_KEY]


def b64(raw, altchars=b"+/"):
    return base64.b64encode(raw, altchars).decode()


ENCODERS = {
    ("url",): lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    ("unicode",): lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    ("base64",): lambda text: b64(text.encode()),
    ("base64", "gzip"): lambda text: b64(gzip.compress(text.encode())),
    ("base64", "zlib"): lambda text: b64(zlib.compress(text.encode()), b"-_"),
    ("base64", "zstd", "gzip"): lambda text: b64(
        zstandard.compress(gzip.compress(text.encode()))
    ),
}


def find_secret_substrings(text):
    return [(kind, text[start:end]) for kind, start, end, _ in find_secrets(text)[0]]


def test_detects_plaintext_secrets_and_ignores_near_misses():
    text = f"😀 API_Key': 'abc123' token=short {ACCESS_KEY} {ACCESS_KEY[:-1]}"
    text += f" secret={'0f' * 12} {'a' * 23}"
    assert find_secret_substrings(text) == [
        ("assign", "API_Key': 'abc123"),
        ("access", ACCESS_KEY),
        ("assign", f"secret={'0f' * 12}"),
        ("hex", "0f" * 12),
    ]
    assert (
        find_secret_substrings(
            "to\u212aen=abcdefgh pa\u017fsword=abcdefgh secret=token: abcdefgh"
        )
        == []
    )


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(depth):
    for encoder_chain in product(ENCODERS, repeat=depth):
        encoded = ASSIGNMENT
        for encodings in reversed(encoder_chain):
            encoded = ENCODERS[encodings](encoded)
        expected = (
            "assign",
            5,
            5 + len(encoded),
            [name for names in encoder_chain for name in names],
        )
        assert expected in find_secrets(f"é\nin {encoded} out")[0]


@pytest.mark.parametrize(
    "disguised",
    [
        quote(quote(ASSIGNMENT)),
        ASSIGNMENT.replace('"', '\\"'),
        ASSIGNMENT.replace('"', "&quot;").replace("=", "&#x3d;"),
        ASSIGNMENT.replace("ss", "s\u200bs").replace("p", "\uff50"),
        b64(ASSIGNMENT.encode("utf-16-le")),
        base64.encodebytes(f"{'.' * 50} {ASSIGNMENT}".encode()).decode().strip(),
        "path/" + b64(f"..... {ASSIGNMENT}".encode()),
        b64(
            gzip.compress(ASSIGNMENT[:5].encode())
            + gzip.compress(ASSIGNMENT[5:].encode())[:-6]
        ),
        "-" * 72 + "\n" + b64(GZIPPED_SECRET),
        b64(b"some other line of data " * 3) + "\n" + b64(GZIPPED_SECRET),
        "org/download/v2/" + b64(GZIPPED_SECRET),
        quote_plus(ASSIGNMENT),
        quote(GZIPPED_SECRET),
        quote_plus(GZIPPED_SECRET),
    ],
)
def test_span_covers_obfuscated_secret(disguised):
    assert find_secret_substrings(f"50%25 off &amp; {disguised} %41") == [
        ("assign", disguised)
    ]


def test_plaintext_secret_next_to_escape_is_reported_once():
    assert find_secrets(f"%20 {ACCESS_KEY}")[0] == [("access", 4, 24, [])]


def test_plus_in_plaintext_secret_does_not_duplicate_span():
    assert find_secret_substrings("token=abcdefg+hij%20") == [
        ("assign", "token=abcdefg+hij")
    ]


def test_large_layer_is_fully_scanned_in_bounded_memory():
    blob = b64(
        gzip.compress(f"{ASSIGNMENT}\n{'no secret. ' * 3_200_000}{ACCESS_KEY}".encode())
    )
    tracemalloc.start()
    secrets, unfinished = find_secrets(blob)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [kind for kind, *_, encodings in secrets if encodings] == [
        "assign",
        "access",
    ]
    assert peak < 12 << 20 and not unfinished


@pytest.mark.parametrize("n_before", range(0, 2000, 130))
def test_detects_secrets_and_nested_layers_across_chunk_boundaries(
    monkeypatch, n_before
):
    monkeypatch.setattr(decoding, "CHUNK_BYTES", 256)
    monkeypatch.setattr(decoding, "OVERLAP_BYTES", 40)
    noise = "".join(random.Random(n_before).choices("ghijklmnop .,", k=2000))
    inner = b64(zlib.compress(f"{noise} {ASSIGNMENT}".encode()))
    content = f"{noise[:n_before]} {ACCESS_KEY} {inner} {noise}".encode()
    blob = b64(gzip.compress(gzip.compress(content)))
    assert find_secret_substrings(blob) == [("assign", blob), ("access", blob)]


def test_decompression_bomb_exhausts_only_its_own_byte_budget():
    bomb = b64(zstandard.compress(ACCESS_KEY.encode() + b" a" * 10**7))
    small_blob = b64(GZIPPED_SECRET)
    secrets, unfinished = find_secrets(f"{bomb} {small_blob}", bytes_per_span=1 << 20)
    assert [secret[:2] for secret in secrets] == [
        ("access", 0),
        ("assign", len(bomb) + 1),
    ]
    assert unfinished == [(0, len(bomb))]


def test_layer_that_decodes_to_itself_is_visited_once(monkeypatch):
    identity_inflater = SimpleNamespace(decompress=bytes, unused_data=b"", eof=False)
    monkeypatch.setattr(decoding, "_new_inflater", lambda kind: identity_inflater)
    layers = decoding.Decoder().layers(b64(b"\x1f\x8b\x08 this stands for a quine"))
    assert [layer.origin.encodings() for layer in layers] == [[], ["base64"]]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_spans_stay_in_bounds_for_malformed_input(fragments):
    text = "".join(fragments)
    assert all(
        0 <= start < end <= len(text) for _, start, end, _ in find_secrets(text)[0]
    )


def test_scan_returns_findings_list_for_every_document(spark):
    rows = [
        "x " * 200_000 + ACCESS_KEY,
        b64(ACCESS_KEY.encode()),
        *make_edge_case_rows(),
    ]
    result = collect_by_id(scan_secrets(make_documents_df(spark, rows)))
    expected = {
        0: [("access", 400_000, 400_020, [])],
        1: [("access", 0, 28, ["base64"])],
    }
    assert result == {
        doc_id: (doc_id, expected.get(doc_id, []), [])
        for doc_id in resolve_texts_by_id(rows)
    }

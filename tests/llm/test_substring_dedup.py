import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm.burrows_wheeler import (
    bounded_lcp_array,
    find_first_occurrences,
    suffix_array,
)
from starweave.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    resolve_texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes)


def brute_force_dedup(rows, length):
    """Compute the expected output by removing every `length`-byte window that occurred earlier."""
    seen, expected = set(), {}
    for doc_id, text in resolve_texts_by_id(rows).items():
        raw = text.encode()
        duplicate_mask = np.zeros(len(raw), bool)
        for start in range(len(raw) - length + 1):
            if raw[start : start + length] in seen:
                duplicate_mask[start : start + length] = True
            seen.add(raw[start : start + length])
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        deduplicated = np.frombuffer(raw, np.uint8)[~duplicate_mask].tobytes()
        expected[doc_id] = (
            doc_id,
            len(raw),
            list(map(tuple, spans.tolist())),
            deduplicated,
        )
    return expected


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 12))
def test_suffix_and_bounded_lcp_arrays_match_brute_force(raw, limit):
    text = np.array([*(byte + 1 for byte in raw), 0])
    suffixes = sorted(text[start:].tolist() for start in range(len(text)))
    suffix_starts = suffix_array(text)
    assert [text[start:].tolist() for start in suffix_starts] == suffixes
    full_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    bounded_lcp = bounded_lcp_array(text[suffix_starts - 1], limit)
    assert bounded_lcp.tolist() == [min(length, limit) for length in full_lcp]


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=6), st.integers(1, 8))
def test_finds_first_occurrence_of_each_substring_in_shard(segments, length):
    first_occurrences = {}
    for segment_idx, segment in enumerate(segments):
        for start in range(len(segment) - length + 1):
            first_occurrences.setdefault(
                segment[start : start + length], (segment_idx, start)
            )
    runs = zip(*find_first_occurrences(segments, length), strict=True)
    actual = [
        (segment_idx, start + offset)
        for segment_idx, start, count in runs
        for offset in range(count)
    ]
    assert actual == sorted(first_occurrences.values())


@pytest.mark.parametrize(
    ("length", "anchor_bytes"), [(100, 1 << 19), (100, 150), (7, 1 << 19)]
)
def test_deduplication_matches_brute_force(spark, length, anchor_bytes):
    passage = prose("passage", 200).encode("ascii", "ignore").decode()
    rows = [passage, f"<{passage[:99]}>", f"<{passage[200:300]}>"]
    rows += [passage[:100] + passage[500:600]]
    rows += [
        f"{prose(n, 20)} {passage[n : 90 + 3 * n]} {prose(-n, 9)}" for n in range(40)
    ]
    rows += [
        "ab" * 700,
        "ba" * 51,
        f"{prose('again', 30)} / {prose('again', 30)}",
        *[passage] * 50,
    ]
    rows += [prose("ends", 30) + "é", prose("ends", 30) + "è"]
    rows += [prose("cut", 12), prose("cut", 40)[90:]]
    rows += make_edge_case_rows()
    result = collect_by_id(
        remove_repeated_substrings(make_documents_df(spark, rows), length, anchor_bytes)
    )
    assert result == brute_force_dedup(rows, length)
    if length == 100:
        assert [result[doc_id].removed for doc_id in range(4)] == [
            [],
            [],
            [(1, 101)],
            [(0, 200)],
        ]

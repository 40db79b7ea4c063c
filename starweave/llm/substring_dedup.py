"""Exact substring deduplication with a sharded suffix index, keeping first occurrences.

A window is the `min_length` bytes starting at a given position. Its anchor (minimizer) is the
minimum hash of its substrings of a shorter, fixed length, so equal windows have equal anchors
regardless of position. Adjacent windows usually share an anchor, and together form a segment.

1. Count anchors. A segment whose anchor occurs once has no duplicates and is excluded from the
   index; only its hashes and positions are shuffled.
2. Partition the remaining segments into shards by anchor. Identical segments are deduplicated,
   keeping the earliest position. Skewed anchors are split again using longer anchors, up to the
   whole window, to keep shards small.
3. Build each shard's Burrows-Wheeler transform and expand intervals up to `min_length` to find the
   first occurrence of each distinct window; see `burrows_wheeler`. As in step 1, a segment whose
   anchor now occurs only once needs no comparison.
4. Remove the bytes covered by all other windows from each document.

Hashes only determine what is indexed together. Collisions add work but never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    inline,
    length,
    lit,
    sort_array,
    struct,
)

from starweave.llm.burrows_wheeler import find_first_occurrences
from starweave.llm.frames import (
    Workspace,
    prefiltered_left_join,
    prefiltered_join,
    split_by_bitmap,
    select_texts,
    union_all,
    workspace,
)
from starweave.llm.shingles import run_start_mask
from starweave.llm.tasks import map_groups, map_rows
from starweave.operators.joins import shuffle_join
from starweave.sources.storage import materialize

# Anchor lengths to try in order, as fractions of the window length.
ANCHOR_FRACTIONS = (0.32, 0.68, 0.92, 1.0)
MAX_SEGMENT_WINDOWS = 256
SHARD_BYTES = 128 << 10

# Sentinel stop position for a run of windows that extends to the end of its document.
_END = 2**31 - 1
_RUN_SCHEMA = "doc_id long, start int, stop int"
_SEGMENT_SCHEMA = "anchor long, doc_id long, start int, segment binary, places int"
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 100, max_bytes_per_anchor: int = 512 << 10
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_length`-byte substring that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document,
    overlapping or not. Substrings never span documents and are matched against the original input.
    Nothing is removed from null, empty or short texts. An anchor with more than
    `max_bytes_per_anchor` of segments is split again, which does not affect the result. A very long
    text is read in full, and its segments are distributed across many shards.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans (`start`, exclusive `end`, in bytes),
    and the remaining bytes in `kept`, which is binary because a removal may split a character.
    """
    texts = select_texts(docs).withColumn("text", col("text").cast("binary"))
    anchor_lengths = [ceil(fraction * min_length) for fraction in ANCHOR_FRACTIONS]
    with workspace(docs.sparkSession) as ws:
        unique_runs = _runs_with_unique_anchor(texts, min_length, anchor_lengths[0])
        candidates = ws.store(_find_uncovered_docs(texts.select("doc_id"), unique_runs))
        chunks = prefiltered_join(candidates, texts).select(
            "doc_id", lit(0), "text", "starts", "stops"
        )
        shards = _partition_segments(
            ws, chunks, min_length, anchor_lengths, max_bytes_per_anchor
        )
        known_unique_runs = candidates.select(
            "doc_id", inline(arrays_zip("starts", "stops"))
        )
        first_runs = ws.store(_first_occurrence_runs(shards, min_length)).union(
            known_unique_runs
        )
        docs_with_repeats = materialize(
            _find_uncovered_docs(candidates.select("doc_id"), first_runs)
        )
    return _remove_repeats(
        prefiltered_left_join(
            texts, docs_with_repeats.withColumn("repeats", lit(True))
        ),
        min_length,
    )


def segment_by_anchor(
    raw: bytes, min_length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Split a text's windows into runs that share an anchor. Requires at least one window.

    Returns each run's anchor, start, stop and number of anchor occurrences.
    """
    hashes = np.frombuffer(raw, np.uint8).astype(np.uint64) * _ODD_MULTIPLIER
    width = 1
    while step := min(width, anchor_length - width):
        width += step
        hashes = hashes[:-step] * pow(_ODD_MULTIPLIER, width, 1 << 64) + hashes[step:]
    anchors, width = hashes, 1
    while step := min(width, min_length - anchor_length + 1 - width):
        width += step
        anchors = np.minimum(anchors[:-step], anchors[step:])

    is_run_start = run_start_mask(anchors)
    bounds = np.append(np.flatnonzero(is_run_start), len(anchors))
    for i in np.flatnonzero(bounds[1:] - bounds[:-1] > MAX_SEGMENT_WINDOWS):
        is_run_start[bounds[i] : bounds[i + 1] : MAX_SEGMENT_WINDOWS] = True
    bounds = np.append(np.flatnonzero(is_run_start), len(anchors))
    cum_counts = np.flatnonzero(
        is_run_start | (hashes[width - 1 :] == anchors)
    ).searchsorted(bounds)
    return (
        anchors[bounds[:-1]].view(np.int64),
        bounds[:-1],
        bounds[1:],
        cum_counts[1:] - cum_counts[:-1],
    )


def _runs_with_unique_anchor(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    def extract_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, raw in rows:
            if len(raw) >= min_length:
                anchors, starts, stops, anchor_counts = segment_by_anchor(
                    raw, min_length, anchor_length
                )
                yield doc_id, anchors, starts, np.append(
                    stops[:-1], _END
                ), anchor_counts

    columns = ("anchor", "start", "stop", "places")
    schema = ", ".join(["doc_id long", *(f"{name} array<long>" for name in columns)])
    return (
        map_rows(texts, extract_runs, schema)
        .select("doc_id", inline(arrays_zip(*columns)))
        .groupBy("anchor")
        .agg(
            F.sum("places").alias("places"),
            *(F.min(name).alias(name) for name in ("doc_id", "start", "stop")),
        )
        .filter("places = 1")
    )


def _find_uncovered_docs(ids: DataFrame, runs: DataFrame) -> DataFrame:
    """Return documents not fully covered by the disjoint `runs`, with adjacent runs merged."""
    starts = collect_list("start")
    stops = collect_list("stop")
    merged_runs = (
        runs.select("doc_id", "start", "stop")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            sort_array(array_except(starts, stops)).alias("starts"),
            sort_array(array_except(stops, starts)).alias("stops"),
        )
    )
    return shuffle_join(ids, merged_runs, "doc_id", "left").filter(
        f"starts IS NULL OR starts[0] > 0 OR stops[0] < {_END}"
    )


def _gaps(
    starts: Sequence[int] | None, stops: Sequence[int] | None, size: int
) -> Iterator[tuple]:
    """Return the intervals of [0, `size`) that the given sorted runs do not cover."""
    gaps = zip([0, *(stops or ())], [*(starts or ()), size], strict=True)
    return ((start, stop) for start, stop in gaps if start < stop)


def _partition_segments(
    ws: Workspace,
    chunks: DataFrame,
    min_length: int,
    anchor_lengths: Sequence[int],
    max_bytes_per_anchor: int,
) -> DataFrame:
    """Return the distinct segments of all candidate windows, splitting skewed anchors further."""
    finalized = []
    for anchor_length in anchor_lengths:
        segments = ws.store(_distinct_segments(chunks, min_length, anchor_length))
        bytes_per_anchor = segments.groupBy("anchor").agg(
            F.sum("n_bytes").alias("n_bytes")
        )
        skewed_anchors = ws.store(
            bytes_per_anchor.filter(col("n_bytes") > max_bytes_per_anchor)
        )
        if anchor_length == min_length or skewed_anchors.isEmpty():
            break
        to_split, non_skewed = split_by_bitmap(segments, skewed_anchors, "anchor")
        finalized.append(non_skewed)
        null_runs = [
            lit(None).cast("array<long>").alias(name) for name in ("starts", "stops")
        ]
        chunks = to_split.select("doc_id", "start", "segment", *null_runs)
    return union_all([*finalized, segments]).drop("n_bytes")


def _distinct_segments(
    chunks: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Split (doc_id, offset, bytes, starts and stops of runs to skip) into distinct segments."""

    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, offset, raw, *skipped_runs in rows:
            for gap_start, gap_stop in _gaps(*skipped_runs, len(raw) - min_length + 1):
                gap_bytes = raw[gap_start : gap_stop + min_length - 1]
                columns = (
                    arr.tolist()
                    for arr in segment_by_anchor(gap_bytes, min_length, anchor_length)
                )
                for anchor, start, stop, anchor_count in zip(*columns):
                    segment = gap_bytes[start : stop + min_length - 1]
                    yield anchor, doc_id, offset + gap_start + start, segment, anchor_count

    return (
        map_rows(chunks, extract_segments, _SEGMENT_SCHEMA)
        .groupBy("anchor", "segment", "places")
        .agg(F.min(struct("doc_id", "start")).alias("earliest"))
        .select(
            "anchor",
            "earliest.*",
            "segment",
            "places",
            length("segment").alias("n_bytes"),
        )
    )


def _first_occurrence_runs(segments: DataFrame, min_length: int) -> DataFrame:
    """Return the runs of windows that are first occurrences."""

    def index_partition(anchor_groups: Iterator[list[tuple]]) -> Iterator[tuple]:
        shard, size = [], 0
        for rows in anchor_groups:
            for _, doc_id, start, segment, anchor_count in rows:
                if len(rows) == anchor_count == 1:
                    yield doc_id, start, start + len(segment) - min_length + 1
                else:
                    shard.append((doc_id, start, segment))
                    size += len(segment)
            if size >= SHARD_BYTES:
                yield from _first_occurrence_runs_in_shard(shard, min_length)
                shard, size = [], 0
        if shard:
            yield from _first_occurrence_runs_in_shard(shard, min_length)

    return map_groups(segments, index_partition, _RUN_SCHEMA)


def _first_occurrence_runs_in_shard(
    shard: list[tuple], min_length: int
) -> Iterator[tuple]:
    doc_ids, starts, segments = zip(*sorted(shard))
    runs = find_first_occurrences(segments, min_length)
    for segment_idx, offset, count in zip(*(column.tolist() for column in runs)):
        yield doc_ids[segment_idx], starts[segment_idx] + offset, starts[
            segment_idx
        ] + offset + count


def _remove_repeats(texts: DataFrame, min_length: int) -> DataFrame:
    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, raw, has_repeats, *first_runs in rows:
            starts, ends = [], []
            for gap_start, gap_stop in (
                _gaps(*first_runs, len(raw) - min_length + 1) if has_repeats else ()
            ):
                if ends and gap_start <= ends[-1]:
                    ends.pop()
                else:
                    starts.append(gap_start)
                ends.append(gap_stop + min_length - 1)
            deduplicated = b"".join(
                raw[start:end] for start, end in _gaps(starts, ends, len(raw))
            )
            yield doc_id, len(raw), list(zip(starts, ends, strict=True)), deduplicated

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_rows(
        texts.select("doc_id", "text", "repeats", "starts", "stops"),
        remove_spans,
        schema,
    )

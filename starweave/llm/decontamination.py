"""Detect benchmark items in documents with a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is very low for a short item in a long document. As in
LSH Ensemble (Zhu et al., 2016), documents and items are therefore partitioned by size. For each
pair of partitions, the containment threshold is converted to a minimum Jaccard similarity. This
determines the signature length needed for a contained item to collide with the document at the
target recall. Signatures use one-permutation hashing, so their cost does not depend on their
length. Every candidate is then verified against the full shingle sets.

The benchmark is searched in blocks of bounded size. Each block is broadcast and the corpus is
scanned without a shuffle, so frequent passages and large duplicate groups cause no skew.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from math import ceil, log, log1p, log2

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from starweave.llm.frames import select_texts, union_all
from starweave.llm.shingles import (
    intersection_size,
    shingle_set_from_hashes,
    run_start_mask,
    hash_words,
)
from starweave.llm.tasks import map_rows
from starweave.operators.joins import shuffle_join
from starweave.sources.storage import materialize

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_ITEM_OVERHEAD_BYTES = 64
_MATCH_SCHEMA = "doc_id long, item_id long, containment double"


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds documents that contain at least a `threshold` fraction of an item's word shingles.

    Matching ignores case and ASCII punctuation. An item with fewer than `shingle_words` words forms
    a single shingle; items with no words or a null id never match. `recall` is the minimum
    probability of finding an item exactly at the threshold, and the probability rises quickly above
    it. About `block_bytes` of the benchmark are broadcast at a time. Very long documents are
    processed in full and get longer signatures, so the recall guarantee still holds.
    """

    threshold: float = 0.5
    shingle_words: int = 5
    recall: float = 0.999
    block_bytes: int = 4 << 20

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return (`doc_id`, `item_id`, `containment`) matches for `items` (`item_id`, `text`).

        Items are deduplicated. Different texts with the same id are searched separately.
        """
        texts = select_texts(docs)
        items = items.select(col("item_id").cast("long"), "text").dropna().distinct()
        total_bytes = items.agg(
            F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)
        ).first()[0]
        n_blocks = ceil((total_bytes or 1) / self.block_bytes)
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        return union_all(
            self._search(texts, items.filter(block_id == i)) for i in range(n_blocks)
        )

    def flag(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return each document's `contaminated` flag, sorted `item_ids` and maximum `containment`.

        Clean documents, including empty ones, have no items and a containment of 0.
        """
        doc_matches = self.matches(docs, items).groupBy("doc_id")
        doc_matches = doc_matches.agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
        doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
        return shuffle_join(doc_ids, doc_matches, "doc_id", "left").select(
            "doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
            coalesce("containment", lit(0.0)).alias("containment"),
        )

    def signature_bits(self, item_partition: int, doc_partition: int) -> int:
        """Return log2 of the signature length for a pair of size partitions.

        Partition p holds the shingle sets with sizes in [2 ** (p - 1), 2 ** p).
        """
        min_item_size = 2 ** (item_partition - 1)
        max_doc_size = 2**doc_partition
        min_overlap = min(self.threshold * min_item_size, max_doc_size - 1)
        min_jaccard = min_overlap / (min_item_size + max_doc_size - min_overlap)
        return max(1, ceil(log2(log(1 - self.recall) / log1p(-min_jaccard))))

    def _search(self, texts: DataFrame, block: DataFrame) -> DataFrame:
        broadcast_items = texts.sparkSession.sparkContext.broadcast(
            list(map(tuple, block.collect()))
        )

        def search(rows: Iterator[tuple]) -> Iterator[tuple]:
            index = _ItemIndex(self, broadcast_items.value)
            return (
                (doc_id, *match)
                for doc_id, text in rows
                for match in index.contained(text)
            )

        matches = materialize(map_rows(texts, search, _MATCH_SCHEMA))
        broadcast_items.destroy()
        return matches


class _ItemIndex:
    """A search index over one block of items, partitioned by shingle width and set size."""

    def __init__(self, search: ContainmentSearch, items: Iterable[tuple[int, str]]):
        self._threshold = search.threshold
        self._signature_bits = cache(search.signature_bits)
        grouped = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            if len(word_hashes := _tokenize_and_hash(text)):
                width = min(len(word_hashes), search.shingle_words)
                shingles = shingle_set_from_hashes(word_hashes, width)
                grouped[width][len(shingles).bit_length()].append((item_id, shingles))
        self._partitions = {
            width: {
                partition_id: _Partition(members)
                for partition_id, members in by_size.items()
            }
            for width, by_size in grouped.items()
        }

    def contained(self, text: str) -> Iterator[tuple[int, float]]:
        """Yield (item id, containment) for each item found in the document."""
        if not len(word_hashes := _tokenize_and_hash(text)):
            return
        for width, partitions in self._partitions.items():
            shingles = shingle_set_from_hashes(word_hashes, width)
            for partition_id, partition in partitions.items():
                bits = self._signature_bits(partition_id, len(shingles).bit_length())
                for item_id, item in partition.candidates(
                    _minhash_signature(shingles, bits)
                ):
                    containment = intersection_size(item, shingles) / len(item)
                    if containment >= self._threshold:
                        yield item_id, containment


class _Partition:
    """An inverted index from shingle hash to items, for items of similar size."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        hashes = np.concatenate([shingles for _, shingles in items])
        item_indices = np.repeat(
            np.arange(len(items)), [len(shingles) for _, shingles in items]
        )
        order = hashes.argsort()
        self._items = items
        self._hashes = hashes[order]
        self._owners = item_indices[order]

    def candidates(self, signature: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Return the items that contain at least one hash from the document's signature."""
        starts = self._hashes.searchsorted(signature)
        is_match = self._hashes.take(starts, mode="clip") == signature
        if not is_match.any():
            return []
        ranges = zip(
            starts[is_match], self._hashes.searchsorted(signature[is_match], "right")
        )
        item_indices = np.unique(
            np.concatenate([self._owners[start:end] for start, end in ranges])
        )
        return [self._items[i] for i in item_indices]


def _minhash_signature(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Return the one-permutation MinHash of a sorted set: the minimum in each of 2 ** bits bins."""
    return shingles[run_start_mask(shingles >> (64 - bits))]


def _tokenize_and_hash(text: str) -> np.ndarray:
    return hash_words(text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split())

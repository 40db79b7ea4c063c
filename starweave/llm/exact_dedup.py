"""Exact deduplication using a tree merge of sorted digest runs, in pure Spark SQL.

Texts are read once and never shuffled. Their digests are distributed across runs. A single exchange
co-partitions and sorts all runs by digest, so runs are merged partition by partition and even the
final merge is distributed. Each round merges the runs whose ids differ only in the next
base-`radix` digit, as in a binomial tree. A merge is a chain of sort-merge joins that preserves
partitioning and sort order for the next round. A run holds one entry per text, with its best
document and its count, so a merge sees at most `radix` entries per text regardless of the number of
duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from starweave.llm.frames import select_texts
from starweave.operators.joins import shuffle_join, ready_to_join, salted_join
from starweave.sources.storage import materialize

WHITESPACE = " \t\n\x0b\x0c\r"

# Runs are sorted by the 64-bit digest. To guard against hash collisions, entries are merged only if
# their SHA-256 and length also match.
_DEDUP_KEYS = ["digest", "sha256", "n_bytes"]


def find_exact_duplicates(
    docs: DataFrame, radix: int = 4, rounds: int = 2
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the document with the most code points, breaking ties by smallest id. Null,
    empty and blank texts form one group. The initial number of runs, `radix ** rounds`, does not
    affect the result. Texts of any length are hashed in full on the map side.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the normalized text).
    """
    digests = materialize(_compute_digests(select_texts(docs)))
    groups = merge_tree(digests, radix, rounds).select(
        "sha256", "n_bytes", col("best.doc_id").alias("keep_id"), "group_size"
    )
    return salted_join(
        digests, groups, ["sha256", "n_bytes"], "inner", "doc_id"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def merge_tree(digests: DataFrame, radix: int, rounds: int) -> DataFrame:
    """Merge all runs and return the `best` document and `group_size` for each distinct text."""
    run_id = pmod(F.hash("doc_id"), lit(radix**rounds)).alias("run")
    entries = digests.groupBy(*_DEDUP_KEYS, run_id).agg(
        F.min("best").alias("best"), count("*").alias("group_size")
    )
    previous_run = lag("run", default=-1).over(
        Window.partitionBy(_DEDUP_KEYS).orderBy("run")
    )
    with ready_to_join(
        entries.withColumn("earlier_run", previous_run), *_DEDUP_KEYS
    ) as leaves:
        runs = {i: leaves.filter(col("run") == i) for i in range(radix**rounds)}
        for stride in (radix**level for level in range(rounds)):
            merge_groups = (
                range(i, i + radix * stride, stride) for i in list(runs)[::radix]
            )
            runs = {
                ids.start: _join_runs(_distinct_texts(leaves, ids), map(runs.get, ids))
                for ids in merge_groups
            }
        return materialize(runs[0])


def _distinct_texts(leaves: DataFrame, run_ids: range) -> DataFrame:
    """Return the sorted, distinct keys in a range of leaf runs by keeping first occurrences."""
    in_range = col("run").between(run_ids.start, run_ids.stop - 1)
    return leaves.filter(in_range & (col("earlier_run") < run_ids.start)).select(
        _DEDUP_KEYS
    )


def _join_runs(keys_df: DataFrame, runs: Iterable[DataFrame]) -> DataFrame:
    """Merge runs by left-joining each to `keys_df`. Full outer joins would lose the sort order."""
    best_cols, sizes = [], []
    for i, run in enumerate(runs):
        aliased_run = run.selectExpr(
            *_DEDUP_KEYS, f"best AS best_{i}", f"group_size AS size_{i}"
        )
        keys_df = shuffle_join(keys_df, aliased_run, _DEDUP_KEYS, "left")
        best_cols.append(f"best_{i}")
        sizes.append(coalesce(f"size_{i}", lit(0)))
    return keys_df.select(
        *_DEDUP_KEYS, least(*best_cols).alias("best"), sum(sizes).alias("group_size")
    )


def _compute_digests(texts: DataFrame) -> DataFrame:
    normalized = reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, col("text")
    )
    sort_key = struct((-length("text")).alias("shortness"), "doc_id")
    return texts.select(
        "doc_id", sort_key.alias("best"), normalized.alias("bare")
    ).select(
        "doc_id",
        "best",
        xxhash64("bare").alias("digest"),
        unhex(sha2("bare", 256)).alias("sha256"),
        octet_length("bare").alias("n_bytes"),
    )

"""Filtering, sampling, shuffling and deduplicating ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    explode,
    lit,
    max_by,
    sequence,
    shiftright,
    some,
    struct,
    when,
)

from starweave.domain import LEARNING_SPLITS, PROBE, RATED_SPLITS
from starweave.functions.draws import random_rank
from starweave.functions.ratings import in_splits, is_rated
from starweave.functions.timeline import is_valid_day
from starweave.operators.ordering import with_row_numbers
from starweave.sources.storage import materialize

MAX_HOLDOUT_ROWS = 100_000
_HISTOGRAM_BITS = 12


def filter_splits(ratings: DataFrame, splits: Sequence[int]) -> DataFrame:
    """Return all rows in the given splits."""
    return ratings.filter(in_splits(splits))


def rated_rows(
    ratings: DataFrame, splits: Sequence[int] = LEARNING_SPLITS
) -> DataFrame:
    """Return the rows in the given splits whose rating is within the valid range."""
    return ratings.filter(in_splits(splits) & is_rated())


def dated_rows(
    ratings: DataFrame, splits: Sequence[int] = LEARNING_SPLITS
) -> DataFrame:
    """Return the `rated_rows` that also have a valid day, as time-aware processing requires."""
    return rated_rows(ratings, splits).filter(is_valid_day())


def rated_pairs(
    ratings: DataFrame, splits: Sequence[int] = LEARNING_SPLITS
) -> DataFrame:
    """Materialize `rated_rows` deduplicated by user and movie, keeping the highest `row_id`."""
    pairs = rated_rows(ratings, splits).groupBy("user_id", "movie_id")
    return materialize(
        pairs.agg(
            F.max("row_id").alias("row_id"), max_by("rating", "row_id").alias("rating")
        )
    )


def exact_sample_condition(
    df: DataFrame, size: int, seed: int, key_col: str = "row_id"
) -> Column:
    """Build a filter condition that selects a uniform random sample of exactly `size` rows.

    The sample consists of the rows with the smallest random ranks. The cutoff rank is found with
    successive 4096-bucket histograms, which avoids a full sort or a join.
    """
    if size <= 0:
        return lit(False)
    rank = random_rank(seed, key_col)
    candidates = df.select(rank.alias("rank"), key_col)
    remaining = size
    for shift in range(64 - _HISTOGRAM_BITS, 0, -_HISTOGRAM_BITS):
        prefix = shiftright("rank", shift)
        for bucket, count in sorted(candidates.groupBy(prefix).count().collect()):
            if remaining <= count:
                candidates = candidates.filter(prefix == bucket)
                break
            remaining -= count
        else:
            raise ValueError(f"cannot draw {size} rows from {size - remaining}")
        if count <= 2**_HISTOGRAM_BITS:
            break
    cutoff_rank, cutoff_key = candidates.orderBy("rank", key_col).take(remaining)[-1]
    return (rank < cutoff_rank) | ((rank == cutoff_rank) & (col(key_col) <= cutoff_key))


def resplit_holdout(ratings: DataFrame, seed: int) -> DataFrame:
    """Return non-qual rows with a `set_name`: `real_probe` for a small sample, else `real_train`.

    Only 10% of the probe split, capped at 100,000 rows, is held out, leaving the rest for training.
    """
    probe = filter_splits(ratings, [PROBE])
    is_sampled = exact_sample_condition(
        probe, min(MAX_HOLDOUT_ROWS, probe.count() // 10), seed
    )
    set_name = when(in_splits([PROBE]) & is_sampled, "real_probe").otherwise(
        "real_train"
    )
    return filter_splits(ratings, RATED_SPLITS).withColumn("set_name", set_name)


def assign_shuffled_batches(
    df: DataFrame, n_epochs: int, batch_size: int, seed: int
) -> DataFrame:
    """Assign each `row_id` a shuffled position (`seq_no`) and a `batch_no` per 1-based `epoch`."""
    ranked = df.select(
        explode(sequence(lit(1), lit(n_epochs))).alias("epoch"), "row_id"
    ).withColumn("rank", random_rank(seed, "epoch", "row_id"))
    return with_row_numbers(ranked, ["epoch"], ["rank", "row_id"], first=0).selectExpr(
        "epoch", "row_id", "seq_no", f"seq_no DIV {batch_size} AS batch_no"
    )


def upsert_latest_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie across both inputs, with the upsert `outcome`.

    The latest day takes precedence; ties prefer incoming rows, then the highest `row_id`. The merge
    is a single aggregation, so pairs with many versions are reduced before the shuffle.
    """
    columns = [
        "user_id",
        "movie_id",
        "int(day_no) AS day_no",
        "int(rating) AS rating",
        "row_id",
    ]
    versions = existing.selectExpr(*columns, "false AS is_new").unionByName(
        incoming.selectExpr(*columns, "true AS is_new")
    )
    pairs = versions.groupBy("user_id", "movie_id").agg(
        F.max(struct("day_no", "is_new", "row_id", "rating")).alias("winner"),
        every("is_new").alias("only_new"),
        some("is_new").alias("any_new"),
    )
    outcome = (
        when(col("only_new"), "inserted")
        .when(~col("any_new"), "kept")
        .when(col("winner.is_new"), "updated")
        .otherwise("stale")
    )
    return pairs.select(
        "user_id",
        "movie_id",
        "winner.day_no",
        "winner.rating",
        outcome.alias("outcome"),
    )

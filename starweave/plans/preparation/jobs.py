"""Jobs that build split files, holdout sets and model features from raw deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from starweave.domain import RATED_SPLITS, ROW_ORDERS, SPLIT_NAMES, TRAIN
from starweave.functions.ratings import is_rated, split_name
from starweave.functions.timeline import closed_bin, is_valid_day
from starweave.operators import features, histories
from starweave.operators.narrowing import downcast_columns, compute_value_ranges
from starweave.operators.parallel import run_concurrently
from starweave.operators.splits import (
    dated_rows,
    upsert_latest_ratings,
    rated_rows,
    resplit_holdout,
    assign_shuffled_batches,
    filter_splits,
)
from starweave.plans.inputs import read_ratings
from starweave.sources.deliveries import (
    FIELDS,
    pair_lines,
    parse_data_lines,
    rejected_lines,
)
from starweave.sources.rating_csv import read_rating_csv, write_rating_csv
from starweave.sources.releases import Release, get_latest_release, publish
from starweave.sources.storage import materialize
from starweave.sources.tables import create_literal_table, read_table
from starweave.sources.text_files import read_lines
from starweave.sources.triples import write_triple_files

HOLDOUT_SETS = ("real_train", "real_probe")


def split_rating_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Divide a raw delivery into the five splits by its index file, quarantining invalid lines.

    Returns one row per line number, with its split or rejection reason.
    """
    raw_dfs = (read_table(spark, data_dir, name) for name in ("dta_lines", "idx_lines"))
    with publish(spark, out_dir) as release:
        return write_splits(*raw_dfs, release).select("line_no", "split_name", *FIELDS)


def split_text_files(
    spark: SparkSession, data_path: str, index_path: str, out_dir: str | None = None
) -> DataFrame:
    """Join two headerless text files by line number and split them as in `split_rating_files`."""
    raw_dfs = (read_lines(spark, path) for path in (data_path, index_path))
    with publish(spark, out_dir) as release:
        return write_splits(*raw_dfs, release).select("line_no", "split_name", *FIELDS)


def write_splits(
    data_lines: DataFrame, index_lines: DataFrame, release: Release
) -> DataFrame:
    """Write `text/<split>.txt`, `csv/<split>.csv` and `quarantine`; return the paired lines."""
    paired_df = materialize(
        pair_lines(data_lines, index_lines).repartitionByRange("line_no")
    )
    valid_df = paired_df.filter("idx IS NOT NULL")
    names = SPLIT_NAMES.values()
    write_triple_files(
        valid_df, release.path("text"), col("split_name"), ["line_no"], expected=names
    )
    write_rating_csv(
        valid_df, release.path("csv"), col("split_name"), ["line_no"], expected=names
    )
    release.report(
        rejected_lines=release.save("quarantine", rejected_lines(paired_df)).count()
    )
    return paired_df


def recut_probe_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Hold out an exact-size random sample of probe and assign all other known ratings to training.

    Both sets are written as text and CSV in both row orders, all from the same sample.
    """
    resplit_df = resplit_holdout(read_ratings(spark, data_dir), seed)
    set_name = col("set_name")

    def write_sorted(row_order: str) -> None:
        folder = release.path(row_order)
        sort_keys = ROW_ORDERS[row_order]
        df = materialize(resplit_df.repartitionByRange(*sort_keys))
        write_triple_files(
            df, f"{folder}/text", set_name, sort_keys, expected=HOLDOUT_SETS
        )
        write_rating_csv(
            df, f"{folder}/csv", set_name, sort_keys, expected=HOLDOUT_SETS
        )

    with publish(spark, out_dir) as release:
        run_concurrently(spark, write_sorted, ROW_ORDERS)
    return resplit_df


def add_time_bins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each rating to one of 30 time bins (-1 for invalid days); write `csv/<split>.csv`."""
    binned_df = read_ratings(spark, data_dir).withColumn("time_bin", closed_bin())
    set_name = coalesce(split_name(), concat(lit("idx_"), "idx"))
    with publish(spark, out_dir) as release:
        _write_binned(binned_df, release, set_name, "row_id")
    return binned_df


def rebin_split_files(spark: SparkSession, out_dir: str) -> None:
    """Republish the CSV files in `out_dir` with recomputed time bins."""
    df = read_rating_csv(spark, get_latest_release(spark, out_dir).path("csv"))
    with publish(spark, out_dir) as release:
        _write_binned(
            df.withColumn("time_bin", closed_bin()),
            release,
            col("set_name"),
            "position",
        )


def _write_binned(
    df: DataFrame, release: Release, set_name: Column, sort_key: str
) -> None:
    partitioned_df = df.repartitionByRange(sort_key)
    write_rating_csv(
        partitioned_df,
        release.path("csv"),
        set_name,
        [sort_key],
        expected=SPLIT_NAMES.values(),
    )


def merge_rating_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a raw delivery into the existing ratings, keeping the latest per user-movie pair.

    The merged table is published as `ratings`, with each pair's merge result in `outcome`.
    """
    existing_df = dated_rows(read_ratings(spark, data_dir), RATED_SPLITS)
    incoming_df = parse_data_lines(read_table(spark, data_dir, "dta_lines"))
    valid_df = incoming_df.filter(is_rated() & is_valid_day()).withColumnRenamed(
        "line_no", "row_id"
    )
    with publish(spark, out_dir) as release:
        return release.save("ratings", upsert_latest_ratings(existing_df, valid_df))


def compact_rating_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish `ratings` partitioned by split, downcasting integers for memory-constrained tools.

    Returns each column's value range and the narrowest type that holds it.
    """
    ratings = read_ratings(spark, data_dir)
    ranges = compute_value_ranges(ratings)
    with publish(spark, out_dir) as release:
        release.save("ratings", downcast_columns(ratings, ranges), partition_by=["idx"])
    rows = [(name, *bounds, bounds.narrowest_type) for name, bounds in ranges.items()]
    schema = "column_name string, lowest bigint, highest bigint, stored_type string"
    return create_literal_table(spark, rows, schema)


def epoch_minibatches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 3,
    batch_rows: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Deterministically reshuffle the train split for each epoch and assign mini-batches."""
    training = rated_rows(read_ratings(spark, data_dir), [TRAIN])
    return assign_shuffled_batches(training, epochs, batch_rows, seed)


def user_implicit_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's training movies, days and ratings as lists, plus their implicit weight."""
    ratings = read_ratings(spark, data_dir)
    return histories.merge_history_pages(
        histories.paginate_histories(rated_rows(ratings)), ratings
    )


def user_history_pages(
    spark: SparkSession, data_dir: str, page_rows: int = 256
) -> DataFrame:
    """Paginate each user's training history so that row size is bounded for any history length."""
    return histories.paginate_histories(
        rated_rows(read_ratings(spark, data_dir)), page_rows
    )


def rating_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's time bin, its user's mean training day and the deviation from it."""
    ratings = read_ratings(spark, data_dir)
    features_df = features.with_time_features(ratings, dated_rows(ratings))
    return features_df.select("row_id", "mean_day", "time_bin", "dev")


def scaled_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the train split's IDs and ratings for the neural and spectral models."""
    scaled_df = features.with_scaled_features(
        rated_rows(read_ratings(spark, data_dir), [TRAIN])
    )
    return scaled_df.select(
        "row_id", "user_scaled", "movie_scaled", "unit_rating", "centred_rating"
    )


def onehot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each rating's user followed by its movie as a sparse vector."""
    ratings = read_ratings(spark, data_dir)
    encoded_df = features.with_one_hot_slots(ratings, filter_splits(ratings, [TRAIN]))
    return encoded_df.select("row_id", "n_slots", "slots")

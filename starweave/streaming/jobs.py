"""Structured Streaming jobs.

Each job reads its tables as file streams, processes the data that arrived since its last run with
the same `out_dir`, and returns the cumulative result. No job uses a watermark, because late data
must not be dropped. `files_per_batch` limits the micro-batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, when

from starweave.domain import PROBE, QUAL, RATED_SPLITS
from starweave.functions.ratings import explode_sides, clip_to_scale, is_finite, rmse
from starweave.functions.timeline import closed_bin
from starweave.models.factors import build_static_model
from starweave.models.pmf import PmfModel
from starweave.operators.joins import shuffle_join, ready_to_join
from starweave.operators.splits import dated_rows, rated_rows, filter_splits
from starweave.plans.inputs import load_saved_parameters, load_saved_pmf
from starweave.sources.storage import make_unique_path
from starweave.sources.tables import SAVED_RANK, read_table, stream_table
from starweave.streaming.online import OnlineModel
from starweave.streaming.pairing import PAIR_SCHEMA, union_pair_inputs, route_batch
from starweave.streaming.sinks import UpsertTable, append_once, read_appended


def stream_split_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join a raw delivery's data and index lines as they arrive and write to `splits/idx=N`."""
    folder = out_dir or make_unique_path(spark, "output")
    lines_df = union_pair_inputs(
        stream_table(spark, data_dir, "dta_lines", files_per_batch),
        stream_table(spark, data_dir, "idx_lines", files_per_batch),
    )
    splits_folder = f"{folder}/splits"
    _drain(
        lines_df,
        folder,
        partial(
            route_batch, splits_folder=splits_folder, waiting_folder=f"{folder}/waiting"
        ),
    )
    return read_appended(spark, splits_folder, PAIR_SCHEMA)


def stream_running_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the running rating count, mean rating, mean day and last day per user and movie."""
    folder = out_dir or make_unique_path(spark, "output")
    means_df = (
        dated_rows(stream_table(spark, data_dir, "ratings", files_per_batch))
        .select(explode_sides(), "rating", "day_no")
        .groupBy("side", "entity_id")
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            avg("day_no").alias("mean_day"),
            F.max("day_no").alias("last_day"),
        )
    )
    table = UpsertTable(
        f"{folder}/means", means_df.schema.toDDL(), ["side", "entity_id"]
    )
    _drain(means_df, folder, table.upsert)
    return table.read(spark)


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest rating per (user, movie). Late data never overwrites a newer rating.

    The streaming query is stateless; all state is kept in the target table.
    """
    folder = out_dir or make_unique_path(spark, "output")
    ratings_df = dated_rows(
        stream_table(spark, data_dir, "ratings", files_per_batch), RATED_SPLITS
    )
    updates_df = ratings_df.select("user_id", "movie_id", "row_id", "day_no", "rating")
    table = UpsertTable(
        f"{folder}/latest",
        updates_df.schema.toDDL(),
        ["user_id", "movie_id"],
        ["day_no", "row_id"],
    )
    _drain(updates_df, folder, table.upsert)
    return table.read(spark)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming qual rows with the saved PMF model, flagging cold-start rows as `is_cold`."""
    folder = out_dir or make_unique_path(spark, "output")
    saved_model = load_saved_pmf(spark, data_dir)

    def score_batch(model: PmfModel, requests_df: DataFrame, batch_id: int) -> None:
        is_cold = model.is_cold()
        joined_df = model.narrowed_to(requests_df).with_factors(requests_df)
        scored_df = joined_df.select(
            "row_id",
            "user_id",
            "movie_id",
            is_cold.alias("is_cold"),
            when(~is_cold, clip_to_scale(model.product())).alias("pred"),
        )
        append_once(scored_df, f"{folder}/scores", batch_id)

    qual_df = filter_splits(
        stream_table(spark, data_dir, "ratings", files_per_batch), [QUAL]
    )
    with (
        ready_to_join(saved_model.users, "user_id") as users_df,
        ready_to_join(saved_model.movies, "movie_id") as movies_df,
    ):
        _drain(
            qual_df,
            folder,
            partial(score_batch, PmfModel(saved_model.rank, users_df, movies_df)),
        )
    schema = (
        "row_id bigint, user_id bigint, movie_id bigint, is_cold boolean, pred double"
    )
    return read_appended(spark, f"{folder}/scores", schema)


def stream_model_rmse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track probe RMSE per model and time bin, deduplicating redelivered predictions."""
    folder = out_dir or make_unique_path(spark, "output")
    probe_df = rated_rows(read_table(spark, data_dir, "ratings"), [PROBE])
    labels_df = probe_df.select("row_id", "rating", closed_bin().alias("time_bin"))
    predictions_df = stream_table(spark, data_dir, "predictions", files_per_batch)
    with ready_to_join(labels_df, "row_id") as prepared_labels_df:
        metrics_df = (
            shuffle_join(
                _deduplicate_within_batches(predictions_df.filter(is_finite("pred"))),
                prepared_labels_df,
                "row_id",
            )
            .dropDuplicates(["model_name", "row_id"])
            .groupBy("model_name", "time_bin")
            .agg(count("*").alias("n_scored"), rmse().alias("rmse"))
        )
        table = UpsertTable(
            f"{folder}/errors", metrics_df.schema.toDDL(), ["model_name", "time_bin"]
        )
        _drain(metrics_df, folder, table.upsert)
    return table.read(spark)


def stream_online_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the saved biases and factors with each batch of training ratings, and return them."""
    folder = out_dir or make_unique_path(spark, "output")
    model = OnlineModel(f"{folder}/model", SAVED_RANK)
    model.start_from(
        build_static_model(
            *load_saved_parameters(spark, data_dir), SAVED_RANK, mean=None
        )
    )
    _drain(
        rated_rows(stream_table(spark, data_dir, "ratings", files_per_batch)),
        folder,
        model.learn,
    )
    return model.table.read(spark)


def _deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so a heavily
    duplicated row would cause skew by sending every copy to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)


def _drain(
    stream: DataFrame, folder: str, take_batch: Callable[[DataFrame, int], None]
) -> None:
    writer = stream.writeStream.outputMode("update").foreachBatch(take_batch)
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{folder}/checkpoint"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""A four-step pipeline that processes a raw delivery and records metrics for each step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, isnotnull

from starweave.domain import LEARNING_SPLITS, TARGET_SPLITS
from starweave.functions.ratings import is_rated
from starweave.operators.joins import shuffle_join, skew_safe_join
from starweave.operators.metering import StepMetricsRecorder
from starweave.operators.splits import filter_splits
from starweave.sources.deliveries import parse_data_lines, parse_index_lines
from starweave.sources.releases import publish
from starweave.sources.tables import read_table


def measure_delivery_steps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process a raw delivery and report each step's row count, reject count and duration in seconds.

    `parse` rejects malformed lines, and `split` rejects lines without a valid index line. `fit`
    computes each movie's mean rating over the learning splits and rejects out-of-range ratings.
    `score` joins these means to the probe and qual rows and rejects rows whose movie has no mean.
    Each step publishes a table named after it.
    """
    data_lines, index_lines = (
        read_table(spark, data_dir, name) for name in ("dta_lines", "idx_lines")
    )

    def parse() -> DataFrame:
        return parse_data_lines(data_lines).drop("line")

    def join_index() -> DataFrame:
        return shuffle_join(
            parsed_df, parse_index_lines(index_lines).drop("line"), "line_no", "left"
        )

    def compute_movie_means(ratings: DataFrame) -> DataFrame:
        return ratings.groupBy("movie_id").agg(avg("rating").alias("pred"))

    def score() -> DataFrame:
        targets_df = filter_splits(split_df, TARGET_SPLITS)
        return skew_safe_join(
            targets_df, means_df, "movie_id", spread_by="line_no", stored=True
        )

    with publish(spark, out_dir) as release:
        recorder = StepMetricsRecorder(release)
        parsed_df = recorder.step("parse", parse, isnotnull("user_id"))
        split_df = recorder.step("split", join_index, isnotnull("idx"))
        means_df = recorder.step(
            "fit",
            lambda: filter_splits(split_df, LEARNING_SPLITS),
            is_rated(),
            compute_movie_means,
        )
        recorder.step("score", score, isnotnull("pred"))
    return recorder.table()

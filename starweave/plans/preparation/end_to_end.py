"""A minimal, restartable end-to-end pipeline from raw files to a submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.domain import TARGET_SPLITS
from starweave.functions.ratings import clip_to_scale
from starweave.models.means import MeanModel, fit_means
from starweave.operators.alignment import with_places
from starweave.operators.evaluation import rmse_figures
from starweave.operators.splits import rated_rows, filter_splits
from starweave.sources.deliveries import (
    FIELDS,
    FIELDS_SCHEMA,
    pair_lines,
    rejected_lines,
)
from starweave.sources.prediction_files import write_prediction_files
from starweave.sources.releases import Release, compute_fingerprint, run_stage
from starweave.sources.storage import make_unique_path, materialize
from starweave.sources.tables import read_table

_SPLIT_SCHEMA = f"row_id bigint, {FIELDS_SCHEMA}, idx int"


def raw_files_to_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split a raw delivery, fit the mean predictors, and write probe and qual predictions."""
    raw_dfs = (read_table(spark, data_dir, name) for name in ("dta_lines", "idx_lines"))
    return run_submission_pipeline(
        *raw_dfs, out_dir or make_unique_path(spark, "output")
    )


def run_submission_pipeline(
    data_lines: DataFrame, index_lines: DataFrame, out_dir: str
) -> DataFrame:
    """Run the `splits`, `means` and `submission` stages, publishing each to its own subfolder.

    A restart reuses the output of any stage that already completed for the same input.
    """
    spark = data_lines.sparkSession

    def split_ratings(release: Release) -> None:
        paired_df = materialize(pair_lines(data_lines, index_lines))
        valid_df = paired_df.filter("idx IS NOT NULL").selectExpr(
            "line_no AS row_id", *FIELDS, "idx"
        )
        release.save("ratings", valid_df, partition_by=["idx"])
        release.report(
            rejected_lines=release.save("quarantine", rejected_lines(paired_df)).count()
        )

    def fit_model(release: Release) -> None:
        fit_means(rated_rows(ratings)).save(spark, release.path("model"))

    def write_submission(release: Release) -> None:
        model = MeanModel.load(spark, means_release.path("model"))
        predictions = model.predict(filter_splits(ratings, TARGET_SPLITS))
        numbered_df = with_places(
            predictions.withColumn("pred", clip_to_scale("pred")), "mu"
        )
        write_prediction_files(
            numbered_df, release.path("files"), "means", "mu", in_order=True
        )
        release.report(**rmse_figures(release.save("predictions", numbered_df)))

    fingerprint = compute_fingerprint(data_lines, index_lines)
    splits_release = run_stage(spark, f"{out_dir}/splits", fingerprint, split_ratings)
    ratings = spark.read.schema(_SPLIT_SCHEMA).parquet(splits_release.path("ratings"))
    means_release = run_stage(spark, f"{out_dir}/means", fingerprint, fit_model)
    submission_release = run_stage(
        spark, f"{out_dir}/submission", fingerprint, write_submission
    )
    return submission_release.load("predictions").selectExpr(
        "row_id AS line_no", "idx", "seq_no", "user_id", "movie_id", "pred"
    )

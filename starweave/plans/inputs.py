"""Input readers shared across job packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starweave.domain import PROBE, VAL
from starweave.models.pmf import PmfModel
from starweave.operators.splits import rated_rows, filter_splits
from starweave.sources.releases import get_latest_release
from starweave.sources.storage import materialize
from starweave.sources.tables import SAVED_PMF_RANK, read_table

# Raw feature columns that the general-purpose learners use to predict a rating.
FEATURES = ("row_id", "user_id", "movie_id", "day_no")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings for all five splits."""
    return read_table(spark, data_dir, "ratings")


def read_probe_and_val(
    spark: SparkSession, data_dir: str, require_day: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the rated probe rows (materialized) for fitting and the val rows for prediction."""
    ratings = read_ratings(spark, data_dir)
    valid_df = ratings.filter("day_no IS NOT NULL") if require_day else ratings
    return materialize(rated_rows(valid_df, [PROBE])), filter_splits(valid_df, [VAL])


def load_saved_parameters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the user and movie parameter tables saved by a previous run."""
    return read_table(spark, data_dir, "user_params"), read_table(
        spark, data_dir, "movie_params"
    )


def load_saved_pmf(spark: SparkSession, data_dir: str) -> PmfModel:
    """Load the PMF model from the saved parameter tables."""
    return PmfModel.from_saved(*load_saved_parameters(spark, data_dir), SAVED_PMF_RANK)


def load_published_pmf(
    spark: SparkSession, trained_dir: str, folder: str | None = None
) -> PmfModel:
    """Load the latest PMF model that a training job published to `trained_dir`.

    `factorize_triple_folders` publishes one model per data folder; use `folder` to select one.
    """
    release = get_latest_release(spark, trained_dir)
    if folder is None:
        return PmfModel.load(spark, release.path("model"))
    factors = release.load("factors").filter(col("folder") == folder).drop("folder")
    if factors.isEmpty():
        raise ValueError(f"{release.folder} has no model for the folder {folder}")
    return PmfModel.from_table(factors, release.figures["rank"])

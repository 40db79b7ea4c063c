"""Output steps shared across job packages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starweave.operators.evaluation import rmse_figures
from starweave.sources.releases import Release

PREDICTION_COLUMNS = ["row_id", "user_id", "movie_id", "idx", "pred"]


def publish_predictions(release: Release, predictions: DataFrame) -> DataFrame:
    """Save predicted ratings to the `predictions` table and report the RMSE per rated split."""
    saved_df = release.save("predictions", predictions)
    release.report(**rmse_figures(saved_df))
    return saved_df

"""Profiling jobs for the ratings data: split statistics, sparsity and temporal effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from starweave.domain import LEARNING_SPLITS, PROBE, RATED_SPLITS, TRAIN
from starweave.functions.ratings import in_splits, is_rated
from starweave.functions.timeline import is_valid_day
from starweave.models.means import PREDICTORS, fit_means
from starweave.operators import profiles, time_effects
from starweave.operators.evaluation import evaluate_predictors
from starweave.operators.splits import dated_rows, rated_rows
from starweave.plans.inputs import read_ratings


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each split: size, dimensions, day range, mean rating, most frequent user and movie."""
    return profiles.summarize_splits(read_ratings(spark, data_dir))


def split_previews(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first rows of each split in both sort orders for manual inspection."""
    return profiles.preview_splits(read_ratings(spark, data_dir), count)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per movie in the train split."""
    return profiles.movie_statistics(
        read_ratings(spark, data_dir), in_splits([TRAIN]) & is_rated()
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating, mean day and distinct rating days from training rows only."""
    return profiles.user_statistics(
        read_ratings(spark, data_dir), _is_dated_training_row()
    )


def sparse_run_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row range of each user and each movie in the sorted train split."""
    return profiles.compute_row_ranges(
        rated_rows(read_ratings(spark, data_dir), [TRAIN])
    )


def repeated_pairs_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user-movie pairs, and flag conflicts and test leakage."""
    return profiles.find_duplicate_pairs(read_ratings(spark, data_dir))


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cold-start rows in probe and qual for each parameter type of a time-aware model."""
    return profiles.count_cold_starts(
        read_ratings(spark, data_dir), _is_dated_training_row()
    )


def approx_audience_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, movies and user-days per time bin, to size parameter tables."""
    return profiles.estimate_audience(dated_rows(read_ratings(spark, data_dir)))


def mean_predictors_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the train split's global, movie and user means on each rated split."""
    ratings = read_ratings(spark, data_dir)
    means = fit_means(rated_rows(ratings, [TRAIN]))
    return evaluate_predictors(
        means.with_means(rated_rows(ratings, RATED_SPLITS)), PREDICTORS
    )


def time_effect_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictive power of user drift, user-day, movie drift, season and weekday on probe."""
    ratings = read_ratings(spark, data_dir)
    predictions = fit_means(dated_rows(ratings)).predict(
        dated_rows(ratings, RATED_SPLITS)
    )
    return time_effects.compare_effects(predictions, is_training=~in_splits([PROBE]))


def movie_bin_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drift in each movie's mean rating across time bins."""
    return time_effects.movie_bin_means(dated_rows(read_ratings(spark, data_dir)))


def user_drift_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's rating drift, controlling for the movies they rated."""
    return time_effects.fit_user_drift(dated_rows(read_ratings(spark, data_dir)))


def _is_dated_training_row() -> Column:
    return in_splits(LEARNING_SPLITS) & is_rated() & is_valid_day()

"""Model features derived from ratings. All fitted statistics come from training rows only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, concat, lit, when

from starweave.functions.ratings import min_max_scale, normalize_rating
from starweave.functions.timeline import day_deviation, half_open_bin
from starweave.operators.joins import skew_safe_join


def with_time_features(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add the user's `mean_day` in training (0 if unseen), the `time_bin` and the drift `dev`."""
    mean_days_df = training_df.groupBy("user_id").agg(avg("day_no").alias("mean_day"))
    return skew_safe_join(df, mean_days_df, "user_id").withColumns(
        {
            "mean_day": coalesce("mean_day", lit(0.0)),
            "time_bin": half_open_bin(),
            "dev": day_deviation(),
        }
    )


def with_scaled_features(df: DataFrame) -> DataFrame:
    """Add the user id, movie id and rating scaled to [0, 1], and the rating minus its `df` mean."""
    user_range, movie_range, mean_rating = df.agg(
        array(F.min("user_id"), F.max("user_id")),
        array(F.min("movie_id"), F.max("movie_id")),
        avg("rating"),
    ).first()
    return df.withColumns(
        {
            "user_scaled": min_max_scale("user_id", *user_range),
            "movie_scaled": min_max_scale("movie_id", *movie_range),
            "unit_rating": normalize_rating("rating"),
            "centred_rating": col("rating") - lit(mean_rating).cast("double"),
        }
    )


def with_one_hot_slots(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """One-hot encode user and movie as a sparse vector with size `n_slots` and indices `slots`.

    The vector covers ids up to the maximum in `training_df`; out-of-range ids get no index.
    """
    n_users, n_movies = (
        max_id or 0
        for max_id in training_df.agg(F.max("user_id"), F.max("movie_id")).first()
    )

    def encode_id(id_col: str, size: int, offset: int) -> Column:
        position = array(col(id_col) - 1 + offset)
        return when(col(id_col).between(1, size), position).otherwise(array())

    return df.withColumns(
        {
            "n_slots": lit(n_users + n_movies).cast("bigint"),
            "slots": concat(
                encode_id("user_id", n_users, 0),
                encode_id("movie_id", n_movies, n_users),
            ),
        }
    )

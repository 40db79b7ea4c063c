"""Column expressions for ratings, predictions and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, expr, get, lit, sqrt, when

from starweave.domain import MAX_RATING, MIN_RATING, SPLIT_NAMES


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_rated(rating: Column | str = "rating") -> Column:
    """Check whether the rating is in the valid range; withheld and corrupt ratings are not."""
    return as_column(rating).between(MIN_RATING, MAX_RATING)


def in_splits(splits: Sequence[int]) -> Column:
    """Check whether the row's `idx` is one of `splits`."""
    return col("idx").isin(*splits)


def split_name(idx: Column | str = "idx") -> Column:
    """Map a split number to its name, or null if it is unknown."""
    names = array(*map(lit, SPLIT_NAMES.values()))
    return get(names, as_column(idx) - min(SPLIT_NAMES))


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite; Spark orders NaN above infinity."""
    return F.abs(value) < lit(float("inf"))


def clip_to_scale(pred: Column | str) -> Column:
    """Clip a prediction to the rating range, preserving nulls."""
    pred = as_column(pred)
    low, high = float(MIN_RATING), float(MAX_RATING)
    return when(pred < low, low).when(pred > high, high).otherwise(pred)


def normalize_rating(rating: Column | str) -> Column:
    """Scale a rating to [0, 1]."""
    return (as_column(rating) - MIN_RATING) / (MAX_RATING - MIN_RATING)


def denormalize_rating(normalized: Column | str) -> Column:
    """Map a value in [0, 1] back to the rating scale; the inverse of `normalize_rating`."""
    return MIN_RATING + (MAX_RATING - MIN_RATING) * as_column(normalized)


def min_max_scale(value: Column | str, low: int | None, high: int | None) -> Column:
    """Scale an id from [`low`, `high`] to [0, 1]; return 0 if the bounds are equal or unknown."""
    if low == high:
        return lit(0.0)
    # The difference between two 64-bit ids can overflow a bigint.
    exact_type = "bigint" if high - low < 2**63 else "decimal(20, 0)"
    return (as_column(value).cast(exact_type) - low).cast("double") / float(high - low)


def implicit_norm(n_ratings: Column | str) -> Column:
    """Return a user's implicit feedback weight 1/sqrt(n), or 0 for a user with no ratings."""
    n_ratings = as_column(n_ratings)
    return when(n_ratings > 0, 1 / sqrt(n_ratings)).otherwise(0.0)


def sigmoid(value: Column | str) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + exp(-as_column(value)))


def mse(pred: Column | str = "pred", label: Column | str = "rating") -> Column:
    """Aggregate function: compute the mean squared error, ignoring rows with either value null."""
    error = as_column(pred) - as_column(label)
    return avg(error * error)


def rmse(pred: Column | str = "pred", label: Column | str = "rating") -> Column:
    """Aggregate function: compute the root mean squared error."""
    return sqrt(mse(pred, label))


def explode_sides() -> Column:
    """Unpivot each rating into two (`side`, `entity_id`) rows, for its user and its movie."""
    return expr("stack(2, 'user', user_id, 'movie', movie_id) AS (side, entity_id)")

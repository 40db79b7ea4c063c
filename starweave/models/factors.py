"""Bias and factor models, from the time-aware baseline to time-aware SVD++.

The full model (Koren, "Collaborative filtering with temporal dynamics", 2009) predicts

    mean + user bias + drift * dev + day bias + movie bias + bin bias
         + movie factors . (user factors + factor drift * dev + day factors + implicit sum)

where `dev` is the day's deviation from the user's mean day, and the implicit sum is the sum of the
implicit factors of the user's n rated movies, divided by sqrt(n). Smaller models omit some terms.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    when,
)

from starweave.domain import N_BINS
from starweave.functions.ratings import clip_to_scale, implicit_norm
from starweave.functions.timeline import day_deviation, half_open_bin, is_valid_day
from starweave.functions.vectors import (
    dot,
    finite_or_zero,
    finite_vector,
    scale_vector,
    vector_sum,
)
from starweave.models.base import RatingModel, join_parameters
from starweave.operators.joins import skew_safe_join
from starweave.sources.storage import materialize


@dataclass
class FactorModel(RatingModel):
    """A factor model whose terms are determined by the columns of its parameter tables.

    users      user_id, bias [, factors, implicit_sum] [, mean_day, drift, factor_drift]
    movies     movie_id, bias [, factors, implicit_factors] [, bin_biases]
    user_days  user_id, day_no, bias [, factors]; only in time-aware models
    """

    mean: float | None
    rank: int
    users: DataFrame
    movies: DataFrame
    user_days: DataFrame | None = None
    clipped: bool = False

    def with_terms(self, rows: DataFrame) -> DataFrame:
        """Add `user_term`, `movie_term`, `taste_term`, `implicit_term` and the resulting `pred`.

        Unknown users, movies and days contribute 0. Time-aware models return null for invalid days.
        """
        tables = {"user": self.users, "movie": self.movies.drop("implicit_factors")}
        if self.user_days is not None:
            tables["day"] = self.user_days
        joined = join_parameters(rows, **tables)
        terms = {
            "user_term": _coalesce_zero("user_bias"),
            "movie_term": _coalesce_zero("movie_bias"),
            "taste_term": self._taste(joined, "user_factors"),
            "implicit_term": self._taste(joined, "user_implicit_sum"),
        }
        if self.user_days is not None:
            dev = day_deviation(mean_day="user_mean_day")
            terms["user_term"] += _coalesce_zero("user_drift") * dev + _coalesce_zero(
                "day_bias"
            )
            terms["movie_term"] += _coalesce_zero(
                get("movie_bin_biases", half_open_bin())
            )
            terms["taste_term"] += self._taste(joined, "user_factor_drift") * dev
            terms["taste_term"] += self._taste(joined, "day_factors")
            terms = {name: when(is_valid_day(), term) for name, term in terms.items()}
        pred = sum(map(col, terms), lit(self.mean).cast("double"))
        return joined.select(
            *rows.columns, *(term.alias(name) for name, term in terms.items())
        ).withColumn("pred", clip_to_scale(pred) if self.clipped else pred)

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.with_terms(rows).select(*rows.columns, "pred")

    def with_feedback(self, training: DataFrame) -> Self:
        """Return a copy of the model with each user's `implicit_sum` computed from `training`."""
        implicit_sums = _aggregate_by_user(training, self.movies, self.rank)
        users = self.users.drop("implicit_sum").join(implicit_sums, "user_id", "full")
        return replace(self, users=materialize(users))

    def implicit_gradient(self, training: DataFrame) -> DataFrame:
        """Compute the gradient of half the squared error for each movie's implicit factors.

        A user contributes the same vector to all their movies, so it is aggregated once per user.
        """
        factors = self.movies.select("movie_id", "factors")
        predictions = self.with_feedback(training).predict(training)
        user_grads = (
            skew_safe_join(predictions, factors, "movie_id", stored=True)
            .withColumn("error", col("pred") - col("rating"))
            .groupBy("user_id")
            .agg(
                vector_sum("factors", self.rank, weight="error").alias("total"),
                implicit_norm(count("*")).alias("norm"),
            )
            .select("user_id", scale_vector("total", "norm", self.rank).alias("share"))
        )
        return (
            skew_safe_join(training, user_grads, "user_id")
            .groupBy("movie_id")
            .agg(
                count("*").alias("n_ratings"),
                vector_sum("share", self.rank).alias("gradient"),
            )
        )

    def _taste(self, joined: DataFrame, user_vector_col: str) -> Column:
        has_factors = self.rank and user_vector_col in joined.columns
        return (
            dot("movie_factors", user_vector_col, self.rank)
            if has_factors
            else lit(0.0)
        )


def build_static_model(
    user_params: DataFrame, movie_params: DataFrame, rank: int, mean: float | None
) -> FactorModel:
    """Build a model without time terms from saved parameter tables. Invalid values become 0."""
    return FactorModel(
        mean,
        rank,
        _sanitize_parameters(user_params, "user_id", ["bias"], {"factors": rank}),
        _sanitize_parameters(
            movie_params,
            "movie_id",
            ["bias"],
            {"factors": rank, "implicit_factors": rank},
        ),
    )


def build_time_aware_model(
    user_params: DataFrame, movie_params: DataFrame, rank: int, training: DataFrame
) -> FactorModel:
    """Build a time-aware model from saved parameter tables, with only biases if `rank` is 0.

    The global mean and the users' mean days and implicit sums are not saved, so they are
    recomputed in a single aggregation over `training`.
    """
    users = _sanitize_parameters(
        user_params,
        "user_id",
        ["bias", "drift"],
        {"factors": rank, "factor_drift": rank},
    )
    movie_vector_widths = {
        "bin_biases": N_BINS,
        "factors": rank,
        "implicit_factors": rank,
    }
    movies = _sanitize_parameters(
        movie_params, "movie_id", ["bias"], movie_vector_widths
    )
    agg_exprs = (
        "avg(day_no) AS mean_day",
        "count(*) AS n_ratings",
        "sum(rating) AS stars",
    )
    user_stats = _aggregate_by_user(training, movies, rank, *map(expr, agg_exprs))
    users = materialize(users.join(user_stats, "user_id", "full"))
    mean = users.selectExpr("sum(stars) / sum(n_ratings)").first()[0]
    user_days = (
        user_params.select("user_id", inline("day_biases"))
        .groupBy("user_id", "day_no")
        .agg(F.sum(finite_or_zero("bias")).alias("bias"))
    )
    return FactorModel(
        mean, rank, users.drop("n_ratings", "stars"), movies, materialize(user_days)
    )


def mean_rating(training: DataFrame) -> float | None:
    """Return the global mean rating, which all these models use as their intercept."""
    return training.agg(avg("rating")).first()[0]


def collect_bin_biases(bias: str = "bias") -> Column:
    """Aggregate a movie's biases into an array indexed by `time_bin`, with 0 for missing bins."""
    bin_exprs = ", ".join(
        f"sum(IF(time_bin = {bin_index}, {bias}, 0D))" for bin_index in range(N_BINS)
    )
    return expr(f"array({bin_exprs}) AS bin_biases")


def _aggregate_by_user(
    training: DataFrame, movies: DataFrame, rank: int, *agg_exprs: Column
) -> DataFrame:
    """Compute `agg_exprs` over each user's ratings, plus `implicit_sum` if `rank` is nonzero.

    Aggregating per user first keeps the cost linear by avoiding a self-join of the ratings.
    """
    if not rank:
        return training.groupBy("user_id").agg(*agg_exprs)
    return (
        skew_safe_join(
            training,
            movies.select("movie_id", "implicit_factors"),
            "movie_id",
            stored=True,
        )
        .groupBy("user_id")
        .agg(
            *agg_exprs,
            vector_sum("implicit_factors", rank).alias("total"),
            implicit_norm(count("*")).alias("norm"),
        )
        .withColumn("implicit_sum", scale_vector("total", "norm", rank))
        .drop("total", "norm")
    )


def _sanitize_parameters(
    params: DataFrame, key: str, scalar_cols: list[str], vector_widths: dict[str, int]
) -> DataFrame:
    return params.select(
        key,
        *(finite_or_zero(name).alias(name) for name in scalar_cols),
        *(
            finite_vector(name, width).alias(name)
            for name, width in vector_widths.items()
            if width
        ),
    )


def _coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0.0))

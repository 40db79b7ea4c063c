"""Regularized user and movie biases, fitted to convergence as the baseline for factor models."""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first

from starweave.domain import SIDES
from starweave.models.base import History, NotConvergedError
from starweave.models.factors import FactorModel
from starweave.operators.rating_matrix import RatingMatrix, compute_error_metrics


def fit_biases(
    training: DataFrame,
    penalty: float = 0.03,
    tolerance: float = 0.001,
    max_iter: int = 2000,
) -> FactorModel:
    """Fit user and movie biases by minimizing squared error with a per-rating L2 `penalty`.

    Alternately solves for the movie and user biases while holding the other side fixed. This
    converges in a few iterations on a well-connected rating graph. If convergence is slow, the
    remaining iterations use successive over-relaxation (SOR) with a fixed factor, which bounds the
    iteration count for any input. Training stops once an iteration finds every bias within
    `tolerance` of its conditional optimum. Raises `NotConvergedError` if that does not happen
    within `max_iter` iterations.
    """
    optimal_sor_factor = 2 / (1 + (1 - (1 + penalty) ** -2) ** 0.5) if penalty else 1.0
    sor_factor, prev_max_delta, history = 1.0, inf, History()
    with RatingMatrix(training, width=2) as matrix:
        biases = {
            side: matrix.counts[side].selectExpr(f"{side}_id", "0D AS bias")
            for side in SIDES
        }
        error = (
            col("rating") - (matrix.mean or 0.0) - col("user_bias") - col("movie_bias")
        )

        def update_biases(side: str) -> dict:
            stats = (
                matrix.training.joined(**biases)
                .groupBy(f"{side}_id")
                .agg(
                    count("*").alias("n_ratings"),
                    first(f"{side}_bias").alias("before"),
                    avg(error).alias("error"),
                    F.sum(error * error).alias("squares"),
                )
            )
            delta = f"((error - {penalty}D * before) / {1 + penalty}D)"
            updated = stats.selectExpr(
                "*", f"{sor_factor}D * {delta} AS step", "before + step AS bias"
            )
            table, metrics = matrix.measure(
                side,
                updated,
                gap=f"coalesce(max(abs({delta})), 0)",
                squares="sum(squares + n_ratings * step * (step - 2 * error))",
            )
            biases[side] = table.select(f"{side}_id", "n_ratings", "bias")
            return metrics

        for iteration in range(1, max_iter + 1):
            movie_metrics, user_metrics = update_biases("movie"), update_biases("user")
            history.note(
                sweep=iteration,
                **compute_error_metrics(
                    "train", matrix.n_ratings, user_metrics["squares"]
                ),
            )
            max_delta = max(movie_metrics["gap"], user_metrics["gap"])
            if max_delta > (optimal_sor_factor - 1) * prev_max_delta:
                sor_factor = optimal_sor_factor
            prev_max_delta = max_delta
            if max_delta <= tolerance:
                return FactorModel(
                    matrix.mean, 0, *map(matrix.give, biases.values()), history=history
                )
    raise NotConvergedError(f"the biases have not settled after {max_iter} sweeps")

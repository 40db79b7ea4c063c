"""Truncated SVD of the mean-centred rating matrix, with missing entries treated as zeros."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit

from starweave.domain import OTHER_SIDE
from starweave.functions.arrays import Arrays, arrow_batch_column, to_matrix
from starweave.functions.draws import random_vector
from starweave.functions.vectors import dot, vector_sum
from starweave.models.base import History, NotConvergedError
from starweave.models.factors import FactorModel
from starweave.operators.rating_matrix import RatingMatrix, compute_error_metrics
from starweave.operators.training_rows import TrainingRows

_EPSILON = 1e-10
_MOVIES_PER_TASK = 50_000


@dataclass(frozen=True, kw_only=True)
class TruncatedSvd:
    """Computes the leading eigenvectors of A'A for the user-movie matrix A (LOBPCG; Knyazev, 2001).

    The movie table holds basis `vectors` spanning the current estimates, previous search directions
    and residuals, along with their `images` under A'A. The Rayleigh-Ritz step needs only two small
    Gram matrices. Only the new residuals are then multiplied by A'A, using two joins and two
    aggregations. The solver converges when each leading vector v with eigenvalue s satisfies
    |A'Av - sv| <= `tolerance` * s, and raises `NotConvergedError` if it exhausts `max_iterations`.
    """

    rank: int = 20
    spare_vectors: int = 20
    tolerance: float = 1e-5
    max_iterations: int = 2000
    seed: int = 0

    def fit(
        self, training: DataFrame, held_out: DataFrame | None = None
    ) -> FactorModel:
        """Fit user factors AV and movie factors V without biases; `history` holds singular values.

        `held_out` is ignored because the solver runs to convergence and has no epochs to evaluate.
        """
        width = self.rank + self.spare_vectors
        history = History()
        eigvals = None
        with RatingMatrix(training, width=width) as matrix:
            zeros = array_repeat(lit(0.0), 2 * width)
            n_tasks = matrix.sizes["movie"] // _MOVIES_PER_TASK + 1
            movies = matrix.counts["movie"].select(
                "movie_id",
                zeros.alias("vectors"),
                zeros.alias("images"),
                random_vector(self.seed, "movie_id", width, -1, 1).alias("residuals"),
            )
            for _ in range(self.max_iterations + 1):
                movies = matrix.store(
                    "extended", _extend_basis(matrix, movies, width)
                ).coalesce(n_tasks)
                gram, image_gram = _compute_gram_matrices(
                    TrainingRows(movies, n_tasks), 3 * width
                )
                residual = self._residual(gram.diagonal()[2 * width :], eigvals)
                eigvals, coeffs = (
                    arr[..., :width] for arr in _compute_ritz_pairs(gram, image_gram)
                )
                movies = matrix.store(
                    "mixed", _update_estimates(movies, eigvals, coeffs)
                )
                history.note(
                    residual=residual,
                    singular_values=np.sqrt(eigvals[: self.rank]).tolist(),
                )
                if residual <= self.tolerance:
                    return self._model(matrix, movies, history)
        raise NotConvergedError(f"the singular vectors have not settled: {history[-1]}")

    def _residual(self, squared_norms: np.ndarray, eigvals: np.ndarray | None) -> float:
        """Return the largest ratio of residual norm to eigenvalue among the leading vectors."""
        if eigvals is None:
            return 1.0
        nonzero_idx = np.flatnonzero(eigvals[: self.rank] > _EPSILON * eigvals[0])
        return float(
            (np.sqrt(squared_norms[nonzero_idx]) / eigvals[nonzero_idx]).max(initial=0)
        )

    def _model(
        self, matrix: RatingMatrix, movies: DataFrame, history: History
    ) -> FactorModel:
        movies = movies.select(
            "movie_id", F.slice("vectors", 1, self.rank).alias("factors")
        )
        users = matrix.store(
            "users", _multiply_factors(matrix, "user", movies, self.rank)
        )
        error = (
            col("rating")
            - (matrix.mean or 0)
            - dot("user_factors", "movie_factors", self.rank)
        )
        sse_df = matrix.training.joined(user=users, movie=movies).agg(
            F.sum(F.pow(error, 2))
        )
        history[-1] |= compute_error_metrics(
            "train", matrix.n_ratings, sse_df.first()[0]
        )
        tables = (
            matrix.give(table.withColumn("bias", lit(0.0))) for table in (users, movies)
        )
        return FactorModel(matrix.mean, self.rank, *tables, history=history)


def _multiply_factors(
    matrix: RatingMatrix, side: str, factors_df: DataFrame, width: int
) -> DataFrame:
    """Multiply A by the movie `factors` if `side` is "user", otherwise A' by the user `factors`."""
    centered = f"(rating - {matrix.mean or 0}D)"
    factors_col = f"{OTHER_SIDE[side]}_factors"
    joined = matrix.training.joined(**{OTHER_SIDE[side]: factors_df})
    return joined.groupBy(f"{side}_id").agg(
        vector_sum(factors_col, width, centered).alias("factors")
    )


def _extend_basis(matrix: RatingMatrix, movies: DataFrame, width: int) -> DataFrame:
    """Append `residuals` to `vectors`, and their products with A'A to `images`."""
    users = _multiply_factors(
        matrix, "user", movies.selectExpr("movie_id", "residuals AS factors"), width
    )
    images = _multiply_factors(matrix, "movie", users, width)
    return movies.join(images.hint("shuffle_hash"), "movie_id").selectExpr(
        "movie_id",
        "concat(vectors, residuals) AS vectors",
        "concat(images, factors) AS images",
    )


def _compute_gram_matrices(movies: TrainingRows, width: int) -> np.ndarray:
    def compute_partial_grams(table: pa.Table) -> np.ndarray:
        vectors, images = (
            to_matrix(table[name], width) for name in ("vectors", "images")
        )
        return np.array([vectors.T @ vectors, vectors.T @ images])

    return movies.total(compute_partial_grams, (2, width, width))


def _update_estimates(
    movies: DataFrame, eigvals: np.ndarray, coeffs: np.ndarray
) -> DataFrame:
    """Update the eigenvector estimates, search directions, their images and the residuals."""
    width = len(eigvals)
    transform = np.hstack([coeffs, np.pad(coeffs[width:], [(width, 0), (0, 0)])])

    def update_batch(*columns: pa.Array) -> Arrays:
        vectors, images = (
            to_matrix(column, 3 * width) @ transform for column in columns
        )
        residuals = images[:, :width] - eigvals * vectors[:, :width]
        return {"vectors": vectors, "images": images, "residuals": residuals}

    schema = "vectors array<double>, images array<double>, residuals array<double>"
    updated = arrow_batch_column(update_batch, schema, "vectors", "images").alias(
        "mixed"
    )
    return movies.select("movie_id", updated).select("movie_id", "mixed.*")


def _compute_ritz_pairs(
    basis_gram: np.ndarray, image_gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order and the basis coefficients of each Ritz vector.

    Results are zero-padded if the basis is rank-deficient, e.g. when it is larger than the matrix.
    """
    scale = 1 / np.sqrt(np.where(basis_gram.diagonal() > 0, basis_gram.diagonal(), 1))
    gram_eigvals, gram_eigvecs = np.linalg.eigh(basis_gram * np.outer(scale, scale))
    is_nonzero = gram_eigvals > _EPSILON
    whitening = (
        scale[:, None] * gram_eigvecs[:, is_nonzero] / np.sqrt(gram_eigvals[is_nonzero])
    )
    eigvals, eigvecs = np.linalg.eigh(whitening.T @ image_gram @ whitening)
    padding = (0, np.count_nonzero(~is_nonzero))
    return np.pad(eigvals[::-1].clip(min=0), padding), np.pad(
        whitening @ eigvecs[:, ::-1], [(0, 0), padding]
    )

"""A restricted Boltzmann machine on users' ratings (Salakhutdinov, Mnih and Hinton, 2007).

Each user is one training example with a five-way softmax visible unit per rated movie, and all
users share the weights. A user's hidden inputs are a sum over their ratings, and a movie's
gradient is a sum over its ratings, so rating vectors are never materialised.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    inline,
    lit,
    zip_with,
)

from starweave.domain import MAX_RATING, MIN_RATING
from starweave.functions.arrays import (
    arrow_batch_column,
    keyed_uniform,
    logistic,
    sum_by,
    to_matrix,
    to_table,
)
from starweave.functions.vectors import dot, vector_sum, sum_vectors_by_key
from starweave.models.base import History, RatingModel, join_parameters
from starweave.operators.block_arrays import Block
from starweave.operators.user_blocks import UserBlocks, rows_of

RATING_LEVELS = range(MIN_RATING, MAX_RATING + 1)

# Ratings per batch, small enough for their movie weights to fit in the CPU cache.
_BATCH_ROWS = 2000

_GRADIENT_SCHEMAS = {
    "movie": "movie_id bigint, gradient array<float>",
    "overall": "hidden_bias array<double>, n_users double, held_out double",
}


@dataclass
class RatingRbm(RatingModel):
    """RBM with a bias and `weights_<rating>` per movie and rating level.

    `users` holds each user's `hidden` probabilities, and `resting_hidden` is the default for a
    user without ratings.
    """

    mean: float | None
    resting_hidden: list[float]
    users: DataFrame
    movies: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Predict the expected rating given the user's hidden units; unseen movies get the mean."""
        joined = join_parameters(df, user=self.users, movie=self.movies)
        width = len(self.resting_hidden)
        logits = [
            col("movie_biases")[i] + dot("hidden", f"movie_weights_{level}", width)
            for i, level in enumerate(RATING_LEVELS)
        ]
        odds = [
            exp(col("scores")[i] - array_max("scores"))
            for i in range(len(RATING_LEVELS))
        ]
        expected = sum(
            level * weight for level, weight in zip(RATING_LEVELS, odds, strict=True)
        ) / sum(odds)
        return (
            joined.withColumn(
                "hidden", coalesce("user_hidden", lit(self.resting_hidden))
            )
            .withColumn("scores", array(logits))
            .select(*df.columns, coalesce(expected, lit(self.mean)).alias("pred"))
        )


@dataclass(frozen=True, kw_only=True)
class RatingRbmTrainer:
    """Fits a `RatingRbm` using full-batch contrastive divergence (CD-1) with momentum.

    A movie's gradient is divided by its rating count plus `damping`, which keeps updates stable
    for popular movies and limits overfitting on rarely rated ones.
    """

    hidden_units: int = 16
    epochs: int = 30
    rate: float = 1.0
    momentum: float = 0.8
    penalty: float = 0.002
    damping: float = 20.0
    seed: int = 0

    def fit(self, training: DataFrame, held_out: DataFrame | None = None) -> RatingRbm:
        """Fit on one rating per (user, movie), recording the error on `held_out` per epoch."""
        n_units = self.hidden_units + 1
        history = History()
        with UserBlocks(
            training, held_out, width=len(RATING_LEVELS) * n_units
        ) as blocks:
            movies, hidden_bias, velocity = (
                self._start(blocks),
                np.zeros(n_units, np.float32),
                0.0,
            )
            n_epochs = self.epochs if blocks.n_ratings else 0

            def build_model() -> RatingRbm:
                return _model(blocks, sampler, tables)

            for epoch in range(n_epochs + 1):
                sampler = _GibbsSampler(
                    hidden_bias, blocks.mean or 0.0, (self.seed, epoch)
                )
                tables = {"movie": movies.select("movie_id", "weights")}
                # Users split across blocks need two passes, because their sampled ratings
                # depend on the total input from their observed ratings.
                for _ in range(2 if blocks.splits_users else 0):
                    tables["user"] = blocks.split_user_sums(
                        blocks.users, sampler.inputs, 2 * n_units, **tables
                    )
                partial_grads, metrics = blocks.measure(
                    "contrasts",
                    blocks.map(
                        blocks.users, sampler.contrasts, _GRADIENT_SCHEMAS, **tables
                    ),
                    hidden_bias=vector_sum("overall.hidden_bias", n_units),
                    n_users="sum(overall.n_users)",
                    held_out="sum(overall.held_out)",
                )
                if epoch:
                    errors = blocks.held_out_figures(
                        metrics["held_out"], lambda df: build_model().predict(df)
                    )
                    history.note(epoch=epoch, **errors)
                if epoch < n_epochs:
                    movies = blocks.store(
                        "movies", self._moved(movies, rows_of(partial_grads, "movie"))
                    )
                    gradient = np.float32(metrics["hidden_bias"]) / round(
                        metrics["n_users"]
                    )
                    velocity = self.momentum * velocity + self.rate * gradient
                    hidden_bias = hidden_bias + velocity
            return replace(build_model(), history=history)

    def _start(self, blocks: UserBlocks) -> DataFrame:
        """Initialise `weights` in (rating, unit) order; unit 0 is the always-on bias unit."""
        shape = (len(RATING_LEVELS), self.hidden_units + 1)
        ratings = blocks.users.select(inline("ratings")).filter("NOT held")
        counts = array(*(count_if(col("rating") == level) for level in RATING_LEVELS))
        prior = np.array(ratings.agg(counts).first()[0]) + 1

        def init_weights(ids: pa.Array, movie_counts: pa.Array) -> np.ndarray:
            weights = 0.1 * (
                keyed_uniform(self.seed, ids.to_numpy(), np.prod(shape)) - 0.5
            )
            smoothed = (
                to_matrix(movie_counts, len(RATING_LEVELS))
                + len(RATING_LEVELS) * prior / prior.sum()
            )
            weights[:, :: shape[1]] = np.log(smoothed)
            return weights.astype(np.float32)

        movies = ratings.groupBy("movie_id").agg(
            count("*").alias("n_ratings"), counts.alias("counts")
        )
        weights = arrow_batch_column(
            init_weights, "array<float>", "movie_id", "counts"
        ).alias("weights")
        velocity = array_repeat(lit(0).cast("float"), shape[0] * shape[1]).alias(
            "speed"
        )
        return blocks.store(
            "movies", movies.select("movie_id", "n_ratings", weights, velocity)
        )

    def _moved(self, movies: DataFrame, partial_grads: DataFrame) -> DataFrame:
        width = len(RATING_LEVELS) * (self.hidden_units + 1)
        totals = sum_vectors_by_key(partial_grads, ["movie_id"], "gradient", width)
        gradient = (
            f"total[at] / (n_ratings + {self.damping}D) - {self.penalty}D * weights[at]"
        )
        velocity = f"float({self.momentum}D * old + {self.rate}D * ({gradient}))"
        return (
            totals.join(movies.hint("shuffle_hash"), "movie_id")
            .withColumn("speed", expr(f"transform(speed, (old, at) -> {velocity})"))
            .withColumn(
                "weights",
                zip_with("weights", "speed", lambda weight, step: weight + step),
            )
            .drop("total")
        )


@dataclass(frozen=True)
class _GibbsSampler:
    """Runs one step of Gibbs sampling, starting from the observed ratings.

    Sampling is deterministic per key, so it is consistent across blocks. The "user" table holds
    the totals of `inputs` for users split across blocks.
    """

    hidden_bias: np.ndarray
    mean: float
    seed: tuple[int, int]

    def hidden(self, block: Block) -> np.ndarray:
        """Return each user's hidden probabilities given their observed ratings."""
        return self._probabilities(block, _level_indices(block), half=0)

    def inputs(self, block: Block) -> np.ndarray:
        """Return each user's hidden inputs from observed and sampled ratings, concatenated."""
        levels_by_phase = _level_indices(block), self._drawn(block, self.hidden(block))
        return np.hstack([self._inputs(block, levels) for levels in levels_by_phase])

    def contrasts(self, block: Block) -> dict[str, pa.Table]:
        """Compute CD-1 gradients (positive minus negative phase) and the held-out squared error."""
        user_idx = block.training_index("user")
        hidden = self.hidden(block)
        negative_hidden = self._probabilities(
            block, sampled := self._drawn(block, hidden), half=1
        )
        positive_stats = _sum_by_level(block, _level_indices(block), hidden[user_idx])
        gradient = positive_stats - _sum_by_level(
            block, sampled, negative_hidden[user_idx]
        )
        user_fractions = (block.axis("user").n_training / block.n_ratings.clip(min=1))[
            None
        ]

        odds = self._odds(block, block.held, hidden)
        is_known = block.is_listed("movie")[block.axis("movie").index[block.held]]
        pred = np.where(
            is_known, odds @ np.array(RATING_LEVELS) / odds.sum(axis=1), self.mean
        )
        sse = np.square(pred - block["rating"][block.held]).sum(keepdims=True)
        return {
            "movie": block.keyed(
                "movie", block.axis("movie").n_training > 0, gradient=gradient
            ),
            "overall": to_table(
                hidden_bias=user_fractions @ (hidden - negative_hidden),
                n_users=user_fractions.sum(axis=1),
                held_out=sse,
            ),
        }

    def _weights(self, block: Block) -> np.ndarray:
        shape = len(RATING_LEVELS), len(self.hidden_bias)
        return block.values("movie", "weights", shape[0] * shape[1]).reshape(-1, *shape)

    def _inputs(self, block: Block, levels: np.ndarray) -> np.ndarray:
        return block.training_sums(
            "user", self._weights(block)[block.training_index("movie"), levels]
        )

    def _probabilities(self, block: Block, levels: np.ndarray, half: int) -> np.ndarray:
        totals = np.hsplit(block.values("user", "total", 2 * len(self.hidden_bias)), 2)[
            half
        ]
        inputs = np.where(
            block.is_listed("user")[:, None], totals, self._inputs(block, levels)
        )
        probabilities = logistic(inputs + self.hidden_bias)
        probabilities[:, 0] = 1
        return probabilities

    def _odds(self, block: Block, rows: slice, hidden: np.ndarray) -> np.ndarray:
        user_idx = block.axis("user").index[rows]
        movie_idx = block.axis("movie").index[rows]
        weights = self._weights(block)
        odds = np.empty((len(user_idx), len(RATING_LEVELS)), hidden.dtype)
        for start in range(0, len(user_idx), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            operands = weights.take(movie_idx[batch], axis=0), hidden.take(
                user_idx[batch], axis=0
            )
            logits = np.einsum("nrh,nh->nr", *operands)
            odds[batch] = np.exp(logits - reduce(np.maximum, logits.T)[:, None])
        return odds

    def _drawn(self, block: Block, hidden: np.ndarray) -> np.ndarray:
        is_active = (
            keyed_uniform([*self.seed], block.axis("user").ids, hidden.shape[1])
            < hidden
        )
        bounds = self._odds(block, block.train, is_active.astype(np.float32)).cumsum(
            axis=1
        )
        samples = keyed_uniform([*self.seed, 1], block["row_id"][block.train], 1)
        return (bounds[:, :-1] < bounds[:, -1:] * samples).sum(axis=1)


def _model(
    blocks: UserBlocks, sampler: _GibbsSampler, tables: dict[str, DataFrame]
) -> RatingRbm:
    def encode_users(block: Block) -> dict[str, pa.Table]:
        return {
            "user": block.keyed(
                "user", block.n_ratings > 0, hidden=sampler.hidden(block)[:, 1:]
            )
        }

    users = blocks.map(
        blocks.users,
        encode_users,
        {"user": "user_id bigint, hidden array<float>"},
        **tables,
    )
    users = rows_of(users, "user")
    n_units = len(sampler.hidden_bias)
    offsets = {level: i * n_units for i, level in enumerate(RATING_LEVELS)}
    movies = tables["movie"].select(
        "movie_id",
        array(*(col("weights")[offset] for offset in offsets.values())).alias("biases"),
        *(
            F.slice("weights", offset + 2, n_units - 1).alias(f"weights_{level}")
            for level, offset in offsets.items()
        ),
    )
    users = users.dropDuplicates(["user_id"]) if blocks.splits_users else users
    default_hidden = logistic(sampler.hidden_bias[1:]).tolist()
    return RatingRbm(
        blocks.mean, default_hidden, blocks.give(users), blocks.give(movies)
    )


def _level_indices(block: Block) -> np.ndarray:
    return block["rating"][block.train].astype(np.int64) - MIN_RATING


def _sum_by_level(block: Block, levels: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the training rows' `values` by movie and rating level, returning one row per movie."""
    n_movies = block.axis("movie").size
    group_idx = block.training_index("movie") * len(RATING_LEVELS) + levels
    return sum_by(group_idx, values, n_movies * len(RATING_LEVELS)).reshape(
        n_movies, -1
    )

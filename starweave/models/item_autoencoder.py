"""An item-based autoencoder over each movie's rating vector (AutoRec; Sedhain et al., 2015).

The network has one input and one output per user, so its weights are rows of a user table. Rating
vectors are never materialised: missing ratings are 0 in the input and masked in the output, so
both the hidden layer's input and its gradient are sums over the movie's observed ratings.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when, zip_with

from starweave.domain import MAX_RATING, MIN_RATING
from starweave.functions.arrays import (
    Arrays,
    keyed_uniform,
    logistic,
    rowwise_dot,
    sum_by,
    to_matrix,
)
from starweave.functions.ratings import denormalize_rating, sigmoid
from starweave.functions.vectors import (
    constant_array,
    dot,
    vector_sum,
    sum_vectors_by_key,
)
from starweave.models.adam import adam_step
from starweave.models.base import History, RatingModel, join_parameters
from starweave.operators.block_arrays import Block
from starweave.operators.rating_matrix import compute_error_metrics
from starweave.operators.user_blocks import UserBlocks, rows_of

RATING_RANGE = MAX_RATING - MIN_RATING
INIT_STDDEV = 0.05

# Ratings per chunk, small enough for their vectors to fit in the CPU cache.
_CHUNK_ROWS = 1024
_MOMENTS = ("mean_gradient", "mean_square")
_USER_VECTORS = [f"{name} array<float>" for name in ("encoder", "decoder", *_MOMENTS)]


@dataclass
class ItemAutoencoder(RatingModel):
    """AutoRec model with `encoder`, `decoder` and `bias` per user and a `hidden` code per movie."""

    mean: float | None
    hidden_units: int
    users: DataFrame
    movies: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Decode ratings from movie codes, falling back to the mean for unseen users or movies."""
        joined = join_parameters(df, user=self.users.drop("encoder"), movie=self.movies)
        output = sigmoid(
            col("user_bias") + dot("user_decoder", "movie_hidden", self.hidden_units)
        )
        pred = when(isnotnull("movie_hidden"), denormalize_rating(output))
        return joined.select(*df.columns, coalesce(pred, lit(self.mean)).alias("pred"))


@dataclass(frozen=True, kw_only=True)
class ItemAutoencoderTrainer:
    """Fits an `ItemAutoencoder` with full-batch Adam, one step per epoch.

    The loss is the squared error plus `penalty` times the user's squared weights, averaged over
    observed ratings. This keeps the regularisation strength independent of the number of users.
    """

    hidden_units: int = 50
    penalty: float = 0.001
    rate: float = 0.01
    epochs: int = 20
    seed: int = 0

    def fit(
        self, training: DataFrame, held_out: DataFrame | None = None
    ) -> ItemAutoencoder:
        """Fit on one rating per (user, movie), recording training and held-out error per epoch."""
        width, history = self.hidden_units, History()
        with UserBlocks(training, held_out, width=3 * width) as blocks:
            mean = blocks.mean or MIN_RATING + RATING_RANGE / 2
            dense = {"hidden_bias": np.zeros(width)}
            users, tables = blocks.users, {}
            schemas = {
                "users": blocks.user_schema(*_USER_VECTORS, "bias float"),
                "movie": "movie_id bigint, input array<float>",
            }

            weight_schema = (
                "user_id bigint, n_ratings bigint, bias float, "
                + ", ".join(_USER_VECTORS[:2])
            )

            def build_model() -> ItemAutoencoder:
                user_rows = blocks.map(
                    users.drop(*_MOMENTS), _get_user_rows, {"users": weight_schema}
                )
                weights = (
                    rows_of(user_rows, "users")
                    .filter("n_ratings > 0")
                    .select("user_id", "encoder", "decoder", "bias")
                )
                weights = (
                    weights.dropDuplicates(["user_id"])
                    if blocks.splits_users
                    else weights
                )
                return ItemAutoencoder(
                    blocks.mean, width, blocks.give(weights), blocks.give(codes)
                )

            for epoch in range(self.epochs + 1 if blocks.n_ratings else 1):
                if epoch and blocks.splits_users:
                    gradient_fn = partial(user_gradients, width=width)
                    tables["user"] = blocks.split_user_sums(
                        users.drop("encoder", *_MOMENTS),
                        gradient_fn,
                        2 * width + 1,
                        **tables,
                    )
                step_fn = partial(self._step, epoch=epoch, mean=mean)
                updated = blocks.map(users, step_fn, schemas, packs="lists", **tables)
                updated = blocks.store("users", updated)
                users = rows_of(updated, "users")
                codes = blocks.store(
                    "codes",
                    _encode_movies(rows_of(updated, "movie"), dense["hidden_bias"]),
                )
                movies, metrics = _backpropagate(blocks, users, codes, width, mean)
                tables = {"movie": movies}
                adam_step(
                    dense, "hidden_bias", np.array(metrics["hidden_bias"]), self.rate
                )
                if epoch:
                    history.note(
                        epoch=epoch,
                        **compute_error_metrics(
                            "train", blocks.n_ratings, metrics["train"]
                        ),
                        **blocks.held_out_figures(
                            metrics["held_out"], lambda df: build_model().predict(df)
                        ),
                    )
            return replace(build_model(), history=history)

    def _step(self, block: Block, epoch: int, mean: float) -> dict[str, pa.Table]:
        """Update user weights (initialise them in epoch 0), then recompute movie hidden inputs."""
        width = self.hidden_units
        state = self._moved(block, epoch) if epoch else self._start(block, mean)
        encoder, decoder, bias = np.hsplit(state["weights"], [width, 2 * width])
        moments = {name: state[f"{name}.weights"] for name in _MOMENTS}
        scaled_ratings = _normalize_ratings(block)[block.train, None]
        inputs = block.weighted_sums("movie", encoder, "user", scaled_ratings)
        is_rated = block.axis("movie").n_training > 0
        return {
            "users": block.with_columns(
                encoder=encoder, decoder=decoder, bias=bias[:, 0], **moments
            ),
            "movie": block.keyed("movie", is_rated, input=inputs),
        }

    def _start(self, block: Block, mean: float) -> Arrays:
        samples = (
            keyed_uniform(self.seed, block.axis("user").ids, 2 * self.hidden_units)
            - 0.5
        )
        layers = samples * np.sqrt(12) * INIT_STDDEV
        # With hidden activations near 0.5, these biases initialise outputs near the mean rating.
        scaled_mean = np.clip((mean - MIN_RATING) / RATING_RANGE, 0.01, 0.99)
        bias = (
            np.log(scaled_mean / (1 - scaled_mean))
            - layers[:, self.hidden_units :].sum(axis=1) / 2
        )
        weights = np.column_stack([layers, bias]).astype(np.float32)
        return {"weights": weights} | {
            f"{name}.weights": 0 * weights for name in _MOMENTS
        }

    def _moved(self, block: Block, epoch: int) -> Arrays:
        width = self.hidden_units
        n_params = 2 * self.hidden_units + 1
        layers = (
            to_matrix(block.users[name], width) for name in ("encoder", "decoder")
        )
        weights = np.column_stack([*layers, block.users["bias"].to_numpy()])
        state = {
            f"{name}.weights": to_matrix(block.users[name], n_params)
            for name in _MOMENTS
        }
        state |= {"weights": weights, "steps.weights": epoch - 1}
        gradient = block.values(
            "user", "total", n_params, own=user_gradients(block, width)
        )
        gradient[:, :-1] += self.penalty * block.n_ratings[:, None] * weights[:, :-1]
        adam_step(state, "weights", gradient, self.rate)
        return state


def movie_gradients(block: Block, width: int, mean: float) -> dict[str, pa.Table]:
    """Compute each movie's squared errors and hidden pre-activation gradient (`by_input`)."""
    user_idx = block.axis("user").index
    movie_idx = block.axis("movie").index
    hidden, decoders, error, logit_grad = _decode(block, width)
    is_known = (block.n_ratings[user_idx] > 0) & block.is_listed("movie")[movie_idx]
    sq_errors = np.square(
        np.where(is_known, RATING_RANGE * error, mean - block["rating"]),
        dtype=np.float64,
    )
    hidden_grad = block.weighted_sums("movie", decoders, "user", logit_grad)
    sums = {
        "by_input": hidden_grad * hidden * (1 - hidden),
        "train": block.training_sums("movie", sq_errors[block.train]),
        "held_out": sum_by(movie_idx[block.held], sq_errors[block.held], len(hidden)),
    }
    return {"movie": block.keyed("movie", **sums)}


def user_gradients(block: Block, width: int) -> np.ndarray:
    """Return the concatenated encoder, decoder and bias gradients for each user."""
    (hidden, *_, logit_grad), ratings = (
        _decode(block, width),
        _normalize_ratings(block)[block.train, None],
    )
    layers = (block.values("movie", "by_input", width), ratings), (hidden, logit_grad)
    grads = [
        block.weighted_sums("user", table, "movie", weights)
        for table, weights in layers
    ]
    return np.hstack([*grads, block.training_sums("user", logit_grad)])


def _encode_movies(partial_inputs: DataFrame, hidden_bias: np.ndarray) -> DataFrame:
    """Compute each movie's `hidden` activations from the per-block partial sums in `input`."""
    totals = sum_vectors_by_key(partial_inputs, ["movie_id"], "input", len(hidden_bias))
    hidden = zip_with(
        "total", constant_array(hidden_bias), lambda x, bias: sigmoid(x + bias)
    )
    return totals.select("movie_id", hidden.cast("array<float>").alias("hidden"))


def _backpropagate(
    blocks: UserBlocks, users: DataFrame, codes: DataFrame, width: int, mean: float
) -> tuple[DataFrame, dict]:
    """Return movie codes with gradients, plus total squared errors and the hidden bias gradient."""
    schemas = {
        "movie": "movie_id bigint, by_input array<float>, train double, held_out double"
    }
    gradient_fn = partial(movie_gradients, width=width, mean=mean)
    partial_sums = blocks.map(
        users.drop("encoder", *_MOMENTS), gradient_fn, schemas, movie=codes
    )
    error_aggs = (F.sum(name).alias(name) for name in ("train", "held_out"))
    totals = rows_of(partial_sums, "movie").groupBy("movie_id")
    totals = totals.agg(vector_sum("by_input", width).alias("by_input"), *error_aggs)
    movies, metrics = blocks.measure(
        "movies",
        totals.join(codes, "movie_id", "left"),
        train="sum(train)",
        held_out="sum(held_out)",
        hidden_bias=vector_sum("by_input", width),
    )
    return (
        movies.dropna(subset="hidden").select("movie_id", "hidden", "by_input"),
        metrics,
    )


def _get_user_rows(block: Block) -> dict[str, pa.Table]:
    return {"users": block.users}


def _normalize_ratings(block: Block) -> np.ndarray:
    return (block["rating"] - MIN_RATING) / RATING_RANGE


def _decode(block: Block, width: int) -> tuple[np.ndarray, ...]:
    """Return hidden activations, decoders, per-rating errors and training-row logit gradients."""
    user_idx = block.axis("user").index
    hidden = block.values("movie", "hidden", width)
    decoders = to_matrix(block.users["decoder"], width)
    movie_idx = block.axis("movie").index
    chunks = (
        slice(start, start + _CHUNK_ROWS)
        for start in range(0, len(user_idx), _CHUNK_ROWS)
    )
    dots = [
        rowwise_dot(decoders.take(user_idx[chunk], 0), hidden.take(movie_idx[chunk], 0))
        for chunk in chunks
    ]
    output = logistic(np.concatenate(dots) + block.users["bias"].to_numpy()[user_idx])
    error = output - _normalize_ratings(block)
    return hidden, decoders, error, (error * output * (1 - output))[block.train, None]

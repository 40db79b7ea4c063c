"""Models with one-hot inputs: a factorisation machine and a small neural network.

Multiplying a weight matrix by a one-hot vector is an embedding lookup. The weights are therefore
stored as tables keyed by user, movie or time bin, and one-hot vectors are never materialised.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, greatest, lit

from starweave.functions.arrays import Arrays, rowwise_dot
from starweave.functions.timeline import closed_bin
from starweave.functions.vectors import dot
from starweave.models.base import Learning, RatingModel, join_parameters
from starweave.models.descent import SgdTrainer, Tables, ParameterSpec

INDICATORS = ("user", "movie", "bin")


@dataclass
class FactorizationMachine(RatingModel):
    """Factorisation machine (Rendle, 2010) with `weight` and `factors` per user, movie and bin."""

    intercept: float | None
    rank: int
    users: DataFrame
    movies: DataFrame
    bins: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Sum the intercept, linear terms and pairwise interactions; unseen keys contribute 0."""
        binned = df.withColumn("time_bin", closed_bin())
        joined = join_parameters(
            binned, user=self.users, movie=self.movies, bin=self.bins
        )
        weights = [coalesce(f"{name}_weight", lit(0.0)) for name in INDICATORS]
        interactions = [
            dot(f"{a}_factors", f"{b}_factors", self.rank)
            for a, b in combinations(INDICATORS, 2)
        ]
        pred = sum(weights + interactions, lit(self.intercept).cast("double"))
        return joined.select(*df.columns, pred.alias("pred"))


@dataclass(frozen=True, kw_only=True)
class FactorizationMachineTrainer(SgdTrainer):
    """Fits a `FactorizationMachine` whose intercept is the mean rating.

    Time bin parameters use a lower learning rate because every rating in the bin updates them.
    """

    rank: int = 16
    decay: float = 0.95
    deviation: float = 0.1
    learning: Learning = Learning(0.02, 0.04)
    bin_learning: Learning = Learning(0.0005, 0.1)

    def rating_columns(self) -> list[Column]:
        return [closed_bin().alias("time_bin")]

    def model(self, mean: float | None, tables: Tables) -> FactorizationMachine:
        return FactorizationMachine(mean, self.rank, *map(tables.get, INDICATORS))

    def terms(self) -> dict[str, ParameterSpec]:
        specs = {}
        for axis in INDICATORS:
            learning = self.bin_learning if axis == "bin" else self.learning
            stddev = 0.0 if axis == "bin" else self.deviation
            specs[f"{axis}_weight"] = ParameterSpec(axis, "weight", learning)
            specs[f"{axis}_factors"] = ParameterSpec(
                axis, "factors", learning, self.rank, stddev
            )
        return specs

    def forward(self, values: Arrays) -> tuple[np.ndarray, Arrays]:
        factor_sum = sum(values[f"{axis}_factors"] for axis in INDICATORS)
        pred, grads = 0, {}
        for axis in INDICATORS:
            weight = values[f"{axis}_weight"]
            factors = values[f"{axis}_factors"]
            other_factors = factor_sum - factors
            pred += weight[:, 0] + rowwise_dot(factors, other_factors) / 2
            grads |= {
                f"{axis}_weight": np.ones_like(weight),
                f"{axis}_factors": other_factors,
            }
        return pred, grads


@dataclass
class OneHotNetwork(RatingModel):
    """Network with one-hot user and movie inputs, one ReLU hidden layer and a linear output."""

    hidden_biases: list[float]
    output_weights: list[float]
    output_bias: float | None
    users: DataFrame
    movies: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Run the forward pass; an unseen user or movie is encoded as all zeros."""
        joined = join_parameters(df, user=self.users, movie=self.movies)
        pred = lit(self.output_bias).cast("double")
        for i, (bias, weight) in enumerate(
            zip(self.hidden_biases, self.output_weights, strict=True)
        ):
            inputs = expr(
                f"coalesce(user_weights[{i}], 0D) + coalesce(movie_weights[{i}], 0D)"
            )
            pred += weight * greatest(inputs + bias, lit(0.0))
        return joined.select(*df.columns, pred.alias("pred"))


@dataclass(frozen=True, kw_only=True)
class OneHotNetworkTrainer(SgdTrainer):
    """Fits a `OneHotNetwork`. Dense layers use an axis with a single key shared by all rows."""

    epochs: int = 3
    batch_rows: int = 500
    track_training_error: bool = True
    hidden_units: int = 10
    learning: Learning = Learning(0.05, 0.0)
    dense_learning: Learning = Learning(0.0005, 0.0)

    def rating_columns(self) -> list[Column]:
        return [lit(0).alias("layer_no")]

    def model(self, mean: float | None, tables: Tables) -> OneHotNetwork:
        if mean is None:
            return OneHotNetwork([], [], None, tables["user"], tables["movie"])
        biases, weights, bias = (
            tables["dense"].select("biases", "weights", "bias").first()
        )
        return OneHotNetwork(
            biases, weights, mean + bias, tables["user"], tables["movie"]
        )

    def terms(self) -> dict[str, ParameterSpec]:
        width = self.hidden_units
        return {
            "user_weights": ParameterSpec(
                "user", "weights", self.learning, width, deviation=0.02
            ),
            "movie_weights": ParameterSpec(
                "movie", "weights", self.learning, width, deviation=0.02
            ),
            # Use a positive initial bias so that all ReLUs start active and receive gradients.
            "hidden_biases": ParameterSpec(
                "dense", "biases", self.dense_learning, width, start=0.5
            ),
            "output_weights": ParameterSpec(
                "dense", "weights", self.dense_learning, width, width**-0.5
            ),
            "output_bias": ParameterSpec("dense", "bias", self.learning),
        }

    def forward(self, values: Arrays) -> tuple[np.ndarray, Arrays]:
        inputs = (
            values["user_weights"] + values["movie_weights"] + values["hidden_biases"]
        )
        hidden = inputs.clip(min=0)
        input_grad = values["output_weights"] * (hidden > 0)
        grads = dict.fromkeys(
            ("user_weights", "movie_weights", "hidden_biases"), input_grad
        )
        grads |= {
            "output_weights": hidden,
            "output_bias": np.ones_like(values["output_bias"]),
        }
        return (
            rowwise_dot(hidden, values["output_weights"]) + values["output_bias"][:, 0],
            grads,
        )

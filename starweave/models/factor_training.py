"""SGD trainers for the bias and factor models in `starweave.models.factors`."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starweave.domain import DRIFT_EXPONENT
from starweave.functions.arrays import (
    Arrays,
    Groups,
    factorize_ids,
    keyed_uniform,
    put_rows,
    rowwise_dot,
)
from starweave.functions.timeline import half_open_bin
from starweave.functions.vectors import vector_sum
from starweave.models.base import Learning
from starweave.models.descent import SgdTrainer, Tables, ParameterSpec, compute_deltas
from starweave.models.factors import FactorModel, collect_bin_biases
from starweave.operators.block_arrays import Block
from starweave.operators.joins import shuffle_join
from starweave.operators.user_blocks import UserBlocks, rows_of
from starweave.sources.storage import materialize

_IMPLICIT = "movie_implicit_factors"
_IMPLICIT_SUM = "user_implicit_sum"


@dataclass(frozen=True, kw_only=True)
class FactorTrainer(SgdTrainer):
    """SGD trainer for a factor model. A term is included if its `Learning` are set.

    Setting `day_bias` makes the model time-aware, which requires ratings with valid days.
    """

    user_bias: Learning
    movie_bias: Learning
    rank: int = 0
    factors: Learning | None = None
    deviation: float = 0.1
    day_bias: Learning | None = None
    user_drift: Learning | None = None
    bin_bias: Learning | None = None
    factor_drift: Learning | None = None
    day_factors: Learning | None = None
    clipped: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        time_terms = (
            self.user_drift,
            self.bin_bias,
            self.factor_drift,
            self.day_factors,
        )
        if any(time_terms) and not self.day_bias:
            raise ValueError("a model with time terms needs a day_bias")
        if self.day_bias and not (self.user_drift and self.bin_bias):
            raise ValueError("a time-aware model needs a user_drift and a bin_bias")
        if bool(self.rank) != bool(self.factors):
            raise ValueError(
                "give both a rank and the learning of the factors, or neither"
            )

    def terms(self) -> dict[str, ParameterSpec]:
        terms = {
            "user_bias": ParameterSpec("user", "bias", self.user_bias),
            "user_drift": ParameterSpec("user", "drift", self.user_drift),
            "day_bias": ParameterSpec("user_day", "bias", self.day_bias),
            "movie_bias": ParameterSpec("movie", "bias", self.movie_bias),
            "bin_bias": ParameterSpec("movie_bin", "bias", self.bin_bias),
            "user_factors": ParameterSpec(
                "user", "factors", self.factors, self.rank, self.deviation
            ),
            "user_factor_drift": ParameterSpec(
                "user", "factor_drift", self.factor_drift, self.rank
            ),
            "day_factors": ParameterSpec(
                "user_day", "factors", self.day_factors, self.rank
            ),
            "movie_factors": ParameterSpec(
                "movie", "factors", self.factors, self.rank, self.deviation
            ),
        }
        return {name: term for name, term in terms.items() if term.learning}

    def rating_columns(self) -> list[Column]:
        return (
            [col("day_no"), half_open_bin().alias("time_bin")] if self.day_bias else []
        )

    def user_means(self) -> dict[str, str]:
        return {"mean_day": "day_no"} if self.day_bias else {}

    def model(self, mean: float | None, tables: Tables) -> FactorModel:
        movies = tables["movie"]
        if self.day_bias:
            bin_biases = (
                tables["movie_bin"].groupBy("movie_id").agg(collect_bin_biases())
            )
            movies = materialize(shuffle_join(movies, bin_biases, "movie_id"))
        user_days = tables.get("user_day")
        return FactorModel(
            mean, self.rank, tables["user"], movies, user_days, self.clipped
        )

    def forward(self, values: Arrays) -> tuple[np.ndarray, Arrays]:
        ones = np.ones_like(values["user_bias"])
        dev = values.get("dev")
        pred_grads = {name: ones for name in values if name.endswith("_bias")}
        if self.user_drift:
            pred_grads["user_drift"] = dev
        pred = sum(values[name] * grad for name, grad in pred_grads.items())[:, 0]
        if not self.rank:
            return pred, pred_grads

        movie_vectors = values["movie_factors"]
        user_vectors = values["user_factors"]
        for name in ("day_factors", _IMPLICIT_SUM):
            if name in values:
                user_vectors += values[name]
        if self.factor_drift:
            user_vectors += values["user_factor_drift"] * dev
            pred_grads["user_factor_drift"] = movie_vectors * dev
        pred_grads |= {
            "user_factors": movie_vectors,
            "day_factors": movie_vectors,
            "movie_factors": user_vectors,
        }
        return pred + rowwise_dot(movie_vectors, user_vectors), pred_grads

    def load(self, block: Block) -> Arrays:
        state = super().load(block)
        if self.day_bias:
            state["dev"] = block.remembered("dev", _day_deviations)
        return state

    def gather(self, block: Block, state: Arrays, rows: np.ndarray) -> Arrays:
        values = super().gather(block, state, rows)
        return (
            values | {"dev": state["dev"].take(rows, axis=0)}
            if self.day_bias
            else values
        )


@dataclass(frozen=True, kw_only=True)
class ImplicitFactorTrainer(FactorTrainer):
    """SGD trainer for a factor model with implicit feedback (SVD++).

    Each epoch processes a block's users in a few groups. A group's implicit sums are frozen while
    training on its ratings, and the implicit factors are then updated once. This costs two passes
    over those ratings rather than one pass per rating.

    Users split across blocks get the same update once per epoch. Their partial implicit sums are
    aggregated before the epoch, and the gradients of those sums after it. Each block then
    backpropagates the total gradient to the user's movies in that block.
    """

    implicit_deviation: float = 0.0
    user_groups: int = 4

    def all_terms(self) -> dict[str, ParameterSpec]:
        implicit_term = ParameterSpec(
            "movie",
            "implicit_factors",
            self.factors,
            self.rank,
            self.implicit_deviation,
        )
        return self.terms() | {_IMPLICIT: implicit_term}

    def derived_terms(self) -> dict[str, ParameterSpec]:
        return {
            _IMPLICIT_SUM: ParameterSpec(
                "user", "implicit_sum", self.factors, self.rank
            )
        }

    def completed(self, blocks: UserBlocks, shared: Tables) -> Tables:
        if not blocks.splits_users:
            return shared

        def compute_partial_sums(block: Block) -> np.ndarray:
            implicit_factors = block.values("movie", "implicit_factors", self.rank)
            sums = block.training_sums(
                "user", implicit_factors[block.training_index("movie")]
            )
            return sums / np.sqrt(block.n_ratings, dtype=np.float32)[:, None]

        sums = blocks.split_user_sums(
            blocks.users, compute_partial_sums, self.rank, movie=shared["movie"]
        )
        users = shared["user"].join(
            sums.withColumnRenamed("total", "implicit_sum"), "user_id"
        )
        return shared | {"user": users}

    def changes(self, blocks: UserBlocks, shared: Tables, result: DataFrame) -> Tables:
        deltas = super().changes(blocks, shared, result)
        terms = {_IMPLICIT: self.all_terms()[_IMPLICIT]}
        if not blocks.splits_users:
            return deltas

        def backpropagate(block: Block) -> dict[str, pa.Table]:
            initial_state = {
                _IMPLICIT: block.values("movie", "implicit_factors", self.rank)
            }
            state = {
                _IMPLICIT: initial_state[_IMPLICIT].copy(),
                f"strain.{_IMPLICIT}": np.zeros(block.axis("movie").size),
                "epoch": block.tables["user"]["epoch"][0].as_py(),
            }
            neg_grad = block.values("user", "pull", self.rank)
            scaled_curvature = block.values("user", "strain", 1)
            self._step_implicit(
                block,
                state,
                np.arange(block.train.stop),
                neg_grad,
                scaled_curvature[:, 0],
            )
            return {"movie": compute_deltas(block, terms, initial_state, state)}

        user_neg_grads = (
            deltas["user"]
            .groupBy("user_id", "epoch")
            .agg(
                vector_sum("pull", self.rank).alias("pull"),
                F.sum("factors_strain").alias("strain"),
            )
        )
        implicit_deltas = blocks.map(
            blocks.users.filter("is_split"),
            backpropagate,
            {"movie": self.change_schema("movie", terms)},
            user=blocks.store("pulls", user_neg_grads),
            movie=shared["movie"],
        )
        movie_deltas = deltas["movie"].unionByName(
            rows_of(implicit_deltas, "movie"), allowMissingColumns=True
        )
        return deltas | {"movie": movie_deltas}

    def change_schema(self, axis: str, terms: dict[str, ParameterSpec]) -> str:
        schema = super().change_schema(axis, terms)
        return f"{schema}, pull array<float>, epoch int" if axis == "user" else schema

    def load(self, block: Block) -> Arrays:
        sums = block.values("user", "implicit_sum", self.rank)
        return super().load(block) | {_IMPLICIT_SUM: sums}

    def learn(
        self,
        block: Block,
        state: Arrays,
        shared_terms: dict[str, dict[str, ParameterSpec]],
    ) -> dict[str, pa.Table]:
        state["pull"] = np.zeros_like(state["user_factors"])
        deltas = super().learn(block, state, shared_terms)
        if "user" in deltas:
            indices, _ = block.axis("user").find(deltas["user"])
            neg_grads = block.keyed("user", indices, pull=state["pull"])["pull"]
            epochs = pa.array(np.full(len(indices), state["epoch"]))
            deltas["user"] = (
                deltas["user"]
                .append_column("pull", neg_grads)
                .append_column("epoch", epochs)
            )
        return deltas

    def gather(self, block: Block, state: Arrays, rows: np.ndarray) -> Arrays:
        sums = state[_IMPLICIT_SUM].take(block.axis("user").index.take(rows), axis=0)
        return super().gather(block, state, rows) | {_IMPLICIT_SUM: sums}

    def run_epoch(self, block: Block, state: Arrays) -> None:
        users = block.axis("user")
        rows = self.shuffled_rows(block, state)
        n_groups = min(
            self.user_groups, max(len(rows) // (2 * (self.batch_rows or 1)), 1)
        )
        user_group_ids = np.floor(
            n_groups * keyed_uniform([self.seed, state["epoch"]], users.ids, 1)[:, 0]
        )
        row_group_ids = user_group_ids.take(users.index.take(rows))
        for group_id in range(n_groups):
            group_rows = rows[row_group_ids == group_id]
            unsplit_rows = _refresh_implicit_sums(block, state, group_rows)
            self.descend(block, state, group_rows, {"user_factors": state["pull"]})
            self._step_implicit(
                block, state, unsplit_rows, state["pull"], state["strain.user_factors"]
            )

    def errors(self, block: Block, state: Arrays, part: slice) -> np.ndarray:
        user_index = block.axis("user").index
        is_evaluated = np.zeros(block.axis("user").size, bool)
        is_evaluated[user_index[part]] = True
        _refresh_implicit_sums(
            block, state, np.flatnonzero(is_evaluated.take(user_index[block.train]))
        )
        return super().errors(block, state, part)

    def _step_implicit(
        self,
        block: Block,
        state: Arrays,
        rows: np.ndarray,
        neg_grad: np.ndarray,
        scaled_curvature: np.ndarray,
    ) -> None:
        """Update implicit factors of the movies in `rows` from per-user gradients and curvature."""
        user_index = block.axis("user").index[rows]
        n_ratings = block.n_ratings[user_index]
        # The implicit sum shares the user factors' curvature from ratings, not from regularization.
        family = self.terms()["user_factors"].family
        family_terms = (term for term in self.terms().values() if term.family == family)
        penalties = sum(
            self.rate(term, state) * term.learning.penalty for term in family_terms
        )
        rating_curvature = (scaled_curvature[user_index] - penalties * n_ratings).clip(
            min=0
        )

        term = self.all_terms()[_IMPLICIT]
        movie_groups = Groups(block.axis("movie").index[rows])
        movie_curvature = movie_groups.sum(
            rating_curvature + self.rate(term, state) * term.learning.penalty
        )
        unique_users, inverse = factorize_ids(user_index)
        scaled_neg_grad = neg_grad.take(unique_users, axis=0)
        scaled_neg_grad *= (block.n_ratings[unique_users] ** -0.5).astype(np.float32)[
            :, None
        ]
        self.move(
            state,
            _IMPLICIT,
            term,
            movie_groups,
            movie_groups.sum_rows(scaled_neg_grad, inverse),
            movie_curvature,
        )


def _day_deviations(block: Block) -> np.ndarray:
    mean_days = block.users["mean_day"].to_numpy()[block.axis("user").index]
    day_offset = (block["day_no"] - mean_days).astype(np.float32)[:, None]
    return np.sign(day_offset) * np.abs(day_offset) ** DRIFT_EXPONENT


def _refresh_implicit_sums(block: Block, state: Arrays, rows: np.ndarray) -> np.ndarray:
    """Recompute the implicit sums of the unsplit users in `rows`, and return these users' rows."""
    user_index = block.axis("user").index.take(rows)
    is_unsplit = ~block.is_listed("user").take(user_index)
    unsplit_rows = rows[is_unsplit]
    user_groups = Groups(user_index[is_unsplit])
    sums = user_groups.sum_rows(
        state[_IMPLICIT], block.axis("movie").index.take(unsplit_rows)
    )
    sums /= np.sqrt(block.n_ratings[user_groups.keys], dtype=np.float32)[:, None]
    put_rows(state[_IMPLICIT_SUM], user_groups.keys, sums)
    return unsplit_rows

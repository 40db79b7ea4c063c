"""Stochastic gradient descent on squared error, run on all blocks of ratings at once.

In an epoch every block takes mini-batch steps on its own ratings, starting from the same shared
parameters. Their changes must then be merged: adding them diverges for a popular movie, and
averaging them starves a rare one. Sequential descent shows what lies between. Call the sum of
rate times curvature over some ratings their `strain`. One by one, they would move a parameter the
share 1 - exp(-strain) of the way to where they want it: their `reach`. So changes are added and
then scaled to the reach of all their ratings together. The same rule damps a mini-batch in which
one user or movie has many rows. A `pull` is a summed error gradient, pointing downhill.

An epoch is one pass over the users' rows, which hold their ratings and their own parameters. It
returns these anew, block by block as bytes, and rows of changes to the `shared` tables: those of the
movies, and of any users that are split over blocks. An aggregate and a join apply the changes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from starweave.functions.arrays import (
    Arrays,
    Groups,
    arrow_batch_column,
    keyed_uniform,
    put_rows,
    rowwise_dot,
    to_matrix,
)
from starweave.functions.vectors import sum_vectors_by_key
from starweave.models.base import History, Learning, RatingModel
from starweave.operators.block_arrays import (
    AXIS_KEYS,
    Block,
    encode_keys,
    nest_rows,
    unnest_rows,
)
from starweave.operators.parallel import run_concurrently
from starweave.operators.rating_matrix import compute_error_metrics
from starweave.operators.user_blocks import MIN_BLOCK_ROWS, UserBlocks, rows_of

MIN_BATCHES = 16
MAX_BATCH_ROWS = 4000
# Errors are measured on so many values per term at a time, which stay in a core's cache.
CACHED_VALUES = 64_000

_SCALAR_COLUMNS = {"bias", "weight", "drift"}
_USER_AXES = ("user", "user_day")
_EPSILON = 1e-30

# Parameter tables by axis.
Tables = dict[str, DataFrame]


class ParameterSpec(NamedTuple):
    """Parameters in the `column` of the table of an `axis`: `width` values per key.

    They start random with standard `deviation` around `start`.
    """

    axis: str
    column: str
    learning: Learning
    width: int = 1
    deviation: float = 0.0
    start: float = 0.0

    @property
    def family(self) -> tuple[str, bool]:
        """Terms of one family, such as a user's bias and day bias, can absorb the same error."""
        return self.axis.partition("_")[0], self.width > 1

    @property
    def sql_type(self) -> str:
        """The type of its column."""
        return "float" if self.column in _SCALAR_COLUMNS else "array<float>"

    def as_column(self, values: np.ndarray) -> np.ndarray:
        """Values by key and place, in the shape of its column."""
        return values[:, 0] if self.column in _SCALAR_COLUMNS else values


@dataclass(frozen=True, kw_only=True)
class SgdTrainer(ABC):
    """The schedule and the steps of the descent. A subclass supplies the model.

    A mini-batch has at least `batch_rows`, unless the input or the largest allowed block has fewer;
    by default it is small enough to follow descent rating by rating. Rates are multiplied by
    `decay` after each epoch.
    """

    epochs: int = 20
    batch_rows: int | None = None
    decay: float = 1.0
    track_training_error: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        if self.epochs < 1:
            raise ValueError("train for at least one epoch")

    @abstractmethod
    def terms(self) -> dict[str, ParameterSpec]:
        """The model's parameters by name."""

    @abstractmethod
    def forward(self, values: Arrays) -> tuple[np.ndarray, Arrays]:
        """From each row's values: its prediction less the mean, and its slope by each term."""

    @abstractmethod
    def model(self, mean: float | None, tables: Tables) -> RatingModel:
        """The model with these parameter tables."""

    def all_terms(self) -> dict[str, ParameterSpec]:
        """The `terms`, and any that a subclass moves by steps of its own."""
        return self.terms()

    def derived_terms(self) -> dict[str, ParameterSpec]:
        """Values per user that follow from the parameters, and go into the model with them."""
        return {}

    def rating_columns(self) -> list[Column]:
        """What the model needs of a rating besides its user and movie."""
        return []

    def user_means(self) -> dict[str, str]:
        """The averages of a user's `rating_columns` that the model needs, by name."""
        return {}

    def blocks(self, training: DataFrame, held_out: DataFrame | None) -> UserBlocks:
        """The users in blocks of a size that suits the model and its mini-batches."""
        return UserBlocks(
            training,
            held_out,
            width=max(term.width for term in self.all_terms().values()),
            min_rows=max(MIN_BLOCK_ROWS, 2 * (self.batch_rows or 0)),
            extra_columns=self.rating_columns(),
            user_means=self.user_means(),
        )

    def fit(
        self, training: DataFrame, held_out: DataFrame | None = None
    ) -> RatingModel:
        """Train on `training`, noting the error on `held_out` after every epoch."""
        history = History()
        with self.blocks(training, held_out) as blocks:
            axes = dict.fromkeys(term.axis for term in self.all_terms().values())
            axes = [
                axis for axis in axes if blocks.splits_users or axis not in _USER_AXES
            ]
            users, start = blocks.users, partial(self._start_table, blocks)
            shared = dict(zip(axes, run_concurrently(blocks.session, start, axes)))

            def predict(rows: DataFrame) -> DataFrame:
                measured, _ = self._pass(blocks, users, shared, n_done, learns=False)
                return self._export(blocks, measured, shared).predict(rows)

            # A pass first measures what the epoch before has left; the last does only that.
            n_epochs = self.epochs if blocks.n_ratings else 0
            for n_done in range(n_epochs + 1):
                shared = self.completed(blocks, shared)
                result, squares = self._pass(
                    blocks, users, shared, n_done, n_done < n_epochs
                )
                if n_done:
                    n_measured = (
                        blocks.n_ratings if self._measures_training(n_done) else 0
                    )
                    history.note(
                        epoch=n_done,
                        **blocks.held_out_figures(squares["held_out"], predict),
                        **compute_error_metrics("train", n_measured, squares["train"]),
                    )
                if n_done < n_epochs:
                    users, shared = rows_of(result, "users"), self._merged(
                        blocks, shared, result
                    )
            return replace(self._export(blocks, result, shared), history=history)

    def completed(self, blocks: UserBlocks, shared: Tables) -> Tables:
        """The shared tables with the `derived_terms` of the split users."""
        return shared

    def changes(self, blocks: UserBlocks, shared: Tables, result: DataFrame) -> Tables:
        """The rows of changes that an epoch's `result` makes to each shared table."""
        return {axis: rows_of(result, axis) for axis in shared}

    def _terms_on(self, axis: str, derived: bool = False) -> dict[str, ParameterSpec]:
        terms = self.all_terms() | (self.derived_terms() if derived else {})
        return {name: term for name, term in terms.items() if term.axis == axis}

    def _measures_training(self, n_done: int) -> bool:
        return self.track_training_error or n_done == self.epochs

    def _start_table(self, blocks: UserBlocks, axis: str) -> DataFrame:
        terms = self._terms_on(axis)
        keys = AXIS_KEYS[axis]

        def draw(*columns: pa.Array) -> Arrays:
            ids = encode_keys(column.to_numpy() for column in columns)
            return _columns(
                terms, {name: self._start_values(name, ids) for name in terms}
            )

        users = blocks.users.filter("is_split") if axis in _USER_AXES else blocks.users
        rated = (
            users.select("user_id", inline("ratings")).filter("NOT held").select(keys)
        )
        drawn = rated.distinct().withColumn(
            "start", arrow_batch_column(draw, _terms_to_ddl(terms), *keys)
        )
        return blocks.store(axis, drawn.select(*keys, "start.*"))

    def _start_values(self, name: str, ids: np.ndarray) -> np.ndarray:
        term = self.all_terms()[name]
        values = np.full((len(ids), term.width), term.start, np.float32)
        if term.deviation:
            draws = keyed_uniform([self.seed, *name.encode()], ids, term.width)
            values += (draws - 0.5) * (np.sqrt(12) * term.deviation)
        return values

    def _pass(
        self,
        blocks: UserBlocks,
        users: DataFrame,
        shared: Tables,
        n_done: int,
        learns: bool,
    ) -> tuple[DataFrame, dict]:
        """Sum the squared errors of the present parameters, and then, if it `learns`, move them."""
        mean = blocks.mean or 0.0
        changed = {a: self._terms_on(a) for a in shared if learns}
        own = self._terms_on("user", derived=not learns)
        by_day = self._terms_on("user_day")

        def work(block: Block) -> dict[str, pa.Table]:
            state = self.load(block) | {"mean": mean, "epoch": n_done}
            measured = (
                block.train
                if not learns or self._measures_training(n_done)
                else slice(0, 0)
            )
            squares = {
                name: [
                    np.square(self.errors(block, state, part), dtype=np.float64).sum()
                ]
                for name, part in (("train", measured), ("held_out", block.held))
            }
            rows = self.learn(block, state, changed) if learns else {}
            columns = _columns(own, state)
            if by_day:
                is_rated = block.axis("user_day").n_training > 0
                days = block.keyed("user_day", is_rated, **_columns(by_day, state))
                columns["days"] = nest_rows(days, block.axis("user").ids)
            return rows | {
                "users": block.with_columns(**columns),
                "squares": pa.table(squares),
            }

        days = (
            [f"days array<struct<day_no int, {_terms_to_ddl(by_day)}>>"]
            if by_day
            else []
        )
        outputs = {
            "users": blocks.user_schema(_terms_to_ddl(own), *days, with_ratings=learns),
            "squares": "train double, held_out double",
            **{
                axis: self.change_schema(axis, terms) for axis, terms in changed.items()
            },
        }
        result = blocks.map(
            users, work, outputs, packs="blocks" if learns else None, **shared
        )
        name = "epoch" if learns else "measured"
        return blocks.measure(
            name, result, train="sum(squares.train)", held_out="sum(squares.held_out)"
        )

    def _merged(self, blocks: UserBlocks, shared: Tables, result: DataFrame) -> Tables:
        changes = self.changes(blocks, shared, result)

        def merge(axis: str) -> DataFrame:
            terms = self._terms_on(axis).values()
            return blocks.store(
                axis, apply_deltas(shared[axis], changes[axis], list(terms))
            )

        return dict(zip(shared, run_concurrently(blocks.session, merge, shared)))

    def _export(
        self, blocks: UserBlocks, measured: DataFrame, shared: Tables
    ) -> RatingModel:
        users = rows_of(measured, "users").filter("n_ratings > 0")
        tables = shared | {"user": users}
        if self._terms_on("user_day"):
            tables["user_day"] = users.select("user_id", "is_split", inline("days"))

        def export(axis: str) -> DataFrame:
            table, keys = tables[axis], AXIS_KEYS[axis]
            columns = [col(key).cast("bigint") for key in keys]
            for term in self._terms_on(axis, derived=True).values():
                is_number = term.column in _SCALAR_COLUMNS
                columns.append(
                    col(term.column).cast("double") if is_number else term.column
                )
            columns += self.user_means() if axis == "user" else ()
            if axis in _USER_AXES and blocks.splits_users:
                pieces = table.filter("is_split").select(columns).dropDuplicates(keys)
                table = table.filter("NOT is_split").select(columns).union(pieces)
            return blocks.give(table.select(columns))

        return self.model(
            blocks.mean,
            dict(zip(tables, run_concurrently(blocks.session, export, tables))),
        )

    def change_schema(self, axis: str, terms: dict[str, ParameterSpec]) -> str:
        """The columns of the rows that `learn` returns for an axis."""
        keys = (
            f"{key} {'bigint' if key.endswith('_id') else 'int'}"
            for key in AXIS_KEYS[axis]
        )
        pairs = (
            f"{t.column}_change {t.sql_type}, {t.column}_strain float"
            for t in terms.values()
        )
        return ", ".join([*keys, *pairs])

    def load(self, block: Block) -> Arrays:
        """The values of each term for the keys of a block. Keys without ratings stay at 0."""
        own, state = {"user": block.users}, {}
        if "days" in block.users.column_names:
            own["user_day"] = unnest_rows(block.users, "days")
        for name, term in self.all_terms().items():
            axis = block.axis(term.axis)
            values = np.zeros((axis.size, term.width), np.float32)
            if term.axis in own and term.column in own[term.axis].column_names:
                places, _ = axis.find(own[term.axis])
                values[places] = to_matrix(own[term.axis][term.column], term.width)
            elif term.axis in _USER_AXES:
                is_rated = axis.n_training > 0
                values[is_rated] = self._start_values(name, axis.ids[is_rated])
            state[name] = block.values(term.axis, term.column, term.width, values)
        return state

    def learn(
        self, block: Block, state: Arrays, shared: dict[str, dict[str, ParameterSpec]]
    ) -> dict[str, pa.Table]:
        """Run an epoch on a block, and return its changes to the `shared` terms by axis."""
        before = {
            name: state[name].copy() for terms in shared.values() for name in terms
        }
        state |= {
            f"strain.{name}": np.zeros(len(state[name])) for name in self.all_terms()
        }
        state["repetition"] = block.remembered("repetition", _pair_multiplicity)
        self.run_epoch(block, state)
        return {
            axis: compute_deltas(block, terms, before, state)
            for axis, terms in shared.items()
        }

    def gather(self, block: Block, state: Arrays, rows: np.ndarray) -> Arrays:
        """The values that `forward` needs for some rows of a block."""
        terms = self.terms()
        axes = {term.axis for term in terms.values()}
        places = {
            axis: block.axis(axis).index.take(rows).astype(np.intp) for axis in axes
        }
        return {
            name: state[name].take(places[term.axis], axis=0)
            for name, term in terms.items()
        }

    def run_epoch(self, block: Block, state: Arrays) -> None:
        """Use every training row once."""
        self.descend(block, state, self.shuffled_rows(block, state), {})

    def shuffled_rows(self, block: Block, state: Arrays) -> np.ndarray:
        """The training rows in the order of the running epoch."""
        random = np.random.default_rng([self.seed, state["epoch"], block.number])
        return random.permutation(block.train.stop)

    def rate(self, term: ParameterSpec, state: Arrays) -> float:
        """The term's learning rate in the running epoch."""
        return term.learning.rate * self.decay ** state["epoch"]

    def descend(
        self, block: Block, state: Arrays, rows: np.ndarray, pulls: Arrays
    ) -> None:
        """Learn `rows` in mini-batches; `pulls` collects the gradients of the terms it names."""
        size = self.batch_rows or min(
            block.train.stop // MIN_BATCHES + 1, MAX_BATCH_ROWS
        )
        for batch in (
            np.array_split(rows, max(len(rows) // size, 1)) if len(rows) else ()
        ):
            self._step(block, state, batch, pulls)

    def move(
        self,
        state: Arrays,
        name: str,
        term: ParameterSpec,
        groups: Groups,
        pull: np.ndarray,
        strain: np.ndarray,
    ) -> None:
        """Take the damped step for the keys of `groups`. This overwrites `pull`."""
        rate = (
            self.rate(term, state) * convergence_fraction(strain) / (strain + _EPSILON)
        )
        values = state[name].take(groups.keys, axis=0)
        values *= (1 - rate * term.learning.penalty * groups.sizes).astype(np.float32)[
            :, None
        ]
        pull *= rate.astype(np.float32)[:, None]
        values += pull
        put_rows(state[name], groups.keys, values)
        np.add.at(state[f"strain.{name}"], groups.keys, strain)

    def errors(self, block: Block, state: Arrays, part: slice) -> np.ndarray:
        """Rating minus prediction for a part of the block's rows."""
        rows = np.arange(part.start, part.stop)
        errors = block["rating"][part] - state["mean"]
        size = max(
            CACHED_VALUES // max(term.width for term in self.terms().values()), 1
        )
        for start in range(0, len(rows), size):
            batch = slice(start, start + size)
            errors[batch] -= self.forward(self.gather(block, state, rows[batch]))[0]
        return errors

    def _step(
        self, block: Block, state: Arrays, rows: np.ndarray, pulls: Arrays
    ) -> None:
        terms = self.terms()
        pred, slopes = self.forward(self.gather(block, state, rows))
        error = (block["rating"].take(rows) - state["mean"] - pred)[:, None]

        # Different ratings pull a vector in different directions, so the strongest direction is
        # what strains it. Copies of one pair all pull the same way, on all terms at once.
        repetition = state["repetition"].take(rows)
        repeated = np.flatnonzero(repetition)
        measured = {}
        per_row, by_copies = defaultdict(float), np.zeros(len(rows))
        for name, term in terms.items():
            # Several terms, such as all biases, have one array of slopes in common.
            if id(own := slopes[name]) not in measured:
                copies = own.take(repeated, axis=0)
                measured[id(own)] = _top_curvature(own), rowwise_dot(copies, copies)
            rate, (curvature, squares) = self.rate(term, state), measured[id(own)]
            per_row[term.family] += rate * (curvature + term.learning.penalty)
            by_copies[repeated] += rate * squares
        by_copies *= repetition

        axes = {term.axis for term in terms.values()}
        grouped = {axis: Groups(block.axis(axis).index.take(rows)) for axis in axes}
        copy_strains = {axis: groups.sum(by_copies) for axis, groups in grouped.items()}
        for name, term in terms.items():
            groups = grouped[term.axis]
            pull = groups.weighted_sum(slopes[name], error)
            if name in pulls:
                put_rows(
                    pulls[name],
                    groups.keys,
                    pulls[name].take(groups.keys, axis=0) + pull,
                )
            strain = groups.sizes * per_row[term.family] + copy_strains[term.axis]
            self.move(state, name, term, groups, pull, strain)


def compute_deltas(
    block: Block, terms: dict[str, ParameterSpec], before: Arrays, state: Arrays
) -> pa.Table:
    """Per shared key that the block has learned: the change and strain of `terms` of one axis."""
    columns = {}
    for name, term in terms.items():
        columns[f"{term.column}_change"] = term.as_column(state[name] - before[name])
        columns[f"{term.column}_strain"] = state[f"strain.{name}"].astype(np.float32)
    is_changed = block.is_listed(term.axis) & (block.axis(term.axis).n_training > 0)
    return block.keyed(term.axis, is_changed, **columns)


def apply_deltas(
    table: DataFrame, changes: DataFrame, terms: list[ParameterSpec]
) -> DataFrame:
    """Add up the blocks' `change_rows` by key, scale them to their joint reach, and apply them."""
    keys = AXIS_KEYS[terms[0].axis]
    parts = []
    moved = []
    at = 0
    for term in terms:
        name = term.column
        strain = f"coalesce({term.column}_strain, 0F)"
        share = (
            f"-expm1(-total[{at}]) / (total[{at + 1}] + {_EPSILON}D) AS {name}_share"
        )
        if name in _SCALAR_COLUMNS:
            change = f"array(coalesce({name}_change, 0F))"
            value = f"{name} + {name}_share * total[{at + 2}]"
        else:
            change = f"coalesce({name}_change, array_repeat(0F, {term.width}))"
            value = f"transform({name}, (old, at) -> old + {name}_share * total[{at + 2} + at])"
        parts += [f"array({strain}, float(-expm1(-{strain})))", change]
        moved.append((share, f"CAST({value} AS {term.sql_type}) AS {name}"))
        at += 2 + term.width
    side_by_side = changes.selectExpr(*keys, f"concat({', '.join(parts)}) AS change")
    shares, values = zip(*moved)
    totals = sum_vectors_by_key(side_by_side, keys, "change", at).selectExpr(
        "*", *shares
    )
    return table.join(totals.hint("shuffle_hash"), keys).selectExpr(*keys, *values)


def convergence_fraction(strain: np.ndarray) -> np.ndarray:
    """The share of the way to its optimum that a parameter moves under a given strain."""
    return -np.expm1(-strain)


def _top_curvature(slopes: np.ndarray) -> float:
    """The mean squared slope along the direction in which it is largest, by power iteration."""
    if slopes.shape[1] == 1:
        return float(np.square(slopes).mean())
    direction = np.einsum("ij->j", slopes)
    for _ in range(4):
        length = len(slopes) * np.linalg.norm(direction) + _EPSILON
        direction = (slopes @ direction) @ slopes / length
    return float(np.linalg.norm(direction))


def _pair_multiplicity(block: Block) -> np.ndarray:
    """How much each training rating repeats others of the same user and movie."""
    users = block.training_index("user").astype(np.int64)
    pairs = users * block.axis("movie").size + block.training_index("movie")
    _, pair, copies = np.unique(pairs, return_inverse=True, return_counts=True)
    return (1 - 1 / copies[pair]).astype(np.float32)


def _columns(terms: dict[str, ParameterSpec], values: Arrays) -> Arrays:
    return {term.column: term.as_column(values[name]) for name, term in terms.items()}


def _terms_to_ddl(terms: dict[str, ParameterSpec]) -> str:
    return ", ".join(f"{term.column} {term.sql_type}" for term in terms.values())

"""Array representation of a block of users' ratings, for `starweave.operators.user_blocks` tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from starweave.domain import LAST_DAY
from starweave.functions.arrays import (
    Arrays,
    Groups,
    factorize_ids,
    sum_by,
    to_matrix,
    to_table,
)

# The key columns of each kind of parameter table.
AXIS_KEYS = {
    "user": ["user_id"],
    "movie": ["movie_id"],
    "user_day": ["user_id", "day_no"],
    "movie_bin": ["movie_id", "time_bin"],
    "bin": ["time_bin"],
    "dense": ["layer_no"],
}

# Packs a key and a day or bin into one id. The stride is odd so that ids stay distinct on overflow.
_PERIOD_STRIDE = 2 * LAST_DAY + 1


class Axis(NamedTuple):
    """An index over one kind of key in a block, such as "movie".

    Holds the sorted encoded `ids`, the key columns (`keys`), each rating's `index` into them, and
    the block's number of training ratings per key (`n_training`).
    """

    ids: np.ndarray
    keys: Arrays
    index: np.ndarray
    n_training: np.ndarray

    @property
    def size(self) -> int:
        """The number of keys."""
        return len(self.ids)

    def find(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the axis positions and `table` row indices of the keys present in both."""
        table_ids = encode_keys(table[key].to_numpy() for key in self.keys)
        positions = np.searchsorted(self.ids, table_ids).clip(max=self.size - 1)
        row_indices = np.flatnonzero(self.ids[positions] == table_ids)
        return positions[row_indices], row_indices


class Block:
    """A subset of the `users` table sorted by id, with its parameter `tables` keyed by axis.

    `block[name]` returns a column of the users' ratings. Training ratings (the `train` slice) come
    first, followed by held-out ratings (the `held` slice).
    """

    def __init__(self, users: pa.Table, tables: Mapping[str, pa.Table]):
        ids = users["user_id"].to_numpy()
        self.users = users if (ids[:-1] < ids[1:]).all() else users.sort_by("user_id")
        self.number = users["block"][0].as_py()
        self.tables = tables
        self.n_ratings = self.users["n_ratings"].to_numpy()
        ratings = unnest_rows(self.users, "ratings")
        is_held_out = ratings["held"].to_numpy()
        order = np.argsort(is_held_out, kind="stable")
        n_training = int((~is_held_out).sum())
        self._columns = {
            name: ratings[name].to_numpy()[order] for name in ratings.column_names
        }
        self.train = slice(0, n_training)
        self.held = slice(n_training, len(order))
        self._axes = {}
        self._found = {}
        self._groups = {}
        self._remembered = {}

    @classmethod
    def from_bytes(cls, payload: bytes, tables: Mapping[str, pa.Table]) -> Self:
        """Deserialize the output of `to_bytes` and attach the current pass's `tables`."""
        block = cls.__new__(cls)
        vars(block).update(pickle.loads(payload), tables=tables)
        block._axes = {name: Axis(*fields) for name, fields in block._axes.items()}
        return block

    def to_bytes(self, users: pa.Table) -> bytes:
        """Serialize the block with updated `users` rows, dropping their `ratings` column.

        Axes and arrays cached by `remembered` are included so later passes need not recompute them.
        They are stored as plain values because executors may be unable to import these classes.
        """
        # The row order and the axes make these columns redundant.
        redundant = {
            "row_id",
            "held",
            *(key for axis in self._axes.values() for key in axis.keys),
        }
        state = {
            "users": users.select(
                [name for name in users.column_names if name != "ratings"]
            ),
            "_columns": {
                name: col
                for name, col in self._columns.items()
                if name not in redundant
            },
            "_axes": {
                name: tuple(
                    axis._replace(index=axis.index.astype(np.int32, copy=False))
                )
                for name, axis in self._axes.items()
            },
        }
        cleared_state = {name: {} for name in ("tables", "_found", "_groups")}
        return pickle.dumps(vars(self) | state | cleared_state, pickle.HIGHEST_PROTOCOL)

    def __getitem__(self, column: str) -> np.ndarray:
        if column in self._columns:
            return self._columns[column]
        axis = {key: axis for axis in self._axes.values() for key in axis.keys}[column]
        return axis.keys[column].take(axis.index)

    def remembered(
        self, name: str, compute: Callable[[Self], np.ndarray]
    ) -> np.ndarray:
        """Return `compute(self)`, cached under `name`. It must be the same in every pass."""
        if name not in self._remembered:
            self._remembered[name] = compute(self)
        return self._remembered[name]

    def axis(self, name: str) -> Axis:
        """Return the axis for a name in `AXIS_KEYS`, building it on first use."""
        if name not in self._axes:
            encoded_keys = encode_keys(self[key] for key in AXIS_KEYS[name])
            ids, index = factorize_ids(encoded_keys)
            representative_rows = np.empty(len(ids), np.int64)
            representative_rows[index] = np.arange(len(index))
            keys = {key: self[key][representative_rows] for key in AXIS_KEYS[name]}
            n_training = np.bincount(index[self.train], minlength=len(ids))
            self._axes[name] = Axis(ids, keys, index, n_training)
        return self._axes[name]

    def training_index(self, axis: str) -> np.ndarray:
        """Return each training rating's index into `axis`."""
        return self.axis(axis).index[self.train]

    def training_sums(self, axis: str, values: np.ndarray) -> np.ndarray:
        """Sum `values` over this block's training ratings, grouped by `axis` key."""
        return sum_by(self.training_index(axis), values, self.axis(axis).size)

    def weighted_sums(
        self, axis: str, table: np.ndarray, table_axis: str, weights: np.ndarray
    ):
        """Sum weight * `table` row per `axis` key, indexing by each training rating's `table_axis`."""
        if axis not in self._groups:
            self._groups[axis] = Groups(self.training_index(axis))
        group_sums = self._groups[axis].weighted_sum(
            table, weights, self.training_index(table_axis)
        )
        sums = np.zeros((self.axis(axis).size, table.shape[1]), group_sums.dtype)
        sums[self._groups[axis].keys] = group_sums
        return sums

    def is_listed(self, axis: str) -> np.ndarray:
        """Return a mask of the keys that have a row in the parameter table for `axis`."""
        mask = np.zeros(self.axis(axis).size, bool)
        if axis in self.tables:
            mask[self._find(axis)[0]] = True
        return mask

    def values(self, axis: str, column: str, width: int, own: np.ndarray | None = None):
        """Look up `column` for each key in the `axis` table. Missing keys default to `own`, or 0."""
        values = (
            np.zeros((self.axis(axis).size, width), np.float32) if own is None else own
        )
        if axis in self.tables and column in self.tables[axis].column_names:
            positions, row_indices = self._find(axis)
            values[positions] = to_matrix(self.tables[axis][column], width)[row_indices]
        return values

    def keyed(
        self,
        axis: str,
        selection: np.ndarray | slice = slice(None),
        **columns: np.ndarray,
    ):
        """Build a table for the selected `axis` keys from `columns` with a value for every key."""
        columns = self.axis(axis).keys | columns
        return to_table(**{name: values[selection] for name, values in columns.items()})

    def with_columns(self, **columns: np.ndarray | pa.Array) -> pa.Table:
        """Return the users table with `columns` added or replaced."""
        return to_table(
            **dict(zip(self.users.column_names, self.users.columns)) | columns
        )

    def _find(self, axis: str) -> tuple[np.ndarray, np.ndarray]:
        if axis not in self._found:
            self._found[axis] = self.axis(axis).find(self.tables[axis])
        return self._found[axis]


def encode_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode the key columns as one integer id per row."""
    ids = 0
    for column in columns:
        ids = ids * _PERIOD_STRIDE + column.astype(np.int64)
    return ids


def unnest_rows(users: pa.Table, column: str) -> pa.Table:
    """Explode a list-of-structs column into rows, each with its `user_id`."""
    lists = users[column].combine_chunks()
    user_ids = np.repeat(users["user_id"].to_numpy(), lists.value_lengths().to_numpy())
    rows = pa.Table.from_batches([pa.RecordBatch.from_struct_array(lists.flatten())])
    return rows.append_column("user_id", pa.array(user_ids))


def nest_rows(rows: pa.Table, user_ids: np.ndarray) -> pa.Array:
    """Collect a list of structs per user, inverting `unnest_rows`. `user_ids` must be sorted."""
    rows = rows.sort_by("user_id")
    offsets = np.append(
        np.searchsorted(rows["user_id"].to_numpy(), user_ids), rows.num_rows
    )
    rows = rows.drop_columns("user_id")
    columns = [column.combine_chunks() for column in rows.columns]
    structs = pa.StructArray.from_arrays(columns, rows.column_names)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)

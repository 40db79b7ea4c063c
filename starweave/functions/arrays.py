"""The few numpy helpers that tasks use on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Arrays, or single numbers, by name.
Arrays = dict[str, np.ndarray]


def arrow_batch_column(
    compute: Callable[..., np.ndarray | pa.Array | Arrays],
    schema: str,
    *columns: Column | str,
) -> Column:
    """A column of `schema` that `compute` makes of the Arrow arrays of `columns`, batch by batch.

    A 2-D array becomes a column of lists, and arrays by name become a struct.
    """

    def convert(*arrays: pa.Array) -> pa.Array:
        result = compute(*arrays)
        if isinstance(result, dict):
            return to_table(**result).to_struct_array().combine_chunks()
        return to_table(result=result)["result"].combine_chunks()

    return arrow_udf(convert, schema)(*columns)


def stack_columns(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Columns of numbers as a 2-D array, which has integers if they all have."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column in one piece, which is copied only if it has several."""
    if not isinstance(column, pa.ChunkedArray):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long lists, or of single numbers, without nulls as a 2-D array."""
    lists = combine_chunks(lists)
    numbers = lists.flatten() if pa.types.is_nested(lists.type) else lists
    return numbers.to_numpy().reshape(len(lists), width)


def to_table(**columns: np.ndarray | pa.Array) -> pa.Table:
    """An Arrow table in which every 2-D array becomes a column of lists."""

    def column(values: np.ndarray | pa.Array) -> np.ndarray | pa.Array:
        if getattr(values, "ndim", 1) == 1:
            return values
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return pa.table({name: column(values) for name, values in columns.items()})


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The dot product of each row with the same row of the other array."""
    return np.einsum("ij,ij->i", left, right)


def put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """`table[rows] = values` for a C-ordered table, copying each row in one piece."""
    row = np.dtype((np.void, table.itemsize * table.shape[1]))
    if len(rows):
        table.view(row).put(rows, np.ascontiguousarray(values, table.dtype).view(row))


def logistic(values: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), which is 0 where the exponential overflows."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def keyed_uniform(seed: int | list[int], keys: np.ndarray, width: int) -> np.ndarray:
    """`width` uniform numbers in [0, 1) per key, the same in whichever task the key turns up."""

    def mix(bits: np.ndarray) -> np.ndarray:
        # The SplitMix64 finaliser (Steele, Lea and Flood, 2014).
        bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
        bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
        return bits ^ (bits >> 31)

    streams = np.random.default_rng(seed).integers(0, 2**64, width, dtype=np.uint64)
    return (mix(mix(keys.astype(np.uint64))[:, None] + streams) >> 11) * 2.0**-53


def factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ids and each id's place among them. Only the distinct ones are sorted."""
    hashed = pa.array(ids).dictionary_encode()
    distinct, places = np.unique(hashed.dictionary.to_numpy(), return_inverse=True)
    return distinct, places.take(hashed.indices.to_numpy())


class Groups:
    """Rows grouped by an integer index: the distinct `keys`, their `sizes`, and sums over them."""

    # Below this width one `reduceat` beats a vectorised sum per group size.
    WIDE = 48
    # But it pays for every group and column, so groups of up to so many rows are spared it.
    FEW = 4
    # Wide products are taken for several group sizes at once while they stay in a core's cache.
    RUN_VALUES = 100_000

    def __init__(self, index: np.ndarray):
        # Numpy sorts 16-bit numbers in linear time, so longer ones are sorted digit by digit.
        self._order = np.argsort(index.astype(np.uint16), kind="stable")
        for shift in range(16, int(index.max(initial=0)).bit_length(), 16):
            digits = (index.take(self._order) >> shift).astype(np.uint16)
            self._order = self._order.take(np.argsort(digits, kind="stable"))
        ordered = index.take(self._order)
        is_bound = np.ones(len(index) + 1, bool)
        np.not_equal(ordered[1:], ordered[:-1], out=is_bound[1:-1])
        bounds = np.flatnonzero(is_bound)
        self._starts = bounds[:-1]
        self.sizes = bounds[1:] - bounds[:-1]
        self.keys = ordered.take(self._starts).astype(np.intp, copy=False)

    def sum(self, values: np.ndarray) -> np.ndarray:
        """The sum of each group's rows, in the order of `keys`."""
        return self._sum(values, self._order)

    def weighted_sum(
        self, table: np.ndarray, weights: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """`sum(weights * table[rows])` for a column of weights, without making that array."""
        if table.shape[1] < self.WIDE:
            return self.sum(
                weights * (table if rows is None else table.take(rows, axis=0))
            )
        table = np.ascontiguousarray(table, np.result_type(table, weights))

        def products(places: np.ndarray) -> np.ndarray:
            own = self._order.take(places)
            parts = table.take(own if rows is None else rows.take(own), axis=0)
            parts *= weights.take(own, axis=0)
            return parts

        sums = products(self._starts)
        for run in self._runs(self.RUN_VALUES // table.shape[1]):
            groups, members = zip(*run)
            parts = products(np.concatenate([own.ravel() for own in members]))
            totals = np.empty_like(parts[: sum(map(len, groups))])
            first = 0
            at = 0
            for size, count in (own.shape for own in members):
                alike = parts[first : first + size * count].reshape(size, count, -1)
                np.add.reduce(alike, out=totals[at : at + count])
                first, at = first + size * count, at + count
            put_rows(sums, np.concatenate(groups), totals)
        return sums

    def sum_rows(self, table: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The same as `sum(table[rows])`, without making that array."""
        return self._sum(table, rows[self._order])

    def _sum(self, table: np.ndarray, ordered_rows: np.ndarray) -> np.ndarray:
        if table.ndim == 1 or table.shape[1] == 1:
            return np.add.reduceat(table.take(ordered_rows, axis=0), self._starts)
        sums = table.take(ordered_rows[self._starts], axis=0)
        if table.shape[1] < self.WIDE:
            for alike, members in self._few:
                rest = table.take(ordered_rows.take(members), axis=0)
                put_rows(sums, alike, sums.take(alike, axis=0) + reduce(np.add, rest))
            many, members, starts = self._many
            rest = table.take(ordered_rows.take(members), axis=0)
            put_rows(sums, many, np.add.reduceat(rest, starts))
            return sums
        for alike, members in self._by_size:
            sums[alike] = table.take(ordered_rows[members], axis=0).sum(axis=0)
        return sums

    def _runs(self, n_rows: int) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
        """`_by_size` in runs of up to so many rows, or else of a single size."""
        run, filled = [], 0
        for alike, members in self._by_size:
            if run and filled + members.size > n_rows:
                yield run
                run, filled = [], 0
            run.append((alike, members))
            filled += members.size
        if run:
            yield run

    @cached_property
    def _few(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per size from 2 to `FEW`: its groups, and the sorted positions of their later rows."""
        groups = {
            size: np.flatnonzero(self.sizes == size) for size in range(2, self.FEW + 1)
        }
        return [
            (alike, self._starts.take(alike) + np.arange(1, size)[:, None])
            for size, alike in groups.items()
            if len(alike)
        ]

    @cached_property
    def _many(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The larger groups, the sorted positions of their rows, and where each starts."""
        is_large = self.sizes > self.FEW
        many = np.flatnonzero(is_large)
        members = np.flatnonzero(is_large.repeat(self.sizes))
        return many, members, self.sizes[many].cumsum() - self.sizes[many]

    @cached_property
    def _by_size(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per size above one: the groups of that size, and the sorted positions of their rows."""
        several = np.flatnonzero(self.sizes > 1)
        several = several[np.argsort(self.sizes[several], kind="stable")]
        sizes = self.sizes[several]
        starts = self._starts[several]
        padded = np.concatenate([[0], sizes, [0]])
        bounds = np.flatnonzero(padded[1:] != padded[:-1]).tolist()
        places = np.arange(padded[-2])[:, None]
        return [
            (several[a:b], starts[a:b] + places[: sizes[a]])
            for a, b in pairwise(bounds)
        ]


def sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Row i of the result sums the rows of `values` whose `index` is i."""
    if values.ndim == 1:
        return np.bincount(index, values, size).astype(np.float64, copy=False)
    groups = Groups(index)
    sums = np.zeros((size, values.shape[1]), values.dtype)
    sums[groups.keys] = groups.sum(values)
    return sums

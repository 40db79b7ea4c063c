"""Partitioned training data for iteratively fitting a fixed-size model.

The model is serialized with each task. Each partition computes a partial gradient or histogram and
emits only that aggregate, so a pass shuffles no training rows and its network I/O does not grow
with the row count. Large aggregates are reduced on the executors, so the driver collects one copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from math import ceil, prod
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, spark_partition_id

from starweave.operators.parallel import core_count
from starweave.settings import COLLECTED_BYTES, MAX_BLOCK_ROWS, TRAINING_TASKS
from starweave.sources.storage import materialize

# Maximum number of values per output row when a partition emits its partial sums.
_SLICE_VALUES = 1 << 16


class ArrayAggregate(NamedTuple):
    """A function that aggregates rows into an array, and the shape of that array."""

    compute: Callable[[pa.Table], np.ndarray]
    shape: Sequence[int]


class TrainingRows:
    """Context manager for training `rows` split into `partitions` partitions of bounded size.

    The rows are cached. If an executor is lost, its partitions are reloaded from shared storage.
    """

    def __init__(self, rows: DataFrame, partitions: int):
        self.rows = rows
        self.partitions = partitions
        self._max_collected = COLLECTED_BYTES.get(rows.sparkSession)

    @classmethod
    def spread(cls, rows: DataFrame, n_rows: int, min_rows: int) -> Self:
        """Repartition `n_rows` rows evenly; `min_rows` is the fewest rows that justify a task."""
        partitions = task_count(rows.sparkSession, n_rows, min_rows)
        return cls(rows.repartition(partitions), partitions)

    @classmethod
    def of_tables(
        cls, tables: Mapping[int, DataFrame], n_rows: int, min_rows: int
    ) -> Self:
        """Union and repartition numbered tables so that their models train in the same passes."""
        tagged_dfs = (
            rows.withColumn("table_no", lit(table_no))
            for table_no, rows in tables.items()
        )
        return cls.spread(reduce(DataFrame.union, tagged_dfs), n_rows, min_rows)

    def __enter__(self) -> Self:
        self.rows = materialize(self.rows).persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.rows.unpersist()

    def replace(self, rows: DataFrame) -> None:
        """Replace the cached rows with `rows`, which must derive from them without a shuffle."""
        previous_df, self.rows = self.rows, materialize(rows).persist()
        previous_df.unpersist()

    def total(
        self,
        compute: Callable[[pa.Table], np.ndarray],
        shape: Sequence[int],
        batch_rows: int | None = None,
        dtype: type = np.float64,
    ) -> np.ndarray:
        """Apply `compute` per partition, or per batch of `batch_rows` rows, and sum the results."""
        size = prod(shape)
        n_slices = ceil(size / _SLICE_VALUES)
        width = ceil(size / n_slices)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (batches := [batch for batch in batches if batch.num_rows]):
                return
            table = pa.Table.from_batches(batches)
            sums = np.zeros(n_slices * width, dtype)
            for start in range(0, table.num_rows, batch_rows or table.num_rows):
                sums[:size] += compute(table.slice(start, batch_rows)).ravel()
            yield from map(
                _serialize_slice, range(0, len(sums), width), sums.reshape(-1, width)
            )

        def reduce_slices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start, group in groupby(
                _deserialize_slices(batches, dtype), itemgetter(0)
            ):
                sums = sum((part for _, part in group), np.zeros(width)).astype(dtype)
                yield _serialize_slice(start, sums)

        sums_df = self.rows.mapInArrow(sum_partition, "start bigint, sums binary")
        if (self.partitions - 1) * size * np.dtype(
            dtype
        ).itemsize > self._max_collected:
            # Sum in partition order to keep floating-point rounding deterministic.
            tagged_df = sums_df.withColumn("part_no", spark_partition_id())
            slice_no = expr(f"int(start DIV {width})")
            partitioned_df = tagged_df.repartitionById(
                min(n_slices, self.partitions), slice_no
            )
            sorted_df = partitioned_df.sortWithinPartitions("start", "part_no")
            sums_df = sorted_df.mapInArrow(reduce_slices, sums_df.schema)
        totals = np.zeros(n_slices * width)
        for start, sums in _deserialize_slices(sums_df.toArrow().to_batches(), dtype):
            totals[start : start + width] += sums
        return totals[:size].reshape(shape)

    def totals(
        self, aggregates: Mapping[int, ArrayAggregate], batch_rows: int | None = None
    ) -> dict[int, np.ndarray]:
        """Compute each table's aggregate in a single pass over rows combined by `of_tables`."""
        sizes = [prod(shape) for _, shape in aggregates.values()]

        def compute_all(table: pa.Table) -> np.ndarray:
            parts = []
            for (table_no, (compute, _)), size in zip(aggregates.items(), sizes):
                subset = table.filter(pc.equal(table["table_no"], table_no))
                parts.append(
                    compute(subset).ravel() if subset.num_rows else np.zeros(size)
                )
            return np.concatenate(parts)

        parts = np.split(
            self.total(compute_all, [sum(sizes)], batch_rows), np.cumsum(sizes)
        )
        return {
            key: part.reshape(aggregates[key].shape)
            for key, part in zip(aggregates, parts)
        }


def _deserialize_slices(
    batches: Iterable[pa.RecordBatch], dtype: type
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, sums in zip(batch["start"].to_pylist(), batch["sums"]):
            yield start, np.frombuffer(sums.as_buffer(), dtype)


def _serialize_slice(start: int, sums: np.ndarray) -> pa.RecordBatch:
    """Serialize the sums as bytes, which Spark copies in bulk rather than element by element."""
    return pa.record_batch({"start": [start], "sums": [sums.tobytes()]})


def task_count(spark: SparkSession, n_rows: int, min_rows: int) -> int:
    """Return a task count that caps task size, splitting down to `min_rows` to use idle cores."""
    min_tasks = ceil(n_rows / MAX_BLOCK_ROWS.get(spark))
    return max(min_tasks, min(ceil(n_rows / min_rows), core_count(spark)), 1)


def block_count(spark: SparkSession, n_rows: int, max_rows: int, min_rows: int) -> int:
    """Return a block count that respects `max_rows`, splitting down to `min_rows` to fill tasks.

    Independently trained blocks affect the fitted model, so unlike `task_count` this count depends
    on the settings rather than the cluster size.
    """
    min_blocks = ceil(n_rows / min(max_rows, MAX_BLOCK_ROWS.get(spark)))
    n_tasks = TRAINING_TASKS.get(spark)
    if min_blocks > n_tasks:
        return ceil(min_blocks / n_tasks) * n_tasks
    return max(min_blocks, min(n_rows // min_rows, n_tasks), 1)

"""Expressions on factor vectors, which are `array<double>` columns of a known width.

Columns are given by name. Short vectors are spelled out element by element, which keeps the
arithmetic inside whole-stage code generation; Spark interprets lambda functions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from starweave.functions.arrays import stack_columns, to_matrix, to_table

MAX_UNROLLED_WIDTH = 32


def _finite_or_zero_sql(value: str) -> str:
    return f"IF(abs({value}) < double('Infinity'), {value}, 0D)"


def constant_array(values: np.ndarray) -> Column:
    """Convert a small N-D array to a single literal, keeping its values out of generated code."""

    def to_sql(item: list | float) -> str:
        return (
            f"array({', '.join(map(to_sql, item))})"
            if isinstance(item, list)
            else f"{item}D"
        )

    return expr(to_sql(values.tolist()))


def finite_or_zero(value: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return expr(_finite_or_zero_sql(value))


def finite_vector(vector: str, width: int) -> Column:
    """Return exactly `width` elements, replacing missing or non-finite values with 0."""
    elements = ", ".join(
        _finite_or_zero_sql(f"get({vector}, {i})") for i in range(width)
    )
    return expr(f"array({elements})")


def dot(left: str, right: str, width: int) -> Column:
    """Compute the dot product of the first `width` elements, or 0 if either vector is null."""
    if width <= MAX_UNROLLED_WIDTH:
        sum_sql = " + ".join(
            f"double({left}[{i}]) * {right}[{i}]" for i in range(width)
        )
    else:
        add_product = f"(total, i) -> total + double({left}[i]) * {right}[i]"
        sum_sql = f"aggregate(sequence(0, {width - 1}), 0D, {add_product})"
    return expr(f"coalesce({sum_sql}, 0D)")


def scale_vector(vector: str, factor: str, width: int) -> Column:
    """Multiply the vector by the scalar column `factor`."""
    return expr(
        f"array({', '.join(f'{vector}[{i}] * {factor}' for i in range(width))})"
    )


def vector_sum(vector: str, width: int, weight: str | None = None) -> Column:
    """Aggregate function: sum vectors element-wise, optionally weighted, ignoring nulls."""
    weight_sql = f" * {weight}" if weight else ""
    sums = ", ".join(
        f"coalesce(sum({vector}[{i}]{weight_sql}), 0D)" for i in range(width)
    )
    return expr(f"array({sums})")


def sum_vectors_by_key(
    df: DataFrame, keys: Sequence[str], vector: str, width: int
) -> DataFrame:
    """Sum vectors of any width by key into `total`. Requires integer keys and no nulls.

    Intended for merging per-block partial sums, so each key has few rows. Vectors too wide for a
    code-generated aggregate are shuffled once without pre-aggregation and summed with NumPy.
    """
    if width <= MAX_UNROLLED_WIDTH:
        return df.groupBy(*keys).agg(vector_sum(vector, width).alias("total"))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last key of a batch may continue in the next batch, so carry its total over.
        carry = None
        for batch in (batch for batch in batches if batch.num_rows):
            ids = stack_columns(batch[key] for key in keys)
            starts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]).any(axis=1)))
            groups = np.split(to_matrix(batch[vector], width), starts[1:])
            totals = np.array([group.sum(axis=0, dtype=np.float64) for group in groups])
            if carry is not None and ids[0].tolist() == [
                carry[key][0].as_py() for key in keys
            ]:
                totals[0] += to_matrix(carry["total"], width)[0]
            elif carry is not None:
                yield from carry.to_batches()
            table = to_table(
                **{key: batch[key].take(starts) for key in keys}, total=totals
            )
            yield from table[:-1].to_batches()
            carry = table[-1:]
        if carry is not None:
            yield from carry.to_batches()

    schema = StructType(
        [*df.select(*keys).schema, StructField("total", ArrayType(DoubleType()))]
    )
    sorted_df = df.select(*keys, vector).repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(sum_partition, schema)


def argmax(vector: str) -> Column:
    """Return the 0-based index of the largest element, taking the first on ties."""
    return expr(f"int(array_position({vector}, array_max({vector})) - 1)")

"""Stream the rows of a partition through Python in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text data quickly reaches Spark's default limit of 64 MB, and each task then holds several
# off-heap copies of a batch that size.
_INPUT_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_INPUT_BATCH_BYTES = 2 << 20

# Batches are converted to Python values in slices of about this many bytes.
_SLICE_BYTES = 1 << 20

# Flush an output batch once it has this many values; strings and lists count by their length.
_OUTPUT_VALUES = 1 << 19


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` once per partition, mapping an iterator of tuples to tuples matching `schema`.

    If the session has no Arrow batch byte limit configured, this sets a low one that persists.
    """
    if df.sparkSession.conf.get(_INPUT_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_INPUT_BATCH_SETTING, _INPUT_BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema),
        spark_schema,
    )


def map_groups(
    df: DataFrame, func: Callable[[Iterator[list[tuple]]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like `map_rows`, but `func` iterates over groups of rows keyed by the first column.

    Intended for a very large number of groups, each of bounded size.
    """
    key = df.columns[0]
    return map_rows(
        df.repartition(key).sortWithinPartitions(key),
        lambda sorted_rows: func(
            list(group) for _, group in groupby(sorted_rows, itemgetter(0))
        ),
        schema,
    )


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        step = max(1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_batch() -> pa.RecordBatch:
        columns = zip(zip(*buffer), schema.types, strict=True)
        return pa.record_batch(
            [pa.array(values, dtype) for values, dtype in columns], schema=schema
        )

    sized_indices = [
        i for i, dtype in enumerate(schema.types) if not pa.types.is_primitive(dtype)
    ]
    buffer, n_values = [], 0
    for row in rows:
        buffer.append(row)
        n_values += len(row)
        for i in sized_indices:
            n_values += len(row[i]) if isinstance(row[i], Sized) else 0
        if n_values >= _OUTPUT_VALUES:
            yield build_batch()
            buffer, n_values = [], 0
    if buffer:
        yield build_batch()

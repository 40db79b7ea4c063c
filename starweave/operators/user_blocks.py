"""Ratings grouped by user and partitioned into blocks for NumPy-based trainers.

Each user row holds the user's ratings and any parameters the trainer adds. Users are assigned once
to blocks of bounded size. A pass maps each block to updated user rows, which stay in their
partition, and to partial sums per movie, which Spark aggregates. Only rows keyed by movie are
shuffled, at most one per movie and block regardless of popularity. A user who would skew a block is
split across several blocks and then aggregated in the same way as a movie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, partial, reduce
from itertools import groupby, pairwise
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructField, StructType

from starweave.functions.arrays import to_table, combine_chunks
from starweave.functions.draws import random_bucket
from starweave.functions.packing import pack_lists, unpack_lists
from starweave.functions.vectors import sum_vectors_by_key
from starweave.operators.block_arrays import AXIS_KEYS, Block
from starweave.operators.joins import fits_broadcast, shuffle_join
from starweave.operators.loops import TrainingSession
from starweave.operators.rating_matrix import compute_error_metrics
from starweave.operators.training_rows import block_count
from starweave.settings import MAX_BLOCK_PARTITIONS, MAX_BLOCK_ROWS

# Maximum number of values (ratings x factors) per block.
MAX_BLOCK_VALUES = 64_000_000
# Minimum number of ratings per block when adding blocks to occupy spare tasks.
MIN_BLOCK_ROWS = 12_000
# Users who would fill more than 1 / BLOCK_PARTS of a block are split across blocks.
BLOCK_PARTS = 4
# Serialized blocks are chunked into rows of this size, which the JVM allocates cheaply.
PIECE_BYTES = 1 << 18

_CHUNK_SCHEMA = "block int, piece_no int, piece binary"

BlockFunction = Callable[[Block], Mapping[str, pa.Table]]


class UserBlocks(TrainingSession):
    """The `training` ratings grouped by user, with `held_out` ratings for tracking the error.

    `width` is the number of values the trainer needs per rating. Blocks hold roughly `min_rows`
    ratings or more, unless limited by memory or input size. The block assignment of a training
    rating depends only on the training ratings and the settings. `user_means` maps output names to
    the columns to average over each user's training ratings.
    """

    def __init__(
        self,
        training: DataFrame,
        held_out: DataFrame | None = None,
        *,
        width: int,
        min_rows: int = MIN_BLOCK_ROWS,
        extra_columns: Sequence[Column] = (),
        user_means: Mapping[str, str] | None = None,
    ):
        spark = training.sparkSession
        columns = [
            "row_id",
            "user_id",
            "movie_id",
            col("rating").cast("float"),
            *extra_columns,
        ]
        rows = training.select(*columns, lit(False).alias("held"))
        if held_out is not None:
            rows = rows.union(held_out.select(*columns, lit(True)))
        self.n_ratings, self._n_held_out, self.mean = rows.selectExpr(
            "count_if(NOT held)",
            "count_if(held)",
            "avg(rating) FILTER (WHERE NOT held)",
        ).first()
        max_rows = min(MAX_BLOCK_VALUES // width, MAX_BLOCK_ROWS.get(spark))
        self.count = n_blocks = block_count(spark, self.n_ratings, max_rows, min_rows)
        self._partitions = min(n_blocks, MAX_BLOCK_PARTITIONS.get(spark))
        super().__init__(spark, self._partitions)
        # Block size is already bounded, and this value skips Spark's per-row batch size check.
        self.session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 2**31 - 1)

        rows, self._user_means = self.take(rows), dict(user_means or {})
        agg_exprs = {"n_ratings": "count_if(NOT held)"}
        for name, column in self._user_means.items():
            agg_exprs[name] = f"coalesce(avg({column}) FILTER (WHERE NOT held), 0)"
        max_user_rows = max_rows / BLOCK_PARTS
        shard_rows = ceil(
            max(self.n_ratings / n_blocks / BLOCK_PARTS, min(min_rows, max_user_rows))
        )
        user_stats = rows.groupBy("user_id").agg(
            expr(
                f"least(ceil(count_if(NOT held) / {shard_rows}), {n_blocks}) AS pieces"
            ),
            expr(f"count_if(held) > {max_user_rows} AS overflows"),
            *(expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items()),
        )
        # Only a few users per block can be this large, which bounds the broadcast size.
        skewed_users, metrics = self.measure(
            "large users",
            user_stats.filter("pieces > 1 OR overflows"),
            n_split="count_if(pieces > 1)",
            n_overflowing="count_if(overflows)",
        )
        self.splits_users = bool(metrics["n_split"])
        self._left_out = None
        self._is_small = {}
        self._packed_kinds: dict[str, pa.ListType] = {}
        if metrics["n_overflowing"] or self._n_held_out > n_blocks * max_rows:
            rows, self._left_out = rows.filter("NOT held"), held_out

        salt = random_bucket(greatest("pieces", lit(1)), 1, "row_id")
        self._rating_fields = [name for name in rows.columns if name != "user_id"]
        self.ratings = rows.join(
            broadcast(skewed_users.filter("pieces > 1")), "user_id", "left"
        )
        self.ratings = self.ratings.withColumn(
            "block", (random_bucket(n_blocks, 0, "user_id") + salt) % n_blocks
        )

    @cached_property
    def users(self) -> DataFrame:
        """One row per `block` and `user_id`, with its `ratings` and an `is_split` flag.

        `n_ratings` and the `user_means` cover the user's training ratings across all blocks.
        """
        fields = self._rating_fields
        means = self._user_means
        spark_schema = self.ratings.select(
            "block",
            "user_id",
            isnotnull("pieces").alias("is_split"),
            "n_ratings",
            *means,
            array(struct(*fields)).alias("ratings"),
        ).schema
        schema = to_arrow_schema(spark_schema)

        def group_ratings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _group_batches_by_block(batches):
                yield from _group_by_user(rows, fields, means).cast(schema).to_batches(
                    max_chunksize=4096
                )

        ratings_df = self.ratings.select(
            "block", "user_id", "n_ratings", *means, *fields
        )
        ratings_df = ratings_df.repartitionById(
            self._partitions, "block"
        ).sortWithinPartitions("block")
        return self.store("ratings", ratings_df.mapInArrow(group_ratings, spark_schema))

    def user_schema(self, *extra_columns: str, with_ratings: bool = True) -> str:
        """Return the DDL schema of `users` with `extra_columns` appended."""
        fields = (
            field
            for field in self.users.schema
            if with_ratings or field.name != "ratings"
        )
        base_columns = (
            f"{field.name} {field.dataType.simpleString()}" for field in fields
        )
        return ", ".join([*base_columns, *extra_columns])

    def map(
        self,
        users: DataFrame,
        func: BlockFunction,
        outputs: Mapping[str, str],
        packs: Literal["lists", "blocks"] | None = None,
        **tables: DataFrame,
    ) -> DataFrame:
        """Apply `func` to each block of `users`, with stored parameter `tables` keyed by axis.

        `func` returns one table per entry in `outputs`, which maps names to DDL schemas. Use
        `rows_of` to extract one from the result. A parameter table is broadcast if its measured
        size is small enough. Otherwise a join gives each block the rows it needs.

        With `packs="lists"`, flat list columns of the "users" output are serialized to bytes, which
        are much cheaper to transfer. A later `func` receives them as lists again. With
        `packs="blocks"`, each block of that output is serialized into a few binary rows. This is
        cheaper still, but only `map` can read it.
        """
        if packs == "blocks":
            outputs = {**outputs, "users": _CHUNK_SCHEMA}
        spark_schema = StructType.fromDDL(
            ", ".join(f"{name} struct<{ddl}>" for name, ddl in outputs.items())
        )
        if packs == "lists":
            spark_schema = self._with_packed_users(spark_schema)
        list_types = dict(self._packed_kinds)
        schema = to_arrow_schema(spark_schema)
        large_axes = [a for a in tables if not self._fits(tables[a])]
        small_tables = {
            axis: table.toArrow()
            for axis, table in tables.items()
            if axis not in large_axes
        }
        small_tables = self.session.sparkContext.broadcast(small_tables)

        def map_block(
            rows: pa.Table, joined: Mapping[str, pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            block = _deserialize_block(rows, list_types, small_tables.value | joined)
            for name, table in func(block).items():
                batch_rows = 4096
                if name == "users" and packs == "blocks":
                    table = _split_into_chunks(block.number, block.to_bytes(table))
                    batch_rows = 1
                elif name == "users" and packs:
                    table = _pack(table, list_types)
                yield from _to_struct_column(table, name, schema).to_batches(
                    max_chunksize=batch_rows
                )

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _group_batches_by_block(batches):
                yield from map_block(rows, {})

        def map_group(rows: pa.Table, params: pa.Table) -> pa.Table:
            joined = {axis: _from_struct_column(params[axis]) for axis in large_axes}
            return pa.Table.from_batches(
                map_block(rows, joined) if rows.num_rows else [], schema
            )

        if not large_axes:
            return users.mapInArrow(map_partition, spark_schema)
        user_ratings = (
            users
            if dict(users.dtypes).get("ratings", "binary") != "binary"
            else self.users
        )
        routed_dfs = (
            _route_parameters(user_ratings, axis, tables[axis]) for axis in large_axes
        )
        params_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), routed_dfs
        )
        return (
            users.groupBy("block")
            .cogroup(params_df.groupBy("to_block"))
            .applyInArrow(map_group, spark_schema)
        )

    def split_user_sums(
        self,
        users: DataFrame,
        func: Callable[[Block], np.ndarray],
        width: int,
        **tables: DataFrame,
    ) -> DataFrame:
        """Sum the vectors from `func` across blocks into one `total` per split user."""
        partial_sums = self.map(
            users.filter("is_split"),
            lambda block: {"user": block.keyed("user", part=func(block))},
            {"user": "user_id bigint, part array<float>"},
            **tables,
        )
        totals = sum_vectors_by_key(
            rows_of(partial_sums, "user"), ["user_id"], "part", width
        )
        return self.store("user sums", totals)

    def held_out_figures(
        self, squares: float | None, predict: Callable[[DataFrame], DataFrame]
    ) -> dict[str, float]:
        """Compute held-out error metrics from `squares`, the squared error summed over all blocks.

        If the held-out ratings were excluded to limit block size, score them with `predict` instead.
        """
        if self._left_out is not None:
            squares = (
                predict(self._left_out)
                .selectExpr("sum(pow(pred - rating, 2))")
                .first()[0]
            )
        return compute_error_metrics("held_out", self._n_held_out, squares)

    def _with_packed_users(self, output_schema: StructType) -> StructType:
        users_type = output_schema["users"].dataType
        list_schema = StructType(
            [field for field in users_type if _is_flat_list(field.dataType)]
        )
        self._packed_kinds |= {
            field.name: field.type for field in to_arrow_schema(list_schema)
        }
        fields = [
            StructField(f.name, BinaryType()) if f in list_schema.fields else f
            for f in users_type
        ]
        other_fields = (field for field in output_schema if field.name != "users")
        return StructType([StructField("users", StructType(fields)), *other_fields])

    def _fits(self, table: DataFrame) -> bool:
        """Check whether `table` can be broadcast. Sizes are fixed, so cache by column names."""
        if (cache_key := tuple(table.columns)) not in self._is_small:
            self._is_small[cache_key] = fits_broadcast(table)
        return self._is_small[cache_key]


def rows_of(result: DataFrame, output_name: str) -> DataFrame:
    """Extract the named output from a `UserBlocks.map` result."""
    return result.filter(f"`{output_name}` IS NOT NULL").select(f"`{output_name}`.*")


def _route_parameters(users: DataFrame, axis: str, table: DataFrame) -> DataFrame:
    join_keys = AXIS_KEYS[axis]
    ratings = users.select(col("block").alias("to_block"), "user_id", inline("ratings"))
    params_df = shuffle_join(
        ratings.select("to_block", *join_keys).distinct(), table, join_keys
    )
    return params_df.select("to_block", struct(*table.columns).alias(axis))


def _group_batches_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    def iter_block_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch["block"].to_numpy(), prepend=-1))
            yield from (
                batch[start:end] for start, end in pairwise([*starts, batch.num_rows])
            )

    for _, group in groupby(
        iter_block_slices(), lambda batch: batch["block"][0].as_py()
    ):
        yield pa.Table.from_batches(group)


def _group_by_user(
    rows: pa.Table, fields: list[str], means: Mapping[str, str]
) -> pa.Table:
    """Group a block's ratings into `users` rows. Only split users have precomputed statistics."""
    sort_keys = [(name, "ascending") for name in ("user_id", *fields)]
    rows = rows.combine_chunks().sort_by(sort_keys, null_placement="at_start")
    ids = rows["user_id"].to_numpy()
    is_training = ~rows["held"].to_numpy()
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    users = rows.take(starts)

    def sum_by_user(values: np.ndarray, kind: type) -> np.ndarray:
        return np.add.reduceat(np.where(is_training, values, 0), starts, dtype=kind)

    stats = {"n_ratings": sum_by_user(is_training, np.int64)}
    for name, column in means.items():
        counts = sum_by_user(rows[column].is_valid().to_numpy(), np.int64).clip(min=1)
        stats[name] = (
            sum_by_user(rows[column].fill_null(0).to_numpy(), np.float64) / counts
        )
    ratings = pa.StructArray.from_arrays(
        [combine_chunks(rows[name]) for name in fields], fields
    )
    return to_table(
        block=users["block"],
        user_id=users["user_id"],
        is_split=combine_chunks(users["n_ratings"]).is_valid(),
        **{
            name: combine_chunks(users[name]).fill_null(pa.array(values))
            for name, values in stats.items()
        },
        ratings=pa.ListArray.from_arrays(
            np.append(starts, len(ids)).astype(np.int32), ratings
        ),
    )


def _deserialize_block(
    rows: pa.Table,
    list_types: Mapping[str, pa.ListType],
    tables: Mapping[str, pa.Table],
) -> Block:
    if "piece" not in rows.column_names:
        return Block(_unpack(rows, list_types), tables)
    chunks = (
        rows["piece"][i].as_buffer() for i in np.argsort(rows["piece_no"].to_numpy())
    )
    return Block.from_bytes(b"".join(chunks), tables)


def _split_into_chunks(number: int, payload: bytes) -> pa.Table:
    offsets = pa.array([*range(0, len(payload), PIECE_BYTES), len(payload)], pa.int32())
    n_chunks = len(offsets) - 1
    buffers = [None, offsets.buffers()[1], pa.py_buffer(payload)]
    chunks = pa.Array.from_buffers(pa.binary(), n_chunks, buffers)
    return to_table(
        block=np.full(n_chunks, number), piece_no=np.arange(n_chunks), piece=chunks
    )


def _is_flat_list(kind: DataType) -> bool:
    """Check for an array of scalars or flat structs. `pack_lists` cannot handle nested lists."""
    if not isinstance(kind, ArrayType):
        return False
    element = kind.elementType
    dtypes = (
        [field.dataType for field in element]
        if isinstance(element, StructType)
        else [element]
    )
    return not any(isinstance(dtype, ArrayType) for dtype in dtypes)


def _pack(users: pa.Table, list_types: Mapping[str, pa.ListType]) -> pa.Table:
    columns = dict(zip(users.column_names, users.columns))
    for name in columns.keys() & list_types.keys():
        columns[name] = pack_lists(combine_chunks(columns[name]).cast(list_types[name]))
    return to_table(**columns)


def _unpack(users: pa.Table, list_types: Mapping[str, pa.ListType]) -> pa.Table:
    columns = dict(zip(users.column_names, users.columns))
    for name in columns.keys() & list_types.keys():
        if not pa.types.is_nested(columns[name].type):
            columns[name] = unpack_lists(columns[name], list_types[name])
    return to_table(**columns)


def _to_struct_column(table: pa.Table, name: str, schema: pa.Schema) -> pa.Table:
    fields = list(schema.field(name).type)
    arrays = [combine_chunks(table[field.name]).cast(field.type) for field in fields]
    columns = {field.name: pa.nulls(table.num_rows, field.type) for field in schema}
    return pa.table(
        columns | {name: pa.StructArray.from_arrays(arrays, fields=fields)}, schema
    )


def _from_struct_column(structs: pa.ChunkedArray) -> pa.Table:
    non_null = structs.combine_chunks().drop_null()
    return pa.Table.from_batches([pa.RecordBatch.from_struct_array(non_null)])

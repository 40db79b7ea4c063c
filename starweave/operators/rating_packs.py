"""Ratings packed into arrays for trainers that make hundreds of passes over them.

Each row (a pack) holds the ratings of roughly a thousand users in a few binary columns, which Spark
copies in bulk rather than element by element. A pass needs no join: user parameters are co-located
with their ratings, and movie parameters are shipped with the tasks. Only per-movie sums leave a
partition.

This layout requires a catalogue small enough to broadcast and each user's data to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from starweave.functions.arrays import Arrays, to_matrix
from starweave.functions.vectors import vector_sum
from starweave.operators.parallel import round_up_to_full_waves
from starweave.operators.rating_matrix import RatingMatrix
from starweave.settings import BROADCAST_BYTES, COLLECTED_BYTES

# Target number of ratings per pack, chosen so that its arrays fit in the CPU cache.
PACK_RATINGS = 40_000
# A pass loads one pack at a time, so each task can process several partitions of ratings.
PARTITIONS_PER_TASK = 8
# Target number of partial sums per merge task.
MERGED_VALUES = 1 << 21

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_USER, _TRAINING, _HELD_OUT = range(3)
_ARRAYS = {
    "user_ids": np.int64,
    "counts": np.int32,
    "targets": np.float64,
    "held_users": np.int32,
    "held_targets": np.float64,
}
# Every pass copies these arrays, so they use the smallest dtype that can index the catalogue.
_MOVIE_INDEX_ARRAYS = ("movies", "held_movies")


def can_pack(matrix: RatingMatrix, n_sums: int) -> bool:
    """Return whether the matrix can be packed.

    It must have training ratings and no hot keys, and both its movie tables and `n_sums` sums per
    movie must fit within the broadcast limit.
    """
    datasets = (ratings for ratings in (matrix.training, matrix.held_out) if ratings)
    sums_fit = 8 * n_sums * matrix.sizes["movie"] <= BROADCAST_BYTES.get(matrix.session)
    return (
        bool(matrix.n_ratings)
        and sums_fit
        and all(r.broadcasts_movies and not r.busy for r in datasets)
    )


class RatingPacks:
    """A matrix's ratings, packed with `width` values per user from `users` (`user_id`, `values`).

    Tasks receive each pack as a dict of arrays. `counts` gives the number of training ratings for
    each of the `user_ids`, stored contiguously by user in `movies` and `targets`. Movies are
    indices into `movie_ids`, and targets are initialized to the ratings. Held-out ratings of known
    users and movies are in `held_users`, `held_movies` and `held_targets`. `values`, like any array
    that a trainer adds, has one column per user.
    """

    def __init__(self, matrix: RatingMatrix, users: DataFrame, width: int):
        self._matrix, spark = matrix, matrix.session
        self.movies = matrix.counts["movie"].toArrow().sort_by("movie_id")
        self.movie_ids = movie_ids = self.movies["movie_id"].to_numpy()
        index_dtype = np.min_scalar_type(len(movie_ids))
        self._types = dtypes = _ARRAYS | dict.fromkeys(_MOVIE_INDEX_ARRAYS, index_dtype)
        df = users.select("user_id", "values", lit(_USER).alias("kind"))
        for kind, ratings in enumerate(matrix.sources, start=_TRAINING):
            ratings = ratings.withColumn("kind", lit(kind))
            df = df.unionByName(ratings, allowMissingColumns=True)
        n_tasks = round_up_to_full_waves(spark, matrix.partitions / PARTITIONS_PER_TASK)
        self._partitions = min(n_tasks, matrix.partitions)
        n_packing_tasks = -(-matrix.partitions // self._partitions) * self._partitions
        spark_schema = _pack_schema(["values"])
        arrow_schema = to_arrow_schema(spark_schema)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                packs = _build_packs(pa.Table.from_batches(batches), movie_ids, width)
                yield from (
                    _serialize_pack(pack, arrow_schema, dtypes) for pack in packs
                )

        # Partition size is already bounded, and this value makes Spark skip its per-row size check.
        spark.conf.set(_BATCH_BYTES, 2**31 - 1)
        packed = df.repartition(n_packing_tasks, "user_id").mapInArrow(
            pack_partition, spark_schema
        )
        self.rows = matrix.store("packs", packed).coalesce(self._partitions)
        # Limit the batch size so that Python does not wait for an entire partition in one batch.
        spark.conf.set(_BATCH_BYTES, 1 << 20)

    def update(
        self,
        func: Callable[[Arrays], tuple[Arrays, np.ndarray]],
        extra_arrays: list[str],
        n_metrics: int,
    ) -> np.ndarray:
        """Replace each pack with the one `func` returns, and return the sum of their metrics."""
        spark_schema = _pack_schema(["values", *extra_arrays]).add(
            "figures", ArrayType(DoubleType())
        )
        arrow_schema = to_arrow_schema(spark_schema)
        dtypes = self._types

        def update_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pack, pack_metrics in map(func, _deserialize_packs(batches, dtypes)):
                yield _serialize_pack(
                    pack, arrow_schema, dtypes, figures=[pack_metrics]
                )

        updated, metrics = self._matrix.measure(
            "packs",
            self.rows.mapInArrow(update_partition, spark_schema),
            figures=vector_sum("figures", n_metrics),
        )
        self.rows = updated.drop("figures")
        return np.array(metrics["figures"])

    def by_user(self, func: Callable[[Arrays], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each pack and return the resulting rows as a DataFrame."""
        dtypes = self._types

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pack in _deserialize_packs(batches, dtypes):
                yield from func(pack).to_batches()

        return self.rows.mapInArrow(map_partition, schema)

    def by_movie(
        self,
        rows: DataFrame,
        accumulate: Callable[[Arrays, np.ndarray], np.ndarray],
        n_sums: int,
        finalize: Callable[
            [np.ndarray, slice], np.ndarray
        ] = lambda sums, movie_slice: sums,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate `n_sums` sums per movie and return the finalized result and summed metrics.

        `rows` holds a subset of the pack columns. `accumulate` adds a pack in place to the sums,
        which have one column per movie, and returns the pack's metrics. `finalize` receives the
        fully merged sums for a slice of movies.
        """
        n_movies = len(self.movie_ids)
        dtypes = self._types
        n_values = self._partitions * n_sums * n_movies
        merge_on_executors = (
            8 * n_values > COLLECTED_BYTES.get(self._matrix.session) / 4
        )
        n_slices = min(-(-n_values // MERGED_VALUES), n_movies, self._partitions)
        bounds = np.linspace(0, n_movies, n_slices + 1).astype(int)
        slices = [slice(*endpoints) for endpoints in pairwise(bounds)]

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n_sums, n_movies))
            if metrics := [
                accumulate(pack, sums) for pack in _deserialize_packs(batches, dtypes)
            ]:
                for slice_no, movie_slice in enumerate(slices):
                    yield _serialize_sums(
                        slice_no, sums[:, movie_slice], np.sum(metrics, axis=0)
                    )

        def merge_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for slice_no, partials in groupby(
                _deserialize_sums(batches), lambda part: part[0]
            ):
                sums = metrics = 0
                for _, partial_sums, partial_metrics in partials:
                    sums = sums + partial_sums
                    metrics = metrics + partial_metrics
                yield _serialize_sums(
                    slice_no,
                    finalize(sums.reshape(n_sums, -1), slices[slice_no]),
                    metrics,
                )

        ddl = "slice_no bigint, sums binary, figures binary"
        sums_df = rows.mapInArrow(compute_partial_sums, ddl)
        if merge_on_executors:
            # Merging in partition order makes floating-point sums reproducible.
            numbered = sums_df.withColumn("part_no", spark_partition_id())
            partitioned = numbered.repartitionById(
                n_slices, col("slice_no").cast("int")
            )
            sums_df = partitioned.sortWithinPartitions(
                "slice_no", "part_no"
            ).mapInArrow(merge_sums, ddl)
        batches = sums_df.toArrow().sort_by("slice_no").to_batches()
        _, results, metrics = zip(
            *_deserialize_sums(batches if merge_on_executors else merge_sums(batches))
        )
        blocks = (
            result.reshape(-1, size) for result, size in zip(results, np.diff(bounds))
        )
        return np.hstack(list(blocks)), metrics[0]


def _pack_schema(matrix_cols: list[str]) -> StructType:
    fields = (f"{name} binary" for name in (*_ARRAYS, *_MOVIE_INDEX_ARRAYS))
    return StructType.fromDDL(
        ", ".join([*fields, *(f"{m} array<binary>" for m in matrix_cols)])
    )


def _build_packs(rows: pa.Table, movie_ids: np.ndarray, width: int) -> Iterator[Arrays]:
    kinds = rows["kind"].to_numpy()
    users = rows.select(["user_id", "values"]).filter(kinds == _USER).sort_by("user_id")
    if not users.num_rows:
        return
    user_ids = users["user_id"].to_numpy()
    values = to_matrix(users["values"], width)

    def index_ratings(kind: int) -> tuple[np.ndarray, ...]:
        subset = rows.select(["user_id", "row_id", "movie_id", "rating"]).filter(
            kinds == kind
        )
        # A deterministic row order makes floating-point sums reproducible.
        subset = subset.sort_by([("user_id", "ascending"), ("row_id", "ascending")])
        row_user_ids = subset["user_id"].to_numpy()
        row_movie_ids = subset["movie_id"].to_numpy()
        user_idx = np.searchsorted(user_ids, row_user_ids).clip(max=len(user_ids) - 1)
        movie_idx = np.searchsorted(movie_ids, row_movie_ids).clip(
            max=len(movie_ids) - 1
        )
        is_known = (user_ids[user_idx] == row_user_ids) & (
            movie_ids[movie_idx] == row_movie_ids
        )
        return (
            user_idx[is_known],
            movie_idx[is_known],
            subset["rating"].to_numpy()[is_known],
        )

    (train_users, train_movies, train_ratings), (
        held_users,
        held_movies,
        held_ratings,
    ) = map(index_ratings, (_TRAINING, _HELD_OUT))
    counts = np.bincount(train_users)
    for start, end in pairwise(
        [*np.unique(train_users[::PACK_RATINGS]), len(user_ids)]
    ):
        train_slice, held_slice = (
            slice(*np.searchsorted(idx, [start, end]))
            for idx in (train_users, held_users)
        )
        yield {
            "user_ids": user_ids[start:end],
            "counts": counts[start:end],
            "movies": train_movies[train_slice],
            "targets": train_ratings[train_slice],
            "held_users": held_users[held_slice] - start,
            "held_movies": held_movies[held_slice],
            "held_targets": held_ratings[held_slice],
            "values": values[start:end].T,
        }


def _serialize_pack(
    pack: Arrays, schema: pa.Schema, dtypes: dict, **extra_columns: list
) -> pa.RecordBatch:
    def encode(name: str) -> bytes | list[bytes]:
        if name in dtypes:
            return np.asarray(pack[name], dtypes[name]).tobytes()
        return [row.tobytes() for row in np.asarray(pack[name], np.float64)]

    return pa.record_batch(
        {name: [encode(name)] for name in pack} | extra_columns, schema=schema
    )


def _deserialize_packs(
    batches: Iterable[pa.RecordBatch], dtypes: dict
) -> Iterator[Arrays]:
    def decode(name: str, scalar: pa.Scalar) -> np.ndarray:
        if name in _MOVIE_INDEX_ARRAYS:
            return np.frombuffer(scalar.as_buffer(), dtypes[name]).astype(np.intp)
        if name in dtypes:
            return np.frombuffer(scalar.as_buffer(), dtypes[name])
        return np.stack([np.frombuffer(row.as_buffer()) for row in scalar.values])

    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield {
                name: decode(name, batch[name][row_idx]) for name in batch.schema.names
            }


def _serialize_sums(
    number: int, sums: np.ndarray, figures: np.ndarray
) -> pa.RecordBatch:
    sums, figures = (
        np.asarray(array, np.float64).tobytes() for array in (sums, figures)
    )
    return pa.record_batch({"slice_no": [number], "sums": [sums], "figures": [figures]})


def _deserialize_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for slice_no, *blobs in zip(batch["slice_no"], batch["sums"], batch["figures"]):
            yield slice_no.as_py(), *(np.frombuffer(blob.as_buffer()) for blob in blobs)

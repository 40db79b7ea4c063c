"""Cached ratings for trainers whose parameters are tables keyed by user and by movie.

Each training step joins one side's table to the ratings and aggregates by the other side. The
ratings and all user tables derived from them are co-partitioned by user, so user parameters, which
make up most of any model, are joined and aggregated without a shuffle. Movie tables are broadcast
if the catalogue is small enough and shuffle-joined otherwise. Per-movie sums use partial
aggregation. Hot user and movie keys are salted across several partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, lit

from starweave.domain import SIDES
from starweave.functions.draws import random_bucket
from starweave.operators.joins import find_hot_keys
from starweave.operators.loops import TrainingSession
from starweave.operators.training_rows import task_count
from starweave.settings import BROADCAST_BYTES

# Upper bound on the values in a partition, counted as its row count times `width`.
MAX_PARTITION_VALUES = 32_000_000
# Add partitions for idle cores only while each still holds this many rows or values.
MIN_PARTITION_ROWS = 60_000
MIN_PARTITION_VALUES = 800_000
# Broadcasting sends a movie table through the driver at every step. Above this fraction of the
# broadcast limit, that beats shuffling the ratings only if the table is at most a byte per rating.
SMALL_CATALOGUE_SHARE = 1 / 8


@dataclass(frozen=True)
class PartitionedRatings:
    """Ratings partitioned by user, with the hot keys of each skewed side in `busy`.

    `rows` may be replaced by any DataFrame derived from it without a shuffle that retains `keys`.
    """

    rows: DataFrame
    busy: Mapping[str, DataFrame]
    broadcasts_movies: bool

    @property
    def keys(self) -> list[str]:
        """The join keys for parameter tables, including any salt columns."""
        return ["user_id", "movie_id", *(f"{side}_salt" for side in self.busy)]

    def joined(self, how: str = "inner", **tables: DataFrame) -> DataFrame:
        """Join `user` or `movie` tables to the ratings, naming non-key columns `<side>_<column>`.

        A table may also be keyed by `day_no` or `time_bin`.
        """
        df = self.rows
        for side in (side for side in SIDES if side in tables):
            table, id_col = tables[side], f"{side}_id"
            join_keys = [
                name for name in table.columns if name in (id_col, "day_no", "time_bin")
            ]
            table = table.toDF(
                *(
                    name if name in join_keys else f"{side}_{name}"
                    for name in table.columns
                )
            )
            if side in self.busy:
                salt_expr = (
                    f"explode(sequence(0, coalesce(_salts, 1) - 1)) AS {side}_salt"
                )
                salted = table.join(broadcast(self.busy[side]), id_col, "left")
                table, join_keys = salted.selectExpr(*table.columns, salt_expr), [
                    *join_keys,
                    f"{side}_salt",
                ]
            use_broadcast = side == "movie" and self.broadcasts_movies
            df = df.join(
                table.hint("broadcast" if use_broadcast else "shuffle_hash"),
                join_keys,
                how,
            )
        return df


class RatingMatrix(TrainingSession):
    """A training session that caches the `training` and `held_out` sets as `PartitionedRatings`.

    `width` is the maximum number of values the trainer joins to a rating from one side. Set
    `movie_width` if the movie table holds more values per movie, such as values per time bin.

    For each side, `counts` holds the rating count (`n_ratings`) and sum (`stars`) of every key in
    the training set, and `sizes` holds the number of keys. `sources` holds both sets before salting
    and repartitioning, for building other layouts. `partitions` is sized for the larger set.
    """

    def __init__(
        self,
        training: DataFrame,
        held_out: DataFrame | None = None,
        *,
        width: int,
        movie_width: int | None = None,
        extra_columns: Sequence[Column | str] = (),
    ):
        spark = training.sparkSession
        self.n_ratings, self.mean = training.agg(count("*"), avg("rating")).first()
        super().__init__(spark, self._partitions(training, self.n_ratings, width))
        columns = [
            "row_id",
            "user_id",
            "movie_id",
            col("rating").cast("double"),
            *extra_columns,
        ]
        training = self.take(training.select(columns))
        self.counts = {}
        self.sizes = {}
        for side in SIDES:
            counts = training.groupBy(f"{side}_id").agg(
                count("*").alias("n_ratings"), F.sum("rating").alias("stars")
            )
            self.counts[side], metrics = self.measure(
                f"{side} counts", counts, size="count(*)"
            )
            self.sizes[side] = metrics["size"]
        limit = BROADCAST_BYTES.get(spark)
        limit = min(limit, max(limit * SMALL_CATALOGUE_SHARE, self.n_ratings))
        self._broadcasts_movies = (
            self.sizes["movie"] * (64 + 9 * (movie_width or width)) <= limit
        )
        self.training = self._lay_out("training", training, self.n_ratings, width)
        self.held_out, self.sources, n_rows = None, [training], self.n_ratings
        if held_out is not None:
            n_rows = max(held_out.count(), self.n_ratings)
            held_out_df = self.take(held_out.select(columns))
            self.held_out = self._lay_out("held out", held_out_df, n_rows, width)
            self.sources.append(held_out_df)
        self.partitions = self._partitions(training, n_rows, width)

    def held_out_figures(
        self, error_sql: str, how: str = "left", **tables: DataFrame
    ) -> dict:
        """Compute held-out error metrics by joining `tables` and evaluating `error_sql` per row."""
        if self.held_out is None:
            return {}
        sums = self.held_out.joined(how, **tables).selectExpr(
            "count(*)", f"sum(pow({error_sql}, 2))"
        )
        return compute_error_metrics("held_out", *sums.first())

    @staticmethod
    def _partitions(df: DataFrame, n_rows: int, width: int) -> int:
        min_partitions = ceil(n_rows * width / MAX_PARTITION_VALUES)
        min_rows = min(MIN_PARTITION_ROWS, ceil(MIN_PARTITION_VALUES / width))
        return max(task_count(df.sparkSession, n_rows, min_rows), min_partitions)

    def _lay_out(
        self, name: str, ratings: DataFrame, n_rows: int, width: int
    ) -> PartitionedRatings:
        df, hot_keys_by_side = ratings, {}
        for side in ["user"] if self._broadcasts_movies else SIDES:
            hot_keys, metrics = self.measure(
                f"{name} {side}s", find_hot_keys(ratings, [f"{side}_id"]), n="count(*)"
            )
            if metrics["n"]:
                hot_keys_by_side[side], n_salts = hot_keys, coalesce("_salts", lit(1))
                salt = random_bucket(n_salts, 0, "row_id").alias(f"{side}_salt")
                df = df.join(broadcast(hot_keys), f"{side}_id", "left").select(
                    *df.columns, salt
                )
        partition_cols = [
            column for column in ("user_id", "user_salt") if column in df.columns
        ]
        partitioned = df.repartition(
            self._partitions(df, n_rows, width), *partition_cols
        )
        # A deterministic row order makes floating-point sums reproducible.
        sorted_df = partitioned.sortWithinPartitions("row_id").drop("row_id")
        return PartitionedRatings(
            self.cache(name, sorted_df), hot_keys_by_side, self._broadcasts_movies
        )


def compute_error_metrics(
    prefix: str, n_rows: int, sse: float | None
) -> dict[str, float]:
    """Return `<prefix>_rmse` and `<prefix>_rows` from a sum of squared errors, or {} if no rows."""
    if not n_rows:
        return {}
    return {
        f"{prefix}_rmse": (max(sse, 0) / n_rows) ** 0.5,
        f"{prefix}_rows": int(n_rows),
    }

"""Co-clustering of users and movies (George and Merugu, 2005).

The predicted rating is the mean of its co-cluster (user cluster, movie cluster), plus the
deviations of the user and movie means from their cluster means. Combining the three cluster means
into one `offset` per co-cluster simplifies this to: user mean + movie mean + offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, get, lit

from starweave.domain import OTHER_SIDE, SIDES
from starweave.functions.arrays import Arrays, to_matrix, to_table
from starweave.functions.draws import random_bucket
from starweave.functions.vectors import constant_array
from starweave.models.base import History, RatingModel, join_parameters
from starweave.operators.rating_matrix import RatingMatrix, PartitionedRatings
from starweave.operators.rating_packs import RatingPacks, can_pack


@dataclass
class CoClustering(RatingModel):
    """Fitted model with a `cluster_no` and `mean` per user and movie, plus co-cluster offsets."""

    mean: float | None
    offsets: list[list[float]]
    users: DataFrame
    movies: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `pred`. Unseen ids fall back to the known side's mean, then to the global mean."""
        joined = join_parameters(rows, user=self.users, movie=self.movies)
        offsets = lit(self.offsets).cast("array<array<double>>")
        offset = get(get(offsets, "user_cluster_no"), "movie_cluster_no")
        cluster_pred = col("user_mean") + col("movie_mean") + offset
        pred = coalesce(
            cluster_pred, "user_mean", "movie_mean", lit(self.mean).cast("double")
        )
        return joined.select(*rows.columns, pred.alias("pred"))


@dataclass(frozen=True, kw_only=True)
class CoClusteringTrainer:
    """Alternately reassigns movies and users to the clusters that minimize their squared error.

    The result is sensitive to initialization, so `starts` random restarts are trained together in
    the same passes over the ratings, and the one with the lowest training error is selected.
    """

    user_clusters: int = 7
    movie_clusters: int = 5
    sweeps: int = 20
    starts: int = 6
    seed: int = 0

    def fit(
        self, training: DataFrame, held_out: DataFrame | None = None
    ) -> CoClustering:
        """Cluster the users and movies in `training`. `held_out` is ignored."""
        width = self.starts * max(self.user_clusters, self.movie_clusters)
        with RatingMatrix(training, width=width) as matrix:
            means = {
                side: counts.selectExpr(f"{side}_id", "stars / n_ratings AS mean")
                for side, counts in matrix.counts.items()
            }
            clusters = {
                side: self._random_clusters(side, means[side]) for side in SIDES
            }
            use_packs = can_pack(matrix, 3 * self.starts * self.user_clusters)
            run_iterations = self._packed_sweeps if use_packs else self._joined_sweeps
            offsets, best_restart, history = np.empty((1, 0)), 0, History()
            iterations = (
                run_iterations(matrix, means, clusters) if matrix.n_ratings else ()
            )
            for iteration, (offsets, losses) in enumerate(iterations):
                best_restart = int(losses.argmin())
                history.note(
                    sweep=iteration,
                    train_rmse=sqrt(max(losses[best_restart], 0) / matrix.n_ratings),
                )
            users, movies = (
                matrix.give(
                    means[side]
                    .join(clusters[side], f"{side}_id")
                    .selectExpr(
                        f"{side}_id", f"clusters[{best_restart}] AS cluster_no", "mean"
                    )
                )
                for side in SIDES
            )
        return CoClustering(
            matrix.mean, offsets[best_restart].tolist(), users, movies, history=history
        )

    def _random_clusters(self, side: str, keys: DataFrame) -> DataFrame:
        """Assign each key a `clusters` array with one random cluster per restart."""
        n_clusters = self.user_clusters if side == "user" else self.movie_clusters
        hash_keys = (
            (lit(f"{side} {restart}"), f"{side}_id") for restart in range(self.starts)
        )
        clusters = array(
            *(random_bucket(n_clusters, self.seed, *key) for key in hash_keys)
        )
        return keys.select(f"{side}_id", clusters.alias("clusters"))

    def _joined_sweeps(
        self,
        matrix: RatingMatrix,
        means: dict[str, DataFrame],
        clusters: dict[str, DataFrame],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Update `clusters` in place using joins, yielding each iteration's offsets and losses."""
        rows = matrix.training.joined(**means).selectExpr(
            *matrix.training.keys,
            "rating",
            "rating - user_mean - movie_mean AS residual",
        )
        ratings = replace(matrix.training, rows=matrix.cache("rest", rows))
        offsets = None
        for iteration in range(self.sweeps + 1):
            for side in ("movie", "user") if iteration else ():
                assignments = _assign_clusters(
                    ratings, side, clusters[OTHER_SIDE[side]], offsets
                )
                clusters[side] = matrix.store(side, assignments)
            offsets, losses = self._assess(ratings, clusters, matrix.mean)
            yield offsets, losses

    def _packed_sweeps(
        self,
        matrix: RatingMatrix,
        means: dict[str, DataFrame],
        clusters: dict[str, DataFrame],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the equivalent of `_joined_sweeps` on packed ratings, with one pass per iteration.

        Each pass reassigns the users and aggregates by user cluster and movie. Both the offsets and
        the next movie assignments are derived from these sums.
        """
        users = clusters["user"].selectExpr(
            "user_id", "CAST(clusters AS array<double>) AS values"
        )
        packs = RatingPacks(matrix, users, self.starts)
        rows = matrix.cache(
            "rest", packs.rows.select("counts", "movies", "targets", "values")
        )
        movie_means = (
            packs.movies["stars"].to_numpy() / packs.movies["n_ratings"].to_numpy()
        )
        initial_clusters = clusters["movie"].toArrow().sort_by("movie_id")["clusters"]
        state = _SweepState(
            movie_means, to_matrix(initial_clusters, self.starts).T, None
        )
        shape = (3, self.starts, self.user_clusters, len(movie_means))
        for iteration in range(self.sweeps + 1):
            sums, (sum_squares,) = packs.by_movie(
                rows, state.add_sums, int(np.prod(shape[:3]))
            )
            sums = sums.reshape(shape)
            membership = np.eye(self.movie_clusters)[state.movie_clusters]
            counts, rating_sums, residual_sums = np.einsum(
                "ksum,smc->ksuc", sums, membership
            )
            offsets = _compute_offsets(counts, rating_sums, matrix.mean)
            yield offsets, sum_squares + (
                counts * offsets**2 - 2 * offsets * residual_sums
            ).sum((1, 2))
            if iteration < self.sweeps:
                assignments = np.array(
                    [*map(_argmin_clusters, sums[0], sums[2], offsets)]
                )
                state = replace(state, movie_clusters=assignments, offsets=offsets)
        final_clusters = state.movie_clusters.T.astype(np.int32)
        movies = to_table(movie_id=packs.movie_ids, clusters=final_clusters)
        clusters["movie"] = matrix.session.createDataFrame(movies)
        clusters["user"] = packs.by_user(
            state.users, "user_id bigint, clusters array<int>"
        )

    def _assess(
        self,
        ratings: PartitionedRatings,
        clusters: dict[str, DataFrame],
        global_mean: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute offsets by (restart, user cluster, movie cluster) and squared error by restart."""
        shape = (self.starts, self.user_clusters, self.movie_clusters)
        cocluster_exprs = (
            f"({restart * shape[1]} + user_clusters[{restart}]) * {shape[2]} + movie_clusters[{restart}]"
            for restart in range(self.starts)
        )
        aggs = ("count(*)", "sum(rating)", "sum(residual)", "sum(residual * residual)")
        sums = np.zeros((np.prod(shape), len(aggs)))
        for cocluster_idx, *cocluster_sums in (
            ratings.joined(**clusters)
            .selectExpr(
                f"explode(array({', '.join(cocluster_exprs)})) AS block",
                "rating",
                "residual",
            )
            .groupBy("block")
            .agg(*map(expr, aggs))
            .collect()
        ):
            sums[cocluster_idx] = cocluster_sums
        counts, rating_sums, residual_sums, sum_squares = sums.T.reshape(-1, *shape)
        offsets = _compute_offsets(counts, rating_sums, global_mean)
        return offsets, (
            sum_squares - 2 * offsets * residual_sums + counts * offsets**2
        ).sum((1, 2))


@dataclass(frozen=True)
class _SweepState:
    """State for assigning user clusters. Without `offsets`, the initial random ones are used."""

    movie_means: np.ndarray
    movie_clusters: np.ndarray
    offsets: np.ndarray | None

    def users(self, pack: Arrays) -> pa.Table:
        """Return each user's `clusters` array, with one assignment per restart."""
        clusters = self._user_clusters(pack, *self._ratings(pack))
        return to_table(user_id=pack["user_ids"], clusters=clusters.T.astype(np.int32))

    def add_sums(self, pack: Arrays, sums: np.ndarray) -> np.ndarray:
        """Accumulate counts, ratings and residuals into `sums` by restart, user cluster and movie.

        Returns the pack's sum of squared residuals.
        """
        user_idx, movie_idx, residuals = self._ratings(pack)
        sums = sums.reshape(3, len(self.movie_clusters), -1)
        for restart, clusters in enumerate(
            self._user_clusters(pack, user_idx, movie_idx, residuals)
        ):
            flat_idx = (clusters * len(self.movie_means)).take(user_idx) + movie_idx
            for total, weights in zip(
                sums[:, restart], (None, pack["targets"], residuals)
            ):
                total += np.bincount(flat_idx, weights, len(total))
        return np.array([np.square(residuals).sum()])

    def _ratings(self, pack: Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = pack["counts"]
        ratings = pack["targets"]
        movie_idx = pack["movies"].astype(np.intp)
        user_idx = np.arange(len(counts)).repeat(counts)
        user_means = np.bincount(user_idx, ratings) / counts
        return (
            user_idx,
            movie_idx,
            ratings - user_means.take(user_idx) - self.movie_means.take(movie_idx),
        )

    def _user_clusters(
        self,
        pack: Arrays,
        user_idx: np.ndarray,
        movie_idx: np.ndarray,
        residuals: np.ndarray,
    ) -> np.ndarray:
        if self.offsets is None:
            return pack["values"].astype(np.intp)
        n_users, assignments = len(pack["counts"]), []
        for clusters, offsets in zip(self.movie_clusters, self.offsets):
            flat_idx, n_bins = (clusters * n_users).take(
                movie_idx
            ) + user_idx, offsets.shape[1] * n_users
            sums = (
                np.bincount(flat_idx, weights, n_bins).reshape(-1, n_users)
                for weights in (None, residuals)
            )
            assignments.append(_argmin_clusters(*sums, offsets.T))
        return np.array(assignments)


def _compute_offsets(
    counts: np.ndarray, rating_sums: np.ndarray, global_mean: float
) -> np.ndarray:
    """Compute offsets from rating counts and sums by (restart, user cluster, movie cluster)."""

    def mean_over(axis: tuple[int, ...]) -> np.ndarray:
        n = counts.sum(axis, keepdims=True)
        return np.where(
            n > 0, rating_sums.sum(axis, keepdims=True) / n.clip(min=1), global_mean
        )

    return np.where(
        counts > 0, mean_over(()) - mean_over((1,)) - mean_over((2,)), -global_mean
    )


def _argmin_clusters(
    counts: np.ndarray, residuals: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the cluster that minimizes each key's squared error, breaking ties by lowest index.

    All arrays have one row per cluster of the other side. `counts` and `residuals` have one column
    per key, and `offsets` has one column per candidate cluster.
    """
    sums = np.vstack([counts, residuals])
    weights = np.vstack([offsets**2, -2 * offsets])
    return np.einsum("ok,oc->ck", sums, weights).argmin(axis=0)


def _assign_clusters(
    ratings: PartitionedRatings,
    side: str,
    other_clusters: DataFrame,
    offsets: np.ndarray,
) -> DataFrame:
    """For each key and restart, assign the cluster that minimizes squared error on its ratings."""
    other_side = OTHER_SIDE[side]
    offsets = offsets if side == "movie" else offsets.swapaxes(1, 2)
    n_restarts, _, n_clusters = offsets.shape
    # For each key on the other side, look up the offset for every candidate cluster on this side.
    offsets_sql = ", ".join(
        f"offsets[{restart}][clusters[{restart}]]" for restart in range(n_restarts)
    )
    candidates = other_clusters.withColumn("offsets", constant_array(offsets))
    candidates = candidates.selectExpr(
        f"{other_side}_id", f"concat({offsets_sql}) AS offsets"
    )

    def build_argmin_expr(restart: int) -> str:
        errors = (
            f"(residual - {other_side}_offsets[{restart * n_clusters + i}])"
            for i in cluster_ids
        )
        losses = f"array({', '.join(f'sum({error} * {error})' for error in errors)})"
        return f"int(array_position({losses}, array_min({losses})) - 1)"

    cluster_ids = range(n_clusters)
    rows = ratings.joined(**{other_side: candidates})
    clusters = expr(
        f"array({', '.join(map(build_argmin_expr, range(n_restarts)))}) AS clusters"
    )
    return rows.groupBy(f"{side}_id").agg(clusters)

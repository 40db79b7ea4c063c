"""Nearest-neighbour search over latent factors: top-k movie recommendations and similar users."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, explode, expr, least, lit, sequence

from starweave.functions.arrays import to_matrix, to_table
from starweave.functions.draws import random_bucket
from starweave.operators.ordering import top_n_per_group, with_row_numbers
from starweave.operators.parallel import round_up_to_full_waves, ensure_min_parallelism

TILE_USERS = 50_000
TILE_MOVIES = 20_000
TILE_SEEN = 250_000

# Small enough that the scores from one matrix product fit in the CPU cache.
_USERS_PER_BATCH = 128
_CURVE_BITS = 24
_TOP_SCHEMA = "user_id bigint, place int, movie_id bigint, score double"


def recommend_top_movies(
    users: DataFrame,
    movies: DataFrame,
    seen_df: DataFrame,
    rank: int,
    count: int,
    tile_movies: int = TILE_MOVIES,
) -> DataFrame:
    """Return each user's top `count` movies not in `seen_df`, by the dot product of `factors`.

    The search is exact. The score matrix is split into tiles of bounded size; each task scores one
    tile and keeps only its top movies per user. A task also holds the tile's share of `seen_df`, so
    the tile count is chosen to bound that too. Scores are rounded to six decimals, and ties go to
    the lower movie id.
    """
    min_tile_rows = max(users.count() / TILE_USERS, seen_df.count() / TILE_SEEN)
    n_tile_rows = round_up_to_full_waves(users.sparkSession, min_tile_rows)
    n_tile_cols = max(ceil(movies.count() / tile_movies), 1)
    n_tiles = n_tile_rows * n_tile_cols
    row_start = random_bucket(n_tile_rows, 0, "user_id") * n_tile_cols
    tile_col = random_bucket(n_tile_cols, 0, "movie_id")

    def replicate_to_tiles(df: DataFrame, entity: str, tiles: Column) -> DataFrame:
        tiled_df = df.withColumn("tile", explode(tiles))
        return tiled_df.selectExpr(
            "tile", f"{entity == 'user'} AS is_user", f"{entity}_id AS id", "factors"
        )

    factors_df = replicate_to_tiles(
        users, "user", sequence(row_start, row_start + (n_tile_cols - 1))
    ).union(
        replicate_to_tiles(
            movies, "movie", sequence(tile_col, lit(n_tiles - 1), lit(n_tile_cols))
        )
    )
    # Deduplicate so that a user has at most one row per movie in a tile.
    excluded_df = seen_df.select(
        (row_start + tile_col).alias("tile"), "user_id", "movie_id"
    ).distinct()

    def score_tile(tile_factors, tile_excluded):
        return _best_in_tile(tile_factors.sort_by("id"), tile_excluded, rank, count)

    by_tile = [
        df.repartitionById(n_tiles, "tile").groupBy("tile")
        for df in (factors_df, excluded_df)
    ]
    tile_top_df = by_tile[0].cogroup(by_tile[1]).applyInArrow(score_tile, _TOP_SCHEMA)
    if n_tile_cols == 1:
        return tile_top_df
    return top_n_per_group(tile_top_df, ["user_id"], [desc("score"), "movie_id"], count)


def _best_in_tile(
    factors: pa.Table, excluded: pa.Table, rank: int, count: int
) -> pa.Table:
    is_user = factors["is_user"].to_numpy().astype(bool)
    ids = factors["id"].to_numpy()
    vectors = to_matrix(factors["factors"], rank)
    user_ids, movie_ids = ids[is_user], ids[~is_user]

    seen_users, seen_movies = (
        c.to_numpy() for c in excluded.sort_by("user_id").columns[1:]
    )
    has_factors = np.isin(seen_users, user_ids) & np.isin(seen_movies, movie_ids)
    seen_idx = np.searchsorted(user_ids, seen_users[has_factors]), np.searchsorted(
        movie_ids, seen_movies[has_factors]
    )

    top_idx, scores = _top_k_dot_products(
        vectors[is_user], vectors[~is_user], seen_idx, count, decimals=6
    )
    user_idx, position = np.nonzero(scores > -np.inf)
    return to_table(
        user_id=user_ids[user_idx],
        place=(position + 1).astype(np.int32),
        movie_id=movie_ids[top_idx[user_idx, position]],
        score=scores[user_idx, position],
    )


def find_similar_users(
    users: DataFrame,
    rank: int,
    count: int,
    n_curves: int = 7,
    cell_users: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Find each user's `count` approximate nearest neighbours by cosine similarity of `factors`.

    Factor vectors must be non-zero. Users are sorted along several Z-order curves, each in a
    randomly rotated space, and every curve is split into equal-sized cells. The search is exact
    within a cell, so the work per user is constant regardless of how many users there are or how
    many are similar. Increasing `n_curves` improves recall; the default suits about eight factors.
    """
    n_users = users.count()
    count, n_cells = min(count, n_users - 1), max(
        n_users // max(cell_users, count + 1), 1
    )
    rotations = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_curves, rank, rank))
    ).Q

    def compute_curve_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["factors"], rank)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            for curve, rotation in enumerate(rotations):
                yield from to_table(
                    curve=np.full(len(vectors), curve, np.int32),
                    position=_z_order_keys(vectors @ rotation),
                    user_id=batch["user_id"],
                    direction=vectors,
                ).to_batches()

    def search_cell(cell):
        cell = cell.sort_by("user_id")
        ids = cell["user_id"].to_numpy()
        unit_vectors = to_matrix(cell["direction"], rank)
        self_pairs = np.diag_indices(len(ids))
        top_idx, similarities = _top_k_dot_products(
            unit_vectors, unit_vectors, self_pairs, count, decimals=9
        )
        return to_table(user_id=ids, neighbours=ids[top_idx], similarities=similarities)

    def merge_candidates(candidates):
        candidates = candidates.sort_by("user_id")
        user_ids = candidates["user_id"].to_numpy()[::n_curves]
        ids, similarities = (
            to_matrix(candidates[name], count).reshape(len(user_ids), n_curves * count)
            for name in ("neighbours", "similarities")
        )
        order = ids.argsort(axis=1)
        ids, similarities = (
            np.take_along_axis(values, order, 1) for values in (ids, similarities)
        )
        similarities[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
        top_idx, similarities = _pop_top_k(similarities, count)
        return to_table(
            user_id=np.repeat(user_ids, count),
            place=np.tile(np.arange(1, count + 1, dtype=np.int32), len(user_ids)),
            neighbour_id=np.take_along_axis(ids, top_idx, 1).ravel(),
            similarity=similarities.ravel(),
        )

    n_tasks = round_up_to_full_waves(users.sparkSession, n_users / TILE_USERS)
    positions_df = ensure_min_parallelism(users, "user_id").mapInArrow(
        compute_curve_positions,
        "curve int, position binary, user_id bigint, direction array<double>",
    )
    # The last cell also takes the remainder, so every cell has enough users.
    cell = least(expr(f"seq_no DIV {max(n_users // n_cells, 1)}"), lit(n_cells - 1))
    return (
        with_row_numbers(positions_df, ["curve"], ["position", "user_id"], first=0)
        .select("curve", cell.alias("cell"), "user_id", "direction")
        .repartition(n_tasks, "curve", "cell")
        .groupBy("curve", "cell")
        .applyInArrow(
            search_cell,
            "user_id bigint, neighbours array<bigint>, similarities array<double>",
        )
        .withColumn("task", random_bucket(n_tasks, seed, "user_id"))
        .repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            merge_candidates,
            "user_id bigint, place int, neighbour_id bigint, similarity double",
        )
    )


def _top_k_dot_products(
    users: np.ndarray,
    targets: np.ndarray,
    excluded: Sequence[np.ndarray],
    count: int,
    decimals: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each user's top `count` rounded dot products with `targets`, as `_pop_top_k` would.

    `excluded` holds the (rows, columns) to skip and must be sorted by row. A row's top scores all
    lie in the `count` column chunks with the highest maxima, so one pass finds those maxima and
    only those chunks are searched.
    """
    chunk_size = isqrt(len(targets) // (count + 1)) + 1
    n_chunks = max(ceil(len(targets) / chunk_size), count, 1)
    padded = np.pad(targets, [(0, n_chunks * chunk_size - len(targets)), (0, 0)])
    top_idx = np.empty((len(users), count), np.int64)
    scores = np.empty((len(users), count))
    for start in range(0, len(users), _USERS_PER_BATCH):
        rows = slice(start, start + _USERS_PER_BATCH)
        products = padded @ users[rows].T
        excluded_slice = slice(*np.searchsorted(excluded[0], [rows.start, rows.stop]))
        products[excluded[1][excluded_slice], excluded[0][excluded_slice] - start] = (
            -np.inf
        )
        products[len(targets) :] = -np.inf

        maxima = products.reshape(n_chunks, chunk_size, -1).max(axis=1).T.copy()
        chunks = np.sort(
            _pop_top_k(maxima.round(decimals).clip(min=np.finfo(float).min), count)[0]
        )
        columns = (chunks[:, :, None] * chunk_size + np.arange(chunk_size)).reshape(
            len(chunks), count * chunk_size
        )
        candidates = np.take_along_axis(products.T, columns, axis=1).round(decimals)
        candidate_idx, scores[rows] = _pop_top_k(candidates, count)
        top_idx[rows] = np.take_along_axis(columns, candidate_idx, axis=1)
    return top_idx, scores


def _pop_top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top `count` scores.

    Ties go to the lower column. Selected entries of `scores` are set in place to -inf, which also
    marks excluded entries.
    """
    rows = np.arange(len(scores))
    columns = np.empty((len(rows), count), np.int64)
    values = np.empty((len(rows), count))
    for position in range(count):
        max_idx = columns[:, position] = scores.argmax(axis=1)
        values[:, position], scores[rows, max_idx] = scores[rows, max_idx], -np.inf
    return columns, values


def _z_order_keys(points: np.ndarray) -> pa.Array:
    """Return binary sort keys that order points in the [-1, 1] hypercube along a Z-order curve."""
    grid = (
        ((points + 1) * 2 ** (_CURVE_BITS - 1))
        .astype(np.int32)
        .clip(0, 2**_CURVE_BITS - 1)
    )
    bits = grid[:, None, :] >> np.arange(_CURVE_BITS, dtype=np.int32)[::-1, None] & 1
    packed = np.packbits(bits.astype(np.uint8).reshape(len(points), -1), axis=1)
    return pa.array(map(bytes, packed), pa.binary())

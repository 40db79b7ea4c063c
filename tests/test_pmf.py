"""Tests for the PMF model and nearest-neighbour search over its latent factors."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from starweave.operators.nearest import find_similar_users, recommend_top_movies
from starweave.plans.inputs import load_saved_pmf
from starweave.plans.scoring.jobs import (
    approx_similar_users,
    fold_in_new_users,
    score_saved_pmf,
    top_movies_per_user,
)
from starweave.plans.training.jobs import movie_neighbours
from starweave.sources.tables import create_literal_table
from tests.support import assert_matches_sql, assert_same_rows, write_table


def saved_factors(rows):
    """Map each ID to its factors (the last column), zero-filling missing or non-finite values."""
    factors_by_id = {
        row[0]: np.array(row[-1], float) for row in rows if row[-1] is not None
    }
    return defaultdict(
        lambda: np.zeros(10),
        {k: np.where(np.isfinite(v), v, 0) for k, v in factors_by_id.items()},
    )


def training_triples(tables):
    return [
        (u, m, r)
        for _, u, m, _, r, idx in tables["ratings"]
        if idx <= 3 and r in range(1, 6)
    ]


def test_folded_in_user_factors_match_ridge_solution(spark, odd, odd_dir):
    known_users = set(saved_factors(odd["user_params"]))
    movie_factors = saved_factors(odd["movie_params"])
    expected = []
    for user in {u for u, _, _ in training_triples(odd)} - known_users:
        user_samples = [
            (movie_factors[m], r) for u, m, r in training_triples(odd) if u == user
        ]
        x, y = map(np.array, zip(*user_samples, strict=True))
        ridge_solution = np.linalg.solve(x.T @ x + 0.1 * len(y) * np.eye(10), x.T @ y)
        expected.append((user, len(y), ridge_solution.tolist()))
    assert_same_rows(fold_in_new_users(spark, odd_dir).collect(), expected)


def test_top_movies_do_not_depend_on_tile_size(spark, odd_dir, odd_ratings):
    model = load_saved_pmf(spark, odd_dir)
    recommendations_df = recommend_top_movies(
        model.users, model.movies, odd_ratings.filter("idx <= 3"), 10, 10, tile_movies=3
    )
    assert_matches_sql(recommendations_df, top_movies_per_user, odd_dir)


def test_similar_user_search_has_high_recall_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(9000, 8))
    vectors[::3] = vectors[0]
    users_df = create_literal_table(
        spark,
        list(enumerate(vectors.tolist())),
        "user_id bigint, factors array<double>",
    )
    result_pdf = (
        find_similar_users(users_df, 8, 10, cell_users=300)
        .toPandas()
        .sort_values(["user_id", "place"])
    )
    neighbours, similarities = (
        result_pdf[name].to_numpy().reshape(9000, 10) for name in result_pdf.columns[2:]
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = np.arange(0, 9000, 7)
    cosines = unit_vectors[query_ids] @ unit_vectors.T
    cosines[np.arange(len(query_ids)), query_ids] = -np.inf
    np.testing.assert_allclose(
        similarities[query_ids],
        np.take_along_axis(cosines, neighbours[query_ids], 1),
        atol=1e-9,
    )
    assert (np.diff(similarities) <= 0).all() and (
        np.diff(np.sort(neighbours)) > 0
    ).all()
    assert (similarities[query_ids] >= np.sort(cosines)[:, [-10]] - 1e-9).mean() > 0.9


def test_similar_user_search_is_exact_for_small_inputs(spark, odd, odd_dir):
    vectors = {
        row[0]: np.array(row[4] or [np.nan], float) for row in odd["user_params"]
    }
    unit_vectors = {
        user: v / np.linalg.norm(v)
        for user, v in vectors.items()
        if np.isfinite(v).all()
    }
    expected = []
    for user, query in unit_vectors.items():
        ranked = sorted(
            (-round(query @ v, 9), other)
            for other, v in unit_vectors.items()
            if other != user
        )
        expected += [
            (user, n, other, float(-s))
            for n, (s, other) in enumerate(ranked[:10], start=1)
        ]
    assert_same_rows(approx_similar_users(spark, odd_dir).collect(), expected)


@pytest.mark.parametrize("n_users", [1, 3])
def test_all_other_users_are_neighbours_when_k_exceeds_user_count(spark, n_users):
    users_df = spark.range(n_users).selectExpr(
        "id AS user_id", "array(1e300D, id * 1e-300D) AS factors"
    )
    assert len(find_similar_users(users_df, 2, 10).collect()) == n_users * (n_users - 1)

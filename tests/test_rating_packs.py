"""Test training on packed ratings, which matches join-based results in one pass per iteration."""

import uuid
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from starweave.models.coclustering import CoClusteringTrainer
from starweave.operators import rating_packs
from starweave.operators.rating_matrix import RatingMatrix
from starweave.operators.splits import rated_rows


def count_spark_jobs(spark, action):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def count_extra_jobs(spark, df, short_trainer, long_trainer):
    short_count, long_count = (
        count_spark_jobs(spark, lambda: trainer.fit(df))
        for trainer in (short_trainer, long_trainer)
    )
    return long_count - short_count


def test_packs_keep_users_unsplit_and_drop_unscorable_held_out_ratings(monkeypatch):
    monkeypatch.setattr(rating_packs, "PACK_RATINGS", 2)
    users = [(user, None, None, None, [user / 10], 0) for user in (7, 3, 5)]
    training = [
        (3, 1, 10, 1),
        (5, 2, 20, 2),
        (5, 3, 10, 3),
        (5, 4, 10, 4),
        (7, 5, 20, 5),
    ]
    held_out = [(7, 6, 10, 2.0), (6, 7, 10, 3.0), (3, 8, 30, 4.0)]
    rows = (
        users
        + [(*row, None, 1) for row in training]
        + [(*row, None, 2) for row in held_out]
    )
    columns = ["user_id", "row_id", "movie_id", "rating", "values", "kind"]
    table = pa.table(list(map(list, zip(*rows[::-1]))), columns)
    packs = list(rating_packs._build_packs(table, np.array([10, 20]), 1))
    assert [pack["user_ids"].tolist() for pack in packs] == [[3], [5], [7]]
    assert [pack["targets"].tolist() for pack in packs] == [[1], [2, 3, 4], [5]]
    assert [pack["movies"].tolist() for pack in packs] == [[0], [1, 0, 0], [1]]
    assert [pack["held_targets"].tolist() for pack in packs] == [[], [], [2]]
    assert packs[2]["held_users"].tolist() == [0] and packs[2]["values"].tolist() == [
        [0.7]
    ]


def test_user_skew_disables_packing(spark, configure):
    configure({"spark.starweave.rowsPerSalt": 20})
    ratings_df = spark.range(300).selectExpr(
        "id AS row_id",
        "IF(id < 200, 0, id) AS user_id",
        "id % 30 AS movie_id",
        "3 AS rating",
    )
    with RatingMatrix(ratings_df, width=2) as matrix:
        assert not rating_packs.can_pack(matrix, 2)


def test_coclustering_runs_one_spark_job_per_iteration(spark, odd_ratings):
    trainer = CoClusteringTrainer(sweeps=1, starts=2)
    assert (
        count_extra_jobs(
            spark, rated_rows(odd_ratings), trainer, replace(trainer, sweeps=4)
        )
        == 3
    )


@pytest.mark.parametrize(("n_ratings", "is_broadcast"), [(200, False), (20_000, True)])
def test_large_movie_table_is_broadcast_only_when_rating_count_is_high(
    spark, configure, n_ratings, is_broadcast
):
    configure({"spark.starweave.broadcastBytes": 10_000})
    ratings_df = spark.range(n_ratings).selectExpr(
        "id AS row_id", "id % 77 AS user_id", "id % 100 AS movie_id", "3 AS rating"
    )
    with RatingMatrix(ratings_df, width=2) as matrix:
        assert matrix.training.broadcasts_movies == is_broadcast


@pytest.mark.parametrize(("n_movies", "n_bytes"), [(255, 1), (300, 2)])
def test_movie_indices_use_smallest_sufficient_dtype(spark, n_movies, n_bytes):
    ratings_df = spark.range(600).selectExpr(
        "id AS row_id",
        "id % 7 AS user_id",
        f"id % {n_movies} * 1000 AS movie_id",
        "3 AS rating",
    )
    with RatingMatrix(ratings_df, width=2) as matrix:
        users_df = matrix.counts["user"].selectExpr("user_id", "array(0D) AS values")
        packs = rating_packs.RatingPacks(matrix, users_df, 1)
        assert packs.rows.selectExpr("sum(length(movies))").first()[0] == 600 * n_bytes
        indices = packs.by_user(
            lambda pack: pa.table({"no": pack["movies"]}), "no long"
        ).collect()
    assert sorted(indices) == sorted((row_id % n_movies,) for row_id in range(600))

"""Test user block partitioning and mapping over blocks with broadcast or joined parameters."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from starweave.functions.arrays import factorize_ids, sum_by, to_table
from starweave.models import descent, presets
from starweave.models.base import Learning
from starweave.models.descent import ParameterSpec, apply_deltas
from starweave.operators.block_arrays import Block, nest_rows
from starweave.operators.parallel import run_concurrently
from starweave.operators.splits import dated_rows, rated_rows
from starweave.operators.user_blocks import UserBlocks, rows_of
from starweave.sources.tables import create_literal_table
from tests.made_up import BUSY_USER
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("block_rows", "partitions", "broadcast_bytes"),
    [(70, 100, 10**6), (30, 3, -1), (1, 1, 10**6), (10**6, 5, -1)],
)
def test_map_processes_each_rating_once_with_its_movie_parameters(
    odd_ratings, configure, block_rows, partitions, broadcast_bytes
):
    configure(
        {
            "spark.starweave.maxBlockRows": block_rows,
            "spark.starweave.maxBlockPartitions": partitions,
            "spark.starweave.broadcastBytes": broadcast_bytes,
        }
    )

    def sum_weights(block):
        weights = block.values("movie", "weight", 1)[block.training_index("movie"), 0]
        return {
            "user": block.keyed("user", weight=block.training_sums("user", weights))
        }

    train_df = rated_rows(odd_ratings)
    expected = Counter()
    for row in train_df.collect():
        expected[row.user_id] += 1 + row.movie_id % 7
    with UserBlocks(train_df, rated_rows(odd_ratings, [4]), width=1) as blocks:
        movies_df = blocks.take(train_df).selectExpr(
            "movie_id", "1 + pmod(movie_id, 7) AS weight"
        )
        movies_df = blocks.store("movies", movies_df.distinct())
        sums_df = blocks.map(
            blocks.users,
            sum_weights,
            {"user": "user_id long, weight int"},
            movie=movies_df,
        )
        totals = rows_of(sums_df, "user").groupBy("user_id").sum("weight").collect()
    assert Counter(dict(totals)) == expected


def make_skewed_ratings(spark):
    return spark.range(30_000).selectExpr(
        "id AS row_id",
        f"IF(id % 3 = 0, {BUSY_USER}, id DIV 20) AS user_id",
        "1L AS movie_id",
        "3 AS rating",
    )


def test_only_skewed_user_is_split_across_blocks(spark, configure):
    configure({"spark.starweave.maxBlockRows": 3000})
    with UserBlocks(make_skewed_ratings(spark), width=1) as blocks:
        pdf = (
            blocks.users.withColumn("n_rows", size("ratings"))
            .drop("ratings")
            .toPandas()
        )
        counts_df = blocks.split_user_sums(
            blocks.users, lambda block: block.axis("user").n_training[:, None], 1
        )
        totals = counts_df.collect()
    assert pdf.groupby("block").n_rows.sum().max() < 1.5 * 3000
    assert set(pdf.user_id[pdf.user_id.duplicated() | pdf.is_split]) == {BUSY_USER}
    assert (pdf.groupby("user_id").n_rows.transform("sum") == pdf.n_ratings).all()
    assert totals == [(BUSY_USER, [pdf.n_ratings.max()])]


@pytest.mark.parametrize("n_training", [1000, 30_000])
def test_held_out_rows_do_not_overfill_blocks_or_move_training_rows(
    spark, configure, n_training
):
    configure({"spark.starweave.maxBlockRows": 3000})
    train_df = make_skewed_ratings(spark).filter(col("row_id") < n_training)
    train_only_df = UserBlocks(train_df, width=1).ratings
    combined_df = UserBlocks(train_df, make_skewed_ratings(spark), width=1).ratings
    assert (
        combined_df.groupBy("block", "held").count().agg(F.max("count")).first()[0]
        < 1.5 * 3000
    )
    assignments = combined_df.filter("NOT held").select("row_id", "block").collect()
    assert sorted(assignments) == sorted(
        train_only_df.select("row_id", "block").collect()
    )


def test_epoch_does_not_shuffle_or_aggregate_users(planted, configure, monkeypatch):
    configure({"spark.starweave.maxBlockRows": 2500})
    plans, original_store = [], UserBlocks.store

    def explain_and_store(blocks, name, df):
        plans.extend([get_physical_plan(df)] if "users" in df.columns else [])
        return original_store(blocks, name, df)

    monkeypatch.setattr(UserBlocks, "store", explain_and_store)
    replace(presets.TIME_SVDPP, rank=4, epochs=2).fit(dated_rows(planted))
    assert len(plans) == 3 and not any(
        "Exchange" in plan or "Aggregate" in plan for plan in plans
    )


def test_joined_and_broadcast_parameters_give_same_predictions(
    spark, odd_ratings, configure
):
    configure({"spark.starweave.maxBlockRows": 200})
    trainer = replace(presets.TIME_SVDPP_DAY_FACTORS, epochs=2)
    models = []
    for threshold in (10**8, -1):
        configure({"spark.starweave.broadcastBytes": threshold})
        models.append(trainer.fit(dated_rows(odd_ratings)))
    broadcast_rows, joined_rows = run_concurrently(
        spark, lambda m: sorted(m.predict(odd_ratings).collect()), models
    )
    assert broadcast_rows == joined_rows


def test_deltas_are_summed_for_rare_movies_and_averaged_for_popular_movies(spark):
    curvatures = {1: [1e-6, 1e-6], 2: [50.0, 50.0], 3: [0.7]}
    deltas = [
        (movie, [1.0] * 40, c)
        for movie, per_block in curvatures.items()
        for c in per_block
    ]
    updated_df = apply_deltas(
        create_literal_table(
            spark,
            [(m, [5.0] * 40) for m in curvatures],
            "movie_id long, x array<float>",
        ),
        create_literal_table(
            spark, deltas, "movie_id long, x_change array<float>, x_strain float"
        ),
        [ParameterSpec("movie", "x", Learning(0.1, 0), 40)],
    )
    values = [row.x for row in sorted(updated_df.collect())]
    np.testing.assert_allclose(values, [[7] * 40, [6] * 40, [6] * 40], rtol=1e-5)


def test_step_computes_curvature_once_for_shared_gradients(monkeypatch):
    ids = np.arange(6)
    widths = []
    original_top_curvature = descent._top_curvature
    ratings = to_table(
        user_id=ids, movie_id=ids % 2, rating=np.float32(ids), held=ids < 0
    )
    users = to_table(
        block=0 * ids, user_id=ids, n_ratings=ids**0, ratings=nest_rows(ratings, ids)
    )
    trainer = replace(presets.CLIPPED_MF, batch_rows=6)
    block = Block(users, {})

    def spy_top_curvature(gradients):
        widths.append(gradients.shape[1])
        return original_top_curvature(gradients)

    monkeypatch.setattr(descent, "_top_curvature", spy_top_curvature)
    trainer.learn(block, trainer.load(block) | {"mean": 3.0, "epoch": 0}, {})
    assert widths == [1, trainer.rank, trainer.rank]


@pytest.mark.parametrize("n_rows", [0, 1, 5000])
@pytest.mark.parametrize("width", [1, 5, 60])
def test_sum_by_and_factorize_handle_ids_wider_than_16_bits(n_rows, width):
    rng = np.random.default_rng(0)
    index = rng.integers(0, 70_000, n_rows)
    values = rng.integers(0, 9, (n_rows, width))
    expected = np.zeros((70_000, width), values.dtype)
    np.add.at(expected, index, values)
    np.testing.assert_array_equal(sum_by(index, values, 70_000), expected)
    np.testing.assert_equal(
        factorize_ids(-index), np.unique(-index, return_inverse=True)
    )


def test_ratings_are_sorted_and_nested_per_user_without_aggregation(spark, monkeypatch):
    plans, original_store = {}, UserBlocks.store

    def explain_and_store(blocks, name, df):
        plans[name] = get_physical_plan(df)
        return original_store(blocks, name, df)

    monkeypatch.setattr(UserBlocks, "store", explain_and_store)
    schema = "row_id long, user_id long, movie_id long, rating int, day_no int"
    training = [
        (3, 7, 1, 5, 10),
        (1, 7, 2, 4, 15),
        (2, 7, 2, 3, None),
        (6, 2**62, 1, 1, None),
    ]
    held_out = [(0, 7, 1, 2, 99), (5, 4, 1, 2, 99)]
    with UserBlocks(
        *(create_literal_table(spark, rows, schema) for rows in (training, held_out)),
        width=1,
        extra_columns=[col("day_no")],
        user_means={"mean_day": "day_no"},
    ) as blocks:
        users = blocks.users.select(
            "user_id", "n_ratings", "mean_day", "ratings.row_id"
        ).collect()
    assert users == [(4, 0, 0, [5]), (7, 3, 12.5, [0, 1, 2, 3]), (2**62, 1, 0, [6])]
    assert "Aggregate" not in plans["ratings"]

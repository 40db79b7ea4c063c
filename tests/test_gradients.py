"""Finite-difference gradient checks and invariance tests for the trainers."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from starweave.functions.arrays import logistic, to_matrix, to_table
from starweave.models import item_autoencoder, presets
from starweave.models.base import Learning
from starweave.models.factor_training import ImplicitFactorTrainer
from starweave.models.rating_rbm import RatingRbmTrainer
from starweave.operators.block_arrays import Block, nest_rows
from starweave.operators.parallel import run_concurrently
from starweave.operators.splits import dated_rows, rated_pairs
from tests.support import make_input_df

NO_LEARNING = Learning(0.0, 0.0)


def numeric_gradient(loss_fn, values, epsilon=1e-5):
    gradient = np.zeros(values.shape)
    for index in np.ndindex(values.shape):
        delta = np.zeros(values.shape)
        delta[index] = epsilon
        gradient[index] = (loss_fn(values + delta) - loss_fn(values - delta)) / (
            2 * epsilon
        )
    return gradient


@pytest.mark.parametrize(("block_rows", "is_split"), [(10**6, False), (24, True)])
def test_implicit_factor_update_matches_numeric_gradient(
    spark, configure, block_rows, is_split
):
    configure({"spark.starweave.maxBlockRows": block_rows})
    # User 0 rates all 40 movies and is the only contributor to the gradient of the last 30.
    pairs = [(0, movie) for movie in range(40)] + [
        (1 + i // 3, i * 7 % 10) for i in range(24)
    ]
    user, movie = np.array(pairs).T
    rating = 1 + (user + movie * movie) % 5
    rows = [(i, *pairs[i], 1, int(rating[i]), 1) for i in range(len(pairs))]
    ratings_df = make_input_df(spark, "ratings", rows)
    learning_rate = 1e-4
    trainer = ImplicitFactorTrainer(
        rank=3,
        epochs=1,
        user_bias=NO_LEARNING,
        movie_bias=NO_LEARNING,
        factors=Learning(learning_rate, 0.0),
        deviation=0.5,
        implicit_deviation=0.3,
    )
    assert trainer.blocks(ratings_df, None).splits_users == is_split

    def fit_factors(learning_params):
        model = replace(trainer, factors=learning_params).fit(ratings_df)
        users, movies = (sorted(df.collect()) for df in (model.users, model.movies))
        columns = (
            (users, "factors"),
            (movies, "factors"),
            (movies, "implicit_factors"),
        )
        return [np.array([row[name] for row in table]) for table, name in columns]

    (user_factors, movie_factors, initial), (*_, updated) = run_concurrently(
        spark, fit_factors, [NO_LEARNING, trainer.factors]
    )

    def loss(implicit_factors):
        sums = np.zeros(user_factors.shape)
        np.add.at(
            sums, user, implicit_factors[movie] / np.sqrt(np.bincount(user))[user, None]
        )
        pred = rating.mean() + (movie_factors[movie] * (user_factors + sums)[user]).sum(
            axis=1
        )
        return np.square(pred - rating).sum() / 2

    gradient = numeric_gradient(loss, initial)
    assert np.abs(gradient).max(axis=1).min() > 0.2
    np.testing.assert_allclose((initial - updated) / learning_rate, gradient, atol=0.01)


def test_item_autoencoder_backpropagation_matches_numeric_gradient():
    user, movie = np.array(
        [(u, m) for u in range(5) for m in range(4) if (u + m) % 3]
    ).T
    rating = 1 + (user * 2 + movie) % 5
    rng = np.random.default_rng(0)
    shapes = {"encoder": (5, 3), "decoder": (5, 3), "bias": 5, "hidden_bias": 3}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = np.zeros((4, 5))
    inputs[movie, user] = (rating - 1) / 4

    ratings = pa.table(
        {"user_id": user, "movie_id": movie, "rating": rating, "held": user < 0}
    )
    users = to_table(
        block=np.zeros(5, int),
        user_id=np.arange(5),
        n_ratings=np.bincount(user),
        ratings=nest_rows(ratings, np.arange(5)),
        decoder=weights["decoder"],
        bias=weights["bias"],
    )
    hidden = logistic(inputs @ weights["encoder"] + weights["hidden_bias"])
    movies = to_table(movie_id=np.arange(4), hidden=hidden)
    movie_grads = item_autoencoder.movie_gradients(
        Block(users, {"movie": movies}), 3, 3.0
    )["movie"]
    movies = movies.append_column("by_input", movie_grads["by_input"])
    user_grads = item_autoencoder.user_gradients(Block(users, {"movie": movies}), 3)
    hidden_bias_grad = to_matrix(movies["by_input"], 3).sum(axis=0)
    gradients = dict(
        zip(
            shapes,
            [user_grads[:, :3], user_grads[:, 3:6], user_grads[:, 6], hidden_bias_grad],
        )
    )

    def loss(encoder, decoder, bias, hidden_bias):
        outputs = logistic(logistic(inputs @ encoder + hidden_bias) @ decoder.T + bias)
        return np.square(outputs - inputs)[movie, user].sum() / 2

    for name, values in weights.items():
        expected = numeric_gradient(
            lambda perturbed, n=name: loss(**weights | {n: perturbed}), values
        )
        np.testing.assert_allclose(gradients[name], expected, atol=1e-8)


@pytest.mark.parametrize(
    ("trainer", "rows_of"),
    [(presets.TIME_SVDPP_DAY_FACTORS, dated_rows), (RatingRbmTrainer(), rated_pairs)],
    ids=["descent", "boltzmann"],
)
def test_oversized_probe_set_is_scored_without_affecting_training(
    spark, planted, configure, trainer, rows_of
):
    configure({"spark.starweave.maxBlockRows": 4000})
    train_df, trainer = rows_of(planted), replace(trainer, epochs=2)

    def make_probe_df(n_rows, user_id_expr):
        columns = (
            "id + 1000000",
            user_id_expr,
            "id % 70 + 1",
            "int(id % 2000 + 1)",
            "3",
            "4",
        )
        return spark.range(n_rows).selectExpr(*columns).toDF(*planted.columns)

    probe_dfs = [None, make_probe_df(5000, "7L"), make_probe_df(13_000, "id % 400")]
    baseline, *models = run_concurrently(
        spark, lambda probe_df: trainer.fit(train_df, probe_df), probe_dfs
    )
    expected = sorted(baseline.predict(planted).collect())
    for model, probe_df in zip(models, probe_dfs[1:], strict=True):
        assert sorted(model.predict(planted).collect()) == expected
        assert model.history[-1]["held_out_rows"] == probe_df.count()
        assert model.history[-1]["held_out_rmse"] == pytest.approx(
            model.rmse(probe_df), rel=1e-5
        )


def test_model_does_not_depend_on_core_count(spark, monkeypatch):
    ratings_df = spark.range(50_000).selectExpr(
        "id AS row_id",
        "id % 997 AS user_id",
        "id % 89 AS movie_id",
        "int(id % 5 + 1) AS rating",
    )
    movie_params = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        movie_params.append(
            sorted(
                replace(presets.CLIPPED_MF, epochs=1).fit(ratings_df).movies.collect()
            )
        )
    assert movie_params[0] == movie_params[1]


@pytest.mark.parametrize("n_rows", [5000, 19_000, 41_000])
def test_blocks_are_large_enough_for_a_minibatch(spark, n_rows):
    ratings_df = spark.range(n_rows).selectExpr(
        "id AS row_id", "id DIV 10 AS user_id", "1L AS movie_id", "3 AS rating"
    )
    block_sizes = (
        presets.MINIBATCH_MF.blocks(ratings_df, None)
        .ratings.groupBy("block")
        .count()
        .collect()
    )
    assert min(size for _, size in block_sizes) >= min(
        n_rows, presets.MINIBATCH_MF.batch_rows
    )

"""Test rating model trainers against synthetic data and single-machine implementations."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import stddev_pop

from starweave.functions.arrays import to_table
from starweave.models import presets
from starweave.models.base import Learning
from starweave.models.biases import fit_biases
from starweave.models.coclustering import CoClusteringTrainer
from starweave.models.indicator_models import (
    FactorizationMachineTrainer,
    OneHotNetworkTrainer,
)
from starweave.models.item_autoencoder import ItemAutoencoderTrainer
from starweave.models.rating_rbm import RatingRbmTrainer, _GibbsSampler
from starweave.models.spectral import TruncatedSvd
from starweave.operators.block_arrays import Block, nest_rows
from starweave.operators.parallel import run_concurrently
from starweave.operators.splits import dated_rows, rated_pairs, rated_rows
from starweave.plans.training import jobs
from starweave.sources.releases import get_latest_release
from tests.support import changed_settings, read_part_file_lines, get_published_path

FAST_LEARNING = Learning(0.04, 0.02)

# Maximum probe RMSE per trainer, as a fraction of the global-mean baseline's. Biases alone reach
# about 0.76 on the planted ratings, so a lower ratio means the model learned the latent factors.
ACCURACY_CASES = {
    "time_baseline": (presets.TIME_BASELINE, 0.8),
    "clipped_mf": (presets.CLIPPED_MF, 0.55),
    "svdpp": (
        replace(presets.SVDPP, rank=8, epochs=12, decay=0.95, factors=FAST_LEARNING),
        0.55,
    ),
    "time_svdpp": (replace(presets.TIME_SVDPP, rank=8, factors=FAST_LEARNING), 0.55),
    "factorization_machine": (FactorizationMachineTrainer(), 0.55),
    "onehot_network": (OneHotNetworkTrainer(), 0.8),
    "item_autoencoder": (ItemAutoencoderTrainer(), 0.8),
    "rating_rbm": (RatingRbmTrainer(), 0.7),
}


def with_two_epochs(trainer):
    return replace(trainer, epochs=2)


def training_rows(trainer, ratings_df):
    needs_unique_pairs = isinstance(trainer, ItemAutoencoderTrainer | RatingRbmTrainer)
    return rated_pairs(ratings_df) if needs_unique_pairs else dated_rows(ratings_df)


@pytest.fixture(scope="module")
def planted_models(spark, planted):
    def fit(name):
        trainer, _ = ACCURACY_CASES[name]
        return name, trainer.fit(
            training_rows(trainer, planted), rated_rows(planted, [4])
        )

    with changed_settings(spark, {"spark.starweave.maxBlockRows": 2500}):
        return dict(run_concurrently(spark, fit, ACCURACY_CASES))


@pytest.mark.parametrize("name", ACCURACY_CASES)
def test_trainer_recovers_latent_structure(planted, planted_models, name):
    (trainer, max_ratio), model = ACCURACY_CASES[name], planted_models[name]
    probe_df = rated_rows(planted, [4])
    assert [record["epoch"] for record in model.history] == list(
        range(1, trainer.epochs + 1)
    )
    assert (
        model.rmse(probe_df) < max_ratio * probe_df.agg(stddev_pop("rating")).first()[0]
    )


@pytest.mark.parametrize(
    "trainer",
    [
        presets.TIME_SVDPP_DAY_FACTORS,
        FactorizationMachineTrainer(),
        OneHotNetworkTrainer(),
    ],
)
def test_gradients_match_finite_differences(trainer):
    rng = np.random.default_rng(0)
    terms = trainer.terms()
    values = {name: rng.normal(size=(5, term.width)) for name, term in terms.items()}
    values |= {
        "dev": rng.normal(size=(5, 1)),
        "user_implicit_sum": rng.normal(size=(5, 20)),
    }

    def forward(**deltas):
        return trainer.forward(
            {name: value + deltas.get(name, 0) for name, value in values.items()}
        )

    pred, gradients = forward()
    for name in terms:
        delta = 1e-7 * rng.normal(size=values[name].shape)
        expected = (gradients[name] * delta).sum(axis=1)
        np.testing.assert_allclose(
            forward(**{name: delta})[0] - pred, expected, atol=1e-11
        )


def test_parallel_sgd_matches_sequential_sgd_rmse(planted, configure):
    configure({"spark.starweave.maxBlockRows": 1000})
    learning_rate = 0.02
    reg_param = 0.02
    rank = 6
    epochs = 20
    ratings_pdf = planted.toPandas()
    rng = np.random.default_rng(0)
    train, probe = (
        ratings_pdf.query(condition)[["user_id", "movie_id", "rating"]].to_numpy()
        for condition in ("idx < 4", "idx == 4")
    )
    mean = train[:, 2].mean()
    user_bias = np.zeros(301)
    movie_bias = np.zeros(61)
    user_factors = rng.normal(0, 0.1, (301, rank))
    movie_factors = rng.normal(0, 0.1, (61, rank))

    def residual(u, m, rating):
        return (
            rating
            - mean
            - user_bias[u]
            - movie_bias[m]
            - (user_factors[u] * movie_factors[m]).sum(axis=-1)
        )

    for u, m, rating in np.concatenate([rng.permutation(train) for _ in range(epochs)]):
        step = learning_rate * residual(u, m, rating)
        decay = 1 - learning_rate * reg_param
        user_bias[u], movie_bias[m] = (
            decay * user_bias[u] + step,
            decay * movie_bias[m] + step,
        )
        p, q = user_factors[u], movie_factors[m]
        user_factors[u], movie_factors[m] = decay * p + step * q, decay * q + step * p

    trainer = presets.build_uniform_trainer(
        rank, Learning(learning_rate, reg_param), epochs=epochs
    )
    model = trainer.fit(rated_rows(planted))
    sequential_rmse = np.sqrt(np.mean(residual(*probe.T) ** 2))
    assert model.rmse(rated_rows(planted, [4])) == pytest.approx(
        sequential_rmse, rel=0.03
    )


def test_sgd_is_stable_when_a_third_of_rows_are_duplicates(spark, planted, configure):
    configure({"spark.starweave.maxBlockRows": 3000})
    duplicates_df = spark.range(10**6, 10**6 + 4000).selectExpr(
        "id", "1L", "1L", "500", "5", "1"
    )
    trainer = replace(presets.TIME_SVDPP, epochs=6, deviation=0.1, batch_rows=10_000)
    model = trainer.fit(dated_rows(planted.union(duplicates_df)))
    assert model.train_rmse < 0.6


@pytest.mark.parametrize("trainer", [ItemAutoencoderTrainer(), RatingRbmTrainer()])
def test_one_rating_per_pair_models_handle_split_users(odd_ratings, configure, trainer):
    configure({"spark.starweave.maxBlockRows": 30})
    probe_df = rated_rows(odd_ratings, [4])
    model = with_two_epochs(trainer).fit(rated_pairs(odd_ratings), probe_df)
    assert (
        model.users.count()
        == rated_rows(odd_ratings).select("user_id").distinct().count()
    )
    assert model.rmse(probe_df) == pytest.approx(
        model.history[-1]["held_out_rmse"], rel=1e-5
    )


def test_task_retries_do_not_change_predictions(odd_ratings, configure):
    configure({"spark.starweave.maxBlockRows": 200})

    class FlakyTrainer(FactorizationMachineTrainer):
        def run_epoch(self, block, state):
            super().run_epoch(block, state)
            assert (
                block.number == 0 or TaskContext.get().attemptNumber() > 0
            ), "made-up failure"

    baseline_df, retried_df = (
        trainer_cls(epochs=2).fit(rated_rows(odd_ratings)).predict(odd_ratings)
        for trainer_cls in (FactorizationMachineTrainer, FlakyTrainer)
    )
    assert sorted(retried_df.collect()) == sorted(baseline_df.collect())


def test_all_experiments_handle_edge_case_ratings(spark, odd_ratings, configure):
    configure({"spark.starweave.maxBlockRows": 200})
    ratings_pdf = odd_ratings.toPandas()

    def check_experiment(experiment):
        overrides = {
            name: 1
            for name in ("epochs", "sweeps")
            if hasattr(experiment.trainer, name)
        }
        pdf = (
            experiment.run(odd_ratings, None, **overrides).toPandas().merge(ratings_pdf)
        )
        assert sorted(pdf.row_id) == sorted(
            ratings_pdf[ratings_pdf.idx.isin(experiment.predicts)].row_id
        )
        is_scorable = pdf.day_no.between(1, 2243) | (experiment.rows is not dated_rows)
        assert (np.isfinite(pdf.pred) == is_scorable).all()
        assert pdf.groupby(["user_id", "movie_id", "day_no"]).pred.nunique().max() == 1

    run_concurrently(spark, check_experiment, jobs.EXPERIMENTS.values())


def test_training_job_publishes_predictions_metrics_and_model(
    spark, odd, odd_dir, tmp_path
):
    rows = jobs.train_time_baseline(
        spark, odd_dir, str(tmp_path), save_model=True
    ).collect()
    day_by_row_id = {row[0]: row[3] for row in odd["ratings"] if row[5] in (4, 5)}
    assert {row.row_id: row.pred is not None for row in rows} == {
        row_id: day in range(1, 2244) for row_id, day in day_by_row_id.items()
    }
    qual = sorted(
        (row for row in rows if row.idx == 5), key=lambda row: (*row[1:3], row.row_id)
    )
    (file,) = get_published_path(spark, tmp_path, "files").glob(
        "um_baseline_qual_*.pred"
    )
    assert read_part_file_lines(file) == [
        "nan" if row.pred is None else f"{row.pred:.3f}" for row in qual
    ]
    metrics = get_latest_release(spark, str(tmp_path)).figures
    assert metrics["probe_rmse"] == pytest.approx(
        metrics["history"][-1]["held_out_rmse"], rel=1e-5
    )
    assert (
        metrics["train_rmse"] > 0
        and get_published_path(spark, tmp_path, "model/model.json").exists()
    )


@pytest.mark.parametrize("block_rows", [150, 10**6])
def test_user_and_movie_biases_converge_to_fixed_point(
    odd_ratings, configure, block_rows
):
    configure({"spark.starweave.maxBlockRows": block_rows})
    train_df = rated_rows(odd_ratings)
    pdf = fit_biases(train_df).with_terms(train_df).toPandas()
    for side in ("user", "movie"):
        residuals = (pdf.rating - pdf.pred + pdf[f"{side}_term"]).groupby(
            pdf[f"{side}_id"]
        )
        np.testing.assert_allclose(
            pdf[f"{side}_term"], residuals.transform("mean") / 1.03, atol=0.003
        )


@pytest.mark.parametrize(
    ("source", "rank"), [("planted", 5), ("odd_ratings", 5), ("odd_ratings", 30)]
)
def test_truncated_svd_matches_dense_svd(request, configure, source, rank):
    ratings_df = request.getfixturevalue(source)
    configure({"spark.starweave.maxBlockRows": ratings_df.count() // 4})
    pdf = rated_rows(ratings_df).toPandas()
    mean = pdf.rating.mean()
    matrix = (
        (pdf.rating - mean)
        .groupby([pdf.user_id, pdf.movie_id])
        .sum()
        .unstack(fill_value=0)
    )
    u, s, vt = np.linalg.svd(matrix, full_matrices=False)
    reconstruction = pd.DataFrame(
        u[:, :rank] * s[:rank] @ vt[:rank], matrix.index, matrix.columns
    ).stack()

    model = TruncatedSvd(rank=rank).fit(rated_rows(ratings_df))
    predicted = (
        model.predict(ratings_df).toPandas().set_index(["user_id", "movie_id"]).pred
    )
    np.testing.assert_allclose(
        predicted,
        mean + reconstruction.reindex(predicted.index, fill_value=0),
        atol=1e-3,
    )
    assert model.train_rmse == pytest.approx(model.rmse(rated_rows(ratings_df)))


@pytest.mark.parametrize("source", ["planted", "odd_ratings"])
def test_coclustering_predicts_by_cluster_means_and_beats_one_cluster(
    request, configure, source
):
    train_df = rated_rows(request.getfixturevalue(source))
    configure({"spark.starweave.maxBlockRows": train_df.count() // 3})
    model = CoClusteringTrainer(sweeps=8).fit(train_df)
    pdf = model.predict(train_df).toPandas()
    for side, params_df in (("user", model.users), ("movie", model.movies)):
        pdf[side] = pdf[f"{side}_id"].map(
            params_df.toPandas().set_index(f"{side}_id").cluster_no
        )

    def mean_by(*keys):
        return pdf.groupby(list(keys)).rating.transform("mean")

    entity_mean_sum = mean_by("user_id") + mean_by("movie_id")
    np.testing.assert_allclose(
        pdf.pred,
        mean_by("user", "movie") + entity_mean_sum - mean_by("user") - mean_by("movie"),
    )
    assert pdf.user.isin(range(7)).all() and pdf.movie.isin(range(5)).all()
    assert model.train_rmse == pytest.approx(
        np.sqrt(np.mean((pdf.pred - pdf.rating) ** 2))
    )
    assert model.train_rmse < 0.92 * np.sqrt(
        np.mean((entity_mean_sum - pdf.rating.mean() - pdf.rating) ** 2)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_fuzzy_memberships_are_a_fixed_point(spark, request, tables):
    pdf = jobs.fuzzy_cluster_ratings(spark, request.getfixturevalue(tables)).toPandas()
    memberships = np.stack(pdf.memberships)
    points = pdf[["movie_mean", "user_mean"]].to_numpy()
    centroids = (memberships**2).T @ points / (memberships**2).sum(axis=0)[:, None]
    inv_sq_dist = 1 / np.square(points[:, None] - centroids).sum(axis=2)
    assert (
        np.linalg.norm(
            memberships - inv_sq_dist / inv_sq_dist.sum(axis=1, keepdims=True)
        )
        < 0.005
    )
    assert (np.diff(centroids[:, 0]) > 0).all() and (
        pdf.cluster_no == memberships.argmax(axis=1)
    ).all()


def test_classifier_job_uses_exact_20_percent_test_split(
    spark, odd_dir, odd_ratings, tmp_path
):
    pdf = jobs.rbm_rating_classifier(spark, odd_dir, str(tmp_path)).toPandas()
    assert len(pdf) == rated_rows(odd_ratings, [1]).count()
    assert (
        pdf.is_test.sum() == np.ceil(len(pdf) / 5)
        and pdf.pred_class.between(1, 5).all()
    )
    mse = ((pdf.pred_class - pdf.rating)[pdf.is_test] ** 2).mean()
    assert get_latest_release(spark, str(tmp_path)).figures[
        "test_mse"
    ] == pytest.approx(mse)


def test_gibbs_sampler_does_not_copy_weights_per_rating():
    row_ids = np.arange(50_000)
    user_ids = np.arange(1000)
    n_units = 17
    ratings = to_table(
        row_id=row_ids,
        user_id=row_ids // 50,
        movie_id=row_ids % 50,
        rating=1.0 + row_ids % 5,
        held=row_ids < 0,
    )
    counts = np.full(len(user_ids), 50)
    users = to_table(
        block=0 * user_ids,
        user_id=user_ids,
        n_ratings=counts,
        ratings=nest_rows(ratings, user_ids),
    )
    block = Block(users, {})
    sampler = _GibbsSampler(np.zeros(n_units, np.float32), 3.0, (0, 0))
    tracemalloc.start()
    try:
        sampler.contrasts(block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(row_ids) * 5 * n_units * 4

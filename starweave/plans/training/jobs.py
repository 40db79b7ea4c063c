"""One job per rating model: train, predict, report error metrics and write prediction files.

A release contains the `predictions` table and the keyless prediction `files`. Its manifest records
the final metrics and the per-epoch `history`, where `held_out_rmse` is the probe RMSE. With the
`save_model` option it also contains the `model`, which the model's class can reload. All other
`options` override the trainer's hyperparameters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from starweave.domain import (
    LEARNING_SPLITS,
    MAX_RATING,
    MIN_RATING,
    PROBE,
    QUAL,
    RATED_SPLITS,
    ROW_ORDERS,
    TARGET_SPLITS,
    TRAIN,
    VAL,
)
from starweave.functions.ratings import mse
from starweave.functions.text import format_fixed_point
from starweave.models import presets
from starweave.models.base import RatingModel, union_entity_tables
from starweave.models.biases import fit_biases
from starweave.models.coclustering import CoClusteringTrainer
from starweave.models.fuzzy import fit_fuzzy_clusters
from starweave.models.indicator_models import (
    FactorizationMachineTrainer,
    OneHotNetworkTrainer,
)
from starweave.models.item_autoencoder import ItemAutoencoderTrainer
from starweave.models.means import fit_means
from starweave.models.neighbours import fit_neighbours
from starweave.models.rating_rbm import RatingRbmTrainer
from starweave.models.rbm_classifier import classify_ratings
from starweave.models.spectral import TruncatedSvd
from starweave.operators.ordering import with_row_numbers
from starweave.operators.splits import (
    dated_rows,
    exact_sample_condition,
    rated_pairs,
    rated_rows,
    resplit_holdout,
    filter_splits,
)
from starweave.plans.inputs import read_ratings
from starweave.plans.outputs import PREDICTION_COLUMNS, publish_predictions
from starweave.sources.prediction_files import (
    SUBMISSION_DECIMALS,
    current_timestamp_label,
    write_prediction_files,
)
from starweave.sources.releases import publish
from starweave.sources.text_files import write_line_files


class Trainer(Protocol):
    """A dataclass of hyperparameters that fits a model and tracks its error on held-out rows."""

    def fit(
        self, training: DataFrame, held_out: DataFrame | None = None
    ) -> RatingModel: ...


@dataclass(frozen=True)
class Experiment:
    """Training and output configuration for a model.

    `rows` selects the training rows from the `learns_from` splits, and `predicts` lists the splits
    to score. `files`, if set, is the (model name, row order) of the keyless probe and qual files.
    """

    trainer: Trainer
    rows: Callable[[DataFrame, Sequence[int]], DataFrame] = rated_rows
    learns_from: Sequence[int] = LEARNING_SPLITS
    predicts: Sequence[int] = TARGET_SPLITS
    files: tuple[str, str] | None = None

    def fit(self, ratings: DataFrame, **overrides: Any) -> RatingModel:
        """Train the model, tracking its error on probe."""
        probe = (dated_rows if self.rows is dated_rows else rated_rows)(
            ratings, [PROBE]
        )
        return replace(self.trainer, **overrides).fit(
            self.rows(ratings, self.learns_from), probe
        )

    def deliver(
        self,
        model: RatingModel,
        ratings: DataFrame,
        out_dir: str | None,
        save_model: bool,
    ) -> DataFrame:
        """Publish the model's predictions, files and metrics, and return the predictions."""
        spark = ratings.sparkSession
        with publish(spark, out_dir) as release:
            release.report(history=model.history, train_rmse=model.train_rmse)
            scored = publish_predictions(
                release, model.predict(filter_splits(ratings, self.predicts))
            )
            if self.files:
                targets = filter_splits(scored, TARGET_SPLITS)
                write_prediction_files(targets, release.path("files"), *self.files)
            if save_model:
                model.save(spark, release.path("model"))
        return scored.select(PREDICTION_COLUMNS)

    def run(
        self,
        ratings: DataFrame,
        out_dir: str | None,
        save_model: bool = False,
        **overrides: Any,
    ) -> DataFrame:
        """Train the model, publish its outputs and return the predictions."""
        return self.deliver(
            self.fit(ratings, **overrides), ratings, out_dir, save_model
        )


EXPERIMENTS = {
    "baseline": Experiment(presets.TIME_BASELINE, dated_rows, files=("baseline", "um")),
    "svd": Experiment(presets.BIASED_MF, files=("svd", "mu")),
    "minibatch_svd": Experiment(
        presets.MINIBATCH_MF, learns_from=[TRAIN], files=("minibatch_svd", "mu")
    ),
    "clipped_svd": Experiment(
        presets.CLIPPED_MF,
        learns_from=[TRAIN],
        predicts=[VAL, PROBE, QUAL],
        files=("clipped_svd", "mu"),
    ),
    "svdpp": Experiment(presets.SVDPP, files=("svdpp", "um")),
    "minibatch_svdpp": Experiment(
        presets.MINIBATCH_SVDPP, learns_from=[TRAIN], files=("minibatch_svdpp", "mu")
    ),
    "time_svdpp": Experiment(
        presets.TIME_SVDPP, dated_rows, files=("time_svdpp", "um")
    ),
    "time_svdpp_day_factors": Experiment(
        presets.TIME_SVDPP_DAY_FACTORS,
        dated_rows,
        learns_from=[TRAIN],
        predicts=[VAL, PROBE],
    ),
    "truncated_svd": Experiment(
        TruncatedSvd(),
        learns_from=[TRAIN],
        predicts=[VAL, QUAL],
        files=("truncated_svd", "mu"),
    ),
    "item_autoencoder": Experiment(
        ItemAutoencoderTrainer(), rated_pairs, learns_from=[TRAIN], predicts=[PROBE]
    ),
    "onehot_network": Experiment(
        OneHotNetworkTrainer(), learns_from=[TRAIN], predicts=[VAL]
    ),
    "factorization_machine": Experiment(FactorizationMachineTrainer()),
    "rbm": Experiment(RatingRbmTrainer(), rated_pairs, files=("rbm", "mu")),
    "coclustering": Experiment(
        CoClusteringTrainer(),
        learns_from=[TRAIN],
        predicts=[VAL, PROBE, QUAL],
        files=("coclustering", "mu"),
    ),
}


def train_time_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train the time-aware bias model and predict probe and qual."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["baseline"].run(ratings, out_dir, **options)


def train_biased_mf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train the large biased MF model on train, val and hidden; predict probe and qual."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["svd"].run(ratings, out_dir, **options)


def train_minibatch_mf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train a biased MF model on the train split in large mini-batches; predict probe and qual."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["minibatch_svd"].run(ratings, out_dir, **options)


def train_clipped_mf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train a small biased MF model clipped to the rating range; predict val, probe and qual."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["clipped_svd"].run(ratings, out_dir, **options)


def train_svdpp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train matrix factorisation with implicit feedback (SVD++) and predict probe and qual."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["svdpp"].run(ratings, out_dir, **options)


def train_minibatch_svdpp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train SVD++ on the train split with per-epoch train and probe RMSE; predict probe and qual."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["minibatch_svdpp"].run(ratings, out_dir, **options)


def train_time_svdpp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train the main model, time-aware SVD++, and predict probe and qual."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["time_svdpp"].run(ratings, out_dir, **options)


def recut_to_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = 0,
    **overrides: Any,
) -> DataFrame:
    """Train the main model on all known ratings except a random probe holdout, and predict qual.

    Returns probe and qual with each row's `set_name` and row number within that set. Predictions
    for `real_probe` (the holdout used to track the error) and `qual` are written as keyless files.
    """
    ratings = read_ratings(spark, data_dir)
    resplit_ratings = resplit_holdout(ratings, seed)
    training, held_out = (
        dated_rows(resplit_ratings, RATED_SPLITS).filter(col("set_name") == name)
        for name in ("real_train", "real_probe")
    )
    model = replace(presets.TIME_SVDPP, **overrides).fit(training, held_out)
    qual = filter_splits(ratings, [QUAL]).withColumn("set_name", lit("qual"))
    predictions = model.predict(filter_splits(resplit_ratings, [PROBE]).union(qual))
    numbered_df = with_row_numbers(predictions, ["set_name"], ROW_ORDERS["um"])
    lines = numbered_df.filter("set_name != 'real_train'").withColumns(
        {
            "file_name": format_string(
                f"um_time_svdpp_%s_{current_timestamp_label()}.pred", "set_name"
            ),
            "line": format_fixed_point("pred", SUBMISSION_DECIMALS),
        }
    )
    with publish(spark, out_dir) as release:
        release.report(history=model.history, train_rmse=model.train_rmse)
        write_line_files(lines, release.path("files"), ["seq_no"], in_order=True)
    return numbered_df.select(
        "row_id", "set_name", "seq_no", "user_id", "movie_id", "pred"
    )


def train_time_svdpp_day_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train time-aware SVD++ with factors per user and day, and predict val and probe."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["time_svdpp_day_factors"].run(ratings, out_dir, **options)


def truncated_svd_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Predict val and qual from a rank-20 truncated SVD of the centred train split."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["truncated_svd"].run(ratings, out_dir, **options)


def train_item_autoencoder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train an autoencoder on each movie's rating vector in the train split, and predict probe."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["item_autoencoder"].run(ratings, out_dir, **options)


def train_onehot_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train a small neural network on one-hot encoded users and movies, and predict val."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["onehot_network"].run(ratings, out_dir, **options)


def train_factorization_machine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train a factorisation machine on user, movie and time bin, and predict probe and qual."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["factorization_machine"].run(ratings, out_dir, **options)


def train_ratings_rbm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Train a restricted Boltzmann machine on user ratings, and predict probe and qual."""
    ratings = read_ratings(spark, data_dir)
    return EXPERIMENTS["rbm"].run(ratings, out_dir, **options)


def train_coclustering(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Co-cluster users and movies to predict ratings from cluster means; return the assignments."""
    ratings = read_ratings(spark, data_dir)
    experiment = EXPERIMENTS["coclustering"]
    save_model = options.pop("save_model", False)
    model = experiment.fit(ratings, **options)
    experiment.deliver(model, ratings, out_dir, save_model)
    return union_entity_tables(model.users, model.movies).select(
        "side", "entity_id", "cluster_no"
    )


def fit_static_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularised user and movie biases to convergence, and return them."""
    model = fit_biases(rated_rows(read_ratings(spark, data_dir)))
    return union_entity_tables(model.users, model.movies)


def movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 20 nearest neighbours, based on users who rated both movies."""
    return fit_neighbours(rated_pairs(read_ratings(spark, data_dir))).neighbours


def neighbour_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict probe and qual from each user's ratings of the most similar movies (item-based kNN)."""
    ratings = read_ratings(spark, data_dir)
    model = fit_neighbours(rated_pairs(ratings))
    with publish(spark, out_dir) as release:
        scored = publish_predictions(
            release, model.predict(filter_splits(ratings, TARGET_SPLITS))
        )
        write_prediction_files(scored, release.path("files"), "knn", "mu")
    return scored.select("row_id", "idx", "n_used", "pred")


def fuzzy_cluster_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the train split's ratings to three fuzzy clusters by movie mean and user mean."""
    training = rated_rows(read_ratings(spark, data_dir), [TRAIN])
    feature_cols = ("movie_mean", "user_mean")
    points = fit_means(training).with_means(training).select("row_id", *feature_cols)
    return fit_fuzzy_clusters(points, feature_cols, (MIN_RATING, MAX_RATING)).assign(
        points
    )


def rbm_rating_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Classify the train split's ratings from scaled IDs, holding out a random 20% for testing."""
    ratings = rated_rows(read_ratings(spark, data_dir), [TRAIN])
    flagged_df = ratings.withColumn(
        "is_test", exact_sample_condition(ratings, -(-ratings.count() // 5), seed)
    )
    predictions = classify_ratings(flagged_df, is_training=~col("is_test"))
    with publish(spark, out_dir) as release:
        saved_df = release.save(
            "classes", predictions.select("row_id", "rating", "is_test", "pred_class")
        )
        release.report(
            test_mse=saved_df.filter("is_test").agg(mse("pred_class")).first()[0]
        )
    return saved_df

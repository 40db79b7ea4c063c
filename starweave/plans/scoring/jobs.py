"""Scoring, evaluation and similarity search for the models in `user_params` and `movie_params`.

Missing, null and non-finite parameters are treated as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, exists, forall, lit, when

from starweave.domain import LEARNING_SPLITS, PROBE, RATED_SPLITS, TARGET_SPLITS
from starweave.functions.ratings import in_splits, is_finite
from starweave.models.factors import (
    FactorModel,
    mean_rating,
    build_static_model,
    build_time_aware_model,
)
from starweave.operators import nearest
from starweave.operators.joins import shuffle_join
from starweave.operators.splits import dated_rows, rated_rows, filter_splits
from starweave.operators.top_lists import (
    compute_ranking_metrics,
    recommend_popular_movies,
)
from starweave.plans.inputs import (
    load_published_pmf,
    read_ratings,
    load_saved_parameters,
    load_saved_pmf,
)
from starweave.plans.outputs import PREDICTION_COLUMNS, publish_predictions
from starweave.sources.prediction_files import write_prediction_files
from starweave.sources.releases import publish
from starweave.sources.storage import materialize
from starweave.sources.tables import SAVED_RANK, read_table

# A user likes a movie if they give it at least this rating.
MIN_LIKED_RATING = 4


def score_saved_pmf(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_dir: str | None = None,
) -> DataFrame:
    """Score probe and qual with the saved PMF model, and write the predictions in source order.

    If `trained_dir` is set, use the latest model that a training job published there.
    """
    model = (
        load_published_pmf(spark, trained_dir)
        if trained_dir
        else load_saved_pmf(spark, data_dir)
    )
    targets = filter_splits(read_ratings(spark, data_dir), TARGET_SPLITS)
    with publish(spark, out_dir) as release:
        scored = publish_predictions(release, model.predict(targets))
        write_prediction_files(
            scored, release.path("files"), "pmf", "source", decimals=6
        )
    return scored.select(PREDICTION_COLUMNS)


def pmf_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared loss and count-weighted regularised objective of the saved PMF model."""
    return load_saved_pmf(spark, data_dir).objective(
        rated_rows(read_ratings(spark, data_dir))
    )


def rmse_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training and probe RMSE of the saved PMF model truncated to each rank."""
    ratings = rated_rows(read_ratings(spark, data_dir), RATED_SPLITS)
    dataset = when(in_splits([PROBE]), "probe").otherwise("train")
    return load_saved_pmf(spark, data_dir).error_by_rank(
        ratings.withColumn("dataset", dataset), "dataset"
    )


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit factors for users missing from the saved PMF model, keeping the movie factors fixed."""
    return load_saved_pmf(spark, data_dir).fold_in(
        rated_rows(read_ratings(spark, data_dir))
    )


def top_movies_per_user(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Recommend each user's top `count` unrated movies, ranked by the PMF prediction."""
    model = load_saved_pmf(spark, data_dir)
    seen = filter_splits(read_ratings(spark, data_dir), LEARNING_SPLITS)
    return nearest.recommend_top_movies(
        model.users, model.movies, seen, model.rank, count
    )


def evaluate_top_movies(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Evaluate PMF and popularity-based top-N recommendations against the movies liked in probe.

    Cold-start users and movies are excluded. Movies that a user has already rated are excluded
    from both the recommendations and the relevant set.
    """
    ratings = read_ratings(spark, data_dir)
    model = load_saved_pmf(spark, data_dir)
    join_keys = ["user_id", "movie_id"]
    seen = filter_splits(ratings, LEARNING_SPLITS)
    positive_ratings = rated_rows(ratings, [PROBE]).filter(
        col("rating") >= MIN_LIKED_RATING
    )
    known_pairs = (
        model.with_factors(positive_ratings)
        .filter(~model.is_cold())
        .select(join_keys)
        .distinct()
    )
    relevant = materialize(
        shuffle_join(
            known_pairs, seen.select(join_keys).distinct(), join_keys, "left_anti"
        )
    )
    users = materialize(
        shuffle_join(model.users, relevant.select("user_id").distinct(), "user_id")
    )

    recommendations = {
        "pmf": nearest.recommend_top_movies(
            users, model.movies, seen, model.rank, count
        ),
        "popular": recommend_popular_movies(users, model.movies, seen, count),
    }
    pmf_metrics, popularity_metrics = (
        compute_ranking_metrics(top_movies, relevant, count).select(
            lit(name).alias("recommender"), "*"
        )
        for name, top_movies in recommendations.items()
    )
    metric_names = ("precision", "recall", "ndcg")
    return pmf_metrics.union(popularity_metrics).withColumnsRenamed(
        {name: f"{name}_at_{count}" for name in metric_names}
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Find each user's approximate nearest neighbours by cosine similarity of the saved factors."""
    has_valid_factors = (
        (array_size("factors") == SAVED_RANK)
        & forall("factors", lambda value: is_finite(value))
        & exists("factors", lambda value: value != 0)
    )
    users = read_table(spark, data_dir, "user_params").select("user_id", "factors")
    return nearest.find_similar_users(
        users.filter(has_valid_factors), SAVED_RANK, count
    )


def score_time_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score probe and qual with the saved biases, also returning the user and movie terms."""
    ratings = read_ratings(spark, data_dir)
    model = build_time_aware_model(
        *load_saved_parameters(spark, data_dir), rank=0, training=dated_rows(ratings)
    )
    scored = model.with_terms(filter_splits(ratings, TARGET_SPLITS))
    return scored.select("row_id", "idx", "user_term", "movie_term", "pred")


def score_svdpp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score probe and qual with saved biases and factors, with and without implicit feedback."""
    ratings = read_ratings(spark, data_dir)
    model = _load_saved_svdpp(spark, data_dir).with_feedback(rated_rows(ratings))
    scored = model.with_terms(filter_splits(ratings, TARGET_SPLITS))
    return scored.selectExpr("row_id", "idx", "pred - implicit_term AS mf_pred", "pred")


def score_time_svdpp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score probe and qual with all terms of the saved time-aware model, and report probe RMSE."""
    ratings = read_ratings(spark, data_dir)
    training = dated_rows(ratings)
    model = build_time_aware_model(
        *load_saved_parameters(spark, data_dir), SAVED_RANK, training
    )
    predictions = model.predict(filter_splits(ratings, TARGET_SPLITS))
    with publish(spark, out_dir) as release:
        return publish_predictions(release, predictions).select(PREDICTION_COLUMNS)


def implicit_factor_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full-batch training loss gradient for each movie's saved implicit factors."""
    return _load_saved_svdpp(spark, data_dir).implicit_gradient(
        rated_rows(read_ratings(spark, data_dir))
    )


def _load_saved_svdpp(spark: SparkSession, data_dir: str) -> FactorModel:
    global_mean = mean_rating(rated_rows(read_ratings(spark, data_dir)))
    return build_static_model(
        *load_saved_parameters(spark, data_dir), SAVED_RANK, global_mean
    )

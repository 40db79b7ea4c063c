"""Popularity-based top-k movie recommendations and ranking evaluation metrics."""

from __future__ import annotations

from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, element_at, least, lit

from starweave.operators.joins import shuffle_join, skew_safe_join
from starweave.operators.ordering import top_n_per_group, with_row_numbers
from starweave.sources.storage import materialize


def recommend_popular_movies(
    users: DataFrame, movies: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Recommend each user's `k` most popular unseen movies, breaking ties by lowest movie id.

    Movies are ranked once by their row count in `seen`. A user who has seen n of them gets only the
    top n + `k` as candidates, so the cost scales with the ratings rather than users times movies.
    """
    movie_counts = seen.groupBy("movie_id").count()
    ranking = shuffle_join(movies.select("movie_id"), movie_counts, "movie_id", "left")
    ranking = ranking.selectExpr(
        "movie_id", "'all' AS chart", "-coalesce(count, 0) AS rarity"
    )
    ranking = with_row_numbers(ranking, ["chart"], ["rarity", "movie_id"], "chart_no")
    ranking = materialize(ranking.select("movie_id", "chart_no"))

    def join_ranking(df: DataFrame, join_key: str) -> DataFrame:
        return skew_safe_join(
            df, ranking, join_key, "inner", spread_by="user_id", stored=True
        )

    seen_ranks = join_ranking(
        seen.select("user_id", "movie_id").distinct(), "movie_id"
    ).drop("movie_id")
    seen_counts = shuffle_join(
        users.select("user_id"),
        seen_ranks.groupBy("user_id").count(),
        "user_id",
        "left",
    )
    candidates_expr = f"explode(sequence(1L, {k} + coalesce(count, 0))) AS chart_no"
    unseen = shuffle_join(
        seen_counts.selectExpr("user_id", candidates_expr),
        seen_ranks,
        seen_ranks.columns,
        "left_anti",
    )
    return join_ranking(
        top_n_per_group(unseen, ["user_id"], ["chart_no"], k), "chart_no"
    ).drop("chart_no")


def compute_ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, k: int
) -> DataFrame:
    """Return one row of mean `precision`, `recall` and `ndcg` over the `n_users` in `relevant`.

    `recommendations` has up to `k` movies per user, each with its 1-based rank in `place`.
    `relevant` has distinct (`user_id`, `movie_id`) pairs, all eligible for recommendation.
    """
    per_user = (
        shuffle_join(relevant, recommendations, ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_liked"),
            count("place").alias("hits"),
            coalesce(F.sum(1 / F.log2(col("place") + 1)), lit(0.0)).alias("gain"),
        )
    )
    ideal_dcgs = lit(list(accumulate(1 / log2(rank + 1) for rank in range(1, k + 1))))
    ideal_dcg = element_at(ideal_dcgs, least("n_liked", lit(k)).cast("int"))
    return per_user.agg(
        count("*").alias("n_users"),
        avg(col("hits") / k).alias("precision"),
        avg(col("hits") / col("n_liked")).alias("recall"),
        avg(col("gain") / ideal_dcg).alias("ndcg"),
    )

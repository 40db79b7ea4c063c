"""Statistics per split, user and movie, and data quality checks on the ratings table.

Distinct counts use two-stage aggregation, first by pair and then by key, so that a hot user or
movie key is distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    some,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from starweave.domain import LEARNING_SPLITS, ROW_ORDERS, TARGET_SPLITS
from starweave.functions.ratings import explode_sides, in_splits, is_rated
from starweave.functions.timeline import half_open_bin, is_valid_day
from starweave.operators.ordering import top_n_per_group, with_prefix_sum

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_PRECISION = 14
ALL_BINS = -1


def summarize_splits(ratings: DataFrame) -> DataFrame:
    """Summarize each split: size, matrix shape, day range, mean rating, max rows per user/movie."""
    user_summary = (
        ratings.groupBy("idx", "user_id")
        .count()
        .groupBy("idx")
        .agg(
            count("*").alias("n_users"),
            F.max("user_id").alias("max_user_id"),
            F.max("count").alias("max_user_rows"),
        )
    )
    per_movie = ratings.groupBy("idx", "movie_id").agg(
        count("*").alias("rows"),
        count_if(is_rated()).alias("rated"),
        F.sum(when(is_rated(), F.col("rating"))).alias("stars"),
        F.min("day_no").alias("first_day"),
        F.max("day_no").alias("last_day"),
    )
    movie_summary = per_movie.groupBy("idx").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("rated").alias("n_rated"),
        try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"),
        count("*").alias("n_movies"),
        F.max("movie_id").alias("max_movie_id"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.max("rows").alias("max_movie_rows"),
    )
    return movie_summary.join(user_summary, "idx").select(
        *("idx", "n_rows", "n_rated", "mean_rating", "n_users", "n_movies"),
        *("max_user_id", "max_movie_id", "first_day", "last_day"),
        *("max_user_rows", "max_movie_rows"),
    )


def preview_splits(ratings: DataFrame, n_rows: int) -> DataFrame:
    """Return the first `n_rows` rows of each split in both movie-major and user-major order."""
    movie_major, user_major = (
        top_n_per_group(ratings, ["idx"], sort_cols, n_rows).withColumn(
            "row_order", lit(name)
        )
        for name, sort_cols in ROW_ORDERS.items()
    )
    return movie_major.unionByName(user_major).select(
        "idx", "row_order", "place", "row_id", "user_id", "movie_id", "day_no", "rating"
    )


def movie_statistics(ratings: DataFrame, condition: Column) -> DataFrame:
    """Compute the rating count, distinct user count and mean rating of every movie in `ratings`.

    Only rows matching `condition` contribute to the statistics.
    """
    per_pair = ratings.groupBy(
        "movie_id", when(condition, F.col("user_id")).alias("rater")
    ).agg(
        count_if(condition).alias("rows"),
        F.sum(when(condition, F.col("rating"))).alias("stars"),
    )
    return per_pair.groupBy("movie_id").agg(
        F.sum("rows").alias("n_ratings"),
        count("rater").alias("n_users"),
        try_divide(F.sum("stars"), F.sum("rows")).alias("mean_rating"),
    )


def user_statistics(ratings: DataFrame, condition: Column) -> DataFrame:
    """Compute the rating count, mean rating, mean day and distinct days of every user in `ratings`.

    Only rows matching `condition` contribute to the statistics. It should match only valid days,
    so that the size of the collected day list is bounded by the date range.
    """
    day = when(condition, F.col("day_no"))
    return ratings.groupBy("user_id").agg(
        count_if(condition).alias("n_ratings"),
        avg(when(condition, F.col("rating"))).alias("mean_rating"),
        coalesce(avg(day), lit(0.0)).alias("mean_day"),
        sort_array(collect_set(day)).alias("rating_days"),
    )


def compute_row_ranges(training: DataFrame) -> DataFrame:
    """Compute the half-open row range of each user and movie when the data is sorted by that id."""
    counts = training.select(explode_sides()).groupBy("side", "entity_id").count()
    return with_prefix_sum(
        counts, ["side"], ["entity_id"], "count", "run_start"
    ).selectExpr("side", "entity_id", "run_start", "run_start + count AS run_end")


def find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Find duplicate user-movie pairs and flag conflicting ratings and train/test leakage."""
    versions = ratings.groupBy("user_id", "movie_id", "day_no", "rating").agg(
        count("*").alias("copies"),
        some(in_splits(LEARNING_SPLITS)).alias("learned"),
        some(in_splits(TARGET_SPLITS)).alias("tested"),
    )
    valid_rating = when(is_rated(), F.col("rating"))
    pairs = versions.groupBy("user_id", "movie_id").agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_versions"),
        coalesce(F.min(valid_rating) < F.max(valid_rating), lit(False)).alias(
            "has_conflict"
        ),
        (some("learned") & some("tested")).alias("crosses_split"),
    )
    return pairs.filter("n_rows > 1")


def count_cold_starts(ratings: DataFrame, is_training: Column) -> DataFrame:
    """Count rows per target split whose user, movie, user-day or movie-bin is unseen in training.

    Training and target rows are aggregated together, first per day or time bin and then per user
    or movie, which avoids a join that hot keys could skew.
    """
    period_counts = (
        ratings.filter(is_training | in_splits(TARGET_SPLITS))
        .withColumns(
            {"day": when(is_valid_day(), F.col("day_no")), "bin": half_open_bin()}
        )
        .selectExpr(
            "*",
            "stack(2, 'user', user_id, day, 'movie', movie_id, bin) AS (side, id, cell)",
        )
        .groupBy("side", "id", "cell")
        .agg(
            (count_if(is_training) > 0).alias("trained"),
            *(
                count_if(F.col("idx") == idx).alias(f"rows_{idx}")
                for idx in TARGET_SPLITS
            ),
        )
    )
    count_exprs = [
        expr(f"""named_struct(
                'idx', {idx},
                'total', sum(rows_{idx}),
                'new_id', IF(some(trained), 0, sum(rows_{idx})),
                'no_cell', sum(IF(cell IS NULL, rows_{idx}, 0)),
                'new_cell', sum(IF(cell IS NULL OR trained, 0, rows_{idx})))""")
        for idx in TARGET_SPLITS
    ]
    entity_counts = period_counts.groupBy("side", "id").agg(
        array(count_exprs).alias("tallies")
    )

    def sum_for_side(side: str, count_col: str) -> Column:
        return F.sum(when(F.col("side") == side, F.col(count_col)))

    return (
        entity_counts.select("side", inline("tallies"))
        .groupBy("idx")
        .agg(
            sum_for_side("user", "total").alias("n_rows"),
            sum_for_side("user", "new_id").alias("n_new_user"),
            sum_for_side("movie", "new_id").alias("n_new_movie"),
            sum_for_side("user", "no_cell").alias("n_bad_day"),
            sum_for_side("user", "new_cell").alias("n_new_user_day"),
            sum_for_side("movie", "new_cell").alias("n_new_movie_bin"),
        )
        .filter("n_rows > 0")
    )


def estimate_audience(training: DataFrame) -> DataFrame:
    """Estimate distinct users, movies and user-days per time bin and overall (`ALL_BINS`)."""
    sketch_cols = {
        "n_users": F.col("user_id"),
        "n_movies": F.col("movie_id"),
        "n_user_days": xxhash64("user_id", "day_no"),
    }
    sketches = training.groupBy(half_open_bin().alias("bin")).agg(
        count("*").alias("n_ratings"),
        *(
            hll_sketch_agg(col, SKETCH_PRECISION).alias(name)
            for name, col in sketch_cols.items()
        ),
    )
    return (
        sketches.withColumn("time_bin", explode(array("bin", lit(ALL_BINS))))
        .groupBy("time_bin")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
    )

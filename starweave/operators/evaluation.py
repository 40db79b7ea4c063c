"""Error metrics for evaluating and comparing models.

Each `scored_df` row has a `model_name`, its `pred` and the columns of the rating being predicted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
)

from starweave.domain import QUAL, SPLIT_NAMES
from starweave.functions.ratings import clip_to_scale, is_rated, mse, rmse
from starweave.operators.joins import skew_safe_join
from starweave.sources.tables import create_literal_table

QUANTILE_ACCURACY = 10_000
PAIRS_PER_PASS = 45
_PAIR_SCHEMA = "model_a string, model_b string, n_rows bigint, correlation double, pair_rmse double"


def rmse_figures(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the RMSE of `pred` on each split with known ratings, under keys like `probe_rmse`."""
    rated_df = predictions_df.filter(is_rated() & (col("idx") != QUAL))
    errors = rated_df.groupBy("idx").agg(rmse()).take(len(SPLIT_NAMES))
    return {f"{SPLIT_NAMES[idx]}_rmse": error for idx, error in sorted(errors)}


def evaluate_predictors(rated_df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Compute the rating count, MSE and RMSE for each predictor column and split."""
    errors_df = rated_df.groupBy("idx").agg(
        count("*").alias("n_ratings"), *(mse(name).alias(name) for name in predictors)
    )
    return errors_df.unpivot(
        ["idx", "n_ratings"], list(predictors), "predictor", "mse"
    ).selectExpr("predictor", "idx", "n_ratings", "mse", "sqrt(mse) AS rmse")


def rank_models(scored_df: DataFrame, rated_df: DataFrame) -> DataFrame:
    """Rank models by RMSE per split, reporting `rated_df` coverage and raw and clipped errors."""
    errors_df = scored_df.groupBy("idx", "model_name").agg(
        count("*").alias("n_scored"),
        mse().alias("mse"),
        rmse().alias("rmse"),
        rmse(clip_to_scale("pred")).alias("clipped_rmse"),
    )
    rank_window = Window.partitionBy("idx").orderBy("rmse", "model_name")
    return errors_df.join(rated_df.groupBy("idx").count(), "idx").select(
        "idx",
        "model_name",
        "n_scored",
        (col("count") - col("n_scored")).alias("n_missing"),
        "mse",
        "rmse",
        "clipped_rmse",
        row_number().over(rank_window).alias("place"),
    )


def with_support_bucket(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add `support_band`: the user's training count rounded down to a power of two, 0 if unseen."""
    bucket = expr("shiftleft(1L, length(bin(count(*))) - 1)").alias("support_band")
    return skew_safe_join(
        df, training_df.groupBy("user_id").agg(bucket), "user_id"
    ).fillna(0, "support_band")


def aggregate_errors(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the prediction count, mean error and RMSE for each model and group."""
    return scored_df.groupBy("model_name", *group_cols).agg(
        count("*").alias("n_scored"),
        avg(col("pred") - col("rating")).alias("mean_error"),
        rmse().alias("rmse"),
    )


def error_quantiles(scored_df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Approximate each model's absolute error percentiles using a mergeable sketch."""
    abs_error = F.abs(col("pred") - col("rating"))
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = scored_df.groupBy("model_name").agg(
        count("*").alias("n_scored"),
        lit(list(percentiles)).alias("pct"),
        percentile_approx(abs_error, probabilities, QUANTILE_ACCURACY).alias(
            "abs_error"
        ),
    )
    return quantiles_df.select(
        "model_name", "n_scored", inline(arrays_zip("pct", "abs_error"))
    ).select("model_name", "pct", "n_scored", "abs_error")


def correlate_residuals(matrix_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute each model pair's residual correlation and the RMSE of its mean prediction.

    `matrix_df` has a `rating` and the `preds` of `models`. Pairs with no rows in common are omitted.
    Metrics are aggregated directly over the rows, so ratings are never duplicated per pair.
    """
    batch_dfs = [
        matrix_df.agg(
            array([_pair_metrics(models, *pair) for pair in pairs]).alias("pairs")
        )
        .select(inline("pairs"))
        .filter("n_rows > 0")
        for pairs in batched(combinations(range(len(models)), 2), PAIRS_PER_PASS)
    ]
    return reduce(
        DataFrame.unionByName,
        batch_dfs,
        create_literal_table(matrix_df.sparkSession, [], _PAIR_SCHEMA),
    )


def _pair_metrics(models: Sequence[str], index_a: int, index_b: int) -> Column:
    resid_a, resid_b = (
        f"IF(preds[{other_index}] IS NULL, NULL, preds[{index}] - rating)"
        for index, other_index in ((index_a, index_b), (index_b, index_a))
    )
    both_vary = f"min({resid_a}) < max({resid_a}) AND min({resid_b}) < max({resid_b})"
    pearson = f"try_divide(covar_pop({resid_a}, {resid_b}), stddev_pop({resid_a}) * stddev_pop({resid_b}))"
    return struct(
        lit(models[index_a]).alias("model_a"),
        lit(models[index_b]).alias("model_b"),
        expr(f"count({resid_a})").alias("n_rows"),
        expr(f"IF({both_vary}, {pearson}, NULL)").alias("correlation"),
        expr(f"sqrt(avg(pow(({resid_a} + {resid_b}) / 2, 2)))").alias("pair_rmse"),
    )

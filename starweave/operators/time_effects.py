"""Analysis of temporal effects in ratings, used to choose a model's time-dependent terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from starweave.functions.timeline import half_open_bin
from starweave.operators.features import with_time_features
from starweave.operators.joins import skew_safe_join
from starweave.sources.tables import create_literal_table

# Grouping keys for each effect, as (entity, period) SQL expressions.
EFFECTS = {
    "none": ("0", "0"),
    "user_day": ("user_id", "day_no"),
    "user_bin": ("user_id", "time_bin"),
    "movie_bin": ("movie_id", "time_bin"),
    "weekday": ("0", "day_no % 7"),
    "season": ("0", "(day_no % 365 * 12) DIV 365"),
}


def compare_effects(
    predictions: DataFrame, is_training: Column, shrinkage: int = 5
) -> DataFrame:
    """Compute held-out RMSE per effect after adding the group's shrunken mean residual to `pred`.

    Corrections are fitted on rows matching `is_training` and evaluated on the rest. The corrected
    error is derived from per-group sums, so corrections are never joined back to the rows.
    """
    df = predictions.withColumn("learns", is_training)
    stack_args = ", ".join(
        f"{effect_no}, bigint({entity}), int({period})"
        for effect_no, (entity, period) in enumerate(EFFECTS.values())
    )
    group_stats = (
        df.withColumn("time_bin", half_open_bin())
        .selectExpr(
            "learns",
            "rating - pred AS error",
            f"stack({len(EFFECTS)}, {stack_args}) AS (effect_no, owner, period)",
        )
        .filter(~col("learns") | (col("effect_no") != list(EFFECTS).index("none")))
        .groupBy("effect_no", "owner", "period")
        .agg(
            expr(
                f"sum(IF(learns, error, 0D)) / (count_if(learns) + {shrinkage}) AS fix"
            ),
            expr("count_if(NOT learns) AS n"),
            expr("sum(error) FILTER (WHERE NOT learns) AS total"),
            expr("sum(error * error) FILTER (WHERE NOT learns) AS squares"),
        )
    )
    metrics = (
        group_stats.filter("n > 0")
        .groupBy("effect_no")
        .agg(
            F.sum("n").alias("n_ratings"),
            expr(
                "sqrt(abs(sum(squares - 2 * fix * total + n * fix * fix)) / sum(n)) AS rmse"
            ),
        )
    )
    effects = create_literal_table(
        df.sparkSession, [*enumerate(EFFECTS)], "effect_no int, effect string"
    )
    return (
        effects.join(metrics, "effect_no", "left")
        .drop("effect_no")
        .fillna(0, "n_ratings")
    )


def movie_bin_means(training: DataFrame) -> DataFrame:
    """Compute each movie's mean rating per time bin and its offset from the movie's overall mean."""
    bin_totals = training.groupBy("movie_id", half_open_bin().alias("time_bin")).agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("stars")
    )
    movie_window = Window.partitionBy("movie_id")
    bin_mean = col("stars") / col("n_ratings")
    movie_mean = F.sum("stars").over(movie_window) / F.sum("n_ratings").over(
        movie_window
    )
    return bin_totals.select(
        "movie_id",
        "time_bin",
        "n_ratings",
        bin_mean.alias("mean_rating"),
        (bin_mean - movie_mean).alias("bin_offset"),
    )


def fit_user_drift(
    training: DataFrame, bias_penalty: float = 0.03, slope_penalty: float = 50.0
) -> DataFrame:
    """Fit a ridge regression per user: (rating - movie mean) ~ `bias` + `slope` * drift.

    The penalties scale with the rating count. The two normal equations are solved from five sums.
    """
    movie_means = training.groupBy("movie_id").agg(avg("rating").alias("movie_mean"))
    features = skew_safe_join(
        with_time_features(training, training), movie_means, "movie_id"
    )
    residual = col("rating") - col("movie_mean")
    dev = col("dev")
    n = count("*")
    sums = features.groupBy("user_id").agg(
        n.alias("n_ratings"),
        (n * (1 + bias_penalty)).alias("ones"),
        F.sum(dev).alias("devs"),
        (F.sum(dev * dev) + n * slope_penalty).alias("squares"),
        F.sum(residual).alias("errors"),
        F.sum(dev * residual).alias("moment"),
    )
    return sums.selectExpr(
        "user_id",
        "n_ratings",
        "(squares * errors - devs * moment) / (ones * squares - devs * devs) AS bias",
        "(ones * moment - devs * errors) / (ones * squares - devs * devs) AS slope",
    )

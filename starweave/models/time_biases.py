"""The time-aware bias model, trained using only joins and aggregations.

An epoch of per-rating SGD moves a bias towards its optimum by a fraction that depends on its
rating count. The update therefore has a closed form that needs only the summed error of those
ratings. It is stable regardless of movie popularity, and prevents a day with a single rating from
overfitting to that rating.

Parameters are stored in two tables, keyed by (movie, time bin) and (user, day). A movie has at
most 30 rows and a user at most one per day, so window partitions are bounded in size.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit

from starweave.domain import N_BINS
from starweave.functions.timeline import day_deviation, half_open_bin
from starweave.models.base import History, Learning
from starweave.models.factors import FactorModel, collect_bin_biases
from starweave.operators.rating_matrix import RatingMatrix, compute_error_metrics

_DAY_KEY = ["user_id", "day_no"]
_BIN_KEY = ["movie_id", "time_bin"]
_USER_TERM = "bias + drift * dev + day_bias"
_MOVIE_TERM = "bias + bin_bias"


@dataclass(frozen=True, kw_only=True)
class TimeBiasTrainer:
    """Fits biases with per-term `Learning`; each epoch updates movie and then user terms."""

    user_bias: Learning
    user_drift: Learning
    day_bias: Learning
    movie_bias: Learning
    bin_bias: Learning
    epochs: int = 20

    def fit(
        self, training: DataFrame, held_out: DataFrame | None = None
    ) -> FactorModel:
        """Fit on ratings with valid days, recording training and held-out error per epoch."""
        time_cols = ["day_no", half_open_bin().alias("time_bin")]
        history = History()
        with RatingMatrix(
            training, held_out, width=8, movie_width=8 * N_BINS, extra_columns=time_cols
        ) as matrix:
            days, bins = _init_bias_tables(matrix)

            def record_metrics(train_metrics: dict, *tables: DataFrame) -> None:
                history.note(
                    **train_metrics, **_compute_held_out_metrics(matrix, *tables)
                )

            for epoch in range(1, self.epochs + 1):
                by_bin = _with_errors(
                    matrix, bins, _MOVIE_TERM, _BIN_KEY, user=_select_bias_terms(days)
                )
                by_bin = _moved(by_bin, "bias", self.movie_bias, over="movie_id")
                by_bin = _moved(by_bin, "bin_bias", self.bin_bias)
                bins = matrix.store("bins", by_bin.select(bins.columns))

                by_day = _with_errors(
                    matrix, days, _USER_TERM, _DAY_KEY, movie=_select_bias_terms(bins)
                )
                by_day = _moved(by_day, "bias", self.user_bias, over="user_id")
                by_day = _moved(
                    by_day, "drift", self.user_drift, over="user_id", slope="dev"
                )
                by_day = _moved(by_day, "day_bias", self.day_bias)
                by_day = by_day.selectExpr(
                    *days.columns, "spread + error * error / n AS squares"
                )
                days, metrics = matrix.measure("days", by_day, squares="sum(squares)")
                days = days.drop("squares")
                train_metrics = compute_error_metrics(
                    "train", matrix.n_ratings, metrics["squares"]
                )
                matrix.aside(
                    record_metrics, {"epoch": epoch, **train_metrics}, days, bins
                )

            movies = bins.groupBy("movie_id").agg(
                F.max("bias").alias("bias"), collect_bin_biases("bin_bias")
            )
            tables = (
                _select_user_params(days),
                movies,
                days.selectExpr(*_DAY_KEY, "day_bias AS bias"),
            )
            return FactorModel(
                matrix.mean, 0, *map(matrix.give, tables), history=history
            )


def _init_bias_tables(matrix: RatingMatrix) -> tuple[DataFrame, DataFrame]:
    ratings = matrix.training.rows
    user_window = "OVER (PARTITION BY user_id)"
    days = (
        ratings.groupBy(_DAY_KEY)
        .count()
        .selectExpr(
            *_DAY_KEY,
            f"sum(count * day_no) {user_window} / sum(count) {user_window} AS mean_day",
            f"day_no = min(day_no) {user_window} AS is_first",
            *(f"0D AS {name}" for name in ("bias", "drift", "day_bias")),
        )
    )
    bins = ratings.selectExpr(*_BIN_KEY, "0D AS bias", "0D AS bin_bias").distinct()
    return matrix.store("days", days.withColumn("dev", day_deviation())), matrix.store(
        "bins", bins
    )


def _select_bias_terms(bias_df: DataFrame) -> DataFrame:
    """Select each row's key and contribution to the prediction from either bias table."""
    keys, term = (
        (_DAY_KEY, _USER_TERM)
        if "day_no" in bias_df.columns
        else (_BIN_KEY, _MOVIE_TERM)
    )
    return bias_df.selectExpr(*keys, f"{term} AS term")


def _select_user_params(days: DataFrame) -> DataFrame:
    return days.filter("is_first").select("user_id", "bias", "drift", "mean_day")


def _with_errors(
    matrix: RatingMatrix,
    bias_df: DataFrame,
    term: str,
    keys: list[str],
    **other_side: DataFrame,
) -> DataFrame:
    """Add each row's rating count `n`, summed `error` and centred sum of squares (`spread`)."""
    (side_name,) = other_side
    residual = f"(rating - {matrix.mean or 0}D - {side_name}_term)"
    sums = (
        matrix.training.joined(**other_side)
        .groupBy(keys)
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n",
                    f"sum({residual}) AS rest",
                    f"sum({residual} * {residual}) AS squares",
                ),
            )
        )
    )
    return bias_df.join(sums.hint("shuffle_hash"), keys).selectExpr(
        *bias_df.columns,
        "n",
        f"rest - n * ({term}) AS error",
        "squares - rest * rest / n AS spread",
    )


def _moved(
    bias_df: DataFrame,
    name: str,
    learning: Learning,
    over: str | None = None,
    slope: str = "1",
) -> DataFrame:
    """Apply one epoch's closed-form update to parameter `name` and adjust the errors to match.

    `slope` is the parameter's coefficient in the prediction. Rows with the same value in the
    `over` column share the parameter.
    """

    def window_sum(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY {over})" if over else f"({expr})"

    rate, penalty = (f"{value}D" for value in learning)
    curvature = f"({slope} * {slope} + {penalty})"
    neg_grad = window_sum(f"{slope} * error - n * {penalty} * {name}")
    step_fraction = (
        f"-expm1({window_sum(f'n * log1p(-least({rate} * {curvature}, 0.999D))')})"
    )
    step = f"coalesce({step_fraction} * try_divide({neg_grad}, {window_sum(f'n * {curvature}')}), 0) AS step"
    updates = {
        name: F.expr(f"{name} + step"),
        "error": F.expr(f"error - n * {slope} * step"),
    }
    return bias_df.selectExpr("*", step).withColumns(updates).drop("step")


def _compute_held_out_metrics(
    matrix: RatingMatrix, days: DataFrame, bins: DataFrame
) -> dict:
    """Compute held-out metrics; user and movie terms still apply when the day or bin is unseen."""
    if matrix.held_out is None:
        return {}
    movies = bins.groupBy("movie_id").agg(
        F.max("bias").alias("bias"), collect_bin_biases("bin_bias")
    )
    terms = [
        col("user_bias") + col("user_drift") * day_deviation(mean_day="user_mean_day"),
        col("user_day_bias"),
        col("movie_bias") + get("movie_bin_biases", "time_bin"),
    ]
    error = col("rating") - sum(
        (coalesce(term, lit(0)) for term in terms), matrix.mean or 0
    )
    joined = matrix.held_out.joined(
        "left", user=_select_user_params(days), movie=movies
    )
    day_biases = days.select(*_DAY_KEY, "day_bias")
    joined = replace(matrix.held_out, rows=joined).joined("left", user=day_biases)
    return compute_error_metrics(
        "held_out", *joined.agg(count("*"), F.sum(error * error)).first()
    )

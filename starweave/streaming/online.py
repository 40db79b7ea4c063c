"""Online training of a biased factor model, with one gradient step per micro-batch of ratings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from starweave.functions.ratings import explode_sides
from starweave.functions.vectors import dot, finite_vector, vector_sum
from starweave.models.base import (
    join_parameters,
    union_entity_tables,
    split_entity_table,
)
from starweave.models.descent import Learning
from starweave.models.factors import FactorModel
from starweave.operators.joins import shuffle_join
from starweave.sources.storage import materialize
from starweave.streaming.sinks import UpsertTable

SCHEMA = "side string, entity_id bigint, n_ratings bigint, bias double, factors array<double>"
KEYS = ["side", "entity_id"]
_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class OnlineModel:
    """A model stored in `folder`. Parameters, running mean and batch ID commit atomically."""

    folder: str
    rank: int
    learning: Learning = Learning(0.005, 0.02)

    @property
    def table(self) -> UpsertTable:
        """The parameter table. `n_ratings` counts the ratings each row has been trained on."""
        return UpsertTable(self.folder, SCHEMA, KEYS)

    def start_from(self, saved_model: FactorModel) -> None:
        """Warm-start from a saved model's biases and factors, unless training has already begun."""
        users_df, movies_df = (
            df.select(key, lit(0).cast("bigint").alias("n_ratings"), "bias", "factors")
            for df, key in (
                (saved_model.users, "user_id"),
                (saved_model.movies, "movie_id"),
            )
        )
        self.table.upsert(
            union_entity_tables(users_df, movies_df),
            _BEFORE_FIRST_BATCH,
            n_ratings=0,
            stars=0,
        )

    def snapshot(self, spark: SparkSession) -> FactorModel:
        """Return the model as of the last committed batch, ready for inference."""
        metadata = self.table.figures(spark)
        global_mean = (
            metadata["stars"] / metadata["n_ratings"] if metadata["n_ratings"] else None
        )
        return FactorModel(
            global_mean,
            self.rank,
            *split_entity_table(materialize(self.table.read(spark))),
        )

    def learn(self, ratings_df: DataFrame, batch_id: int) -> None:
        """Compute the batch RMSE, then apply one gradient step to each user and movie in the batch.

        As in `starweave.models.descent`, the step is damped by `strain` (the learning rate times a
        curvature estimate), so even a movie with a million new ratings approaches the batch optimum
        without overshooting.
        """
        spark, rank, (learning_rate, reg_param) = (
            ratings_df.sparkSession,
            self.rank,
            self.learning,
        )
        if self.table.has_batch(spark, batch_id):
            return
        n_ratings, rating_sum = ratings_df.agg(count("*"), F.sum("rating")).first()
        if not n_ratings:
            return
        metadata = self.table.figures(spark)
        n_ratings = n_ratings + metadata["n_ratings"]
        rating_sum = rating_sum + metadata["stars"]

        batch_keys_df = ratings_df.select(explode_sides()).distinct()
        params_df = materialize(self.table.read(spark, only=batch_keys_df))
        users_df, movies_df = split_entity_table(params_df)
        joined_df = join_parameters(ratings_df, user=users_df, movie=movies_df)
        biases = expr("coalesce(user_bias, 0) + coalesce(movie_bias, 0)")
        pred = (
            rating_sum / n_ratings + biases + dot("user_factors", "movie_factors", rank)
        )
        squared_norms = sum(
            dot(name, name, rank) for name in ("user_factors", "movie_factors")
        )
        gradients_df = materialize(
            joined_df.select(
                (col("rating") - pred).alias("error"),
                (learning_rate * (2 + squared_norms + reg_param)).alias("strain"),
                expr(
                    "stack(2, 'user', user_id, movie_factors, 'movie', movie_id, user_factors)"
                    " AS (side, entity_id, partner)"
                ),
            )
            .groupBy(KEYS)
            .agg(
                count("*").alias("n"),
                F.sum("strain").alias("strain"),
                expr("sum(error * error) AS squares"),
                F.sum("error").alias("bias_pull"),
                vector_sum("partner", rank, weight="error").alias("pull"),
            )
        )

        def build_update_expr(param: str, neg_gradient: str) -> str:
            damped_rate = f"{learning_rate}D * -expm1(-strain) / strain"
            return f"{param} + {damped_rate} * ({neg_gradient} - {reg_param}D * n * {param})"

        factors_sql = ", ".join(
            build_update_expr(f"factors[{i}]", f"pull[{i}]") for i in range(rank)
        )
        updated_df = (
            shuffle_join(gradients_df, params_df, KEYS, "left")
            .fillna(0, ["n_ratings", "bias"])
            .withColumn("factors", finite_vector("factors", rank))
            .selectExpr(
                *KEYS,
                "n_ratings + n AS n_ratings",
                f"{build_update_expr('bias', 'bias_pull')} AS bias",
                f"array({factors_sql}) AS factors",
            )
        )
        batch_rmse = gradients_df.selectExpr("sqrt(sum(squares) / sum(n))").first()[0]
        self.table.upsert(
            updated_df,
            batch_id,
            n_ratings=n_ratings,
            stars=rating_sum,
            rmse_before_step=batch_rmse,
        )

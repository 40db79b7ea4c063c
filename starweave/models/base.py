"""Base class and shared utilities for fitted rating models."""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass, field, fields
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starweave.functions.ratings import is_rated, rmse
from starweave.operators.joins import skew_safe_join
from starweave.sources import storage

log = logging.getLogger(__name__)

METADATA_FILE = "model.json"

# Join keys for each kind of parameter table.
TABLE_KEYS = {
    "user": ["user_id"],
    "movie": ["movie_id"],
    "day": ["user_id", "day_no"],
    "bin": ["time_bin"],
}


class NotConvergedError(RuntimeError):
    """Raised when a solver reaches its iteration limit before meeting its tolerance."""


class Learning(NamedTuple):
    """Learning rate and per-rating regularization penalty for a parameter group."""

    rate: float
    penalty: float


class History(list[dict]):
    """Metrics recorded during training."""

    def note(self, **figures: object) -> None:
        """Append a metrics record and log it."""
        self.append(figures)
        log.info("%s", figures)


@dataclass
class RatingModel(ABC):
    """Base class for models whose fields are parameter tables and JSON-serializable values.

    `history` holds the training metrics, one record per epoch or iteration.
    """

    history: list[dict] = field(default_factory=list, kw_only=True, repr=False)

    @abstractmethod
    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the prediction column `pred` to rows of the ratings table."""

    @property
    def train_rmse(self) -> float | None:
        """The final RMSE on the training set."""
        return self.history[-1].get("train_rmse") if self.history else None

    def rmse(self, rows: DataFrame) -> float | None:
        """Compute the RMSE over the rated rows, or return None if there are none."""
        return self.predict(rows.filter(is_rated())).agg(rmse()).first()[0]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the parameter tables as Parquet, then a metadata file with the remaining fields."""
        values = {
            model_field.name: getattr(self, model_field.name)
            for model_field in fields(self)
        }
        table_names = [
            name for name, value in values.items() if isinstance(value, DataFrame)
        ]
        for name in table_names:
            values.pop(name).write.parquet(f"{folder}/{name}")
        metadata = {
            "kind": type(self).__name__,
            "tables": table_names,
            "values": values,
        }
        storage.write_text_atomic(
            spark, f"{folder}/{METADATA_FILE}", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        metadata = read_model_metadata(spark, folder)
        if metadata["kind"] != cls.__name__:
            raise ValueError(
                f"{folder} holds a {metadata['kind']}, not a {cls.__name__}"
            )
        tables = {
            name: spark.read.parquet(f"{folder}/{name}") for name in metadata["tables"]
        }
        return cls(**tables, **metadata["values"])


def read_model_metadata(spark: SparkSession, folder: str) -> dict:
    """Read the metadata (`kind`, `tables` and `values`) of the model saved in `folder`."""
    return json.loads(storage.read_text(spark, f"{folder}/{METADATA_FILE}"))


def join_parameters(rows: DataFrame, **tables: DataFrame) -> DataFrame:
    """Join stored parameter tables as `<kind>_<name>` columns, with nulls for unmatched keys."""
    joined = rows
    for kind, table in tables.items():
        join_keys = TABLE_KEYS[kind]
        columns = (
            name if name in join_keys else f"{kind}_{name}" for name in table.columns
        )
        joined = skew_safe_join(
            joined, table.toDF(*columns), join_keys, stored=True, fact_keys=rows
        )
    return joined


def union_entity_tables(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie tables with matching columns, keyed by `side` and `entity_id`."""
    users, movies = (
        table.select(lit(side).alias("side"), "*").withColumnRenamed(
            f"{side}_id", "entity_id"
        )
        for side, table in (("user", users), ("movie", movies))
    )
    return users.unionByName(movies)


def split_entity_table(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `union_entity_tables` back into user and movie tables."""
    users, movies = (
        table.filter(col("side") == side)
        .drop("side")
        .withColumnRenamed("entity_id", f"{side}_id")
        for side in ("user", "movie")
    )
    return users, movies

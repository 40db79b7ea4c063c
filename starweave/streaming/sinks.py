"""Idempotent `foreachBatch` sinks that write each batch exactly once, even when it is replayed."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from starweave.operators.joins import skew_safe_join
from starweave.sources import storage
from starweave.sources.releases import Release, publish, iter_releases
from starweave.sources.tables import create_literal_table


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key.

    Data is stored as releases: a full snapshot followed by one delta per batch. A batch writes only
    its own rows, and every `compact_every` batches the table is compacted into a new snapshot. Each
    key resolves to the row with the highest `newest_by`, by default the one from the latest batch.
    """

    folder: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ("_batch",)
    compact_every: int = 10

    def read(self, spark: SparkSession, only: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed batch, optionally filtered to the keys in `only`.

        The keys must be distinct. Filtering precedes deduplication to avoid shuffling other rows.
        """
        releases = self._parts(spark)
        if not releases:
            return create_literal_table(spark, [], self.schema)
        df = self._rows(spark, releases)
        if only is not None:
            df = skew_safe_join(df, only, self.keys, "inner", spread_by="_batch")
        return (self._newest(df) if len(releases) > 1 else df).drop("_batch")

    def figures(self, spark: SparkSession) -> dict[str, Any]:
        """Return the metadata of the last committed batch, including its `batch_id`."""
        latest_release = next(iter_releases(spark, self.folder), None)
        return latest_release.figures if latest_release else {}

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return self.figures(spark).get("batch_id", batch_id - 1) >= batch_id

    def upsert(self, batch_df: DataFrame, batch_id: int, **metadata: Any) -> None:
        """Atomically upsert one batch."""
        spark = batch_df.sparkSession
        if self.has_batch(spark, batch_id):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        releases = self._parts(spark)
        changes_df = batch_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        should_compact = len(releases) >= self.compact_every
        if should_compact:
            changes_df = self._rows(spark, releases).unionByName(changes_df)
        with publish(spark, self.folder) as release:
            release.save("rows", self._newest(changes_df))
            release.report(
                batch_id=batch_id, is_full=should_compact or not releases, **metadata
            )

    def _parts(self, spark: SparkSession) -> list[Release]:
        releases = []
        for release in iter_releases(spark, self.folder):
            releases.append(release)
            if release.figures["is_full"]:
                break
        return releases

    def _rows(self, spark: SparkSession, releases: list[Release]) -> DataFrame:
        schema = StructType(
            [*StructType.fromDDL(self.schema), StructField("_batch", LongType())]
        )
        return spark.read.schema(schema).parquet(
            *(release.path("rows") for release in releases)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.keys))
        latest_values = max_by(values, struct(*self.newest_by)).alias("newest")
        return df.groupBy(*self.keys).agg(latest_values).select(*self.keys, "newest.*")


def append_once(
    batch_df: DataFrame, folder: str, batch_id: int, partition: str | None = None
) -> None:
    """Idempotently append a batch to a Parquet table under `[<partition>=<value>/]batch=<id>`.

    The batch is written to a staging directory, then renamed into place unless the target exists.
    """
    spark = batch_df.sparkSession
    staging_dir = f"{folder}/_staged/{uuid.uuid4().hex}"
    batch_df.write.partitionBy([partition] if partition else []).parquet(staging_dir)
    partition_dirs = [
        f"/{name}" for name in storage.list_names(spark, staging_dir) if "=" in name
    ]
    for partition_dir in partition_dirs if partition else [""]:
        target = f"{folder}{partition_dir}/batch={batch_id}"
        if not storage.exists(spark, target):
            storage.make_folder(spark, folder + partition_dir)
            storage.rename(spark, staging_dir + partition_dir, target)


def read_appended(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all batches written by `append_once`, selecting only the columns in `schema`."""
    if not storage.exists(spark, folder):
        return create_literal_table(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(folder)
        .select(StructType.fromDDL(schema).names)
    )

"""Parallelism helpers for workloads with a high per-row cost or many small jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def round_up_to_full_waves(spark: SparkSession, n_tasks: float) -> int:
    """Round `n_tasks` up to a multiple of the core count so equal-length tasks leave no core idle."""
    return max(ceil(n_tasks / core_count(spark)), 1) * core_count(spark)


def ensure_min_parallelism(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition a scan by the unique `key_col` if it has fewer partitions than cores."""
    n_cores = core_count(df.sparkSession)
    return (
        df.repartition(n_cores, key_col) if df.rdd.getNumPartitions() < n_cores else df
    )


def run_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark workloads in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each thread needs its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]

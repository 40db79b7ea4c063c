"""Session configuration, caching and checkpoint cleanup for training loops."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starweave.sources.storage import (
    CheckpointManager,
    materialize,
    dataframe_from_plan,
)

_SETTINGS = {
    # Partitions are sized once. With AQE disabled, a checkpoint also preserves its partitioning.
    "spark.sql.adaptive.enabled": "false",
    # Tables partitioned by user can be joined on user and day without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Only broadcast tables whose size has been checked, however long they take to compute.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.broadcastTimeout": "-1",
    # The JVM does not JIT-compile longer methods, such as those of a very wide aggregate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A step's shuffle files are no longer needed once its result is stored.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Reduce per-iteration overhead: the same few plans and cache reads run hundreds of times.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


class TrainingSession:
    """An isolated Spark session for one training run, with `n_partitions` shuffle partitions.

    Use it as a context manager. Its caches and checkpoints are released on exit, and the caller's
    session is left unchanged.
    """

    def __init__(self, spark: SparkSession, n_partitions: int):
        self._caller = spark
        self.session = spark.newSession()
        for name, value in spark.conf.getAll.items() - self.session.conf.getAll.items():
            # Application-wide configs cannot be set here, but already apply to this session.
            with suppress(AnalysisException):
                self.session.conf.set(name, value)
        for name, value in {
            **_SETTINGS,
            "spark.sql.shuffle.partitions": n_partitions,
        }.items():
            self.session.conf.set(name, value)
        self._checkpoints = CheckpointManager()
        self._cached = {}
        self._helper = ThreadPoolExecutor(1)
        self._side_job = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._helper.shutdown()
        for cached_df in self._cached.values():
            cached_df.unpersist()
        self._checkpoints.close()
        if not exc_type:
            self._finish_side_job()

    def aside(self, job: Callable[..., object], *args: object) -> None:
        """Run a job, such as scoring the previous step, in a background thread.

        The job finishes before the next background job starts and before the context exits.
        """
        self._finish_side_job()
        self._side_job = self._helper.submit(
            inheritable_thread_target(self.session)(job), *args
        )

    def _finish_side_job(self) -> None:
        if self._side_job:
            self._side_job.result()

    def take(self, rows: DataFrame) -> DataFrame:
        """Bind a DataFrame from the caller's session to the training session."""
        return _bind_to_session(self.session, rows)

    def give(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame and bind it to the caller's session, so it outlives this one."""
        return _bind_to_session(self._caller, materialize(rows))

    def cache(self, name: str, rows: DataFrame) -> DataFrame:
        """Cache a DataFrame that has no sort order, replacing any previously cached under `name`.

        The result is a plain scan of the cache, so later steps need not analyse its lineage.
        """
        if name in self._cached:
            self._cached[name].unpersist()
        self._cached[name] = rows.persist()
        return dataframe_from_plan(
            self.session, rows.select("*")._jdf.queryExecution().withCachedData()
        )

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame. It stays readable until two more are stored under `name`."""
        return self._checkpoints.store(name, rows)

    def measure(
        self, name: str, rows: DataFrame, **figures: Column | str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint a DataFrame with `store` and compute aggregate metrics in the same pass."""
        rows, observation = observe_metrics(rows, **figures)
        return self.store(name, rows), observation.get


def observe_metrics(
    rows: DataFrame, **figures: Column | str
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics (columns or SQL) to `rows`; they are available after an action."""
    observation = Observation()
    columns = (
        expr(metric) if isinstance(metric, str) else metric
        for metric in figures.values()
    )
    return (
        rows.observe(
            observation, *(col.alias(name) for name, col in zip(figures, columns))
        ),
        observation,
    )


def _bind_to_session(session: SparkSession, rows: DataFrame) -> DataFrame:
    view = f"starweave_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)

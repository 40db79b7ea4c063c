"""Per-step job metrics: row counts, rejected rows and duration.

Rows are counted by observations attached to the pass that writes the step's result. Collecting
metrics therefore adds no scan or Spark job, and a retried task is counted once.
"""

from __future__ import annotations

import logging
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit

from starweave.sources.releases import Release
from starweave.sources.tables import create_literal_table

log = logging.getLogger(__name__)

_SCHEMA = """step_no int, step_name string, rows_in bigint, rows_rejected bigint, rows_out bigint,
    seconds double"""

_EXCLUDED_RULES = "spark.sql.adaptive.optimizer.excludedRules"
_EMPTY_STAGE_RULE = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
_running_steps: Counter[SparkSession] = Counter()
_saved_excluded_rules: dict[SparkSession, str | None] = {}
_lock = threading.Lock()


@dataclass
class Timer:
    """Holds the elapsed `seconds`, set when the timed block completes."""

    seconds: float = float("nan")


@contextmanager
def timed(what: str) -> Iterator[Timer]:
    """Measure and log the duration of the enclosed block."""
    timer, start_time = Timer(), time.perf_counter()
    yield timer
    timer.seconds = time.perf_counter() - start_time
    log.info("%s took %.2f s", what, timer.seconds)


class StepMetrics(NamedTuple):
    """A step's input, rejected and output row counts, and its duration."""

    step_no: int
    step_name: str
    rows_in: int
    rows_rejected: int
    rows_out: int
    seconds: float


class StepMetricsRecorder:
    """Runs steps, writes their results to a release and records their metrics in its manifest."""

    def __init__(self, out: Release):
        self._out = out
        self.measures: list[StepMetrics] = []

    def step(
        self,
        name: str,
        read: Callable[[], DataFrame],
        condition: Column | None = None,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Run one step, record its metrics and return its result as written to the table `name`.

        The step loads rows with `read`, rejects those for which `condition` is not true, and applies
        `transform` to the rest. `transform` must consume its input once and in full: a global sort,
        a limit or a self-join would cause rows to be counted twice or not at all.
        """
        input_obs = Observation()
        output_obs = Observation()
        is_accepted = lit(True) if condition is None else condition.eqNullSafe(True)
        with timed(f"step {name}") as timer, _disable_empty_relation_propagation(
            self._out.spark
        ):
            count_exprs = count("*").alias("rows"), count_if(~is_accepted).alias(
                "rejected"
            )
            result_df = transform(
                read().observe(input_obs, *count_exprs).filter(is_accepted)
            )
            written_df = self._out.save(
                name, result_df.observe(output_obs, count("*").alias("rows"))
            )
        counts = (
            input_obs.get["rows"],
            input_obs.get["rejected"],
            output_obs.get["rows"],
        )
        self.measures.append(
            StepMetrics(len(self.measures) + 1, name, *counts, timer.seconds)
        )
        self._out.figures["steps"] = [metrics._asdict() for metrics in self.measures]
        return written_df

    def table(self) -> DataFrame:
        """Return the metrics recorded so far, one row per step."""
        return create_literal_table(self._out.spark, self.measures, _SCHEMA)


@contextmanager
def _disable_empty_relation_propagation(spark: SparkSession) -> Iterator[None]:
    """Prevent AQE from pruning empty stages from the plan while any step is running.

    Otherwise the observed counts would be lost when a step rejects every row.
    """
    with _lock:
        if not _running_steps[spark]:
            rules = _saved_excluded_rules[spark] = spark.conf.get(_EXCLUDED_RULES, None)
            spark.conf.set(
                _EXCLUDED_RULES, ",".join(filter(None, [rules, _EMPTY_STAGE_RULE]))
            )
        _running_steps[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _running_steps[spark] -= 1
            if not _running_steps[spark]:
                del _running_steps[spark]
                if (rules := _saved_excluded_rules.pop(spark)) is None:
                    spark.conf.unset(_EXCLUDED_RULES)
                else:
                    spark.conf.set(_EXCLUDED_RULES, rules)

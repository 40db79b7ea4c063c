import logging
import re
from importlib import resources

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr

from starweave.operators.metering import StepMetricsRecorder
from starweave.operators.parallel import run_concurrently
from starweave.operators.training_rows import TrainingRows
from starweave.plans.preparation.measured import measure_delivery_steps
from starweave.sources.releases import get_latest_release, publish
from tests.support import assert_matches_statement


def test_delivery_step_counts_match_reference_sql(
    spark, sample_dir, odd_dir, empty_dir
):
    sql_file = (
        resources.files("starweave.plans.preparation") / "delivery_step_counts.sql"
    )
    original_conf = spark.conf.getAll

    def check_step_metrics(data_dir):
        steps_df = measure_delivery_steps(spark, data_dir)
        assert_matches_statement(
            steps_df.drop("seconds"), sql_file.read_text(), data_dir
        )
        assert all(0 < step.seconds < np.inf for step in steps_df.collect())

    run_concurrently(spark, check_step_metrics, [sample_dir, odd_dir, empty_dir])
    assert spark.conf.getAll == original_conf


def test_recording_metrics_reads_each_row_once_and_preserves_the_result(
    spark, tmp_path, caplog
):
    rows_read = spark.sparkContext.accumulator(0)

    def flaky_scan(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch
        task = TaskContext.get()
        assert task.partitionId() or task.attemptNumber(), "made-up failure"

    def count_by_last_digit(df):
        return df.groupBy((col("id") % 10).alias("digit")).count()

    source_df = spark.range(0, 1000, 1, 3).mapInArrow(flaky_scan, "id bigint")
    with caplog.at_level(logging.INFO, "starweave"), publish(
        spark, str(tmp_path)
    ) as out:
        recorder = StepMetricsRecorder(out)
        result_df = recorder.step(
            "count", lambda: source_df, expr("nullif(id, 0) < 101"), count_by_last_digit
        )
    assert sorted(result_df.collect()) == [(digit, 10) for digit in range(10)]
    assert rows_read.value == 1000
    assert recorder.table().drop("seconds").collect() == [(1, "count", 1000, 900, 10)]
    assert (
        get_latest_release(spark, str(tmp_path)).figures["steps"][0]["rows_rejected"]
        == 900
    )
    assert any(
        re.fullmatch(r"step count took \d+\.\d\d s", line) for line in caplog.messages
    )


def test_metrics_are_recorded_when_a_step_rejects_all_rows(spark):
    with publish(spark, None) as out:
        recorder = StepMetricsRecorder(out)
        recorder.step(
            "none", lambda: spark.range(50), expr("id < 0"), lambda df: df.distinct()
        )
        recorder.step(
            "sums",
            lambda: spark.range(9),
            expr("id > 9"),
            lambda df: df.repartition("id"),
        )
    assert [metrics[2:5] for metrics in recorder.measures] == [(50, 50, 0), (9, 9, 0)]


@pytest.mark.parametrize("collected_bytes", [0, 10**9])
def test_total_sums_all_partitions_after_cache_is_cleared(
    spark, configure, collected_bytes
):
    configure({"spark.starweave.collectedBytes": collected_bytes})

    def compute_histogram(table):
        return np.bincount(table["id"].to_numpy() * 700, minlength=70_001)

    with TrainingRows.spread(spark.range(101), 101, min_rows=40) as rows:
        spark.catalog.clearCache()
        totals = rows.total(compute_histogram, [70_001], batch_rows=7)
    assert rows.partitions > 1 and totals.tolist() == [
        i % 700 == 0 for i in range(70_001)
    ]


def test_large_partial_sums_are_reduced_before_collecting_to_driver(spark, monkeypatch):
    df = spark.range(6, numPartitions=6)
    collected_sizes = []
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(result_df):
        collected_sizes.append((table := original_to_arrow(result_df)).nbytes)
        return table

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    totals = TrainingRows(df, 6).total(lambda table: np.arange(300_000.0), [300_000])
    np.testing.assert_array_equal(totals, 6 * np.arange(300_000))
    assert sum(collected_sizes) < 1.1 * totals.nbytes

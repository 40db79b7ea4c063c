"""Test streams across multiple files and runs, with a crash between batch write and commit."""

import re

import numpy as np
import pytest

from starweave.models.factors import build_static_model
from starweave.operators.joins import shuffle_join, ready_to_join
from starweave.operators.splits import rated_rows
from starweave.sources.releases import get_latest_release, iter_releases
from starweave.sources.tables import create_literal_table
from starweave.streaming import jobs
from starweave.streaming.online import OnlineModel
from starweave.streaming.sinks import UpsertTable, append_once, read_appended
from tests.support import assert_matches_sql, make_input_df, write_table

STREAMED_TABLES = {
    jobs.stream_split_delivery: ["dta_lines", "idx_lines"],
    jobs.stream_running_means: ["ratings"],
    jobs.stream_latest_ratings: ["ratings"],
    jobs.stream_score_requests: ["ratings"],
    jobs.stream_model_rmse: ["predictions"],
}


def run_with_crash_and_restart(
    spark, job, tables, streamed_tables, base_dir, monkeypatch
):
    """Run on two files, crash before the second batch commits, then add a third and restart."""
    data_dir = f"{base_dir}/data"
    out_dir = f"{base_dir}/out"
    original_drain = jobs._drain
    for name, rows in tables.items():
        for part in (rows[0::3], rows[1::3]) if name in streamed_tables else (rows,):
            write_table(data_dir, name, part)

    def drain_until_crash(stream_df, checkpoint_dir, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            assert batch_id < 1, "made-up crash"

        original_drain(stream_df, checkpoint_dir, process_and_crash)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(jobs, "_drain", drain_until_crash)
        job(spark, data_dir, out_dir, files_per_batch=1)
    for name in streamed_tables:
        write_table(data_dir, name, tables[name][2::3])
    return job(spark, data_dir, out_dir, files_per_batch=1)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_restarted_stream_matches_batch_result(
    spark, odd, odd_dir, tmp_path, monkeypatch, job
):
    result_df = run_with_crash_and_restart(
        spark, job, odd, STREAMED_TABLES[job], tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, job, odd_dir)


def test_only_unmatched_lines_remain_pending(spark, odd, odd_dir, tmp_path):
    jobs.stream_split_delivery(spark, odd_dir, str(tmp_path))
    pending_df = get_latest_release(spark, f"{tmp_path}/waiting").load("lines")
    unmatched_line_numbers = (
        dict(odd["dta_lines"]).keys() ^ dict(odd["idx_lines"]).keys()
    )
    assert {row.line_no for row in pending_df.collect()} == unmatched_line_numbers


def test_online_training_processes_each_rating_exactly_once(
    spark, odd, odd_ratings, tmp_path, monkeypatch
):
    result_df = run_with_crash_and_restart(
        spark, jobs.stream_online_training, odd, ["ratings"], tmp_path, monkeypatch
    )
    pdf = result_df.toPandas()
    assert set(pdf.groupby("side").n_ratings.sum()) == {rated_rows(odd_ratings).count()}
    assert np.isfinite(pdf.bias).all() and np.isfinite(np.stack(pdf.factors)).all()
    assert not pdf.duplicated(["side", "entity_id"]).any()


def test_online_updates_reduce_held_out_rmse(spark, planted, tmp_path):
    model = OnlineModel(str(tmp_path), rank=8)
    empty_dfs = (
        make_input_df(spark, name, []) for name in ("user_params", "movie_params")
    )
    model.start_from(build_static_model(*empty_dfs, rank=8, mean=None))
    rmse_history = []
    for batch_id in range(3):
        model.learn(rated_rows(planted).filter(f"row_id % 3 = {batch_id}"), batch_id)
        rmse_history.append(model.snapshot(spark).rmse(rated_rows(planted, [4])))
    assert rmse_history[0] > rmse_history[1] > rmse_history[2]


def test_upserts_survive_compaction_and_replays(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path), "key int, value string", ["key"], compact_every=2
    )
    batches = [
        (0, [(1, "a"), (2, "a")]),
        (1, [(2, "b")]),
        (2, [(3, None)]),
        (1, [(3, "x")]),
        (3, [(1, "d")]),
    ]
    for batch_id, rows in batches:
        table.upsert(create_literal_table(spark, rows, table.schema), batch_id)
    assert sorted(table.read(spark).collect()) == [(1, "d"), (2, "b"), (3, None)]
    assert [r.figures["is_full"] for r in iter_releases(spark, str(tmp_path))] == [
        False,
        True,
        False,
        True,
    ]


def test_read_applies_key_filter_before_aggregation(spark, tmp_path, capsys):
    table = UpsertTable(str(tmp_path), "id bigint, version int", ["id"])
    for batch_id in range(2):
        table.upsert(
            spark.range(100 - batch_id).selectExpr("id", f"{batch_id} version"),
            batch_id,
        )
    filtered_df = table.read(spark, only=spark.range(98, 102))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert max(plan.rindex("Aggregate"), plan.rindex("Exchange hash")) < plan.index(
        "HashJoin"
    )
    assert sorted(filtered_df.collect()) == [(98, 1), (99, 0)]


def test_join_does_not_shuffle_or_sort_prepartitioned_table(spark, odd_ratings, capsys):
    with ready_to_join(odd_ratings, "row_id") as partitioned_df:
        shuffle_join(spark.range(5).toDF("row_id"), partitioned_df, "row_id").explain()
    plan_prefix, cache_scan, _ = capsys.readouterr().out.partition("InMemoryTableScan")
    assert cache_scan and re.findall("Exchange|Sort ", plan_prefix) == [
        "Sort ",
        "Exchange",
    ]


def test_append_once_completes_partial_batch_without_duplicates(spark, tmp_path):
    batch_df = spark.range(6).selectExpr("id", "int(id % 2) AS idx")
    append_once(batch_df.filter("idx = 0"), str(tmp_path), 0, partition="idx")
    append_once(batch_df, str(tmp_path), 0, partition="idx")
    stored_df = read_appended(spark, str(tmp_path), "id bigint, idx int")
    assert sorted(stored_df.collect()) == batch_df.collect()

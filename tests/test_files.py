"""Tests for job output files and for reading those formats back from storage."""

import re
from collections import defaultdict

import pytest

from starweave.domain import SPLIT_NAMES
from starweave.plans.exchange import jobs as exchange
from starweave.plans.preparation import end_to_end
from starweave.plans.preparation import jobs as preparation
from starweave.plans.scoring.jobs import score_saved_pmf
from starweave.sources.releases import get_latest_release
from starweave.sources.text_files import read_lines, write_line_files
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_part_file_lines,
    get_published_path,
    write_table,
)

CSV_HEADER = "User Number,Movie Number,Date Number,Rating"


@pytest.fixture(autouse=True)
def many_parts(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.files.maxPartitionBytes": 4000,
        }
    )


def write_text(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line or ''}\n" for line in lines))
    return str(path)


def group_lines_by_file(rows):
    """Group (file..., line_no, line) rows into per-file lists of lines, ordered by line number."""
    lines_by_file = defaultdict(list)
    for *file_key, _, line in sorted(map(tuple, rows), key=lambda row: row[:-1]):
        lines_by_file[tuple(file_key)].append(line)
    return lines_by_file


def read_lines_without_headers(folder, header):
    lines = read_part_file_lines(folder)
    assert lines[0] == header
    return [line for line in lines if line != header]


def test_line_order_is_preserved_across_input_splits_and_part_files(spark, tmp_path):
    lines = [f"line {n * 7919 % 3001}" if n % 50 else "" for n in range(3000)]
    lines_df = read_lines(spark, write_text(tmp_path / "long file.txt", lines))
    assert sorted(lines_df.collect()) == list(enumerate(lines, start=1))
    write_line_files(
        lines_df.selectExpr("*", "'copy' AS file_name"), f"{tmp_path}/out", ["line_no"]
    )
    assert len(list(tmp_path.glob("out/copy/part-*"))) > 1
    assert read_part_file_lines(tmp_path / "out/copy") == lines
    assert sorted(read_lines(spark, f"{tmp_path}/out/copy").collect()) == sorted(
        lines_df.collect()
    )


def test_split_writes_valid_lines_in_order_and_quarantines_invalid_lines(
    spark, odd_dir, tmp_path
):
    rows = sorted(
        preparation.split_rating_files(spark, odd_dir, str(tmp_path)).collect()
    )
    for name in SPLIT_NAMES.values():
        split_rows = [row for row in rows if row.split_name == name]
        triples = [f"{row.user_id} {row.movie_id} {row.rating}" for row in split_rows]
        assert (
            read_part_file_lines(
                get_published_path(spark, tmp_path, f"text/{name}.txt")
            )
            == triples
        )
        records = read_lines_without_headers(
            get_published_path(spark, tmp_path, f"csv/{name}.csv"), CSV_HEADER
        )
        assert records == [",".join(map(str, row[2:])) for row in split_rows]
    quarantine_df = (
        get_latest_release(spark, str(tmp_path))
        .load("quarantine")
        .select("line_no", "reason")
    )
    assert sorted(quarantine_df.collect()) == [
        row[:2] for row in rows if row.user_id is None
    ]


def test_data_and_index_files_are_joined_by_line_number(spark, tmp_path):
    data_path = write_text(
        tmp_path / "data", ["1 2 3 4", "", "5 6 7 0", "8 9 10 2", "1 1 1 1"]
    )
    index_path = write_text(tmp_path / "index", ["1", "2", "5", "x"])
    rows = preparation.split_text_files(
        spark, data_path, index_path, f"{tmp_path}/out"
    ).collect()
    expected_names = ["train", "bad_data", "qual", "bad_index", "unpaired"]
    assert [row.split_name for row in sorted(rows)] == expected_names
    assert read_part_file_lines(
        get_published_path(spark, tmp_path / "out", "text/qual.txt")
    ) == ["5 6 0"]
    assert (
        read_part_file_lines(
            get_published_path(spark, tmp_path / "out", "text/val.txt")
        )
        == []
    )


def test_both_sort_orders_contain_the_same_holdout(spark, odd_dir, tmp_path):
    rows = preparation.recut_probe_holdout(spark, odd_dir, str(tmp_path)).collect()
    sort_keys = {"mu": lambda r: (r[2], r[1], r[0]), "um": lambda r: (r[1], r[2], r[0])}
    for name in preparation.HOLDOUT_SETS:
        for order, key in sort_keys.items():
            set_rows = sorted((row for row in rows if row.set_name == name), key=key)
            triples = [
                f"{row.user_id} {row.movie_id} {row.rating or 0}" for row in set_rows
            ]
            assert (
                read_part_file_lines(
                    get_published_path(spark, tmp_path, f"{order}/text/{name}.txt")
                )
                == triples
            )
            csv_path = get_published_path(spark, tmp_path, f"{order}/csv/{name}.csv")
            assert len(read_lines_without_headers(csv_path, CSV_HEADER)) == len(
                set_rows
            )


def test_rebinning_split_files_is_idempotent(spark, odd, odd_dir, tmp_path):
    def read_published_csvs():
        files = get_published_path(spark, tmp_path, "csv").glob("*.csv")
        return {
            file.name: read_lines_without_headers(file, f"{CSV_HEADER},bin")
            for file in files
        }

    preparation.add_time_bins(spark, odd_dir, str(tmp_path))
    first_release = get_published_path(spark, tmp_path)
    first_contents = read_published_csvs()
    preparation.rebin_split_files(spark, str(tmp_path))
    assert (
        get_published_path(spark, tmp_path) != first_release
        and read_published_csvs() == first_contents
    )
    assert sum(map(len, first_contents.values())) == len(odd["ratings"])


def test_compact_store_preserves_all_values(spark, odd, odd_dir, tmp_path):
    preparation.compact_rating_store(spark, odd_dir, str(tmp_path))
    stored_df = get_latest_release(spark, str(tmp_path)).load("ratings")
    assert dict(stored_df.dtypes)["rating"] == "tinyint"
    assert_same_rows(stored_df.collect(), odd["ratings"])


def test_csv_folder_load_matches_table_load(spark, odd, odd_dir, tmp_path):
    for (name,), lines in group_lines_by_file(odd["csv_lines"]).items():
        write_text(tmp_path / "in put" / name, lines)
    folder_df = exchange.load_csv_folder(spark, f"{tmp_path}/in put", f"{tmp_path}/out")
    table_df = exchange.load_rating_csv(spark, odd_dir)
    assert_same_rows(
        folder_df.drop("line_no").collect(), table_df.drop("line_no").collect()
    )
    quarantine_df = get_latest_release(spark, f"{tmp_path}/out").load("quarantine")
    assert dict(quarantine_df.groupBy("reason").count().collect()) == {
        "too_few": 3,
        "too_many": 1,
        "bad_number": 8,
        "duplicate_column": 2,
        "missing_column": 2,
    }


def test_triple_folders_are_loaded_from_storage_and_validated(
    spark, odd, odd_dir, tmp_path
):
    for (folder, name), lines in group_lines_by_file(odd["triple_lines"]).items():
        write_text(tmp_path / "in" / folder / name, lines)
    loaded_df = exchange.load_stored_triples(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_matches_sql(loaded_df, exchange.load_triple_folders, odd_dir)
    release = get_latest_release(spark, f"{tmp_path}/out")
    assert sorted(release.load("problems").select("folder", "problem").collect()) == [
        ("absent_file", "missing_file"),
        ("absent_file", "wrong_count"),
        ("bad_size", "no_usable_meta"),
        ("bad_train", "no_usable_meta"),
        ("no_meta", "no_usable_meta"),
        ("same_file", "wrong_count"),
        ("same_file", "wrong_count"),
    ]
    reasons = {row.reason for row in release.load("quarantine").collect()}
    assert reasons == {"malformed", "outside_matrix"}


def test_triple_folder_export_round_trip(spark, sample_dir, tmp_path):
    exchange.export_triple_folder(spark, sample_dir, f"{tmp_path}/export")
    export_dir = str(get_published_path(spark, tmp_path / "export"))
    loaded_df = exchange.load_stored_triples(spark, export_dir, f"{tmp_path}/load")
    rated_df = spark.read.parquet(f"{sample_dir}/ratings.parquet").filter(
        "rating BETWEEN 1 AND 5"
    )
    expected_df = rated_df.selectExpr(
        "IF(idx = 4, 'test', 'train')", "user_id", "movie_id", "rating"
    )
    actual_df = loaded_df.selectExpr("dataset", "user_id", "movie_id", "int(rating)")
    assert_same_rows(actual_df.collect(), expected_df.collect())
    assert get_latest_release(spark, f"{tmp_path}/load").figures == {
        "problems": 0,
        "rejected_lines": 0,
    }


@pytest.mark.parametrize(
    "job",
    [
        exchange.export_triple_folder,
        exchange.export_matrix_market,
        exchange.export_matrix_market_time,
    ],
)
def test_exported_files_match_returned_lines(spark, odd_dir, tmp_path, job):
    for (name,), lines in group_lines_by_file(
        job(spark, odd_dir, str(tmp_path)).collect()
    ).items():
        assert (
            read_part_file_lines(get_published_path(spark, tmp_path, f"files/{name}"))
            == lines
        )


def test_colon_export_has_one_rating_per_line(spark, odd_dir, tmp_path):
    lines = group_lines_by_file(
        exchange.export_colon_ratings(spark, odd_dir, str(tmp_path)).collect()
    )[()]
    assert (
        read_part_file_lines(get_published_path(spark, tmp_path, "files/train.dat"))
        == lines
    )


def test_engine_predictions_are_imported_from_text_file(spark, odd, odd_dir, tmp_path):
    path = write_text(tmp_path / "output.mtx", group_lines_by_file(odd["mm_lines"])[()])
    result_df = exchange.import_engine_predictions(
        spark, odd_dir, f"{tmp_path}/out", path
    )
    assert_matches_sql(result_df, exchange.import_engine_predictions, odd_dir)
    for (name,), predictions in group_lines_by_file(result_df.collect()).items():
        lines = read_part_file_lines(
            get_published_path(spark, tmp_path / "out", f"files/{name}.pred")
        )
        assert [None if line == "nan" else float(line) for line in lines] == predictions


def test_saved_model_scores_are_written_in_source_order(spark, odd_dir, tmp_path):
    rows = sorted(
        score_saved_pmf(spark, odd_dir, str(tmp_path)).filter("idx = 4").collect()
    )
    (file,) = get_published_path(spark, tmp_path, "files").glob("*_probe_*.pred")
    assert read_part_file_lines(file) == [f"{row.pred + 0.0:.6f}" for row in rows]
    assert get_latest_release(spark, str(tmp_path)).figures["probe_rmse"] > 0


def test_interrupted_submission_pipeline_resumes_after_last_completed_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    job = end_to_end.raw_files_to_submission
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "rmse_figures", raise_interrupted)
        job(spark, odd_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        get_latest_release(spark, f"{tmp_path}/submission")

    monkeypatch.setattr(end_to_end, "pair_lines", raise_interrupted)
    monkeypatch.setattr(end_to_end, "fit_means", raise_interrupted)
    result_df = job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(result_df, job, odd_dir)
    (file,) = get_published_path(spark, tmp_path / "submission", "files").glob(
        "mu_means_qual_*"
    )
    predictions = group_lines_by_file(
        result_df.filter("idx = 5").select("seq_no", "pred").collect()
    )[()]
    assert read_part_file_lines(file) == [f"{value:.3f}" for value in predictions]

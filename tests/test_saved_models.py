"""Workflows that train, save, reload and then score."""

from dataclasses import replace

import numpy as np
import pytest

from starweave.models import presets
from starweave.operators.splits import dated_rows
from starweave.plans.training.jobs import EXPERIMENTS, recut_to_submission
from starweave.sources.releases import get_latest_release
from tests.support import (
    read_part_file_lines,
    make_input_df,
    get_published_path,
    write_table,
)

# (user, movie, day) for each well-formed input line; the last two days are out of range.
REQUESTS = [
    (2, 3, 100),
    (1, 3, 2243),
    (2, 1, 7),
    (10**17, 10**17, 5),
    (1, 2, 0),
    (1, 1, 10**17),
]


def write_delivery(data_dir):
    lines = [
        *(f"{user} {movie} {day} 9" for user, movie, day in REQUESTS),
        "1 1 1",
        None,
    ]
    write_table(data_dir, "dta_lines", list(enumerate(lines)))


def predictions_before_saving(spark, model_name, model):
    rows = [
        (row_id, *pair, min(day, 9999), 0, 5)
        for row_id, (*pair, day) in enumerate(REQUESTS)
    ]
    predictions = model.predict(make_input_df(spark, "ratings", rows)).collect()
    return [
        (model_name, row.row_id, *REQUESTS[row.row_id], row.pred) for row in predictions
    ]


def test_final_submission_trains_on_all_ratings_except_probe_holdout(
    spark, odd_dir, odd_ratings, tmp_path
):
    result_pdf = recut_to_submission(spark, odd_dir, str(tmp_path), epochs=2).toPandas()
    held_out_ids = result_pdf[result_pdf.set_name == "real_probe"].row_id.tolist()
    assert len(held_out_ids) == odd_ratings.filter("idx = 4").count() // 10 > 0

    train_df = dated_rows(odd_ratings, [1, 2, 3, 4]).filter(
        ~odd_ratings.row_id.isin(held_out_ids)
    )
    model = replace(presets.TIME_SVDPP, epochs=2).fit(train_df)
    expected_pdf = model.predict(odd_ratings.filter("idx IN (4, 5)")).toPandas()
    np.testing.assert_allclose(
        *(pdf.sort_values("row_id").pred for pdf in (result_pdf, expected_pdf))
    )

    for name, split_pdf in result_pdf.sort_values(
        ["user_id", "movie_id", "row_id"]
    ).groupby("set_name"):
        assert split_pdf.seq_no.tolist() == list(range(1, len(split_pdf) + 1))
        files = get_published_path(spark, tmp_path, "files").glob(
            f"um_time_svdpp_{name}_*.pred"
        )
        expected = (
            [] if name == "real_train" else [[f"{pred:.3f}" for pred in split_pdf.pred]]
        )
        assert [read_part_file_lines(file) for file in files] == expected
    history = get_latest_release(spark, str(tmp_path)).figures["history"]
    assert [record["held_out_rmse"] > 0 for record in history] == [True, True]

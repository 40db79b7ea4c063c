"""Keyless prediction files: one value per line, matched to the ratings of a split by position."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from starweave.domain import ROW_ORDERS
from starweave.functions.ratings import split_name
from starweave.functions.text import format_fixed_point
from starweave.sources.text_files import read_named_lines, write_line_files

SUBMISSION_DECIMALS = 3
TIMESTAMP_FORMAT = "%b%d%H%M%S"
FILE_ORDERS = {**ROW_ORDERS, "source": ("row_id",)}


def current_timestamp_label() -> str:
    """Return the current UTC timestamp formatted for file names, e.g. `May25143005`."""
    return datetime.now(UTC).strftime(TIMESTAMP_FORMAT)


def prediction_file_name(row_order: str, model_name: Column, label: str) -> Column:
    """Build the file name `<row order>_<model>_<set>_<label>.pred`. Requires an `idx` column."""
    return concat_ws(
        "_", lit(row_order), model_name, split_name(), lit(f"{label}.pred")
    )


def write_prediction_files(
    scored: DataFrame,
    out_dir: str,
    model_name: str,
    row_order: str,
    *,
    decimals: int = SUBMISSION_DECIMALS,
    in_order: bool = False,
) -> None:
    """Write the `pred` column to one file per split, sorted by one of `FILE_ORDERS`.

    Missing predictions are written as `nan` so that later lines stay aligned.
    """
    lines = scored.select(
        prediction_file_name(
            row_order, lit(model_name), current_timestamp_label()
        ).alias("file_name"),
        format_fixed_point("pred", decimals).alias("line"),
        *FILE_ORDERS[row_order],
    )
    write_line_files(lines, out_dir, FILE_ORDERS[row_order], in_order=in_order)


def read_prediction_files(
    spark: SparkSession, paths: Mapping[tuple[str, int], str]
) -> DataFrame:
    """Read files keyed by (model name, split index) into (`model_name`, `idx`, `line_no`, `line`)."""
    paths_by_name = {
        f"{idx}/{model_name}": path for (model_name, idx), path in paths.items()
    }
    return read_named_lines(spark, paths_by_name).selectExpr(
        "split(file_name, '/', 2)[1] AS model_name",
        "int(split(file_name, '/', 2)[0]) AS idx",
        "line_no",
        "line",
    )

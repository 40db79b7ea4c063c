"""Text file readers and writers that preserve line order.

Each logical file, regardless of size, is written as a directory of part files. Concatenating them
by part number reconstructs the file. The readers accept both these directories and plain files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from starweave.operators.ordering import with_presorted_row_numbers
from starweave.sources import storage

_PART_FILE = r"/part-([0-9]+)[^/]*\z"
_PARTITION_PREFIX = "file_name="


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as (`line_no`, `line`), with 1-based line numbers."""
    return read_named_lines(spark, {"file": path}).drop("file_name")


def read_named_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read the text files in a name-to-path mapping as (`file_name`, `line_no`, `line`)."""
    file_dfs = (
        _with_input_split(spark.read.text(path), lit(name))
        for name, path in paths.items()
    )
    return _add_line_numbers(reduce(DataFrame.union, file_dfs))


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read `folder` recursively as (`file_name`, `line_no`, `line`), using relative file paths."""
    text_df = spark.read.option("recursiveFileLookup", True).text(folder)
    # File paths are URIs, so a plus sign is literal and must not be decoded as a space.
    encoded_path = regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    relative_path = substr(
        path, lit(len(storage.absolute_path(spark, folder).rstrip("/")) + 2)
    )
    # Each CSV part file has its own header, so it is treated as a separate file.
    logical_path = regexp_replace(relative_path, _PART_FILE, "")
    file_name = when(relative_path.endswith(".csv"), relative_path).otherwise(
        logical_path
    )
    return _add_line_numbers(_with_input_split(text_df, file_name))


def write_line_files(
    lines_df: DataFrame,
    folder: str,
    order_by: Sequence[str],
    *,
    in_order: bool = False,
    expected: Iterable[str] = (),
) -> None:
    """Write the `line` column to one file per `file_name` in `folder`, sorted by `order_by`.

    `in_order` skips the shuffle; the caller must guarantee that each file's lines are already
    ordered across partitions. Files listed in `expected` are created even if they have no lines.
    """
    _partition_by_file_name(lines_df, ["line"], order_by, in_order).text(folder)
    _rename_part_files(lines_df.sparkSession, folder, expected)


def write_csv_files(
    df: DataFrame,
    folder: str,
    columns: Sequence[Column],
    order_by: Sequence[str] = (),
    *,
    expected: Iterable[str] = (),
) -> None:
    """Write `columns` to one CSV file per `file_name`, with headers and without repartitioning."""
    _partition_by_file_name(df, columns, order_by, in_order=True).csv(
        folder, header=True
    )
    _rename_part_files(df.sparkSession, folder, expected)


def _with_input_split(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Tag each line with its source part file and the byte offset of its input split."""
    return text_df.select(
        file_name.alias("file_name"),
        regexp_extract("_metadata.file_path", _PART_FILE, 1)
        .try_cast("bigint")
        .alias("part_no"),
        col("_metadata.file_name").alias("part_name"),
        col("_metadata.file_block_start").alias("start"),
        col("value").alias("line"),
    ).fillna(0, "part_no")


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    numbered_df = with_presorted_row_numbers(
        lines_df, ["file_name"], ["part_no", "part_name", "start"], "line_no"
    )
    return numbered_df.select("file_name", "line_no", "line")


def _partition_by_file_name(
    df: DataFrame,
    columns: Sequence[Column | str],
    order_by: Sequence[str],
    in_order: bool,
) -> DataFrameWriter:
    partitioned_df = df if in_order else df.repartitionByRange("file_name", *order_by)
    sorted_df = partitioned_df.sortWithinPartitions("file_name", *order_by)
    return sorted_df.select(*columns, "file_name").write.partitionBy("file_name")


def _rename_part_files(
    spark: SparkSession, folder: str, expected: Iterable[str]
) -> None:
    for entry in storage.list_names(spark, folder):
        if entry.startswith(_PARTITION_PREFIX):
            file_name = entry.removeprefix(_PARTITION_PREFIX)
            storage.rename(spark, f"{folder}/{entry}", f"{folder}/{file_name}")
    for file_name in expected:
        storage.make_folder(spark, f"{folder}/{file_name}")

"""Read, validate and write rating CSV files with a header row.

External files vary in column order and contain extra columns, so each is parsed using its own
header, with strict integer parsing and no quoting support.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    size,
    split,
    transform,
    when,
)

from starweave.domain import CSV_BIN_TITLE, CSV_TITLES
from starweave.functions.text import parse_strict_integer, trim_blanks
from starweave.operators.joins import skew_safe_join
from starweave.sources.text_files import write_csv_files

LINE_STATUSES = ("too_few", "too_many", "bad_number", "good")


def read_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number, status, column count and required column indexes."""
    header_fields = transform(
        _split_fields(min_by("line", "line_no")), lambda field: trim_blanks(field)
    )
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"), header_fields.alias("titles")
    )
    occurrences = [
        size("titles") - size(array_remove("titles", csv_name))
        for csv_name in CSV_TITLES.values()
    ]
    status = (
        when(greatest(*occurrences) > 1, "duplicate")
        .when(least(*occurrences) == 0, "missing")
        .otherwise("ok")
    )
    return headers.select(
        "file_name",
        "header_line",
        status.alias("header_status"),
        size("titles").alias("width"),
        *(
            (array_position("titles", csv_name) - 1).cast("int").alias(f"{name}_at")
            for name, csv_name in CSV_TITLES.items()
        ),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each (`file_name`, `line_no`, `line`) row against its file's header.

    Adds `is_header`, the file's `header_status`, the four parsed integer columns and `line_status`,
    which is one of `LINE_STATUSES` for data lines under a valid header and null otherwise.
    """
    parsed_cols = {
        name: parse_strict_integer(trim_blanks(get("fields", col(f"{name}_at"))))
        for name in CSV_TITLES
    }
    line_status = (
        when(col("is_header") | (col("header_status") != "ok"), lit(None))
        .when(size("fields") < col("width"), "too_few")
        .when(size("fields") > col("width"), "too_many")
        .when(greatest(*map(isnull, CSV_TITLES)), "bad_number")
        .otherwise("good")
    )
    return (
        skew_safe_join(lines, read_headers(lines), "file_name", spread_by="line_no")
        .withColumn("is_header", col("line_no") == col("header_line"))
        .withColumn("fields", _split_fields(col("line")))
        .withColumns(parsed_cols)
        .select(
            *lines.columns,
            "is_header",
            "header_status",
            line_status.alias("line_status"),
            *CSV_TITLES,
        )
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid ratings from the output of `validate_lines`."""
    return validated_df.filter("line_status = 'good'").select(
        "file_name", "line_no", *CSV_TITLES
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return invalid lines and the header line of each rejected file, with a rejection `reason`."""
    is_invalid_header = col("is_header") & (col("header_status") != "ok")
    reason = coalesce("line_status", concat("header_status", lit("_column")))
    return validated_df.filter(
        is_invalid_header | (col("line_status") != "good")
    ).select("file_name", "line_no", reason.alias("reason"), "line")


def audit_files(validated_df: DataFrame) -> DataFrame:
    """Summarise each file: header status, line counts by status and first invalid line number."""
    has_valid_header = col("header_status") == "ok"
    return validated_df.groupBy("file_name", "header_status").agg(
        (count("*") - 1).alias("n_lines"),
        *(
            when(has_valid_header, count_if(col("line_status") == status)).alias(
                f"n_{status}"
            )
            for status in LINE_STATUSES
        ),
        F.min(when(col("line_status") != "good", col("line_no"))).alias(
            "first_bad_line"
        ),
    )


def write_rating_csv(
    df: DataFrame,
    out_dir: str,
    set_name: Column,
    order_by: Sequence[str] = (),
    *,
    expected: Iterable[str] = (),
) -> None:
    """Write one `<set>.csv` file per set, including a `bin` column if `df` has `time_bin`."""
    csv_names = {**CSV_TITLES, "time_bin": CSV_BIN_TITLE}
    output_cols = [
        col(name).alias(csv_name)
        for name, csv_name in csv_names.items()
        if name in df.columns
    ]
    output_df = df.withColumn("file_name", concat(set_name, lit(".csv")))
    write_csv_files(
        output_df,
        out_dir,
        output_cols,
        order_by,
        expected=[f"{s}.csv" for s in expected],
    )


def read_rating_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ratings written by `write_rating_csv`, dropping the time bin.

    Adds `set_name` and a `position` sort key that restores the write order within each set.
    """
    schema = (
        "user_id bigint, movie_id bigint, day_no bigint, rating bigint, time_bin int"
    )
    df = spark.read.csv(input_dir, schema, header=True, recursiveFileLookup=True)
    set_name, part_no = (
        regexp_extract(
            "_metadata.file_path", r"([^/]+)\.csv/part-([0-9]+)[^/]*\z", group
        )
        for group in (1, 2)
    )
    position = array(
        part_no.cast("bigint"),
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return df.select(
        set_name.alias("set_name"), position.alias("position"), *CSV_TITLES
    )


def _split_fields(line: Column) -> Column:
    return split(coalesce(line, lit("")), ",")

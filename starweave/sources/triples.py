"""Readers and writers for the matrix factorisation trainer's data folders.

Each folder contains a `meta` file with the lines `rows columns`, `count train_file` and optionally
`count test_file`. The referenced files contain lines of the form `user movie rating [weight]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    regexp_extract,
    split,
    substring_index,
    when,
)

from starweave.domain import LEARNING_SPLITS, PROBE
from starweave.functions.ratings import in_splits, is_rated
from starweave.functions.text import DECIMAL, INTEGER, has_fields
from starweave.operators.joins import skew_safe_join
from starweave.operators.ordering import with_line_numbers
from starweave.sources.sectioned import FileLayout, build_file_lines
from starweave.sources.text_files import read_folder_lines, write_line_files

META = "meta"
TRIPLE = ("user_id", "movie_id", "rating")
_FILE_KEYS = ["folder", "file_name"]


def read_triple_lines(spark: SparkSession, root_dir: str) -> DataFrame:
    """Read all data folders under `root_dir` as (`folder`, `file_name`, `line_no`, `line`)."""
    return read_folder_lines(spark, root_dir).select(
        regexp_extract("file_name", r"\A(.*)/", 1).alias("folder"),
        substring_index("file_name", "/", -1).alias("file_name"),
        "line_no",
        "line",
    )


def parse_declared_datasets(lines_df: DataFrame) -> DataFrame:
    """Parse valid `meta` lines into each dataset's `file_name`, `n_declared` and matrix shape."""

    def extract_fields(line_no: int, *patterns: str) -> Column:
        is_valid = (col("line_no") == line_no) & has_fields("line", *patterns)
        return split(F.max(when(is_valid, col("line"))), " ")

    meta_df = (
        lines_df.filter((col("file_name") == META) & col("line_no").between(1, 3))
        .groupBy("folder")
        .agg(
            extract_fields(1, INTEGER, INTEGER).alias("size"),
            extract_fields(2, INTEGER, "[^ ]+").alias("train"),
            extract_fields(3, INTEGER, "[^ ]+").alias("test"),
        )
    )
    return (
        meta_df.selectExpr(
            "*", "stack(2, 'train', train, 'test', test) AS (dataset, entry)"
        )
        .filter("size IS NOT NULL AND entry IS NOT NULL")
        .selectExpr(
            "folder",
            "dataset",
            "entry[1] AS file_name",
            "bigint(entry[0]) AS n_declared",
            "bigint(size[0]) AS n_users",
            "bigint(size[1]) AS n_movies",
        )
    )


def parse_triple_lines(lines_df: DataFrame) -> DataFrame:
    """Add parsed `user_id`, `movie_id`, `rating` (null if malformed) and `weight` (default 1)."""
    is_well_formed = has_fields("line", INTEGER, INTEGER, f"{DECIMAL}(?: {DECIMAL})?")
    return lines_df.withColumn(
        "fields", when(is_well_formed, split("line", " "))
    ).selectExpr(
        "* EXCEPT (fields)",
        "bigint(fields[0]) AS user_id",
        "bigint(fields[1]) AS movie_id",
        "double(fields[2]) AS rating",
        "coalesce(double(get(fields, 3)), 1D) AS weight",
    )


def parse_triples(lines_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Parse and validate each dataset up to its declared line count.

    Invalid rows carry a rejection `reason` and the raw `line`; both are null for valid rows.
    """
    joined_df = skew_safe_join(
        with_line_numbers(lines_df, _FILE_KEYS),
        datasets_df,
        _FILE_KEYS,
        "inner",
        spread_by="line_no",
    )
    parsed_df = parse_triple_lines(joined_df.filter("seq_no <= n_declared"))
    in_bounds = expr(
        "user_id BETWEEN 1 AND n_users AND movie_id BETWEEN 1 AND n_movies"
    )
    reason = when(isnull("user_id"), "malformed").when(~in_bounds, "outside_matrix")
    return parsed_df.withColumn("reason", reason).selectExpr(
        "folder",
        "dataset",
        "file_name",
        "line_no",
        *TRIPLE,
        "weight",
        "reason",
        "IF(reason IS NULL, NULL, line) AS line",
    )


def find_folder_problems(lines_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Report folders without a valid `meta` file, missing data files and line count mismatches."""
    line_counts_df = lines_df.groupBy(_FILE_KEYS).agg(count("*").alias("n_lines"))
    meta_problems_df = (
        line_counts_df.select("folder")
        .distinct()
        .join(datasets_df.filter("dataset = 'train'"), "folder", "left_anti")
        .select(
            "folder",
            lit(META).alias("file_name"),
            lit("no_usable_meta").alias("problem"),
        )
    )
    problem = when(isnull("n_lines"), "missing_file").when(
        col("n_lines") != col("n_declared"), "wrong_count"
    )
    file_problems_df = (
        datasets_df.join(line_counts_df, _FILE_KEYS, "left")
        .select(
            *_FILE_KEYS, problem.alias("problem"), "dataset", "n_declared", "n_lines"
        )
        .filter("problem IS NOT NULL")
    )
    return file_problems_df.unionByName(meta_problems_df, allowMissingColumns=True)


def build_triple_folder_lines(
    ratings_df: DataFrame, train_file: str, probe_file: str
) -> DataFrame:
    """Build a data folder's lines, using the learning splits for training and probe for testing."""
    section = when(
        is_rated(), when(in_splits(LEARNING_SPLITS), 0).when(in_splits([PROBE]), 1)
    )
    sectioned_df = ratings_df.withColumn("section", section)
    n_users, n_movies, n_train, n_probe = sectioned_df.selectExpr(
        "coalesce(max(user_id), 0)",
        "coalesce(max(movie_id), 0)",
        "count_if(section = 0)",
        "count_if(section = 1)",
    ).first()
    meta_lines = [
        f"{n_users} {n_movies}",
        f"{n_train} {train_file}",
        f"{n_probe} {probe_file}",
    ]
    layouts = {
        META: FileLayout(meta_lines, {}),
        train_file: FileLayout([], {0: n_train}),
        probe_file: FileLayout([], {1: n_probe}),
    }
    return build_file_lines(sectioned_df, layouts, TRIPLE)


def write_triple_files(
    df: DataFrame,
    folder: str,
    set_name: Column,
    order_by: Sequence[str],
    *,
    expected: Iterable[str] = (),
) -> None:
    """Write triples to one headerless `<set>.txt` file per set. Null ratings are written as 0.

    `df` must be range-partitioned by `order_by`.
    """
    lines_df = df.fillna(0, "rating").withColumns(
        {"file_name": concat(set_name, lit(".txt")), "line": concat_ws(" ", *TRIPLE)}
    )
    write_line_files(
        lines_df,
        folder,
        order_by,
        in_order=True,
        expected=[f"{name}.txt" for name in expected],
    )

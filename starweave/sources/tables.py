"""Schemas and readers for the input tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "ratings": "row_id bigint, user_id bigint, movie_id bigint, day_no int, rating int, idx int",
    "dta_lines": "line_no bigint, line string",
    "idx_lines": "line_no bigint, line string",
    "csv_lines": "file_name string, line_no bigint, line string",
    "triple_lines": "folder string, file_name string, line_no bigint, line string",
    "pred_lines": "model_name string, idx int, line_no bigint, line string",
    "mm_lines": "line_no bigint, line string",
    "predictions": "row_id bigint, model_name string, pred double",
    "user_params": """
        user_id bigint, bias double, drift double,
        day_biases array<struct<day_no: int, bias: double>>,
        factors array<double>, factor_drift array<double>, pmf_factors array<double>""",
    "movie_params": """
        movie_id bigint, bias double, bin_biases array<double>,
        factors array<double>, implicit_factors array<double>, pmf_factors array<double>""",
    "visible_vectors": "vec_id bigint, held_out boolean, pixels array<float>",
    "rbm_weights": "visible_no bigint, hidden_no bigint, weight double",
}

# Dimensions of the saved models in `user_params`, `movie_params` and `rbm_weights`.
SAVED_RANK = 8
SAVED_PMF_RANK = 10
N_PIXELS = 64
SAVED_HIDDEN_UNITS = 16


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream that picks up new Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob; a glob also matches single-file tables.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{table_name}.parquet}}")


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as file headers or fitted weights."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

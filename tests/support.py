"""Helpers for building inputs and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starweave.plans import read_reference_sql
from starweave.sources.releases import get_latest_release
from starweave.sources.tables import SCHEMAS, create_literal_table


@contextmanager
def changed_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from tuples using the schema of the given input table."""
    return create_literal_table(spark, rows, SCHEMAS[table_name])


def write_table(data_dir, table_name, rows):
    """Append tuples to an input table as a single Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df, job, data_dir):
    """Assert that the result matches the job's reference SQL, run in DuckDB on the same tables."""
    assert_matches_statement(result_df, read_reference_sql(job), data_dir)


def assert_matches_statement(result_df, statement, data_dir):
    """Assert that the result matches a SQL statement run in DuckDB on the tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    expected = pa.table(connection.sql(statement))
    assert result_df.columns == expected.column_names
    assert_same_rows(
        result_df.collect(), (row.values() for row in expected.to_pylist())
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_published_path(spark, out_dir, name=""):
    """Return the path of an output in the latest release."""
    return Path(get_latest_release(spark, str(out_dir)).path(name))


def read_part_file_lines(directory):
    """Read the lines of all part files in a directory, in filename order."""
    assert Path(directory).is_dir()
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def _row_sort_key(row):
    return repr([value for value in row if isinstance(value, int | str)])


def _is_close(left, right, tolerance):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right

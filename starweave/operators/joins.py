"""Join helpers, mainly for joining a large fact table to a lookup table with few rows per key.

One movie or user may account for a third of all ratings, and lookup tables grow with the data. The
lookup table's size is therefore estimated first: a small one is broadcast, and a large one is
joined with hot keys salted across several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
)

from starweave.functions.draws import random_bucket
from starweave.settings import BROADCAST_BYTES, ROWS_PER_SALT
from starweave.sources.storage import materialize

# Only the most frequent keys are salted; any others hold too small a share of the rows to matter.
MAX_SALTED_KEYS = 100_000
_ROW_OVERHEAD_BYTES = 32


def skew_safe_join(
    facts_df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str = "row_id",
    stored: bool = False,
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Join `table` to `facts_df` (`left` or `inner`), broadcasting or salting to avoid skew.

    Salts come from `spread_by`, a column of `facts_df` that varies within a join key. `table` is
    materialized before its size is estimated, unless `stored` marks it as cheap to read twice.
    Pass `fact_keys` to detect hot keys from a cheaper source of the same keys as `facts_df`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table = table if stored else materialize(table)
    if fits_broadcast(table):
        return facts_df.join(broadcast(table), keys, how)
    return salted_join(facts_df, table, keys, how, spread_by, fact_keys)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data and have no skewed join keys.

    Without the hint, Spark would broadcast a side whose compressed files merely look small.
    """
    return left.join(right.hint("merge"), on if isinstance(on, str) else list(on), how)


@contextmanager
def ready_to_join(table: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Cache `table` partitioned and sorted by `keys`, so `shuffle_join` won't shuffle or sort it."""
    n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_df = (
        table.repartition(n_partitions, *keys).sortWithinPartitions(*keys).persist()
    )
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def fits_broadcast(table: DataFrame) -> bool:
    """Measure the table and tell whether it stays within `spark.starweave.broadcastBytes`."""
    row_size_sql = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, table.schema)]
    )
    size_bytes = table.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]
    return size_bytes <= BROADCAST_BYTES.get(table.sparkSession)


def _field_size_sql(column: StructField) -> str:
    """Return a SQL expression for an upper bound on the size of one value, in bytes."""
    data_type = column.dataType
    if isinstance(data_type, NumericType | BooleanType):
        return "8"
    if isinstance(data_type, StringType):
        return f"16 + coalesce(octet_length(`{column.name}`), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 9L * coalesce(array_size(`{column.name}`), 0)"
    raise TypeError(
        f"cannot measure column {column.name} of type {data_type.simpleString()}"
    )


def find_hot_keys(facts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return a small table of the keys with too many rows for one task and their `_salts` count."""
    rows_per_salt = ROWS_PER_SALT.get(facts_df.sparkSession)
    return (
        facts_df.groupBy(keys)
        .agg(ceil(count("*") / rows_per_salt).cast("int").alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )


def salted_join(
    facts_df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    spread_by: str,
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Join a `table` that is known to be large, salting hot keys. See `skew_safe_join`."""
    hot_keys_df = materialize(
        find_hot_keys(facts_df if fact_keys is None else fact_keys, keys)
    )
    n_salts = coalesce("_salts", lit(1))
    # A row with a null join key matches nothing, so it can go to any partition.
    has_key = expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    salt = when(has_key, random_bucket(n_salts, 0, spread_by)).otherwise(
        F.hash(spread_by)
    )
    salted_df = facts_df.join(broadcast(hot_keys_df), keys, "left").select(
        *facts_df.columns, salt.alias("_salt")
    )
    replicated_df = table.join(broadcast(hot_keys_df), keys, "left").select(
        *table.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )

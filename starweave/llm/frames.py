"""DataFrame utilities shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    inline,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from starweave.operators.joins import shuffle_join
from starweave.sources.storage import ScratchDir

# Salting spreads the rows of one group across at most this many tasks.
SALT_BUCKETS = 256

# Maximum size of the `split_by_bitmap` bitmap in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 1 << 19

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", prefer: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `prefer` value per key."""
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    row_struct = struct("*")
    preferred_row = max_by(row_struct, struct(prefer, to_json(row_struct)))
    return rows.groupBy(key).agg(preferred_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Return (`doc_id`, `text`) with one row per document and no nulls."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), text.alias("text"))
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def literal_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame whose records are embedded in the query plan as a literal."""
    parsed = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: str = "true",
    **aggs: Column,
) -> DataFrame:
    """Add the group aggregates `aggs` to every row, keeping only groups that satisfy `having`.

    Unlike a window, this does not require a group to fit in one partition. Groups are partially
    aggregated, and the results are replicated to each salt (a hash of `spread_by`) and joined back.
    """
    salted = rows.withColumn("salt", pmod(F.hash(spread_by), lit(SALT_BUCKETS)))
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    replicated_totals = (
        salted.groupBy(*keys)
        .agg(collect_set("salt").alias("salt"), *agg_exprs)
        .filter(having)
        .withColumn("salt", explode("salt"))
    )
    return shuffle_join(salted, replicated_totals, [*keys, "salt"]).drop("salt")


def split_by_bitmap(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in `lookup` and those whose key definitely is not.

    `rows` is not shuffled; only a fixed-size bitmap is broadcast. The false positive rate grows
    with the number of lookup keys. Rows with the same key always end up on the same side.
    """
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    key_hash = xxhash64(col(key).cast("long"))
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    probed = rows.join(broadcast(bitmap), word_index == col(word_col), "left")
    is_hit = coalesce(col(bits_col), lit(0)).bitwiseAND(mask) != 0
    return probed.filter(is_hit).drop(word_col, bits_col), probed.filter(~is_hit).drop(
        word_col, bits_col
    )


def prefiltered_join(
    lookup: DataFrame, source: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Join a wide `source` to a selective, materialized `lookup`, shuffling only likely matches."""
    candidates, _ = split_by_bitmap(source, lookup, key)
    return shuffle_join(lookup, candidates, key)


def prefiltered_left_join(
    rows: DataFrame, lookup: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Left-join a materialized `lookup` that matches few `rows`; most others skip the shuffle."""
    candidates, unmatched = split_by_bitmap(rows, lookup, key)
    return unmatched.unionByName(
        shuffle_join(candidates, lookup, key, "left"), allowMissingColumns=True
    )


def prefiltered_anti_join(
    rows: DataFrame, excluded: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Anti-join `rows` against the materialized `excluded` table; most rows skip the shuffle."""
    candidates, unmatched = split_by_bitmap(rows, excluded, key)
    return unmatched.unionByName(
        shuffle_join(candidates, excluded.select(key), key, "left_anti")
    )


class Workspace:
    """Keeps intermediate tables in shared storage so they survive executor loss."""

    def __init__(self, scratch: ScratchDir):
        self._scratch = scratch

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as compressed Parquet and return a DataFrame that reads it back."""
        path = self._scratch.new_path()
        rows.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace whose tables are deleted on exit, so results must be materialized first.

    While it is open, Spark cleans up each step's shuffle files as soon as its table is written,
    unless the session already sets the shuffle cleanup config.
    """
    with closing(ScratchDir(spark)) as scratch, ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP)
        yield Workspace(scratch)

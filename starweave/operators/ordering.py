"""Row numbers and prefix sums that avoid a window over an entire group.

Files without a join key are matched to ratings by position, and one file can hold most of the data.
Rows are therefore range-partitioned and sorted across the cluster, and the window runs over only
one summary row per partition and group to compute that partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from starweave.operators.joins import fits_broadcast, shuffle_join, skew_safe_join
from starweave.operators.parallel import round_up_to_full_waves
from starweave.settings import MAX_SORT_ROWS
from starweave.sources.storage import materialize


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "seq_no",
    first: int = 1,
    n_rows: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at `first`.

    `group_cols` must be non-null and `order_by` must have no ties. The result is sorted by both.
    Passing the row count as `n_rows` bounds the partition size regardless of the session's shuffle
    partition count, which also bounds the memory of the tasks that sort or write the partitions.
    """
    spark = df.sparkSession
    sort_cols = [*group_cols, *order_by]
    if (n_tasks := n_rows / MAX_SORT_ROWS.get(spark)) > 1:
        sorted_df = df.repartitionByRange(
            round_up_to_full_waves(spark, n_tasks), *sort_cols
        )
        sorted_df = sorted_df.sortWithinPartitions(*sort_cols)
    else:
        sorted_df = df.orderBy(*sort_cols)
    indexed = materialize(
        sorted_df.withColumns(
            {"_run": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    offsets = materialize(_compute_run_offsets(indexed, group_cols, ["_run"]))
    join_keys = [*group_cols, "_run"]
    if fits_broadcast(offsets):
        joined = indexed.join(broadcast(offsets), join_keys, "left")
    else:
        joined = shuffle_join(indexed, offsets, join_keys, "left").orderBy("_row")
    return joined.select(
        *df.columns, (col("_row") + col("_shift") + first).alias(output_col)
    )


def with_presorted_row_numbers(
    df: DataFrame, group_cols: Sequence[str], run_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group without sorting.

    The rows of each run, such as one input split of a text file, must be contiguous and ordered
    within a single partition. `run_cols` defines the order of the runs within a group.
    """
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
    joined = skew_safe_join(
        indexed,
        _compute_run_offsets(indexed, group_cols, run_cols),
        [*group_cols, *run_cols],
        spread_by="_row",
    )
    return joined.select(
        *df.columns, (col("_row") + col("_shift") + 1).alias(output_col)
    )


def with_line_numbers(lines: DataFrame, file_cols: Sequence[str]) -> DataFrame:
    """Add `seq_no`, each line's position in its file by `line_no`, and the file's `n_lines`.

    `line_no` is unique within a file but may have gaps. The sort is skipped if there are none.
    """
    file_stats = materialize(
        lines.groupBy(*file_cols).agg(
            count("*").alias("n_lines"),
            F.min("line_no").alias("_first"),
            F.max("line_no").alias("_last"),
        )
    )
    has_gaps = not file_stats.filter("_first + (n_lines - 1) != _last").isEmpty()
    numbered = with_row_numbers(lines, file_cols, ["line_no"]) if has_gaps else lines
    seq_no = col("seq_no") if has_gaps else col("line_no") - col("_first") + 1
    joined = skew_safe_join(
        numbered, file_stats, file_cols, spread_by="line_no", stored=True
    )
    return joined.select(*lines.columns, seq_no.alias("seq_no"), "n_lines")


def with_dense_ids(df: DataFrame, key_cols: Sequence[str], id_col: str) -> DataFrame:
    """Set `id_col` to the 1-based dense rank of each row by `key_cols`."""
    distinct_keys = df.select(*key_cols).distinct().withColumn("_table", lit(id_col))
    ids = with_row_numbers(distinct_keys, ["_table"], key_cols, "_id").drop("_table")
    return (
        skew_safe_join(df, ids, key_cols, stored=True)
        .withColumn(id_col, col("_id"))
        .drop("_id")
    )


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value_col` over the group's preceding rows, excluding the current row."""
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumn("_run", spark_partition_id())
    )
    run_keys = [*group_cols, "_run"]
    offsets = (
        sorted_df.groupBy(run_keys)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *run_keys,
            _exclusive_prefix_sum("_total", group_cols, ["_run"]).alias("_start"),
        )
    )
    prefix_sum = col("_start") + _exclusive_prefix_sum(value_col, run_keys, order_by)
    return shuffle_join(sorted_df, offsets, run_keys).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `place`.

    Spark pushes the limit below the shuffle only when `n` is under its window group limit
    threshold, so larger limits use `with_row_numbers` instead of a window.
    """
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return df.withColumn("place", rank).filter(col("place") <= n)
    numbered = with_row_numbers(df, group_cols, order_by, "_place").filter(
        col("_place") <= n
    )
    return numbered.withColumn("place", col("_place").cast("int")).drop("_place")


def _compute_run_offsets(
    df: DataFrame, group_cols: Sequence[str], run_cols: Sequence[str]
) -> DataFrame:
    """Compute per-run offsets that map consecutive `_row` ids to 0-based positions in the group."""
    offset = _exclusive_prefix_sum("_size", group_cols, run_cols) - col("_first")
    return (
        df.groupBy(*group_cols, *run_cols)
        .agg(count("*").alias("_size"), F.min("_row").alias("_first"))
        .select(*group_cols, *run_cols, offset.alias("_shift"))
    )


def _exclusive_prefix_sum(
    value_col: str, group_cols: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value_col).over(cumulative_window) - col(value_col)

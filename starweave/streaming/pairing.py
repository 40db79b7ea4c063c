"""Incremental join of a delivery's data lines with its index lines.

Either side may arrive first, with unbounded delay, so a watermark cannot expire state and a
stream-stream join would retain every line indefinitely. Instead, only unmatched lines are kept,
in a state table that is carried over from one micro-batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starweave.sources.deliveries import (
    FIELDS,
    FIELDS_SCHEMA,
    parse_data_lines,
    parse_index_lines,
)
from starweave.sources.releases import publish, iter_releases
from starweave.sources.storage import materialize
from starweave.streaming.sinks import append_once

PAIR_SCHEMA = f"line_no bigint, idx int, {FIELDS_SCHEMA}"


def union_pair_inputs(data_lines_df: DataFrame, index_lines_df: DataFrame) -> DataFrame:
    """Parse and union the data and index lines.

    Invalid lines are kept with null values so their counterparts can be evicted from state.
    """
    data_df = parse_data_lines(data_lines_df).select(
        "line_no", *FIELDS, lit(True).alias("has_data")
    )
    index_df = parse_index_lines(index_lines_df).select(
        "line_no", "idx", lit(True).alias("has_index")
    )
    return data_df.unionByName(index_df, allowMissingColumns=True)


def route_batch(
    halves: DataFrame, batch_id: int, splits_folder: str, waiting_folder: str
) -> None:
    """Append newly matched valid pairs to their splits and save the unmatched lines as state."""
    spark = halves.sparkSession
    previous_state = next(iter_releases(spark, waiting_folder), None)
    if previous_state and previous_state.figures["batch_id"] >= batch_id:
        return
    lines_df = (
        halves.unionByName(previous_state.load("lines")) if previous_state else halves
    )
    agg_exprs = [
        F.max(name).alias(name) for name in halves.columns if name != "line_no"
    ]
    merged_df = materialize(lines_df.groupBy("line_no").agg(*agg_exprs))

    valid_pairs_df = merged_df.filter("idx IS NOT NULL AND user_id IS NOT NULL").select(
        "line_no", "idx", *FIELDS
    )
    append_once(valid_pairs_df, splits_folder, batch_id, partition="idx")
    with publish(spark, waiting_folder) as release:
        release.save("lines", merged_df.filter("has_data IS NULL OR has_index IS NULL"))
        release.report(batch_id=batch_id)

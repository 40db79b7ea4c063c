"""Build a globally sorted index of web captures with an external merge sort.

Each task sorts its partition into runs. The runs are range-partitioned, and each task merges the
slices in its range with a loser tree. It buffers a bounded number of captures and spills longer
intermediate runs to shared storage. Partitioning uses the full sort key to avoid skew, so even the
captures of one very frequent URL are spread over many tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    count,
    lit,
    lower,
    regexp_extract,
    reverse,
    sort_array,
    split,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from starweave.llm.frames import with_group_totals
from starweave.llm.loser_tree import merge_runs
from starweave.llm.tasks import map_rows
from starweave.sources.storage import ScratchDir, full_uri, make_folder, materialize

# Archive and offset uniquely identify a capture, so tuple comparisons never reach later columns.
SORT_COLUMNS = ("url_key", "timestamp", "archive", "offset")

_DETAIL_COLUMNS = (
    "length url record_type page_id refers_to payload_bytes payload_digest".split()
)
_SPILL_BATCH_ROWS = 512
_URL_PATTERN = r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]+)([^/?#]*)([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL, such as `org,example)/a?x=1&y=2`.

    It is lower-cased, and loses its scheme, user, `www.`, default port and fragment. The labels of
    the host are reversed and the query's arguments sorted. Without a host, it is only lower-cased.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, i) for i in (1, 2, 3, 4)
    )
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise("?"),
        array_join(sort_array(split(query, "&")), "&"),
    )
    return when(host != "", key).otherwise(lower(url))


def build_capture_index(
    df: DataFrame, max_run_size: int = 50_000, fan_in: int = 64
) -> DataFrame:
    """Order the records from `read_archives` by URL key, timestamp, archive and offset.

    Drops the payload and adds `url_key`, a 0-based global `ordinal`, a 1-based `capture_no` within
    the key, and the key's total `n_captures`. A null URL or timestamp sorts as an empty string.
    Runs contain up to `max_run_size` captures and are merged `fan_in` at a time; neither setting
    affects the result.
    """
    keyed_df = df.fillna("", ["url", "timestamp"]).withColumn(
        "url_key", url_key(col("url"))
    )
    captures_df = keyed_df.select(*SORT_COLUMNS, *_DETAIL_COLUMNS)
    ddl = captures_df.schema.toDDL()
    arrow_schema = to_arrow_schema(captures_df.schema)

    def sort_into_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for run_index, run in enumerate(batched(rows, max_run_size)):
            run_id = TaskContext.get().partitionId() << 32 | run_index
            yield from (
                (run_id, pos, *capture) for pos, capture in enumerate(sorted(run))
            )

    runs_df = materialize(
        map_rows(captures_df, sort_into_runs, f"run long, place long, {ddl}")
    )
    with closing(ScratchDir(df.sparkSession)) as scratch:
        make_folder(df.sparkSession, path := scratch.new_path())
        spill_dir = full_uri(df.sparkSession, path)

        def merge_range(rows: Iterator[tuple]) -> Iterator[tuple]:
            slices = (
                [row[2:] for row in run] for _, run in groupby(rows, itemgetter(0))
            )
            merged = _external_merge(
                slices, max_run_size, fan_in, spill_dir, arrow_schema
            )
            partition_id = TaskContext.get().partitionId()
            return ((partition_id, pos, *capture) for pos, capture in enumerate(merged))

        ranges_df = runs_df.repartitionByRange(*SORT_COLUMNS).sortWithinPartitions(
            "run", "place"
        )
        index_df = materialize(
            map_rows(ranges_df, merge_range, f"part int, place long, {ddl}")
        )
    return _assign_ordinals(index_df)


def _external_merge(
    runs: Iterator[list[tuple]],
    spill_threshold: int,
    fan_in: int,
    spill_dir: str,
    schema: pa.Schema,
) -> Iterator[tuple]:
    buffered, spilled = [], []
    for run in runs:
        buffered.append(run)
        if len(buffered) == fan_in or sum(map(len, buffered)) > spill_threshold:
            spilled.append(_spill(merge_runs(buffered), spill_dir, schema))
            buffered = []
    while len(spilled) + len(buffered) > fan_in:
        spilled = [
            *spilled[fan_in:],
            _spill(merge_runs(spilled[:fan_in]), spill_dir, schema),
        ]
    return merge_runs(spilled + buffered)


def _spill(run: Iterable[tuple], spill_dir: str, schema: pa.Schema) -> Iterator[tuple]:
    """Eagerly write a run to a new spill file and return a lazy iterator over its rows."""
    fs, root = FileSystem.from_uri(spill_dir)
    path = f"{root}/{uuid.uuid4().hex}.arrow"
    with fs.open_output_stream(path) as sink, pa.ipc.new_stream(sink, schema) as writer:
        for captures in batched(run, _SPILL_BATCH_ROWS):
            writer.write_batch(
                pa.record_batch(list(map(list, zip(*captures))), schema=schema)
            )

    def read_spill_file() -> Iterator[tuple]:
        with fs.open_input_stream(path) as source:
            for batch in pa.ipc.open_stream(source):
                yield from zip(*(column.to_pylist() for column in batch.columns))

    return read_spill_file()


def _assign_ordinals(df: DataFrame) -> DataFrame:
    """Convert positions within range partitions to global ordinals.

    The unpartitioned window and the broadcast only process one row per range partition.
    """
    counts_df = df.groupBy("part").count()
    start_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    df = df.join(
        broadcast(counts_df.select("part", start_offset.alias("start"))), "part"
    )
    df = df.select(
        *SORT_COLUMNS, *_DETAIL_COLUMNS, (col("start") + col("place")).alias("ordinal")
    )
    aggregations = {"capture_no": F.min("ordinal"), "n_captures": count("*")}
    with_totals_df = with_group_totals(df, ["url_key"], "ordinal", **aggregations)
    return with_totals_df.withColumn(
        "capture_no", col("ordinal") - col("capture_no") + 1
    )

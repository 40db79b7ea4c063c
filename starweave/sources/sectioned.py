"""Export files made of header lines followed by sections of ratings in movie-user order."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from starweave.domain import ROW_ORDERS
from starweave.operators.ordering import with_row_numbers
from starweave.sources.tables import create_literal_table


class FileLayout(NamedTuple):
    """A file's header lines and the row count of each section."""

    header: Sequence[str]
    section_sizes: Mapping[int, int]


def build_file_lines(
    ratings: DataFrame, layouts: Mapping[str, FileLayout], fields: Sequence[str]
) -> DataFrame:
    """Build the header and data lines as (`file_name`, `line_no`, `line`), in file order.

    `ratings` must have a numeric `section` column; each file contains its sections in ascending
    order. A section is sorted only once, even if it appears in several files.
    """
    header_rows = []
    offsets_by_section = defaultdict(list)
    for file_name, (header, section_sizes) in layouts.items():
        header_rows += [
            (file_name, line_no, line) for line_no, line in enumerate(header, start=1)
        ]
        line_offset = len(header)
        for section, size in sorted(section_sizes.items()):
            offsets_by_section[section].append(
                struct(
                    lit(file_name).alias("file_name"),
                    lit(line_offset).cast("bigint").alias("before"),
                )
            )
            line_offset += size

    sort_cols = ROW_ORDERS["mu"]
    export_df = ratings.filter(col("section").isin(*offsets_by_section))
    export_df = export_df.select("section", *dict.fromkeys([*sort_cols, *fields]))
    row_counts = {
        key: size
        for layout in layouts.values()
        for key, size in layout.section_sizes.items()
    }
    numbered_df = with_row_numbers(
        export_df, ["section"], sort_cols, n_rows=sum(row_counts.values())
    )
    file_offsets = coalesce(
        *(
            when(col("section") == key, array(offsets))
            for key, offsets in offsets_by_section.items()
        )
    )
    data_lines = numbered_df.select("*", inline(file_offsets)).select(
        "file_name",
        (col("before") + col("seq_no")).alias("line_no"),
        concat_ws(" ", *fields).alias("line"),
    )
    schema = "file_name string, line_no bigint, line string"
    return create_literal_table(ratings.sparkSession, header_rows, schema).unionByName(
        data_lines
    )

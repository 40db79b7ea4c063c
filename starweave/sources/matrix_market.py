"""Matrix Market coordinate format, used to exchange data with external trainers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    regexp_extract,
    when,
)

from starweave.functions.text import DECIMAL
from starweave.operators.ordering import with_line_numbers
from starweave.sources.sectioned import FileLayout, build_file_lines

BANNER = "%%MatrixMarket matrix coordinate real general"

# A trainer's output starts with a banner, a comment and a size line.
OUTPUT_HEADER_LINES = 3


def to_matrix_market_lines(
    ratings: DataFrame,
    set_filters: Mapping[str, Column],
    sets_by_file: Mapping[str, Sequence[str]],
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Format ratings as the lines of Matrix Market files: (`file_name`, `line_no`, `line`).

    `set_filters` selects disjoint sets of ratings in output order, and `sets_by_file` lists the
    sets in each file. All files declare the dimensions of the `train` set, since trainers reject
    test matrices of a different size. `extra_fields` are additional dimensions.
    """
    section_ids = {name: section_id for section_id, name in enumerate(set_filters)}
    section_col = coalesce(
        *(when(condition, section_ids[name]) for name, condition in set_filters.items())
    )
    df = ratings.withColumn("section", section_col).fillna(0, "rating")

    dimension_cols = ["user_id", "movie_id", *extra_fields]
    is_train = col("section") == section_ids["train"]
    row_counts, train_shape = df.agg(
        array(
            *(
                count_if(col("section") == section_id)
                for section_id in section_ids.values()
            )
        ),
        array(
            *(coalesce(F.max(when(is_train, col(c))), lit(0)) for c in dimension_cols)
        ),
    ).first()

    layouts = {}
    for file_name, set_names in sets_by_file.items():
        section_sizes = {
            section_ids[name]: row_counts[section_ids[name]] for name in set_names
        }
        size_line = " ".join(map(str, [*train_shape, sum(section_sizes.values())]))
        layouts[file_name] = FileLayout([BANNER, size_line], section_sizes)
    return build_file_lines(
        df, layouts, ["user_id", "movie_id", "rating", *extra_fields]
    )


def split_trainer_output(lines: DataFrame, n_qual: int) -> DataFrame:
    """Parse `user movie prediction` lines into (`dataset`, `seq_no`, `pred`): qual, then probe.

    The `written` column holds the raw text of each prediction. Malformed lines are kept with null
    values so that later lines stay aligned.
    """
    whitespace, field = r"[ \t]", r"[^ \t]+"
    pattern = rf"\A{whitespace}*{field}{whitespace}+{field}{whitespace}+({DECIMAL}){whitespace}*\z"
    data_line_no = col("seq_no") - OUTPUT_HEADER_LINES
    is_qual = data_line_no <= n_qual
    numbered_df = with_line_numbers(
        lines.withColumn("file_name", lit("output")), ["file_name"]
    )
    raw_pred = nullif(regexp_extract("line", pattern, 1), lit(""))
    return numbered_df.filter(data_line_no > 0).select(
        when(is_qual, "qual").otherwise("probe").alias("dataset"),
        when(is_qual, data_line_no).otherwise(data_line_no - n_qual).alias("seq_no"),
        raw_pred.try_cast("double").alias("pred"),
        raw_pred.alias("written"),
    )

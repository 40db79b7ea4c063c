"""Each user's training ratings as arrays, for trainers that process one user at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    signum,
    size,
    sort_array,
    struct,
)

from starweave.functions.ratings import implicit_norm
from starweave.operators.joins import shuffle_join
from starweave.operators.ordering import with_row_numbers

PAGE_ROWS = 10_000
LIST_COLUMNS = {"movie_ids": "movie_id", "day_nos": "day_no", "rating_values": "rating"}


def paginate_histories(training_df: DataFrame, page_size: int = PAGE_ROWS) -> DataFrame:
    """Sort each history by movie and split it into zero-based pages of at most `page_size` ratings.

    This scales to histories of any length: a long one is sorted and collected across many tasks.
    """
    entries_df = training_df.select("user_id", "row_id", *LIST_COLUMNS.values())
    numbered_df = with_row_numbers(
        entries_df, ["user_id"], ["movie_id", "row_id"], first=0
    )
    pages_df = numbered_df.groupBy(
        "user_id", expr(f"seq_no DIV {page_size}").alias("page_no")
    ).agg(
        sort_array(collect_list(struct("seq_no", *LIST_COLUMNS.values()))).alias(
            "entries"
        )
    )
    return pages_df.select(
        "user_id",
        "page_no",
        *(col("entries")[field].alias(name) for name, field in LIST_COLUMNS.items()),
    )


def merge_history_pages(pages_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Concatenate pages into one row per user in `users_df` and add the `implicit_norm` weight.

    A user's task receives only pre-aggregated pages, but the merged row must still fit in memory.
    Consumers that expect histories of many millions of ratings should read the pages instead.
    """
    sorted_pages = array_sort(
        collect_list(struct("page_no", *LIST_COLUMNS)),
        lambda left, right: signum(left["page_no"] - right["page_no"]).cast("int"),
    )
    user_pages_df = pages_df.groupBy("user_id").agg(sorted_pages.alias("pages"))
    history_cols = {
        name: coalesce(flatten(col("pages")[name]), array()) for name in LIST_COLUMNS
    }
    return (
        shuffle_join(
            users_df.select("user_id").distinct(), user_pages_df, "user_id", "left"
        )
        .withColumns(history_cols)
        .withColumn("n_ratings", size("movie_ids").cast("bigint"))
        .select(
            "user_id",
            "n_ratings",
            *LIST_COLUMNS,
            implicit_norm("n_ratings").alias("implicit_norm"),
        )
    )

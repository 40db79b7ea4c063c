from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from starweave.llm import frames
from starweave.llm.components import connected_components
from starweave.sources.storage import get_shared_folder
from starweave.sources.tables import create_literal_table
from tests.llm.corpus import resolve_texts_by_id, make_documents_df, make_edge_case_rows


def test_select_texts_returns_one_text_per_id(spark):
    rows = make_edge_case_rows()
    assert dict(
        frames.select_texts(make_documents_df(spark, rows)).collect()
    ) == resolve_texts_by_id(rows)


def test_group_totals_spread_skewed_key_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 3) AS key"
    )
    totals_df = frames.with_group_totals(
        skewed_df, ["key"], "id", "n > 2", n=count("*"), last=F.max("id")
    )
    partition_counts = (
        totals_df.groupBy("key", "n", "last", spark_partition_id()).count().collect()
    )
    assert {row[:3] for row in partition_counts} == {(-1, 1000, 2997)}
    assert (
        sum(row["count"] for row in partition_counts)
        == 1000
        > 2 * max(row["count"] for row in partition_counts)
    )


@pytest.mark.parametrize("bitmap_words", [1, frames.BITMAP_WORDS])
def test_prefiltered_joins_are_exact_when_bitmap_is_saturated(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(frames, "BITMAP_WORDS", bitmap_words)
    docs_df = make_documents_df(spark, ["text"] * 300)
    notes_df = spark.range(0, 400, 4).selectExpr("id AS doc_id", "id * 2 AS note")
    expected = {i: 2 * i if i % 4 == 0 else None for i in range(300)}
    assert (
        dict(
            frames.prefiltered_left_join(docs_df, notes_df)
            .select("doc_id", "note")
            .collect()
        )
        == expected
    )
    assert sorted(
        row.doc_id for row in frames.prefiltered_join(notes_df, docs_df).collect()
    ) == [*range(0, 300, 4)]
    unmatched_df = frames.prefiltered_anti_join(docs_df, notes_df)
    assert unmatched_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in unmatched_df.collect()) == [
        i for i in range(300) if i % 4
    ]


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain_edges = [(7 * i % 61, 7 * (i + 1) % 61) for i in range(60)]
    star_edges = [(999, i) for i in range(100, 400)] + [
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    edges_df = create_literal_table(
        spark, chain_edges + star_edges, "doc_id long, other long"
    )
    original_conf = spark.conf.getAll
    with frames.workspace(spark) as workspace:
        roots = dict(connected_components(workspace, edges_df).collect())
    star_roots = dict.fromkeys([*range(101, 400), 999], 100)
    assert roots == dict.fromkeys(range(1, 61), 0) | star_roots | {601: 600}
    assert not list(Path(get_shared_folder(spark)).glob("starweave-scratch-*"))
    assert spark.conf.getAll == original_conf

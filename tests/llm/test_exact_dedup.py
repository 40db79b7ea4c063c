import hashlib
import re

import pytest

from starweave.llm import exact_dedup
from starweave.llm.exact_dedup import find_exact_duplicates, merge_tree
from starweave.sources.tables import create_literal_table
from tests.llm.corpus import (
    resolve_texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    has_python_operator,
)


@pytest.mark.parametrize(("radix", "rounds"), [(4, 2), (2, 3), (3, 0)])
def test_duplicate_groups_match_brute_force(spark, radix, rounds):
    rows = ["a b", "ab", "a\x0b\x0cb", "a\r\nb", "a\u00a0b", "A b", "é  ", "\t\té"]
    rows += ["many copies"] * 300 + make_edge_case_rows()
    texts = resolve_texts_by_id(rows)
    normalized = {
        doc_id: re.sub(r"[ \t-\r]", "", text) for doc_id, text in texts.items()
    }
    expected = {}
    for doc_id in texts:
        group = [
            other_id for other_id in texts if normalized[other_id] == normalized[doc_id]
        ]
        canonical_id = min(
            group, key=lambda other_id: (-len(texts[other_id]), other_id)
        )
        digest = hashlib.sha256(normalized[doc_id].encode()).hexdigest()
        expected[doc_id] = (
            doc_id,
            canonical_id,
            len(group),
            canonical_id == doc_id,
            digest,
        )
    result_df = find_exact_duplicates(make_documents_df(spark, rows), radix, rounds)
    assert collect_by_id(result_df) == expected
    assert expected[0][1:3] == (2, 4) and not has_python_operator(result_df)


def test_short_digest_collisions_do_not_merge_groups(spark):
    rows = [(i, {"shortness": 0, "doc_id": i}, 5, bytes([i % 2]), 9) for i in range(40)]
    schema = """doc_id long, best struct<shortness: int, doc_id: long>, digest long, sha256 binary,
        n_bytes int"""
    root_rows = merge_tree(
        create_literal_table(spark, rows, schema), radix=2, rounds=3
    ).collect()
    assert sorted((row.best.doc_id, row.group_size) for row in root_rows) == [
        (0, 20),
        (1, 20),
    ]


def test_merge_rounds_add_no_sort_or_shuffle(spark, monkeypatch):
    captured_dfs = []
    materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    find_exact_duplicates(
        make_documents_df(spark, [str(i % 30) for i in range(200)]), radix=2, rounds=2
    )

    def get_node_names(plan):
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        return [
            plan.nodeName(),
            *(name for child in children for name in get_node_names(child)),
        ]

    names = get_node_names(
        captured_dfs[-1]._jdf.queryExecution().executedPlan().executedPlan().plan()
    )
    assert names.count("SortMergeJoin") == 6 and not {
        "Sort",
        "ShuffleQueryStage",
    } & set(names)

import pytest

from starweave.llm.decontamination import ContainmentSearch
from starweave.sources.tables import create_literal_table
from tests.llm.corpus import (
    resolve_texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        create_literal_table(spark, rows, "item_id long, text string")
    )


def shingles(text):
    tokens = text.split()
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


@pytest.mark.parametrize("block_bytes", [4 << 20, 40_000])
def test_containment_search_matches_brute_force_across_sizes(spark, block_bytes):
    items = [words(f"item {i}", 6 + i * i // 20) for i in range(90)]
    rows = []
    for i, item in enumerate(items):
        threshold_len = (len(item) - 4 + 1) // 2 + 4
        # Embed the full item, just enough shingles to reach 50% containment, or one shingle fewer.
        excerpt = " ".join(item[: (len(item), threshold_len, threshold_len - 1)[i % 3]])
        rows.append(f"{prose(i, 4 ** (i % 8))} {excerpt} {prose(-i, 5)}")
    item_texts = [" ".join(item) for item in items]
    shingle_sets = [shingles(row) for row in rows]
    containment_scores = (
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for item_id, item_shingles in enumerate(map(shingles, item_texts))
        for doc_id, doc_shingles in enumerate(shingle_sets)
    )
    expected = sorted(match for match in containment_scores if match[2] >= 0.5)
    search = ContainmentSearch(block_bytes=block_bytes)
    matches_df = search.matches(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, list(enumerate(item_texts))),
    )
    assert sorted(matches_df.collect()) == expected and len(expected) == 60


def test_signature_bits_increase_with_document_size_and_decrease_with_item_size():
    bits = ContainmentSearch().signature_bits
    assert (
        bits(8, 15) < bits(6, 15) < 15 < bits(2, 15) and bits(6, 10) == bits(6, 15) - 5
    )


def test_flag_handles_edge_case_items_and_documents(spark):
    question = "What is the capital of the moon, and why?"
    items = [
        (1, question),
        (1, question),
        (2, "Short item"),
        (3, None),
        (4, " ?! "),
        (None, "x"),
    ]
    rows = [
        "so: WHAT is the capital\nof the moon and why",
        f"A short item. {question}",
        "short",
    ]
    rows += make_edge_case_rows()
    result = collect_by_id(
        ContainmentSearch().flag(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    )
    unflagged = {
        doc_id: (doc_id, False, [], 0.0) for doc_id in resolve_texts_by_id(rows)
    }
    assert result == unflagged | {0: (0, True, [1], 1.0), 1: (1, True, [1, 2], 1.0)}
    assert (
        collect_by_id(
            ContainmentSearch().flag(
                make_documents_df(spark, rows), make_benchmark_df(spark, [])
            )
        )
        == unflagged
    )

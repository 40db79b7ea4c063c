import random
from itertools import combinations

import pytest

from starweave.llm import near_dedup
from starweave.llm.near_dedup import ChosenPathJoin
from tests.llm.corpus import (
    resolve_texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
    words,
)


def brute_force_duplicate_groups(rows):
    """Compare all pairs by Jaccard similarity and label each connected component with its minimum ID."""
    shingles = {}
    for doc_id, text in resolve_texts_by_id(rows).items():
        tokens = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 4 * len(shingles[left] & shingles[right]) >= 3 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {
        doc_id: (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    }


def apply_random_edits(tokens, seed, n_edits):
    edited = list(tokens)
    for i in random.Random(seed).sample(range(len(tokens)), n_edits):
        edited[i] = f"edit{seed}"
    return " ".join(edited)


def test_components_match_brute_force_at_threshold_and_on_edge_case_rows(spark):
    rows = [
        "Two Words",
        "two\twords",
        "Éa",
        "éa",
        "one two three four five",
        "one two three four",
    ]
    for seed in range(60):
        base = words(seed, 44)
        # Sharing 30 of 40 shingles is exactly at the Jaccard threshold; 29 is just below it.
        rows += [" ".join(base), " ".join(base[: 34 - seed % 2])]
    chain_tokens = words("chain", 400)
    rows += [
        " ".join(chain_tokens[start : start + 100]) for start in range(290, -1, -10)
    ]
    rows += (
        ["all the same " * 5] * 100 + [prose("long", 29_000)] + make_edge_case_rows()
    )
    result = collect_by_id(ChosenPathJoin().components(make_documents_df(spark, rows)))
    assert result == brute_force_duplicate_groups(rows)
    assert not result[7].kept and result[9].kept and result[155].component_id == 126


def test_large_near_duplicate_clusters_are_compared_in_bounded_groups(
    spark, monkeypatch
):
    base = words("crowd", 120)
    shared_prefix = prose("passage", 30)
    rows = [
        " ".join(base),
        *(apply_random_edits(base, seed, 1 + (seed % 8 == 0)) for seed in range(200)),
    ]
    # These differ too much from the base text and match only the near-duplicate they derive from.
    rows += [
        apply_random_edits(rows[1 + 8 * i].split(), 1000 + i, 3) for i in range(12)
    ]
    rows += [f"{shared_prefix} {prose(seed // 2, 120)} {seed}" for seed in range(100)]
    max_group_sizes = []
    original_compare = near_dedup._Forest._compare

    def spy_compare(forest, groups_df, *args):
        max_group_sizes.append(groups_df.selectExpr("max(size(members))").first()[0])
        return original_compare(forest, groups_df, *args)

    monkeypatch.setattr(near_dedup._Forest, "_compare", spy_compare)
    result_df = ChosenPathJoin(node_load=64).components(make_documents_df(spark, rows))
    assert collect_by_id(result_df) == brute_force_duplicate_groups(rows)
    assert len(max_group_sizes) > 2 and max(max_group_sizes) < 1.3 * 64


def test_prunes_most_peripheral_documents_from_cluster_comparison_without_losing_edges(
    spark, monkeypatch
):
    base = words("fringe", 120)
    rows = [apply_random_edits(base, seed, 1 + seed % 5) for seed in range(400)]
    # These connect to the cluster only via the rare shingles of the near-duplicate they derive from.
    rows += [
        apply_random_edits(rows[1 + 5 * i].split(), 1000 + i, 3) for i in range(20)
    ]
    unlinked_counts = []
    original_prune = near_dedup._Forest._set_narrow_aside

    def spy_prune(forest, sides_df):
        unlinked_counts.append(sides_df.filter("pivot = 0 AND NOT linked").count())
        return original_prune(forest, sides_df)

    monkeypatch.setattr(near_dedup._Forest, "_set_narrow_aside", spy_prune)
    result_df = ChosenPathJoin(node_load=72).components(make_documents_df(spark, rows))
    assert collect_by_id(result_df) == brute_force_duplicate_groups(rows)
    n_initial, n_unresolved, n_after_first_round, *_ = unlinked_counts
    assert 0 < n_unresolved < n_initial / 2 and n_after_first_round < n_unresolved / 2


@pytest.mark.parametrize(("threshold", "depth"), [(0.75, 1), (0.75, 8), (0.4, 3)])
def test_tree_count_achieves_target_recall(threshold, depth):
    rng = random.Random(0)
    join = ChosenPathJoin(threshold=threshold, recall=0.9)

    def simulate_collision(levels):
        branches = range(int(1 / threshold + rng.random()))
        children = (
            rng.random() < threshold and simulate_collision(levels - 1)
            for _ in branches
        )
        return not levels or any(children)

    def estimate_recall(n_trees):
        return (
            sum(
                any(simulate_collision(depth) for _ in range(n_trees))
                for _ in range(40_000)
            )
            / 40_000
        )

    assert (
        estimate_recall(join.trees_for(depth) - 1) < 0.91
        and estimate_recall(join.trees_for(depth)) > 0.89
    )

from hashlib import sha256
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import col, lit, reverse

from starweave.llm.manifest import MerkleManifest, verify
from starweave.llm.merkle import Accumulator
from starweave.llm.tables import SCHEMAS
from starweave.sources.storage import materialize
from starweave.sources.tables import create_literal_table
from tests.llm.corpus import make_edge_case_rows, prose, with_clashing_columns


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def build_merkle_tree(leaves):
    """Build a Merkle tree bottom-up and return its root and each leaf's witness (inclusion proof)."""
    levels = [list(leaves)]
    while len(levels[-1]) > 1:
        levels.append([digest(*children) for children in batched(levels[-1], 2)])

    def get_proof_step(level, index):
        pair_indices = range(index - index % 2, min(index - index % 2 + 2, len(level)))
        return "".join("*" if i == index else level[i] for i in pair_indices)

    proof_levels = list(enumerate(levels[:-1]))
    return levels[-1][0], [
        [get_proof_step(level, i >> h) for h, level in proof_levels]
        for i in range(len(leaves))
    ]


def brute_force_manifest(rows):
    def hash_row(doc_id, text, lang, source, n_chars):
        fields = (doc_id, source, lang, n_chars, text)
        return digest(
            *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
        )

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            hash_row(*row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [build_merkle_tree([hash_row(*row) for row in group]) for group in groups]
    root, subroot_witnesses = build_merkle_tree([subroot for subroot, _ in trees])
    return [
        (
            row[0],
            hash_row(*row),
            position,
            witnesses[position] + subroot_witness,
            subroot,
            root,
        )
        for group, (subroot, witnesses), subroot_witness in zip(
            groups, trees, subroot_witnesses
        )
        for position, row in enumerate(group)
    ]


GROUP_SIZES = {"en": 150, None: 17, "": 16, "de": 5, "é": 1, "😀": 2, "￿": 4}
ROWS = [
    (i * 7 % size - 3, prose(i, 5), lang, None if i % 3 else "made up", i % 4 or None)
    for lang, size in GROUP_SIZES.items()
    for i in range(size)
] + [(doc_id, text, "en", "-", 0) for doc_id, text in make_edge_case_rows()]


def table(spark, rows):
    clashing_columns = dict.fromkeys(
        ["tree", "copy", "position", "witness", "root"], lit(0)
    )
    return with_clashing_columns(
        create_literal_table(spark, rows, SCHEMAS["documents"])
    ).withColumns(clashing_columns)


@pytest.fixture(scope="module")
def manifest(spark):
    return materialize(MerkleManifest(block_height=2).build(table(spark, ROWS)))


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 13, 33])
def test_accumulator_matches_bottom_up_merkle_tree(size):
    leaves = [digest(str(i)) for i in range(size)]
    accumulator = Accumulator()
    for leaf in leaves:
        accumulator.append(leaf)
    tree = accumulator.close()
    assert (tree.root, tree.witnesses) == build_merkle_tree(leaves)


def test_multi_tier_manifest_matches_brute_force(manifest):
    assert sorted(map(tuple, manifest.collect()), key=repr) == sorted(
        brute_force_manifest(ROWS), key=repr
    )
    assert verify(manifest).filter("verified").count() == len(ROWS)
    assert verify(manifest, reverse("leaf")).filter("verified").isEmpty()


def test_single_row_manifest_root_equals_leaf(spark):
    (row,) = (
        MerkleManifest()
        .build(table(spark, ROWS[:1]), {"source": col("source")})
        .collect()
    )
    assert row.leaf == row.subroot == row.root and (row.witness, row.source) == (
        [],
        "made up",
    )


def test_detects_updated_deleted_and_inserted_rows_despite_forged_entry(
    spark, manifest
):
    root = manifest.first().root
    inserted_row = (900, "smuggled in", "en", None, None)
    modified_df = table(spark, [(*ROWS[0][:4], 99), *ROWS[2:], ROWS[2], inserted_row])
    forged_df = manifest.limit(1).withColumns(
        {"doc_id": lit(900), "leaf": lit(brute_force_manifest([inserted_row])[0][1])}
    )
    changes_df = MerkleManifest().changes(
        modified_df, manifest.union(manifest).union(forged_df), root
    )
    expected = [
        (ROWS[0][0], -1),
        (ROWS[0][0], 1),
        (ROWS[1][0], -1),
        (ROWS[2][0], 1),
        (900, 1),
    ]
    assert sorted(changes_df.drop("leaf").collect()) == expected

"""Merkle manifest of a table: one root for the dataset and an inclusion proof (witness) per row.

Each group of rows, such as a language, forms a tree, and the group subroots form a top-level tree.
Leaves are numbered in order and split into aligned blocks of a fixed height. A task appends each
block's leaves to an accumulator. The block roots become the leaves of the next tier, and this
repeats until one root remains. Each block root's witness is then propagated down to its leaves.
This distributes groups of any size across the cluster and shuffles only digests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    sort_array,
    struct,
)

from starweave.llm.merkle import Accumulator, Subtree, root_from_witness, leaf_digest
from starweave.llm.tasks import map_rows
from starweave.operators.joins import shuffle_join
from starweave.operators.ordering import with_row_numbers
from starweave.sources.storage import materialize

_NODE_SCHEMA = "tree string, position long, digest string"
_PROOF_SCHEMA = "witness array<string>, subroot string, root string"


@dataclass(frozen=True)
class MerkleManifest:
    """Hashes each row's `fields` into a Merkle leaf, grouped by `group` and ordered by `key`.

    Unlike the other operators, this one does not clean its input: every row becomes a leaf,
    including duplicates and rows without an id, and null is distinct from the empty string. Nulls
    sort first, groups sort bytewise by their string value, and ties on the key are broken by leaf
    digest. Texts of any length are hashed once, in the task that reads them. Each block has
    2^`block_height` leaves; the block size does not affect the result.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    key: str = "doc_id"
    block_height: int = 9

    def build(
        self, df: DataFrame, extra_columns: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return each row's key, `leaf`, `position` in its group, `witness`, `subroot` and `root`.

        `extra_columns` are evaluated on the input and included in the output. Other columns are
        ignored. An empty table produces an empty manifest.
        """
        extra_exprs = (
            column.alias(name) for name, column in (extra_columns or {}).items()
        )
        leaves = df.select(
            concat_ws("=", lit(""), col(self.group).cast("string")).alias("tree"),
            leaf_digest(*self.fields).alias("digest"),
            struct(self.key, *extra_exprs).alias("row"),
            # Tiebreaker that spreads heavily duplicated rows across range partitions.
            monotonically_increasing_id().alias("copy"),
        )
        sort_keys = [col("row")[self.key], "digest", "copy"]
        leaves = with_row_numbers(
            materialize(leaves), ["tree"], sort_keys, "position", first=0
        )
        return self._witnessed(leaves, self._join_subroots).select(
            "row.*",
            col("digest").alias("leaf"),
            "position",
            "witness",
            "subroot",
            "root",
        )

    def changes(self, df: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
        """Diff `df` against the table identified by a trusted `root`.

        Returns the key, `leaf` and row count difference (`surplus`) of each changed row: positive
        if inserted or updated, negative if deleted. Manifest entries whose witness does not verify
        against the root are ignored.
        """
        verified = manifest.filter(root_from_witness("leaf", "witness") == root)
        expected = verified.select(
            self.key, "leaf", sha2(array_join("witness", ""), 256)
        ).distinct()
        actual = df.select(
            self.key, leaf_digest(*self.fields).alias("leaf"), lit(1).alias("n")
        )
        deltas = actual.union(expected.select(self.key, "leaf", lit(-1)))
        return (
            deltas.groupBy(self.key, "leaf")
            .agg(F.sum("n").alias("surplus"))
            .filter("surplus != 0")
        )

    def _join_subroots(self, subroots: DataFrame) -> DataFrame:
        """Compute the witness of each group's subroot in the top-level tree."""

        def add_root_proof(root: DataFrame) -> DataFrame:
            empty_witness = array().cast("array<string>")
            return root.withColumns(
                {
                    "witness": empty_witness,
                    "subroot": col("digest"),
                    "root": col("digest"),
                }
            )

        leaves = subroots.select(
            col("tree").alias("row"), lit("").alias("tree"), "digest"
        )
        leaves = with_row_numbers(leaves, ["tree"], ["row"], "position", first=0)
        return self._witnessed(leaves, add_root_proof).selectExpr(
            "row AS tree", "0L AS position", "witness", "digest AS subroot", "root"
        )

    def _witnessed(
        self, leaves: DataFrame, add_root_proof: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add an inclusion proof to each leaf, using `add_root_proof` for the root of each tree."""
        tiers = [leaves]
        max_position = leaves.agg(F.max("position")).first()[0]
        while max_position:
            tiers.append(materialize(self._block_roots(tiers[-1])))
            max_position >>= self.block_height
        proofs = add_root_proof(tiers[-1])
        for nodes in reversed(tiers[:-1] or tiers):
            proofs = self._extend(nodes, proofs)
        return proofs

    def _blocks(self, nodes: DataFrame, *columns: str) -> DataFrame:
        """Group nodes by block, collecting each of `columns` into an array ordered by position."""
        members = sort_array(collect_list(struct("position", *columns))).alias(
            "members"
        )
        block = shiftright("position", self.block_height).alias("block")
        arrays = (col("members")[name].alias(name) for name in columns)
        return (
            nodes.groupBy("tree", block).agg(members).select("tree", "block", *arrays)
        )

    def _close_block(self, block: int, digests: list[str]) -> Subtree:
        accumulator = Accumulator()
        for digest in digests:
            accumulator.append(digest)
        # A partial first block is the entire tree, so it is not padded to the block height.
        return accumulator.close(self.block_height if block else 0)

    def _block_roots(self, nodes: DataFrame) -> DataFrame:
        def compute_roots(blocks: Iterator[tuple]) -> Iterator[tuple]:
            for tree, block, digests in blocks:
                yield tree, block, self._close_block(block, digests).root

        return map_rows(
            self._blocks(nodes, "digest"), compute_roots, _NODE_SCHEMA
        ).withColumn("row", lit(0))

    def _extend(self, nodes: DataFrame, block_proofs: DataFrame) -> DataFrame:
        """Add each node's proof: its witness within the block, followed by the block's witness."""

        def compute_proofs(blocks: Iterator[tuple]) -> Iterator[tuple]:
            for tree, block, digests, rows, block_witness, subroot, root in blocks:
                members = zip(
                    digests, rows, self._close_block(block, digests).witnesses
                )
                for position, (digest, row, witness) in enumerate(
                    members, block << self.block_height
                ):
                    yield tree, position, digest, row, witness + block_witness, subroot, root

        block_proofs = block_proofs.selectExpr(
            "tree", "position AS block", "witness", "subroot", "root"
        )
        blocks = shuffle_join(
            self._blocks(nodes, "digest", "row"), block_proofs, ["tree", "block"]
        )
        row_type = nodes.schema["row"].dataType.simpleString()
        return map_rows(
            blocks, compute_proofs, f"{_NODE_SCHEMA}, row {row_type}, {_PROOF_SCHEMA}"
        )


def verify(manifest: DataFrame, leaf: Column | str = "leaf") -> DataFrame:
    """Add `folded_root`, recomputed from `leaf` and its witness, and `verified` (equals `root`)."""
    recomputed = manifest.withColumn("folded_root", root_from_witness(leaf, "witness"))
    return recomputed.withColumn("verified", col("folded_root") == col("root"))

"""Binary SHA-256 Merkle trees and their inclusion proofs (witnesses).

Digests are lowercase hex strings. A parent is the hash of its children's concatenated digests, and
a trailing node without a sibling is hashed alone. A witness has one step per level: the hash input
at that level, with `PLACEHOLDER` replacing the node on the path.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    lit,
    octet_length,
    replace,
    sha2,
)

from starweave.functions.ratings import as_column

PLACEHOLDER = "*"


def leaf_digest(*fields: Column | str) -> Column:
    """Hash a row, encoding each field as `<byte length>:<value>`, or `-` if it is null."""
    values = (as_column(field).cast("string") for field in fields)
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def root_from_witness(leaf: Column | str, witness: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its witness."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(replace(step, lit(PLACEHOLDER), node), 256)

    return aggregate(witness, as_column(leaf), hash_parent)


def witness_digest(witness: Column | str) -> Column:
    """Hash a witness's sibling digests in leaf-to-root order."""
    return sha2(replace(array_join(witness, ""), lit(PLACEHOLDER)), 256)


class Subtree(NamedTuple):
    """A subtree's root and height, with each leaf's witness up to that root."""

    root: str
    height: int
    witnesses: list[list[str]]


class Accumulator:
    """An append-only Merkle tree builder that processes each leaf once.

    It holds one pending subtree per set bit of the leaf count. When a subtree's sibling is
    complete, the two are merged and their witnesses are extended by one step.
    """

    def __init__(self) -> None:
        self._open: list[Subtree] = []

    def append(self, digest: str) -> None:
        """Add the next leaf."""
        self._push(Subtree(digest, 0, [[]]))

    def close(self, min_height: int = 0) -> Subtree:
        """Finalise the tree, hashing unpaired subtrees alone. Requires at least one leaf."""
        while len(self._open) > 1 or self._open[0].height < min_height:
            self._push(_merge_subtrees(self._open.pop()))
        return self._open.pop()

    def _push(self, node: Subtree) -> None:
        while self._open and self._open[-1].height == node.height:
            node = _merge_subtrees(self._open.pop(), node)
        self._open.append(node)


def _merge_subtrees(left: Subtree, right: Subtree = Subtree("", 0, [])) -> Subtree:
    for child, step in (
        (left, PLACEHOLDER + right.root),
        (right, left.root + PLACEHOLDER),
    ):
        for witness in child.witnesses:
            witness.append(step)
    root = sha256((left.root + right.root).encode()).hexdigest()
    return Subtree(root, left.height + 1, left.witnesses + right.witnesses)

"""Near-duplicate detection by the Chosen Path similarity join (Christiani, Pagh, Sivertsen, 2018).

Documents are first deduplicated by shingle set. Each tree node then samples positions of the
MinHash sketch and partitions its documents by their tokens at those positions. It samples
1 / threshold positions on average, so a similar pair is expected to collide again in a child. Small
nodes are compared pairwise: candidates are filtered on sketches, then verified on the full sets.
Independent trees are added until a pair at the threshold is found with the target recall.

A large cluster of near-duplicates would never split into small nodes, so its members are compared
with a single pivot instead. Those that link to the pivot are already connected and need no pairwise
comparison. They are removed from the node once they have been checked against the cluster's
neighbours, the unlinked documents that could still match a member. If either side is small, the
two are compared in a tiled cross join, which takes linear work. If both are large:

- Both sides are grouped by the shingles missing from the pivot, and rare shingles form small nodes.
- Neighbours with too few remaining shingles to reach the threshold are pruned.
- The rest are compared with increasingly large partitions of the cluster. A document stops at its
  first link, as more would be redundant; only unmatched ones are compared with the whole cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from starweave.llm.components import connected_components
from starweave.llm.frames import (
    Workspace,
    prefiltered_join,
    select_texts,
    union_all,
    with_group_totals,
    workspace,
)
from starweave.llm.set_similarity import (
    SKETCH_SCHEMA,
    SKETCH_SIZE,
    Similarity,
    min_sketch_matches,
)
from starweave.llm.tasks import map_groups, map_rows
from starweave.operators.joins import shuffle_join, salted_join
from starweave.sources.storage import materialize

# Path depth used to size the initial set of trees. More trees are added if any path is deeper.
PLANNED_DEPTH = 8

# Number of shingles per unit of weight that a document adds to a node's load.
SHINGLES_PER_WEIGHT = 1024

# Per-round growth factor for the share of a cluster that has been compared with its neighbours.
WAVE_GROWTH = 4

_SIDES = {"inside": "linked", "outside": "NOT linked"}
_LINK_SCHEMA = "doc_id long, other long"
_PIVOT_MEMBER_SCHEMA = (
    "pivot long, doc_id long, linked boolean, n_shingles long, novel array<long>"
)


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle. Null, empty and blank texts have no shingles and are
    never linked. Every link is verified on the full sets. `recall` is the probability of finding a
    pair exactly at the threshold on the longest path; it is higher for all other pairs. A node is
    small if its load, a length-weighted document count, is at most `node_load`. Very long texts are
    not truncated, and use eight bytes per shingle in the tasks that compare them.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.999
    node_load: int = 1024
    seed: int = 0

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the component's lowest id) and `kept`."""
        texts = select_texts(docs).withColumn("text", col("text").cast("binary"))
        with workspace(docs.sparkSession) as ws:
            compute_sketches = partial(self.similarity.sketch, seed=self.seed)
            sketches = ws.store(map_rows(texts, compute_sketches, SKETCH_SCHEMA))
            sets = ws.store(self._distinct_sets(sketches))
            roots = connected_components(ws, _Forest(self, ws, sets, texts).links())
            labels = shuffle_join(sets, roots, "doc_id", "left").select(
                "digest", coalesce("other", "doc_id").alias("root")
            )
            component_id = coalesce("root", "doc_id")
            labelled = salted_join(
                sketches, labels, ["digest"], "left", "doc_id"
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (col("doc_id") == component_id).alias("kept"),
            )
            return materialize(labelled)

    @property
    def similarity(self) -> Similarity:
        """The similarity measure, with the threshold as an exact fraction."""
        return Similarity(
            Fraction(self.threshold).limit_denominator(10_000), self.shingle_words
        )

    def trees_for(self, depth: int) -> int:
        """Return the tree count needed to reach `recall` at the threshold over `depth` levels."""
        base_choices, extra_prob = divmod(1 / self.threshold, 1)
        survival_prob = 1.0
        for _ in range(depth):
            miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - miss_prob**base_choices * (
                1 - extra_prob + extra_prob * miss_prob
            )
        return (
            1
            if survival_prob == 1
            else ceil(log(1 - self.recall) / log(1 - survival_prob))
        )

    def weight(self, n_shingles: Column) -> Column:
        """Return a document's contribution to the load of a node."""
        return least(F.ceil(n_shingles / SHINGLES_PER_WEIGHT), lit(self.node_load // 2))

    def _distinct_sets(self, sketches: DataFrame) -> DataFrame:
        return (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                self.weight(F.max("n_shingles")).alias("weight"),
                any_value("tokens").alias("tokens"),
                any_value("brief").alias("brief"),
            )
        )


class _Forest:
    """Builds the trees for one join, collecting their small nodes and pivot links."""

    def __init__(
        self, join: ChosenPathJoin, ws: Workspace, sets: DataFrame, texts: DataFrame
    ):
        self._join = join
        self._space = ws
        self._sets = sets
        self._texts = texts
        self._small_nodes: list[DataFrame] = []
        self._pivot_links: list[DataFrame] = []

    def links(self) -> DataFrame:
        """Return verified (`doc_id`, `other`) edges that span the similarity graph's components."""
        n_built, depth = 0, PLANNED_DEPTH
        while n_built < (n_required := self._join.trees_for(depth)):
            n_built, depth = n_required, max(
                depth, self._grow(range(n_built, n_required))
            )

        similarity = self._join.similarity
        nodes = union_all(self._small_nodes).groupBy("node")
        groups = nodes.agg(sort_array(collect_set("doc_id")).alias("members"))
        sketches = self._sets.select("doc_id", "brief")
        groups = self._compare(
            groups, sketches, similarity.plausible_groups, "members array<long>"
        )
        verified = self._compare(
            groups, self._texts, similarity.spanning_links, _LINK_SCHEMA
        )
        return union_all([verified, *self._pivot_links])

    def _grow(self, tree_ids: range) -> int:
        """Expand the given trees level by level until all nodes are small, and return the depth."""
        sets = self._sets.select("doc_id", "copies", "weight", "tokens")
        roots = lit([tree_id * ceil(1 / self._join.threshold) for tree_id in tree_ids])
        first_level = self._branch(sets.withColumn("node", explode(roots)))

        # Nearly all documents stop at the first level, so avoid shuffling their tokens there.
        large_nodes = self._set_small_aside(
            self._with_load(first_level.drop("copies", "tokens"))
        )
        members = prefiltered_join(large_nodes.select("node", "doc_id"), sets)
        depth = 1
        while not large_nodes.isEmpty():
            pivot = F.min(struct((-col("copies")).alias("rarity"), "doc_id", "tokens"))
            children = self._with_load(self._branch(members), pivot=pivot)
            token_matches = zip_with("tokens", "pivot.tokens", lambda x, y: x == y)
            n_matches = size(array_remove(token_matches, False))
            children = children.withColumn("agreement", n_matches)
            children = children.withColumn("pivot", col("pivot.doc_id"))
            large_nodes = self._set_small_aside(children)
            depth = depth + 1
            members = self._without_crowds(large_nodes).select("node", *sets.columns)
        return depth

    def _branch(self, members: DataFrame) -> DataFrame:
        """Assign each member of a node to one child per sampled sketch position."""
        base_choices, extra_prob = divmod(1 / self._join.threshold, 1)
        has_extra_choice = pmod(F.hash("node"), lit(1 << 20)) < extra_prob * (1 << 20)
        choices = sequence(lit(0), has_extra_choice.cast("int") + int(base_choices) - 1)
        position = (pmod("node", lit(SKETCH_SIZE)) + col("choice")) % SKETCH_SIZE
        child = xxhash64("node", "choice", get("tokens", position.cast("int")))
        exploded = members.withColumn("choice", explode(choices))
        return exploded.withColumn("node", child).drop("choice")

    def _with_load(self, members: DataFrame, **aggs: Column) -> DataFrame:
        """Add each node's `load` to its members, dropping single-member nodes."""
        aggs |= {"n_members": count("*"), "load": F.sum("weight")}
        return with_group_totals(members, ["node"], "doc_id", "n_members > 1", **aggs)

    def _set_small_aside(self, members: DataFrame) -> DataFrame:
        """Queue small nodes for comparison and return the members of large nodes."""
        members = self._space.store(members)
        is_small = col("load") <= self._join.node_load
        self._small_nodes.append(members.filter(is_small).select("node", "doc_id"))
        return members.filter(~is_small)

    def _without_crowds(self, large_nodes: DataFrame) -> DataFrame:
        """Link the documents clustered around each node's pivot and return the remaining ones."""
        threshold = self._join.threshold
        node_load = self._join.node_load
        is_similar = col("agreement") >= threshold * SKETCH_SIZE
        cluster_load = F.sum(when(is_similar, col("weight")))
        is_cluster = f"load > {node_load // 2}"
        if (
            large_nodes.groupBy("node")
            .agg(cluster_load.alias("load"))
            .filter(is_cluster)
            .isEmpty()
        ):
            return large_nodes

        # By the triangle inequality on Jaccard distance, any match of a cluster member has a
        # similarity of at least 2 * threshold - 1 with the pivot.
        candidates = large_nodes.filter(
            col("agreement") >= min_sketch_matches(2 * threshold - 1)
        )
        candidates = candidates.select(
            "pivot", "doc_id", "weight", "agreement"
        ).distinct()
        aggs = {"load": cluster_load, "whole_load": F.sum("weight")}
        candidates = with_group_totals(
            candidates, ["pivot"], "doc_id", is_cluster, **aggs
        )

        batches = candidates.groupBy(
            "pivot", _hash_bucket(col("whole_load"), node_load // 2)
        )
        batches = batches.agg(sort_array(collect_list("doc_id")).alias("members"))
        batches = batches.withColumn("members", array_prepend("members", col("pivot")))
        compare_to_pivot = self._join.similarity.around_first
        pivot_docs = self._space.store(
            self._compare(batches, self._texts, compare_to_pivot, _PIVOT_MEMBER_SCHEMA)
        )
        pivot_docs = pivot_docs.withColumn(
            "weight", self._join.weight(col("n_shingles"))
        )

        cluster = pivot_docs.filter("linked")
        self._pivot_links.append(cluster.selectExpr("doc_id", "pivot AS other"))
        if not (oversized := self._set_narrow_aside(pivot_docs)).isEmpty():
            self._attach_in_waves(self._undecided(self._space.store(oversized)))
        return shuffle_join(
            large_nodes,
            cluster.select("pivot", "doc_id"),
            ["pivot", "doc_id"],
            "left_anti",
        )

    def _undecided(self, pivot_docs: DataFrame) -> DataFrame:
        """Queue small nodes for rare shingles and prune neighbours that cannot link without them.

        Returns the remaining neighbours and all cluster members. Each cluster member is assigned a
        partition number in `part`.
        """
        node_load = self._join.node_load
        keys = ["pivot", "doc_id"]
        postings = pivot_docs.select(
            *keys, "linked", "weight", explode("novel").alias("shingle")
        )
        postings = postings.withColumn("node", xxhash64("pivot", "shingle")).drop(
            "shingle"
        )
        aggs = {"load": F.sum("weight"), "is_mixed": F.min("linked") != F.max("linked")}
        rare = with_group_totals(
            postings, ["node"], "doc_id", f"load <= {node_load}", **aggs
        )
        rare = self._space.store(
            rare.select(*keys, expr("IF(is_mixed, node, NULL) AS node"))
        )
        node = xxhash64(lit(len(self._small_nodes)), "node").alias("node")
        self._small_nodes.append(rare.filter("node IS NOT NULL").select(node, "doc_id"))

        rare_counts = rare.groupBy(keys).agg(count("*").alias("n_rare"))
        candidates = with_group_totals(
            shuffle_join(pivot_docs.drop("novel"), rare_counts, keys, "left").fillna(
                0, "n_rare"
            ),
            ["pivot"],
            "doc_id",
            smallest=expr("min(n_shingles) FILTER (WHERE linked)"),
            load=expr("sum(weight) FILTER (WHERE linked)"),
        )
        max_overlap = col("n_shingles") - col("n_rare")
        total_size = col("n_shingles") + greatest("smallest", max_overlap)
        candidates = candidates.filter(
            col("linked") | self._join.similarity.reached(max_overlap, total_size)
        )
        partition = when(
            col("linked"), _hash_bucket(col("load"), node_load // 2)
        ).alias("part")
        return self._space.store(
            candidates.select(*keys, "linked", "weight", partition)
        )

    def _attach_in_waves(self, pivot_docs: DataFrame) -> None:
        """Link each neighbour to one similar cluster member, if there is one."""
        n_partitions = 1
        while not (pivot_docs := self._set_narrow_aside(pivot_docs)).isEmpty():
            batch = _with_side_loads(
                pivot_docs.filter(f"NOT linked OR part < {n_partitions}")
            )
            tiles = self._space.store(self._tiles(batch))
            tile_texts = prefiltered_join(tiles, self._texts).select(
                *tiles.columns, "text"
            )
            links = map_groups(
                tile_texts,
                self._join.similarity.links_inward,
                f"pivot long, {_LINK_SCHEMA}",
            )
            links = self._space.store(links)
            self._pivot_links.append(links.drop("pivot"))
            pending = pivot_docs.filter(f"NOT linked OR part >= {n_partitions}")
            pending = shuffle_join(
                pending, links.drop("other"), ["pivot", "doc_id"], "left_anti"
            )
            pivot_docs = self._space.store(pending)
            n_partitions = n_partitions * WAVE_GROWTH

    def _set_narrow_aside(self, pivot_docs: DataFrame) -> DataFrame:
        """Queue tiles for pivots with a small cluster or few neighbours; return the other rows."""
        with_loads = _with_side_loads(pivot_docs)
        has_small_side = least(*_SIDES) <= self._join.node_load
        self._small_nodes.append(
            self._tiles(with_loads.filter(has_small_side)).select("node", "doc_id")
        )
        return with_loads.filter(~has_small_side).drop(*_SIDES)

    def _tiles(self, pivot_docs: DataFrame) -> DataFrame:
        """Build a small node for each pair of cluster partition and neighbour partition."""
        bucket_load = self._join.node_load // 2
        is_linked = col("linked")

        def explode_buckets(load: Column, is_own_side: Column) -> Column:
            all_buckets = sequence(lit(0).cast("long"), F.ceil(load / bucket_load) - 1)
            return explode(
                when(is_own_side, array(_hash_bucket(load, bucket_load))).otherwise(
                    all_buckets
                )
            )

        tiles = pivot_docs.withColumn("row", explode_buckets(col("inside"), is_linked))
        tiles = tiles.withColumn("column", explode_buckets(col("outside"), ~is_linked))
        node = xxhash64(lit(len(self._small_nodes)), "pivot", "row", "column")
        return tiles.select(node.alias("node"), "pivot", "linked", "doc_id")

    def _compare(
        self,
        groups: DataFrame,
        values: DataFrame,
        compare_fn: Callable[[Iterator[list[tuple]]], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Apply `compare_fn` to each distinct `members` list as ordered (`doc_id`, value) pairs."""
        distinct_groups = groups.select("members").distinct()
        members = distinct_groups.select(
            xxhash64("members").alias("group"),
            posexplode("members").alias("place", "doc_id"),
        )
        joined = prefiltered_join(self._space.store(members), values).select(
            "group", "place", *values.columns
        )
        return map_groups(
            joined,
            lambda group_iter: compare_fn(
                [row[2:] for row in sorted(group)] for group in group_iter
            ),
            schema,
        )


def _with_side_loads(pivot_docs: DataFrame) -> DataFrame:
    """Add each pivot's cluster and neighbour loads, dropping pivots where either side is empty."""
    loads = {
        name: expr(f"sum(weight) FILTER (WHERE {condition})")
        for name, condition in _SIDES.items()
    }
    return with_group_totals(
        pivot_docs, ["pivot"], "doc_id", "inside > 0 AND outside > 0", **loads
    )


def _hash_bucket(load: Column, bucket_load: int) -> Column:
    """Return a document's bucket when its group is hash-partitioned by `doc_id`."""
    return pmod(xxhash64("doc_id"), F.ceil(load / bucket_load))

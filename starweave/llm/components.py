"""Connected components of a document graph, using alternating large-star and small-star steps.

Implements the algorithm of Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii (2014). It
converges in few iterations even on long chains, and never collects a node's neighbours in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from starweave.llm.frames import Workspace, with_group_totals


def connected_components(ws: Workspace, pairs: DataFrame) -> DataFrame:
    """Map each `doc_id` to its component's minimum id (`other`), omitting the minimum itself."""
    id_cols = ("doc_id", "other")
    edges = pairs.select(
        greatest(*id_cols).alias("doc_id"), least(*id_cols).alias("other")
    )
    edges = ws.store(edges.filter("doc_id != other").distinct())
    while not _is_star_forest(edges):
        edges = ws.store(_small_star(ws.store(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "doc_id"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    stats = _symmetrize_edges(edges).groupBy("doc_id")
    stats = stats.agg(F.min("other").alias("least"), count("*").alias("n"))
    return stats.filter("least < doc_id AND n > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_totals(
        _symmetrize_edges(edges), ["doc_id"], "other", least=F.min("other")
    )
    new_edges = adjacency.filter("other > doc_id").select(
        "other", least("doc_id", "least")
    )
    return new_edges.toDF("doc_id", "other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    adjacency = with_group_totals(edges, ["doc_id"], "other", least=F.min("other"))
    new_edges = adjacency.selectExpr(
        "IF(other = least, doc_id, other) AS doc_id", "least AS other"
    )
    return new_edges.distinct()

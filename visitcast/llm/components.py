"""Connected components: union-find within a task, and the large-star/small-star algorithm across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.operators.joins import SaltedGroups
from visitcast.sources.tables import materialise


def union_find(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return parents


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where root is the smallest node in its component.

    The input has two columns of one orderable type. Direction, duplicates, self-loops and edges with nulls are ignored.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star. The edge count
    never grows, a chain converges in O(log n) iterations, and a high-degree node's edges are salted across many tasks.
    Each iteration is materialised in the shared directory.
    """
    edges_df = raw_edges_df.toDF("one", "other").where("one != other")
    edges_df = materialise(
        edges_df.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialise(_small_star(_large_star(edges_df)).distinct())
    return edges_df


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrise_edges(edges_df)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
    )
    return degrees_df.where("smallest < node AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    groups = SaltedGroups(_symmetrise_edges(edges_df), "node", spread_by="neighbour")
    with_min_df = groups.attach(groups.summary(smallest="min(neighbour)")).where(
        "neighbour > node"
    )
    return with_min_df.selectExpr("neighbour AS node", "least(node, smallest) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    groups = SaltedGroups(edges_df, "node", spread_by="root")
    with_min_df = groups.attach(groups.summary(smallest="min(root)"))
    return with_min_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )

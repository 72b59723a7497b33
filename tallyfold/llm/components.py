"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.salting import with_group_min
from tallyfold.session import materialize


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of ``num_nodes`` nodes, using the edges found by a single task.

    Emitting roots instead of edges limits a task's output to one row per node, regardless of graph density.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edge_list`` with its ``component``, the smallest reachable node.

    Component roots are omitted. Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph is a
    star forest. This takes a roughly logarithmic number of iterations and never increases the edge count.
    """
    node_cols = edge_list.columns
    edges = _materialize_edges(
        edge_list.select(
            F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("neighbour")
        )
    )
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(F.col("node") > F.col("neighbour")).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) as (node, neighbour)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return nodes.filter("degree > 1 and lowest < node").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    larger_neighbours = with_group_min(
        _symmetrize_edges(edges), "node", "neighbour", "lowest"
    ).filter("neighbour > node")
    return larger_neighbours.select(
        F.col("neighbour").alias("node"), F.least("node", "lowest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    smaller_neighbours = with_group_min(edges, "node", "neighbour", "lowest")
    return smaller_neighbours.selectExpr(
        "if(neighbour = lowest, node, neighbour) as node", "lowest as neighbour"
    )

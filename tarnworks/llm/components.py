"""Distributed and task-local connected components for graphs with integer node IDs."""

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarnworks.operators.joins import HOT_KEY_MIN_ROWS, find_hot_keys, salted_join
from tarnworks.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows for (node, target) edges. A component's ID is its lowest node.

    That node is omitted from the output. A node's parent is its smallest lower-numbered neighbour.
    Each iteration links a node to its grandparent and moves its other edges to its parent. The
    edge count never grows and path lengths halve until every component is a star.
    """
    edges, n_edges, n_changed = _checkpoint_edges(
        edges, F.col("node"), F.col("target"), F.lit(True)
    )
    while n_changed:
        parents = checkpoint(edges.groupBy("node").agg(F.min("target")))
        joined = edges
        for join_key, parent_col in (("node", "parent"), ("target", "beyond")):
            hot_keys = (
                find_hot_keys(edges, [join_key]) if n_edges >= HOT_KEY_MIN_ROWS else []
            )
            joined = salted_join(
                joined, parents.toDF(join_key, parent_col), [join_key], hot_keys, "left"
            )
        is_non_parent_edge = F.col("target") != F.col("parent")
        edges, n_edges, n_changed = _checkpoint_edges(
            joined,
            F.when(is_non_parent_edge, F.col("parent")).otherwise(F.col("node")),
            F.coalesce("beyond", "target"),
            is_non_parent_edge | F.isnotnull("beyond"),
        )
    return edges.toDF("node", "component")


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `component` column, defaulting to the node's own ID if it is not in `components`."""
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def local_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to n_nodes - 1."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _checkpoint_edges(
    df: DataFrame, src: Column, dst: Column, is_changed: Column
) -> tuple[DataFrame, int, int]:
    """Checkpoint distinct edges, larger node first. Return them with total and changed counts."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    edges = df.filter(src != dst).select(*endpoints, is_changed.alias("moved"))
    edges = edges.groupBy("node", "target").agg(F.max("moved").alias("moved"))
    observation = Observation()
    metrics = F.count("*").alias("links"), F.count_if("moved").alias("moved")
    edges = checkpoint(edges.observe(observation, *metrics)).drop("moved")
    return edges, observation.get["links"], observation.get["moved"]

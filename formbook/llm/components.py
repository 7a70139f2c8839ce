"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.frames import store
from formbook.operators.joins import salted_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two integer columns. Each iteration applies the small-star and large-star steps of Kiveris
    et al. (2014), which preserve connectivity and never increase the edge count, until only stars remain.
    The iteration count is roughly logarithmic in a component's diameter. Every iteration is materialised.
    """
    endpoint_columns = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    ).where("node > root")
    edges = store(edges.distinct(), "links")
    while True:
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        edges, small_star_changed = _relink_to_min_neighbour(
            edges, "node", F.expr("IF(root = least, node, root)")
        )
        # Large-star: connect each node's larger neighbours to its minimum neighbour, if it has a smaller one.
        edges, large_star_changed = _relink_to_min_neighbour(
            edges, "root", F.col("node")
        )
        if not small_star_changed and not large_star_changed:
            return edges


def _relink_to_min_neighbour(
    edges: DataFrame, join_key: str, node: Column
) -> tuple[DataFrame, bool]:
    """Connect ``node`` to the minimum neighbour of each edge's ``join_key`` endpoint, and report if any edge changed."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least")
    relinked = (
        salted_lookup(edges, min_neighbours, [join_key], F.xxhash64("node", "root"))
        .select(
            node.alias("node"),
            F.coalesce("least", "root").alias("root"),
            F.expr("least != root AS moved"),
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
    stored = store(relinked, "links")
    return stored.drop("moved"), not stored.where("moved").isEmpty()


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same components, linking each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]

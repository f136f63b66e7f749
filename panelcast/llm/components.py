"""Connected components: in-memory union-find and a distributed implementation."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.runtime import materialize


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, keeping ``roots[i]`` the smallest member of i's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, which takes a number of steps polylogarithmic in the
    component size. Adjacency lists are never collected: the minimum neighbour is aggregated,
    materialized and joined back, so Spark can split a high-degree node's edges across tasks.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("least")
    endpoints = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    while True:
        edges = materialize(edges.filter(node != root).distinct())
        incidences = edges.unionByName(
            edges.select(root.alias("node")), allowMissingColumns=True
        )
        non_star_nodes = materialize(
            incidences.groupBy("node")
            .agg(F.min("root").alias("least"), F.count("*").alias("degree"))
            .filter(min_neighbour.isNotNull() & (F.col("degree") > 1))
            .select(node.alias("root"), "least")
        )
        if non_star_nodes.isEmpty():
            return edges

        edges = edges.join(non_star_nodes, "root", "left").select(
            node, F.least(root, min_neighbour).alias("root")
        )
        min_roots = materialize(edges.groupBy("node").agg(F.min("root").alias("least")))
        edges = (
            edges.join(min_roots, "node")
            .select(root, min_neighbour)
            .union(min_roots)
            .toDF("node", "root")
        )

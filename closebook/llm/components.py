"""Compute connected components from an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from closebook.operators.joins import lookup
from closebook.sources.scratch import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest id in its component.

    That id is the ``component_id``; the root node itself is omitted from the output. Uses the
    alternating large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count and converge in a few
    iterations even on long chains.
    """
    left, right = df.columns
    edges_df = df.select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    while True:
        edges_df = materialize(edges_df.where("high <> low").distinct())
        adjacency_df = edges_df.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        unconverged_df = materialize(
            adjacency_df.groupBy("node")
            .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
            .where("lowest < node AND degree > 1")
            .selectExpr("node AS low", "lowest")
        )
        if unconverged_df.count() == 0:
            return edges_df.selectExpr("high AS node", "low AS component_id")
        # Connect each node's larger neighbours to its smallest neighbour (large-star), then do the
        # same for its smaller neighbours (small-star).
        edges_df = lookup(edges_df, unconverged_df, ["low"], ["high"])
        edges_df = edges_df.selectExpr("high", "coalesce(lowest, low) AS low")
        min_ids_df = edges_df.groupBy("high").agg(
            F.min("low").alias("lowest"), F.max("low").alias("top")
        )
        min_ids_df = materialize(min_ids_df.where("lowest < top").drop("top"))
        edges_df = lookup(edges_df, min_ids_df, ["high"], ["low"]).selectExpr(
            "if(low > lowest, low, high) AS high", "coalesce(lowest, low) AS low"
        )


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node in a task, given edges as node indices.

    Emitting only these roots reduces a task's output to at most one edge per node.
    """
    parent = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent

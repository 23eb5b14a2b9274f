"""Connected components for graphs with numeric node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from pitchflow.llm.rows import skew_safe_join
from pitchflow.session import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node id in its component, given (`left`, `right`) edges.

    Root nodes have no output row. Alternates large-star and small-star steps (Kiveris et al., 2014) until
    every component is a star. Each iteration halves the length of a chain and never increases the edge count.
    """
    edges_df = pairs_df.select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    while True:
        edges_df = materialize(edges_df.filter("high != low").distinct())
        neighbour_stats_df = materialize(_aggregate_neighbours(edges_df))
        if neighbour_stats_df.filter("n_lower > 0 AND n_lower + n_rows > 1").isEmpty():
            return edges_df.selectExpr("high AS node", "low AS root")
        min_neighbour_df = neighbour_stats_df.filter(
            "n_lower > 0 AND n_rows > 0"
        ).selectExpr("node AS low", "least", "n_rows")
        # Large-star: reconnect each node's higher neighbours to its minimum neighbour.
        edges_df = materialize(
            skew_safe_join(edges_df, min_neighbour_df, ["low"]).selectExpr(
                "high", "coalesce(least, low) AS low"
            )
        )
        # Small-star: connect each node and its lower neighbours to its minimum neighbour.
        min_neighbour_df = materialize(
            edges_df.groupBy("high").agg(
                F.min("low").alias("least"), count("*").alias("n_rows")
            )
        )
        rewired_df = skew_safe_join(
            edges_df, min_neighbour_df.filter("n_rows > 1"), ["high"], "inner"
        )
        edges_df = min_neighbour_df.selectExpr("high", "least AS low").union(
            rewired_df.select("low", "least")
        )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply new edges with a task-local union-find, labelling each index with the minimum index in its component."""
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return each node's minimum lower neighbour and its lower (`n_lower`) and higher (`n_rows`) neighbour counts."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, low, low, CAST(NULL AS BIGINT)) AS (node, lower)"
    )
    return endpoints_df.groupBy("node").agg(
        F.min("lower").alias("least"),
        count("lower").alias("n_lower"),
        count_if(col("lower").isNull()).alias("n_rows"),
    )

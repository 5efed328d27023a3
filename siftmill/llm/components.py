"""In-memory and distributed connected components algorithms."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, isnotnull, when

from siftmill.operators.joins import lookup_join
from siftmill.workspace import materialize_as_table, observe_metrics


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges between nodes 0 to n - 1, labelling each with the smallest node in its component."""
    while not np.array_equal(
        left_labels := labels[left], right_labels := labels[right]
    ):
        np.minimum.at(
            labels,
            np.maximum(left_labels, right_labels),
            np.minimum(left_labels, right_labels),
        )
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
    return labels


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from ``node`` to a smaller ``parent``, map each node to its component's root.

    The root is the smallest node and has no row of its own. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected components in MapReduce and beyond", so path
    lengths halve each round, the edge count never grows, and no task collects a whole component.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("least")
    edges = materialize_as_table(edges)
    while True:
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        large_star = (
            lookup_join(edges, grandparents, ["parent"])
            .groupBy("node", coalesce("grandparent", "parent").alias("parent"))
            .agg(bool_or(isnotnull("grandparent")).alias("moved"))
            .withColumn("least", F.min("parent").over(Window.partitionBy("node")))
        )
        observed, metrics = observe_metrics(
            large_star, moved=count_if(col("moved") | (parent != min_parent))
        )
        small_star = observed.select(
            when(parent == min_parent, node).otherwise(parent), min_parent
        )
        edges = materialize_as_table(small_star.toDF("node", "parent"))
        if not metrics.get["moved"]:
            return edges

"""Resolve the root of each node in a parent-child hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from siftmill.operators.joins import lookup_join
from siftmill.workspace import materialize_as_table, observe_metrics


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given unique rows of ``node`` and ``parent``.

    ``parent`` must be null, for a root, or reference another row's node. Both results are null
    for nodes that are in a cycle or lead into one.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of length n takes
    about log2(n) iterations. If an iteration resolves no nodes, only cycles remain. Each iteration
    is materialized to truncate the lineage.
    """
    is_root = col("parent").isNull()
    paths_df = edges_df.select(
        "node",
        coalesce("parent", "node").alias("target"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("settled"),
    )
    is_resolved = col("settled")
    prev_unresolved_count = None
    while True:
        paths_df, observation = observe_metrics(paths_df, open=count_if(~is_resolved))
        paths_df = materialize_as_table(paths_df)
        unresolved_count = observation.get["open"]
        if unresolved_count in (0, prev_unresolved_count):
            break
        paths_df = _jump_pointers(paths_df)
        prev_unresolved_count = unresolved_count
    return paths_df.select(
        "node",
        when(is_resolved, col("target")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
    )


def _jump_pointers(paths_df: DataFrame) -> DataFrame:
    """Advance each node's pointer to its target's target.

    A root points to itself with depth 0, so resolved nodes are unchanged.
    """
    next_hop_df = paths_df.select(
        col("node").alias("target"),
        struct("target", "depth", "settled").alias("onward"),
    )
    # Targets converge on the few nodes near the roots, so the join key is skewed.
    return lookup_join(paths_df, next_hop_df, ["target"], "inner").select(
        "node",
        "onward.target",
        (col("depth") + col("onward.depth")).alias("depth"),
        "onward.settled",
    )

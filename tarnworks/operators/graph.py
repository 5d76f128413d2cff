"""Iterative graph algorithms on DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarnworks.operators.joins import HOT_KEY_MIN_ROWS, find_hot_keys, salted_join
from tarnworks.session import checkpoint

ITERATIONS_PER_CHECKPOINT = 10


def trace_roots(
    nodes_df: DataFrame, group_cols: Sequence[str], node_col: str, parent_col: str
) -> DataFrame:
    """Replace `parent_col` with each node's root and its depth below that root.

    Expects one row per group and node. A node is a root if its parent is null or missing from
    its group. Root and depth are null if the parent chain leads to a cycle. Pointer jumping
    doubles the distance covered in each iteration, so a chain of n nodes takes log2(n) iterations.
    """
    passthrough_cols = [column for column in nodes_df.columns if column != parent_col]
    join_keys = [*group_cols, "root"]

    def join_ancestors(
        pending_df: DataFrame, row_count: int, lookup_df: DataFrame, how: str
    ) -> DataFrame:
        hot_keys = (
            find_hot_keys(pending_df, join_keys)
            if row_count >= HOT_KEY_MIN_ROWS
            else []
        )
        return salted_join(pending_df, lookup_df, join_keys, hot_keys, how)

    nodes_df, _, unresolved_count = _checkpoint_and_count(
        nodes_df.withColumnRenamed(parent_col, "root"), F.lit(False)
    )
    parent_lookup_df = nodes_df.select(
        *group_cols,
        F.col(node_col).alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
    )
    is_root = F.isnull("depth")
    initial_df = join_ancestors(
        nodes_df, unresolved_count, parent_lookup_df, "left"
    ).select(
        *passthrough_cols,
        F.when(is_root, F.col(node_col)).otherwise(F.col("root")).alias("root"),
        F.zeroifnull("depth").alias("depth"),
        is_root.alias("settled"),
    )
    current_df, resolved_count, unresolved_count = _checkpoint_and_count(
        initial_df, F.col("settled")
    )

    resolved_dfs: list[DataFrame] = []
    # If an iteration resolves no nodes, all remaining nodes lead to cycles.
    while resolved_count and unresolved_count:
        ancestors_df = reduce(DataFrame.unionByName, resolved_dfs, current_df).select(
            *group_cols,
            F.col(node_col).alias("root"),
            F.struct("root", "depth", "settled").alias("ahead"),
        )
        next_df = join_ancestors(
            current_df.filter(~F.col("settled")),
            unresolved_count,
            ancestors_df,
            "inner",
        ).select(
            *passthrough_cols,
            "ahead.root",
            (F.col("depth") + F.col("ahead.depth")).alias("depth"),
            "ahead.settled",
        )
        resolved_dfs.append(current_df.filter("settled"))
        current_df, resolved_count, unresolved_count = _checkpoint_and_count(
            next_df, F.col("settled")
        )

    result_cols = (
        F.when(F.col("settled"), F.col(name)).alias(name) for name in ("root", "depth")
    )
    return reduce(DataFrame.unionByName, resolved_dfs, current_df).select(
        *passthrough_cols, *result_cols
    )


def _checkpoint_and_count(
    nodes_df: DataFrame, is_resolved: Column
) -> tuple[DataFrame, int, int]:
    """Checkpoint the nodes, counting resolved and unresolved nodes in the same pass."""
    observation = Observation()
    metrics = (
        F.count_if(is_resolved).alias("settled"),
        F.count_if(~is_resolved).alias("unsettled"),
    )
    checkpointed_df = checkpoint(nodes_df.observe(observation, *metrics))
    return checkpointed_df, observation.get["settled"], observation.get["unsettled"]


def compute_pagerank(
    pairs_df: DataFrame,
    group_cols: Sequence[str],
    src_col: str,
    dst_col: str,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Compute PageRank on the undirected, unweighted graph formed by each group's node pairs.

    Returns the group columns, node, degree and score. Scores start at 1, so a group's scores sum
    to its node count. Edges are deduplicated and self-loops are dropped.
    """
    unique_edges_df = (
        pairs_df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            *group_cols,
            F.least(src_col, dst_col).alias("low"),
            F.greatest(src_col, dst_col).alias("high"),
        )
        .distinct()
    )
    bidirectional_edges = F.array(
        F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour")),
        F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour")),
    )
    edges_df = checkpoint(
        unique_edges_df.select(*group_cols, F.inline(bidirectional_edges))
    )
    node_keys = [*group_cols, "node"]
    hot_keys = find_hot_keys(edges_df, node_keys)

    degree = F.count("*").alias("degree")
    scores_df = edges_df.groupBy(*node_keys).agg(degree, F.lit(1.0).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = checkpoint(scores_df)
        contributions_df = scores_df.select(
            *node_keys, (F.col("score") / F.col("degree")).alias("vote")
        )
        # The edges are shuffled once for all iterations, and a hash join avoids sorting them.
        scores_df = (
            salted_join(
                edges_df, contributions_df.hint("shuffle_hash"), node_keys, hot_keys
            )
            .groupBy(*group_cols, F.col("neighbour").alias("node"))
            .agg(degree, (1 - damping + damping * F.sum("vote")).alias("score"))
        )
    return scores_df

"""Find near-duplicate vectors by sorted projection passes (Charikar, 2002).

Each pass sorts the vectors of a label by random-hyperplane bits and compares each with a window of
its neighbours (`projections`). Verified pairs from all passes are merged into connected components.
Dense groups that overflow the window are compared in tiles to find the links the windows missed.
Links are then counted exactly within each component. A component's core is known to be a clique,
so pairs within it need no comparisons.
"""

from collections.abc import Callable
from itertools import pairwise
from math import acos, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.llm.arrays import as_numpy
from tarnworks.llm.components import (
    connected_components,
    local_components,
    with_component,
)
from tarnworks.llm.projections import (
    ProjectionPasses,
    to_scaled_matrix,
    group_rows_by_dimension,
)
from tarnworks.llm.tasks import (
    Columns,
    attach,
    map_groups,
    map_slices,
    skew_join,
    materialize,
)
from tarnworks.llm.tiles import (
    STRIPE_WEIGHT,
    Pairs,
    assign_all_pairs_tiles,
    compare_tiles,
    count_links,
)
from tarnworks.session import checkpoint

_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    window: int = 64,
    recall: float = 0.999,
    seed: int = 0,
    stripe_vectors: float = STRIPE_WEIGHT,
) -> DataFrame:
    """Link same-label vectors (vec_id, embedding, label) with cosine similarity >= `threshold`.

    Similarity is computed in double precision, and no pair below the threshold is linked. The
    number of passes grows with the size of the largest label, so a pair exactly at the threshold
    is found with probability `recall` regardless of label density. Identical vectors are
    deduplicated before comparison. A large group with similarities just below the threshold takes
    quadratic work, split into tiles of bounded size.

    Returns vec_id, n_links (number of other vectors linked directly), component_id (smallest vec_id
    in the connected component) and kept (whether vec_id equals component_id). A vector has no links
    if its label is null or it is null, empty, all zeros or has a null or non-finite element.
    Vectors of different dimensions are never linked. Rows with a null vec_id are dropped, duplicate
    rows count once but each produce an output row, and other columns are ignored. Empty input
    produces empty output.
    """
    passes = ProjectionPasses(threshold, window, recall, seed)
    keyed = _add_comparison_keys(vectors)
    by_digest = keyed.filter("usable").groupBy("scope", "digest")
    nodes = materialize(
        by_digest.agg(
            F.min("vec_id").alias("node"),
            F.count_distinct("vec_id").alias("copies"),
            F.first("content").alias("content"),
        ),
        "distinct_vectors",
    )
    candidate_groups, dense_groups = passes.candidates(nodes)
    candidate_ids = candidate_groups.select("node").union(dense_groups.select("node"))
    candidates = attach(
        nodes.drop("scope", "digest"), candidate_ids, ["node"], "left_semi"
    )
    contents = materialize(candidates, "candidate_vectors")
    components = _materialize_components(
        _find_verified_edges(candidate_groups, contents, threshold)
    )

    def find_links(tile_vectors: pa.Array) -> Callable[[slice], Pairs]:
        return lambda rows: np.nonzero(
            _compute_similarity_mask(tile_vectors[rows], threshold)
        )

    tiles = _tile_dense_groups(dense_groups, components, stripe_vectors)
    extra_links = materialize(
        compare_tiles(tiles, contents, find_links).drop("n_links"), "crowd_links"
    )
    if not extra_links.isEmpty():
        components = _materialize_components(extra_links.union(components))

    members = nodes.drop("content").withColumn("weight", F.lit(1.0))
    members = checkpoint(
        with_component(members, _add_core_flag(components, contents, threshold))
    )
    in_core = F.coalesce("in_core", F.lit(True))
    link_counts = checkpoint(
        count_links(members, contents, find_links, stripe_vectors, in_core)
    )
    component = F.coalesce("component", "vec_id")
    vector_keys = checkpoint(keyed.select("vec_id", "scope", "digest"))
    return skew_join(vector_keys, link_counts, ["scope", "digest"], "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _add_comparison_keys(vectors: DataFrame) -> DataFrame:
    """Add a blocking key (`scope`) and a hash that identifies duplicates within it (`digest`)."""
    content = F.col("embedding")
    vec_id = F.col("vec_id").cast("bigint")
    is_finite = F.forall(content, lambda value: F.abs(value) < float("inf"))
    is_usable = (
        F.isnotnull("label") & is_finite & F.exists(content, lambda value: value != 0)
    )
    rows = vectors.filter(vec_id.isNotNull()).select(
        vec_id.alias("vec_id"),
        F.xxhash64("label", F.size(content)).alias("scope"),
        content.alias("content"),
        F.coalesce(is_usable, F.lit(False)).alias("usable"),
    )
    # Unusable vectors use their vec_id as the digest, which matches nothing and avoids join skew.
    content_hash = F.array(*(F.xxhash64(F.lit(salt), "content") for salt in range(2)))
    digest = F.when(F.col("usable"), content_hash).otherwise(F.array("vec_id"))
    return rows.withColumn("digest", digest)


def _find_verified_edges(
    candidate_groups: DataFrame, contents: DataFrame, threshold: float
) -> DataFrame:
    """Verify each candidate group's pairs and return edges (node, target) spanning its components."""

    def verify_groups(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        pairs = [
            np.add(
                np.nonzero(
                    _compute_similarity_mask(batch["content"][start:stop], threshold)
                ),
                start,
            )
            for start, stop in pairwise(offsets)
        ]
        ids = as_numpy(batch["node"])
        targets = ids[local_components(len(batch), *np.hstack(pairs))]
        return {"node": ids[targets != ids], "target": targets[targets != ids]}

    rows = attach(contents.drop("copies"), candidate_groups, ["node"], "inner")
    keys = ["scope", "huddle"]
    schema = "node bigint, target bigint"
    return map_groups(
        rows, keys, verify_groups, schema, sized_by="content", order=["node"]
    )


def _materialize_components(links: DataFrame) -> DataFrame:
    """Materialize the connected components as a table so Spark has accurate size statistics.

    A checkpoint keeps a size estimate that each join multiplies, eventually stalling query planning.
    """
    return materialize(connected_components(links), "vector_components")


def _tile_dense_groups(
    dense_groups: DataFrame, components: DataFrame, stripe_vectors: float
) -> DataFrame:
    """Assign tiles that cover every pair in a dense group that is not already connected.

    A loose cluster overflows the window again in every pass, so the dense groups of a scope are
    pooled into one block when that needs fewer comparisons than one block per group.
    """
    unpooled = dense_groups.withColumnRenamed("crowd", "block").withColumn(
        "pooled", F.lit(False)
    )
    pooled = unpooled.withColumns(
        {"block": F.col("scope"), "pooled": F.lit(True)}
    ).distinct()
    members = checkpoint(with_component(unpooled.union(pooled), components))
    keys = ["scope", "pooled", "block"]
    sizes = members.groupBy(*keys, "component").count()
    largest = F.max(F.struct("count", "component")).component.alias("largest")
    cost = (F.pow(F.sum("count"), 2) - F.pow(F.max("count"), 2)).alias("cost")
    blocks = checkpoint(sizes.groupBy(*keys).agg(largest, cost).filter("cost > 0"))
    pooling_savings = F.sum(
        F.when(F.col("pooled"), -F.col("cost")).otherwise(F.col("cost"))
    )
    strategy_by_scope = blocks.groupBy("scope").agg(
        (pooling_savings > 0).alias("pooled")
    )
    selected_blocks = skew_join(blocks, strategy_by_scope, ["scope", "pooled"])
    members = checkpoint(
        skew_join(members, selected_blocks, keys).withColumn("weight", F.lit(1.0))
    )
    return assign_all_pairs_tiles(
        members, stripe_vectors, settled=F.col("component") == F.col("largest")
    )


def _add_core_flag(
    components: DataFrame, contents: DataFrame, threshold: float
) -> DataFrame:
    """Add `in_core`, true for nodes within half the threshold angle of their component's root.

    By the triangle inequality, any two such nodes in a component are linked.
    """
    min_cosine = cos(acos(threshold) / 2) + _ROUNDING_MARGIN

    def flag_core_nodes(batch: pa.RecordBatch) -> Columns:
        cosines = np.empty(len(batch))
        for rows in group_rows_by_dimension(batch["content"]).values():
            node_matrix, root_matrix = (
                to_scaled_matrix(batch[name].take(rows))
                for name in ("content", "first")
            )
            norms = np.linalg.norm(node_matrix, axis=1) * np.linalg.norm(
                root_matrix, axis=1
            )
            cosines[rows] = (node_matrix * root_matrix).sum(axis=1) / norms
        in_core = cosines >= min_cosine
        return {
            "node": batch["node"],
            "component": batch["component"],
            "in_core": in_core,
        }

    vectors = contents.select("node", "content")
    roots = components.select("component").distinct()
    root_vectors = checkpoint(
        attach(vectors.toDF("component", "first"), roots, ["component"], "inner")
    )
    member_vectors = checkpoint(attach(vectors, components, ["node"], "inner"))
    schema = "node bigint, component bigint, in_core boolean"
    return map_slices(
        skew_join(member_vectors, root_vectors, ["component"]),
        flag_core_nodes,
        schema,
        "content",
    )


def _compute_similarity_mask(vectors: pa.Array, threshold: float) -> np.ndarray:
    """Return a strictly upper triangular mask of the pairs with cosine similarity >= `threshold`."""
    matrix = to_scaled_matrix(vectors)
    dot_products = matrix @ matrix.T
    squared_norms = dot_products.diagonal()
    return np.triu(
        dot_products / np.sqrt(np.outer(squared_norms, squared_norms)) >= threshold, 1
    )

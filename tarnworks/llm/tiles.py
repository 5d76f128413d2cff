"""Pairwise comparison of nodes within blocks, split into tasks of bounded size.

Members are rows of (block, node, weight). Each block is hash-partitioned into stripes with a total
weight of about `STRIPE_WEIGHT`, and a tile contains one or two stripes. Pairs are never shuffled:
the task that compares a tile returns one row per linked node.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.llm.arrays import as_numpy
from tarnworks.llm.components import local_components
from tarnworks.llm.tasks import Columns, attach, map_groups, skew_join
from tarnworks.session import checkpoint

STRIPE_WEIGHT = 256.0

_TILE_KEY = ["block", "low", "high"]

Pairs = tuple[np.ndarray, np.ndarray]

# Takes the contents of a batch of tiles and returns a function that maps one tile's row slice to
# its linked pairs, as tile-relative indices without duplicates or self-pairs.
LinkFinder = Callable[[pa.Array], Callable[[slice], Pairs]]


def assign_overlapping_tiles(members: DataFrame, stripe_weight: float) -> DataFrame:
    """Assign members to tiles at linear cost: one tile per small block or stripe of a large block.

    A large block, flagged `is_split`, is partitioned twice with different salts. Not all of its
    pairs are compared, but similar members end up connected.
    """
    n_stripes = F.ceil(F.sum("weight") / stripe_weight).alias("n_stripes")
    is_split = F.col("n_stripes") > 1
    salt = F.explode(F.sequence(F.lit(0), is_split.cast("int")))
    stripe = F.col("cut") * F.col("n_stripes") + _hash_to_stripe("n_stripes", "cut")
    return (
        _with_block_totals(members, n_stripes)
        .withColumn("cut", salt)
        .withColumns(
            {"stripe": stripe, "low": stripe, "high": stripe, "is_split": is_split}
        )
    )


def assign_all_pairs_tiles(
    members: DataFrame, stripe_weight: float, settled: Column | None = None
) -> DataFrame:
    """Assign tiles that cover each pair in a block once, unless both members are `settled`."""
    settled = F.lit(False) if settled is None else settled

    def count_stripes(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / stripe_weight
        )

    totals = count_stripes(~settled).alias("n_open"), count_stripes(settled).alias(
        "n_settled"
    )
    stripe = F.when(settled, F.col("n_open") + _hash_to_stripe("n_settled")).otherwise(
        _hash_to_stripe("n_open")
    )
    n_partners = F.col("n_open") + F.when(settled, 0).otherwise(F.col("n_settled"))
    return (
        _with_block_totals(members, *totals)
        .filter(F.col("n_open") > 0)
        .withColumn("stripe", stripe)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {
                "low": F.least("stripe", "partner"),
                "high": F.greatest("stripe", "partner"),
            }
        )
    )


def compare_tiles(
    tiles: DataFrame, contents: DataFrame, find_links: LinkFinder
) -> DataFrame:
    """Join the contents (node, copies, content) to their tiles and compare them within each tile.

    Returns one row per tile and linked node: node, target (the smallest node in its connected
    component within the tile) and n_links (the total copies of its neighbours in this tile).
    """

    def compare_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        find_tile_links = find_links(batch["content"])
        pairs = [
            np.add(find_tile_links(slice(start, stop)), start)
            for start, stop in pairwise(offsets)
        ]
        left, right = np.hstack(pairs)
        nodes, copies, stripes = (
            as_numpy(batch[name]) for name in ("node", "copies", "stripe")
        )
        is_single_stripe = as_numpy(batch["low"]) == as_numpy(batch["high"])
        pair_mask = is_single_stripe[left] | (stripes[left] != stripes[right])
        n_links = np.zeros(len(batch), np.int64)
        for src, dst in ((left, right), (right, left)):
            np.add.at(n_links, src[pair_mask], copies[dst[pair_mask]])
        targets = nodes[local_components(len(batch), left[pair_mask], right[pair_mask])]
        is_linked = n_links > 0
        return {
            "node": nodes[is_linked],
            "target": targets[is_linked],
            "n_links": n_links[is_linked],
        }

    tile_contents = attach(
        contents, tiles.select("node", *_TILE_KEY, "stripe"), ["node"], "inner"
    )
    schema = "node bigint, target bigint, n_links bigint"
    return map_groups(
        tile_contents,
        _TILE_KEY,
        compare_batch,
        schema,
        sized_by="content",
        order=["node"],
    )


def count_links(
    nodes: DataFrame,
    contents: DataFrame,
    find_links: LinkFinder,
    stripe_weight: float,
    in_core: Column | None = None,
) -> DataFrame:
    """Add n_links to materialized nodes (node, component, weight, copies), exact per component.

    The count includes a node's own duplicates and all copies of each neighbour. Nodes matching
    `in_core` are known to form a clique, so links among them are counted without comparison.
    """
    members = nodes.withColumnRenamed("component", "block")
    tile_links = compare_tiles(
        assign_all_pairs_tiles(members, stripe_weight, in_core), contents, find_links
    )
    known_count = F.col("copies")
    if in_core is not None:
        core_sizes = (
            nodes.filter(in_core)
            .groupBy("component")
            .agg(F.sum("copies").alias("core"))
        )
        nodes = skew_join(nodes, checkpoint(core_sizes), ["component"], "left")
        known_count = F.when(in_core, F.col("core")).otherwise(known_count)
    link_counts = nodes.join(
        tile_links.groupBy("node").agg(F.sum("n_links").alias("found")), "node", "left"
    )
    return link_counts.withColumn(
        "n_links", F.zeroifnull("found") + known_count - 1
    ).drop("found", "core")


def _with_block_totals(members: DataFrame, *totals: Column) -> DataFrame:
    """Join per-block aggregates to the members, dropping single-member blocks."""
    block_totals = members.groupBy("block").agg(
        F.count("*").alias("n_members"), *totals
    )
    return skew_join(
        members, checkpoint(block_totals.filter(F.col("n_members") > 1)), ["block"]
    )


def _hash_to_stripe(n_stripes_col: str, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("block", "node", *salt_cols), F.col(n_stripes_col))

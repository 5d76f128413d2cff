"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.columns import ColumnOrName, as_column

# 2**14 buckets: 16 kB per sketch at most, with a standard error of 0.8%.
DISTINCT_SKETCH_PRECISION = 14

# With n counters, a frequent-items sketch's error is at most this / n of the total item count.
FREQUENT_ITEMS_ERROR = 3.5
FREQUENT_ITEMS_SALT_BUCKETS = 64


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    value = as_column(value)
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_PRECISION
    )


def estimate_distinct_by_period(
    sketches_df: DataFrame,
    key_col: str,
    period: Column,
    sketch_col: str,
    output_col: str,
) -> DataFrame:
    """Merge sketches to estimate distinct counts per key and period, plus an 'all' period rollup.

    Distinct counts are not additive across periods, but their sketches can be merged.
    """
    return (
        sketches_df.select(
            key_col,
            F.explode(F.array(period, F.lit("all"))).alias("period"),
            sketch_col,
        )
        .groupBy(key_col, "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(output_col))
    )


def frequent_items(
    df: DataFrame, item_col: str, min_share: float, tolerance: float, output_col: str
) -> DataFrame:
    """Return items that make up at least `min_share` of non-null values, with estimated counts.

    All such items are returned, and none below `min_share - tolerance`. The count error is at
    most `tolerance` times the number of values. Only sketches are shuffled, and they are merged
    in two stages so that no task receives a sketch from every input split.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("expected 0 < tolerance < min_share <= 1")
    num_counters = F.lit(math.ceil(2 * FREQUENT_ITEMS_ERROR / tolerance))
    max_items = F.lit(math.ceil(1 / (min_share - tolerance / 2)))
    salt = F.spark_partition_id() % FREQUENT_ITEMS_SALT_BUCKETS
    partial_sketches_df = (
        df.filter(F.col(item_col).isNotNull())
        .select(item_col, salt.alias("lane"))
        .groupBy("lane")
        .agg(
            F.call_function("approx_top_k_accumulate", item_col, num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    # Without a grouping key, a task that has no sketch to merge fails in Spark 4.1.
    merged_df = partial_sketches_df.groupBy(F.lit("all lanes")).agg(
        F.call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = F.call_function("approx_top_k_estimate", "sketch", max_items)
    return (
        merged_df.select("total", F.inline(top_items))
        .filter(F.col("count") >= F.col("total") * (min_share - tolerance / 2))
        .select(F.col("item").alias(item_col), F.col("count").alias(output_col))
    )

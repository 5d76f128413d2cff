"""Ordered running aggregates for keys with too many rows for a single task.

A window partitioned by the key would sort all of a hot key's rows in one task. Instead, rows
are range-partitioned evenly on the key and ordering columns, each partition is scanned
independently, and only one aggregate per key and partition is carried over to later partitions.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.functions.columns import ColumnOrName
from tarnworks.session import checkpoint

_RANGE = "_range"
_CARRY = "_carry"


def with_max_before(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum `value` over preceding rows with the same key, or null if there are none.

    If `value` is a struct that starts with the ordering columns, this gives the previous row.
    The ordering must have no ties within a key.
    """
    return _with_running_aggregate(
        df, key_cols, order_by, value, output_col, F.max, F.greatest
    )


def with_min_before(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the minimum `value` over preceding rows with the same key, or null if there are none."""
    return _with_running_aggregate(
        df, key_cols, order_by, value, output_col, F.min, F.least
    )


def with_row_number(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based bigint row number per key, or a global one if `key_cols` is empty."""

    def compute_row_number(local_count: Column, offset: Column) -> Column:
        return F.zeroifnull(local_count) + F.zeroifnull(offset) + 1

    return _with_running_aggregate(
        df, key_cols, order_by, F.lit(1), output_col, F.sum, compute_row_number
    )


def _with_running_aggregate(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Spark samples the range bounds, so checkpoint to give both plans the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*key_cols, *order_by).withColumn(
            _RANGE, F.spark_partition_id()
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    local_window = (
        Window.partitionBy(*key_cols, _RANGE)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    carry_window = (
        Window.partitionBy(*key_cols).orderBy(_RANGE).rowsBetween(*preceding_frame)
    )

    # Only keys spanning a partition boundary carry over: at most one row per shuffle partition.
    carry_df = (
        partitioned_df.groupBy(*key_cols, _RANGE)
        .agg(aggregate(value).alias(_CARRY))
        .withColumn(_CARRY, aggregate(F.col(_CARRY)).over(carry_window))
        .filter(F.col(_CARRY).isNotNull())
    )
    join_condition = reduce(
        Column.__and__,
        (
            F.col(f"ranged.{key}").eqNullSafe(F.col(f"carries.{key}"))
            for key in (*key_cols, _RANGE)
        ),
    )
    return (
        partitioned_df.withColumn(output_col, aggregate(value).over(local_window))
        .alias("ranged")
        .join(F.broadcast(carry_df).alias("carries"), join_condition, "left")
        .select("ranged.*", _CARRY)
        .withColumn(output_col, combine(F.col(output_col), F.col(_CARRY)))
        .drop(_RANGE, _CARRY)
    )

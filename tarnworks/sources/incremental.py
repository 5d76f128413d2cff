"""Incrementally load deduplicated, partitioned tables. Cost scales with the batch, not the table.

A row's partition is derived from the row itself, such as the date of its timestamp. Its
duplicates can therefore only be in that partition, and no other partition is read.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarnworks.sources.namespace import Namespace, rebalance_for_write

MAX_LISTED_SLICES = 10_000

# For batches up to this size, one 8-byte hash per row is broadcast.
SMALL_BATCH_ROWS = 1_000_000

# A table of partial results is compacted after this many appends.
APPENDS_PER_FOLD = 200


@dataclass(frozen=True)
class BatchScope:
    """A batch's partition pruning filter, and whether its row hashes can be broadcast."""

    slices: Column
    is_small: bool


def compute_batch_scope(batch_df: DataFrame, column: str) -> BatchScope:
    """Compute the scope from per-partition row counts. Too many partitions disable pruning."""
    # Collect values as strings, because Python cannot pass dates such as 0001-01-01 back to Spark.
    counts_df = (
        batch_df.groupBy(column).count().select(F.col(column).cast("string"), "count")
    )
    counts = dict(counts_df.take(MAX_LISTED_SLICES + 1))
    if len(counts) > MAX_LISTED_SLICES:
        return BatchScope(F.lit(True), is_small=False)
    data_type = batch_df.schema[column].dataType
    partition_values = [
        F.lit(value).cast(data_type) for value in counts if value is not None
    ]
    in_batch = F.col(column).isin(partition_values)
    predicate = (
        in_batch | F.isnull(column)
        if None in counts
        else in_batch & F.isnotnull(column)
    )
    return BatchScope(predicate, is_small=sum(counts.values()) <= SMALL_BATCH_ROWS)


def find_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, scope: BatchScope
) -> DataFrame:
    """Return the batch's distinct rows that are not in `existing_df`, using null-safe equality.

    A single aggregation replaces a distinct and an anti-join, and combines duplicates before
    the shuffle. A few late rows can touch whole daily partitions, so for a small batch the
    existing rows are first narrowed by a semi-join on the row hash.
    """
    columns = [
        F.col(field.name).cast(field.dataType) for field in batch_df.schema.toNullable()
    ]
    existing_df = existing_df.filter(scope.slices).select(*columns)
    if scope.is_small:
        row_hash = F.xxhash64(*batch_df.columns)
        batch_hashes_df = F.broadcast(batch_df.select(row_hash.alias("_digest")))
        existing_df = existing_df.join(
            batch_hashes_df, row_hash == F.col("_digest"), "left_semi"
        )
    tagged_df = batch_df.withColumn("_stored", F.lit(False)).unionByName(
        existing_df.withColumn("_stored", F.lit(True))
    )
    grouped_df = tagged_df.groupBy(*batch_df.columns).agg(
        F.max("_stored").alias("_stored")
    )
    return grouped_df.filter(~F.col("_stored")).drop("_stored")


def append_new_rows(
    target: Namespace,
    table: str,
    df: DataFrame,
    partition_col: str,
    scope: BatchScope | None = None,
) -> int:
    """Append the distinct rows that are not yet in the table, and return the number written.

    Existing files are never modified, so an interruption leaves the table readable and a retry
    adds only the missing rows. Pass the batch's `scope` if it is already computed.
    """
    target.ensure_table(table, df.schema, [partition_col])
    scope = scope or compute_batch_scope(df, partition_col)
    new_df = rebalance_for_write(
        find_new_rows(df, target.table(table), scope), [partition_col]
    )
    observation = Observation()
    target.append(table, new_df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def append_and_compact(
    target: Namespace,
    table: str,
    partial_df: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
) -> None:
    """Append partial results that are merged on read, and periodically compact the table."""
    target.ensure_table(table, partial_df.schema)
    existing_df = target.table(table)
    # Files from the same write share an ID: part-<task>-<write ID>.
    write_ids = {
        path.rsplit("/", 1)[1].split("-")[2] for path in existing_df.inputFiles()
    }
    if len(write_ids) >= APPENDS_PER_FOLD:
        target.replace(table, compact(existing_df))
    target.append(table, partial_df)


def rewrite_affected_partitions(
    target: Namespace, table: str, batch_df: DataFrame, partition_col: str
) -> None:
    """Overwrite each affected partition with the deduplicated union of its rows and the batch's.

    This writes more than `append_new_rows`, but leaves each partition in a few large files. Spark
    drops an old partition just before moving the new one in, so the new partitions are also
    staged in `<table>_redo` until the overwrite completes. After an interruption they are
    replayed with the next batch.
    """
    target.ensure_table(table, batch_df.schema, [partition_col])
    redo_table = f"{table}_redo"
    if target.has_table(redo_table):
        batch_df = batch_df.unionByName(target.table(redo_table))
    existing_df = target.table(table).filter(
        compute_batch_scope(batch_df, partition_col).slices
    )
    target.replace(redo_table, batch_df.unionByName(existing_df).distinct())
    target.replace_slices(table, target.table(redo_table), [partition_col])
    target.replace(redo_table, batch_df.limit(0))

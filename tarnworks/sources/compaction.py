"""Compact the small files of a partitioned table into fewer large ones, without changing the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnworks.operators.joins import lookup_join
from tarnworks.session import checkpoint
from tarnworks.sources.incremental import compute_batch_scope
from tarnworks.sources.namespace import Namespace

ROWS_PER_FILE = 1_000_000

_OLD_FILE = "_old_file"
_NEW_FILE = "_new_file"
_FIRST_PLACE = "_first_place"


def compact_partitions(
    target: Namespace, table: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite each partition into the fewest files `rows_per_file` allows, unless already compact.

    Each task writes one file, so a skewed partition is spread over many tasks. Partitions are staged
    in the table `<table>_compacting` until they are overwritten; after an interruption, the next
    compaction or load resumes from there. Returns each partition's row_count and files_before.
    """
    if rows_per_file < 1:
        raise ValueError("a file must hold one row at least")
    finish_compaction(target, table)
    df = target.table(table)
    partition_cols = target.current_edition(table).slice_by
    if not partition_cols:
        raise LookupError(f"{table} has no slices to compact")
    old_file_path = F.col("_metadata.file_path")
    file_stats_df = checkpoint(
        df.groupBy(*partition_cols, old_file_path.alias(_OLD_FILE)).count()
    )

    # Number the rows so that each partition starts at a multiple of rows_per_file. The first window
    # holds one row per table partition, and the second one row per file in a partition.
    keyed_df = file_stats_df.withColumn("slice", F.struct(*partition_cols))
    files_needed = F.ceil(F.sum("count") / rows_per_file)
    needs_compaction = (F.count("*") > files_needed) | (F.max("count") > rows_per_file)
    to_compact_df = (
        keyed_df.groupBy("slice")
        .agg(F.when(needs_compaction, files_needed).alias("needed"))
        .dropna()
    )
    first_file_id = F.sum("needed").over(Window.orderBy("slice")) - F.col("needed")
    row_offset = F.sum("count").over(
        Window.partitionBy("slice").orderBy(_OLD_FILE)
    ) - F.col("count")
    offsets_df = checkpoint(
        keyed_df.join(
            to_compact_df.withColumn("first_file", first_file_id), "slice"
        ).select(
            partition_cols[0],
            _OLD_FILE,
            (F.col("first_file") * rows_per_file + row_offset).alias(_FIRST_PLACE),
        )
    )
    if not offsets_df.isEmpty():
        metadata_cols = {
            _OLD_FILE: old_file_path,
            _NEW_FILE: F.col("_metadata.row_index"),
        }
        new_file_id = F.floor(
            (F.col(_FIRST_PLACE) + F.col(_NEW_FILE)) / rows_per_file
        ).cast("int")
        affected_df = df.withColumns(metadata_cols).filter(
            compute_batch_scope(offsets_df, partition_cols[0]).slices
        )
        joined_df = lookup_join(
            affected_df, offsets_df.drop(partition_cols[0]), [_OLD_FILE]
        )
        target.replace(
            _staging_table_name(table),
            joined_df.select(*df.columns, new_file_id.alias(_NEW_FILE)),
        )
        finish_compaction(target, table)
    agg_exprs = F.sum("count").alias("row_count"), F.count("*").alias("files_before")
    return file_stats_df.groupBy(*partition_cols).agg(*agg_exprs)


def finish_compaction(target: Namespace, table: str) -> None:
    """Overwrite any partitions staged by a compaction. Call this before appending to the table."""
    if not target.has_table(_staging_table_name(table)):
        return
    staged_df = target.table(_staging_table_name(table))
    partition_cols = target.current_edition(table).slice_by
    if (max_file_id := staged_df.agg(F.max(_NEW_FILE)).first()[0]) is not None:
        repartitioned_df = staged_df.repartitionById(max_file_id + 1, _NEW_FILE).drop(
            _NEW_FILE
        )
        target.replace_slices(table, repartitioned_df, partition_cols, gather=False)
        target.replace(_staging_table_name(table), staged_df.limit(0))


def _staging_table_name(table: str) -> str:
    return f"{table}_compacting"

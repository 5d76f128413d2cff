"""Scheduled incremental load that appends each feed file once, plus raw table maintenance.

Raw tables are partitioned by landed_day, and each row records the run number that loaded it.
Executors list the feed and compare it with the stored log of loaded files, so new files are
found in any folder, however old. Malformed lines in untidy CSV feeds go to a rejects table.
"""

from collections.abc import Iterator, Mapping
from itertools import islice
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.numbers import parse_digits, sum_or_zero
from tarnworks.functions.paths import extract_partition_value
from tarnworks.session import checkpoint
from tarnworks.sources.appends import AppendLog
from tarnworks.sources.compaction import (
    ROWS_PER_FILE,
    compact_partitions,
    finish_compaction,
)
from tarnworks.sources.csv_files import rejects_table_name
from tarnworks.sources.dated_folders import FOLDER_KEYS, with_landed_day
from tarnworks.sources.files import (
    Source,
    read_listed_files,
    read_rejected_lines,
    require_files,
)
from tarnworks.sources.listing import list_files
from tarnworks.sources.namespace import Namespace, rebalance_for_write

# Limits the number of paths held in memory and the work lost if a run is interrupted.
FILES_PER_BATCH = 10_000


def get_append_log(target: Namespace, table: str) -> AppendLog:
    """Return the log of batches and files that scheduled loads have appended to a raw table."""
    return AppendLog(target, table, "loads")


def load_new_files(
    feed: Source, target: Namespace, run_number: int, max_files: int = FILES_PER_BATCH
) -> Mapping[str, int]:
    """Append files that have not been loaded yet. To resume an interrupted run, reuse its number.

    Returns the feed's test metrics (`build_test_metrics`) for the whole table without scanning it.
    """
    spark = target.spark
    append_log = get_append_log(target, feed.table)
    require_files(spark, feed)
    finish_compaction(target, feed.table)
    batch_id = len(append_log)
    if append_log.finish(batch_id - 1):
        _append_rejected_lines(feed, target, batch_id - 1)

    all_files = list_files(spark, feed.root, feed.pattern)
    new_files = checkpoint(
        all_files.join(append_log.source_paths(), "path", "left_anti")
    )
    pending_batches = _iter_path_batches(new_files, max_files)
    while (paths := next(pending_batches, [])) or batch_id == 0:
        batch_df = with_landed_day(read_listed_files(spark, feed, paths))
        batch_df = batch_df.withColumn("run_number", F.lit(run_number))
        if feed.is_read_by_line:
            batch_df = rebalance_for_write(batch_df, ["landed_day"])
        target.ensure_table(feed.table, batch_df.schema, ["landed_day"])
        append_log.append(
            batch_id, batch_df, feed.tests, {"run_number": run_number}, paths
        )
        _append_rejected_lines(feed, target, batch_id)
        batch_id += 1
    return append_log.note(batch_id - 1)["totals"]


def read_batch_partitions(target: Namespace, table: str, batch_ids: range) -> DataFrame:
    """Read the given batches from their partitions. May include rows from other batches."""
    log_entries = [
        get_append_log(target, table).note(batch_id) for batch_id in batch_ids
    ]
    days = {day for entry in log_entries for day in entry["slices"]}
    in_partitions = F.col("landed_day").isin(
        [F.lit(day).try_cast("date") for day in days]
    )
    in_runs = F.col("run_number").isin([entry["run_number"] for entry in log_entries])
    return target.table(table).filter(
        (in_partitions | F.isnull("landed_day")) & in_runs
    )


def count_rows_per_run(raw_df: DataFrame) -> DataFrame:
    """Count total rows and late rows (dated before they landed) per run and landed day."""
    is_late = F.col("timestamp").cast("date") < F.col("landed_day")
    return raw_df.groupBy("run_number", "landed_day").agg(
        F.count("*").alias("row_count"), F.count_if(is_late).alias("late_rows")
    )


def compact_raw_sales(
    target: Namespace, table: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact a raw sales table and return the daily control totals after compaction."""
    stats_before = compact_partitions(target, table, rows_per_file).drop("row_count")
    agg_exprs = (
        F.count("*").alias("row_count"),
        sum_or_zero("amount_cents").alias("amount_cents"),
        F.size(F.collect_set(F.hour("landed_at"))).cast("bigint").alias("load_hours"),
        F.size(F.collect_set("_metadata.file_path"))
        .cast("bigint")
        .alias("files_after"),
    )
    stats_after = target.table(table).groupBy("landed_day").agg(*agg_exprs)
    return stats_after.join(stats_before, "landed_day", "left").select(
        "landed_day",
        "row_count",
        "amount_cents",
        "load_hours",
        "files_before",
        "files_after",
    )


def _append_rejected_lines(feed: Source, target: Namespace, batch_id: int) -> None:
    """Idempotently append a loaded batch's malformed lines. The next run retries if interrupted."""
    table = rejects_table_name(feed.table)
    if not feed.is_read_by_line or get_append_log(target, table).finish(batch_id):
        return
    lines = read_rejected_lines(
        target.spark, feed, get_append_log(target, feed.table).paths_of(batch_id)
    )
    partition_cols = {
        key: parse_digits(extract_partition_value("file_path", key), "int")
        for key in FOLDER_KEYS
    }
    rejects = with_landed_day(lines.withColumns(partition_cols)).select(
        *lines.columns, "landed_day"
    )
    target.ensure_table(table, rejects.schema, ["landed_day"])
    get_append_log(target, table).append(
        batch_id, rebalance_for_write(rejects, ["landed_day"])
    )


def _iter_path_batches(files: DataFrame, max_files: int) -> Iterator[list[str]]:
    """Yield path batches in date order, so each writes to few partitions even across stores.

    A multi-batch backlog is sorted once and fetched to the driver about one batch at a time.
    """
    sort_cols = [
        *(extract_partition_value("path", key) for key in FOLDER_KEYS),
        F.col("path"),
    ]
    rows = files.orderBy(*sort_cols).take(max_files + 1)
    if len(rows) > max_files:
        partitioned_files = files.repartitionByRange(
            ceil(files.count() / max_files), *sort_cols
        )
        rows = partitioned_files.sortWithinPartitions(*sort_cols).toLocalIterator()
    paths = (row.path for row in rows)
    while batch := list(islice(paths, max_files)):
        yield batch

"""Ingest a lake feed's files exactly once as they arrive, into a table partitioned by landed_day.

A file stream tracks every path it has processed. Each landing month therefore has its own stream
and checkpoint, so that file listing and tracked state stay bounded as the lake grows.
"""

import time
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarnworks.sources import storage
from tarnworks.sources.appends import AppendLog
from tarnworks.sources.dated_folders import with_landed_day
from tarnworks.sources.files import (
    WITH_LINEAGE,
    Source,
    read_listed_files,
    require_files,
    stream_source,
)
from tarnworks.sources.namespace import Namespace
from tarnworks.streaming.sinks import for_each_batch

# Limits how much work is lost when a micro-batch is interrupted.
FILES_PER_BATCH = 10_000

_MONTH_GLOB = "year=*/month=*"


def poll_lake(
    feed: Source, target: Namespace, poll_seconds: float | None = None
) -> None:
    """Ingest new files for every month of the feed. If `poll_seconds` is set, keep polling."""
    require_files(target.spark, feed)
    empty_df = with_landed_day(
        read_listed_files(target.spark, replace(feed, columns=WITH_LINEAGE), [])
    )
    target.ensure_table(feed.table, empty_df.schema, ["landed_day"])
    while True:
        for month in storage.find(target.spark, feed.root, _MONTH_GLOB):
            start_month_ingest(feed, target, month).awaitTermination()
        if poll_seconds is None:
            return
        time.sleep(poll_seconds)


def start_month_ingest(
    feed: Source,
    target: Namespace,
    month: str,
    max_files: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the rows of the new files below a folder such as year=2026/month=1, with lineage."""
    source = replace(
        feed, pattern=feed.pattern.replace(_MONTH_GLOB, month), columns=WITH_LINEAGE
    )
    stream_df = with_landed_day(stream_source(target.spark, source, max_files))
    target.ensure_table(feed.table, stream_df.schema, ["landed_day"])
    writer_id = month.replace("=", "").replace("/", "_")
    append_log = AppendLog(target, feed.table, writer_id)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not append_log.finish(batch_id):
            append_log.append(batch_id, batch_df)

    return for_each_batch(
        stream_df, write_batch, target, f"{feed.table}_{writer_id}", interval
    )

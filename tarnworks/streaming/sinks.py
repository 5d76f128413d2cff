"""Streaming sinks that write to a namespace, which also holds the query's checkpoint.

Without an interval, a query processes the available data and stops, which suits scheduled jobs.
With a trigger interval such as '1 minute', it keeps running.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarnworks.sources.namespace import Namespace


def append_to_table(
    stream: DataFrame, target: Namespace, table: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row exactly once. Files from uncommitted batches are not visible to readers."""
    target.ensure_table(table, stream.schema)
    writer = _build_stream_writer(stream, target, table, interval)
    return writer.format("parquet").toTable(target.qualified(table))


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    target: Namespace,
    table: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each batch and its ID. It must be idempotent, as batches can replay."""
    return (
        _build_stream_writer(stream, target, table, interval)
        .outputMode(mode)
        .foreachBatch(handler)
        .start()
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a batch within the context to avoid repeating expensive parsing on each use."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def _build_stream_writer(
    stream: DataFrame, target: Namespace, table: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = target.progress_folder(table)
    return stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )

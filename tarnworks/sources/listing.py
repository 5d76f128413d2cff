"""List data lake files and read large numbers of small files in parallel on the executors."""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.paths import matches_pattern
from tarnworks.sources import storage

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Directories at this depth, such as year/month, are distributed across the tasks.
PARALLEL_LISTING_DEPTH = 2

# A task emits a record batch once its buffered files reach this total size.
BYTES_PER_HANDOVER = 8 * 2**20


def list_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return the root-relative `path` of each file matching a pattern that includes directories.

    Executors list through `pyarrow.fs`. As in Spark, names that start with '.' or '_' are hidden.
    """
    dirs = storage.find(
        spark, root, "/".join(pattern.split("/")[:-1][:PARALLEL_LISTING_DEPTH])
    )
    num_tasks = max(min(len(dirs), spark.sparkContext.defaultParallelism), 1)
    walk_dirs = partial(_walk, storage.qualify_path(spark, root), dirs)
    paths_df = spark.range(len(dirs), numPartitions=num_tasks).mapInArrow(
        walk_dirs, "path string"
    )
    return paths_df.filter(
        matches_pattern("path", pattern) & ~F.col("path").rlike("/[._]")
    )


def read_whole_files(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Return one row per path: file_path (relative to the root) and body (the file's text).

    Spark's readers would look up each path again, first sequentially and then in one task per
    path, which takes far longer than reading a small file. Here each task reads a subset of files.
    """
    num_tasks = max(min(len(paths), spark.sparkContext.defaultParallelism), 1)
    read_files = partial(_read, storage.qualify_path(spark, root), paths)
    indices_df = spark.range(len(paths), numPartitions=num_tasks)
    files_df = indices_df.mapInArrow(read_files, "file_path string, body binary")
    # Cast in Spark: Arrow strings must be valid UTF-8, while Spark strings can hold any bytes.
    return files_df.withColumn("body", F.col("body").cast("string"))


def _read(
    root: str, paths: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = fs.FileSystem.from_uri(quote(root, safe=":/@"))
    records, buffered_bytes = [], 0
    for path in (
        paths[index] for batch in batches for index in batch["id"].to_pylist()
    ):
        with filesystem.open_input_stream(f"{base}/{path}") as stream:
            body = stream.read()
        records.append({"file_path": path, "body": body})
        buffered_bytes += len(body)
        if buffered_bytes >= BYTES_PER_HANDOVER:
            yield pa.RecordBatch.from_pylist(records)
            records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _walk(
    root: str, dirs: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = fs.FileSystem.from_uri(quote(root, safe=":/@"))
    for batch in batches:
        for directory in (f"{base}/{dirs[index]}" for index in batch["id"].to_pylist()):
            if filesystem.get_file_info(directory).type == fs.FileType.Directory:
                entries = filesystem.get_file_info(
                    fs.FileSelector(directory, recursive=True)
                )
                paths = [
                    entry.path.removeprefix(f"{base}/")
                    for entry in entries
                    if entry.is_file
                ]
                yield pa.record_batch({"path": pa.array(paths, pa.string())})

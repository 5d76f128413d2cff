"""Batch and streaming readers for file sources defined by a root, a path pattern and a schema."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.functions.paths import matches_pattern, path_tail, get_partition_keys
from tarnworks.operators.expectations import Expectation
from tarnworks.operators.schema import ColumnSpec, project, union_conformed
from tarnworks.sources import storage
from tarnworks.sources.csv_files import (
    infer_header_schema,
    parse_by_header,
    parse_records,
    get_rejected_lines,
)
from tarnworks.sources.listing import read_whole_files

FORMATS_BY_SUFFIX = {
    ".csv": "csv",
    ".json": "json",
    ".jsonl": "json",
    ".parquet": "parquet",
}

# Compression suffixes that Spark's reader supports but `read_whole_files` does not.
SPARK_ONLY_SUFFIXES = (".deflate", ".gzip", ".lz4", ".snappy", ".zstd")

# RFC 4180 with a header. Spark reads text equal to nullValue as null. With a sentinel that no
# file contains, only unquoted empty fields become null and "" stays an empty string.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "nullValue": uuid.uuid4().hex,
    "mode": "FAILFAST",
}
READ_OPTIONS = {"csv": CSV_OPTIONS, "json": {"mode": "FAILFAST"}, "parquet": {}}

# By default a stream skips files a week older than the newest one. That would miss copied
# files, which keep their modification time.
MAX_FILE_AGE = "36500d"

# Column specs can reference the load time as well as the file's columns and Spark's _metadata.
LOAD_TIME = "_load_time"
WITH_LINEAGE = (
    "*",
    ColumnSpec("_metadata.file_path", cast="string", name="raw_uri"),
    ColumnSpec(LOAD_TIME, cast="timestamp", name="ingested_at"),
)


@dataclass(frozen=True)
class Source:
    """A set of files and the table they are loaded into.

    Attributes:
        table: The name of the target table.
        root: A directory or URI, which must exist.
        pattern: A glob relative to the root. '*' matches within one path segment, and
            key=value partition directories populate the schema columns of the same name.
        schema: The file schema. Optional only for `untidy` CSV, whose columns are then strings.
        format: 'csv', 'json', 'parquet', or 'auto' to infer it from the pattern's suffix.
        untidy: Whether to validate CSV line by line and skip malformed lines, which reads each
            file whole. Otherwise a malformed record fails the load.
        required: Whether to raise an error if no file matches. Otherwise the result is empty.
        columns: The projection to apply, for example `WITH_LINEAGE`.
        tests: The data quality tests to run on the loaded table.
    """

    table: str
    root: str
    pattern: str
    schema: StructType | None = None
    format: str = "auto"
    untidy: bool = False
    required: bool = False
    columns: tuple[ColumnSpec | str, ...] = ("*",)
    tests: tuple[Expectation, ...] = ()

    def __post_init__(self) -> None:
        if self.file_format not in READ_OPTIONS:
            raise ValueError(f"unknown format {self.format!r} for {self.table}")
        if self.schema is None and not self.is_read_by_line:
            raise ValueError(
                f"{self.table} needs a schema: inferred types change with the data"
            )

    @property
    def file_format(self) -> str:
        return infer_format(self.pattern) if self.format == "auto" else self.format

    @property
    def is_read_by_line(self) -> bool:
        return self.untidy and self.file_format == "csv"


def infer_format(path: str) -> str:
    """Infer the file format from the path's suffix."""
    for suffix, file_format in FORMATS_BY_SUFFIX.items():
        if path.lower().endswith(suffix):
            return file_format
    supported = ", ".join(FORMATS_BY_SUFFIX)
    raise ValueError(
        f"cannot tell the format of {path!r}: its suffix is none of {supported}"
    )


def read_source(
    spark: SparkSession, source: Source, only: Sequence[str] = ()
) -> DataFrame:
    """Read the source, optionally limited to partition directories matching the globs in `only`.

    Directories are passed to Spark instead of files, so that the executors do the file listing.
    """
    require_files(spark, source)
    if source.is_read_by_line:
        return _parse_lines(read_text_files(spark, source.root, source.pattern), source)
    reader, (dir_glob, _, file_glob) = _build_reader(
        spark, source
    ), source.pattern.rpartition("/")
    patterns = [source.pattern]
    if get_partition_keys(source.pattern):
        reader = reader.options(recursiveFileLookup=True, pathGlobFilter=file_glob)
        patterns = only or [dir_glob]
    globs = [storage.build_glob(source.root, pattern) for pattern in patterns]
    try:
        df = reader.load(globs)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = reader.load(
            [glob for glob in globs if storage.has_glob_match(spark, glob)]
        )
    return _project_source_columns(df, source)


def read_listed_files(
    spark: SparkSession, source: Source, paths: Sequence[str]
) -> DataFrame:
    """Read only the given files of the source. Paths are relative to its root."""
    if source.is_read_by_line:
        return _parse_lines(_read_listed_texts(spark, source, paths), source)
    return _project_source_columns(
        _build_reader(spark, source).load(_resolve_paths(source, paths)), source
    )


def read_rejected_lines(
    spark: SparkSession, source: Source, paths: Sequence[str] | None = None
) -> DataFrame:
    """Return the malformed lines skipped in an `untidy` source, with their file and the reason.

    If `paths` is given, only those files are read, as in `read_listed_files`.
    """
    if paths is None:
        files_df = read_text_files(spark, source.root, source.pattern)
    else:
        files_df = _read_listed_texts(spark, source, paths)
    schema = source.schema or infer_header_schema(files_df, source.pattern)
    return get_rejected_lines(files_df, source.pattern, schema)


def read_text_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return one row per matching file: file_path (relative to the root) and body (its text).

    Small files are spread over many directories, which a glob would list sequentially. Here the
    executors list them, and the path filter prunes other files before they are opened.
    """
    *dir_parts, file_glob = pattern.split("/")
    reader = spark.read.options(
        wholetext=True, recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    full_pattern = storage.join_path(
        storage.absolute_path(spark, root), pattern
    ).lstrip("/")
    file_uri = F.col("_metadata.file_path")
    return (
        reader.load(storage.build_glob(root, ""), "text")
        .filter(
            matches_pattern(
                path_tail(file_uri, full_pattern.count("/") + 1), full_pattern
            )
        )
        .select(path_tail(file_uri, len(dir_parts) + 1), "value")
        .toDF("file_path", "body")
    )


def read_by_suffix(
    spark: SparkSession, root: str, patterns: Sequence[str], schema: StructType
) -> DataFrame:
    """Read and union a multi-format feed, recording each row's format in file_format."""
    sources = [Source(pattern, root, pattern, schema) for pattern in patterns]
    return union_conformed(
        [
            read_source(spark, source).select(
                F.lit(source.file_format).alias("file_format"), "*"
            )
            for source in sources
        ]
    )


def stream_source(
    spark: SparkSession, source: Source, max_files: int | None = None
) -> DataFrame:
    """Stream the source, reading each file once and at most `max_files` per micro-batch."""
    if source.is_read_by_line:
        raise ValueError(f"{source.table} is untidy CSV, which is only read in batches")
    require_files(spark, source)
    reader = spark.readStream.format(source.file_format).schema(source.schema)
    reader = reader.options(**READ_OPTIONS[source.file_format], maxFileAge=MAX_FILE_AGE)
    if get_partition_keys(source.pattern):
        reader = reader.option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _project_source_columns(
        reader.load(storage.build_glob(source.root, source.pattern)), source
    )


def require_files(spark: SparkSession, source: Source) -> None:
    """Raise FileNotFoundError if the root is missing, or a required source has no files."""
    if not storage.exists(spark, source.root):
        raise FileNotFoundError(
            f"the root {source.root} of {source.table} does not exist"
        )
    glob = storage.build_glob(source.root, source.pattern)
    if source.required and not storage.has_glob_match(spark, glob):
        raise FileNotFoundError(f"there is no {source.pattern} below {source.root}")


def _build_reader(spark: SparkSession, source: Source) -> DataFrameReader:
    reader = spark.read.format(source.file_format).schema(source.schema)
    return reader.options(**READ_OPTIONS[source.file_format])


def _resolve_paths(source: Source, paths: Sequence[str]) -> list[str]:
    return [
        storage.build_glob(f"{source.root}/{path}", "").rstrip("/") for path in paths
    ]


def _read_listed_texts(
    spark: SparkSession, source: Source, paths: Sequence[str]
) -> DataFrame:
    if not any(path.lower().endswith(SPARK_ONLY_SUFFIXES) for path in paths):
        return read_whole_files(spark, source.root, paths)
    relative_path = path_tail("_metadata.file_path", source.pattern.count("/") + 1)
    text_df = spark.read.text(_resolve_paths(source, paths), wholetext=True)
    return text_df.select(relative_path, "value").toDF("file_path", "body")


def _parse_lines(files_df: DataFrame, source: Source) -> DataFrame:
    if source.schema is None:
        return project(parse_by_header(files_df, source.pattern), source.columns)
    return project(
        parse_records(files_df, source.pattern, source.schema), source.columns
    )


def _project_source_columns(df: DataFrame, source: Source) -> DataFrame:
    if partition_keys := get_partition_keys(source.pattern):
        # Recursive lookup also finds files nested deeper than the pattern, so filter them out.
        depth = source.pattern.split(f"{partition_keys[0]}=", 1)[1].count("/") + 1
        partition_path = F.substring_index("_metadata.file_path", "/", -depth)
        df = df.filter(partition_path.startswith(f"{partition_keys[0]}="))
        for key in set(partition_keys).intersection(source.schema.names):
            after_key = F.substring_index(
                F.concat(F.lit("/"), partition_path), f"/{key}=", -1
            )
            value = F.substring_index(after_key, "/", 1)
            value = F.when(value.contains("%"), path_tail(value, 1)).otherwise(value)
            df = df.withColumn(key, value.try_cast(source.schema[key].dataType))
    schema_cols = [f"`{name}`" for name in source.schema.names]
    columns = [
        col
        for spec in source.columns
        for col in (schema_cols if spec == "*" else [spec])
    ]
    return project(df.withColumn(LOAD_TIME, F.current_timestamp()), columns)

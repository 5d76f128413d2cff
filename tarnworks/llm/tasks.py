"""Arrow UDF, join and materialization helpers shared by the corpus operators."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnworks.functions.columns import quoted
from tarnworks.llm import worker
from tarnworks.llm.arrays import as_numpy, iter_chunk_ranges, find_run_offsets
from tarnworks.operators.joins import find_hot_keys, salted_join
from tarnworks.session import new_scratch_path
from tarnworks.sources.storage import create_binary_file, qualify_path

# Bytes of text processed at a time. Intermediate arrays can be dozens of times larger.
SLICE_BYTES = 2**20

# Per-row overhead counted towards the slice size, so slices of empty texts are also bounded.
ROW_BYTES = 32

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]
Batches = Iterator[pa.RecordBatch]

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield columns keyed by name."""
    _ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        worker.begin_task()
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` to batch slices bounded by the byte size of the `sized_by` column."""
    return map_partitions(
        df, lambda batches: map(func, slices(batches, sized_by)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    sized_by: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to slices of complete groups, passing the group offsets within each slice.

    Unlike `applyInArrow`, this batches many small groups into one call. Keys must be non-null
    integers, and the caller must bound the group size.
    """

    def find_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_offsets(*(as_numpy(batch[key]) for key in keys))

    def process_partition(batches: Batches) -> Iterator[Columns]:
        last_group: list[pa.RecordBatch] = []
        for batch_slice in slices(batches, sized_by):
            batch = pa.concat_batches([*last_group, batch_slice])
            offsets = find_group_offsets(batch)[:-1]
            last_group = [batch.slice(offsets[-1])]
            if offsets[-1]:
                yield func(batch.slice(0, offsets[-1]), offsets)
        for batch in last_group:
            yield func(batch, find_group_offsets(batch))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[int, pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each key and its rows from both sides. The caller must bound group size."""
    _ship_library(left.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(
        keys: tuple[pa.Scalar, ...], left_rows: pa.Table, right_rows: pa.Table
    ) -> pa.Table:
        return pa.Table.from_pydict(
            func(keys[0].as_py(), left_rows, right_rows), arrow_schema
        )

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def slices(batches: Batches, sized_by: str = "text") -> Batches:
    """Split batches by the byte size of a string or list column. Rows are never split."""
    for batch in batches:
        column = batch[sized_by]
        is_list = pa.types.is_list(column.type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(
            column
        ).fill_null(0)
        sizes = as_numpy(lengths).astype(np.int64) * (4 if is_list else 1) + ROW_BYTES
        for start, stop in iter_chunk_ranges(sizes, SLICE_BYTES):
            yield batch.slice(start, stop - start)


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop documents with a null doc_id, since results cannot reference them."""
    return docs.where(F.col("doc_id").isNotNull())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that the tasks expect."""
    return pack_columns(docs).drop("others")


def pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting non-text columns in `others` to avoid name collisions.

    Invalid UTF-8 bytes in the text are replaced with U+FFFD.
    """
    other_columns = (quoted(name) for name in docs.drop("text").columns)
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
        F.struct(*other_columns).alias("others"),
    )


def unpack_columns(names: Sequence[str]) -> list[Column]:
    """Return expressions that extract the named columns from the output of `pack_columns`."""
    text, others = F.col("text"), F.col("others")
    return [
        (text if name.lower() == "text" else others[name]).alias(name) for name in names
    ]


def map_documents(
    docs: DataFrame,
    packed_docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Return the documents with the columns that `func` computes for each row of `packed_docs`.

    `packed_docs` is `pack_columns(docs)`, optionally joined with extra columns for `func` to read.
    Computed columns overwrite existing columns of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_schema = (
        packed_docs.select("text", "others").drop(*computed_schema.names).schema
    )

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return {
            **func(batch),
            **{name: batch[name] for name in passthrough_schema.names},
        }

    added_columns = [name for name in computed_schema.names if name != "text"]
    mapped = map_slices(
        packed_docs, process_batch, StructType([*passthrough_schema, *computed_schema])
    )
    return mapped.select(
        *unpack_columns(docs.drop(*added_columns).columns), *added_columns
    )


def attach(
    docs: DataFrame, annotations: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join narrow annotations to documents, using a shuffle hash join to avoid sorting wide rows."""
    return docs.join(annotations.hint("shuffle_hash"), list(keys), how)


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Hot keys are salted. Detecting them takes an extra scan, so `df` should be materialized.
    """
    return salted_join(df, lookup.hint("merge"), keys, find_hot_keys(df, keys), how)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a new Parquet table in the shared scratch directory.

    Unlike a checkpoint, the table is compact and supports column pruning.
    """
    return materialize_at(df, new_scratch_path(df.sparkSession, label))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not already exist, and read it back."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per context, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("tarnworks", resources.files("tarnworks"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = qualify_path(spark, new_scratch_path(spark, "library") + ".zip")
    create_binary_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)

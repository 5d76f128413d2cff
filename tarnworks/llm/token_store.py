"""Token id storage with per-document compression and random access.

Short documents compress poorly on their own, so all documents share one zstandard dictionary,
trained on serialized id arrays. A store is a folder with this layout:

    dictionary.zstd    the shared dictionary
    shards/N.tokens    documents range-partitioned by doc_id, with an index; see `token_shards`
    catalog/           Parquet, one row per shard: its doc_id range and token offset range
    store.json         id width and dictionary hash; written last as the commit marker

Tasks open shards via `pyarrow.fs`, so the folder must be on a shared mount, HDFS, S3, GCS or ABFS.
"""

import hashlib
import json
from collections.abc import Iterator
from itertools import chain, starmap
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnworks.llm.arrays import to_binary_array, as_numpy, lengths_to_offsets
from tarnworks.llm.tasks import (
    Batches,
    Columns,
    drop_null_doc_ids,
    map_partitions,
    map_slices,
    materialize_at,
    select_texts,
)
from tarnworks.llm.token_shards import Codec, ShardReader, write_shard
from tarnworks.llm.tokens import TokenEncoder
from tarnworks.session import get_shuffle_partitions
from tarnworks.sources import storage

# A dictionary helps most at the start of a frame, so training samples are truncated to this size.
SAMPLE_BYTES = 4096

_SHARD_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
)


class TokenStore:
    """Reads a token store committed by `write_token_store`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        metadata = json.loads(storage.read_text(spark, f"{self.folder}/store.json"))
        dictionary = storage.read_bytes(spark, f"{self.folder}/dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != metadata["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {folder} is not the one its shards were made with"
            )
        self.codec = Codec(metadata["id_bytes"], dictionary)
        self._n_shards = metadata["shards"]

    def catalog(self) -> DataFrame:
        """Return one row per shard; `start` is the number of tokens in all preceding shards."""
        reader = self.spark.read.schema(f"{_SHARD_SCHEMA}, start bigint")
        return reader.parquet(f"{self.folder}/catalog")

    def read(self) -> DataFrame:
        """Read all documents, using one task per shard.

        Returns doc_id, start (the number of tokens in all preceding documents), n_tokens and ids
        (little-endian unsigned 32-bit integers).
        """
        folder, codec = self.folder, self.codec

        def scan_shards(batches: Batches) -> Iterator[Columns]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                start = shard["start"]
                with ShardReader(_shard_uri(folder, shard["shard"]), codec) as reader:
                    for doc_ids, documents in reader.scan():
                        columns = _to_columns(doc_ids, documents)
                        offsets = start + lengths_to_offsets(columns["n_tokens"])
                        yield {**columns, "start": offsets[:-1]}
                        start = offsets[-1]

        shards = self.catalog().repartitionById(self._n_shards, "shard")
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_partitions(shards, scan_shards, schema)

    def fetch(self, requested_docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens and ids for the documents whose doc_id is in `requested_docs`.

        Only the relevant shards are opened and frames are located through the offset index, so the
        cost of reading a training subset is proportional to its size. Null and unknown ids are
        skipped, requested ids are deduplicated, and other columns are ignored.
        """
        folder, codec = self.folder, self.codec
        # The task closure captures only two numbers per shard.
        bounds = (
            self.catalog().select("shard", "last_doc_id").toArrow().sort_by("shard")
        )
        shards, upper_bounds = map(as_numpy, bounds.columns)

        def fetch_partition(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                doc_ids = as_numpy(batch["doc_id"])
                shard_indices = np.searchsorted(upper_bounds, doc_ids)
                for i in np.unique(shard_indices[shard_indices < len(shards)]):
                    with ShardReader(_shard_uri(folder, shards[i]), codec) as reader:
                        yield from starmap(
                            _to_columns, reader.scan(doc_ids[shard_indices == i])
                        )

        doc_ids = drop_null_doc_ids(requested_docs).select(
            F.col("doc_id").cast("bigint").alias("doc_id")
        )
        schema = "doc_id bigint, n_tokens bigint, ids binary"
        return map_partitions(
            doc_ids.distinct().orderBy("doc_id"), fetch_partition, schema
        )

    def document(self, doc_id: int) -> list[int]:
        """Return a document's token ids, decompressing only its frame. Raise KeyError if absent."""
        contains_doc_id = F.lit(doc_id).between(
            F.col("first_doc_id"), F.col("last_doc_id")
        )
        if shard := self.catalog().filter(contains_doc_id).first():
            with ShardReader(
                _shard_uri(self.folder, shard.shard), self.codec
            ) as reader:
                if (ids := reader.find(doc_id)) is not None:
                    return ids.tolist()
        raise KeyError(doc_id)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    docs_per_shard: int = 200_000,
    max_sample_docs: int = 2000,
    dictionary_bytes: int = 64 * 2**10,
    level: int = 3,
) -> TokenStore:
    """Tokenize documents and write them to a new folder, in ascending order of doc_id.

    Documents are compressed map-side, so only their frames are shuffled. Each shard holds up to
    about `docs_per_shard` documents. The dictionary is trained on at most `max_sample_docs`
    documents, sampled by a hash of their id. It affects only file size, and is left empty if there
    are too few tokens to train one.

    Every document ends in `end_id`, and a null or empty text encodes to that id alone. Rows with a
    null doc_id are dropped. Rows with duplicate doc ids are all stored, ordered by frame bytes.
    Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    texts = select_texts(drop_null_doc_ids(docs))
    n_docs = texts.count()
    encoder = TokenEncoder(spark, tokenizer_path, end_id)
    codec = _train_codec(texts, n_docs, encoder, max_sample_docs, dictionary_bytes)
    n_shards = max(
        ceil(n_docs / docs_per_shard), min(n_docs, get_shuffle_partitions(spark)), 1
    )
    probabilities = [shard / n_shards for shard in range(1, n_shards + 1)]
    quantiles = F.percentile_approx("doc_id", probabilities, max(10_000, 4 * n_shards))
    upper_bounds = np.array(texts.agg(quantiles).first()[0] or [], np.int64)[:-1]

    def tokenize_and_compress(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.encode(batch["text"])
        return {
            "shard": np.searchsorted(upper_bounds, as_numpy(batch["doc_id"])),
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "frame": list(
                map(codec.compressor(level).compress, codec.serialize(ids, offsets))
            ),
        }

    schema = "shard int, doc_id bigint, n_tokens bigint, frame binary"
    frames = map_slices(texts, tokenize_and_compress, schema)
    storage.make_folder(spark, f"{folder}/shards")
    shards = _write_shards(frames.repartitionById(n_shards, "shard"), folder, codec)
    # An unpartitioned window is safe here: there is only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.zeroifnull(F.sum("n_tokens").over(preceding_shards))
    materialize_at(shards.withColumn("start", start), f"{folder}/catalog")

    metadata = {
        "id_bytes": codec.id_bytes,
        "end_id": end_id,
        "shards": n_shards,
        "dictionary_sha256": hashlib.sha256(codec.dictionary).hexdigest(),
    }
    storage.create_binary_file(spark, f"{folder}/dictionary.zstd", codec.dictionary)
    storage.create_text_file(spark, f"{folder}/store.json", json.dumps(metadata))
    return TokenStore(spark, folder)


def _train_codec(
    texts: DataFrame,
    n_docs: int,
    encoder: TokenEncoder,
    max_sample_docs: int,
    dictionary_bytes: int,
) -> Codec:
    base_codec = Codec(id_bytes=2 if encoder.largest_id < 2**16 else 4)

    def serialize_samples(batch: pa.RecordBatch) -> Columns:
        arrays = base_codec.serialize(*encoder.encode(batch["text"]))
        return {"ids": [array[:SAMPLE_BYTES] for array in arrays]}

    n_buckets = max(ceil(n_docs / max_sample_docs), 1)
    sampled_texts = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)) == 0)
    arrays = map_slices(sampled_texts, serialize_samples, "ids binary")
    samples = [
        bytes(row.ids)
        for row in arrays.orderBy(F.xxhash64("ids")).take(max_sample_docs)
    ]
    dictionary_bytes = min(dictionary_bytes, sum(map(len, samples)) // 10)
    try:
        dictionary = zstandard.train_dictionary(dictionary_bytes, samples, k=200, d=6)
    except zstandard.ZstdError:
        return base_codec
    return Codec(base_codec.id_bytes, dictionary.as_bytes())


def _write_shards(frames: DataFrame, folder: str, codec: Codec) -> DataFrame:
    """Write each partition of frames as one shard and return one metadata row per shard."""

    def write_partition(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = first_batch["shard"][0].as_py()
        token_counts = []

        def record_token_count(batch: pa.RecordBatch) -> pa.RecordBatch:
            token_counts.append(as_numpy(batch["n_tokens"]).sum())
            return batch

        shard_batches = map(record_token_count, chain([first_batch], batches))
        doc_ids = write_shard(_shard_uri(folder, shard), codec, shard_batches)
        yield {
            "shard": [shard],
            "first_doc_id": [doc_ids[0]],
            "last_doc_id": [doc_ids[-1]],
            "n_docs": [len(doc_ids)],
            "n_tokens": [sum(token_counts)],
        }

    return map_partitions(
        frames.sortWithinPartitions("doc_id", "frame"), write_partition, _SHARD_SCHEMA
    )


def _to_columns(doc_ids: np.ndarray, documents: list[np.ndarray]) -> Columns:
    offsets = lengths_to_offsets([len(ids) for ids in documents])
    ids = np.concatenate(documents, dtype="<u4")
    return {
        "doc_id": doc_ids,
        "n_tokens": np.diff(offsets),
        "ids": to_binary_array(ids, offsets * ids.itemsize),
    }


def _shard_uri(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:07}.tokens"

"""File format for a shard of token ids. All numbers are little-endian.

    header   magic (8 bytes), bytes per id (uint32), SHA-256 of the zstandard dictionary (32 bytes)
    frames   one zstandard frame per document, by ascending doc_id
    index    per document: doc_id (int64), file offset and size of its frame (uint64 each)
    trailer  number of documents (uint64)

Reading does not require Spark. A point lookup is a binary search of the index and one small read.
"""

import hashlib
import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem

from tarnworks.llm.arrays import (
    as_numpy,
    flatten_strings,
    lengths_to_offsets,
    iter_chunk_ranges,
    find_run_offsets,
)

MAGIC = b"TARNTOK1"
READ_BYTES = 2**20

_HEADER = struct.Struct("<8sI32s")
_TRAILER = struct.Struct("<Q")
_ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("size", "<u8")])


@dataclass(frozen=True)
class Codec:
    """Serializes and compresses token ids. An empty dictionary means plain zstandard."""

    id_bytes: int
    dictionary: bytes = b""

    @property
    def header(self) -> bytes:
        return _HEADER.pack(
            MAGIC, self.id_bytes, hashlib.sha256(self.dictionary).digest()
        )

    def serialize(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        cast_ids = ids.astype(f"<u{self.id_bytes}")
        return [
            cast_ids[start:stop].tobytes() for start, stop in zip(offsets, offsets[1:])
        ]

    def compressor(self, level: int) -> zstandard.ZstdCompressor:
        # The shard header identifies the dictionary, so omit the dictionary id from each frame.
        return zstandard.ZstdCompressor(
            level, self._loaded(), write_checksum=True, write_dict_id=False
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(self._loaded())

    def _loaded(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def write_shard(
    uri: str, codec: Codec, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Write sorted batches of doc_id and frame, and return the doc ids.

    Writes to a temporary file and renames it on completion, so task retries are idempotent.
    """
    fs, path = _locate(uri)
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    entries = [np.empty(0, _ENTRY)]
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(codec.header)
        for batch in batches:
            frames, offsets = flatten_strings(batch["frame"])
            fields = (
                as_numpy(batch["doc_id"]),
                file.tell() + offsets[:-1],
                np.diff(offsets),
            )
            entries.append(np.rec.fromarrays(fields, dtype=_ENTRY))
            file.write(frames)
        index = np.concatenate(entries)
        file.write(index.tobytes() + _TRAILER.pack(len(index)))
    fs.move(temp_path, path)
    return index["doc_id"]


class ShardReader:
    """Reads one shard file. Rejects files written with a different dictionary."""

    def __init__(self, uri: str, codec: Codec):
        fs, path = _locate(uri)
        self._file = fs.open_input_file(path)
        if self._file.read(_HEADER.size) != codec.header:
            self._file.close()
            raise ValueError(f"{uri} is no token shard of this dictionary")
        index_end = self._file.size() - _TRAILER.size
        (self._count,) = _TRAILER.unpack(self._file.read_at(_TRAILER.size, index_end))
        self._index_start = index_end - self._count * _ENTRY.itemsize
        self._decompressor = codec.decompressor()
        self._id_type = f"<u{codec.id_bytes}"

    def __enter__(self) -> "ShardReader":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first document with this doc_id, or None if not found."""
        position = bisect_left(
            range(self._count), doc_id, key=lambda i: self._entries(i, 1)["doc_id"][0]
        )
        entry = self._entries(position, min(1, self._count - position))
        return self._documents(entry)[0] if doc_id in entry["doc_id"] else None

    def scan(
        self, doc_ids: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield batches of (doc ids, token ids per document) in doc_id order.

        If `doc_ids` is given, only the frames of those documents are read.
        """
        index = self._entries(0, self._count)
        if doc_ids is not None:
            index = index[np.isin(index["doc_id"], doc_ids)]
        for start, stop in iter_chunk_ranges(
            index["size"].astype(np.int64), READ_BYTES
        ):
            yield index["doc_id"][start:stop].copy(), self._documents(index[start:stop])

    def _entries(self, first_entry: int, count: int) -> np.ndarray:
        offset = self._index_start + first_entry * _ENTRY.itemsize
        return np.frombuffer(
            self._file.read_at(count * _ENTRY.itemsize, offset), _ENTRY
        )

    def _documents(self, entries: np.ndarray) -> list[np.ndarray]:
        """Read the token ids for each index entry, coalescing contiguous frames into one read."""
        offsets, sizes = (
            entries[field].astype(np.int64) for field in ("offset", "size")
        )
        runs = pairwise(find_run_offsets(offsets - lengths_to_offsets(sizes)[:-1]))
        return [
            ids for start, stop in runs for ids in self._read_run(entries[start:stop])
        ]

    def _read_run(self, entries: np.ndarray) -> list[np.ndarray]:
        base_offset = int(entries["offset"][0])
        data = memoryview(self._file.read_at(int(entries["size"].sum()), base_offset))
        frames = (
            data[offset - base_offset :][:size] for _, offset, size in entries.tolist()
        )
        return [
            np.frombuffer(self._decompressor.decompress(frame), self._id_type)
            for frame in frames
        ]


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))

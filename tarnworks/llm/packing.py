"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each task streams its documents into a fixed number of open windows (bins), so no text is shuffled
and a task buffers at most `open_windows * sequence_length` token ids. Windows still open when a task
ends are marked as leftovers. Later passes merge leftovers from many tasks until one task remains.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import count
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.llm.tasks import (
    Batches,
    Columns,
    drop_null_doc_ids,
    map_partitions,
    slices,
    materialize,
    select_texts,
)
from tarnworks.llm.tokens import TokenEncoder

ID_BYTES = 4

# Each merge task processes the leftovers of this many tasks from the previous pass.
MERGE_FAN_IN = 64

_PACKED_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, doc_tokens bigint, ids binary, "
    "sequence_id bigint, offset bigint, leftover boolean"
)


class _Piece(NamedTuple):
    doc_id: int
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, first: int, length: int) -> "_Piece":
        ids = self.ids[first * ID_BYTES : (first + length) * ID_BYTES]
        return _Piece(self.doc_id, self.start + first, self.doc_tokens, ids)


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


_REMAINING_CAPACITY_KEY = attrgetter("room")


@dataclass(frozen=True)
class _Packer:
    sequence_length: int
    open_windows: int
    max_padding: int

    def pack(
        self, piece_batches: Iterable[Iterable[_Piece]], pass_number: int, is_last: bool
    ) -> Iterator[Columns]:
        """Pack a partition's pieces. Sequence ids combine the pass, partition id and a counter."""
        sequence_ids = count(pass_number << 56 | TaskContext.get().partitionId() << 28)
        windows: list[_Window] = []
        for pieces in piece_batches:
            closed_windows = [
                window
                for piece in pieces
                for start in range(0, piece.length, self.sequence_length)
                for window in self._place(
                    piece.part(start, self.sequence_length), windows
                )
            ]
            yield _windows_to_columns(closed_windows, sequence_ids, leftover=False)
        if is_last:
            self._top_up(windows)
        yield _windows_to_columns(windows, sequence_ids, leftover=not is_last)

    def _place(self, piece: _Piece, windows: list[_Window]) -> Iterator[_Window]:
        """Add a piece to the open windows (sorted fullest first) and yield any that close."""
        if piece.length == self.sequence_length:
            yield _Window(0, [piece])
            return
        if len(windows) == self.open_windows and windows[-1].room < piece.length:
            fullest = windows.pop(0)
            if (remaining_capacity := fullest.room) > self.max_padding:
                fullest.add(piece.part(0, remaining_capacity))
                piece = piece.part(remaining_capacity, piece.length)
            yield fullest
        best_index = bisect_left(windows, piece.length, key=_REMAINING_CAPACITY_KEY)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else _Window(self.sequence_length)
        )
        window.add(piece)
        if window.room:
            insort(windows, window, key=_REMAINING_CAPACITY_KEY)
        else:
            yield window

    def _top_up(self, windows: list[_Window]) -> None:
        """Fill final windows that exceed `max_padding` with tokens from the emptiest windows."""
        for index, window in enumerate(windows):
            while window.room > self.max_padding and index < len(windows) - 1:
                source_window = windows[-1]
                piece = source_window.pieces.pop()
                split_offset = max(piece.length - window.room, 0)
                window.add(piece.part(split_offset, piece.length))
                if split_offset:
                    source_window.pieces.append(piece.part(0, split_offset))
                elif not source_window.pieces:
                    windows.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 4096,
    open_windows: int = 64,
    max_padding: int | None = None,
) -> DataFrame:
    """Tokenize documents and assign every token to exactly one sequence.

    Each piece goes to the best-fitting open window. If it fits none and the `open_windows` limit is
    reached, the fullest window is emitted. A document is split only if it exceeds the sequence
    length, or to fill a window that would otherwise need more than `max_padding` padding tokens
    (by default 1/64 of a sequence). At most one output sequence therefore exceeds that limit.

    Returns one row per piece: doc_id, start (token offset in the document), length, doc_tokens,
    sequence_id (unique, not consecutive), offset (contiguous from 0) and ids (little-endian unsigned
    32-bit integers). Each pass is materialized, so executor loss cannot reassign a piece afterwards.
    Assignments may differ between calls if the input order or partitioning changes.

    Every document ends with `end_id`, and a null or empty text produces only that token. Rows with
    a null doc_id are dropped, duplicate rows are packed separately, and other columns are ignored.
    Ties go to the window that reached that remaining capacity first. Empty input gives empty output.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError("sequence_length and open_windows must be positive")
    max_padding = sequence_length // 64 if max_padding is None else max_padding
    packer = _Packer(sequence_length, open_windows, max_padding)
    encoder = TokenEncoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_pack(batches: Batches) -> Iterator[Columns]:
        return packer.pack(
            (_encode(batch, encoder) for batch in slices(batches)), 0, is_last=False
        )

    passes = [
        _materialize_pieces(
            map_partitions(
                select_texts(drop_null_doc_ids(docs)),
                tokenize_and_pack,
                _PACKED_PIECES_SCHEMA,
            )
        )
    ]
    while (
        n_leftover_tokens := passes[-1]
        .filter("leftover")
        .agg(F.sum("length"))
        .first()[0]
    ):
        n_partitions = ceil(
            n_leftover_tokens / (MERGE_FAN_IN * open_windows * sequence_length)
        )
        passes.append(
            _repack_leftovers(
                passes[-1].filter("leftover"), packer, len(passes), n_partitions
            )
        )
    packed_pieces = reduce(DataFrame.unionByName, passes).filter(~F.col("leftover"))
    return packed_pieces.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: sequence_id, n_tokens, offsets and ids.

    `offsets` holds the start of each piece, for building attention masks. The ids are padded to
    `sequence_length` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens")
    ).otherwise(0)
    padding_hex = F.repeat(
        F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length.cast("int")
    )
    ids_hex = F.array_join(F.transform("pieces.ids", lambda ids: F.hex(ids)), "")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.unhex(F.concat(ids_hex, padding_hex)).alias("ids"),
    )


def _repack_leftovers(
    leftovers: DataFrame, packer: _Packer, pass_number: int, n_partitions: int
) -> DataFrame:
    """Repack the pieces of leftover windows in descending order of length."""

    def repack(batches: Batches) -> Iterator[Columns]:
        piece_batches = (
            (_Piece(**row) for row in batch.to_pylist())
            for batch in slices(batches, "ids")
        )
        return packer.pack(piece_batches, pass_number, is_last=n_partitions == 1)

    partition_id = F.pmod(F.xxhash64("sequence_id"), F.lit(n_partitions)).cast("int")
    sorted_pieces = leftovers.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions(F.desc("length"), "doc_id", "start")
    return _materialize_pieces(
        map_partitions(
            sorted_pieces.select(*_Piece._fields), repack, _PACKED_PIECES_SCHEMA
        )
    )


def _materialize_pieces(pieces: DataFrame) -> DataFrame:
    length = (F.octet_length("ids") / ID_BYTES).cast("bigint")
    return materialize(pieces.withColumn("length", length), "packed_pieces")


def _encode(batch: pa.RecordBatch, encoder: TokenEncoder) -> Iterator[_Piece]:
    ids, offsets = encoder.encode(batch["text"])
    bounds = offsets.tolist()
    for doc_id, start, stop in zip(batch["doc_id"].to_pylist(), bounds, bounds[1:]):
        yield _Piece(doc_id, 0, stop - start, ids[start:stop].tobytes())


def _windows_to_columns(
    windows: list[_Window], sequence_ids: Iterator[int], leftover: bool
) -> Columns:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window.pieces:
            rows.append((*piece, sequence_id, offset, leftover))
            offset += piece.length
    column_names = (*_Piece._fields, "sequence_id", "offset", "leftover")
    return {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }

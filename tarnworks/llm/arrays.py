"""NumPy and Arrow helpers for the work inside a task.

Lists of uneven length are held flat: `values`, and `offsets` with one entry more than there are
lists, so that list i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The constants of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each value of lists with these lengths, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range (start, length), one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of neighbouring rows that are equal in all keys."""
    is_edge = np.ones(len(keys[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_edge)


def iter_chunk_ranges(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut items into (start, stop) ranges that exceed the budget by their last item at most."""
    return pairwise(find_run_offsets(lengths_to_offsets(sizes)[:-1] // budget).tolist())


def as_numpy(column: pa.Array) -> np.ndarray:
    """A column of numbers or booleans without nulls."""
    return column.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Flat values as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The values and offsets of a column of lists. A null list is empty."""
    return lists.flatten(), lengths_to_offsets(
        as_numpy(pc.list_value_length(lists).fill_null(0))
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Flat bytes as a column of byte strings."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a column of strings without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and each text's offsets into them. A null text has none."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    return flatten_lists(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values in order of appearance, and each value's place among them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, as_numpy(encoded.indices)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into uniform 64-bit values, one to one."""
    mixed = (values.astype(np.uint64, copy=False) + np.uint64(1)) * _SPLITMIX_INCREMENT
    for shift, factor in ((30, _SPLITMIX_MULTIPLIER_1), (27, _SPLITMIX_MULTIPLIER_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= factor
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    distinct, places = dictionary_encode(strings)
    hashes = map(xxhash.xxh3_64_intdigest, distinct.cast(pa.binary()).to_numpy(False))
    return np.fromiter(hashes, np.uint64, len(distinct))[places]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A signed 64-bit hash of the `width` values that start at each position where they fit."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= _SPLITMIX_INCREMENT
        combined += hashes[shift : shift + count]
    return mix64(combined).view(np.int64)


def find_sorted(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of those values that a sorted table holds, and their places in the table."""
    places = np.searchsorted(table, values)
    inside = np.flatnonzero(places < len(table))
    found = inside[table[places[inside]] == values[inside]]
    return found, places[found]

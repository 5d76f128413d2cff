"""A character-level language model of the words in a corpus, using hashed n-gram counts."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnworks.llm.arrays import as_numpy, dictionary_encode, flatten_strings, mix64

ORDER = 5
TABLE_SIZE = 2**21

# Symbol for all non-letter characters. It ends a word and resets the history.
BOUNDARY = 0

TOKEN_END = ord("\n")

# Occurrences a history needs to outweigh the lower-order estimate. The base estimate is uniform.
_BACKOFF_WEIGHT = 8.0
_UNIFORM_PROBABILITY = 1 / 64

_SYMBOL_BITS = 12


def to_code_points(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode tokens without line feeds as code points and offsets, ending each with TOKEN_END."""
    data, _ = flatten_strings(pc.binary_join_element_wise(tokens, "", chr(TOKEN_END)))
    code_points = np.frombuffer(
        data.tobytes().decode(errors="replace").encode("utf-32-le"), "<i4"
    )
    return code_points, np.append(0, np.flatnonzero(code_points == TOKEN_END) + 1)


def from_code_points(code_points: np.ndarray) -> pa.Array:
    """Decode the code points produced by `to_code_points` back into tokens."""
    text = code_points.astype("<i4").tobytes().decode("utf-32-le")
    return pc.split_pattern(pa.array([text]), chr(TOKEN_END)).flatten()[:-1]


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map letters to small positive integers and all other characters to BOUNDARY."""
    return _get_symbol_table().take(code_points, mode="clip")


def extend_histories(histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Append one symbol to each history. A history bit-packs the word's most recent symbols."""
    extended = (histories << _SYMBOL_BITS | symbols) & _build_bit_mask(ORDER - 1)
    return np.where(symbols == BOUNDARY, 0, extended)


@dataclass(frozen=True)
class CharacterModel:
    """N-gram and history counts for each order, hashed into TABLE_SIZE buckets."""

    counts: np.ndarray

    @classmethod
    def empty(cls) -> "CharacterModel":
        return cls(np.zeros(TABLE_SIZE, np.int64))

    def add(self, symbols: np.ndarray, weights: np.ndarray) -> None:
        """Update the counts from a symbol sequence, using one weight per position."""
        ngrams = symbols.astype(np.int64)
        in_word = np.ones(len(symbols), bool)
        for lag in range(1, ORDER):
            in_word[lag:] &= symbols[:-lag] != BOUNDARY
            lagged_symbols = (symbols[:-lag] * in_word[lag:]).astype(np.int64)
            ngrams[lag:] |= lagged_symbols << _SYMBOL_BITS * lag
        unique_ngrams, indices = dictionary_encode(pa.array(ngrams))
        totals = np.bincount(indices, weights * (ngrams != 0)).astype(np.int64)
        for order in range(1, ORDER + 1):
            for bucket_ids in _hash_ngrams(as_numpy(unique_ngrams), order):
                np.add.at(self.counts, bucket_ids, totals)

    def log_probabilities(
        self, histories: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's log probability given its history, or 0 for a repeated boundary."""
        ngrams = histories << _SYMBOL_BITS | symbols
        probs = np.full(len(ngrams), _UNIFORM_PROBABILITY)
        for order in range(1, ORDER + 1):
            ngram_counts, history_counts = (
                self.counts[bucket_ids] for bucket_ids in _hash_ngrams(ngrams, order)
            )
            smoothed_counts = (
                np.minimum(ngram_counts, history_counts) + _BACKOFF_WEIGHT * probs
            )
            probs = smoothed_counts / (history_counts + _BACKOFF_WEIGHT)
        return np.where(ngrams == 0, 0.0, np.log(probs))


def _hash_ngrams(ngrams: np.ndarray, order: int) -> tuple[np.ndarray, ...]:
    """Return hash buckets for each `order`-symbol suffix and for the history within that suffix."""
    suffixes = ngrams & _build_bit_mask(order)
    keys = (
        suffixes * 2 * ORDER + order,
        (suffixes >> _SYMBOL_BITS) * 2 * ORDER + ORDER + order,
    )
    return tuple(mix64(key).view(np.int64) & (TABLE_SIZE - 1) for key in keys)


def _build_bit_mask(n_symbols: int) -> int:
    return (1 << _SYMBOL_BITS * n_symbols) - 1


@cache
def _get_symbol_table() -> np.ndarray:
    code_points = np.arange(2**16)
    is_letter = [chr(code_point).isalpha() for code_point in range(len(code_points))]
    return np.where(is_letter, 1 + code_points % _build_bit_mask(1), BOUNDARY).astype(
        np.int16
    )

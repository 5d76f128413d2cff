"""Encode full texts as token ids, using a vocabulary file from the `tokenizers` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tarnworks.llm import worker
from tarnworks.llm.arrays import (
    to_binary_array,
    as_numpy,
    dictionary_encode,
    flatten_strings,
    split_words,
)
from tarnworks.sources.storage import join_path, read_bytes

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Limits on each Python worker's word cache: number of entries and characters per word.
WORD_CACHE_SIZE = 1_000_000
MAX_WORD_LENGTH = 32

# Uncached words are batched into one text for encoding, each followed by this rare separator.
WORDS_PER_CALL = 256
_SEPARATOR = "~"

# Per-word encoding is enabled only if this text and its normalized words encode to the same ids.
_PROBE_TEXT = (
    " It's  One\ttext,\nof 12 .\r\n\n(odd)\x0b\x0cwords.) 's The caf\xe9 a.b,'s end... "
)

_TOKEN_ID_DTYPE = np.dtype("<u4")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. `folder` defaults to the TOKENIZER_DIR env variable."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_FOLDER_VARIABLE}"
        )
    return join_path(folder, name)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a local path or a URI accessible to Spark."""
    return read_bytes(spark, path) if ":/" in path else Path(path).read_bytes()


class TokenEncoder:
    """Encodes texts in any task. Executors get the vocabulary by broadcast, not from its path."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        definition = read_vocabulary(spark, tokenizer_path)
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_buffer(definition).get_vocab().values()
        )
        self._definition: Broadcast[bytes] = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending `end_id` to each text. Nulls count as empty."""
        tokenizer = worker.kept(_CachingTokenizer, self._definition.value)
        ids, offsets = tokenizer.encode(texts.fill_null(""))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """Wraps a tokenizer and caches token ids per word if whitespace does not affect its output."""

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._separator_ids = self._encode(_SEPARATOR)
        self._remembered: dict[str, bytes] = {}
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + " ".join(
            f"{token} {token.capitalize()}" for token in added_tokens
        )
        ids_per_word = [
            self._encode(word)
            for word in as_numpy(_split_normalized_words(pa.array([probe]))[0])
        ]
        self._works_by_word = np.array_equal(
            self._encode(probe), np.concatenate(ids_per_word)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._works_by_word:
            words, offsets = _split_normalized_words(texts)
            unique_words, indices = dictionary_encode(words)
            encoded = pa.array(self._look_up(as_numpy(unique_words)), pa.binary()).take(
                indices
            )
        else:
            ids_per_text = (self._encode(text).tobytes() for text in as_numpy(texts))
            encoded = pa.array(ids_per_text, pa.binary())
            offsets = np.arange(len(texts) + 1)
        data, byte_offsets = flatten_strings(encoded)
        return (
            data.view(_TOKEN_ID_DTYPE),
            byte_offsets[offsets] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: np.ndarray) -> list[bytes]:
        ids_per_word = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(ids_per_word) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            encoded = self._encode_words(words[indices])
            for i, ids in zip(indices, encoded):
                ids_per_word[i] = ids
            # Frequent words appear early, so cache the first words seen and never evict.
            if len(self._remembered) < WORD_CACHE_SIZE:
                pairs = zip(words[indices], encoded)
                self._remembered.update(
                    pair for pair in pairs if len(pair[0]) <= MAX_WORD_LENGTH
                )
        return ids_per_word

    def _encode_words(self, words: np.ndarray) -> list[bytes]:
        """Encode the words in one call, or individually if any collides with the separator."""
        ids = self._encode(f" {_SEPARATOR} ".join([*words, ""]))
        ends = (
            np.flatnonzero((ids[:, None] == self._separator_ids).any(axis=1))
            * _TOKEN_ID_DTYPE.itemsize
        )
        if len(ends) != len(words):
            return [self._encode(word).tobytes() for word in words]
        data = ids.tobytes()
        starts = [0, *(ends + _TOKEN_ID_DTYPE.itemsize).tolist()]
        return [data[start:end] for start, end in zip(starts, ends.tolist())]

    def _encode(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split like `split_words`, but normalize 'Word,' to 'word' and ',' to reduce cardinality."""
    data, offsets = flatten_strings(pc.binary_join_element_wise("", texts, "", " "))
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    upper_indices = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punct_indices = punct_indices[is_lower[punct_indices - 1]]
    lowered = data.copy()
    lowered[
        upper_indices[
            (data[upper_indices - 1] == ord(" ")) & is_lower[upper_indices + 1]
        ]
    ] |= 0x20
    normalized = to_binary_array(
        np.insert(lowered, punct_indices, ord(" ")),
        offsets + np.searchsorted(punct_indices, offsets),
    )
    return split_words(normalized.cast(pa.string(), safe=False))

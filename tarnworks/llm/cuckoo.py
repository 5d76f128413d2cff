"""A vectorized cuckoo filter (Fan et al., 2014) over 64-bit hashes.

Unlike a Bloom filter, it supports deletion. It has no false negatives and a false positive rate
of about 1 in 8,000.
"""

import numpy as np

from tarnworks.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.9
MAX_ROUNDS = 500
MIN_BUCKETS = 16


class FilterFullError(Exception):
    """Raised when keys do not fit. The filter is then invalid and must be rebuilt larger."""


class CuckooFilter:
    """A power-of-two number of buckets with four 16-bit fingerprints each. Zero means empty."""

    def __init__(self, buckets: np.ndarray):
        self._buckets = buckets

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys with a load factor of at most 0.5."""
        n_buckets = max(
            MIN_BUCKETS, 1 << (2 * len(keys) // SLOTS_PER_BUCKET).bit_length()
        )
        while True:
            cuckoo_filter = cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2"))
            try:
                cuckoo_filter.insert(keys)
                return cuckoo_filter
            except FilterFullError:
                n_buckets *= 2

    @classmethod
    def from_bytes(cls, content: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return True for each key that may be present and False if it is definitely absent."""
        fingerprints, primary_ids = self._locate(keys)
        slots = np.hstack(
            [
                self._buckets[primary_ids],
                self._buckets[self._other(primary_ids, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys, which must not already be in the filter.

        Each round inserts one pending fingerprint per bucket, evicting another if the bucket is
        full. Evicted and still-pending fingerprints are retried in their alternate bucket.
        """
        if (
            np.count_nonzero(self._buckets) + len(keys)
            > MAX_LOAD_FACTOR * self._buckets.size
        ):
            raise FilterFullError
        fingerprints, bucket_ids = self._locate(keys)
        for round_number in range(MAX_ROUNDS):
            if not len(fingerprints):
                return
            buckets, insert_indices = np.unique(bucket_ids, return_index=True)
            is_empty = self._buckets[buckets] == 0
            eviction_slots = (
                mix64(buckets * MAX_ROUNDS + round_number) % SLOTS_PER_BUCKET
            ).astype(np.int64)
            slots = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            evicted = self._buckets[buckets, slots]
            self._buckets[buckets, slots], fingerprints[insert_indices] = (
                fingerprints[insert_indices],
                evicted,
            )
            is_pending = fingerprints != 0
            fingerprints, bucket_ids = (
                fingerprints[is_pending],
                self._other(bucket_ids, fingerprints)[is_pending],
            )
        raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Raises KeyError if a key is definitely absent."""
        fingerprints, primary_ids = self._locate(keys)
        while len(fingerprints):
            in_primary = (self._buckets[primary_ids] == fingerprints[:, None]).any(
                axis=1
            )
            bucket_ids = np.where(
                in_primary, primary_ids, self._other(primary_ids, fingerprints)
            )
            buckets, delete_indices = np.unique(bucket_ids, return_index=True)
            matches = self._buckets[buckets] == fingerprints[delete_indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("the filter does not hold all of these keys")
            self._buckets[buckets, matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, delete_indices)
            primary_ids = np.delete(primary_ids, delete_indices)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys)
        fingerprints = np.maximum(hashes >> np.uint64(48), 1).astype("<u2")
        return fingerprints, self._bucket_of(hashes)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ self._bucket_of(mix64(fingerprints))

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._buckets) - 1)

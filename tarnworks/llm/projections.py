"""Generate similarity candidates by sorting LSH signatures, without shuffling the vectors.

Each pass computes a random-hyperplane signature per vector and sorts by it within each scope.
Neighbours in a sliding window with a small Hamming distance form a candidate group (the `huddle`
column), and vectors only need comparing within a group. A group's id is a hash of its members, so
groups found by several passes are deduplicated.

Vectors with the same signature prefix form a bucket, and there are enough passes for a similar pair
to share a bucket in one of them. In dense regions, a bucket can exceed the window size. Its members
then form a dense bucket (the `crowd` column), which requires an all-pairs comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate
from math import acos, ceil, comb, log, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.llm.arrays import as_numpy, mix64, find_run_offsets
from tarnworks.llm.components import local_components
from tarnworks.llm.tasks import Batches, Columns, map_partitions, map_slices
from tarnworks.session import checkpoint, get_shuffle_partitions

SIGNATURE_BITS = 128

# A candidate group is limited to a segment of this many windows, plus the preceding window.
WINDOWS_PER_SEGMENT = 4

# Approximate minimum number of windows per task, so that no window spans three tasks.
MIN_WINDOWS_PER_TASK = 16

# Buckets up to this size are prefiltered by Hamming distance. Larger ones keep all their rows.
MAX_PREFILTER_ROWS = 2048

_SIGNATURE_COLUMNS = ("leading_bits", "trailing_bits")
_SORT_COLUMNS = ("pass_number", "scope", *_SIGNATURE_COLUMNS, "node")


@dataclass(frozen=True)
class ProjectionPasses:
    """Finds a pair at the threshold with probability `recall`, for any distribution of vectors."""

    threshold: float
    window: int
    recall: float
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "threshold must lie in (0, 1], recall in (0, 1), and window exceed 0"
            )

    def passes_needed(self, n_vectors: int) -> int:
        """Return the passes needed for `recall`, given buckets that average half a window."""
        if n_vectors <= self.window + 1 or self.threshold == 1:
            return 1
        collision_prob = (1 - self._flip_chance) ** log2(2 * n_vectors / self.window)
        return ceil(
            log(1 - self.recall) / log(1 - collision_prob * (1 - self._sieve_loss))
        )

    @cached_property
    def max_differing_bits(self) -> int:
        """The Hamming distance cutoff, which a pair exactly at the threshold rarely exceeds."""
        p, n_bits = self._flip_chance, SIGNATURE_BITS
        pmf = (comb(n_bits, k) * p**k * (1 - p) ** (n_bits - k) for k in range(n_bits))
        return sum(cdf < 1 - self._sieve_loss for cdf in accumulate(pmf))

    def huddles(self, nodes: DataFrame) -> DataFrame:
        """Return only the candidate groups. Unlike dense buckets, they are bounded in size."""
        return self.candidates(nodes)[0]

    def candidates(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Find and checkpoint groups of potentially similar vectors (node, scope, content).

        Returns candidate groups (scope, huddle, node) and dense buckets (scope, crowd, node).
        Signatures are range-partitioned evenly, which spreads large clusters of near-duplicates
        across tasks. The two windows around a partition boundary also form a candidate group.
        """
        sizes = nodes.groupBy("scope").count()
        largest, total = (
            size or 0 for size in sizes.agg(F.max("count"), F.sum("count")).first()
        )
        n_passes = self.passes_needed(largest)
        max_tasks = max(total * n_passes // (MIN_WINDOWS_PER_TASK * self.window), 1)
        sorted_signatures = (
            self._signatures(nodes, n_passes)
            .repartitionByRange(
                min(max_tasks, get_shuffle_partitions(nodes.sparkSession)),
                *_SORT_COLUMNS,
            )
            .sortWithinPartitions(*_SORT_COLUMNS)
        )
        # Round the prefix length down so pairs collide at least as often as `passes_needed` assumes.
        scan = partial(self._scan, run_bits=(largest // self.window).bit_length())
        schema = "scope bigint, name bigint, node bigint, is_crowd boolean"
        members = checkpoint(map_partitions(sorted_signatures, scan, schema).distinct())
        return (
            members.filter(~F.col("is_crowd")).select(
                "scope", F.col("name").alias("huddle"), "node"
            ),
            members.filter("is_crowd").select(
                "scope", F.col("name").alias("crowd"), "node"
            ),
        )

    @property
    def _flip_chance(self) -> float:
        """The probability that a random hyperplane separates a pair exactly at the threshold."""
        return acos(self.threshold) / pi

    @property
    def _sieve_loss(self) -> float:
        """The allowed probability that a pair at the threshold exceeds `max_differing_bits`."""
        return (1 - self.recall) / 10

    def _signatures(self, nodes: DataFrame, n_passes: int) -> DataFrame:
        def compute_signatures(batch: pa.RecordBatch) -> Columns:
            packed = np.empty((len(batch), n_passes, SIGNATURE_BITS // 8), np.uint8)
            for dimension, rows in group_rows_by_dimension(batch["content"]).items():
                vectors = to_scaled_matrix(batch["content"].take(rows))
                rng = np.random.default_rng([self.seed, dimension])
                for pass_number in range(n_passes):
                    hyperplanes = rng.standard_normal((dimension, SIGNATURE_BITS))
                    packed[rows, pass_number] = np.packbits(
                        vectors @ hyperplanes > 0, axis=1
                    )
            halves = (
                packed.view(">i8").astype(np.int64).reshape(-1, len(_SIGNATURE_COLUMNS))
            )
            return {
                "pass_number": np.tile(np.arange(n_passes), len(batch)),
                **{
                    name: np.repeat(as_numpy(batch[name]), n_passes)
                    for name in ("scope", "node")
                },
                **dict(zip(_SIGNATURE_COLUMNS, halves.T)),
            }

        schema = ", ".join(f"{name} bigint" for name in _SORT_COLUMNS)
        return map_slices(
            nodes.select("node", "scope", "content"),
            compute_signatures,
            schema,
            "content",
        )

    def _scan(self, batches: Batches, run_bits: int) -> Iterator[Columns]:
        """Scan a sorted partition for candidates, one segment at a time."""
        partition_id = TaskContext.get().partitionId()
        segment_size = WINDOWS_PER_SEGMENT * self.window
        overlap: list[pa.RecordBatch] = []
        for batch in batches:
            yield self._crowds_in(batch, run_bits)
            for start in range(0, len(batch), segment_size):
                segment = pa.concat_batches(
                    [*overlap, batch.slice(start, segment_size)]
                )
                if sum(map(len, overlap)) < self.window:
                    yield _build_boundary_members(segment[: self.window], partition_id)
                yield self._huddles_in(segment)
                overlap = [segment[-self.window :]]
        for last_window in overlap:
            yield _build_boundary_members(last_window, partition_id + 1)

    def _huddles_in(self, segment: pa.RecordBatch) -> Columns:
        scopes = as_numpy(segment["scope"])
        nodes = as_numpy(segment["node"])
        left, right = np.nonzero(self._close(segment))
        is_edge = (
            (left < right)
            & (right - left <= self.window)
            & (scopes[left] == scopes[right])
        )
        roots = local_components(len(segment), left[is_edge], right[is_edge])
        group_ids = np.zeros(len(segment), np.int64)
        np.add.at(group_ids, roots, mix64(nodes).view(np.int64))
        has_neighbour = np.bincount(roots)[roots] > 1
        return _build_group_members(
            segment.filter(has_neighbour), group_ids[roots[has_neighbour]]
        )

    def _crowds_in(self, batch: pa.RecordBatch, run_bits: int) -> Columns:
        """Return rows that may have a match in their bucket but outside their window.

        The first and last buckets may continue in another batch or task, so all their rows are
        included. Bucket ids are derived from scope, pass and prefix, so those parts share an id.
        """
        scope_hashes, pass_hashes = (
            mix64(as_numpy(batch[name])) for name in ("scope", "pass_number")
        )
        prefixes = as_numpy(batch["leading_bits"]).view(np.uint64) >> np.uint64(
            64 - run_bits
        )
        bucket_ids = mix64(mix64(mix64(scope_hashes) ^ pass_hashes) ^ prefixes).view(
            np.int64
        )
        offsets = find_run_offsets(bucket_ids)
        bucket_sizes = np.diff(offsets)
        skip_prefilter = bucket_sizes > MAX_PREFILTER_ROWS
        skip_prefilter[:1] = skip_prefilter[-1:] = True
        is_candidate = np.repeat(skip_prefilter, bucket_sizes)
        for bucket in np.flatnonzero(
            ~skip_prefilter & (bucket_sizes > self.window + 1)
        ):
            rows = slice(offsets[bucket], offsets[bucket + 1])
            out_of_window_pairs = np.triu(self._close(batch[rows]), self.window + 1)
            is_candidate[rows] = out_of_window_pairs.any(
                axis=0
            ) | out_of_window_pairs.any(axis=1)
        return _build_group_members(
            batch.filter(is_candidate), bucket_ids[is_candidate], is_crowd=True
        )

    def _close(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a boolean matrix of the signature pairs within the Hamming distance cutoff."""
        halves = (as_numpy(batch[name]).view(np.uint64) for name in _SIGNATURE_COLUMNS)
        distances = sum(np.bitwise_count(half[:, None] ^ half) for half in halves)
        return distances <= self.max_differing_bits


def group_rows_by_dimension(vectors: pa.Array) -> dict[int, np.ndarray]:
    """Group row indices by vector dimension."""
    dimensions = as_numpy(pc.list_value_length(vectors))
    return {
        dim: np.flatnonzero(dimensions == dim) for dim in np.unique(dimensions).tolist()
    }


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so squares can't overflow."""
    matrix = as_numpy(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _build_boundary_members(window: pa.RecordBatch, boundary_id: int) -> Columns:
    return _build_group_members(window, np.full(len(window), boundary_id))


def _build_group_members(
    batch: pa.RecordBatch, group_ids: np.ndarray, is_crowd: bool = False
) -> Columns:
    is_dense = np.full(len(batch), is_crowd)
    return {
        "scope": batch["scope"],
        "name": group_ids,
        "node": batch["node"],
        "is_crowd": is_dense,
    }

"""Set similarity self-join using an R-tree over count vectors.

Tokens are hashed into groups, and each set is represented by its token counts per group. The
overlap of two sets is at most the sum of their element-wise minima. The same sum over the upper
corners of two bounding boxes bounds all pairs inside them (Zhang, Wu, Wang and Xing, 2020).
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tarnworks.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    find_run_offsets,
)

FANOUT = 8
LEAST_GROUPS, MOST_GROUPS = 16, 2048

# Number of coordinates per batch when computing overlap bounds.
BATCH_CELLS = 2**20


class _TreeLevel(NamedTuple):
    """Bounding boxes of one level. Children of box i start at i * FANOUT in the level below."""

    corners: np.ndarray
    least_sizes: np.ndarray


def find_similar_pairs(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Given non-empty sets of hashes, return index pairs with Jaccard similarity >= `threshold`."""
    left, right = CountTree(sets).candidate_pairs(threshold)
    sizes = np.array([len(tokens) for tokens in sets])
    is_similar = _meets_threshold(
        _count_overlaps(sets, left, right), sizes[left] + sizes[right], threshold
    )
    return left[is_similar], right[is_similar]


class CountTree:
    """A packed R-tree, bulk-loaded top-down by splitting on the dimension with the widest range."""

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = np.array([len(tokens) for tokens in sets])
        # Use few tokens per group so that unrelated sets have very different count vectors.
        n_groups = min(max(int(sizes.mean()) // 2, LEAST_GROUPS), MOST_GROUPS)
        flat_indices = (
            get_parent_indices(sizes) * n_groups + np.concatenate(sets) % n_groups
        )
        vectors = np.bincount(flat_indices, minlength=len(sets) * n_groups).astype(
            np.int32
        )
        vectors = vectors.reshape(len(sets), n_groups)

        self._order = _compute_packing_order(
            np.column_stack([vectors, sizes]), np.arange(len(sets))
        )
        self._levels = [_TreeLevel(vectors[self._order], sizes[self._order])]
        while len((top_level := self._levels[-1]).corners) > 1:
            child_offsets = np.arange(0, len(top_level.corners), FANOUT)
            corners = np.maximum.reduceat(top_level.corners, child_offsets)
            self._levels.append(
                _TreeLevel(
                    corners, np.minimum.reduceat(top_level.least_sizes, child_offsets)
                )
            )

    def candidate_pairs(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Self-join the tree, pruning box pairs whose similarity bound is below the threshold."""
        left = right = np.zeros(1, np.int64)
        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        for corners, min_sizes in reversed(self._levels[:-1]):
            left = (left[:, None] * FANOUT + left_child).ravel()
            right = (right[:, None] * FANOUT + right_child).ravel()
            is_valid = (left <= right) & (right < len(corners))
            left, right = left[is_valid], right[is_valid]
            bounds, batch_size = (
                np.empty(len(left), np.int64),
                BATCH_CELLS // corners.shape[1],
            )
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(left), batch_size)
            ):
                bounds[batch] = np.minimum(
                    corners[left[batch]], corners[right[batch]]
                ).sum(axis=1)
            is_candidate = _meets_threshold(
                bounds, min_sizes[left] + min_sizes[right], threshold
            )
            left, right = left[is_candidate], right[is_candidate]
        return self._order[left[left < right]], self._order[right[left < right]]


def _compute_packing_order(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    if len(indices) <= FANOUT:
        return indices
    split_dim = np.ptp(vectors[indices], axis=0).argmax()
    indices = indices[np.argsort(vectors[indices, split_dim], kind="stable")]
    split_index = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _compute_packing_order(vectors, part)
            for part in (indices[:split_index], indices[split_index:])
        ]
    )


def _meets_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return threshold.denominator * overlaps >= threshold.numerator * (
        summed_sizes - overlaps
    )


def _count_overlaps(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact overlaps by marking each left set's tokens and counting hits on the right."""
    overlaps = np.empty(len(left), np.int64)
    if not len(left):
        return overlaps
    vocabulary, token_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(tokens) for tokens in sets])
    encoded_sets = [
        token_ids[start:stop] for start, stop in pairwise(lengths_to_offsets(sizes))
    ]
    token_mask = np.zeros(len(vocabulary), np.int32)
    order = np.argsort(left)
    for start, stop in pairwise(find_run_offsets(left[order])):
        pair_indices = order[start:stop]
        left_tokens, right_ids = (
            encoded_sets[left[pair_indices[0]]],
            right[pair_indices],
        )
        token_mask[left_tokens] = 1
        hits = token_mask[
            np.concatenate([encoded_sets[right_id] for right_id in right_ids])
        ]
        overlaps[pair_indices] = np.add.reduceat(
            hits, lengths_to_offsets(sizes[right_ids])[:-1]
        )
        token_mask[left_tokens] = 0
    return overlaps

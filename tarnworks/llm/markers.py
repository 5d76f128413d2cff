"""A sparse logistic regression toxicity classifier over hashed word and stem features.

Feature weights are non-negative, so adding benign words cannot cancel out toxic ones. An L1 penalty
shrinks the weights of words that merely co-occur with real toxicity markers.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tarnworks.llm.arrays import (
    dictionary_encode,
    find_sorted,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    split_words,
)
from tarnworks.llm.characters import BOUNDARY, to_code_points, to_symbols

# Prefixes of these lengths serve as stems, so inflected forms of a word share features.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Class weight of toxic texts: the assumed cost of a false negative relative to a false positive.
TOXIC_WEIGHT = 4.0

L1_PENALTY = 0.3
TRAINING_STEPS = 600
LEARNING_RATE = 0.1

# The length feature is a text's distinct token count, normalised by this value and log-scaled.
_TYPICAL_TOKEN_COUNT = 200


class FeatureOccurrences(NamedTuple):
    """The (row, feature) pairs of each distinct token in a row, plus each row's log length."""

    rows: np.ndarray
    features: np.ndarray
    log_lengths: np.ndarray


def extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> FeatureOccurrences:
    """Extract hashed features for runs of letters and their stems.

    If given, `vocabulary` must be sorted and restricts the result to those feature hashes.
    """
    words, offsets = split_words(texts)
    tokens, token_ids = dictionary_encode(words)
    pairs = np.sort(get_parent_indices(np.diff(offsets)) << 32 | token_ids)
    rows, token_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 2**32)
    feature_token_ids, features = _extract_token_features(tokens)
    if vocabulary is not None:
        matches, _ = find_sorted(vocabulary, features)
        feature_token_ids = feature_token_ids[matches]
        features = features[matches]
    feature_counts = np.bincount(feature_token_ids, minlength=len(tokens))
    return FeatureOccurrences(
        rows.repeat(feature_counts[token_ids]),
        features[
            concat_ranges(
                lengths_to_offsets(feature_counts)[token_ids], feature_counts[token_ids]
            )
        ],
        np.log(0.25 + np.bincount(rows, minlength=len(texts)) / _TYPICAL_TOKEN_COUNT),
    )


@dataclass(frozen=True)
class MarkerModel:
    """A logistic model stored as sorted feature hashes and their weights.

    Text length also has a weight, because longer texts match more features by chance.
    """

    features: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float

    @classmethod
    def fit(
        cls, occurrences: FeatureOccurrences, is_toxic: np.ndarray
    ) -> "MarkerModel":
        """Minimise the regularised log loss by projected gradient descent with adaptive steps."""
        vocabulary, feature_indices = np.unique(
            occurrences.features, return_inverse=True
        )
        params, first_moment, second_moment = np.zeros((3, len(vocabulary) + 2))
        params[-1] = -3.0
        for step in range(1, TRAINING_STEPS + 1):
            model = cls(vocabulary, params[:-2], *params[-2:])
            errors = (
                model._scores(occurrences, feature_indices) - is_toxic
            ) * np.where(is_toxic, TOXIC_WEIGHT, 1)
            weight_gradient = (
                np.bincount(feature_indices, errors[occurrences.rows], len(vocabulary))
                + L1_PENALTY
            )
            length_gradient = errors @ occurrences.log_lengths + model.length_weight
            gradient = np.append(weight_gradient, [length_gradient, errors.sum()])
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += max(0.05, 1 / step) * (gradient**2 - second_moment)
            params = params - LEARNING_RATE * first_moment / (
                np.sqrt(second_moment) + L1_PENALTY
            )
            params[:-2] = np.maximum(params[:-2], 0)
        nonzero_indices = np.flatnonzero(params[:-2])
        return cls(vocabulary[nonzero_indices], params[nonzero_indices], *params[-2:])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, where higher means more likely to be toxic."""
        occurrences = extract_features(texts, self.features)
        return self._scores(
            occurrences, np.searchsorted(self.features, occurrences.features)
        )

    def _scores(
        self, occurrences: FeatureOccurrences, feature_indices: np.ndarray
    ) -> np.ndarray:
        weight_sums = np.bincount(
            occurrences.rows,
            self.weights[feature_indices],
            len(occurrences.log_lengths),
        )
        return (
            1
            + np.tanh(
                (self.bias + self.length_weight * occurrences.log_lengths + weight_sums)
                / 2
            )
        ) / 2


def _extract_token_features(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of token indices and feature hashes, ordered by token.

    A word's hash is a sum over its letters, so a stem's hash is a prefix sum.
    """
    code_points, offsets = to_code_points(tokens)
    boundaries = np.flatnonzero(
        np.diff(to_symbols(code_points) != BOUNDARY, prepend=False)
    )
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    positions = concat_ranges(starts, lengths)
    prefix_sums = lengths_to_offsets(
        mix64((positions - starts.repeat(lengths)) << 21 | code_points[positions]).view(
            np.int64
        )
    )
    spans = np.column_stack([lengths, np.tile(STEM_LENGTHS, (len(lengths), 1))])
    is_whole_word = np.arange(spans.shape[1]) == 0
    word_ids, span_ids = np.nonzero(is_whole_word | (spans < lengths[:, None]))
    word_starts = lengths_to_offsets(lengths)[word_ids]
    features = (
        prefix_sums[word_starts + spans[word_ids, span_ids]]
        - prefix_sums[word_starts]
        + is_whole_word[span_ids]
    )
    return (np.searchsorted(offsets, starts, "right") - 1)[word_ids], features

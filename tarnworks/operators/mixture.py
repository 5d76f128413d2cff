"""Cluster short documents with a multinomial mixture, fitted by expectation maximisation (EM).

On documents this short, k-means splits on a single frequent term, whereas a mixture model
captures term co-occurrence. In each iteration, every task sums the expected term counts for its
partition, and only those partial sums are shuffled and collected. The vocabulary is never
truncated: feature hashing into a fixed number of buckets bounds the model size in each task.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.session import checkpoint

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TERM_BUCKETS = 2**19

# Scale of the initial noise around the corpus distribution, and that distribution's weight when
# it is blended into each cluster at every update.
START_SPREAD = 0.03
BACKGROUND_SHARE = 0.3

# Additive smoothing, so that rare terms do not lock a document into its initial cluster.
SMOOTHING = 0.2

# Terms are downweighted as they near this frequency per document, as stop words distort clusters.
FILLER_SHARE = 0.1


@dataclass(frozen=True)
class Mixture:
    """Fitted model: log weights by observed bucket (row) and cluster (column), and log priors."""

    buckets: np.ndarray
    log_weights: np.ndarray
    log_priors: np.ndarray

    def cluster_of(self, terms_col: str) -> Column:
        """Predict the most probable cluster for an array of terms, ignoring unknown terms."""

        @F.arrow_udf("int")
        def predict_cluster(docs: pa.Array) -> pa.Array:
            scores = _scores(
                _encode(docs, self.buckets), self.log_weights, self.log_priors
            )
            return pa.array(scores.argmax(axis=1), pa.int32())

        return predict_cluster(_hash_terms(terms_col))


def fit_mixture(
    docs_df: DataFrame, terms_col: str, num_clusters: int, iterations: int, seed: int
) -> Mixture:
    """Fit a mixture model to the array column `terms_col` of all documents."""
    bucket_counts_df = (
        docs_df.select(F.explode(_hash_terms(terms_col)).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    buckets, frequencies = (
        column.to_numpy() for column in bucket_counts_df.toArrow().sort_by("bucket")
    )

    @F.arrow_udf("array<int>")
    def encode_batch(batch: pa.Array) -> pa.Array:
        return _encode(batch, buckets)

    encoded_df = checkpoint(docs_df.select(encode_batch(_hash_terms(terms_col))))
    background = frequencies.reshape(-1, 1) / num_clusters
    term_weights = 1 / (
        1 + (frequencies.reshape(-1, 1) / (FILLER_SHARE * encoded_df.count() + 1)) ** 4
    )

    def estimate_params(
        term_counts: np.ndarray, doc_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        smoothed_counts = term_counts + BACKGROUND_SHARE * background
        cluster_sizes = doc_counts + 1
        totals = smoothed_counts.sum(axis=0) + 1
        smoothed_counts = smoothed_counts + SMOOTHING * totals / totals.mean()
        term_probs = smoothed_counts / (
            (term_weights * smoothed_counts).sum(axis=0) + 1
        )
        return term_weights * np.log(term_probs), np.log(
            cluster_sizes / cluster_sizes.sum()
        )

    noise = np.random.default_rng(seed).normal(
        0, START_SPREAD, (len(buckets), num_clusters)
    )
    log_weights, log_priors = estimate_params(
        background * np.exp(noise), np.zeros(num_clusters)
    )
    columns = [f"cluster{cluster_id}" for cluster_id in range(num_clusters)]
    schema = ", ".join(["place bigint", *(f"{column} double" for column in columns)])
    for _ in range(iterations):
        partial_counts_df = encoded_df.mapInArrow(
            partial(_compute_expected_counts, log_weights, log_priors, columns), schema
        )
        bucket_indices, *counts = (
            partial_counts_df.groupBy("place").sum(*columns).toArrow().columns
        )
        expected_counts = np.zeros((len(buckets) + 1, num_clusters))
        expected_counts[bucket_indices.to_numpy()] = np.column_stack(
            [column.to_numpy() for column in counts]
        )
        log_weights, log_priors = estimate_params(
            expected_counts[:-1], expected_counts[-1]
        )
    return Mixture(buckets, log_weights, log_priors)


def _hash_terms(terms_col: str) -> Column:
    return F.transform(
        terms_col, lambda term: F.pmod(F.hash(term), F.lit(TERM_BUCKETS))
    )


def _encode(docs: pa.Array, buckets: np.ndarray) -> pa.Array:
    """Map each document's hash buckets to their indices in `buckets`, dropping unknown ones."""
    bucket_indices = pc.index_in(pc.list_flatten(docs), pa.array(buckets, pa.int32()))
    doc_indices = (
        pc.list_parent_indices(docs).filter(bucket_indices.is_valid()).to_numpy()
    )
    offsets = np.concatenate(
        [[0], np.bincount(doc_indices, minlength=len(docs)).cumsum()]
    )
    return pa.ListArray.from_arrays(offsets, bucket_indices.drop_null())


def _scores(
    docs: pa.Array, log_weights: np.ndarray, log_priors: np.ndarray
) -> np.ndarray:
    doc_indices = pc.list_parent_indices(docs).to_numpy()
    bucket_indices = pc.list_flatten(docs).to_numpy()
    return (
        _sum_rows_by_group(log_weights, bucket_indices, doc_indices, len(docs))
        + log_priors
    )


def _compute_expected_counts(
    log_weights: np.ndarray,
    log_priors: np.ndarray,
    columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected bucket counts per cluster, then a row of document counts."""
    expected_counts = np.zeros((len(log_weights) + 1, len(log_priors)))
    for batch in batches:
        docs = batch.column(0)
        scores = _scores(docs, log_weights, log_priors)
        posteriors = np.exp(scores - scores.max(axis=1, keepdims=True))
        posteriors /= posteriors.sum(axis=1, keepdims=True)
        doc_indices = pc.list_parent_indices(docs).to_numpy()
        bucket_indices = pc.list_flatten(docs).to_numpy()
        expected_counts += np.vstack(
            [
                _sum_rows_by_group(
                    posteriors, doc_indices, bucket_indices, len(log_weights)
                ),
                posteriors.sum(axis=0),
            ]
        )
    nonzero_indices = np.flatnonzero(expected_counts.any(axis=1))
    yield pa.record_batch(
        [nonzero_indices, *expected_counts[nonzero_indices].T],
        names=["place", *columns],
    )


def _sum_rows_by_group(
    matrix: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the matrix rows at `row_indices`, grouped by the corresponding `group_ids`."""
    return np.stack(
        [
            np.bincount(group_ids, column[row_indices], num_groups)
            for column in matrix.T
        ],
        axis=1,
    )

"""Tests for near-duplicate vector detection against a brute-force all-pairs comparison."""

from collections import defaultdict

import numpy as np
import pytest

from tarnworks.llm.embeddings import find_near_duplicate_vectors
from tarnworks.llm.projections import WINDOWS_PER_SEGMENT, ProjectionPasses
from tests.compare import assert_same_rows
from tests.llm.corpus import find_connected_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def cluster_vectors(spark, passes, vectors):
    rows = [(node, 0, vector) for node, vector in enumerate(vectors.tolist())]
    nodes = spark.createDataFrame(
        rows, "node bigint, scope bigint, content array<double>"
    )
    clusters = defaultdict(set)
    for row in passes.huddles(nodes).collect():
        clusters[row.huddle].add(row.node)
    return list(clusters.values())


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((900, 24))
    near_threshold = base[:200] + 0.2 * rng.standard_normal((200, 24))
    large_cluster = base[0] + 0.1 * rng.standard_normal((300, 24))
    tight_cluster = base[1] + rng.uniform(0, 0.15, (200, 1)) * rng.standard_normal(
        (200, 24)
    )
    vectors = np.vstack(
        [
            base,
            near_threshold,
            large_cluster,
            tight_cluster,
            base[[5] * 40],
            3 * base[[6]],
        ]
    )
    labels = np.arange(len(vectors)) % 2
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    n_links = adjacency.sum(axis=1).tolist()
    expected = [
        (node, n_links[node], root, node == root) for node, root in components.items()
    ]

    df = spark.createDataFrame(
        zip(components, vectors.tolist(), labels.tolist()), SCHEMA
    )
    actual = find_near_duplicate_vectors(
        df, window=16, recall=0.99999, stripe_vectors=40
    )
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("batch_rows", [50, 10_000])
def test_finds_all_pairs_in_loose_cluster_much_larger_than_window(
    spark, settings, batch_rows
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    # Synthetic clusters with a pairwise cosine similarity of 0.96. The second label has six
    # clusters, one of which shares its centroid with the first label's only cluster.
    rng = np.random.default_rng(0)
    centroids = rng.choice([-1.0, 1.0], (6, 64))
    centroid_ids = np.repeat([0, *range(6)], [1500, *[300] * 6])
    labels = np.repeat([0, 1], [1500, 1800])
    vectors = centroids[centroid_ids] + 0.2 * rng.standard_normal(
        (len(centroid_ids), 64)
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    n_links = adjacency.sum(axis=1).tolist()
    expected = [
        (node, n_links[node], root, node == root) for node, root in components.items()
    ]

    df = spark.createDataFrame(
        zip(components, vectors.tolist(), labels.tolist()), SCHEMA
    )
    actual = find_near_duplicate_vectors(df, window=4, recall=0.99999)
    assert_same_rows(actual.collect(), expected)


def test_edge_case_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    duplicates = [(30, [1.0, 2.0], 0), (30, [1.0, 2.0], 0), (31, [1e300, 2e300], 0)]
    vectors = spark.createDataFrame([*rows, *duplicates, (None, [1.0, 2.0], 0)], SCHEMA)
    expected = [(row[0], 0, row[0], True) for row in rows]
    expected += [(30, 1, 30, True), (30, 1, 30, True), (31, 1, 30, False)]
    assert_same_rows(
        find_near_duplicate_vectors(with_conflicting_columns(vectors)).collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_pass_count_grows_with_vector_count():
    passes = [
        ProjectionPasses(0.98, 64, 0.999).passes_needed(size)
        for size in (10, 10**4, 10**9)
    ]
    assert passes[0] == 1 < passes[1] < passes[2] < 50


def test_clusters_pairs_at_threshold_and_prunes_isolated_vectors(spark):
    rng, n_pairs = np.random.default_rng(0), 1000
    base, orthogonal = np.linalg.qr(rng.standard_normal((n_pairs, 64, 2))).Q.transpose(
        2, 0, 1
    )
    rotated = 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal
    vectors = np.vstack([base, rotated, rng.standard_normal((8000, 64))])
    clusters = cluster_vectors(spark, ProjectionPasses(0.98, 16, 0.999), vectors)
    matched = {
        node for cluster in clusters for node in cluster if node + n_pairs in cluster
    }
    assert len(matched & set(range(n_pairs))) >= 0.995 * n_pairs
    assert sum(map(len, clusters)) < 2.5 * n_pairs


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_large_group_stays_connected_across_tasks_in_bounded_clusters(
    spark, settings, batch_rows
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    window = 4
    parallel_vectors = np.outer(np.arange(1.0, 601), [1.0, 2.0, 4.0])
    clusters = cluster_vectors(
        spark, ProjectionPasses(1.0, window, 0.999), parallel_vectors
    )
    edges = [(node, min(cluster)) for cluster in clusters for node in cluster]
    assert set(
        find_connected_components(range(len(parallel_vectors)), edges).values()
    ) == {0}
    assert max(map(len, clusters)) <= (WINDOWS_PER_SEGMENT + 1) * window

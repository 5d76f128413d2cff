"""Tests for the Jaccard join, its R-tree and connected components against brute force."""

import random
from fractions import Fraction
from itertools import combinations, permutations, product
from math import ceil

import numpy as np
import pytest

from tarnworks.llm import duckdb_sql
from tarnworks.llm.components import connected_components, local_components
from tarnworks.llm.count_tree import CountTree, find_similar_pairs
from tarnworks.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from tarnworks.llm.queries import near_duplicate_documents
from tarnworks.llm.tiles import assign_all_pairs_tiles, assign_overlapping_tiles
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_document_sql,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def generate_similar_token_sets(seed):
    rng = np.random.default_rng(seed)
    for size in rng.integers(1, 400, 30):
        base = rng.integers(0, 2**62, size)
        for _ in range(rng.integers(1, 6)):
            yield np.unique(
                np.where(rng.random(size) < 0.05, rng.integers(0, 2**62, size), base)
            )


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
def test_count_tree_pairs_match_brute_force(threshold):
    arrays = list(generate_similar_token_sets(seed=threshold.numerator))
    sets = [set(array.tolist()) for array in arrays]
    expected = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    actual = zip(*find_similar_pairs(arrays, threshold))
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_count_tree_prunes_unrelated_sets_of_equal_size():
    sets = list(np.random.default_rng(0).integers(0, 2**62, (200, 300)))
    assert len(CountTree(sets).candidate_pairs(Fraction(4, 5))[0]) == 0


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.9, 1.0])
def test_prefix_overlap_of_similar_sets_exceeds_total_skippable_shingles(threshold):
    config = SimilarityConfig(threshold=threshold)
    for sizes in product(range(1, 200), repeat=2):
        overlap = ceil(
            sum(sizes) * config.exact_threshold / (1 + config.exact_threshold)
        )
        if overlap <= min(sizes):
            # In the worst case, all of a set's unshared shingles sort first.
            prefix_overlap = min(
                config.n_leading(size) - (size - overlap) for size in sizes
            )
            assert overlap >= prefix_overlap > sum(map(config.n_spare, sizes))


def test_links_and_components_match_brute_force_when_blocks_are_split(spark):
    base = generate_text(200, 1)
    boilerplate = generate_text(90, 2)
    long_text = generate_text(30_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(base, seed % 7, seed) for seed in range(70)),
        *(
            f"{boilerplate} {generate_text(seed % 40, 100 + seed)}"
            for seed in range(50)
        ),
        *(
            " ".join(generate_text(400, 4).split()[start : start + 100])
            for start in range(0, 200, 9)
        ),
        *(
            long_text,
            apply_random_edits(long_text, 50, 5),
            base.upper(),
            "ONE",
            "one two",
        ),
        # Four of five shingles are shared, which is exactly the threshold.
        *(generate_text(8, 6), generate_text(9, 6)),
    ]
    random.Random(0).shuffle(texts)
    sets = [make_shingles(text, 5) for text in texts]
    edges = [
        (a, b)
        for a, b in permutations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 5 * overlap >= 4 * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    components = find_connected_components(range(len(sets)), edges)
    expected = [
        (doc_id, len(sets[doc_id]), root, sum(a == doc_id for a, _ in edges))
        for doc_id, root in components.items()
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    assert_same_rows(
        jaccard_join(docs, with_link_counts=True, stripe_weight=6).collect(), expected
    )


def test_job_matches_reference_sql(spark, sample_docs):
    actual = near_duplicate_documents(spark, {"documents": sample_docs})
    assert_matches_document_sql(
        actual, duckdb_sql.NEAR_DUPLICATE_DOCUMENTS, sample_docs
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(200, 1)
    other = generate_text(50, 2)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, other),
        (8, other),
        (8, other),
        (9, None),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (10, ""), (3, None)]))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [(*row, "extra") for row in (rows[1], rows[3], rows[5], (10, ""))]
    assert_same_rows(deduped.select("doc_id", "text", "place").collect(), expected)


def test_skewed_block_is_split_at_linear_cost(spark):
    members = spark.range(3000).selectExpr(
        "0L AS block", "id AS node", "1.0D AS weight"
    )
    all_pairs_tiles = assign_all_pairs_tiles(members, 100, settled=members.node >= 5)
    for tiles in (assign_overlapping_tiles(members, 100), all_pairs_tiles):
        sizes = [row["count"] for row in tiles.groupBy("low", "high").count().collect()]
        assert max(sizes) < 160 and sum(sizes) <= 6000


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = find_connected_components(
        range(400), [*edges, *((b, a) for a, b in edges)]
    )
    assert local_components(400, *np.array(edges).T).tolist() == list(expected.values())
    actual = connected_components(
        spark.createDataFrame(edges, "node bigint, target bigint")
    )
    assert_same_rows(
        actual.collect(), [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)

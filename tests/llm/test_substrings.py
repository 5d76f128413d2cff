"""Tests for substring deduplication against a brute-force index of all word windows."""

import random

import pytest

from tarnworks.llm import duckdb_sql
from tarnworks.llm.queries import substring_dedup_digests
from tarnworks.llm.substrings import dedup_substrings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_document_sql,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def deduplicate_substrings(texts, width):
    first_doc_by_window = {}
    for doc_id, text in enumerate(texts):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + width))
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, len(words), len(removed), remaining_words


@pytest.mark.parametrize(("width", "bucket_runs"), [(50, 256), (50, 2), (7, 3), (1, 4)])
def test_removed_words_match_brute_force(spark, width, bucket_runs):
    passage = generate_text(120, 1)
    long_text = generate_text(20_000, 2)
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(seed % 9, seed % 5)} {passage}\n{generate_text(60, seed + 10)}"
            for seed in range(40)
        ),
        *(
            f"only{count} {generate_text(count, 3)} end{count}"
            for count in (49, 50, 51, 200)
        ),
        *(" ".join(rng.choices("xy", (30, 1), k=150)) for _ in range(15)),
        *(
            long_text,
            apply_random_edits(long_text, 200, 1),
            "z " * 3000,
            "z " * 60,
            f"{generate_text(70, 4)} {generate_text(70, 4)}",
        ),
    ]
    rng.shuffle(texts)
    rows = dedup_substrings(documents(spark, texts), width, bucket_runs).collect()
    actual = [
        (doc_id, *counts, (text or "").encode().split())
        for doc_id, text, *counts in rows
    ]
    assert_same_rows(actual, deduplicate_substrings(texts, width))


def test_job_matches_reference_sql_and_shuffles_texts_once(spark, sample_docs):
    actual = substring_dedup_digests(spark, {"documents": sample_docs})
    assert_matches_document_sql(actual, duckdb_sql.SUBSTRING_DEDUP_DIGESTS, sample_docs)
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert any(
        "ReusedExchange" in line and "others" in line for line in plan.splitlines()
    )


def test_handles_edge_case_rows_and_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na\tb c\ny  z\n"),
        (2, "q a b"),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (None, "y z")]))
    deduped = dedup_substrings(docs, window_words=3).select(
        "doc_id", "text", "n_words", "spans"
    )
    expected = [
        (*rows[0], 3),
        (*rows[1], 3),
        (2, " x\n\ny  z\n", 6),
        (*rows[3], 3),
        (3, None, 0),
    ]
    assert_same_rows(deduped.collect(), [(*row, "extra") for row in expected])

"""Tests for quality signals against reference SQL and the label model against held-out labels."""

import numpy as np
import pandas as pd
import pytest

from tarnworks.llm import duckdb_sql
from tarnworks.llm.label_model import BAD, fit_label_model
from tarnworks.llm.quality import assess_quality, compute_text_signals
from tarnworks.llm.queries import quality_verdicts
from tarnworks.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_matches_document_sql,
    documents,
    generate_text,
    find_python_plan_nodes,
    with_conflicting_columns,
)


def test_base_counts_match_reference_sql(spark, sample_docs):
    phrase = generate_text(15, 1)
    texts = [
        *("a " * count for count in (8, 9, 19, 20, 5000)),
        *(f"{phrase} {generate_text(count, 2)} {phrase}" for count in (69, 70)),
        "x\nx\n x\n\n\n \n \nx\r\n#*$%&|<>",
    ]
    docs = sample_docs.union(documents(spark, list(enumerate(texts, start=-50))))
    base_counts = quality_verdicts(spark, {"documents": docs}).drop(
        "kept", "quality_probability"
    )
    assert_matches_document_sql(base_counts, duckdb_sql.QUALITY_BASE_COUNTS, docs)
    assert not find_python_plan_nodes(compute_text_signals(docs))


def test_predictions_match_labels(spark, data_dirs):
    labels = read_corpus_table(spark, data_dirs["sf0.01"], "labels")
    rows = quality_verdicts(spark, data_dirs["sf0.01"]).join(labels, "doc_id").collect()
    assert not any(row.kept for row in rows if row.base_failed)
    for quality in (0, 1):
        predictions = [
            row.kept for row in rows if row.quality == quality and not row.base_failed
        ]
        assert np.mean(predictions) == pytest.approx(quality, abs=0.02)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng, n_rows = np.random.default_rng(0), 20_000
    expected = dict(
        a=(0.95, 0.9), b=(0.9, 0.6), c=(0.7, 0.85), d=(0.55, 0.55), e=(0.8, 0.8)
    )
    is_good, votes = rng.random(n_rows) < 0.6, {}
    for rule, accuracies in expected.items():
        is_correct = rng.random(n_rows) < np.where(is_good, *accuracies)
        votes[rule] = np.where(is_correct == is_good, 1, -1) * (
            rng.random(n_rows) < 0.8
        )
    model = fit_label_model(spark.createDataFrame(pd.DataFrame(votes)))
    assert model.good_share == pytest.approx(0.6, abs=0.03)
    for rule, accuracies in expected.items():
        actual = model.accuracy_on_good[rule], model.accuracy_on_bad[rule]
        assert actual == pytest.approx(accuracies, abs=0.03)


def test_keeps_clean_corpus_even_when_one_rule_votes_bad(spark):
    flagged_text = generate_text(100, 0) + "\nmenu" * 5
    texts = [
        flagged_text,
        *(generate_text(40 + seed, seed) for seed in range(1, 80)),
        (None, generate_text(50, 1)),
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, (0, flagged_text)]))
    rows = assess_quality(docs).collect()
    assert len(rows) == 82 and all(row.kept for row in rows)
    assert all(row.votes.few_repeated_lines == BAD for row in rows if row.doc_id == 0)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []

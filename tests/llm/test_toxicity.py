"""Test deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarnworks.llm.characters import CharacterModel, extend_histories, to_symbols
from tarnworks.llm.deobfuscation import count_plain_words, restore, viterbi
from tarnworks.llm.queries import train_toxicity_model, toxicity_scores
from tarnworks.llm.tables import SCHEMAS, read_corpus_table
from tarnworks.llm.toxicity import is_held_out
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def characters():
    model = CharacterModel.empty()
    text = "you are a stupid idiot and a worthless loser, too good to be well known. "
    count_plain_words(pa.array([text * 200]), model)
    return model


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("You 1d10t!", "you idiot!"),
        ("a s t u p i d  l.o.s.e.r, too", "a stupid loser, too"),
        ("stuuuupid iddiot goooood", "stupid idiot good"),
        ("w0r7h1355 1053r ! d ! o t", "worthless loser idiot"),
        ("w0rth1e$$ $ t u p 1 d", "worthless stupid"),
        ("idi\N{CYRILLIC SMALL LETTER O}t lo\N{ZERO WIDTH SPACE}ser", "idiot loser"),
        ("a good mp3!!", "a good mp3!!"),
        (
            "too good, well-known 1337 2014 сорока",
            "too good, well-known 1337 2014 сорока",
        ),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(
    characters, disguised, plain
):
    assert restore(pa.array([disguised, None, "a"]), characters).to_pylist() == [
        plain,
        "",
        "a",
    ]


def test_viterbi_matches_exhaustive_search(characters):
    rng = np.random.default_rng(0)
    candidates = rng.choice([*map(ord, "idots ."), -1], (18, 3))
    costs = -3 * rng.random(candidates.shape)
    offsets = np.array([0, 6, 7, 12, 18])

    def score_path(start, path):
        history, total = np.zeros(1, np.int64), 0.0
        for position, candidate_index in enumerate(path, start):
            total += costs[position, candidate_index]
            if (code_point := candidates[position, [candidate_index]]) >= 0:
                total += characters.log_probabilities(history, to_symbols(code_point))[
                    0
                ]
                history = extend_histories(history, to_symbols(code_point))
        return total

    decoded = viterbi(candidates, costs, offsets, characters)
    for start, stop in zip(offsets, offsets[1:]):
        scores = {
            path: score_path(start, path)
            for path in product(range(3), repeat=stop - start)
        }
        best_path = max(scores, key=scores.get)
        assert (
            decoded[start:stop].tolist()
            == candidates[range(start, stop), best_path].tolist()
        )


def test_held_out_documents_are_classified_accurately(spark, data_dirs):
    labels = read_corpus_table(spark, data_dirs["sf0.1"], "labels")
    scored_df = (
        toxicity_scores(spark, data_dirs["sf0.1"])
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.01


def test_model_ignores_held_out_labels_and_detects_obfuscated_toxicity(
    spark, data_dirs
):
    docs = read_corpus_table(spark, data_dirs["sf0.01"], "documents")
    labels = read_corpus_table(spark, data_dirs["sf0.01"], "labels")
    flipped = F.when(is_held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    model, flipped_model = (
        train_toxicity_model(spark, docs, {"labels": labels_df})
        for labels_df in (labels, labels.withColumn("toxic", flipped))
    )
    assert np.array_equal(model.markers.weights, flipped_model.markers.weights)

    obfuscated = "the 1d10t and m o r o n of the stuuuupid l0$3r is a cl0wn"
    assert model.markers.scores(pa.array([obfuscated])) < 0.5
    df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "x1" * 50_000, (None, obfuscated)])
    )
    scored = model.score(df).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.text == obfuscated)
        for row in scored
    )
    assert model.drop_toxic(df).count() == len(scored) - 1
    assert (
        "idiot and moron"
        in model.restore(df).filter("doc_id IS NULL").first().restored_text
    )


def test_predicts_non_toxic_without_valid_labels(spark):
    labels = spark.createDataFrame([(0, None, None), (None, 1, 1)], SCHEMAS["labels"])
    scored_df = toxicity_scores(
        spark, {"documents": documents(spark, EDGE_CASE_TEXTS), "labels": labels}
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * len(EDGE_CASE_TEXTS)

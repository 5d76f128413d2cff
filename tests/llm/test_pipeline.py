"""Tests for the corpus pipeline, using synthetic documents that target each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarnworks.llm.tables import SCHEMAS
from tarnworks.llm.tasks import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.test_lost_executors import simulate_executor_loss

FOOTER = generate_text(12, 1001)
PASSAGE = generate_text(60, 1002)
ORIGINAL = generate_text(300, 1003)
CLEAN_DOCS = dict(
    enumerate([*(generate_text(80, seed) for seed in range(60)), *EDGE_CASE_TEXTS[:4]])
)
TOXIC_DOCS = {
    100 + seed: f"{generate_text(80, 100 + seed)} you nitwit" for seed in range(20)
}
FOOTER_DOCS = {
    200 + seed: f"{generate_text(80, 200 + seed)}\n{FOOTER}" for seed in range(5)
}
NEAR_DUPLICATE_DOCS = {
    300 + seed: apply_random_edits(ORIGINAL, seed, seed) for seed in range(3)
}
SHARED_PASSAGE_DOCS = {
    400 + seed: f"{PASSAGE} {generate_text(200, 400 + seed)}" for seed in range(2)
}


@pytest.fixture
def folder(spark, tmp_path):
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS
    ]
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_changes_only_targeted_documents(spark, folder):
    texts = CLEAN_DOCS | FOOTER_DOCS | NEAR_DUPLICATE_DOCS | SHARED_PASSAGE_DOCS
    df = documents(spark, list((texts | TOXIC_DOCS).items())).withColumn(
        "n_chars", F.length("text")
    )
    df = input_df = with_conflicting_columns(df)
    expected_changes = {
        "line_dedup": {doc_id: generate_text(80, doc_id) for doc_id in range(200, 204)},
        "substring_dedup": {401: generate_text(200, 401)},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, folder), name)
        texts |= expected_changes.get(name, {})
        if name == "jaccard_join":
            del texts[301], texts[302]
        rows = df.collect()
        assert df.dtypes == input_df.dtypes
        assert {row.doc_id: row.text for row in rows} == texts
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    chunks = corpus_pipeline.pack_sequences(spark, df, folder)
    assert {chunk.doc_id for chunk in chunks.collect()} == set(texts)


def test_edge_case_rows_are_dropped_at_expected_stage(spark, folder):
    rows = [
        (None, generate_text(30, 1)),
        *[(500, generate_text(30, 2))] * 2,
        (501, generate_text(30_000, 3)),
        (502, None),
    ]
    df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    dropped_by_stage = {"line_dedup": rows[0], "jaccard_join": rows[1]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, folder), name)
        if name in dropped_by_stage:
            rows.remove(dropped_by_stage[name])
        assert_same_rows(df.collect(), [(*row, None, None, None) for row in rows])
    chunks = corpus_pipeline.pack_sequences(spark, df, folder)
    packed = (
        chunks.groupBy("doc_id", "doc_tokens").sum("length").orderBy("doc_id").collect()
    )
    assert [
        doc_id for doc_id, n_tokens, n_packed in packed if n_packed == n_tokens
    ] == [500, 501, 502]
    assert packed[1].doc_tokens > 30_000 and packed[2].doc_tokens == 1


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_repeated_passages, corpus_pipeline.pack_sequences]
)
def test_result_is_unchanged_after_executor_loss(spark, sample_docs, stage):
    # This row's text is deliberately invalid UTF-8.
    corrupt = spark.sql("SELECT -1L, string(X'61FF62')")
    result = stage(spark, sample_docs.union(corrupt), "")
    before = result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result.collect(), before)


def test_empty_input_returns_no_rows(spark, folder):
    spark.createDataFrame([], SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []

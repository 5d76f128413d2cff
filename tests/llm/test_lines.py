"""Tests for line deduplication and its index, which supports incremental inserts and deletes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnworks.llm import duckdb_sql, lines
from tarnworks.llm.cuckoo import CuckooFilter, FilterFullError
from tarnworks.llm.line_filters import FILTER_SCHEMA, changed_filters, probe_by_shard
from tarnworks.llm.lines import LineIndex, LineDedupRule, dedup_lines
from tarnworks.llm.queries import line_dedup_digests
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_matches_document_sql,
    documents,
    with_conflicting_columns,
)

SHORT_RULE = LineDedupRule(min_chars=3, min_docs=3)


def deduplicate_lines(texts):
    def should_keep(line, doc_id):
        matching_ids = [
            text_id for text_id, text in texts.items() if line in text.split("\n")
        ]
        return len(matching_ids) < SHORT_RULE.min_docs or doc_id == max(matching_ids)

    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(line, doc_id)),
        )
        for doc_id, text in texts.items()
    ]


def count_fingerprints(index):
    slots = b"".join(row.content for row in index.filters().collect())
    return np.count_nonzero(np.frombuffer(slots, "<u2"))


def test_cuckoo_filter_contains_keys_until_deleted():
    keys, absent_keys = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 58_000))
    cuckoo = CuckooFilter.of(keys[:20_000])
    cuckoo.insert(keys[20_000:])
    assert cuckoo.may_hold(keys).all() and cuckoo.may_hold(absent_keys).mean() < 0.001
    with pytest.raises(FilterFullError):
        CuckooFilter.from_bytes(cuckoo.to_bytes()).insert(absent_keys)
    cuckoo.delete(keys[::2])
    assert (
        cuckoo.may_hold(keys[1::2]).all() and cuckoo.may_hold(keys[::2]).mean() < 0.001
    )
    cuckoo.delete(keys[1::2])
    assert not any(cuckoo.to_bytes())
    with pytest.raises(KeyError):
        cuckoo.delete(keys[:1])


def test_probes_keys_against_their_shard_filter_across_batches(spark, settings):
    keys = spark.range(600).select(
        F.col("id").alias("high"), F.xxhash64("id").alias("low")
    )
    # Shard 1 has no filter, and its keys must not be probed against shard 0's filter.
    inserted = keys.filter("high < 300 AND high % 3 != 1")
    empty_filters = spark.createDataFrame([], FILTER_SCHEMA)
    filters = changed_filters(
        empty_filters, inserted.withColumn("enters", F.lit(True)), lambda: inserted, 3
    )
    wrong_shard_keys = inserted.withColumn("high", F.lit(1))
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    matched = probe_by_shard(filters, keys.union(keys).union(wrong_shard_keys), 3)
    assert_same_rows(matched.collect(), inserted.collect())


def test_dedup_after_delete_matches_reference_sql_on_remaining_docs(
    spark, sample_docs, tmp_path
):
    index = LineIndex(spark, str(tmp_path))
    index.insert(sample_docs)
    canonical_ids = (
        index.counts().filter("n_docs > 1").select(F.col("keeper").alias("doc_id"))
    )
    index.delete(canonical_ids)
    remaining = sample_docs.join(canonical_ids, "doc_id", "left_anti")
    assert remaining.count() < sample_docs.count()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    deduped = index.dedup(remaining, broadcast_max_bytes=0)
    actual = deduped.select("doc_id", "n_lines", "n_dropped", digest)
    assert_matches_document_sql(actual, duckdb_sql.LINE_DEDUP_DIGESTS, remaining)


def test_job_matches_reference_sql(spark, sample_docs):
    long = "é" * 38 + "ab"
    short = "é" * 39
    rare = "r" * 40
    texts = [f"{long}\n{short}\n{rare}\n{rare}\n \t{long[:38]}AB\r\n"] * 4
    texts += [long, f"{long.upper()}\n{short}", f"{long}\n{long}\n" + "x\n" * 20_000]
    docs = sample_docs.union(documents(spark, list(enumerate(texts, start=-50))))
    actual = line_dedup_digests(spark, {"documents": docs})
    assert_matches_document_sql(actual, duckdb_sql.LINE_DEDUP_DIGESTS, docs)


def test_incremental_updates_match_full_recompute(spark, tmp_path):
    long_text = "\n".join(f"line {number}" for number in range(200))
    texts = {}

    def update_and_check(inserted=None, deleted=(), **options):
        index = LineIndex(spark, str(tmp_path), SHORT_RULE, shards=2)
        if inserted:
            texts.update(inserted)
            index.insert(documents(spark, list(inserted.items())))
        if deleted:
            index.delete(
                documents(
                    spark, [(doc_id, texts.pop(doc_id, None)) for doc_id in deleted]
                )
            )
        deduped = index.dedup(documents(spark, list(texts.items())), **options)
        assert_same_rows(
            deduped.select("doc_id", "text").collect(), deduplicate_lines(texts)
        )
        return count_fingerprints(index)

    assert (
        update_and_check(
            {doc_id: "footer\nmenu\nlogo\nlegal" for doc_id in range(1, 5)}
        )
        == 4
    )
    # These inserts overflow the filters, and one replaces an existing document.
    assert (
        update_and_check(
            {4: f"{long_text}\nfooter", 5: long_text, 6: long_text},
            broadcast_max_bytes=0,
        )
        == 204
    )
    # Delete the document that retains the footer. The lines of long_text drop below min_docs.
    assert update_and_check(deleted=[4, 99]) == 4


def test_compacted_index_reads_one_version_and_supports_deletes(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), SHORT_RULE, shards=2)
    index.compact()
    index.insert(documents(spark, ["footer"] * 3 + ["footer\nmenu"]))
    index.delete(documents(spark, [(3, None)]))
    index.compact()
    assert len({path.rsplit("/", 1)[0] for path in index.counts().inputFiles()}) == 1
    assert index.counts().select("n_docs", "keeper").collect() == [(3, 2)]
    assert index.dedup(documents(spark, ["footer"])).first().n_dropped == 1

    index.delete(documents(spark, [(2, None), (3, None)]))
    assert index.counts().select("n_docs", "keeper").collect() == [(2, 1)]
    assert count_fingerprints(index) == 0


def test_failed_update_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path), SHORT_RULE)
    docs = documents(spark, ["footer"] * 3)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lines, "changed_filters", lambda *_: 1 / 0)
        index.insert(docs)
    assert index.counts().collect() == []
    index.insert(docs)
    assert index.counts().select("n_docs", "keeper").collect() == [(3, 2)]
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path), LineDedupRule())


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        (1, "aaa\nbbb"),
        (1, "aaa\nbbb"),
        (2, "aaa\nbbb"),
        (3, "aaa"),
        (4, None),
        (None, "bbb"),
    ]
    deduped = dedup_lines(with_conflicting_columns(documents(spark, rows)), SHORT_RULE)
    expected = [
        (1, "bbb", 2),
        (1, "bbb", 2),
        (2, "bbb", 2),
        (3, "aaa", 1),
        (4, None, 1),
    ]
    actual = deduped.select("doc_id", "text", "n_lines", "lost", "`a.b c`").collect()
    assert_same_rows(actual, [(*row, "extra", "extra") for row in expected])

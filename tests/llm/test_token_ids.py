"""Test token ids, sequence packing and the token store against the reference tokenizer."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarnworks.llm import packing, worker
from tarnworks.llm.packing import assemble_sequences, pack_documents
from tarnworks.llm.queries import packed_sequences, stored_token_ids
from tarnworks.llm.token_shards import Codec, ShardReader
from tarnworks.llm.token_store import TokenStore, write_token_store
from tarnworks.llm.tokens import TokenEncoder, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    list_data_files,
    generate_text,
    with_conflicting_columns,
)


def tokenize_documents(docs, path, end_id):
    tokenizer = Tokenizer.from_file(path)
    return {
        row.doc_id: [
            *tokenizer.encode(row.text or "", add_special_tokens=False).ids,
            end_id,
        ]
        for row in docs.filter("doc_id IS NOT NULL").orderBy("doc_id").collect()
    }


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def validate_sequence_lengths(chunks, expected_ids):
    """Assert that chunks cover the documents and sequences without gaps or overlaps."""
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == doc_lengths[chunk.doc_id]
        assert chunk.doc_tokens == len(expected_ids[chunk.doc_id])
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected_ids.items()}
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(spark, name):
    rng = random.Random(0)
    parts = [*"aAbJsStT.,'!~ \n1é", "'re", *filter(None, EDGE_CASE_TEXTS)]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(1000)
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    encoder = TokenEncoder(spark, resolve_tokenizer_path(name), end_id=7)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_worker_caches_object_until_idle_timeout(monkeypatch):
    cached = worker.kept(list, "ab")
    worker.begin_task()
    assert worker.kept(list, "ab") is cached
    monkeypatch.setattr(worker, "IDLE_SECONDS", -1)
    worker.begin_task()
    assert worker.kept(list, "ab") is not cached


def test_every_token_is_packed_once_with_little_padding(
    spark, sample_docs, word_tokenizer
):
    expected = tokenize_documents(sample_docs, word_tokenizer, end_id=2)
    chunks = packed_sequences(spark, {"documents": sample_docs}).collect()
    lengths = validate_sequence_lengths(chunks, expected)
    assert 4096 - 64 <= lengths[1] <= lengths[-1] <= 4096
    assert len(chunks) < 1.15 * len(expected)
    for chunk in chunks:
        assert chunk.ids_crc32 == checksum(
            expected[chunk.doc_id][chunk.start :][: chunk.length]
        )


def test_partial_sequences_are_merged_in_multiple_passes(
    spark, word_tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "MERGE_FAN_IN", 2)
    # Documents just over half a sequence long: plain best-fit packing would be almost 50% padding.
    texts = [*(["a " * 32] * 120), generate_text(20_000, 1), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, texts, partitions=12))
    chunks_df = pack_documents(
        docs, word_tokenizer, end_id=2, sequence_length=64, open_windows=2
    )
    expected = tokenize_documents(docs, word_tokenizer, end_id=2)
    lengths = validate_sequence_lengths(chunks_df.collect(), expected)
    assert 63 <= lengths[1] <= lengths[-1] <= 64
    assert chunks_df.selectExpr("max(shiftright(sequence_id, 56))").first()[0] > 1

    packed_ids = []
    for sequence in assemble_sequences(
        chunks_df, pad_id=70_000, sequence_length=64
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        assert (
            ids[sequence.n_tokens :] == [70_000] * padding and sequence.offsets[0] == 0
        )
        packed_ids += ids[: sequence.n_tokens]
    assert sorted(packed_ids) == sorted(
        token_id for ids in expected.values() for token_id in ids
    )


def test_chunk_is_assigned_to_best_fit_sequence(spark, word_tokenizer):
    sizes = [6, 7, 3, 4]
    docs = (
        documents(spark, ["a " * (size - 1) for size in sizes])
        .orderBy("doc_id")
        .coalesce(1)
    )
    chunks_df = pack_documents(
        docs, word_tokenizer, end_id=2, sequence_length=10, open_windows=2
    )
    sequence_by_doc = {chunk.doc_id: chunk.sequence_id for chunk in chunks_df.collect()}
    assert (
        sequence_by_doc[1]
        == sequence_by_doc[2]
        != sequence_by_doc[0]
        == sequence_by_doc[3]
    )


def test_store_returns_every_document_in_order(
    spark, sample_docs, word_tokenizer, tmp_path
):
    store_dir = str(tmp_path / "my tokens")
    expected = tokenize_documents(sample_docs, word_tokenizer, end_id=1)
    offsets = accumulate(map(len, expected.values()), initial=0)
    assert_same_rows(
        stored_token_ids(spark, {"documents": sample_docs}, folder=store_dir).collect(),
        zip(
            expected,
            offsets,
            map(len, expected.values()),
            map(checksum, expected.values()),
        ),
    )
    store = TokenStore(spark, store_dir)
    assert all(
        store.document(doc_id) == expected[doc_id]
        for doc_id in (-100, 17, max(expected))
    )
    for missing_id in (-50, 10**9):
        with pytest.raises(KeyError):
            store.document(missing_id)
    with pytest.raises(FileExistsError):
        write_token_store(sample_docs, store_dir, word_tokenizer, 1)
    with pytest.raises(ValueError, match="dictionary"):
        ShardReader(
            f"file://{list_data_files(f'{store_dir}/shards')[0]}", Codec(2, b"another")
        )


def test_fetch_returns_only_requested_documents(
    spark, sample_docs, word_tokenizer, tmp_path
):
    store = write_token_store(
        sample_docs, str(tmp_path / "store"), word_tokenizer, end_id=1
    )
    expected = tokenize_documents(sample_docs, word_tokenizer, end_id=1)
    doc_ids = {
        *random.Random(0).sample(sorted(expected), 60),
        min(expected),
        max(expected),
    }
    request_rows = [
        (doc_id, None) for doc_id in (*doc_ids, *doc_ids, None, -(10**9), -50, 10**9)
    ]
    fetched_df = store.fetch(with_conflicting_columns(documents(spark, request_rows)))
    assert_same_rows(
        fetched_df.selectExpr("doc_id", "n_tokens", "crc32(ids)").collect(),
        [
            (doc_id, len(expected[doc_id]), checksum(expected[doc_id]))
            for doc_id in doc_ids
        ],
    )


def test_dictionary_improves_compression_of_short_documents(
    spark, word_tokenizer, tmp_path
):
    docs = documents(
        spark,
        [
            f"{generate_text(25, seed % 9)} {generate_text(5, seed)}"
            for seed in range(99, 999)
        ],
    )

    def measure_store_size(name, dictionary_bytes):
        store_dir = str(tmp_path / name)
        write_token_store(
            docs, store_dir, word_tokenizer, 1, dictionary_bytes=dictionary_bytes
        )
        return sum(path.stat().st_size for path in list_data_files(store_dir))

    assert measure_store_size("shared", 16_000) < 0.7 * measure_store_size("plain", 0)


def test_duplicate_rows_are_all_stored_and_packed(spark, word_tokenizer, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "c"), (0, None)])
    )
    store = write_token_store(
        docs, str(tmp_path / "store"), word_tokenizer, end_id=70_000
    )
    assert_same_rows(
        store.read().drop("ids").collect(), [(0, 0, 1), (1, 1, 3), (1, 4, 3)]
    )
    assert store.document(0) == [70_000]
    assert_same_rows(store.fetch(docs).drop("ids").collect(), [(0, 1), (1, 3), (1, 3)])
    chunks_df = pack_documents(docs, word_tokenizer, end_id=2)
    assert_same_rows(
        chunks_df.select("doc_id", "length").collect(), [(0, 1), (1, 3), (1, 3)]
    )


def test_empty_input_creates_empty_store(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    tables = {"documents": documents(spark, [])}
    assert stored_token_ids(spark, tables, folder=store_dir).collect() == []
    assert TokenStore(spark, store_dir).fetch(documents(spark, ["a"])).collect() == []

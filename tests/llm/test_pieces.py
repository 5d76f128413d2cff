"""Tests for sampled subword segmentation: distribution, seeding and round-trip decoding."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from tarnworks.llm.piece_lattice import PieceModel
from tarnworks.llm.pieces import PieceCodec
from tarnworks.llm.queries import PIECE_MODEL, sampled_pieces
from tarnworks.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def model():
    return PieceModel(Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if (piece := processor.piece_to_id(text[:length])) != processor.unk_id():
            yield from (
                (piece, *rest)
                for rest in enumerate_segmentations(processor, text[length:])
            )


@pytest.mark.parametrize("alpha", [0.0, 0.3])
def test_segmentations_are_sampled_in_proportion_to_weight(model, processor, alpha):
    paths = list(enumerate_segmentations(processor, "▁then▁go."))
    n_samples = 60_000
    weights = np.exp(
        [alpha * model.log_probabilities[list(path)].sum() for path in paths]
    )
    samples = model.sample(
        pa.array(["then go."] * n_samples), np.arange(n_samples), alpha
    )
    counts = Counter(map(tuple, samples.to_pylist()))
    assert set(counts) <= set(paths)
    expected = n_samples * weights / weights.sum()
    assert np.all(
        np.abs([counts[path] for path in paths] - expected) < 5 * np.sqrt(expected) + 2
    )


@settings(max_examples=60, deadline=None, database=None)
@given(strategies.lists(strategies.none() | strategies.text(), min_size=1))
def test_arbitrary_text_round_trips(model, texts):
    encoded = model.sample(pa.array(texts, pa.string()), np.arange(len(texts)), 0.2)
    assert model.decode(encoded).to_pylist() == texts


def test_sentencepiece_decodes_sampled_ids(spark, sample_docs, processor):
    docs = sample_docs.union(
        documents(spark, [(-1, "ab" * 2000 + " " * 500 + generate_text(30_000, 1))])
    )
    rows = sampled_pieces(spark, {"documents": docs}).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(row.lossless for row in rows)
    for row in rows:
        assert (
            None if row.piece_ids is None else processor.decode(row.piece_ids)
        ) == row.text


def test_sampling_depends_only_on_key_and_seed(spark):
    codec = PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL))
    text = generate_text(200, 1)

    def sample_segmentations(rows, partitions, seed):
        docs = with_conflicting_columns(documents(spark, rows, partitions))
        decoded = codec.decode(codec.encode(docs, seed=seed), "content").collect()
        assert all(row.content == row.text and row.seed == "extra" for row in decoded)
        return {(row.doc_id, tuple(row.piece_ids)) for row in decoded}

    rows = [(1, text), (1, text), (2, text), (None, text)]
    baseline = sample_segmentations(rows, 3, seed=0)
    assert len(baseline) == len({ids for _, ids in baseline}) == 3
    assert baseline < sample_segmentations(
        [(0, generate_text(99, 2)), *rows], 1, seed=0
    )
    assert not baseline & sample_segmentations(rows, 3, seed=1)
    assert not sample_segmentations([], 1, seed=0)

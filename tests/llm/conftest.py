"""Fixtures for the sample corpus and tokenizer vocabulary files."""

import pytest

from tarnworks.llm.queries import WORD_TOKENIZER
from tarnworks.llm.tables import read_corpus_table
from tarnworks.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def sample_docs(spark, data_dirs):
    """Return the smallest document sample plus edge-case texts with negative IDs."""
    sample = read_corpus_table(spark, data_dirs["sf0.001"], "documents").select(
        "doc_id", "text"
    )
    return sample.union(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS * 2, start=-100)))
    )

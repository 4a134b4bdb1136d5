"""Fixtures for the text operator tests."""

import pytest

from millrace.llm.queries import CORPUS
from tests.compare import fetch_sql_rows


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    """A DataFrame of realistic documents."""
    return CORPUS.read_in(spark, data_dir)


@pytest.fixture(scope="session")
def corpus_texts(data_dir):
    """A mapping from document ID to text for the realistic documents."""
    return dict(fetch_sql_rows(data_dir, "SELECT doc_id, text FROM documents"))

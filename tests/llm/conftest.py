"""Shared fixtures for the corpus operator tests."""

import pytest
import tiktoken

from flowsieve.llm.queries import load_standard_vocabulary
from flowsieve.operators import joins
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents, with extra columns that clash with the operators' column names."""
    return with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    """An empty documents DataFrame."""
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    """The standard byte-level vocabulary."""
    return load_standard_vocabulary()


@pytest.fixture(scope="session")
def expected_ids(vocabulary):
    """A reference tiktoken encoder that treats null text as an empty string."""
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Force every lookup to use the salted shuffle join, as it would for a large lookup table."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)

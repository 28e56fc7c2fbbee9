"""Shared fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from closebook.llm.queries import BYTE_TOKENIZER
from closebook.llm.tokenizing import get_vocabulary_path
from closebook.operators import joins


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR names no vocabularies."
    )


@pytest.fixture(scope="session")
def tokenizer_path(vocabularies):
    return get_vocabulary_path(BYTE_TOKENIZER, vocabularies)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a function that encodes a full text to token ids with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def as_if_huge(monkeypatch, settings):
    """Force the code paths used for tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "SLICE_ROWS", 7)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

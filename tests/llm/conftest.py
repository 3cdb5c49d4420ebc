"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from cartpulse.llm.tokenizer import DEFAULT_FILE, BpeTokenizer
from cartpulse.session import session_settings
from tests.llm.samples import documents


@pytest.fixture(scope="session")
def tokenizer():
    return BpeTokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE partition coalescing so that tests can count rows per task."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])

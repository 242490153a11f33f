"""Shared fixtures and Hypothesis settings for the corpus operator tests."""

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from fleetlens.llm.tokenizer import word_vocabulary

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that passes the full text directly to `tokenizers`."""
    tokenizer = Tokenizer.from_file(word_vocabulary().path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

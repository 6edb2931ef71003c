"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from feedflow.llm.tokenizer import DEFAULT_TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encode(tokenizer_folder):
    """Return a reference encoder that maps a full text to token ids using `tokenizers` directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / DEFAULT_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus_folder(supplied_tables):
    return str(supplied_tables / "sf0.01")

"""Shared tokenizer fixtures."""

import os

import pytest
from tokenizers import Tokenizer

from crivo.llm.subwords import (
    DEFAULT_TOKENIZER_FILE,
    TOKENIZER_DIR_ENV_VAR,
    SubwordTokenizer,
    load_tokenizer,
)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {DEFAULT_TOKENIZER_FILE}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def subwords(tokenizer_file: str) -> SubwordTokenizer:
    return load_tokenizer(tokenizer_file)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file: str) -> Tokenizer:
    """Load the same file with the ``tokenizers`` library, the reference for token IDs."""
    return Tokenizer.from_file(tokenizer_file)

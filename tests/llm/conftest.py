"""Fixtures for the tokenizer under test and the Hugging Face reference implementation it must match."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from tillage.llm.tokens import DEFAULT_VOCABULARY, ByteBpe


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return ByteBpe.load()


@pytest.fixture(scope="session")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids

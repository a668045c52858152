"""Shared fixtures for the corpus tests."""

import pytest

from kerbside.llm.pieces import Vocabulary
from tests.support import data_folder


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def sample() -> str:
    return data_folder("sf0.01")

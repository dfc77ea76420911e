"""Shared corpus and vocabulary fixtures for the training-data operator tests."""

import pytest

from riskloom.llm.jobs import STORAGE_VOCABULARY, TRAINING_VOCABULARY
from riskloom.llm.tokens import Vocabulary
from tests.llm.made_up import write_tables


@pytest.fixture(scope="session")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    """The small sample dataset with edge-case rows and synthetic duplicates added."""
    data_dir = tmp_path_factory.mktemp("corpus")
    write_tables(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def byte_vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, *STORAGE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, *TRAINING_VOCABULARY)

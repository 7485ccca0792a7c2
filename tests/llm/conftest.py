"""Shared fixtures for the corpus operator tests."""

import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the path to sample tables large enough to evaluate a trained model or an index."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")

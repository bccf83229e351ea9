"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def small_batches(configure, many_tasks):
    """Simulate execution on large data, with multiple tasks per stage and multiple Arrow batches per task."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

"""Fixtures for the corpus operators."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that groups span multiple batches within a task."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the directory containing the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]

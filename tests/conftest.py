"""Fixtures shared by the tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from riskloom.operators.skew import BROADCAST_BYTES_SETTING, CHUNK_ROWS_SETTING
from riskloom.schemas import TABLE_SCHEMAS
from riskloom.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = local_session(
        4,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path of a sample dataset with enough fraud cases to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def largest_sample_dir() -> str:
    """Return the path of a sample dataset with enough fraud cases to evaluate the sequence model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def tables(
    sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that copies the sample dataset to a new directory, overriding the rows of the given tables."""

    def make_data_dir(**overrides: list[dict]) -> str:
        data_dir = tmp_path_factory.mktemp("tables")
        for name in TABLE_SCHEMAS:
            sample = pq.read_table(f"{sample_dir}/{name}.parquet")
            table = (
                pa.Table.from_pylist(overrides[name], sample.schema)
                if name in overrides
                else sample
            )
            pq.write_table(table, data_dir / f"{name}.parquet")
        return str(data_dir)

    return make_data_dir


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "out")


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths on small inputs: split groups into chunks and disable broadcast joins."""
    settings = {
        CHUNK_ROWS_SETTING: "12",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)

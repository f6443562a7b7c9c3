"""Materialize intermediate results in the cluster's shared storage.

A result reused by multiple downstream steps is written once under ``spark.checkpoint.dir``. Unlike cached
blocks, it survives executor loss, and readers get column pruning, filter pushdown and accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.sources import files

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise MissingInputError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="riskloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return files.join(get_scratch_root(spark), f"riskloom-{label}-{uuid.uuid4().hex}")


def create_temp_folder(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing ``scope`` exits, or at Spark shutdown if there is none."""
    scope_dir = _current_scope.get()
    temp_dir = (
        files.join(scope_dir, uuid.uuid4().hex)
        if scope_dir
        else new_scratch_path(spark, "scratch")
    )
    fs, hadoop_path = files.resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    if not scope_dir:
        fs.deleteOnExit(hadoop_path)
    return temp_dir


def stage(
    df: DataFrame, partition_by: Sequence[str] = (), session: SparkSession | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet to truncate its lineage, and read it back using ``session`` if given."""
    spark = session or df.sparkSession
    temp_dir = create_temp_folder(spark)
    df.write.partitionBy(*partition_by).mode("append").parquet(temp_dir)
    return spark.read.schema(df.schema).parquet(temp_dir)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so long-running streams do not accumulate scratch files."""
    scope_dir = new_scratch_path(spark, "scratch")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = files.resolve(spark, scope_dir)
        fs.delete(hadoop_path, True)


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in a ``scope``. Use only for jobs that return persisted output or a small table."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper

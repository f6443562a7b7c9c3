"""File utilities for any Hadoop-compatible file system: HDFS, object storage or local disk."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError


def join(base_dir: str, *parts: str) -> str:
    """Join path components onto a base path or URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching ``pattern``."""
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modificationTime`` of data files without opening them."""
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted directories that match ``pattern`` and contain a ``_SUCCESS`` commit marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob(spark, join(pattern, "_SUCCESS"))
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not already exist."""
    fs, target_path = resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(resolve(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def new_staging_path(base_dir: str) -> str:
    """Return a unique path in ``base_dir`` for uncommitted output. Spark readers ignore it."""
    return join(base_dir, f"_draft-{uuid.uuid4().hex}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise MissingInputError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()

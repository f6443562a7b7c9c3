"""DataFrame helpers for keying documents and limiting the intermediate storage used by corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.texts import to_utf8_bytes
from riskloom.operators.skew import is_broadcastable
from riskloom.sources.scratch import scope, create_temp_folder

NULL_ID = 2**63 - 1
KEY_TYPE = "struct<id: bigint, tie: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Build the ``key`` column, which identifies and orders documents even when ids are null or duplicated."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64(to_utf8_bytes()).alias("tie")).alias(
        "key"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all input columns, so they cannot collide with columns a job adds."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``keys`` on the document key, preserving all columns."""
    return (
        to_keyed_rows(docs)
        .join(broadcast_if_small(keys.select("key")), "key", "left_anti")
        .select("row.*")
    )


def deduplicate_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document per key in ``keys``. Among rows sharing a key, keep the one whose JSON sorts first."""
    rows = to_keyed_rows(docs).join(
        broadcast_if_small(keys.select("key")), "key", "left_semi"
    )
    return (
        rows.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def sample_by_hash(rows: DataFrame, hash_col: Column, approx_size: int) -> DataFrame:
    """Sample roughly ``approx_size`` rows, keeping those with the smallest 64-bit hashes in ``hash_col``.

    A top-k over a full table collects k rows from every partition. Sampling first caps that at the sample size.
    """
    return rows.filter(hash_col / 2.0**64 + 0.5 <= approx_size / max(rows.count(), 1))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough. Larger tables use a shuffle join."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage, where they survive executor loss, and return the stored copy.

    Upstream shuffle files are released immediately, so a job only needs enough disk for its largest step.
    """
    spark = rows.sparkSession
    folder = folder or create_temp_folder(spark)
    with _eager_shuffle_cleanup(spark):
        rows.write.mode("append").parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it wrote."""
    folder = create_temp_folder(spark)
    with scope(spark):
        return materialize(build(), folder)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the caller that enabled the setting disables it again, so concurrent jobs never leave it on.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")

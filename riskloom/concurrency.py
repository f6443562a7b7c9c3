"""Concurrent execution of independent job steps, so that small steps do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 4


def run_concurrently(
    spark: SparkSession,
    *steps: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_STEPS,
) -> list[Any]:
    """Run ``steps`` in a thread pool and return their results in order.

    Their Spark jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]

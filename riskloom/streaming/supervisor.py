"""Restart a failed secondary query without interrupting the primary query."""

from __future__ import annotations

import time
from collections.abc import Callable
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from riskloom.concurrency import run_concurrently

INITIAL_BACKOFF_SECONDS = 1.0
MAX_BACKOFF_SECONDS = 60.0


def run_with_follower(
    spark: SparkSession,
    leader: Callable[[], None],
    follower: Callable[[Callable[[], bool]], None],
    on_failure: Callable[[Exception], None],
) -> None:
    """Run both queries to completion, restarting the follower from its checkpoint whenever it fails.

    ``follower`` receives a callable that reports whether the leader has terminated, after which it gets one final
    attempt. The backoff between attempts doubles as long as the follower keeps failing quickly.
    """
    leader_done = Event()

    def run_leader() -> None:
        try:
            leader()
        finally:
            leader_done.set()

    def run_follower() -> None:
        backoff = INITIAL_BACKOFF_SECONDS
        is_last_attempt = False
        while not is_last_attempt:
            is_last_attempt = leader_done.is_set()
            start_time = time.monotonic()
            try:
                follower(leader_done.is_set)
                return
            except StreamingQueryException as error:
                on_failure(error)
            backoff = (
                INITIAL_BACKOFF_SECONDS
                if time.monotonic() - start_time > MAX_BACKOFF_SECONDS
                else backoff
            )
            leader_done.wait(backoff)
            backoff = min(2 * backoff, MAX_BACKOFF_SECONDS)

    run_concurrently(spark, run_leader, run_follower)

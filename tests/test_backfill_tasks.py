"""Snapshot backfill jobs split a hot account into partitions of bounded size."""

from datetime import timedelta

import pytest

from riskloom.plans import release, scoring, steps
from tests.rows import START, make_transaction

JOBS = [
    release.roll_back_and_rescore,
    scoring.score_requests,
    scoring.stream_score_requests,
]


@pytest.mark.parametrize("job", JOBS)
def test_backfill_partition_size_is_bounded_for_hot_account(
    spark, tables, as_if_huge, monkeypatch, job
):
    partition_sizes = []
    original_latest_per_account = steps.latest_per_account

    def record_partition_sizes(features):
        partition_sizes.extend(features.rdd.glom().map(len).collect())
        return original_latest_per_account(features)

    monkeypatch.setattr(steps, "latest_per_account", record_partition_sizes)
    history = [
        make_transaction(number, START + timedelta(hours=number))
        for number in range(240)
    ]
    job(spark, tables(transactions=history))
    assert sum(partition_sizes) == len(history) and max(partition_sizes) <= 60

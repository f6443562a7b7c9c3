"""Incremental features for a batch are exact and do not require re-sorting the full history."""

from datetime import timedelta

import pytest

from riskloom.operators import history
from riskloom.plans import drift, features
from tests import brute_force
from tests.compare import assert_rows_match
from tests.rows import (
    ACCOUNTS,
    CITIES,
    START,
    make_edge_case_history,
    make_df,
    make_lake_record,
    make_transaction,
)

LONG_HISTORY = [
    make_transaction(i, START + timedelta(hours=6 * i), amount=1.0 + i % 17)
    for i in range(400)
]

JOBS = [
    drift.drift_injected_shift,
    features.snapshot_upsert,
    drift.drift_categorical,
    drift.drift_by_day,
    drift.drift_numeric_approx,
    drift.drift_small_baseline,
    drift.drift_numeric,
    drift.drift_report,
]


@pytest.fixture
def walked(monkeypatch):
    """Record the input row count of each call to ``history.behavioral_features``."""
    row_counts = []
    compute_features = history.behavioral_features
    monkeypatch.setattr(
        history,
        "behavioral_features",
        lambda *args: row_counts.append(args[0].count()) or compute_features(*args),
    )
    return row_counts


def check_against_brute_force(spark):
    rows = sorted(make_edge_case_history(300, seed=4), key=lambda row: row["timestamp"])
    rows[0] |= {"account_id": "acct_000001", "device_id": "used once"}
    stored = rows[:275]
    batch = [
        *rows[275:],
        {**rows[0], "account_id": "acct_000099"},
        make_transaction(300, rows[-1]["timestamp"], device_id="used once"),
        make_transaction(301, rows[200]["timestamp"], account_id="acct_000002"),
    ]
    batch_ids = {row["transaction_id"] for row in batch}
    expected = [
        row
        for row in brute_force.offline_features(stored[1:] + batch)
        if row["transaction_id"] in batch_ids
    ]
    dimensions = make_df(spark, ACCOUNTS, "accounts"), make_df(spark, CITIES, "cities")
    assert_rows_match(
        history.incremental_features(
            make_df(spark, batch), make_df(spark, stored), *dimensions
        ),
        expected,
    )


def test_condensed_history_handles_late_and_updated_rows(spark, walked, as_if_huge):
    check_against_brute_force(spark)
    assert walked[0] < 300


def test_accounts_beyond_condensed_limit_keep_full_history(spark, monkeypatch):
    monkeypatch.setattr("riskloom.operators.distant_past.CONDENSED_ACCOUNTS", 1)
    check_against_brute_force(spark)


@pytest.mark.parametrize("job", JOBS)
def test_job_recomputes_features_over_recent_history_only(spark, tables, walked, job):
    lake_records = [
        make_lake_record(line_id, row) for line_id, row in enumerate(LONG_HISTORY[390:])
    ]
    job(spark, tables(transactions=LONG_HISTORY[:390], lake_records=lake_records))
    assert walked and max(walked) < 40

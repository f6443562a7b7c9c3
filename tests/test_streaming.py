"""Tests that streams restart without data loss or duplicates and never drop late-arriving rows."""

import json
import os
import shutil
import time
from datetime import timedelta
from pathlib import Path

import pytest
from riskloom.plans import online, scoring, steps, traffic, traffic_sql
from riskloom.sources.keyed import AppendOnlyTable
from riskloom.sources.scratch import stage
from tests import brute_force
from tests.compare import assert_rows_match, assert_tables_equal, run_sql
from tests.rows import (
    ACCOUNTS,
    CITIES,
    START,
    collect_dicts,
    make_df,
    make_message,
    read_table_rows,
    make_transaction,
)

RECORDS = [
    make_transaction(1, START + timedelta(days=30), memo="kept"),
    make_transaction(2, START + timedelta(days=30, hours=1), location="Boston"),
    make_transaction(3, START, device_id="dev1"),
    make_transaction(2, START + timedelta(days=30, hours=2), amount=99.0),
]
# The second batch contains two redeliveries, a record that is a month late and a duplicate transaction ID.
# The malformed payload is synthetic test data.
FIRST_MESSAGES = [
    make_message(1, RECORDS[0]),
    make_message(2, b"{broken"),
    make_message(2, RECORDS[1], partition=1),
]
SECOND_MESSAGES = [
    FIRST_MESSAGES[0],
    FIRST_MESSAGES[1],
    make_message(5, RECORDS[2]),
    make_message(7, RECORDS[3], partition=1),
]
RECORDS_WITHOUT_MEMO = [
    {name: value for name, value in record.items() if name != "memo"}
    for record in RECORDS
]


@pytest.fixture
def data_dir(tables):
    return tables(
        accounts=ACCOUNTS, cities=CITIES, transactions=RECORDS_WITHOUT_MEMO[:2]
    )


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that appends rows to a file-based topic and returns its path."""

    def send_rows(rows, table="txn_messages", **extra_columns):
        make_df(spark, rows, table, **extra_columns).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "topic"))
        return str(tmp_path / "topic")

    return send_rows


def simulate_crash_before_commit(out_dir):
    """Delete each checkpoint's latest commit to simulate a crash between a batch's writes and its commit."""
    for commits_dir in Path(out_dir).glob("streams/*/checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def test_backfilled_state_is_applied_once(spark, data_dir, out_dir, send):
    online.rolling_state_backfill(spark, data_dir, out_dir)
    state_dir = f"{out_dir}/rolling_state"
    assert "array" not in spark.read.parquet(state_dir).schema.simpleString()
    for line_id in (2, 3):
        topic = send(
            [RECORDS_WITHOUT_MEMO[line_id] | {"line_id": line_id}],
            "transactions",
            line_id="bigint",
        )
        streamed = online.stream_features_from_history(
            spark, data_dir, out_dir, topic, state_dir=state_dir
        )
    expected = brute_force.online_features(RECORDS_WITHOUT_MEMO)[2:]
    assert_rows_match(
        streamed, [{name: row[name] for name in streamed.columns} for row in expected]
    )


def test_request_scoring_uses_latest_snapshot_and_preserves_ids_on_replay(
    spark, data_dir, out_dir, send
):
    def make_request_batch(request_id):
        return [
            make_transaction(
                0,
                account_id="acct_000002",
                request_id=request_id,
                received_at=START,
                transaction_id="",
            )
        ]

    (first,) = collect_dicts(
        scoring.stream_score_requests(
            spark, data_dir, out_dir, send(make_request_batch(1), "predict_requests")
        )
    )
    snapshot = steps.open_snapshot_table(spark, f"{out_dir}/snapshot")
    snapshot.upsert(snapshot.read().replace("acct_000001", "acct_000002"))
    simulate_crash_before_commit(out_dir)
    topic = send(
        [*make_request_batch(2), make_request_batch(3)[0] | {"amount": 0.0}],
        "predict_requests",
    )
    predictions = scoring.stream_score_requests(spark, data_dir, out_dir, topic)
    predictions_by_id = {row["request_id"]: row for row in collect_dicts(predictions)}

    assert predictions_by_id.keys() == {1, 2} and predictions_by_id[1] == first
    assert first["cold_start"] and not predictions_by_id[2]["cold_start"]
    assert "" != first["transaction_id"] != predictions_by_id[2]["transaction_id"]
    assert_rows_match(
        AppendOnlyTable(spark, f"{out_dir}/streamed_rejects").read(),
        [{"request_id": 3, "failed_fields": "amount"}],
    )


def test_scoring_stream_broadcasts_forest_once(spark, sample_dir, out_dir, monkeypatch):
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcasts.append(value) or original_broadcast(value),
    )
    scoring.stream_score_requests(spark, sample_dir, out_dir)
    assert (
        len(AppendOnlyTable(spark, f"{out_dir}/streamed_predictions").entries())
        > len(broadcasts)
        == 1
    )


def test_late_log_rows_update_only_affected_windows(spark, sample_dir, out_dir, send):
    log = sorted(read_table_rows(sample_dir, "gateway_log"), key=lambda row: row["ts"])
    late_rows = log[300:320]
    traffic.stream_serving_dashboard(
        spark, sample_dir, out_dir, send(log[:300] + log[320:], "gateway_log")
    )
    panels = traffic.stream_serving_dashboard(
        spark, sample_dir, out_dir, send(late_rows, "gateway_log")
    )
    assert_tables_equal(panels, run_sql(sample_dir, traffic_sql.DASHBOARD_PANELS))
    (changes_dir,) = Path(out_dir, "panels").glob("*changes")
    assert spark.read.parquet(str(changes_dir)).count() < panels.count() / 5

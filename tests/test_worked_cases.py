"""Test reports on inputs small enough to calculate the expected results by hand."""

from datetime import timedelta
from math import sqrt

import pytest

from riskloom.plans import drift, online, rollout, scoring, traffic
from tests.compare import assert_rows_match
from tests.rows import (
    ACCOUNTS,
    CITIES,
    START,
    collect_dicts,
    make_lake_record,
    make_message,
    read_table_rows,
    make_transaction,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def make_account_transaction(account_suffix, txn_number, timestamp=START, **fields):
    return make_transaction(
        txn_number, timestamp, account_id=f"acct_00010{account_suffix}", **fields
    )


def test_feature_consistency(spark, tables):
    consistent_txns = [make_transaction(1), make_transaction(2, START + 2 * HOUR)]
    window_boundary_txns = [
        make_account_transaction(1, 3),
        make_account_transaction(1, 4, START + HOUR),
    ]
    unsent_txn = make_account_transaction(2, 5)
    duplicated_txn = make_account_transaction(3, 6)
    txns_with_unknown_location = [
        make_account_transaction(4, 7),
        make_account_transaction(4, 8, START + 2 * HOUR, location="?"),
        make_account_transaction(4, 9, START + 4 * HOUR),
    ]
    history = [
        *consistent_txns,
        *window_boundary_txns,
        unsent_txn,
        duplicated_txn,
        *txns_with_unknown_location,
    ]
    messages = [
        make_message(offset, row)
        for offset, row in enumerate(
            [
                *consistent_txns,
                *window_boundary_txns,
                duplicated_txn,
                duplicated_txn,
                *txns_with_unknown_location,
            ]
        )
    ]
    data_dir = tables(
        transactions=history, txn_messages=messages, accounts=ACCOUNTS, cities=CITIES
    )
    assert sorted(online.feature_consistency(spark, data_dir).collect()) == [
        ("acct_000001", 2, "pass", "", False),
        ("acct_000101", 2, "mismatch", "txn_count_last_1h", False),
        ("acct_000102", None, "no_online_row", None, None),
        ("acct_000103", 2, "no_offline_row", None, None),
        ("acct_000104", 3, "mismatch", "time_since_last_txn_sec", True),
    ]


def test_compare_model_runs(spark, tables):
    def make_model_run(run_id, run_name, start_time, **metrics):
        return {
            "run_id": run_id,
            "run_name": run_name,
            "start_time": start_time,
            "status": "FINISHED",
            "metrics": metrics,
        }

    runs = [
        make_model_run("old", "random_forest", START, auc_pr=0.99, recall=0.99),
        make_model_run("b", "random_forest", START + DAY, auc_pr=0.1, recall=0.1),
        make_model_run("a", "random_forest", START + DAY, auc_pr=0.6, recall=0.8),
        make_model_run("c", "logistic_regression", START, auc_pr=0.3, recall=0.8),
        make_model_run("d", "lstm", START),
        make_model_run("e", "LSTM", START + DAY, auc_pr=1.0),
    ]
    comparison_df = rollout.compare_model_runs(spark, tables(model_runs=runs)).select(
        "run_id", "best_auc_pr", "best_recall"
    )
    assert sorted(comparison_df.collect()) == [
        ("a", True, False),
        ("c", False, True),
        ("d", False, False),
    ]


def test_backtest_requests(spark, sample_dir, tables):
    # One split on the sequence number: an account's second transaction and later ones are flagged.
    stump = {
        "input_index": [15, -1, -1],
        "split_at": [1.5, 0, 0],
        "leaf_value": [0, 0, 1],
    }
    stump |= {
        "tree_id": 1,
        "model_version": 7,
        "left_child": [1, -1, -1],
        "right_child": [2, -1, -1],
    }
    requests = [
        make_transaction(
            0, START + hours * HOUR, request_id=request_id, received_at=START + DAY
        )
        for request_id, hours in enumerate((-1, 1, 3))
    ]
    data_dir = tables(
        transactions=[make_transaction(1), make_transaction(2, START + 2 * HOUR)],
        predict_requests=requests,
        model_trees=[stump],
        model_versions=[
            row | {"threshold": 0.5}
            for row in read_table_rows(sample_dir, "model_versions")
        ],
    )
    assert sorted(scoring.backtest_requests(spark, data_dir).collect()) == [
        (0, 1.0, 0.0, True, True, False, True),
        (1, 1.0, 0.0, False, True, False, True),
        (2, 1.0, 1.0, False, True, True, False),
    ]


def test_drift_small_baseline(spark, tables):
    # The train split is the first 14 rows, of which 5, 5 and 4 fall in hours 0, 1 and 2 respectively.
    history = [
        make_transaction(day, START + day * DAY + day % 3 * HOUR) for day in range(20)
    ]
    recent_txns = [
        make_transaction(
            day,
            START + day * DAY,
            amount=100.0 + day,
            merchant_category=("grocery", "travel")[day % 2],
        )
        for day in range(30, 36)
    ]
    lake_records = [
        make_lake_record(line_number, row)
        for line_number, row in enumerate(recent_txns)
    ]
    data_dir = tables(
        transactions=history,
        lake_records=lake_records,
        accounts=ACCOUNTS,
        cities=CITIES,
    )
    drift_by_feature = {
        feature: result
        for feature, *result in drift.drift_small_baseline(spark, data_dir).collect()
    }
    assert drift_by_feature["amount"] == [
        "ks",
        pytest.approx(1),
        pytest.approx(1.358 * sqrt(20 / 84)),
        True,
    ]
    assert drift_by_feature["hour_of_day"] == [
        "chi_square",
        pytest.approx(10.8),
        5.991,
        True,
    ]
    assert drift_by_feature["category_travel"] == [
        "z",
        pytest.approx(0.5 / sqrt(0.85 * 0.15 * 20 / 84)),
        1.96,
        True,
    ]
    assert drift_by_feature["category_dining"] == ["z", 0, 1.96, False]


def test_traffic_panels(spark, tables):
    def make_gateway_log_entry(offset_seconds, duration, **fields):
        defaults = {
            "method": "POST",
            "path": "/predict",
            "status_code": 200,
            "is_fraud": False,
            "model": "forest",
        }
        return (
            defaults
            | {
                "ts": START + timedelta(seconds=offset_seconds),
                "duration_seconds": duration,
            }
            | fields
        )

    failure_fields = {"status_code": 502, "is_fraud": None, "model": None}
    log_entries = [
        make_gateway_log_entry(0, 0.004),
        make_gateway_log_entry(0, 0.005, is_fraud=True),
        make_gateway_log_entry(30, 0.02),
        make_gateway_log_entry(59, 11.0, **failure_fields),
    ]
    data_dir = tables(gateway_log=[*log_entries, make_gateway_log_entry(60, 0.1)])

    def collect_first_minute(panel):
        rows = collect_dicts(panel(spark, data_dir))
        return [
            row for row in rows if row["window_end"] == START + timedelta(seconds=60)
        ]

    expected_rates = [
        {"status_code": 200, "per_second": 3 / 60},
        {"status_code": 502, "per_second": 1 / 60},
    ]
    assert_rows_match(collect_first_minute(traffic.request_rate), expected_rates)
    assert_rows_match(
        collect_first_minute(traffic.latency_quantiles),
        [{"n_requests": 4, "p50": 0.005, "p95": 10.0, "p99": 10.0}],
    )
    assert_rows_match(
        collect_first_minute(traffic.flag_rate),
        [{"n_predictions": 3, "flag_rate": 1 / 3}],
    )
    expected_outcomes = [
        {"is_fraud": False, "n_predictions": 2},
        {"is_fraud": True, "n_predictions": 1},
    ]
    assert_rows_match(collect_first_minute(traffic.outcome_rate), expected_outcomes)
    assert_rows_match(
        collect_first_minute(traffic.inference_rate),
        [{"model": "forest", "n_inferences": 3}],
    )

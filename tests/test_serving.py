"""Tests for request handling, scoring with stored models and serving metrics."""

import math
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.errors import ModelError
from riskloom.models.bundle import Model
from riskloom.models.trees import with_mean_leaf_value
from riskloom.operators import requests
from riskloom.operators.features import behavioral_features
from riskloom.plans import (
    features_sql,
    prepare_sql,
    scoring,
    scoring_sql,
    traffic,
    traffic_sql,
)
from tests import brute_force
from tests.compare import assert_rows_match, assert_tables_equal, run_sql
from tests.rows import START, collect_dicts, make_df, read_table_rows, make_transaction


def make_request(request_id, **overrides):
    return (
        make_transaction(request_id, request_id=request_id, received_at=START)
        | overrides
    )


def test_validation_reports_every_invalid_field(spark):
    cases = [
        (
            make_request(
                1, account_id="", timestamp=None, transaction_id=None, amount=1e12
            ),
            None,
        ),
        (make_request(2, amount=math.nan), "amount"),
        (
            make_request(3, amount=0.0, merchant_category="Grocery"),
            "amount,merchant_category",
        ),
        (
            make_request(4, account_id=None, amount=None, merchant_category=None),
            "account_id,amount,merchant_category",
        ),
    ]
    validated_df = requests.validate(
        make_df(spark, [row for row, _ in cases], "predict_requests")
    )
    expected = [
        {
            "request_id": row["request_id"],
            "failed_fields": failed,
            "accepted": not failed,
        }
        for row, failed in cases
    ]
    assert_rows_match(validated_df, expected)


def test_as_of_join_selects_latest_row_within_ttl(spark, as_if_huge):
    history = [make_transaction(i, START + timedelta(hours=i // 2)) for i in range(60)]
    end = history[-1]["timestamp"]
    epsilon = timedelta(microseconds=1)
    expected_by_ts = {
        START - epsilon: None,
        None: 2,
        START + timedelta(hours=7): 16,
        end + timedelta(days=2): 60,
    }
    expected_by_ts[end + timedelta(days=2) + epsilon] = None
    request_rows = [
        make_request(i, timestamp=ts) for i, ts in enumerate(expected_by_ts)
    ] + [make_request(9, account_id=None)]
    features = behavioral_features(make_df(spark, history))
    joined_df = requests.join_features_as_of(
        make_df(spark, request_rows, "predict_requests"), features, ttl_days=2
    )
    actual = (
        joined_df.orderBy("request_id").select("stored.account_txn_seq_num").collect()
    )
    assert [row[0] for row in actual] == [*expected_by_ts.values(), None]


def assert_predictions(predictions, data_dir):
    expected = run_sql(data_dir, scoring_sql.PREDICTIONS).to_pylist()
    requests_without_txn_id = {
        row["request_id"] for row in expected if row["transaction_id"] is None
    }
    actual = collect_dicts(predictions)
    generated_ids = {
        row["transaction_id"]
        for row in actual
        if row["request_id"] in requests_without_txn_id
    }
    assert len(generated_ids) == len(requests_without_txn_id) and all(generated_ids)
    assert_rows_match(
        [
            (
                row | {"transaction_id": None}
                if row["request_id"] in requests_without_txn_id
                else row
            )
            for row in actual
        ],
        expected,
    )


def test_bundle_scores_requests_without_registry(spark, sample_dir, tables, out_dir):
    version = (
        scoring.export_serving_bundle(spark, sample_dir, out_dir).first().model_version
    )
    no_registry_dir = tables(model_versions=[], model_trees=[], registry_events=[])
    predictions = scoring.score_requests(
        spark, no_registry_dir, bundle_dir=f"{out_dir}/bundles/version-{version}"
    )
    assert_predictions(predictions, sample_dir)


def test_streaming_predictions_match_batch(spark, sample_dir):
    assert_predictions(scoring.stream_score_requests(spark, sample_dir), sample_dir)


def test_bundle_with_score_mismatch_is_not_published(
    spark, sample_dir, out_dir, monkeypatch
):
    original_to_record = Model.to_record
    monkeypatch.setattr(
        Model,
        "to_record",
        lambda model: original_to_record(model) | {"fill_seconds": 0.0, "fill_km": 9e3},
    )
    with pytest.raises(ModelError, match="nothing was published"):
        scoring.export_serving_bundle(spark, sample_dir, out_dir)
    assert not list(Path(out_dir).glob("bundles/version-*"))


def test_forest_exceeding_broadcast_limit_is_scored_in_multiple_passes(spark):
    stump = {
        "input_index": [1, -1, -1],
        "left_child": [2, -1, -1],
        "right_child": [1, -1, -1],
    }
    stumps = [
        stump | {"tree_id": i, "split_at": [i, 0, 0], "leaf_value": [9, 1, 0]}
        for i in range(4)
    ]
    trees = make_df(spark, stumps, "model_trees")
    inputs = F.expr("array(7d, double(id))")
    scores = with_mean_leaf_value(
        spark.range(5), trees, inputs, "score", broadcast_nodes=7
    )
    assert_rows_match(scores, [{"id": value, "score": value / 4} for value in range(5)])


def test_sequence_scores_match_reference_implementation(spark, larger_sample_dir):
    versions = [
        row
        for row in read_table_rows(larger_sample_dir, "model_versions")
        if row["algorithm"] == "lstm"
    ]
    version = max(versions, key=lambda row: row["model_version"])
    inputs_sql = f"""
        SELECT transaction_id, account_id, [{", ".join(prepare_sql.INPUT_EXPRESSIONS.values())}] AS inputs
        FROM ({features_sql.BEHAVIORAL_FEATURES}), model_versions WHERE model_version = {version["model_version"]}
        ORDER BY account_txn_seq_num"""
    actual_by_id = {
        row["transaction_id"]: row
        for row in collect_dicts(scoring.sequence_scores(spark, larger_sample_dir))
    }

    steps_by_account = defaultdict(lambda: [np.zeros(29)] * 19)
    for row in run_sql(larger_sample_dir, inputs_sql).to_pylist():
        account_steps = steps_by_account[row["account_id"]]
        account_steps.append(
            (np.array(row["inputs"]) - version["means"]) / version["stds"]
        )
        actual = actual_by_id.pop(row["transaction_id"])
        # The reference is slow, so check only each account's first rows and those around block boundaries.
        if len(account_steps) % 1024 < 42:
            expected_score = brute_force.lstm_score(version, account_steps[-20:])
            assert actual["score"] == pytest.approx(expected_score, rel=1e-9)
            assert actual["flagged"] == (expected_score >= version["threshold"])
    assert not actual_by_id


def test_per_minute_percentiles_are_within_rank_tolerance(spark, larger_sample_dir):
    durations_by_minute = defaultdict(list)
    for row in read_table_rows(larger_sample_dir, "gateway_log"):
        if row["path"] == "/predict":
            durations_by_minute[row["ts"].replace(second=0, microsecond=0)].append(
                row["duration_seconds"]
            )
    for row in collect_dicts(
        traffic.latency_target_approx(spark, larger_sample_dir, per_second=1)
    ):
        durations = durations_by_minute.pop(row["minute_start"])
        assert all(
            brute_force.is_approx_quantile(row[f"p{percent}"], durations, percent / 100)
            for percent in (50, 95, 99)
        )
        assert row["n_requests"] == len(durations) and row["load_reached"] == (
            len(durations) >= 60
        )
        assert row["latency_met"] == (row["p99"] < 0.05)
    assert not durations_by_minute


def test_percentiles_are_exact_when_endpoint_spans_partitions(
    spark, sample_dir, as_if_huge
):
    assert_tables_equal(
        traffic.latency_summary(spark, sample_dir),
        run_sql(sample_dir, traffic_sql.LATENCY_SUMMARY),
    )

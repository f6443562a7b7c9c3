"""Tests for offline feature computation."""

import shutil
from datetime import timedelta

import pytest

from riskloom.errors import StaleInputError
from riskloom.operators.features import behavioral_features
from riskloom.operators.history import incremental_features
from riskloom.plans import features as jobs
from riskloom.plans import features_sql, prepare, steps
from riskloom.schemas import ACCOUNT_FEATURES
from riskloom.sources.workspace import FEATURES_DIR_SETTING, Workspace
from tests import brute_force
from tests.compare import assert_rows_match, assert_tables_equal, run_sql
from tests.rows import (
    ACCOUNTS,
    CITIES,
    START,
    make_edge_case_history,
    make_df,
    read_table_rows,
    make_transaction,
)


@pytest.fixture
def dimensions(spark):
    return make_df(spark, ACCOUNTS, "accounts"), make_df(spark, CITIES, "cities")


def test_features_match_hand_computed_values(spark, dimensions):
    history = [
        make_transaction(1, "2025-01-03 10:00"),
        make_transaction(
            2, "2025-01-03 10:30", amount=30.0, merchant_category="dining"
        ),
        make_transaction(
            3, "2025-01-03 11:00", amount=20.0, location="Boston", device_id="dev1"
        ),
        make_transaction(4, "2025-01-03 11:00", amount=40.0, location="Boston"),
        make_transaction(
            5,
            "2025-01-04 10:00",
            amount=100.0,
            merchant_category="jewelry",
            location="Atlantis",
        ),
        make_transaction(
            6,
            "2025-01-04 10:10",
            amount=60.0,
            merchant_category="dining",
            device_id="dev1",
        ),
        make_transaction(
            7,
            "2025-01-06 09:00",
            amount=25.0,
            merchant_category="travel",
            device_id="dev2",
        ),
    ]
    nyc_to_boston_km = 306.108
    feature_values = [
        (-1, 1, 1, 10, 1, -1, 0, 1, 1, 1, 1, 1),
        (1800, 2, 2, 10, 3, 0, 0, 0, 1, 1, 2, 2),
        (1800, 2, 3, 20, 1, nyc_to_boston_km, nyc_to_boston_km, 1, 0, 2, 2, 3),
        (0, 3, 4, 20, 2, 0, nyc_to_boston_km, 0, 0, 2, 2, 4),
        (82800, 1, 4, 25, 4, None, None, 0, 1, 2, 3, 5),
        (600, 2, 5, 40, 1.5, -1, 0, 0, 0, 2, 3, 6),
        (168600, 1, 1, 50, 0.5, 0, 0, 1, 1, 3, 4, 7),
    ]
    expected = [
        row | dict(zip(ACCOUNT_FEATURES, values, strict=True))
        for row, values in zip(history, feature_values, strict=True)
    ]
    assert_rows_match(
        behavioral_features(make_df(spark, history[::-1]), *dimensions),
        expected,
        tolerance=1e-5,
    )


def test_features_match_brute_force(spark, dimensions):
    history = make_edge_case_history(300, seed=1)
    assert_rows_match(
        behavioral_features(make_df(spark, history), *dimensions),
        brute_force.offline_features(history),
    )


def test_features_of_split_accounts_match_brute_force(spark, dimensions, as_if_huge):
    burst = [
        make_transaction(number, START + timedelta(hours=5))
        for number in range(300, 360)
    ]
    history = make_edge_case_history(300, seed=2) + burst
    assert_rows_match(
        behavioral_features(make_df(spark, history), *dimensions),
        brute_force.offline_features(history),
    )


def test_non_skewed_accounts_use_one_shuffle_and_no_python_udfs(
    spark, dimensions, capsys
):
    behavioral_features(
        make_df(spark, make_edge_case_history(20, seed=1)), *dimensions
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(
        keyword in plan
        for keyword in ("SinglePartition", "Python", "Arrow", "NestedLoop")
    )


def test_incremental_features_match_full_recompute(spark, dimensions):
    rows = make_edge_case_history(120, seed=3)
    history = rows[:90]
    batch = [
        *rows[90:],
        {**rows[0], "amount": 77.0},
        {**rows[1], "account_id": "acct_000099"},
    ]
    batch_ids = {row["transaction_id"] for row in batch}
    expected = [
        row
        for row in brute_force.offline_features(history[2:] + batch)
        if row["transaction_id"] in batch_ids
    ]
    assert_rows_match(
        incremental_features(
            make_df(spark, batch), make_df(spark, history), *dimensions
        ),
        expected,
    )


def test_feature_table_is_read_only_when_configured_and_up_to_date(spark, tables):
    data_dir = tables()
    jobs.behavioral_features(spark, data_dir, out_dir=data_dir)
    spark.conf.set(FEATURES_DIR_SETTING, f"{data_dir}/features.parquet")
    try:
        input_files = steps.get_history_features(
            Workspace(spark, data_dir)
        ).inputFiles()
        assert all("features.parquet" in file for file in input_files)
        assert_tables_equal(
            jobs.materialize_snapshot(spark, data_dir),
            run_sql(data_dir, features_sql.SNAPSHOT),
        )

        updated_rows = [*read_table_rows(data_dir, "transactions"), make_transaction(1)]
        shutil.copy(
            f"{tables(transactions=updated_rows)}/transactions.parquet", data_dir
        )
        with pytest.raises(StaleInputError, match="features.parquet"):
            prepare.prepare_splits(spark, data_dir)
    finally:
        spark.conf.unset(FEATURES_DIR_SETTING)
    assert prepare.prepare_splits(spark, data_dir).count() == len(updated_rows)


def test_partition_size_is_bounded_for_many_accounts(spark, dimensions, as_if_huge):
    history = [
        make_transaction(number, account_id=f"acct_{number // 2:06d}")
        for number in range(600)
    ]
    features_df = behavioral_features(make_df(spark, history), dimensions[0])
    partition_sizes = features_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == len(history) and max(partition_sizes) <= 36


def test_partition_size_is_bounded_for_hot_account(spark, as_if_huge):
    history = [
        make_transaction(number, START + timedelta(hours=number))
        for number in range(480)
    ]
    partition_sizes = (
        behavioral_features(make_df(spark, history)).rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == len(history) and max(partition_sizes) <= 60

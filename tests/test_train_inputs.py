"""Tests that drift jobs materialize only the training data needed for their comparisons."""

from datetime import timedelta

import pytest

from riskloom.operators.features import behavioral_features
from riskloom.operators.matrix import IMPUTED_FEATURES, FillValues
from riskloom.operators.sampling import sample_rows
from riskloom.operators.train_inputs import TrainInputs
from riskloom.plans import drift
from riskloom.sources.scratch import stage
from tests.compare import assert_tables_equal
from tests.rows import START, make_df, make_lake_record, make_transaction

HISTORY = [
    make_transaction(i, START + timedelta(minutes=i * i), amount=1.0 + i % 17)
    for i in range(400)
]
ID_AND_TIME_COLUMNS = {"transaction_id", "account_id", "device_id", "timestamp"}


@pytest.fixture
def data_dir(tables):
    lake_records = [
        make_lake_record(line_id, row) for line_id, row in enumerate(HISTORY[390:])
    ]
    return tables(transactions=HISTORY[:390], lake_records=lake_records)


@pytest.fixture
def written(spark, monkeypatch):
    """Record the non-null count of each column in the files used to fit the fill values."""
    counts, original_fit = {}, FillValues.fit

    def fit_spy(features):
        table = spark.read.parquet(*features.inputFiles()).toArrow()
        counts.update(
            {name: len(table) - table[name].null_count for name in table.column_names}
        )
        return original_fit(features)

    monkeypatch.setattr(FillValues, "fit", fit_spy)
    return counts


def test_categorical_drift_does_not_write_train_ids_or_timestamps(
    spark, data_dir, written
):
    (location,) = (
        drift.drift_categorical(spark, data_dir)
        .filter("input_name = 'location'")
        .collect()
    )
    assert written["location"] == location.n_baseline == 326
    assert not ID_AND_TIME_COLUMNS & written.keys()


def test_approx_drift_does_not_write_ids_or_timestamps_for_either_dataset(
    spark, data_dir, monkeypatch
):
    staged_dfs = []
    original_summarize = drift.drift.summarize

    def summarize_spy(matrix, grid=None):
        staged_dfs.append(spark.read.parquet(*matrix.inputFiles()))
        return original_summarize(matrix, grid)

    monkeypatch.setattr(drift.drift, "summarize", summarize_spy)
    drift.drift_numeric_approx(spark, data_dir)
    assert [
        (df.count(), ID_AND_TIME_COLUMNS.intersection(df.columns)) for df in staged_dfs
    ] == [(326, set()), (10, set())]


def test_small_baseline_writes_only_imputed_features_for_most_train_rows(
    spark, data_dir, written
):
    drift.drift_small_baseline(spark, data_dir, size=10)
    assert {
        name: count for name, count in written.items() if count > 80
    } == dict.fromkeys(IMPUTED_FEATURES, 326)


@pytest.mark.parametrize("n_rows", [0, 400, 10**9])
def test_sample_and_fill_values_are_independent_of_row_count_estimate(spark, n_rows):
    features = stage(behavioral_features(make_df(spark, HISTORY)))
    sampled = TrainInputs.sample(features, n_rows, 10, seed=7)
    assert_tables_equal(
        sampled.features,
        sample_rows(features, "transaction_id", 10, seed=7).select(
            sampled.features.columns
        ),
    )
    assert sampled.fills == FillValues(399 * 60.0, -1)


def test_numeric_drift_does_not_write_train_ids_or_timestamps(spark, data_dir, written):
    (amount,) = (
        drift.drift_numeric(spark, data_dir).filter("input_name = 'amount'").collect()
    )
    assert written["amount"] == amount.n_baseline == 326
    assert not ID_AND_TIME_COLUMNS & written.keys()


def test_drift_report_writes_only_imputed_features_for_most_train_rows(
    spark, data_dir, written, monkeypatch
):
    monkeypatch.setattr(drift, "BASELINE_ROWS", 10)
    assert drift.drift_report(spark, data_dir).count() == 29
    assert {
        name: count for name, count in written.items() if count > 80
    } == dict.fromkeys(IMPUTED_FEATURES, 326)

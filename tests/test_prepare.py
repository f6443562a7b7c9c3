"""Edge cases for time splits, imputation, scaling and histograms."""

from datetime import timedelta

from riskloom.operators import matrix, profile
from riskloom.operators.matrix import IMPUTED_FEATURES, FillValues, TimeSplit
from riskloom.plans import prepare, prepare_sql
from riskloom.schemas import MODEL_INPUTS
from riskloom.sources.tables import create_small_df
from tests import brute_force
from tests.compare import run_sql
from tests.rows import START, collect_dicts, make_df, make_transaction


def test_row_on_split_boundary_goes_to_earlier_split(spark):
    expected = {0: "train", 70: "train", 71: "val", 85: "val", 86: "test", 101: "test"}
    df = make_df(
        spark,
        [
            make_transaction(offset, START + timedelta(microseconds=offset))
            for offset in expected
        ],
    )
    labelled = TimeSplit.fit(df).label(df).orderBy("timestamp")
    assert [row.split for row in labelled.collect()] == list(expected.values())


def test_fill_values_exclude_sentinels(spark):
    rows = [(-1.0, -1.0), (1.0, None), (2.0, None), (3.0, -1.0), (4.0, None)]
    features = create_small_df(
        spark, rows, ", ".join(f"{name} double" for name in IMPUTED_FEATURES)
    )
    assert FillValues.fit(features) == FillValues(seconds=2.5, km=-1.0)


def test_constant_input_has_exactly_zero_stddev(spark):
    constant_df = spark.range(0, 1001, numPartitions=7).selectExpr(
        *(f"0.1d as {name}" for name in MODEL_INPUTS)
    )
    assert {row[2:] for row in matrix.compute_scaler_stats(constant_df).collect()} == {
        (0.1, 0.0, 1.0)
    }


def test_approximate_medians_are_within_rank_tolerance(spark, larger_sample_dir):
    train = run_sql(
        larger_sample_dir,
        f"FROM ({prepare_sql.LABELLED_FEATURES}) WHERE split = 'train'",
    )
    results = collect_dicts(prepare.sentinel_medians_approx(spark, larger_sample_dir))
    assert [row["feature"] for row in results] == list(IMPUTED_FEATURES)
    for row in results:
        values = [
            value
            for value in train[row["feature"]].to_pylist()
            if value not in (None, -1)
        ]
        assert row["n_values"] == len(values) and brute_force.is_approx_quantile(
            row["fill_value"], values, 0.5
        )


def test_amounts_on_bin_edges_are_assigned_to_correct_bin(spark):
    edge_rows = [
        make_transaction(step, amount=round(0.1 + step * 0.07, 2)) for step in range(61)
    ]
    bins = collect_dicts(
        profile.amount_histogram(
            make_df(
                spark, [*edge_rows, make_transaction(99, amount=5e4, is_fraud=True)]
            )
        )
    )
    assert {row["bin"]: row["n_rows"] for row in bins if not row["is_fraud"]} == {
        **dict.fromkeys(range(60), 1),
        59: 2,
    }
    assert [
        (row["bin"], row["bin_low"])
        for row in bins
        if row["is_fraud"] and row["n_rows"]
    ] == [(30, 2000)]

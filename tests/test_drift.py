"""Tests for drift statistics."""

import math
from pathlib import Path

import numpy as np
import pytest

from riskloom.errors import MissingInputError
from riskloom.operators import drift
from riskloom.operators.matrix import FillValues
from riskloom.plans import drift as jobs
from riskloom.plans import drift_sql, steps
from riskloom.schemas import MODEL_INPUTS
from riskloom.sources.scratch import stage
from riskloom.sources.tables import create_small_df
from riskloom.sources.workspace import Workspace
from tests import brute_force
from tests.compare import assert_rows_match, run_sql
from tests.plans import count_shuffled_rows
from tests.rows import collect_dicts


def make_series_df(spark, **series):
    rows = [(name, float(value)) for name in series for value in series[name]]
    return create_small_df(spark, rows, "name string, value double")


def test_drift_scores_match_known_distances(spark):
    shared_values = [0.1, 0.1, 0.7, 3, 4, 5, 9.9]
    baseline_df = make_series_df(
        spark,
        shifted=range(10),
        same=shared_values,
        few=[0, 1],
        apart=[0],
        constant=[2] * 3,
        alone=[1],
    )
    current_df = make_series_df(
        spark,
        shifted=range(1, 11),
        same=shared_values * 3,
        few=[1, 0, 0, 1],
        apart=[1],
        constant=range(2, 9),
    )
    comparison_df = drift.compare_distributions(
        baseline_df, {"now": current_df}, ["name"]
    )
    scores_by_name = {
        row["name"]: row
        for row in collect_dicts(drift.with_drift_scores(comparison_df))
    }
    assert {
        name: (row["method"], row["drift_score"])
        for name, row in scores_by_name.items()
    } == {
        "shifted": ("wasserstein", pytest.approx(1 / np.std(range(10)))),
        "same": ("wasserstein", 0),
        "few": ("jensen_shannon", 0),
        "apart": ("jensen_shannon", pytest.approx(math.sqrt(math.log(2)))),
        "constant": ("wasserstein", pytest.approx(3 / 0.001)),
    }


def test_periods_match_brute_force_when_split_across_partitions(spark, as_if_huge):
    rng = np.random.default_rng(1)
    baseline = np.round(rng.normal(size=150), 1)
    periods = [
        np.round(rng.normal(0.3, 2, size=70), 1),
        baseline,
        [-9.0],
        [0.0, 0.0, 50.0],
    ]
    current = [
        ("x", period, float(value))
        for period, values in enumerate(periods)
        for value in values
    ]
    comparison_df = drift.compare_periods(
        make_series_df(spark, x=baseline),
        create_small_df(spark, current, "name string, day int, value double"),
        ["name"],
        "day",
    )
    expected = [
        {
            "day": day,
            "distance": brute_force.wasserstein(baseline, values),
            "n_values": len({*baseline, *values}),
        }
        for day, values in enumerate(periods)
    ]
    assert_rows_match(comparison_df, expected)


def test_summaries_stay_within_error_bound_on_heavy_tails(spark):
    rng = np.random.default_rng(2)
    samples = rng.pareto(1.1, 1500), rng.pareto(0.9, 400) + 0.5

    def make_feature_matrix(values):
        df = create_small_df(
            spark, [[float(value)] for value in values], "amount double"
        )
        return df.selectExpr(
            "amount", *(f"double(amount > 1) as {name}" for name in MODEL_INPUTS[1:])
        )

    baseline_df = stage(drift.summarize(make_feature_matrix(samples[0])))
    comparison_df = drift.compare_summaries(
        baseline_df, drift.summarize(make_feature_matrix(samples[1]), grid=baseline_df)
    )
    (amount_row,) = comparison_df.filter("n_values > 2").collect()
    exact = brute_force.wasserstein(*samples) / samples[0].std()
    assert abs(amount_row.drift_score - exact) <= 0.004 + exact / 1000


def test_approximate_drift_is_close_to_exact_drift(spark, sample_dir):
    exact = {
        row["input_name"]: row
        for row in run_sql(sample_dir, drift_sql.NUMERIC_DRIFT).to_pylist()
    }
    estimates = {
        row["input_name"]: row
        for row in collect_dicts(jobs.drift_numeric_approx(spark, sample_dir))
    }
    assert estimates.keys() == exact.keys()
    for name, row in estimates.items():
        assert (row["n_baseline"], row["n_current"]) == (
            exact[name]["n_baseline"],
            exact[name]["n_current"],
        )
        assert (
            abs(row["drift_score"] - exact[name]["drift_score"])
            <= 0.004 + exact[name]["drift_score"] / 1000
        )


def test_report_fails_when_baseline_is_missing(spark, sample_dir, tmp_path):
    with pytest.raises(MissingInputError, match="matrix.json"):
        jobs.drift_report(spark, sample_dir, baseline_dir=str(tmp_path))


def test_missing_fill_values_fail_without_overwriting_baseline(
    spark, sample_dir, out_dir
):
    jobs.export_drift_baseline(spark, sample_dir, out_dir, size=100)
    Path(out_dir, "drift_baseline/matrix.json").unlink()
    with pytest.raises(MissingInputError, match="matrix.json"):
        jobs.drift_report(spark, sample_dir, out_dir)
    assert spark.read.parquet(f"{out_dir}/drift_baseline/rows").count() == 100


def test_drift_is_reported_and_raises_an_alert(spark, sample_dir, out_dir):
    workspace = Workspace(spark, sample_dir, out_dir)
    baseline_df = spark.range(2000).selectExpr(
        *(f"double(-5 - id) as {name}" for name in MODEL_INPUTS)
    )
    jobs.write_drift_report(
        workspace,
        stage(steps.get_history_features(workspace)),
        baseline_df,
        FillValues(1.0, 1.0),
    )
    expected = {
        "drifted_column_count": 29,
        "drifted_column_share": 1.0,
        "drift_detected": True,
    }
    assert workspace.last_report("drift_verdict") == expected
    assert_rows_match(workspace.journal("drift_alerts").read(), [expected])


def test_period_shuffles_two_rows_per_value_when_cdfs_do_not_cross(spark):
    current_df = make_series_df(spark, x=range(20, 60)).selectExpr("*", "1 as day")
    comparison_df = drift.compare_periods(
        make_series_df(spark, x=range(40)), current_df, ["name"], "day"
    )
    assert count_shuffled_rows(comparison_df, "_weight") == 40 + 2 * 40
    assert_rows_match(comparison_df, [{"distance": 20.0}])


def test_partitioned_series_avoids_sort_aggregate(spark, as_if_huge, capsys):
    rng = np.random.default_rng(3)
    baseline = rng.normal(size=90)
    current = rng.normal(0.5, size=40)
    comparison_df = drift.compare_distributions(
        make_series_df(spark, x=baseline),
        {"now": make_series_df(spark, x=current)},
        ["name"],
    )
    comparison_df.explain()
    plan = capsys.readouterr().out
    assert "_piece" in plan and "SortAggregate" not in plan
    assert_rows_match(
        comparison_df, [{"distance": brute_force.wasserstein(baseline, current)}]
    )

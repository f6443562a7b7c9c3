"""Tests for ROC curves, threshold selection and ranking metrics."""

import math
import random

import pytest

from riskloom.operators import evaluation
from riskloom.plans import evaluation as jobs
from riskloom.plans import evaluation_sql
from riskloom.sources.tables import create_small_df
from tests import brute_force
from tests.compare import assert_tables_equal, run_sql
from tests.rows import START, collect_dicts

CASES = {
    "plain": [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)],
    "backwards": [(0, 0.9), (1, 0.1)],
    "no fraud": [(0, 0.5), (0, 0.6)],
    "only fraud": [(1, 0.5), (1, -0.6)],
}


@pytest.fixture
def cases(spark):
    rows = [(name, *row) for name, scores in CASES.items() for row in scores]
    return create_small_df(spark, rows, "name string, y_true int, score double")


def test_threshold_is_infinite_when_recall_is_zero_within_fpr_budget(cases):
    thresholds = {
        row[0]: row[1:]
        for row in evaluation.threshold_for_fpr(cases, ["name"]).collect()
    }
    no_detections = (math.inf, 0, 0)
    assert thresholds == {
        "plain": (0.8, 0, 0.5),
        "backwards": no_detections,
        "no fraud": no_detections,
        "only fraud": (-0.6, 0, 1),
    }


def test_average_precision_is_not_interpolated(cases):
    expected = {"plain": 5 / 6, "backwards": 0.5, "no fraud": 0.0, "only fraud": 1.0}
    result_df = evaluation.average_precision(cases, ["name"]).select("name", "auc_pr")
    assert dict(result_df.collect()) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.roc_curve, evaluation_sql.ROC_CURVE),
        (jobs.evaluate_models, evaluation_sql.EVALUATED_MODELS),
        (jobs.score_parity, evaluation_sql.SCORE_PARITY),
    ],
    ids=["curve", "metrics", "parity"],
)
def test_split_groups_match_sql_with_ties_duplicates_and_missing_scores(
    spark, tables, as_if_huge, job, sql
):
    rng = random.Random(1)
    score_rows = []
    for version, numbers in (
        (7, range(400)),
        (8, range(200, 500)),
        (12, range(900, 904)),
        (99, range(3)),
    ):
        for number in numbers:
            is_fraud = number % 5 == 0
            score = rng.choice(
                [None, math.nan, *[round(rng.gauss(is_fraud, 0.4), 2)] * 10]
            )
            split = "val" if number % 2 or version == 99 else "test"
            row = {
                "transaction_id": f"t{number}",
                "account_id": "a",
                "timestamp": START,
                "y_true": int(is_fraud),
            }
            score_rows += [
                row | {"model_version": version, "split": split, "score": score}
            ] * rng.choice([1, 1, 3])
    data_dir = tables(holdout_scores=score_rows)
    assert_tables_equal(job(spark, data_dir), run_sql(data_dir, sql))


def test_approximate_cutoffs_are_within_rank_tolerance(spark, larger_sample_dir):
    scores = run_sql(
        larger_sample_dir, f"FROM ({evaluation_sql.SCORES}) WHERE split = 'val'"
    ).to_pandas()
    results = collect_dicts(jobs.threshold_for_fpr_approx(spark, larger_sample_dir))
    assert {row["model_version"] for row in results} == set(scores.model_version)
    for row in results:
        model_scores = scores[scores.model_version == row["model_version"]]
        legitimate = model_scores.score[model_scores.y_true != 1]
        fraud = model_scores.score[model_scores.y_true == 1]
        assert brute_force.is_approx_quantile(row["cutoff"], legitimate, 0.98)
        expected = (
            len(legitimate),
            (legitimate > row["cutoff"]).mean(),
            (fraud > row["cutoff"]).mean(),
        )
        assert (row["n_legitimate"], row["fpr"], row["recall"]) == pytest.approx(
            expected
        )

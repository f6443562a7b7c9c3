"""Tests for model training: held-out performance, save/load round trips and label leakage."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from riskloom.models import forest, isolation, logistic, lstm_cell, sequence, vectors
from riskloom.models.bundle import Model
from riskloom.models.scoring import score_history
from riskloom.models.training_set import TrainingSet
from riskloom.operators.evaluation import METRICS
from riskloom.operators.matrix import input_vector, compute_scaler_stats
from riskloom.plans import steps
from riskloom.sources.keyed import AppendOnlyTable
from riskloom.sources.workspace import Workspace
from tests import brute_force
from tests.compare import assert_rows_match, assert_tables_equal
from tests.rows import collect_dicts


@pytest.fixture(scope="module")
def data(spark, larger_sample_dir):
    return steps.build_training_set(Workspace(spark, larger_sample_dir))


def validate_and_get_test_scores(spark, result_df, data, out_dir):
    """Check the invariants shared by all training jobs, then return the test split's scores and the run details."""
    scores = result_df.toPandas()
    val_scores = scores[scores.split == "val"]
    test_scores = scores[scores.split == "test"]
    assert (
        len(scores) == data.features.count() - data.n_train
        and scores.score.notna().all()
    )
    assert (scores.flagged == (scores.score >= scores.threshold)).all()
    assert val_scores.flagged[
        val_scores.y_true == 0
    ].mean() <= 0.02 and scores.threshold[0] in set(val_scores.score)

    (run,) = collect_dicts(
        AppendOnlyTable(spark, f"{out_dir}/registry/model_runs").read()
    )
    details = json.loads(run["details"])
    assert {*METRICS, "settings", "n_train", "n_val", "n_test"} <= details.keys()
    assert run["metrics"]["auc_pr"] == pytest.approx(
        brute_force.average_precision(test_scores.y_true, test_scores.score)
    )

    reloaded = Model.load(spark, f"{out_dir}/runs/{run['run_id']}/model")
    rescored_df = score_history(reloaded, data.features, data.split.holds("test"))
    assert_rows_match(
        rescored_df,
        test_scores[["transaction_id", "score", "flagged"]].to_dict("records"),
    )
    return test_scores, details


def to_mllib_df(data):
    weight = F.when(F.col("is_fraud"), data.weights.fraud_weight).otherwise(
        data.weights.legitimate_weight
    )
    features = array_to_vector(input_vector(data.fills, data.scaler)).alias("features")
    return (
        data.part("train")
        .select(features, F.col("y_true").alias("label"), weight.alias("weight"))
        .coalesce(1)
    )


def compute_lift(test_scores):
    return (
        brute_force.average_precision(test_scores.y_true, test_scores.score)
        / test_scores.y_true.mean()
    )


def test_training_is_independent_of_parallelism(spark, data, monkeypatch):
    def fit_with_parallelism(n_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        repartitioned = TrainingSet(
            data.features.repartition(n_cores % 7), data.split, data.fills
        )
        lstm = sequence.fit(
            repartitioned,
            sequence.TrainingConfig(hidden_units=4, passes=1, batch_rows=64),
        ).model
        return lstm.coef, forest.fit(repartitioned, n_trees=2, max_depth=4).trees

    (coef_2_cores, trees_2_cores), (coef_64_cores, trees_64_cores) = (
        fit_with_parallelism(2),
        fit_with_parallelism(64),
    )
    assert coef_64_cores == pytest.approx(coef_2_cores, abs=1e-5)
    assert_tables_equal(trees_2_cores, trees_64_cores)


def test_multi_round_epoch_processes_each_window_once(data, monkeypatch):
    monkeypatch.setattr(vectors, "FAN_IN", 2)
    config = sequence.TrainingConfig(
        hidden_units=4, layers=2, passes=1, learning_rate=0, shards=3, batch_rows=128
    )
    result = sequence.fit(data, config)
    model, (loss,) = result.model, result.pass_losses
    assert result.settings.turns == 4
    scores = (
        sequence.score(model, data.part("train"), F.lit(True))
        .select("y_true", "score")
        .toPandas()
    )
    losses = np.where(
        scores.y_true,
        -data.weights.pos_weight * np.log(scores.score),
        -np.log(1 - scores.score),
    )
    assert loss == pytest.approx(losses.mean(), rel=1e-5)


@pytest.mark.parametrize("n_rows", [0, 1, 14_000, 700_000, 350_000_000, 10**12])
def test_shards_scale_with_row_count_and_rounds_stay_bounded(n_rows):
    config = sequence.TrainingConfig().for_rows(n_rows)
    assert 1 <= config.turns <= 4 and config.for_rows(n_rows) == config
    assert (
        n_rows / (config.shards * config.turns)
        <= sequence.MAX_SHARE_BATCHES * config.batch_rows
    )


def test_more_batches_do_not_add_aggregation_rounds(data, monkeypatch):
    parts_per_round = []
    original_sum = sequence.sum_of_parts
    monkeypatch.setattr(
        sequence,
        "sum_of_parts",
        lambda *args: parts_per_round.append(args[2]) or original_sum(*args),
    )
    sequence.fit(
        data,
        sequence.TrainingConfig(
            sequence_length=2, hidden_units=2, passes=1, batch_rows=4
        ),
    )
    assert len(parts_per_round) == 4 and min(parts_per_round) > 8


@pytest.mark.parametrize("n_layers", [1, 3])
def test_lstm_gradient_matches_finite_differences(n_layers):
    rng = np.random.default_rng(1)
    windows = rng.normal(size=(6, 3, 5))
    labels = np.array([0, 1, 0, 0, 1])
    weights = lstm_cell.init_optimizer_state(
        n_inputs=3, units=2, n_layers=n_layers, seed=1
    )[0]

    def compute_loss_and_grad(params):
        return lstm_cell.loss_and_gradient(
            *lstm_cell.unpack(params, 3, 2, n_layers), windows, labels, fraud_weight=7.0
        )

    numerical_grad = [
        (
            compute_loss_and_grad(weights + delta)[0]
            - compute_loss_and_grad(weights - delta)[0]
        )
        / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert compute_loss_and_grad(weights)[1] == pytest.approx(numerical_grad, abs=1e-7)


def test_scaler_from_merged_moments_matches_direct_aggregation(data, monkeypatch):
    monkeypatch.setattr(vectors, "FAN_IN", 2)
    shifted_df = data.features.withColumns(
        {"amount": F.col("amount") + 1e9, "home_distance_km": F.lit(0.1)}
    )
    shifted_data = TrainingSet(shifted_df.repartition(5), data.split, data.fills)
    expected = (
        compute_scaler_stats(shifted_data.train_matrix)
        .orderBy("input_index")
        .toPandas()
    )
    for scaler in (
        shifted_data.scaler,
        logistic.fit(shifted_data, max_iterations=1).model.scaler,
    ):
        assert scaler.means == pytest.approx(expected["mean"].tolist(), rel=1e-12)
        assert scaler.divisors == pytest.approx(expected.divisor.tolist(), rel=1e-8)


def test_held_out_labels_and_partitioning_do_not_affect_training(data):
    flipped_label = F.when(data.split.holds("train"), F.col("is_fraud")).otherwise(
        ~F.col("is_fraud")
    )
    features = data.split.label(
        data.features.withColumn("is_fraud", flipped_label)
    ).repartition(5)
    flipped_data = TrainingSet(features, data.split, data.fills)
    assert_tables_equal(
        *(
            forest.fit(dataset, n_trees=2, max_depth=4).trees
            for dataset in (data, flipped_data)
        )
    )
    original_coef, flipped_coef = (
        logistic.fit(dataset, max_iterations=3).model.coef
        for dataset in (data, flipped_data)
    )
    assert flipped_coef == pytest.approx(original_coef)


@pytest.mark.parametrize("n_rows", [100, 1_025, 300_000])
def test_each_isolation_tree_gets_full_sample_from_entire_table(spark, n_rows):
    samples = isolation.sample_rows_per_tree(
        spark.range(n_rows).toDF("transaction_id"), n_rows, n_trees=200, seed=1
    ).toPandas()
    assert (
        samples.groupby("tree_id").transaction_id.nunique().tolist()
        == [min(n_rows, 256)] * 200
    )
    assert samples.transaction_id.mean() == pytest.approx(n_rows / 2, rel=0.02)

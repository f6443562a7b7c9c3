"""Tests that sequence scoring shuffles only the history within the target rows' lookback windows."""

from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from riskloom.models.bundle import Model
from riskloom.models.scoring import score_history
from riskloom.operators.features import behavioral_features
from riskloom.operators.matrix import FillValues, Scaler
from riskloom.sources.scratch import stage
from tests.compare import assert_tables_equal
from tests.plans import count_shuffled_rows
from tests.rows import START, make_df, make_transaction


def test_rows_outside_target_windows_are_not_shuffled(spark):
    history = [
        make_transaction(
            i,
            START + timedelta(seconds=i),
            amount=float(i % 17),
            account_id=("acct_000001", None)[i % 2],
        )
        for i in range(400)
    ]
    features = stage(behavioral_features(make_df(spark, history)))
    gate_weights = np.random.default_rng(1).normal(size=(8, 32)).tolist()
    model = Model(
        "lstm",
        FillValues(1.0, 1.0),
        0.0,
        Scaler([0.0] * 29, [200.0] * 29),
        [1.0, -1.0],
        gate_weights,
        5,
    )
    is_target = F.col("account_txn_seq_num").isin(1, 50, 104, 200)
    scores = score_history(model, features, is_target)
    assert count_shuffled_rows(scores, "amount") <= 8 * 2 * model.sequence_length
    assert_tables_equal(
        scores, score_history(model, features).filter(is_target), tolerance=1e-12
    )

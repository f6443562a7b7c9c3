"""A batch that is too large to broadcast causes no more shuffles of the history than a small batch."""

from datetime import timedelta

import pytest

from riskloom.operators import history
from riskloom.operators.features import behavioral_features
from riskloom.sources.scratch import stage
from riskloom.sources.tables import create_small_df
from tests.compare import assert_tables_equal
from tests.plans import count_shuffled_rows
from tests.rows import START, make_df, make_transaction

ROWS = [
    make_transaction(i, START + timedelta(minutes=i), account_id=f"acct_{i % 40:06d}")
    for i in range(200)
]
STORED_ROWS = ROWS[:160]
BATCH_ROWS = [
    *ROWS[160:],
    {**ROWS[0], "amount": 77.0},
    {**ROWS[1], "account_id": "acct_000099"},
]


@pytest.fixture(scope="module")
def recomputed(spark):
    return stage(behavioral_features(make_df(spark, STORED_ROWS[2:] + BATCH_ROWS)))


def test_exclude_batch_ids_handles_nulls_duplicates_and_narrower_id_type(
    spark, as_if_huge
):
    stored_df = create_small_df(
        spark,
        enumerate([None, None, 1, 1, 2, 2, 3, 2**40]),
        "line int, transaction_id bigint",
    )
    batch_df = create_small_df(
        spark, [(None,), (1,), (3,), (3,), (9,)], "transaction_id int"
    )
    assert sorted(
        row.line for row in history.exclude_batch_ids(stored_df, batch_df).collect()
    ) == [0, 1, 4, 5, 7]


def test_feature_changes_shuffle_stored_rows_once(spark, recomputed, as_if_huge):
    stored_df = stage(behavioral_features(make_df(spark, STORED_ROWS)))
    changes_df = history.feature_changes(
        stored_df, make_df(spark, BATCH_ROWS), None, None
    )
    assert (
        count_shuffled_rows(changes_df, "transaction_id")
        <= len(STORED_ROWS) + 3 * len(BATCH_ROWS) + 4
    )
    assert_tables_equal(changes_df.drop("outcome"), recomputed.exceptAll(stored_df))


def test_incremental_features_shuffle_history_once(spark, recomputed, as_if_huge):
    batch_df = make_df(spark, BATCH_ROWS)
    features_df = history.incremental_features(
        batch_df, make_df(spark, STORED_ROWS), None, None
    )
    assert count_shuffled_rows(features_df, "amount") <= len(STORED_ROWS) + len(
        BATCH_ROWS
    )
    assert_tables_equal(
        features_df, recomputed.join(batch_df, "transaction_id", "left_semi")
    )


def test_history_scans_do_not_repeat_join_on_transaction_id(
    spark, recomputed, as_if_huge, monkeypatch
):
    captured_dfs = []
    original_condensed = history.condensed
    monkeypatch.setattr(
        history,
        "condensed",
        lambda df, batch_df: captured_dfs.append(df)
        or original_condensed(df, batch_df),
    )
    batch_df = make_df(spark, BATCH_ROWS)
    features_df = history.incremental_features(
        batch_df, make_df(spark, STORED_ROWS), None, None
    )
    assert [
        count_shuffled_rows(df, column)
        for df in captured_dfs
        for column in ("transaction_id", "bit_or")
    ] == [0, 0]
    assert_tables_equal(
        features_df, recomputed.join(batch_df, "transaction_id", "left_semi")
    )


def test_bloom_filter_false_positives_are_retained_on_reread(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr("riskloom.operators.skew.SIEVE_WORDS", 1)
    assert_tables_equal(
        history.exclude_batch_ids(
            make_df(spark, STORED_ROWS), make_df(spark, BATCH_ROWS), reread=True
        ),
        make_df(spark, STORED_ROWS[2:]),
    )

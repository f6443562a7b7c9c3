"""The online snapshot, with one feature row per account, and consistency checks between feature tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import concat_matching_names
from riskloom.functions.times import timestamp_literal
from riskloom.operators.frames import deduplicate_keep_last
from riskloom.operators.skew import HotKeys, skew_join
from riskloom.schemas import DISTANCE_FEATURES, FEATURES, SENTINEL

SNAPSHOT_COLUMNS = ("account_id", "timestamp", *FEATURES)
# Sort columns that order an account's feature rows from oldest to newest.
RECENCY_ORDER = ("timestamp", "account_txn_seq_num")

# Tolerances within which two feature values are considered equal.
DISTANCE_TOLERANCE_KM = 20
ABSOLUTE_TOLERANCE = 1e-4
RELATIVE_TOLERANCE = 1e-6


def within(df: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Return the rows with a timestamp from ``start`` (inclusive) to ``end`` (exclusive)."""
    return df.filter(
        (F.col("timestamp") >= timestamp_literal(start))
        & (F.col("timestamp") < timestamp_literal(end))
    )


def latest_per_account(features: DataFrame) -> DataFrame:
    """Return the latest feature row for each account."""
    return deduplicate_keep_last(
        features.select(*SNAPSHOT_COLUMNS), ["account_id"], RECENCY_ORDER
    ).drop("n_copies")


def classify_upserts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Classify each account as inserted, updated or kept by an upsert of ``incoming_df``. Ties count as updates."""
    recency = F.struct(*RECENCY_ORDER)
    new_df = incoming_df.groupBy("account_id").agg(F.max(recency).alias("new"))
    outcome_sql = "case when old is null then 'inserted' when new >= old then 'updated' else 'kept' end as outcome"
    old_df = existing_df.select("account_id", recency.alias("old"))
    return old_df.join(new_df, "account_id", "full").selectExpr(
        "account_id", outcome_sql
    )


def check_consistency(
    online_df: DataFrame, offline_df: DataFrame, account_ids: DataFrame
) -> DataFrame:
    """Compare each account's snapshot row with the offline row that has the same sequence number."""
    features = F.struct(*FEATURES)
    actual_df = online_df.select(
        "account_id",
        F.col("account_txn_seq_num").alias("online_seq"),
        features.alias("tested"),
    )
    expected_df = offline_df.select(
        "account_id",
        F.col("account_txn_seq_num").alias("online_seq"),
        features.alias("standard"),
    )
    sentinel_conflicts = (
        f"({_value('tested', name)} = -1) != ({_value('standard', name)} = -1)"
        for name in DISTANCE_FEATURES
    )
    # Including the sequence number in the join key spreads a hot account's offline rows over all tasks.
    comparison_df = actual_df.join(expected_df, ["account_id", "online_seq"]).select(
        "account_id",
        concat_matching_names(
            {name: F.expr(_mismatch_sql(name)) for name in FEATURES}
        ).alias("mismatched_features"),
        F.expr(" or ".join(sentinel_conflicts)).alias("sentinel_conflict"),
    )
    status_sql = (
        "case when online_seq is null then 'no_online_row' when mismatched_features is null then 'no_offline_row'"
        " when mismatched_features = '' then 'pass' else 'mismatch' end as status"
    )
    return (
        account_ids.join(actual_df.drop("tested"), "account_id", "left")
        .join(comparison_df, "account_id", "left")
        .selectExpr(
            "account_id",
            "online_seq",
            status_sql,
            "mismatched_features",
            "sentinel_conflict",
        )
    )


def compare_features(
    actual_df: DataFrame,
    expected_df: DataFrame,
    flag_cols: Sequence[str] = (),
    repeats: HotKeys | None = None,
) -> DataFrame:
    """Join ``actual_df`` to ``expected_df`` on transaction ID and return mismatch counts and means per feature.

    For each boolean column in ``flag_cols``, ``n_mismatched_<flag>`` counts the mismatches where it is true.
    ``repeats`` holds the heavily duplicated IDs in ``actual_df``, if they are already known.
    """
    features = F.struct(*FEATURES)
    joined_df = skew_join(
        actual_df.select("transaction_id", *flag_cols, features.alias("tested")),
        expected_df.select("transaction_id", features.alias("standard")),
        "transaction_id",
        spread_by="tested.account_txn_seq_num",
        how="inner",
        heavy=repeats,
    )
    stats_exprs = (
        f"struct('{name}' as feature, count(*) as n_pairs, count_if({_mismatch_sql(name)}) as n_mismatched,"
        + "".join(
            f" count_if({flag} and {_mismatch_sql(name)}) as n_mismatched_{flag},"
            for flag in flag_cols
        )
        + f" avg({_value('tested', name)}) as tested_mean, avg({_value('standard', name)}) as standard_mean)"
        for name in FEATURES
    )
    return joined_df.selectExpr(
        f"array({', '.join(stats_exprs)}) as features"
    ).selectExpr("inline(features)")


def _value(struct_col: str, feature: str) -> str:
    return f"coalesce(double({struct_col}.{feature}), {SENTINEL})"


def _mismatch_sql(feature: str) -> str:
    actual = _value("tested", feature)
    expected = _value("standard", feature)
    if feature in DISTANCE_FEATURES:
        return f"abs({actual} - {expected}) > {DISTANCE_TOLERANCE_KM}"
    return f"abs({actual} - {expected}) > greatest({ABSOLUTE_TOLERANCE}d, {RELATIVE_TOLERANCE}d * abs({expected}))"

"""Transaction history maintenance: upserts, daily change counts, incremental features and ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.distant_past import condensed, restore_sequence_numbers
from riskloom.operators.features import behavioral_features
from riskloom.operators.frames import union_all
from riskloom.operators.ordered import with_window_scans, total
from riskloom.operators.skew import (
    HotKeys,
    semi_join,
    is_broadcastable,
    anti_join,
    apply_bloom_filter,
)
from riskloom.schemas import FEATURES, RAW_FIELDS
from riskloom.sources.scratch import stage

# A stored feature that differs by no more than this counts as unchanged.
RESTATEMENT_TOLERANCE = 1e-4

_PAYLOAD_STRUCT = f"struct({', '.join(RAW_FIELDS[1:])})"


def merge(
    history: DataFrame, batch: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``batch`` by transaction id. ``outcome`` is inserted, updated, unchanged or kept.

    The history's ``carried`` columns are preserved for existing ids, and are null for new ones.
    """
    existing_df = history.selectExpr(
        "transaction_id", f"{_PAYLOAD_STRUCT} as _was", *carried
    )
    outcome = f"case when _was is null then 'inserted' when _was = {_PAYLOAD_STRUCT} then 'unchanged' else 'updated' end"
    # Unlike a full outer join, the Bloom filter and anti join avoid shuffling the history.
    candidates_df = apply_bloom_filter(existing_df, batch, "transaction_id")
    columns = (*RAW_FIELDS, *carried)
    incoming_df = batch.join(candidates_df, "transaction_id", "left").selectExpr(
        *columns, f"{outcome} as outcome"
    )
    return (
        exclude_batch_ids(history, batch)
        .selectExpr(*columns, "'kept' as outcome")
        .unionByName(incoming_df)
    )


def exclude_batch_ids(
    history: DataFrame, batch: DataFrame, reread: bool = False
) -> DataFrame:
    """Return the ``history`` rows whose id is not in ``batch``. With ``reread``, repeated reads do not reshuffle."""
    return anti_join(history, batch, "transaction_id", reread)


def incremental_features(
    batch: DataFrame, history: DataFrame, accounts: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute features for the batch's rows, matching a full recompute over the merged history.

    For the batch's accounts, only recent rows are shuffled in full; older history is reduced to counts.
    Late-arriving rows are ordered by event time.
    """
    batch = batch.select(*RAW_FIELDS)
    # The few Bloom filter false positives have no row in the batch, so they never appear in the result.
    account_history_df = apply_bloom_filter(
        history, batch.select("account_id").dropna(), "account_id", reread=True
    )
    condensed_df = condensed(
        exclude_batch_ids(account_history_df, batch, reread=True).select(*RAW_FIELDS),
        batch,
    )
    merged_df = stage(
        union_all([batch.withColumn("_in_batch", F.lit(True)), condensed_df])
    )
    features_df = behavioral_features(
        merged_df.select(*RAW_FIELDS, "_in_batch"), accounts, cities
    )
    return restore_sequence_numbers(
        features_df.filter("_in_batch").drop("_in_batch"), merged_df
    )


def feature_changes(
    stored_df: DataFrame, batch: DataFrame, accounts: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the feature rows that upserting ``batch`` adds to or changes in ``stored_df``, with their ``outcome``.

    Only the old and new accounts of the batch's records are recomputed. A row outside the batch is 'restated'
    if a feature changes by more than the tolerance, and 'kept' if it changes by less.
    """
    batch = batch.select(*RAW_FIELDS)
    old_accounts_df = semi_join(stored_df, batch, "transaction_id").select("account_id")
    affected_accounts_df = stage(
        batch.select("account_id").union(old_accounts_df).distinct()
    )
    feature_struct = f"struct({', '.join(FEATURES)})"
    # Carry the stored features on each row to avoid sorting both full tables for a join by id.
    before_df = semi_join(stored_df, affected_accounts_df, "account_id").selectExpr(
        *RAW_FIELDS, f"{feature_struct} as _old"
    )
    before_df = (
        before_df if is_broadcastable(affected_accounts_df) else stage(before_df)
    )
    hot_keys = HotKeys.of(
        before_df.select("account_id").union(batch.select("account_id")), "account_id"
    )
    after_df = behavioral_features(
        merge(before_df, batch, carried=["_old"]), accounts, cities, hot_keys
    )
    exceeds_tolerance = " or ".join(
        f"coalesce(abs({name} - _old.{name}) > {RESTATEMENT_TOLERANCE}d, not {name} <=> _old.{name})"
        for name in FEATURES
    )
    is_upserted = "outcome in ('inserted', 'updated')"
    return (
        after_df.filter(f"{is_upserted} or not {feature_struct} <=> _old")
        .withColumn(
            "outcome",
            F.expr(
                f"if({is_upserted}, outcome, if({exceeds_tolerance}, 'restated', 'kept'))"
            ),
        )
        .select(*RAW_FIELDS, *FEATURES, "outcome")
    )


def compute_daily_changes(history: DataFrame, checked_df: DataFrame) -> DataFrame:
    """Compute the change counts for all days at once, as if the daily batches were applied in order.

    ``checked_df`` has one row per ``dt`` and id, with ``n_copies`` and ``failed_checks``.
    """
    valid_df = checked_df.filter("failed_checks = ''").selectExpr(
        "dt", "transaction_id", f"{_PAYLOAD_STRUCT} as _new"
    )
    existing_df = history.join(
        valid_df.select("transaction_id"), "transaction_id", "left_semi"
    )
    # An id has at most one row per day here, so the window size is bounded by the number of days.
    id_window = Window.partitionBy("transaction_id").orderBy("dt")
    changes_df = (
        valid_df.unionByName(
            existing_df.selectExpr(
                "date(null) as dt", "transaction_id", f"{_PAYLOAD_STRUCT} as _new"
            )
        )
        .withColumn("_old", F.lag("_new").over(id_window))
        .groupBy("dt")
        .agg(
            F.expr("count_if(_old is null) as n_inserted"),
            F.expr("count_if(_old != _new) as n_updated"),
            F.expr("count_if(_old = _new) as n_unchanged"),
        )
    )
    daily_counts_df = checked_df.groupBy("dt").agg(
        F.expr("sum(n_copies) as n_records"),
        F.expr("sum(n_copies - 1) as n_duplicates"),
        F.expr("count_if(failed_checks != '') as n_quarantined"),
    )
    cumulative_inserts = F.sum("n_inserted").over(Window.orderBy("dt"))
    return (
        daily_counts_df.join(changes_df, "dt", "left")
        .fillna(0)
        .withColumn("history_rows", history.count() + cumulative_inserts)
    )


def with_chronological_id(transactions: DataFrame) -> DataFrame:
    """Add ``chronological_id``, which numbers all rows from 0 without gaps by timestamp, then id."""
    numbered_df = with_window_scans(
        transactions, [], ["timestamp", "transaction_id"], _position=total()
    )
    return numbered_df.selectExpr(
        *transactions.columns,
        "format_string('txn_%010d', _position - 1) as chronological_id",
    )

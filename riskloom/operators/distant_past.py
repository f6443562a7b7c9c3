"""Compact a transaction history to the data needed to compute features for a later batch.

A row can be compacted if it precedes its account's first batch row by a full time window and by more than five rows.
Such a row only increments the sequence numbers and marks its device and category as seen. These rows are
aggregated map-side, so they are neither shuffled nor sorted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.account_walk import NOVELTY_FEATURES, RECENT_AMOUNT_ROWS
from riskloom.operators.features import COUNT_WINDOWS_US
from riskloom.operators.frames import union_all
from riskloom.sources.scratch import stage

# Limits the broadcast size. Only the batch's most active accounts are compacted; the rest keep all their rows.
CONDENSED_ACCOUNTS = 2**19

_N_BUCKETS = RECENT_AMOUNT_ROWS + 2


def condensed(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace each account's compactable rows in ``history`` with one summary row per device and per category.

    Only summary rows have ``_left_out`` set. Its sum per account is the net number of rows removed.
    """
    with_cutoffs_df = history.join(
        F.broadcast(_compaction_cutoffs(history, batch)), "account_id", "left"
    )
    is_compactable = F.expr("coalesce(timestamp < _horizon, false)")
    # Every grouping set covers all compactable rows, so count them in only one to avoid double counting.
    removed_count = F.expr(
        f"if(grouping({next(iter(NOVELTY_FEATURES))}) = 0, count(*), 0) - 1 as _left_out"
    )
    summary_df = (
        with_cutoffs_df.filter(is_compactable)
        .groupingSets(
            [("account_id", column) for column in NOVELTY_FEATURES],
            "account_id",
            *NOVELTY_FEATURES,
        )
        .agg(
            F.expr("max(_horizon) - interval 1 microsecond as timestamp"), removed_count
        )
    )
    return union_all(
        [with_cutoffs_df.filter(~is_compactable).drop("_horizon"), summary_df]
    )


def restore_sequence_numbers(features: DataFrame, compacted_df: DataFrame) -> DataFrame:
    """Offset the sequence numbers of batch ``features`` computed from a compacted history to match the full history."""
    offsets_df = (
        compacted_df.filter("_left_out is not null")
        .groupBy("account_id")
        .agg(F.sum("_left_out").alias("_lost"))
    )
    return (
        features.join(F.broadcast(offsets_df), "account_id", "left")
        .withColumn(
            "account_txn_seq_num", F.expr("account_txn_seq_num + coalesce(_lost, 0)")
        )
        .select(*features.columns)
    )


def _compaction_cutoffs(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return a cutoff timestamp per account, before which all rows are safe to compact.

    Rows before the batch are hashed into a few buckets. The fifth-latest of the buckets' maximum timestamps is no later
    than the fifth-latest row, and can be found without sorting any rows.
    """
    # Null timestamps sort first. Wrapping in a struct makes min() return the null, so that account is not compacted.
    first_timestamp = F.min(F.struct("timestamp"))["timestamp"]
    batch_starts_df = batch.groupBy("account_id").agg(
        first_timestamp.alias("_start"), F.count("*").alias("_size")
    )
    top_accounts_df = batch_starts_df.orderBy(F.desc("_size")).limit(CONDENSED_ACCOUNTS)
    latest_per_bucket = (
        F.max(F.when(F.col("_lot") == bucket, F.col("timestamp")))
        for bucket in range(_N_BUCKETS)
    )
    window_start = F.col("_start") - F.lit(
        timedelta(microseconds=max(COUNT_WINDOWS_US.values()))
    )
    return stage(
        history.join(F.broadcast(top_accounts_df), "account_id")
        .filter("timestamp < _start")
        .withColumn("_lot", F.pmod(F.xxhash64("transaction_id"), F.lit(_N_BUCKETS)))
        .groupBy("account_id", "_start")
        .agg(
            F.sort_array(F.array(*latest_per_bucket), asc=False)[
                RECENT_AMOUNT_ROWS - 1
            ].alias("_fifth")
        )
        .filter("_fifth is not null")
        .select("account_id", F.least("_fifth", window_start).alias("_horizon"))
    )

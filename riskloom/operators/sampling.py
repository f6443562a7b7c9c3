"""Deterministic fixed-size sampling, either of the earliest rows or by seeded hash."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.hashing import seeded_digest
from riskloom.functions.times import timestamp_literal
from riskloom.operators.ordered import with_window_scans, total
from riskloom.operators.quantiles import SKETCH_ACCURACY, approx_quantiles
from riskloom.operators.skew import skew_join
from riskloom.sources.scratch import stage


def take_earliest(transactions: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by timestamp, then ID, with a 1-based ``position``. A limit of 0 keeps all."""
    candidates = transactions
    n_rows = transactions.count()
    if 0 < limit < n_rows:
        # A quantile sketch gives a safe upper bound on the timestamp, so only rows up to it need sorting.
        probability = min(1.0, (limit + 1) / n_rows + 2 / SKETCH_ACCURACY)
        cutoff = transactions.agg(approx_quantiles("timestamp", probability)).first()[
            0
        ] + timedelta(milliseconds=1)
        candidates = transactions.filter(
            F.col("timestamp") <= timestamp_literal(cutoff)
        )
    ranked_df = with_window_scans(
        candidates, [], ["timestamp", "transaction_id"], position=total()
    )
    return ranked_df.filter(F.col("position") <= limit) if limit else ranked_df


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows whose unique ``key`` has the smallest digest, or all rows if there are fewer.

    The sample is independent of row order and file layout, and a larger sample contains every smaller one.
    """
    n_rows = df.count()
    if n_rows <= size:
        return df
    hashed_df = df.withColumn("_digest", seeded_digest(F.col(key), seed))
    candidates = hashed_df.filter(is_sample_candidate(F.col("_digest"), size, n_rows))
    hashed_df = candidates if candidates.count() >= size else hashed_df
    ranked_df = with_window_scans(hashed_df, [], ["_digest", key], _rank=total())
    return ranked_df.filter(F.col("_rank") <= size).drop("_digest", "_rank")


def is_sample_candidate(digest: Column, size: int, n_rows: int) -> Column:
    """Return whether a uniform ``digest`` is below a threshold that covers the sample with very high probability."""
    n_candidates = size + 6 * math.sqrt(size) + 20
    return (
        digest < f"{int(n_candidates / n_rows * 2**64):016x}"
        if n_candidates < n_rows
        else F.lit(True)
    )


def sample_histories(transactions: DataFrame, size: int, seed: int) -> DataFrame:
    """Return all transactions for a uniform sample of ``size`` accounts."""
    account_ids = stage(transactions.select("account_id").distinct())
    sampled_ids = stage(sample_rows(account_ids, "account_id", size, seed))
    sampled_df = skew_join(
        transactions,
        sampled_ids,
        "account_id",
        spread_by="transaction_id",
        how="left_semi",
    )
    return sampled_df.select(*transactions.columns)

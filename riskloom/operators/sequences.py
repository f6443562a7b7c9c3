"""Build sliding windows over each account's transactions as input for the sequence model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.matrix import FillValues, Scaler, input_vector
from riskloom.operators.skew import split_into_overlapping_blocks
from riskloom.schemas import MODEL_INPUTS

SEQUENCE_LENGTH = 20
# Each account is split into blocks of this many transactions. The overlap duplicates about 2% of a long history.
BLOCK_ROWS = 1_024


def build_step_blocks(
    features: DataFrame,
    fill_values: FillValues,
    scaler: Scaler,
    keep_cols: Sequence[str],
    length: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return standardized input vectors as ``_step``, in blocks that overlap by the lookback their windows need."""
    columns = dict.fromkeys([*keep_cols, "account_id", "account_txn_seq_num"])
    steps = features.select(*columns, input_vector(fill_values, scaler).alias("_step"))
    return split_into_overlapping_blocks(
        steps, "account_txn_seq_num", block_rows, length - 1
    )


def build_sequence_windows(
    features: DataFrame,
    fill_values: FillValues,
    scaler: Scaler,
    keep_cols: Sequence[str],
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return ``keep_cols``, ``n_real_steps`` and ``history``: ``length`` steps, oldest first, left-padded with zeros."""
    window = (
        Window.partitionBy("account_id", "_block")
        .orderBy("account_txn_seq_num")
        .rowsBetween(1 - length, 0)
    )
    padding = (
        f"array_repeat(array_repeat(0f, {len(MODEL_INPUTS)}), {length} - size(_steps))"
    )
    return (
        build_step_blocks(features, fill_values, scaler, keep_cols, length)
        .withColumn("_step", F.col("_step").cast("array<float>"))
        .withColumn("_steps", F.collect_list("_step").over(window))
        .filter("not _is_copy")
        .selectExpr(
            *keep_cols,
            "size(_steps) as n_real_steps",
            f"concat({padding}, _steps) as history",
        )
    )

"""Model input preparation: time-based splits, imputation, one-hot encoding, scaling and class weights.

All parameters are fitted on the train split only, and are plain values that can be persisted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import sql_double
from riskloom.functions.times import timestamp_literal
from riskloom.operators import quantiles
from riskloom.schemas import (
    CATEGORIES,
    DISTANCE_FEATURES,
    FEATURES,
    MODEL_INPUTS,
    SENTINEL,
)
from riskloom.sources.tables import create_small_df

TRAIN_SHARE = 0.70
VAL_SHARE = 0.15

# Features whose sentinel is imputed with the train median, in the field order of FillValues.
IMPUTED_FEATURES = ("time_since_last_txn_sec", "geo_distance_from_last_txn_km")


@dataclass(frozen=True)
class TimeSplit:
    """End timestamps of the train and validation splits. A row on a boundary belongs to the earlier split."""

    train_end: datetime | None
    val_end: datetime | None

    @classmethod
    def fit(
        cls,
        transactions: DataFrame,
        train_share: float = TRAIN_SHARE,
        val_share: float = VAL_SHARE,
    ) -> TimeSplit:
        """Split by fractions of the time span rather than of the row count, so that each split is one period."""
        if train_share <= 0 or val_share < 0 or train_share + val_share > 1:
            raise ValueError(
                "the train share must be positive, and at most 1 together with the validation share"
            )
        min_ts, max_ts = transactions.agg(
            F.min("timestamp"), F.max("timestamp")
        ).first()
        if min_ts is None:
            return cls(None, None)
        microsecond = timedelta(microseconds=1)
        span_us = (max_ts - min_ts) // microsecond
        train = Fraction(str(train_share))
        val = Fraction(str(val_share))
        return cls(
            min_ts + int(span_us * train) * microsecond,
            min_ts + int(span_us * (train + val)) * microsecond,
        )

    def holds(self, split: str) -> Column:
        """Return the filter condition for ``split``, in a form that allows predicate pushdown."""
        time = F.col("timestamp")
        train_end = timestamp_literal(self.train_end)
        val_end = timestamp_literal(self.val_end)
        if split == "train":
            return time <= train_end
        return (
            (time > train_end) & (time <= val_end) if split == "val" else time > val_end
        )

    def label(self, transactions: DataFrame) -> DataFrame:
        """Add ``split`` and ``y_true``."""
        split = (
            F.when(self.holds("train"), "train")
            .when(self.holds("test"), "test")
            .otherwise("val")
        )
        return transactions.withColumns(
            {"split": split, "y_true": F.col("is_fraud").cast("int")}
        )


@dataclass(frozen=True)
class FillValues:
    """Imputation values for the time and distance inputs when there is no previous transaction."""

    seconds: float
    km: float

    @classmethod
    def fit(cls, train_features: DataFrame) -> FillValues:
        """Compute the exact medians of the non-sentinel values."""
        return cls(
            *(median for _, _, median in _compute_medians(train_features, exact=True))
        )

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> FillValues:
        """Load the fill values from a stored document or row."""
        return cls(record["fill_seconds"], record["fill_km"])

    def to_record(self) -> dict[str, Any]:
        """Serialize the fill values and column order, which another job needs to build the same matrix."""
        return {
            "fill_seconds": self.seconds,
            "fill_km": self.km,
            "feature_columns": list(MODEL_INPUTS),
        }


def sentinel_medians(train_features: DataFrame, exact: bool = True) -> DataFrame:
    """Return the count and median of each imputed feature's non-sentinel values. The median is -1 if there are none."""
    medians = _compute_medians(train_features, exact)
    return create_small_df(
        train_features.sparkSession,
        medians,
        "feature string, n_values bigint, fill_value double",
    )


def _compute_medians(
    features_df: DataFrame, exact: bool
) -> list[tuple[str, int, float]]:
    observed_df = features_df.selectExpr(
        *(f"nullif({name}, {SENTINEL}) as {name}" for name in IMPUTED_FEATURES)
    )
    if exact:
        stats = quantiles.interpolated_quantiles(observed_df, 0.5)
    else:
        estimates = (
            F.struct(F.count(name), quantiles.approx_quantiles(name, 0.5)).alias(name)
            for name in IMPUTED_FEATURES
        )
        stats = observed_df.agg(*estimates).first()
    return [
        (name, stats[name][0], stats[name][1] if stats[name][0] else SENTINEL)
        for name in IMPUTED_FEATURES
    ]


def input_expressions(fill_values: FillValues) -> dict[str, str]:
    """Return the SQL expression for each of the 29 model inputs, based on a row's features, amount and category."""
    inputs = {name: name for name in ("amount", *FEATURES)}
    inputs.update({name: f"coalesce({name}, {SENTINEL})" for name in DISTANCE_FEATURES})
    for name, fill_value in zip(
        IMPUTED_FEATURES, (fill_values.seconds, fill_values.km), strict=True
    ):
        inputs[name] = f"if({name} != {SENTINEL}, {name}, {sql_double(fill_value)})"
    inputs["is_first_txn"] = "account_txn_seq_num = 1"
    inputs.update(
        {f"category_{name}": f"merchant_category <=> '{name}'" for name in CATEGORIES}
    )
    return {name: f"double({inputs[name]})" for name in MODEL_INPUTS}


def build_model_matrix(
    features_df: DataFrame,
    fill_values: FillValues,
    keep_columns: Sequence[str] = (),
    scaler: Scaler | None = None,
) -> DataFrame:
    """Select ``keep_columns`` followed by the 29 inputs, standardized if a ``scaler`` is given."""
    inputs = (
        scaler.expressions(fill_values) if scaler else input_expressions(fill_values)
    )
    return features_df.selectExpr(
        *keep_columns, *(f"{expr} as {name}" for name, expr in inputs.items())
    )


def input_vector(fill_values: FillValues, scaler: Scaler | None = None) -> Column:
    """Return the 29 inputs of a feature row as one array column."""
    inputs = (
        scaler.expressions(fill_values) if scaler else input_expressions(fill_values)
    )
    return F.expr(f"array({', '.join(inputs.values())})")


def unpivot_inputs(matrix: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot the matrix to long format: one row per cell, with ``input_index`` and ``value``."""
    return matrix.selectExpr(
        *keep_columns,
        f"posexplode(array({', '.join(MODEL_INPUTS)})) as (input_index, value)",
    )


def input_name() -> Column:
    """Look up the input name for ``input_index``."""
    return F.expr(f"array{MODEL_INPUTS}[input_index] as input_name")


def compute_scaler_stats(train_matrix: DataFrame) -> DataFrame:
    """Compute each input's mean and population standard deviation. A constant gets std exactly 0 and divisor 1."""
    return (
        unpivot_inputs(train_matrix)
        .groupBy("input_index")
        .agg(
            F.expr("if(min(value) = max(value), min(value), avg(value)) as mean"),
            F.expr("if(min(value) = max(value), 0d, stddev_pop(value)) as std"),
        )
        .select(
            input_name(),
            "input_index",
            "mean",
            "std",
            F.expr("if(std = 0, 1d, std) as divisor"),
        )
    )


@dataclass(frozen=True)
class Scaler:
    """The means and divisors that standardize the model inputs, in input order."""

    means: Sequence[float]
    divisors: Sequence[float]

    def expressions(self, fill_values: FillValues) -> dict[str, str]:
        """Return the SQL expression for each standardized input."""
        inputs_with_stats = zip(
            input_expressions(fill_values).items(),
            self.means,
            self.divisors,
            strict=True,
        )
        return {
            name: f"({expr} - {sql_double(mean)}) / {sql_double(divisor)}"
            for (name, expr), mean, divisor in inputs_with_stats
        }


def compute_class_weights(train_df: DataFrame) -> DataFrame:
    """Return one row with the class counts and balanced class weights."""
    return train_df.selectExpr(
        "count_if(is_fraud) as n_fraud", "count_if(not is_fraud) as n_legitimate"
    ).selectExpr(
        "*",
        "try_divide(n_fraud + n_legitimate, 2 * n_fraud) as fraud_weight",
        "try_divide(n_fraud + n_legitimate, 2 * n_legitimate) as legitimate_weight",
        "n_legitimate / greatest(n_fraud, 1) as pos_weight",
        "try_divide(n_fraud, n_fraud + n_legitimate) as contamination",
    )


def summarize_splits(labelled_df: DataFrame) -> DataFrame:
    """Return the row count, fraud rate and time range of each non-empty split."""
    return labelled_df.groupBy("split").agg(
        F.expr("count(*) as n_rows"),
        F.expr("count_if(is_fraud) as n_fraud"),
        F.expr("count_if(is_fraud) / count(*) as fraud_rate"),
        F.expr("min(timestamp) as first_timestamp"),
        F.expr("max(timestamp) as last_timestamp"),
    )

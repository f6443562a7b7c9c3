"""The labelled feature table used to fit models, with statistics from its training split."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

from riskloom.models.packed_rows import (
    merged_moments,
    compute_moments,
    select_compact_inputs,
    to_numeric_matrix,
    scaler_from_moments,
    append_one_hot,
)
from riskloom.models.vectors import sum_of_parts
from riskloom.operators import matrix
from riskloom.operators.matrix import FillValues, Scaler, TimeSplit
from riskloom.schemas import MODEL_INPUTS
from riskloom.sources.scratch import stage

ROW_KEYS = ("transaction_id", "split", "y_true")


@dataclass(frozen=True)
class TrainingSet:
    """Materialized features for a transaction history, with the split cutoffs and imputation values fitted on it."""

    features: DataFrame
    split: TimeSplit
    fills: FillValues

    @classmethod
    def build(cls, features: DataFrame, split: TimeSplit) -> TrainingSet:
        """Materialize the features and fit the imputation values on the training split."""
        staged_df = stage(features.drop("device_id"))
        return cls(
            split.label(staged_df),
            split,
            FillValues.fit(staged_df.filter(split.holds("train"))),
        )

    def part(self, split_name: str) -> DataFrame:
        """Return the feature rows of the 'train', 'val' or 'test' split."""
        return self.features.filter(self.split.holds(split_name))

    @cached_property
    def train_matrix(self) -> DataFrame:
        """The 29 model inputs for the training rows."""
        return matrix.build_model_matrix(self.part("train"), self.fills)

    @cached_property
    def scaler(self) -> Scaler:
        """Training means and standard deviations, from one pass without a shuffle. An empty history is left unscaled."""
        inputs_df = select_compact_inputs(self.part("train"), self.fills)
        n_partitions = inputs_df.rdd.getNumPartitions()
        return scaler_from_moments(
            sum_of_parts(
                inputs_df,
                _partition_moments,
                n_partitions,
                5 * len(MODEL_INPUTS),
                merged_moments,
            )
        )

    @cached_property
    def weights(self) -> Row:
        """The class counts and class weights of the training split."""
        return matrix.compute_class_weights(self.part("train")).first()

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return self.weights.n_fraud + self.weights.n_legitimate


def _partition_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    if batch_moments := [
        compute_moments(append_one_hot(to_numeric_matrix(batch), batch["category"]))
        for batch in batches
    ]:
        yield TaskContext.get().partitionId(), merged_moments(batch_moments)

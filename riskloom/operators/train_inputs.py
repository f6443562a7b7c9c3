"""The train split as a baseline, for jobs that compare model inputs without fitting a model.

IDs and timestamps compress poorly and no model input is derived from them, so unlike ``TrainingSet`` this does not stage them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.hashing import seeded_digest
from riskloom.operators.matrix import IMPUTED_FEATURES, FillValues, build_model_matrix
from riskloom.operators.sampling import is_sample_candidate, sample_rows
from riskloom.schemas import FEATURES
from riskloom.sources.scratch import stage

INPUT_SOURCES = ("amount", "merchant_category", *FEATURES)


@dataclass(frozen=True)
class TrainInputs:
    """Train rows with the source columns of the model inputs, and imputation values fitted on the full train split."""

    features: DataFrame
    fills: FillValues

    @classmethod
    def build(
        cls, train_features: DataFrame, extra_cols: Sequence[str] = ()
    ) -> TrainInputs:
        """Stage all rows, including any ``extra_cols``, and fit the imputation values."""
        staged_df = stage(train_features.select(*extra_cols, *INPUT_SOURCES))
        return cls(staged_df, FillValues.fit(staged_df))

    @classmethod
    def sample(
        cls, train_features: DataFrame, estimated_rows: int, sample_size: int, seed: int
    ) -> TrainInputs:
        """Sample train rows and their IDs with ``sample_rows``. Imputation values are fitted on all rows.

        For rows that are not sample candidates, only the imputed features are staged. If there are too few
        candidates, this falls back to staging all rows, so the result never depends on ``estimated_rows``.
        """
        key = "transaction_id"
        candidate_row = F.when(
            is_sample_candidate(
                seeded_digest(F.col(key), seed), sample_size, estimated_rows
            ),
            F.struct(key, *INPUT_SOURCES),
        )
        staged_df = stage(
            train_features.select(*IMPUTED_FEATURES, candidate_row.alias("_row"))
        )
        candidates_df = staged_df.filter("_row is not null").select("_row.*")
        if candidates_df.count() < min(sample_size, staged_df.count()):
            candidates_df = stage(train_features.select(key, *INPUT_SOURCES))
        return cls(
            sample_rows(candidates_df, key, sample_size, seed),
            FillValues.fit(staged_df),
        )

    @property
    def train_matrix(self) -> DataFrame:
        """The matrix of 29 model inputs for these rows."""
        return build_model_matrix(self.features, self.fills)

"""Jobs that prepare training data from the transaction history without temporal data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.training_set import ROW_KEYS
from riskloom.operators import matrix, sequences
from riskloom.operators.features import behavioral_features
from riskloom.operators.matrix import (
    IMPUTED_FEATURES,
    TRAIN_SHARE,
    VAL_SHARE,
    TimeSplit,
)
from riskloom.plans import steps
from riskloom.sources import files
from riskloom.sources.scratch import stage
from riskloom.sources.workspace import Workspace


def prepare_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_share: float = TRAIN_SHARE,
    val_share: float = VAL_SHARE,
) -> DataFrame:
    """Split the history by time and build the 29-column model matrix.

    Writes the imputation values and column order to ``matrix.json``, and the split sizes to ``split_summary``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    training_set = steps.build_training_set(workspace, train_share, val_share)
    files.write_json(
        spark, workspace.path("matrix.json"), training_set.fills.to_record()
    )
    workspace.write("split_summary", matrix.summarize_splits(training_set.features))
    return matrix.build_model_matrix(
        training_set.features, training_set.fills, ROW_KEYS
    )


def split_summary(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    val_share: float = VAL_SHARE,
) -> DataFrame:
    """Summarize the row count, time range and fraud rate of the train, validation and test splits."""
    transactions_df = Workspace(spark, data_dir).table("transactions")
    return matrix.summarize_splits(
        TimeSplit.fit(transactions_df, train_share, val_share).label(transactions_df)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights from the train split to correct for class imbalance."""
    return matrix.compute_class_weights(
        steps.get_train_transactions(Workspace(spark, data_dir))
    )


def sentinel_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact train-split medians used to impute the "no previous transaction" sentinel."""
    return matrix.sentinel_medians(
        stage(_train_imputation_features(Workspace(spark, data_dir)))
    )


def sentinel_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the imputation medians with quantile sketches, to a relative rank error of 1e-4."""
    return matrix.sentinel_medians(
        _train_imputation_features(Workspace(spark, data_dir)), exact=False
    )


def scaler_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each model input's train-split mean and standard deviation for other jobs to use in standardization."""
    workspace = Workspace(spark, data_dir, out_dir)
    training_set = steps.build_training_set(workspace, train_only=True)
    return workspace.write(
        "scaler_stats", matrix.compute_scaler_stats(training_set.train_matrix)
    )


def standardized_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the model matrix for all splits using statistics from the train split only."""
    training_set = steps.build_training_set(Workspace(spark, data_dir))
    return matrix.build_model_matrix(
        training_set.features, training_set.fills, ROW_KEYS, training_set.scaler
    )


def sequence_windows(
    spark: SparkSession, data_dir: str, length: int = sequences.SEQUENCE_LENGTH
) -> DataFrame:
    """Build sequence model input: for each transaction, a window of its account's most recent standardized rows."""
    training_set = steps.build_training_set(Workspace(spark, data_dir))
    passthrough_columns = ("transaction_id", "account_id", "split", "y_true")
    return sequences.build_sequence_windows(
        training_set.features,
        training_set.fills,
        training_set.scaler,
        passthrough_columns,
        length,
    )


def _train_imputation_features(workspace: Workspace) -> DataFrame:
    features_df = behavioral_features(
        steps.get_train_transactions(workspace), cities=workspace.table("cities")
    )
    return features_df.select(*IMPUTED_FEATURES)

"""Profiling jobs for the labelled transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.operators import profile, sampling
from riskloom.operators.features import behavioral_features
from riskloom.plans import steps
from riskloom.schemas import FEATURES
from riskloom.sources.scratch import stage
from riskloom.sources.workspace import Workspace


def dataset_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize row count, class balance, account count and time range, and write the detailed profile tables."""
    workspace = Workspace(spark, data_dir, out_dir)
    transactions = workspace.table("transactions")

    def write_feature_tables() -> None:
        features = stage(
            steps.get_history_features(workspace).select(
                "is_fraud", "amount", *FEATURES
            )
        )
        workspace.write("profile/feature_means", profile.means_by_class(features))
        workspace.write(
            "profile/velocity_histogram", profile.velocity_histogram(features)
        )

    overview, *_ = run_concurrently(
        spark,
        lambda: workspace.write(
            "profile/overview", profile.summarize_transactions(transactions)
        ),
        lambda: workspace.write(
            "profile/category_rates",
            profile.fraud_rate_by(transactions, "merchant_category"),
        ),
        lambda: workspace.write(
            "profile/amount_histogram", profile.amount_histogram(transactions)
        ),
        write_feature_tables,
    )
    return overview


def feature_means_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean of the amount and of each feature between fraud and legitimate transactions."""
    return profile.means_by_class(
        steps.get_history_features(Workspace(spark, data_dir))
    )


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by fraud rate."""
    return profile.fraud_rate_by(
        Workspace(spark, data_dir).table("transactions"), "merchant_category"
    )


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of capped amounts for fraud and legitimate transactions."""
    return profile.amount_histogram(Workspace(spark, data_dir).table("transactions"))


def velocity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the trailing one-hour transaction count for fraud and legitimate transactions."""
    return profile.velocity_histogram(
        behavioral_features(Workspace(spark, data_dir).table("transactions"))
    )


def sample_account_histories(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of accounts with their complete histories, for spot checks and quick runs."""
    return sampling.sample_histories(
        Workspace(spark, data_dir).table("transactions"), size, seed
    )

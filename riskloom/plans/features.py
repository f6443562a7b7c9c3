"""Jobs that build the offline feature table and the snapshot from stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.operators import features, snapshot
from riskloom.operators.skew import HotKeys
from riskloom.operators.snapshot import SNAPSHOT_COLUMNS
from riskloom.plans import steps
from riskloom.sources.scratch import releases_scratch, stage
from riskloom.sources.workspace import Workspace


@releases_scratch
def behavioral_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the offline table of 15 features that compare each transaction with its account's prior history.

    Jobs configured with ``features.parquet`` as their features directory read it instead of recomputing the features.
    """
    return Workspace(spark, data_dir, out_dir).store_features(
        features.behavioral_features
    )


@releases_scratch
def incremental_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Compute features for the clean lake batch incrementally, using each account's full history."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.write(
        "incremental_features", steps.compute_lake_features(workspace, lake_dir)
    )


@releases_scratch
def materialize_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = steps.SNAPSHOT_START,
    end: str = steps.SNAPSHOT_END,
) -> DataFrame:
    """Backfill the snapshot with each account's latest feature row from ``start`` (inclusive) to ``end`` (exclusive)."""
    workspace = Workspace(spark, data_dir, out_dir)
    snapshot_table = steps.open_snapshot_table(spark, workspace.path("snapshot"))
    snapshot_table.replace(steps.build_snapshot_rows(workspace, start, end))
    return snapshot_table.read()


def snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Upsert the batch's feature rows into the snapshot without letting older rows overwrite newer ones.

    If the workspace has no snapshot yet, it is first backfilled from the full history.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    snapshot_table = steps.open_snapshot_table(spark, workspace.path("snapshot"))

    def backfill_if_missing() -> None:
        if not snapshot_table.versions():
            snapshot_table.replace(
                snapshot.latest_per_account(steps.get_history_features(workspace))
            )

    def stage_latest_batch_rows() -> DataFrame:
        return stage(
            snapshot.latest_per_account(
                steps.compute_lake_features(workspace, lake_dir)
            )
        )

    _, incoming_df = run_concurrently(
        spark, backfill_if_missing, stage_latest_batch_rows
    )
    outcomes_df = snapshot.classify_upserts(snapshot_table.read(), incoming_df)
    snapshot_table.upsert(incoming_df)
    return (
        snapshot_table.read()
        .join(outcomes_df, "account_id")
        .select(*SNAPSHOT_COLUMNS, "outcome")
    )


def lost_history_impact(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Measure how each feature differs when a batch is computed in isolation rather than with full history."""
    workspace = Workspace(spark, data_dir)
    batch_df = steps.load_clean_batch(workspace, lake_dir)
    batch_only_df = steps.compute_transaction_features(workspace, batch_df)
    no_hot_keys = HotKeys("transaction_id")
    comparison_df = snapshot.compare_features(
        batch_only_df,
        steps.compute_batch_features(workspace, batch_df),
        repeats=no_hot_keys,
    )
    return comparison_df.withColumnsRenamed(
        {
            "n_pairs": "n_rows",
            "tested_mean": "batch_only_mean",
            "standard_mean": "full_history_mean",
        }
    )

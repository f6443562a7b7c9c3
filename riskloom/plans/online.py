"""Jobs that compute streaming features and validate them against the offline features."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import JobError
from riskloom.models.registry import ModelRegistry
from riskloom.models.scoring import score_rows
from riskloom.operators import sampling, snapshot
from riskloom.operators.account_memory import (
    fold_state,
    memory_of_history,
    unfold_state,
)
from riskloom.operators.arrivals import continue_features
from riskloom.operators.messages import ARRIVAL_ORDER, MESSAGE_KEY
from riskloom.operators.snapshot import SNAPSHOT_COLUMNS
from riskloom.plans import steps
from riskloom.schemas import FEATURES, RAW_FIELDS, TRANSACTION_SCHEMA
from riskloom.sources.scratch import stage
from riskloom.sources.topics import Topic
from riskloom.sources.workspace import Workspace
from riskloom.streaming.features import FeatureStream
from riskloom.streaming.runner import BatchHandler, StreamRun

# Session config key for a JSON object that maps a stream's expected hot accounts to their state shards.
ACCOUNT_SHARDS_SETTING = "spark.riskloom.accountShards"

_ID_COLUMNS = ("transaction_id", "account_id", "timestamp")


def stream_online_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute the 15 features for each incoming message from per-account state, including late arrivals."""
    workspace = Workspace(spark, data_dir, out_dir)
    sink = _make_append_handler(
        workspace, "online_features", *MESSAGE_KEY, *_ID_COLUMNS, "is_late", *FEATURES
    )
    stream = _create_feature_stream(workspace, "online_features", every)
    stream.from_messages(steps.open_message_topic(workspace, topic), sink)
    return workspace.journal("online_features").read()


def stream_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the online snapshot (one row per account) up to date from the message stream."""
    workspace = Workspace(spark, data_dir, out_dir)
    run = steps.create_stream_run(workspace, "snapshot", every)
    run_snapshot_upserts(workspace, steps.open_message_topic(workspace, topic), run)
    return (
        steps.open_snapshot_table(spark, workspace.path("snapshot"))
        .read()
        .select(*SNAPSHOT_COLUMNS)
    )


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming transaction with the production model, using features that include that transaction."""
    workspace = Workspace(spark, data_dir, out_dir)
    model = ModelRegistry(workspace).production_forest()
    columns = (
        *MESSAGE_KEY,
        "transaction_id",
        "account_id",
        "model_version",
        "score",
        "flagged",
    )
    append_batch = _make_append_handler(workspace, "scored_transactions", *columns)
    _create_feature_stream(workspace, "scored_transactions", every).from_messages(
        steps.open_message_topic(workspace, topic),
        lambda batch_df, batch_id: append_batch(score_rows(model, batch_df), batch_id),
    )
    return workspace.journal("scored_transactions").read()


def stream_batch_parity_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute features on a time-ordered stream of transactions so that they match the offline features."""
    workspace = Workspace(spark, data_dir, out_dir)
    order_by = ("timestamp", "transaction_id")
    sink = _make_append_handler(workspace, "parity_features", *_ID_COLUMNS, *FEATURES)
    stream = _create_feature_stream(
        workspace, "parity_features", every, like_offline=True
    )
    stream.from_records(
        steps.open_table_topic(workspace, "transactions", topic, order_by),
        order_by,
        sink,
    )
    return workspace.journal("parity_features").read()


def rolling_state_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill per-account rolling state from the history, so a new stream does not treat existing accounts as new.

    The ``rolling_state`` table has one row per state entry. Only the returned DataFrame aggregates them into arrays.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return fold_state(
        workspace.write("rolling_state", _build_state_from_history(workspace))
    )


def stream_features_from_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Compute online features for new records, bootstrapping the stream's state from the history.

    The initial state is read from ``state_dir``, in the format ``rolling_state_backfill`` writes or returns, or
    otherwise built from the history. Records are processed in ``line_id`` order. Without a ``topic``, the input
    is the clean lake records whose transaction IDs are not in the history.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    stream = _create_feature_stream(workspace, "continued_features", every)
    stream.start_from(
        lambda: (
            _load_stored_state(spark, state_dir)
            if state_dir
            else _build_state_from_history(workspace)
        )
    )
    schema = {"line_id": "bigint", **TRANSACTION_SCHEMA}
    if topic is None:
        new_records_df = steps.load_clean_batch(workspace, None).join(
            workspace.table("transactions"), "transaction_id", "left_anti"
        )
        topic = steps.publish_replay_topic(
            workspace, "new_records", new_records_df.select(*schema), ["line_id"]
        )
    sink = _make_append_handler(
        workspace, "continued_features", *_ID_COLUMNS, "is_late", *FEATURES
    )
    stream.from_records(steps.open_topic(workspace, topic, schema), ["line_id"], sink)
    return workspace.journal("continued_features").read()


def feature_consistency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
    account_ids: Sequence[str] = (),
    sample: int | None = None,
    seed: int = 0,
    enforce: bool = False,
) -> DataFrame:
    """Check that each account's online snapshot row matches the offline features used for training.

    Without ``snapshot_dir``, the snapshot is computed from the stored messages. Pass ``account_ids`` or
    a ``sample`` size to run a spot check. With ``enforce``, the job fails unless every checked account passes.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    if snapshot_dir:
        online_df = steps.open_snapshot_table(spark, snapshot_dir).read()
    else:
        online_df = snapshot.latest_per_account(_compute_online_features(workspace))
    accounts_df = workspace.table("transactions").select("account_id").distinct()
    if account_ids:
        accounts_df = accounts_df.filter(F.col("account_id").isin(*account_ids))
    if sample is not None:
        accounts_df = sampling.sample_rows(
            stage(accounts_df), "account_id", sample, seed
        )

    results_df = workspace.write(
        "consistency",
        snapshot.check_consistency(
            online_df, steps.get_history_features(workspace), accounts_df
        ),
    )
    n_consistent, n_checked = results_df.selectExpr(
        "count_if(status = 'pass')", "count(*)"
    ).first()
    workspace.report(
        "feature_consistency", n_consistent=n_consistent, n_checked=n_checked
    )
    if enforce and n_consistent < n_checked:
        raise JobError(f"only {n_consistent} of {n_checked} accounts are consistent")
    return results_df


def online_offline_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each feature's online value differs from its offline value."""
    workspace = Workspace(spark, data_dir)
    online_df = _compute_online_features(workspace).withColumnRenamed("is_late", "late")
    return snapshot.compare_features(
        online_df, steps.get_history_features(workspace), ["late"]
    ).withColumnsRenamed(
        {
            "n_pairs": "n_compared",
            "tested_mean": "online_mean",
            "standard_mean": "offline_mean",
        }
    )


def run_snapshot_upserts(workspace: Workspace, topic: Topic, run: StreamRun) -> None:
    """Upsert features computed from a message topic into the workspace's snapshot until the run ends."""
    table = steps.open_snapshot_table(workspace.spark, workspace.path("snapshot"))
    # The upsert is idempotent, so a replayed micro-batch needs no special handling.
    _feature_stream_for_run(workspace, run).from_messages(
        topic, lambda batch_df, _: table.upsert(batch_df.select(*SNAPSHOT_COLUMNS))
    )


def _create_feature_stream(
    workspace: Workspace, name: str, every: str | None, like_offline: bool = False
) -> FeatureStream:
    return _feature_stream_for_run(
        workspace, steps.create_stream_run(workspace, name, every), like_offline
    )


def _feature_stream_for_run(
    workspace: Workspace, run: StreamRun, like_offline: bool = False
) -> FeatureStream:
    account_shards = json.loads(workspace.spark.conf.get(ACCOUNT_SHARDS_SETTING, "{}"))
    return FeatureStream(
        run,
        workspace.table("accounts"),
        workspace.table("cities"),
        like_offline,
        account_shards,
    )


def _make_append_handler(
    workspace: Workspace, table: str, *columns: str
) -> BatchHandler:
    return lambda batch_df, batch_id: workspace.journal(table).append(
        batch_id, batch_df.select(*columns)
    )


def _load_stored_state(spark: SparkSession, folder: str) -> DataFrame:
    state_df = spark.read.parquet(folder)
    return unfold_state(state_df) if "devices" in state_df.columns else state_df


def _build_state_from_history(workspace: Workspace) -> DataFrame:
    return memory_of_history(workspace.table("transactions"), workspace.table("cities"))


def _compute_online_features(workspace: Workspace) -> DataFrame:
    """Compute online features for the stored messages in one batch, since micro-batch boundaries do not affect them."""
    records_df = steps.load_accepted_records(workspace, *RAW_FIELDS)
    accounts_df = workspace.table("accounts")
    cities_df = workspace.table("cities")
    return stage(
        continue_features(records_df, ARRIVAL_ORDER, None, accounts_df, cities_df)
    )

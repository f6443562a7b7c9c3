"""Pipeline steps shared by multiple jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import timestamp_literal
from riskloom.models.training_set import TrainingSet
from riskloom.operators import history, messages, quality
from riskloom.operators.features import behavioral_features
from riskloom.operators.frames import deduplicate_keep_last
from riskloom.operators.matrix import TRAIN_SHARE, VAL_SHARE, TimeSplit
from riskloom.operators.snapshot import RECENCY_ORDER, latest_per_account, within
from riskloom.operators.train_inputs import TrainInputs
from riskloom.schemas import RAW_FIELDS, TABLE_SCHEMAS
from riskloom.sources import files
from riskloom.sources.buckets import BucketedTable
from riskloom.sources.lake import read_lake
from riskloom.sources.scratch import stage
from riskloom.sources.topics import Topic, append_to_topic
from riskloom.sources.workspace import Workspace
from riskloom.streaming.runner import StreamRun

# Default date range of a snapshot; the end date is exclusive.
SNAPSHOT_START = "2025-01-01"
SNAPSHOT_END = "2026-01-01"

LAKE_COLUMNS = ("line_id", "dt", *RAW_FIELDS)


def get_history_features(
    workspace: Workspace, cutoff_filter: Column | None = None
) -> DataFrame:
    """Return historical features, computing them unless the session configures a precomputed feature table.

    ``cutoff_filter`` is a predicate that keeps all rows before a cutoff time. Features have no look-ahead,
    so the filter can be pushed down before feature computation.
    """
    cutoff_filter = F.lit(True) if cutoff_filter is None else cutoff_filter
    if (precomputed_df := workspace.stored_features()) is not None:
        return precomputed_df.filter(cutoff_filter)
    return compute_transaction_features(
        workspace, workspace.table("transactions").filter(cutoff_filter)
    )


def compute_transaction_features(
    workspace: Workspace, transactions: DataFrame
) -> DataFrame:
    """Compute behavioral features, treating ``transactions`` as the complete history."""
    return behavioral_features(
        transactions, workspace.table("accounts"), workspace.table("cities")
    )


def build_training_set(
    workspace: Workspace,
    train_share: float = TRAIN_SHARE,
    val_share: float = VAL_SHARE,
    *,
    train_only: bool = False,
) -> TrainingSet:
    """Build a training set from the historical features using a time-based split."""
    split = TimeSplit.fit(workspace.table("transactions"), train_share, val_share)
    return TrainingSet.build(
        get_history_features(workspace, split.holds("train") if train_only else None),
        split,
    )


def build_training_set_from(
    workspace: Workspace, transactions: DataFrame
) -> TrainingSet:
    """Build a training set from the given ``transactions`` using a time-based split."""
    return TrainingSet.build(
        compute_transaction_features(workspace, transactions),
        TimeSplit.fit(transactions),
    )


def train_inputs(workspace: Workspace, keep: Sequence[str] = ()) -> TrainInputs:
    """Build a baseline from the full train split, retaining the extra columns listed in ``keep``."""
    is_train = TimeSplit.fit(workspace.table("transactions")).holds("train")
    return TrainInputs.build(get_history_features(workspace, is_train), keep)


def sample_train_inputs(workspace: Workspace, size: int, seed: int) -> TrainInputs:
    """Build a baseline from a deterministic sample of the train split, with imputation values from the full split."""
    transactions = workspace.table("transactions")
    is_train = TimeSplit.fit(transactions).holds("train")
    return TrainInputs.sample(
        get_history_features(workspace, is_train),
        transactions.filter(is_train).count(),
        size,
        seed,
    )


def get_train_transactions(workspace: Workspace) -> DataFrame:
    """Return the raw transactions in the train split."""
    transactions = workspace.table("transactions")
    return transactions.filter(TimeSplit.fit(transactions).holds("train"))


def open_snapshot_table(spark: SparkSession, folder: str) -> BucketedTable:
    """Open a snapshot table whose upserts keep the most recent feature row per account."""
    return BucketedTable(spark, folder, "account_id", RECENCY_ORDER)


def build_snapshot_rows(
    workspace: Workspace, start: str = SNAPSHOT_START, end: str = SNAPSHOT_END
) -> DataFrame:
    """Return the latest feature row for each account in the range ``[start, end)``."""
    return latest_per_account(
        within(
            get_history_features(
                workspace, F.col("timestamp") < timestamp_literal(end)
            ),
            start,
            end,
        )
    )


def get_serving_snapshot(
    workspace: Workspace, snapshot_dir: str | None
) -> BucketedTable:
    """Open the snapshot in ``snapshot_dir``, defaulting to the workspace snapshot, which is backfilled if missing."""
    table = open_snapshot_table(
        workspace.spark, snapshot_dir or workspace.path("snapshot")
    )
    if snapshot_dir is None and not table.versions():
        table.replace(build_snapshot_rows(workspace))
    return table


def load_lake_records(workspace: Workspace, lake_dir: str | None) -> DataFrame:
    """Load lake records with ``line_order`` from ``lake_dir``, defaulting to the ``lake_records`` table."""
    if lake_dir is None:
        return workspace.table("lake_records").selectExpr(
            *LAKE_COLUMNS, "line_id as line_order"
        )
    return read_lake(workspace.spark, lake_dir).select(*LAKE_COLUMNS, "line_order")


def load_deduplicated_batch(workspace: Workspace, lake_dir: str | None) -> DataFrame:
    """Deduplicate lake records by transaction ID, keeping the last record and adding ``n_copies``."""
    records_df = load_lake_records(workspace, lake_dir)
    return deduplicate_keep_last(
        records_df, ["transaction_id"], ["dt", "line_order"]
    ).drop("line_order")


def load_clean_batch(workspace: Workspace, lake_dir: str | None) -> DataFrame:
    """Load the deduplicated lake records that pass all data quality checks."""
    return stage(
        quality.filter_valid(load_deduplicated_batch(workspace, lake_dir)).drop(
            "n_copies"
        )
    )


def compute_batch_features(workspace: Workspace, batch: DataFrame) -> DataFrame:
    """Compute features for ``batch`` incrementally on top of the transaction history."""
    return history.incremental_features(
        batch, *map(workspace.table, ("transactions", "accounts", "cities"))
    )


def compute_lake_features(workspace: Workspace, lake_dir: str | None) -> DataFrame:
    """Compute features for the clean lake batch incrementally on top of the transaction history."""
    return compute_batch_features(workspace, load_clean_batch(workspace, lake_dir))


def load_accepted_records(workspace: Workspace, *columns: str) -> DataFrame:
    """Load the valid stored messages, deduplicated, with their partition, offset and the given ``columns``."""
    decoded_df = messages.decode(workspace.table("txn_messages"))
    return stage(
        messages.deduplicate_messages(
            messages.get_valid_messages(decoded_df).select(
                *messages.MESSAGE_KEY, *columns
            )
        )
    )


def publish_replay_topic(
    workspace: Workspace, name: str, rows: DataFrame, order: Sequence[str] = ()
) -> str:
    """Publish ``rows`` to a replay topic and return its path. An existing topic is reused so reruns can resume."""
    topic_dir = workspace.path("replays", name)
    if not files.glob(workspace.spark, files.join(topic_dir, "log-*")):
        append_to_topic(rows, topic_dir, order)
    return topic_dir


def open_topic(
    workspace: Workspace, address: str, columns: Mapping[str, str], ordered: bool = True
) -> Topic:
    """Open a topic to consume. When reading from the latest offset, the start position is saved in the workspace."""
    bookmark_path = workspace.path(
        "bookmarks", f"{hashlib.md5(address.encode()).hexdigest()}.json"
    )
    return Topic(workspace.spark, address, columns, bookmark_path, ordered)


def open_table_topic(
    workspace: Workspace, table: str, address: str | None, order: Sequence[str] = ()
) -> Topic:
    """Open the topic at ``address`` with the schema of ``table``, defaulting to a replay of the stored table."""
    address = address or publish_replay_topic(
        workspace, table, workspace.table(table), order
    )
    return open_topic(workspace, address, TABLE_SCHEMAS[table], ordered=bool(order))


def open_message_topic(workspace: Workspace, address: str | None) -> Topic:
    """Open the transaction message topic in arrival order."""
    return open_table_topic(workspace, "txn_messages", address, messages.ARRIVAL_ORDER)


def create_stream_run(
    workspace: Workspace,
    name: str,
    every: str | None,
    idle_seconds: float | None = None,
) -> StreamRun:
    """Configure the checkpoint location, trigger interval and idle timeout of the named streaming query."""
    return StreamRun(
        workspace.spark, workspace.path("streams", name), every, idle_seconds
    )

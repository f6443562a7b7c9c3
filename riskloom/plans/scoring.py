"""Jobs that score historical transactions or prediction requests with registered models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import ModelError
from riskloom.models.bundle import Model
from riskloom.models.registry import ModelRegistry
from riskloom.models.scoring import predict, score_history, score_rows
from riskloom.operators import matrix, requests
from riskloom.operators.evaluation import PARITY_TOLERANCE
from riskloom.operators.matrix import TimeSplit
from riskloom.operators.snapshot import latest_per_account, within
from riskloom.plans import steps
from riskloom.schemas import FEATURES, to_ddl
from riskloom.sources import files
from riskloom.sources.scratch import stage
from riskloom.sources.tables import create_small_df
from riskloom.sources.workspace import Workspace
from riskloom.streaming import serving


def forest_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score and flag all historical transactions with the production forest."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.write(
        "forest_scores",
        _compute_history_scores(
            workspace, ModelRegistry(workspace).production_forest()
        ),
    )


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag all historical transactions with the latest logistic regression model."""
    workspace = Workspace(spark, data_dir)
    return _compute_history_scores(
        workspace, ModelRegistry(workspace).newest("logistic_regression")
    )


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every transaction with the latest isolation forest."""
    workspace = Workspace(spark, data_dir)
    return _compute_history_scores(
        workspace,
        ModelRegistry(workspace).newest("isolation_forest"),
        "mean_path",
        "anomaly",
    )


def sequence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with the latest LSTM, using its account's recent transaction sequence."""
    workspace = Workspace(spark, data_dir)
    return _compute_history_scores(workspace, ModelRegistry(workspace).newest("lstm"))


def export_serving_bundle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the production model to ``bundles/version-<n>`` after a reloaded copy passes a score parity check."""
    workspace = Workspace(spark, data_dir, out_dir)
    production_model = ModelRegistry(workspace).production_forest()
    bundle_path = workspace.path("bundles", f"version-{production_model.version}")
    validation_path = (
        bundle_path
        if files.exists(spark, bundle_path)
        else files.new_staging_path(workspace.path("bundles"))
    )
    if validation_path != bundle_path:
        production_model.save(spark, validation_path)

    train_df = steps.get_history_features(
        workspace, TimeSplit.fit(workspace.table("transactions")).holds("train")
    )
    parity_df = score_rows(
        Model.load(spark, validation_path),
        score_rows(production_model, train_df).withColumnRenamed("score", "expected"),
    )
    n_rows, max_abs_diff = parity_df.selectExpr(
        "count(*)", "coalesce(max(abs(score - expected)), 0d)"
    ).first()
    if not max_abs_diff <= PARITY_TOLERANCE:
        raise ModelError(
            f"the exported model's scores are off by up to {max_abs_diff}; nothing was published"
        )
    if validation_path != bundle_path:
        files.move(spark, validation_path, bundle_path)

    metadata = files.read_json(spark, files.join(bundle_path, "metadata.json"))
    metadata.update(
        n_trees=Model.load(spark, bundle_path).trees.count(),
        feature_columns=",".join(metadata["feature_columns"]),
        n_rows=n_rows,
        max_abs_diff=max_abs_diff,
    )
    schema = {
        "model_version": "bigint",
        "algorithm": "string",
        "run_id": "string",
        "threshold": "double",
        "fill_seconds": "double",
        "fill_km": "double",
        "n_trees": "bigint",
        "feature_columns": "string",
        "n_rows": "bigint",
        "max_abs_diff": "double",
    }
    return create_small_df(spark, [[metadata[name] for name in schema]], to_ddl(schema))


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every scoring request and list all of its invalid fields."""
    workspace = Workspace(spark, data_dir, out_dir)
    raw_requests = workspace.table("predict_requests")
    workspace.write("rejected_requests", requests.get_rejected_requests(raw_requests))
    return requests.validate(raw_requests).select(
        "request_id", "accepted", "failed_fields"
    )


def request_features(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Build each request's 29 model inputs from the snapshot, with cold-start defaults for unknown accounts."""
    workspace = Workspace(spark, data_dir)
    fill_values = ModelRegistry(workspace).production_forest().fills
    accepted_requests = requests.get_accepted_requests(
        workspace.table("predict_requests")
    )
    enriched_requests = requests.join_latest_features(
        accepted_requests, steps.get_serving_snapshot(workspace, snapshot_dir).read()
    )
    return matrix.build_model_matrix(
        requests.build_request_features(enriched_requests),
        fill_values,
        ["request_id", "cold_start"],
    )


def score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score all requests against the stored snapshot, using ``bundle_dir`` if set and the production model otherwise."""
    workspace = Workspace(spark, data_dir, out_dir)
    model = _load_serving_model(workspace, bundle_dir)
    raw_requests = workspace.table("predict_requests")
    workspace.write("rejected_requests", requests.get_rejected_requests(raw_requests))
    snapshot = steps.get_serving_snapshot(workspace, snapshot_dir).read(
        keys=raw_requests
    )
    return workspace.write("predictions", predict(model, raw_requests, snapshot))


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
    snapshot_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score a stream of requests against the latest snapshot without updating any feature state."""
    workspace = Workspace(spark, data_dir, out_dir)
    predictions = workspace.journal("streamed_predictions")
    serving.serve_predictions(
        steps.open_table_topic(workspace, "predict_requests", topic),
        steps.create_stream_run(workspace, "requests", every),
        _load_serving_model(workspace, bundle_dir),
        steps.get_serving_snapshot(workspace, snapshot_dir),
        predictions,
        workspace.journal("streamed_rejects"),
    )
    return predictions.read()


def features_as_of(
    spark: SparkSession, data_dir: str, ttl_days: int = requests.FEATURE_TTL_DAYS
) -> DataFrame:
    """Join each request to its account's point-in-time features as of the request time."""
    workspace = Workspace(spark, data_dir)
    enriched_requests = requests.join_features_as_of(
        workspace.table("predict_requests"), _materialize_features(workspace), ttl_days
    )
    return enriched_requests.selectExpr(
        "request_id",
        "request_time",
        "stored.transaction_id as matched_transaction_id",
        "stored.timestamp as feature_timestamp",
        *(f"stored.{name}" for name in FEATURES),
    )


def backtest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore requests with point-in-time features and flag decisions that differ from snapshot-based scoring."""
    workspace = Workspace(spark, data_dir)
    model = ModelRegistry(workspace).production_forest()
    features = _materialize_features(workspace)
    accepted_requests = requests.get_accepted_requests(
        workspace.table("predict_requests")
    )

    def score_with_prefix(
        enriched_requests: DataFrame, passthrough_cols: list[str], prefix: str
    ) -> DataFrame:
        result_cols = (
            F.col(name).alias(f"{prefix}_{name}")
            for name in ("score", "flagged", "cold_start")
        )
        return score_rows(
            model, requests.build_request_features(enriched_requests)
        ).select(*passthrough_cols, *result_cols)

    snapshot = stage(
        latest_per_account(within(features, steps.SNAPSHOT_START, steps.SNAPSHOT_END))
    )
    snapshot_scores = score_with_prefix(
        requests.join_latest_features(accepted_requests, snapshot),
        accepted_requests.columns,
        "snapshot",
    )
    return score_with_prefix(
        requests.join_features_as_of(snapshot_scores, features),
        snapshot_scores.columns,
        "as_of",
    ).selectExpr(
        "request_id",
        "snapshot_score",
        "as_of_score",
        "as_of_cold_start",
        "snapshot_flagged",
        "as_of_flagged",
        "snapshot_flagged != as_of_flagged as decision_changed",
    )


def _compute_history_scores(
    workspace: Workspace, model: Model | None, *details: str
) -> DataFrame:
    schema = {
        "transaction_id": "string",
        "model_version": "bigint",
        **dict.fromkeys((*details, "score"), "double"),
        "flagged": "boolean",
    }
    if model is None:
        return create_small_df(workspace.spark, [], to_ddl(schema))
    return score_history(model, steps.get_history_features(workspace)).select(*schema)


def _load_serving_model(workspace: Workspace, bundle_dir: str | None) -> Model:
    return (
        Model.load(workspace.spark, bundle_dir)
        if bundle_dir
        else ModelRegistry(workspace).production_forest()
    )


def _materialize_features(workspace: Workspace) -> DataFrame:
    return stage(
        steps.get_history_features(workspace).select(
            "transaction_id", "account_id", "timestamp", *FEATURES
        )
    )

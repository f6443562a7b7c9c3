"""Jobs that evaluate the production model under serving conditions and roll back a bad release."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import RegistryError
from riskloom.functions.times import timestamp_literal
from riskloom.models.bundle import Model
from riskloom.models.registry import ModelRegistry
from riskloom.models.scoring import score_rows
from riskloom.operators import evaluation, requests
from riskloom.operators.matrix import TimeSplit
from riskloom.plans import steps
from riskloom.schemas import to_ddl
from riskloom.sources import files
from riskloom.sources.scratch import releases_scratch, stage
from riskloom.sources.tables import create_small_df
from riskloom.sources.workspace import Workspace

TARGET_RECALL = 0.9

_FEATURE_SOURCES = ("offline", "served")
_MODEL_ROLES = ("withdrawn", "restored")
_RESCORED_SCHEMA = {
    "request_id": "bigint",
    "account_id": "string",
    "cold_start": "boolean",
    **{f"{role}_version": "bigint" for role in _MODEL_ROLES},
    **{f"{role}_score": "double" for role in _MODEL_ROLES},
    **{f"{role}_flagged": "boolean" for role in _MODEL_ROLES},
    "outcome": "string",
}


@releases_scratch
def served_model_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_recall: float = TARGET_RECALL,
    fpr_budget: float = evaluation.FPR_BUDGET,
) -> DataFrame:
    """Compare the production forest's offline and serving metrics to measure training-serving skew.

    Offline features include the test transaction being scored. Serving features lag by one transaction: they are the
    stored features of the account's previous one. Both sets of scores and decisions are written to ``served_quality_log``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    model = ModelRegistry(workspace).production_forest()
    split = TimeSplit.fit(workspace.table("transactions"))
    features = stage(
        steps.get_history_features(workspace).drop("device_id", "location")
    )
    request_cols = [
        "transaction_id",
        "account_id",
        "timestamp",
        "amount",
        "merchant_category",
        "y_true",
    ]
    test_df = split.label(features.filter(split.holds("test")))
    offline_scores = _score_with_role_prefix(
        "offline", model, test_df, [*request_cols, "account_txn_seq_num"]
    )
    serving_features = requests.build_request_features(
        requests.join_previous_features(offline_scores, features)
    )
    passthrough_cols = ["transaction_id", "y_true", "offline_score", "offline_flagged"]
    log_df = workspace.write(
        "served_quality_log",
        _score_with_role_prefix("served", model, serving_features, passthrough_cols),
    )

    stack_args = (
        f"'{source}', {source}_score, {source}_flagged and not {other}_flagged"
        for source, other in permutations(_FEATURE_SOURCES)
    )
    scores = log_df.selectExpr(
        "y_true",
        f"stack(2, {', '.join(stack_args)}) as (feature_source, score, is_alone)",
    )
    group_cols = ["feature_source"]
    exclusive_tp_counts = scores.groupBy(group_cols).agg(
        F.expr("count_if(is_alone and y_true = 1) as n_caught_only")
    )
    metric_cols = [
        "n_rows",
        "n_fraud",
        "tp",
        "fp",
        "precision",
        "recall",
        "f1",
        "fpr",
        "auc_pr",
        "n_caught_only",
    ]
    return (
        create_small_df(
            spark,
            [(name, model.version) for name in _FEATURE_SOURCES],
            "feature_source string, model_version long",
        )
        .join(
            evaluation.threshold_metrics(
                scores.withColumn("threshold", F.lit(model.threshold)), group_cols
            ),
            group_cols,
            "left",
        )
        .join(evaluation.average_precision(scores, group_cols), group_cols, "left")
        .join(exclusive_tp_counts, group_cols, "left")
        .select(*group_cols, "model_version", *metric_cols)
        .fillna(0)
        .withColumn(
            "meets_target",
            (F.col("recall") >= target_recall) & (F.col("fpr") <= fpr_budget),
        )
    )


@releases_scratch
def roll_back_and_rescore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: int | None = None,
    reason: str = "rollback",
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Restore an archived model and rescore the requests served by the withdrawn model since its promotion.

    ``version`` has the same meaning as in ``roll_back``. The restored model is exported to ``bundles/version-<n>``, and
    'newly_flagged' or 'cleared' requests are written to ``changed_decisions``. While the rollback is in effect, a rerun
    with the same version and reason only repeats the rescoring. An LSTM cannot score single requests, so a rollback
    involving one raises ``RegistryError`` without changing anything.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    registry = ModelRegistry(workspace)
    rollback = _roll_back_idempotently(workspace, version, reason)
    models = {
        role: registry.model(rollback[role])
        for role in _MODEL_ROLES
        if role in rollback
    }
    if models:
        _export_bundle(workspace, models["restored"])
    if "withdrawn" not in models:
        return create_small_df(spark, [], to_ddl(_RESCORED_SCHEMA))

    served_requests = requests.get_accepted_requests(
        workspace.table("predict_requests")
    )
    served_requests = served_requests.filter(
        F.col("received_at") >= timestamp_literal(rollback["since"])
    )
    snapshot = steps.get_serving_snapshot(workspace, snapshot_dir).read(
        keys=served_requests
    )
    df = requests.build_request_features(
        requests.join_latest_features(served_requests, snapshot)
    )
    for role, model in models.items():
        df = _score_with_role_prefix(role, model, df, df.columns)
    outcome_sql = "if(restored_flagged = withdrawn_flagged, 'unchanged', if(restored_flagged, 'newly_flagged', 'cleared'))"
    rescored = workspace.write(
        "rescored_requests",
        df.withColumn("outcome", F.expr(outcome_sql)).select(*_RESCORED_SCHEMA),
    )
    workspace.write("changed_decisions", rescored.filter("outcome != 'unchanged'"))
    return rescored


def _roll_back_idempotently(
    workspace: Workspace, version: int | None, reason: str
) -> dict:
    """Apply a rollback at most once and return its ``restored`` and ``withdrawn`` versions, where they exist.

    ``since`` is the withdrawn version's promotion time. The result is persisted before the audit trail is updated,
    because afterwards the default rollback target would be the withdrawn version.
    """
    spark = workspace.spark
    registry = ModelRegistry(workspace)
    state_path = workspace.path("reports", "last_rollback.json")
    last_rollback = (
        files.read_json(spark, state_path) if files.exists(spark, state_path) else {}
    )
    if (
        last_rollback.get("asked") == [version, reason]
        and registry.recorded(last_rollback["decision"]) is not None
    ):
        if registry.production().version == last_rollback["restored"]:
            return last_rollback
    decision_id, transitions = registry.plan_rollback(version, reason)
    if not transitions:
        return {}
    if lstm_versions := [
        transition.model.version
        for transition in transitions
        if transition.model.algorithm == "lstm"
    ]:
        raise RegistryError(
            f"version {lstm_versions[0]} is an LSTM, which cannot score single requests"
        )
    rollback = {
        "asked": [version, reason],
        "decision": decision_id,
        "restored": transitions[0].model.version,
    }
    for withdrawn in transitions[1:]:
        events = registry.table("registry_events").filter(
            F.col("model_version") == withdrawn.model.version
        )
        (promoted_at,) = events.agg(F.max_by("logged_at", "event_seq")).first()
        rollback |= {
            "withdrawn": withdrawn.model.version,
            "since": promoted_at.isoformat(),
        }
    files.write_json(spark, state_path, rollback)
    registry.record(decision_id, transitions)
    return rollback


def _export_bundle(workspace: Workspace, model: Model) -> None:
    bundle_path = workspace.path("bundles", f"version-{model.version}")
    staging_path = files.new_staging_path(workspace.path("bundles"))
    if not files.exists(workspace.spark, bundle_path):
        model.save(workspace.spark, staging_path)
        files.move(workspace.spark, staging_path, bundle_path)


def _score_with_role_prefix(
    role: str, model: Model, features: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    cols_by_suffix = {
        "version": "model_version",
        "score": "score",
        "flagged": "flagged",
    }
    return score_rows(model, features).select(
        *passthrough_cols,
        *(
            F.col(name).alias(f"{role}_{suffix}")
            for suffix, name in cols_by_suffix.items()
        ),
    )

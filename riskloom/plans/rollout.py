"""Jobs that promote and roll back models and report the registry state."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError, RegistryError
from riskloom.models.bundle import Model
from riskloom.models.registry import ModelRegistry
from riskloom.operators import rollout
from riskloom.operators.frames import union_all
from riskloom.operators.matrix import TimeSplit
from riskloom.plans.trials import Trials, offline_gate
from riskloom.schemas import TABLE_SCHEMAS, to_ddl
from riskloom.sources.scratch import releases_scratch
from riskloom.sources.tables import create_small_df
from riskloom.sources.workspace import Workspace

# By default, the shadow and canary comparisons evaluate the latest version of each of these algorithms.
CANDIDATE_ALGORITHMS = ("logistic_regression", "random_forest")


def compare_model_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the latest run of each algorithm and flag the best by AUC-PR and by recall."""
    workspace = Workspace(spark, data_dir, out_dir)
    runs = ModelRegistry(workspace).table("model_runs")
    if runs.isEmpty():
        raise MissingInputError("no training runs are logged")
    return workspace.write("model_comparison", rollout.get_latest_runs(runs))


def registry_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive each version's stage from the audit trail, and flag a conflict if multiple versions are in production."""
    registry = ModelRegistry(Workspace(spark, data_dir, out_dir))
    return rollout.get_registry_state(
        registry.table("model_versions"), registry.table("registry_events")
    )


def staging_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Determine which staging versions qualify for shadow from their logged AUC-PR, without scoring any data."""
    registry = ModelRegistry(Workspace(spark, data_dir, out_dir))
    return offline_gate(
        registry,
        registry.stages().filter("stage = 'staging'"),
        registry.in_production(),
    )


def canary_slice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the canary and production slices of the test traffic."""
    transactions = Workspace(spark, data_dir).table("transactions")
    return rollout.summarize_slices(
        transactions.filter(TimeSplit.fit(transactions).holds("test"))
    )


@releases_scratch
def shadow_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    algorithms: Sequence[str] = CANDIDATE_ALGORITHMS,
) -> DataFrame:
    """Score the same replayed traffic with the candidates and production, and decide which qualify for canary."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _apply_gate(
        workspace, algorithms, Trials(workspace).shadow, "shadow_decisions"
    )


def shadow_all_algorithms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the shadow comparison for the latest version of all four algorithms, including the LSTM."""
    return shadow_comparison(spark, data_dir, out_dir, rollout.ALGORITHMS)


@releases_scratch
def canary_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    algorithms: Sequence[str] = CANDIDATE_ALGORITHMS,
) -> DataFrame:
    """Route 10% of accounts to a candidate and the rest to production, and decide whether it qualifies for promotion."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _apply_gate(
        workspace, algorithms, Trials(workspace).canary, "canary_decisions"
    )


@releases_scratch
def staged_rollout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: int | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Run ``version`` through the offline, shadow and canary gates and record every stage transition.

    ``version`` defaults to the latest random forest. The cheap offline gate runs first, and scoring stops at the first
    failed gate. Reruns do not record duplicate events. If ``bundle_dir`` is set, the model that a training job saved
    there is registered first and used as the candidate.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    registry = ModelRegistry(workspace)
    production = registry.production()
    if bundle_dir:
        candidate = registry.add(Model.load(spark, bundle_dir))
    else:
        candidate = (
            registry.newest("random_forest")
            if version is None
            else registry.model(version)
        )
    if candidate is None or candidate.version == production.version:
        return _steps(spark, None).drop("algorithm")

    # Include the production version's last event in the ID to distinguish a new attempt after a rollback from a rerun.
    decision_id = f"rollout-{candidate.version}-after-event-{registry.last_events()[production.version]}"
    transitions = Trials(workspace).challenge(candidate, production)
    decision_id = f"{decision_id}-from-{transitions[-1].from_stage}"
    registry.record(decision_id, transitions)
    return _steps(spark, registry.recorded(decision_id)).drop("algorithm")


def roll_back(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: int | None = None,
    reason: str = "rollback",
) -> DataFrame:
    """Restore an archived ``version`` to production and archive the current production version.

    Defaults to the most recently archived version, and is a no-op if there is none.
    """
    registry = ModelRegistry(Workspace(spark, data_dir, out_dir))
    decision_id, transitions = registry.plan_rollback(version, reason)
    if not transitions:
        return _steps(spark, None)
    registry.record(decision_id, transitions)
    return _steps(spark, registry.recorded(decision_id))


def _apply_gate(
    workspace: Workspace,
    algorithms: Sequence[str],
    gate: Callable[[Model, Model], DataFrame],
    table: str,
) -> DataFrame:
    """Evaluate each algorithm's latest version with ``gate`` and append the decisions and metrics to ``table``."""
    registry = ModelRegistry(workspace)
    production = registry.production()
    candidates = [model for model in map(registry.newest, algorithms) if model]
    if not candidates:
        raise RegistryError(f"no version of {' or '.join(algorithms)} is registered")
    decisions = union_all(gate(candidate, production) for candidate in candidates)
    return workspace.journal(table).append(uuid.uuid4().hex, decisions)


def _steps(spark: SparkSession, events: DataFrame | None) -> DataFrame:
    """Return a decision's events in recorded order, numbered from 1. There are few enough to collect to the driver."""
    sorted_events = (
        sorted(events.collect(), key=lambda event: event.event_seq)
        if events is not None
        else []
    )
    event_cols = ("action", "model_version", "algorithm", "from_stage", "to_stage")
    schema = {name: TABLE_SCHEMAS["registry_events"][name] for name in event_cols}
    rows = [
        (step, *(row[name] for name in event_cols), row.approved == "True")
        for step, row in enumerate(sorted_events, 1)
    ]
    return create_small_df(spark, rows, f"step int, {to_ddl(schema)}, approved boolean")

"""The model registry: training runs, model versions, trees and the audit log of stage transitions.

Each of the four tables is the union of the input table of the same name and the rows that jobs have appended
in the output folder. A version registered by one job is therefore visible to the next, and inputs are never modified.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import RegistryError
from riskloom.functions.times import utc_now
from riskloom.models.bundle import TREE_ALGORITHMS, TREE_COLUMNS, Model
from riskloom.operators.rollout import get_version_stages
from riskloom.schemas import TABLE_SCHEMAS, to_ddl
from riskloom.sources import files
from riskloom.sources.keyed import AppendOnlyTable
from riskloom.sources.tables import create_small_df
from riskloom.sources.workspace import Workspace

# Each new version gets its own range of tree IDs.
TREE_IDS_PER_VERSION = 1_000_000


@dataclass(frozen=True)
class StageTransition:
    """A change to a model version's stage, with its reason and supporting metrics."""

    action: str
    model: Model
    from_stage: str
    to_stage: str
    reason: str
    figures: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def at_gate(
        cls,
        model: Model,
        from_stage: str,
        to_stage: str,
        gate_result: Mapping[str, Any],
    ) -> StageTransition:
        """Create a promotion or a rejection, depending on the quality gate's ``passed`` flag."""
        if gate_result["passed"]:
            return cls(
                "promote",
                model,
                from_stage,
                to_stage,
                f"passed the gate into {to_stage}",
                gate_result,
            )
        return cls(
            "reject",
            model,
            from_stage,
            "rejected",
            f"failed the gate into {to_stage}",
            gate_result,
        )

    @property
    def approved(self) -> bool:
        """True unless the transition is a rejection."""
        return self.action != "reject"


class ModelRegistry:
    """Looks up models and records their lifecycle events. With ``starts_empty``, the input tables are ignored."""

    def __init__(self, workspace: Workspace, starts_empty: bool = False):
        self._workspace = workspace
        self._origin = workspace.path("registry", "origin.json")
        if starts_empty and self._has_inputs():
            if any(
                self._journal(name).entries()
                for name in ("model_versions", "registry_events")
            ):
                raise RegistryError(
                    f"{workspace.out_dir} already adds to the registry in the input tables"
                )
            files.write_json(workspace.spark, self._origin, {"starts_empty": True})

    def table(self, name: str) -> DataFrame:
        """Return a registry table, including all appended rows."""
        spark = self._workspace.spark
        journal = self._journal(name)
        base_df = (
            self._workspace.table(name)
            if self._has_inputs()
            else create_small_df(spark, [], to_ddl(TABLE_SCHEMAS[name]))
        )
        return (
            base_df.unionByName(journal.read().select(*base_df.columns))
            if journal.entries()
            else base_df
        )

    def stages(self) -> DataFrame:
        """Return the current stage of each version."""
        return get_version_stages(
            self.table("model_versions"), self.table("registry_events")
        )

    def model(self, version: int) -> Model:
        """Return the model registered under ``version``."""
        model = self._newest_where(F.col("model_version") == version)
        if model is None:
            raise RegistryError(f"version {version} is not registered")
        return model

    def newest(self, algorithm: str) -> Model | None:
        """Return the latest model version for an algorithm, or None if there is none."""
        return self._newest_where(F.col("algorithm") == algorithm)

    def of_run(self, run_id: str) -> Model | None:
        """Return the latest model version produced by a run, or None if there is none."""
        return self._newest_where(F.col("run_id") == run_id)

    def in_production(self) -> Model | None:
        """Return the production model, or None if there is none. Raises if there are several."""
        versions = [
            row.model_version
            for row in self.stages().filter("stage = 'production'").collect()
        ]
        if len(versions) > 1:
            raise RegistryError(
                f"several versions are in production: {sorted(versions)}"
            )
        return self.model(versions[0]) if versions else None

    def production(self) -> Model:
        """Return the production model. Raises if there is none."""
        model = self.in_production()
        if model is None:
            raise RegistryError("no model is in production")
        return model

    def production_forest(self) -> Model:
        """Return the production model. Raises if there is none or it is not a random forest."""
        model = self.production()
        if model.algorithm != "random_forest":
            raise RegistryError(
                f"version {model.version} is in production, but is no random forest"
            )
        return model

    def logged_auc_pr(self, model: Model) -> float | None:
        """Return the AUC-PR logged by the model's training run, if any."""
        run = (
            self.table("model_runs")
            .filter(F.col("run_id") == model.run_id)
            .select("metrics.auc_pr")
            .first()
        )
        return run.auc_pr if run else None

    def production_figures(
        self, production_model: Model | None
    ) -> tuple[int | None, float | None]:
        """Return the baseline version and AUC-PR that a candidate is compared against."""
        return (
            (production_model.version, self.logged_auc_pr(production_model))
            if production_model
            else (None, None)
        )

    def last_events(self) -> dict[int, int]:
        """Return the latest ``event_seq`` for each version that has events."""
        return dict(
            self.table("registry_events")
            .groupBy("model_version")
            .agg(F.max("event_seq"))
            .collect()
        )

    def plan_rollback(
        self, version: int | None, reason: str
    ) -> tuple[str, list[StageTransition]]:
        """Return the decision ID and transitions that restore an archived version, by default the last one archived."""
        archived_versions = [
            row.model_version
            for row in self.stages().filter("stage = 'archived'").collect()
        ]
        if version is None and not archived_versions:
            return "", []
        last_events = self.last_events()
        version = (
            max(archived_versions, key=last_events.get) if version is None else version
        )
        if version not in archived_versions:
            raise RegistryError(
                f"version {version} is not archived, so it cannot be rolled back to"
            )
        transitions = [
            StageTransition(
                "rollback", self.model(version), "archived", "production", reason
            )
        ]
        if production_model := self.in_production():
            transitions.append(
                StageTransition(
                    "rollback", production_model, "production", "archived", reason
                )
            )
        return f"rollback-{version}-after-event-{last_events[version]}", transitions

    def recorded(self, decision_id: str) -> DataFrame | None:
        """Return the events of a decision, or None if it has not been recorded."""
        events = self._journal("registry_events")
        return events.read([decision_id]) if events.has(decision_id) else None

    def next_version(self) -> int:
        """Return the next available version number."""
        return (
            self.table("model_versions").agg(F.max("model_version")).first()[0] or 0
        ) + 1

    def log_run(
        self,
        run_id: str,
        name: str,
        started_at: datetime,
        imbalance_strategy: str,
        metrics: Mapping[str, float],
        details: Mapping[str, Any],
    ) -> None:
        """Record a finished training run idempotently. ``details`` is stored as JSON."""
        run = (
            run_id,
            name,
            started_at,
            "FINISHED",
            imbalance_strategy,
            dict(metrics),
            json.dumps(details),
        )
        self._append("model_runs", run_id, [run], details="string")

    def add(self, model: Model) -> Model:
        """Register a trained model under the next version and return it. If its run already has a version, return that."""
        if (existing := self.of_run(model.run_id)) is not None:
            return existing
        version = self.next_version()
        self.register(replace(model, version=version))
        return self.model(version)

    def register(self, model: Model) -> None:
        """Idempotently register a model that already has a version number. It starts in staging.

        Trees are written first, so that a failure between the two writes never leaves a version that cannot score.
        """
        if self._journal("model_versions").has(model.version):
            return
        if model.trees is not None:
            trees = model.trees.withColumns(
                {
                    "model_version": F.lit(model.version).cast("bigint"),
                    "tree_id": F.col("tree_id") + model.version * TREE_IDS_PER_VERSION,
                }
            )
            self._journal("model_trees").redo(model.version, trees)
        record = {**model.to_record(), "registered_at": utc_now()}
        row = [
            record[name]
            for name in (*TABLE_SCHEMAS["model_versions"], "sequence_length")
        ]
        self._append("model_versions", model.version, [row], sequence_length="int")

    def record(self, decision_id: str, transitions: Sequence[StageTransition]) -> None:
        """Append a decision's stage transitions to the audit log, atomically and idempotently."""
        last_seq = self.table("registry_events").agg(F.max("event_seq")).first()[0] or 0
        events = [
            (
                last_seq + offset,
                utc_now(),
                transition.action,
                transition.model.version,
                transition.model.algorithm,
                transition.from_stage,
                transition.to_stage,
                str(transition.approved),
                transition.reason,
                json.dumps(transition.figures),
            )
            for offset, transition in enumerate(transitions, start=1)
        ]
        self._append("registry_events", decision_id, events, figures="string")

    def _newest_where(self, condition: Column) -> Model | None:
        row = (
            self.table("model_versions")
            .filter(condition)
            .orderBy(F.desc("model_version"))
            .first()
        )
        if row is None:
            return None
        trees = None
        if row.algorithm in TREE_ALGORITHMS:
            trees = (
                self.table("model_trees")
                .filter(F.col("model_version") == row.model_version)
                .select(*TREE_COLUMNS)
            )
        journal = self._journal("model_versions")
        if row.algorithm == "lstm" and journal.has(row.model_version):
            row = journal.read([row.model_version]).first()
        return Model.from_record(row.asDict(), trees)

    def _has_inputs(self) -> bool:
        return not files.exists(self._workspace.spark, self._origin)

    def _journal(self, name: str) -> AppendOnlyTable:
        return self._workspace.journal(f"registry/{name}")

    def _append(
        self,
        name: str,
        entry_key: str | int,
        rows: Sequence[Sequence],
        **extra_columns: str,
    ) -> None:
        schema = to_ddl({**TABLE_SCHEMAS[name], **extra_columns})
        self._journal(name).append(
            entry_key, create_small_df(self._workspace.spark, rows, schema).coalesce(1)
        )

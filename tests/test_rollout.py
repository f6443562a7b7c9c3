"""Tests for rollout gates, the registry audit trail and model publishing."""

from dataclasses import replace
from pathlib import Path

import pytest

from riskloom.errors import RegistryError
from riskloom.models.registry import ModelRegistry
from riskloom.operators import rollout
from riskloom.plans import prepare_sql, scoring
from riskloom.plans import rollout as jobs
from riskloom.sources.keyed import AppendOnlyTable
from riskloom.sources.tables import create_small_df
from riskloom.sources.workspace import Workspace
from tests import brute_force
from tests.compare import assert_rows_match, run_sql
from tests.rows import collect_dicts, read_table_rows


def in_production(spark, data_dir, out_dir):
    state = jobs.registry_state(spark, data_dir, out_dir)
    return [row.model_version for row in state.where("stage = 'production'").collect()]


def read_registry_rows(spark, out_dir, table):
    return collect_dicts(AppendOnlyTable(spark, f"{out_dir}/registry/{table}").read())


@pytest.mark.parametrize(
    ("version", "auc_pr", "expected"),
    [
        (7, 0.5, [(0.9, True), (0.8, False), (None, False)]),
        (7, 0.0, [(0, False), (0, False), (None, False)]),
        (7, None, [(None, False)] * 3),
        (None, None, [(None, True)] * 3),
    ],
)
def test_staging_gate(spark, version, auc_pr, expected):
    candidates = create_small_df(
        spark, [[0.45], [0.4], [None]], "candidate_auc_pr double"
    )
    assert (
        rollout.staging_gate(candidates, version, auc_pr)
        .select("ratio", "passed")
        .collect()
        == expected
    )


@pytest.mark.parametrize(
    ("n_fraud", "caught", "false_alarms", "expected"),
    [
        (20, 16, 25, (True, True, True, True)),
        (19, 16, 26, (False, False, True, False)),
        (20, 15, 0, (True, True, False, False)),
    ],
)
def test_canary_gate(spark, n_fraud, caught, false_alarms, expected):
    log = [("canary", 1, i < caught) for i in range(n_fraud)]
    log += [("canary", 0, i < false_alarms) for i in range(1000)]
    log += [("production", 1, i < 81) for i in range(100)]
    decision = rollout.canary_gate(
        create_small_df(spark, log, "slice string, y_true int, flagged boolean")
    )
    assert (
        decision.select("sample_ok", "fpr_ok", "recall_ok", "passed").first()
        == expected
    )


def test_scoring_requires_exactly_one_production_model(spark, sample_dir, tables):
    with pytest.raises(RegistryError, match="no model"):
        jobs.shadow_comparison(spark, tables(registry_events=[]))
    events = [
        event | {"to_stage": "production"}
        for event in read_table_rows(sample_dir, "registry_events")
    ]
    with pytest.raises(RegistryError, match="several"):
        jobs.staging_gate(spark, tables(registry_events=events))


def test_failed_staging_gate_skips_scoring_and_is_recorded_once(
    spark, sample_dir, tables, out_dir
):
    data_dir = tables(model_runs=[])
    for _ in range(2):
        transitions = jobs.staged_rollout(spark, data_dir, out_dir)
        assert transitions.collect() == [
            (1, "reject", 12, "staging", "rejected", False)
        ]
    assert len(read_registry_rows(spark, out_dir, "registry_events")) == 1
    assert [path.name for path in Path(out_dir).iterdir()] == ["registry"]


@pytest.fixture
def lenient_trials(monkeypatch):
    for name, value in {
        "SHADOW_MAX_FPR": 1,
        "CANARY_MAX_FPR": 1,
        "CANARY_MIN_FRAUD": 0,
        "MAX_RECALL_LOSS": 1,
    }.items():
        monkeypatch.setattr(rollout, name, value)


def test_promotion_and_rollback_keep_one_version_in_production(
    spark, sample_dir, out_dir, lenient_trials
):
    assert [
        row[1:5] for row in jobs.staged_rollout(spark, sample_dir, out_dir).collect()
    ] == [
        ("promote", 12, "staging", "shadow"),
        ("promote", 12, "shadow", "canary"),
        ("promote", 12, "canary", "production"),
        ("archive", 7, "production", "archived"),
    ]
    assert in_production(spark, sample_dir, out_dir) == [12]
    assert jobs.staged_rollout(spark, sample_dir, out_dir).isEmpty()

    with pytest.raises(RegistryError, match="not archived"):
        jobs.roll_back(spark, sample_dir, out_dir, version=11, reason="never served")
    jobs.roll_back(
        spark, sample_dir, out_dir, version=7, reason="too many false alarms"
    )
    assert in_production(spark, sample_dir, out_dir) == [7]
    assert (
        len(
            {
                event["event_seq"]
                for event in read_registry_rows(spark, out_dir, "registry_events")
            }
        )
        == 6
    )

    assert jobs.staged_rollout(spark, sample_dir, out_dir).count() == 4
    assert in_production(spark, sample_dir, out_dir) == [12]


def test_rolling_back_twice_restores_every_stage(spark, sample_dir, tables, out_dir):
    def get_stages():
        return dict(
            jobs.registry_state(spark, sample_dir, out_dir)
            .select("model_version", "stage")
            .collect()
        )

    initial_stages = get_stages()
    events = sorted(
        read_table_rows(sample_dir, "registry_events"), key=lambda row: row["event_seq"]
    )
    target = [
        event
        for event in events
        if initial_stages[event["model_version"]] == "archived"
    ][-1]
    assert jobs.roll_back(spark, sample_dir, out_dir).collect() == [
        (
            1,
            "rollback",
            target["model_version"],
            target["algorithm"],
            "archived",
            "production",
            True,
        ),
        (2, "rollback", 7, "random_forest", "production", "archived", True),
    ]
    jobs.roll_back(spark, sample_dir, out_dir)
    assert get_stages() == initial_stages
    assert jobs.roll_back(spark, tables(registry_events=[])).isEmpty()


def test_shadow_evaluation_supports_every_algorithm(spark, sample_dir, out_dir):
    decisions = {
        row["algorithm"]: row
        for row in collect_dicts(jobs.shadow_all_algorithms(spark, sample_dir, out_dir))
    }
    assert set(decisions) == set(rollout.ALGORITHMS)
    test_pdf = run_sql(
        sample_dir, f"FROM ({prepare_sql.LABELLED_TRANSACTIONS}) WHERE split = 'test'"
    ).to_pandas()
    for algorithm, job in (
        ("lstm", scoring.sequence_scores),
        ("isolation_forest", scoring.isolation_scores),
    ):
        scores = test_pdf.merge(job(spark, sample_dir).toPandas())
        expected = {
            "n_rows": len(test_pdf),
            "candidate_recall": scores.flagged[scores.is_fraud].mean(),
            "candidate_fpr": scores.flagged[~scores.is_fraud].mean(),
            "candidate_auc_pr": brute_force.average_precision(
                scores.y_true, scores.score
            ),
        }
        assert_rows_match([decisions[algorithm]], [expected])


def test_version_is_not_published_when_tree_write_fails(spark, sample_dir, out_dir):
    registry = ModelRegistry(Workspace(spark, sample_dir, out_dir))
    forest = replace(registry.model(7), run_id="new")
    with pytest.raises(Exception, match="stopped"):
        registry.add(
            replace(
                forest,
                trees=forest.trees.where(
                    "if(tree_id >= 0, raise_error('stopped'), true)"
                ),
            )
        )
    assert registry.newest("random_forest").version == 12
    assert registry.add(forest).trees.count() == forest.trees.count()

"""Tests for idempotent rollback, rescoring preconditions and per-transaction serving quality logs."""

from pathlib import Path

import pytest

from riskloom.errors import RegistryError
from riskloom.models.bundle import Model
from riskloom.models.registry import ModelRegistry
from riskloom.plans import release, release_sql
from riskloom.sources.keyed import AppendOnlyTable
from riskloom.sources.workspace import Workspace
from tests.compare import assert_rows_match, assert_tables_equal, run_sql
from tests.rows import START, collect_dicts, read_table_rows, make_transaction


def with_archived_version(tables, sample_dir, algorithm):
    """Create tables in which the algorithm's latest version is the most recently archived model."""
    versions = [
        row
        for row in read_table_rows(sample_dir, "model_versions")
        if row["algorithm"] == algorithm
    ]
    events = read_table_rows(sample_dir, "registry_events")
    archive_event = {
        "event_seq": 10**6,
        "model_version": max(row["model_version"] for row in versions),
        "to_stage": "archived",
    }
    return tables(registry_events=[*events, events[0] | archive_event])


def test_retry_after_failure_rolls_back_only_once(spark, tables, sample_dir, out_dir):
    data_dir = with_archived_version(tables, sample_dir, "isolation_forest")
    blocking_file = Path(out_dir, "snapshot")
    blocking_file.parent.mkdir()
    blocking_file.touch()
    with pytest.raises(Exception, match="snapshot"):
        release.roll_back_and_rescore(spark, data_dir, out_dir, reason="false alarms")
    blocking_file.unlink()
    rescored = release.roll_back_and_rescore(
        spark, data_dir, out_dir, reason="false alarms"
    )
    assert_tables_equal(rescored, run_sql(data_dir, release_sql.RESCORED_REQUESTS))

    restored = ModelRegistry(Workspace(spark, data_dir, out_dir)).production()
    assert restored.version == rescored.first().restored_version
    assert (
        Model.load(spark, f"{out_dir}/bundles/version-{restored.version}").threshold
        == restored.threshold
    )
    assert_rows_match(
        AppendOnlyTable(spark, f"{out_dir}/registry/registry_events").read(),
        [{"reason": "false alarms"}] * 2,
    )
    assert_tables_equal(
        spark.read.parquet(f"{out_dir}/changed_decisions"),
        rescored.filter("outcome != 'unchanged'"),
    )


def test_rollback_to_lstm_is_rejected(spark, tables, sample_dir, out_dir):
    with pytest.raises(RegistryError, match="LSTM"):
        release.roll_back_and_rescore(
            spark, with_archived_version(tables, sample_dir, "lstm"), out_dir
        )
    assert not Path(out_dir).exists()


def test_empty_event_log_skips_rollback_and_fails_quality_job(spark, tables, out_dir):
    data_dir = tables(registry_events=[])
    assert (
        release.roll_back_and_rescore(spark, data_dir, out_dir).isEmpty()
        and not Path(out_dir).exists()
    )
    with pytest.raises(RegistryError, match="no model is in production"):
        release.served_model_quality(spark, data_dir)


def test_served_quality_reports_both_feature_sources_for_empty_test_split(
    spark, tables, out_dir
):
    rows = collect_dicts(
        release.served_model_quality(
            spark, tables(transactions=[make_transaction(1, START)]), out_dir
        )
    )
    assert_rows_match(
        rows,
        [
            {"feature_source": name, "n_rows": 0, "meets_target": False}
            for name in ("offline", "served")
        ],
    )
    assert spark.read.parquet(f"{out_dir}/served_quality_log").isEmpty()

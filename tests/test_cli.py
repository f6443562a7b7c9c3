"""Tests for the command-line interface."""

import pytest

from riskloom import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_job_parameters_become_typed_options():
    options = cli.build_parser().parse_args(
        "tune_random_forest data --max-depths 4 8 --fpr-budget 0.01".split()
    )
    assert (
        options.max_depths,
        options.fpr_budget,
        options.n_trees,
        options.out_dir,
    ) == ([4, 8], 0.01, 20, None)

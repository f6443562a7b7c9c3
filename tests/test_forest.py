"""Random forest training produces the same trees as a single-task search, regardless of how work is distributed."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.models import forest
from riskloom.models.training_set import TrainingSet
from riskloom.plans import steps
from riskloom.sources.workspace import Workspace
from tests.compare import assert_tables_equal
from tests.rows import collect_dicts


@pytest.fixture(scope="module")
def data(spark, larger_sample_dir):
    return steps.build_training_set(Workspace(spark, larger_sample_dir))


def test_trees_are_independent_of_subtree_row_limit_and_tree_grouping(
    data, monkeypatch
):
    single_task_trees = forest.fit(data, n_trees=3, max_depth=5).trees
    for name, limit in {
        "BRANCH_ROWS": 1_500,
        "GROVE_ROWS": 1,
        "MIN_GROVE_TREES": 2,
        "_NODES_PER_CHOICE": 2,
    }.items():
        monkeypatch.setattr(forest, name, limit)
    repartitioned_data = TrainingSet(
        data.features.repartition(3), data.split, data.fills
    )
    assert_tables_equal(
        forest.fit(repartitioned_data, n_trees=3, max_depth=5).trees,
        single_task_trees,
        tolerance=0,
    )


def test_every_tree_is_single_leaf_without_fraud_labels(data):
    no_fraud_data = TrainingSet(
        data.split.label(data.features.withColumn("is_fraud", F.lit(False))),
        data.split,
        data.fills,
    )
    trees = collect_dicts(forest.fit(no_fraud_data, n_trees=2).trees)
    assert [(tree["input_index"], tree["leaf_value"]) for tree in trees] == [
        ([-1], [0])
    ] * 2


def test_top_levels_of_all_trees_are_trained_in_shared_passes(data, monkeypatch):
    for name, limit in {
        "BRANCH_ROWS": 1_500,
        "GROVE_ROWS": 1,
        "MIN_GROVE_TREES": 1,
    }.items():
        monkeypatch.setattr(forest, name, limit)
    calls = []
    original_add_level = forest._TreeGroup._add_level
    monkeypatch.setattr(
        forest._TreeGroup,
        "_add_level",
        lambda *args: calls.append(1) or original_add_level(*args),
    )
    assert forest.fit(data, n_trees=2, max_depth=2).trees.count() == 2
    assert len(calls) == 2

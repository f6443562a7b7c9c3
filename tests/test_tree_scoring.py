"""Tests that rank-encoded tree traversal matches traversal on raw feature values."""

import math
import pickle

import numpy as np
from pyspark.sql import functions as F

from riskloom.models import trees
from riskloom.sources.tables import create_small_df
from tests.rows import make_df

EDGE_VALUES = [
    -math.inf,
    -1.5,
    -0.0,
    0.0,
    2.0,
    math.nextafter(2.0, 3),
    math.inf,
    math.nan,
]


def test_compact_forest_matches_reference_traversal_on_ties_and_missing_values(spark):
    rng, n_splits = np.random.default_rng(1), 255
    leaves = [-1] * (n_splits + 1)
    forest = [
        {
            "tree_id": tree_id,
            "input_index": rng.choice([0, 2, 3], n_splits).tolist() + leaves,
            "split_at": rng.choice(EDGE_VALUES, 2 * n_splits + 1).tolist(),
            "left_child": [*range(2, 2 * n_splits + 1, 2), *leaves],
            "right_child": [*range(1, 2 * n_splits, 2), *leaves],
            "leaf_value": rng.integers(0, 1000, 2 * n_splits + 1).tolist(),
        }
        for tree_id in range(4)
    ]

    def get_leaf_value(tree, vector, node=0):
        while (input_index := tree["input_index"][node]) >= 0:
            node = tree[
                (
                    "left_child"
                    if vector[input_index] <= tree["split_at"][node]
                    else "right_child"
                )
            ][node]
        return tree["leaf_value"][node]

    vectors = rng.choice([*EDGE_VALUES, 1.0], (300, 4)).tolist()
    trees_df = make_df(spark, forest, "model_trees")
    inputs_df = create_small_df(
        spark, enumerate(vectors), "id int, inputs array<double>"
    )
    scored_df = trees.with_mean_leaf_value(
        inputs_df, trees_df, F.col("inputs"), "score"
    ).orderBy("id")
    assert [row.score for row in scored_df.collect()] == [
        sum(get_leaf_value(tree, vector) for tree in forest) / 4 for vector in vectors
    ]
    assert len(pickle.dumps(trees._broadcast_cache[trees_df][0].value)) < 30 * len(
        forest
    ) * (2 * n_splits + 1)

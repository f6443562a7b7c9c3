"""Isolation forest (Liu, Ting and Zhou, 2008): rows that are isolated by few random splits are anomalous."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.models.bundle import TREE_COLUMNS, Model
from riskloom.models.training_set import TrainingSet
from riskloom.models.trees import with_mean_leaf_value
from riskloom.models.vectors import as_matrix
from riskloom.operators import quantiles
from riskloom.operators.matrix import input_vector
from riskloom.schemas import to_ddl
from riskloom.sources.scratch import stage

N_TREES = 200
SAMPLES_PER_TREE = 256
MAX_DEPTH = 8
SEED = 42


def average_path_length(n_rows: int) -> float:
    """Return the expected number of splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return float(max(n_rows - 1, 0))
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def fit(data: TrainingSet, n_trees: int = N_TREES, seed: int = SEED) -> Model:
    """Train the trees unsupervised, then offset scores so that the fraction above 0 matches the training fraud rate."""

    def fit_tree(key: tuple, sample: pa.Table) -> pa.Table:
        tree_id = key[0].as_py()
        return _build_tree(
            tree_id,
            as_matrix(sample.sort_by("_draw")["inputs"]),
            np.random.default_rng([seed, tree_id]),
        )

    train_df = data.part("train").select(
        "transaction_id", input_vector(data.fills).alias("inputs")
    )
    trees = (
        sample_rows_per_tree(train_df, data.n_train, n_trees, seed)
        .groupBy("tree_id")
        .applyInArrow(fit_tree, to_ddl(TREE_COLUMNS))
    )
    model = Model("isolation_forest", data.fills, trees=stage(trees))
    anomaly_scores = stage(score(model, data.part("train")).select("anomaly"))
    _, threshold = quantiles.interpolated_quantiles(
        anomaly_scores, 1 - data.weights.contamination
    )["anomaly"]
    return replace(model, intercept=-threshold)


def score(model: Model, features: DataFrame) -> DataFrame:
    """Add ``mean_path``, the derived ``anomaly`` score between 0 and 1, and ``score``, which includes the offset."""
    return (
        with_mean_leaf_value(
            features, model.trees, input_vector(model.fills), "mean_path"
        )
        .withColumn(
            "anomaly",
            F.pow(2.0, -F.col("mean_path") / average_path_length(SAMPLES_PER_TREE)),
        )
        .withColumn("score", F.col("anomaly") + model.intercept)
    )


def sample_rows_per_tree(
    df: DataFrame, n_rows: int, n_trees: int, seed: int
) -> DataFrame:
    """Sample ``SAMPLES_PER_TREE`` distinct rows per ``tree_id``, uniformly from all ``n_rows`` in one pass.

    Rows are randomly assigned to trees with about 2x oversampling, so the shuffle size does not
    grow with the table. Each tree then keeps the rows with the lowest hash values.
    """
    trees_per_row = 2 * SAMPLES_PER_TREE * n_trees / n_rows
    if trees_per_row > n_trees / 2:
        tree_ids_sql = f"sequence(0L, {n_trees - 1})"
    else:
        n_assignments = math.ceil(trees_per_row)
        uniform_hash = F.expr(
            f"pmod(xxhash64({seed}, 'pool', transaction_id), {2**52}) / {2**52}"
        )
        df = df.filter(uniform_hash < trees_per_row / n_assignments)
        tree_hash_sql = (
            f"pmod(xxhash64({seed}, 'tree', transaction_id, ticket), {n_trees})"
        )
        tree_ids_sql = f"array_distinct(transform(sequence(1, {n_assignments}), ticket -> {tree_hash_sql}))"
    sort_key = F.expr(f"xxhash64({seed}, tree_id, transaction_id)")
    tree_window = Window.partitionBy("tree_id").orderBy(sort_key, "transaction_id")
    return (
        df.withColumn("tree_id", F.expr(f"explode({tree_ids_sql})"))
        .withColumn("_draw", F.row_number().over(tree_window))
        .filter(F.col("_draw") <= SAMPLES_PER_TREE)
    )


def _build_tree(tree_id: int, points: np.ndarray, rng: np.random.Generator) -> pa.Table:
    """Split the points at random, breadth first, until each is isolated or the depth limit is reached."""
    queue, nodes = [(points, 0)], []
    for samples, depth in queue:
        low = samples.min(axis=0)
        high = samples.max(axis=0)
        candidate_features = np.flatnonzero(low < high)
        if depth == MAX_DEPTH or not len(candidate_features):
            nodes.append((-1, 0.0, -1, -1, depth + average_path_length(len(samples))))
            continue
        feature = int(candidate_features[rng.integers(len(candidate_features))])
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        left_mask = samples[:, feature] <= threshold
        nodes.append((feature, threshold, len(queue), len(queue) + 1, 0.0))
        queue += [(samples[left_mask], depth + 1), (samples[~left_mask], depth + 1)]
    dtypes = (pa.int32(), pa.float64(), pa.int32(), pa.int32(), pa.float64())
    columns = (
        pa.array([values], pa.list_(dtype))
        for values, dtype in zip(zip(*nodes, strict=True), dtypes, strict=True)
    )
    return pa.table([pa.array([tree_id]), *columns], names=list(TREE_COLUMNS))

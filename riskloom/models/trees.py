"""Score rows with stored decision trees.

A forest expressed as SQL conditions is too large for Spark to compile, and a join per tree level would
multiply the row count by the number of trees. Instead, the trees are broadcast and traversed over Arrow batches.

Each input value is first replaced by its rank among the forest's split thresholds for that feature. A node is then packed
into one 64-bit word. From high to low bits, it holds twice the node index, the complement of its threshold's rank, and
the offset of its feature's ranks. Adding a row's rank to the middle field carries into the high field if and only if
the row goes right, so each traversal step needs only two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import ModelError
from riskloom.operators.skew import is_broadcastable
from riskloom.sources.scratch import stage

# Maximum nodes per broadcast, at under 30 bytes each. Larger forests are applied in several passes.
MAX_BROADCAST_NODES = 4_000_000
# Process up to 2**_ROW_BITS rows at a time, so their ranks stay in the CPU cache while all trees are traversed.
_ROW_BITS = 14

# A forest that fits in one broadcast is sent once per model lifetime, regardless of how many batches it scores.
_broadcast_cache: WeakKeyDictionary[DataFrame, tuple[Broadcast, int]] = (
    WeakKeyDictionary()
)


def with_mean_leaf_value(
    df: DataFrame,
    trees: DataFrame,
    inputs: Column,
    output_col: str,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Add ``output_col``, the mean ``leaf_value`` across all trees for the feature array ``inputs``."""
    if trees in _broadcast_cache:
        forest_broadcast, n_trees = _broadcast_cache[trees]
        return df.withColumn(output_col, _leaf_sum(forest_broadcast, inputs) / n_trees)
    df = df.withColumn(output_col, F.lit(0.0))
    n_trees = 0
    forest_broadcast = None
    for chunk_df in _split_forest(trees, broadcast_nodes):
        if forest_broadcast is not None:
            df = stage(df)
            forest_broadcast.destroy()
        chunk_trees = list(
            chunk_df.toArrow().sort_by("tree_id").to_pandas().itertuples()
        )
        forest_broadcast = df.sparkSession.sparkContext.broadcast(
            _encode_forest(chunk_trees)
        )
        df = df.withColumn(
            output_col, F.col(output_col) + _leaf_sum(forest_broadcast, inputs)
        )
        n_trees += len(chunk_trees)
    if not n_trees:
        raise ModelError("the forest has no trees")
    if len(chunk_trees) == n_trees:
        _broadcast_cache[trees] = forest_broadcast, n_trees
    return df.withColumn(output_col, F.col(output_col) / n_trees)


def _split_forest(trees: DataFrame, max_nodes: int) -> Iterator[DataFrame]:
    """Yield chunks of consecutive trees that each fit in one broadcast."""
    if max_nodes >= MAX_BROADCAST_NODES and is_broadcastable(trees):
        yield trees
        return
    tree_ids, n_nodes = [], 0
    for tree_id, size in sorted(
        trees.select("tree_id", F.size("input_index")).collect()
    ):
        if tree_ids and n_nodes + size > max_nodes:
            yield trees.where(F.col("tree_id").between(tree_ids[0], tree_ids[-1]))
            tree_ids, n_nodes = [], 0
        tree_ids.append(tree_id)
        n_nodes += size
    if tree_ids:
        yield trees.where(F.col("tree_id") >= tree_ids[0])


def _encode_forest(trees: list[tuple]) -> tuple:
    """Return each feature's split thresholds, the bit layout of a node word, and the bit-packed trees.

    The result uses no custom classes, so workers can deserialize it without this package.
    """
    node_features = np.concatenate([[], *(tree.input_index for tree in trees)]).astype(
        int
    )
    node_thresholds = np.concatenate([[], *(tree.split_at for tree in trees)])
    thresholds = []
    ranks = np.full(len(node_features), -1)
    for feature_index in range(node_features.max(initial=0) + 1):
        # `value <= NaN` is always false, so a node with a NaN threshold keeps a rank below all others.
        mask = (node_features == feature_index) & ~np.isnan(node_thresholds)
        sorted_thresholds, ranks[mask] = np.unique(
            node_thresholds[mask], return_inverse=True
        )
        thresholds.append(sorted_thresholds)
    input_bits = len(thresholds).bit_length()
    rank_bits = max(map(len, thresholds)).bit_length()
    row_bits = min(
        _ROW_BITS, 62 - len(node_features).bit_length() - rank_bits - input_bits
    )
    rank_shift = row_bits + input_bits
    node_shift = row_bits + input_bits + rank_bits
    packed_splits = ((2**rank_bits - 1 - ranks) << rank_shift) + (
        node_features.clip(0) << row_bits
    )
    encoded_trees, start = [], 0
    for tree in trees:
        depth, children = _tree_structure(tree)
        words = (2 * np.arange(len(children)) << node_shift) + packed_splits[
            start : (start := start + len(children))
        ]
        encoded_trees.append(
            (
                depth,
                words[0],
                words.take(children.ravel(), mode="wrap"),
                np.array(tree.leaf_value),
            )
        )
    return thresholds, (row_bits, rank_shift, node_shift), encoded_trees


def _tree_structure(tree: tuple) -> tuple[int, np.ndarray]:
    """Return a tree's depth and child indices. Leaves point to themselves, so all rows can take the same number of steps."""
    is_leaf = tree.input_index < 0
    nodes = np.arange(len(is_leaf))
    children = np.where(
        is_leaf[:, None],
        nodes[:, None],
        np.column_stack([tree.left_child, tree.right_child]),
    )
    depth, level = 0, nodes[:1]
    while len(level := level[~is_leaf[level]]):
        depth = depth + 1
        level = np.unique(children[level])
        if depth > len(nodes):
            raise ModelError(f"tree {tree.tree_id} has a cycle")
    return depth, children


def _traverse_forest(
    forest: tuple, values: np.ndarray, row_offsets: np.ndarray
) -> np.ndarray:
    """Sum the leaf values that each row reaches. Indices are always in range; ``wrap`` is faster than bounds checking."""
    thresholds, (row_bits, rank_shift, node_shift), encoded_trees = forest
    sums = np.zeros(len(row_offsets))
    ranks = np.empty((len(thresholds), 2**row_bits), np.int64)
    for chunk in np.array_split(np.arange(len(sums)), (len(sums) >> row_bits) + 1):
        row_indices = np.arange(len(chunk))
        chunk_sums = np.zeros(len(chunk))
        for feature_index, sorted_thresholds in enumerate(thresholds):
            ranks[feature_index, : len(chunk)] = (
                sorted_thresholds.searchsorted(
                    values.take(row_offsets[chunk] + feature_index)
                )
                << rank_shift
            )
        words, rank_indices, child_indices = np.empty((3, len(chunk)), np.int64)
        for depth, root, children, leaf_value in encoded_trees:
            words.fill(root)
            for _ in range(depth):
                np.bitwise_and(words, 2**rank_shift - 1, rank_indices)
                rank_indices += row_indices
                ranks.take(rank_indices, out=child_indices, mode="wrap")
                child_indices += words
                child_indices >>= node_shift
                children.take(child_indices, out=words, mode="wrap")
            chunk_sums += leaf_value.take(words >> node_shift + 1)
        sums[chunk] = chunk_sums
    return sums


def _leaf_sum(forest_broadcast: Broadcast, inputs: Column) -> Column:
    @F.arrow_udf("double")
    def leaf_sum(vectors: pa.Array) -> pa.Array:
        values = vectors.values.to_numpy(zero_copy_only=False)
        return pa.array(
            _traverse_forest(
                forest_broadcast.value, values, vectors.offsets.to_numpy()[:-1]
            )
        )

    return leaf_sum(inputs)

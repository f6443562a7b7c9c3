"""The production model: a class-balanced random forest, stored as a tree table.

Rows are binned once for all trees, and training has two phases (after Panda et al., 2009). The top levels of a tree
(its *crown*) hold the nodes with too many rows for one task and are built one level per pass: tasks compute histograms
by node and bin, and Spark aggregates them. The rows of each smaller node are then shuffled to a single task, which
builds that subtree (a *branch*) locally. All trees share the same passes, so at most one is needed per level, and the
huge histograms of the small nodes are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.binning import Binning
from riskloom.models.bundle import TREE_COLUMNS, Model
from riskloom.models.packed_rows import (
    warm_up_allocator,
    select_compact_inputs,
    unpack_blocks,
)
from riskloom.models.routing import Router
from riskloom.models.row_codes import TIMES, WORD
from riskloom.models.training_set import TrainingSet
from riskloom.models.tree_growth import Draws, Growth, Splits
from riskloom.models.trees import with_mean_leaf_value
from riskloom.operators.frames import union_all
from riskloom.operators.matrix import input_vector
from riskloom.schemas import MODEL_INPUTS, to_ddl
from riskloom.sources.scratch import stage

N_TREES = 200
MAX_DEPTH = 20
MIN_LEAF_ROWS = 20
SEED = 42
MAX_BINS = 32

# These settings control how work is distributed and never affect the chosen splits.
# Maximum sampled rows per subtree, about 32 MB when encoded. The subtree's task holds a few copies in memory.
BRANCH_ROWS = 2**22
# Target number of sampled rows shuffled per tree group (about 7 bytes each), and minimum trees per group.
GROVE_ROWS, MIN_GROVE_TREES = 2**29, 16
_ROWS_PER_TASK = 2**22
_CHUNK_ROWS = 2**19
_MAX_NODES_IN_MEMORY = 2**14
_NODES_PER_CHOICE = 1_024

_SPLITS_SCHEMA = "tree_id int, node bigint, input int, cut int, sizes array<double>"
_NODES_SCHEMA = (
    "tree_id bigint, node bigint, input_index int, split_at double, leaf_value double"
)


@dataclass(frozen=True)
class BinnedRows:
    """Binned training rows, staged as encoded blocks and reusable across forests of any size and depth."""

    binning: Binning
    blocks: DataFrame
    seed: int

    @classmethod
    def of(
        cls, data: TrainingSet, seed: int = SEED, max_bins: int = MAX_BINS
    ) -> BinnedRows:
        """Compute the bin boundaries and bin all training rows."""
        rows = select_compact_inputs(data.part("train"), data.fills, seed)
        binning = Binning.fit(
            rows, (data.weights.n_legitimate, data.weights.n_fraud), max_bins
        )
        blocks = binning.blocks(rows)
        if data.n_train > BRANCH_ROWS:
            # Each pass waits for its slowest task, so give every core the same number of equally sized files.
            n_cores = rows.sparkSession.sparkContext.defaultParallelism
            blocks = blocks.repartition(
                n_cores * math.ceil(data.n_train / n_cores / _ROWS_PER_TASK)
            )
        return cls(binning, stage(blocks), seed)


def fit(
    data: TrainingSet,
    n_trees: int = N_TREES,
    max_depth: int = MAX_DEPTH,
    min_leaf_rows: int = MIN_LEAF_ROWS,
    seed: int = SEED,
    max_bins: int = MAX_BINS,
    binned: BinnedRows | None = None,
) -> Model:
    """Train the trees on bootstrap samples of the training rows, considering six features per split.

    The result depends only on the rows and hyperparameters, not on file layout, cluster or task retries.
    Fits with the same data, seed and bin count can reuse the same ``binned`` rows.
    """
    if n_trees < 1 or not 0 <= max_depth <= 60:
        raise ValueError("a forest needs a tree, and a depth from 0 to 60")
    binned = binned or BinnedRows.of(data, seed, max_bins)
    binning = binned.binning
    blocks = binned.blocks
    class_sizes = (data.weights.n_legitimate, data.weights.n_fraud)
    if (binned.seed, binning.cuts.shape[1]) != (seed, max_bins):
        raise ValueError("the rows were binned with another seed or number of bins")
    class_weights = tuple(data.n_train / max(2 * size, 1) for size in class_sizes)
    growth = Growth(
        len(MODEL_INPUTS), max_bins, max_depth, min_leaf_rows, class_weights, seed
    )

    forest = _TreeGroup(
        growth, binning, data.n_train, {tree_id: [] for tree_id in range(n_trees)}
    )
    forest.grow_crowns(blocks)
    n_groups = math.ceil(
        n_trees / max(GROVE_ROWS // max(data.n_train, 1), MIN_GROVE_TREES)
    )
    tree_groups = (
        replace(
            forest, crowns={tree_id: forest.crowns[tree_id] for tree_id in tree_ids}
        )
        for tree_ids in batched(range(n_trees), math.ceil(n_trees / n_groups))
    )
    nodes = union_all(stage(group.grow_branches(blocks)) for group in tree_groups)
    trees = nodes.groupBy("tree_id").applyInArrow(_assemble_tree, to_ddl(TREE_COLUMNS))
    return Model("random_forest", data.fills, trees=stage(trees))


def score(model: Model, features: DataFrame) -> DataFrame:
    """Add a ``score`` column with the fraud probability averaged over all trees."""
    return with_mean_leaf_value(
        features, model.trees, input_vector(model.fills), "score"
    )


@dataclass(frozen=True)
class _TreeGroup:
    """Trees trained together. ``crowns`` holds each tree's top levels, each under ``n_rows / BRANCH_ROWS`` nodes."""

    growth: Growth
    binning: Binning
    n_rows: int
    crowns: dict[int, list[Splits]]

    def grow_crowns(self, blocks: DataFrame) -> None:
        """Build the top levels by splitting all nodes that have too many rows for one task."""
        while any(len(self._large_nodes(levels)) for levels in self.crowns.values()):
            self._add_level(blocks)

    def grow_branches(self, blocks: DataFrame) -> DataFrame:
        """Build the remaining subtrees and return all nodes of all trees. Call ``grow_crowns`` first."""
        spark = blocks.sparkSession
        n_tasks = max(
            len(self.crowns) * self.n_rows // _ROWS_PER_TASK,
            3 * spark.sparkContext.defaultParallelism,
        )
        subtrees = (
            blocks.mapInArrow(self._hand_over, "tree_id int, node bigint, rows binary")
            .repartition(n_tasks, "tree_id", "node")
            .groupBy("tree_id", "node")
            .applyInArrow(
                lambda key, chunks: self._grow_branch(key, chunks), _NODES_SCHEMA
            )
        )
        top_nodes = [
            self._node_rows(tree_id, levels)
            for tree_id, levels in self.crowns.items()
            if levels
        ]
        return (
            subtrees.union(
                spark.createDataFrame(pa.concat_tables(top_nodes), _NODES_SCHEMA)
            )
            if top_nodes
            else subtrees
        )

    def _add_level(self, blocks: DataFrame) -> None:
        best_splits = (
            blocks.mapInArrow(
                self._count,
                "tree_id int, node bigint, part bigint, cell bigint, size double",
            )
            .groupBy("tree_id", "part", "node", "cell")
            .agg(F.sum("size").alias("size"))
            .groupBy("tree_id", "part")
            .applyInArrow(
                lambda key, cells: _find_best_splits(self.growth, key, cells),
                _SPLITS_SCHEMA,
            )
            .toArrow()
            .sort_by("node")
        )
        for tree_id in best_splits["tree_id"].unique().to_pylist():
            level = best_splits.filter(pc.field("tree_id") == tree_id)
            sizes = pc.list_flatten(level["sizes"]).to_numpy().reshape(-1, 2, 2)
            self.crowns[tree_id].append(
                Splits(
                    *(level[name].to_numpy() for name in ("node", "input", "cut")),
                    sizes,
                )
            )

    def _is_large(self, splits: Splits) -> np.ndarray:
        return self.growth.is_open(splits) & (splits.sizes.sum(axis=2) > BRANCH_ROWS)

    def _large_nodes(self, levels: Sequence[Splits]) -> np.ndarray:
        """Return the nodes of the next level that still need to be split and are too large for one task."""
        return (
            levels[-1].children[self._is_large(levels[-1])]
            if levels
            else np.ones(int(self.n_rows > BRANCH_ROWS), int)
        )

    def _branch_tops(self, levels: Sequence[Splits]) -> np.ndarray:
        roots = [
            splits.children[self.growth.is_open(splits) & ~self._is_large(splits)]
            for splits in levels
        ]
        return np.concatenate(roots) if levels else np.ones(1, int)

    def _count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield histograms for all large nodes, pre-aggregated per task and flushed early to bound memory use."""
        warm_up_allocator()
        frontier = {
            tree_id: nodes
            for tree_id, levels in self.crowns.items()
            if len(nodes := self._large_nodes(levels))
        }
        histograms, fields = {}, self.binning.fields
        for rows in unpack_blocks(batches, self.binning.row_type, _CHUNK_ROWS):
            for tree_id, node_codes in self._drawn_codes(rows, frontier):
                nodes, samples = frontier[tree_id], Draws.coded(fields, node_codes)
                histograms[tree_id] = histograms.get(
                    tree_id, 0
                ) + self.growth.histograms(tree_id, nodes, samples)
                if sum(map(len, histograms.values())) > _MAX_NODES_IN_MEMORY:
                    yield _nonempty_histogram_cells(
                        tree_id, nodes, histograms.pop(tree_id)
                    )
        yield from (
            _nonempty_histogram_cells(tree_id, frontier[tree_id], counts)
            for tree_id, counts in histograms.items()
        )

    def _hand_over(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the encoded bootstrap rows of each subtree, keyed by tree and root node for the shuffle."""
        warm_up_allocator()
        roots = {
            tree_id: nodes
            for tree_id, levels in self.crowns.items()
            if len(nodes := self._branch_tops(levels))
        }
        for rows in unpack_blocks(batches, self.binning.row_type, _CHUNK_ROWS):
            for tree_id, node_codes in self._drawn_codes(rows, roots):
                chunks = {
                    node: codes.tobytes()
                    for node, codes in zip(roots[tree_id], node_codes, strict=True)
                    if codes.size
                }
                if chunks:
                    tree_ids = np.full(len(chunks), tree_id, "i4")
                    yield pa.record_batch(
                        {
                            "tree_id": tree_ids,
                            "node": list(chunks),
                            "rows": list(chunks.values()),
                        }
                    )

    def _drawn_codes(
        self, rows: np.ndarray, wanted: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield each tree ID with the encoded bootstrap ``rows`` that reach each of its ``wanted`` nodes."""
        fields = self.binning.fields
        codes = rows["code"].T.copy()
        hashes = rows["draw"].copy()
        router = Router(fields.unpack(codes).T)
        for tree_id, nodes in wanted.items():
            fields.put(
                codes,
                TIMES,
                bootstrap_counts := self.growth.times_drawn(tree_id, hashes),
            )
            indices_by_node = router.rows_at(
                self.crowns[tree_id], nodes, bootstrap_counts > 0
            )
            yield tree_id, [
                codes.take(indices, axis=1, mode="wrap") for indices in indices_by_node
            ]

    def _grow_branch(self, key: tuple, chunks: pa.Table) -> pa.Table:
        warm_up_allocator()
        tree_id = key[0].as_py()
        nodes = np.array([key[1].as_py()])
        fields = self.binning.fields
        codes = [
            np.frombuffer(chunk.as_buffer(), WORD).reshape(fields.n_words, -1)
            for chunk in chunks["rows"]
        ]
        samples = Draws.coded(fields, [np.hstack(codes)])
        levels = []
        while len(nodes):
            splits = self.growth.choose(
                tree_id, nodes, self.growth.histograms(tree_id, nodes, samples)
            )
            is_splittable = self.growth.is_open(splits)
            nodes = splits.children[is_splittable]
            samples = samples.descend(splits, is_splittable)
            levels.append(splits)
        return self._node_rows(tree_id, levels)

    def _node_rows(self, tree_id: int, levels: Sequence[Splits]) -> pa.Table:
        """Return one row per node in ``levels``, plus one per child that is a leaf because it cannot be split."""
        splits = Splits(*map(np.concatenate, zip(*levels, strict=True)))
        is_split = splits.inputs >= 0
        is_leaf = is_split[:, None] & ~self.growth.is_open(splits)
        nodes = np.append(splits.nodes, splits.children[is_leaf])
        padding = (0, np.count_nonzero(is_leaf))
        return pa.table(
            {
                "tree_id": np.full(len(nodes), tree_id),
                "node": nodes,
                "input_index": np.pad(
                    splits.inputs, padding, constant_values=-1
                ).astype("i4"),
                "split_at": np.pad(
                    np.where(
                        is_split, self.binning.cuts[splits.inputs, splits.cuts], 0
                    ),
                    padding,
                ),
                "leaf_value": self.growth.fraud_share(
                    np.vstack([splits.sizes.sum(axis=1), splits.sizes[is_leaf]])
                ),
            }
        )


def _nonempty_histogram_cells(
    tree_id: int, nodes: np.ndarray, histograms: np.ndarray
) -> pa.RecordBatch:
    """Convert histograms to sparse rows. The first cell is always emitted so that empty nodes are not dropped."""
    counts = histograms.reshape(len(nodes), -1)
    node_indices, cells = np.nonzero((counts > 0) | (np.arange(counts.shape[1]) == 0))
    columns = {
        "node": nodes[node_indices],
        "part": node_indices // _NODES_PER_CHOICE,
        "cell": cells,
    }
    return pa.record_batch(
        {
            "tree_id": np.full(len(cells), tree_id, "i4"),
            **columns,
            "size": counts[node_indices, cells],
        }
    )


def _find_best_splits(growth: Growth, key: tuple, cells: pa.Table) -> pa.Table:
    nodes, node_indices = np.unique(cells["node"], return_inverse=True)
    histograms = np.zeros((len(nodes), math.prod(growth.histogram_shape)))
    histograms[node_indices, cells["cell"]] = cells["size"]
    splits = growth.choose(
        key[0].as_py(), nodes, histograms.reshape(-1, *growth.histogram_shape)
    )
    columns = {
        "node": nodes,
        "input": splits.inputs.astype("i4"),
        "cut": splits.cuts.astype("i4"),
    }
    return pa.table(
        {
            "tree_id": pa.repeat(key[0], len(nodes)),
            **columns,
            "sizes": splits.sizes.reshape(-1, 4).tolist(),
        }
    )


def _assemble_tree(key: tuple, nodes: pa.Table) -> pa.Table:
    """Collect a tree into one row. Sorted by node ID, the k-th split node has its children at indices 2k - 1 and 2k."""
    nodes = nodes.sort_by("node")
    columns = {
        name: nodes[name].to_numpy()
        for name in ("input_index", "split_at", "leaf_value")
    }
    is_split = columns["input_index"] >= 0
    for name, offset in (("left_child", 1), ("right_child", 0)):
        columns[name] = np.where(is_split, 2 * is_split.cumsum() - offset, -1).astype(
            "i4"
        )
    return pa.table(
        {"tree_id": [key[0]], **{name: [values] for name, values in columns.items()}}
    )

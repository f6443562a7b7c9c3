"""Pairwise comparison of the shingle sets in each cell, using tiles of bounded size.

Each set in a cell is either *active* (``seeks`` is true) or *passive*. Both kinds are split into blocks, and a *tile*
compares an active block with itself or with any other block. Passive blocks are never compared with each other, so a
cell with few active sets takes linear time. Tiles are first prefiltered on sizes and bitmaps alone. Texts are then
joined only for sets whose similarity bound allows a link in that tile. A tile returns one row per linked set, never
the individual pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import owners
from riskloom.llm.frames import KEY_TYPE, broadcast_if_small, materialize
from riskloom.llm.shingle_sets import (
    TileMember,
    find_candidate_links,
    build_shingle_sets,
    find_tile_links,
)
from riskloom.llm.texts import iter_text_chunks
from riskloom.operators.skew import skew_join

# A set takes one slot in a block, plus one more per this many shingles.
_SHINGLES_PER_SLOT = 1000


@dataclass(frozen=True)
class Tiling:
    """Tiled set comparison. Unless ``count_links`` is set, pairs already in one connected component are skipped."""

    width: int
    threshold: Fraction
    block_size: int
    count_links: bool

    def n_blocks(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by a cell's sets matching ``condition``."""
        n_sets = F.count_if(condition)
        n_slots = (
            n_sets
            + F.sum(F.when(condition, F.col("n_shingles")).otherwise(0))
            / _SHINGLES_PER_SLOT
        )
        return F.least(F.ceil(n_slots / self.block_size), n_sets)

    def seats(self, entries_df: DataFrame) -> DataFrame:
        """Assign sets to tiles, returning one row per set and ``tile`` that passes the size and bitmap prefilter.

        ``entries_df`` has one row per set and ``cell``, with the set's ``key``, ``copies``, ``n_shingles``, ``bitmap``,
        ``node`` (its current component representative) and ``seeks`` flag. ``cells`` lists the cells in which it is
        guaranteed to be compared with every other set, so a pair only needs verifying in the first one it shares.
        """
        is_active = F.col("seeks")
        key_hash = F.xxhash64("key")
        block_counts_df = entries_df.groupBy("cell").agg(
            self.n_blocks(is_active).alias("n_seeking"),
            self.n_blocks(~is_active).alias("n_waiting"),
        )
        non_default_counts_df = materialize(
            block_counts_df.filter("n_seeking != 1 or n_waiting > 0")
        )
        block = F.when(is_active, F.pmod(key_hash, "n_seeking")).otherwise(
            F.col("n_seeking") + F.pmod(key_hash, "n_waiting")
        )
        n_paired_blocks = F.col("n_seeking") + F.when(
            is_active, F.col("n_waiting")
        ).otherwise(0)
        tile = F.struct(
            "cell",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        earlier_cells = F.filter("cells", lambda cell: cell < F.col("cell")).alias(
            "earlier_cells"
        )
        assignments_df = (
            skew_join(entries_df, non_default_counts_df, "cell", spread_by="key")
            .fillna({"n_seeking": 1, "n_waiting": 0})
            .filter("n_seeking > 0")
            .withColumns(
                {
                    "block": block,
                    "other": F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)),
                }
            )
            .select(
                tile.alias("tile"),
                "block",
                "key",
                "node",
                "copies",
                earlier_cells,
                "n_shingles",
                "bitmap",
            )
        )
        candidates_df = _partition_by_tile(assignments_df).mapInArrow(
            partial(_prefilter_tiles, self.threshold),
            assignments_df.schema.toNullable(),
        )
        return materialize(candidates_df.drop("n_shingles", "bitmap"))

    def links(self, texts_df: DataFrame, entries_df: DataFrame) -> DataFrame:
        """Return one row per tile and linked set: its ``node``, smallest connected node (``root``) and ``n_links``."""
        assignments_df = self.seats(entries_df)
        link_tiles = partial(_link_tiles, self.width, self.threshold, self.count_links)
        candidate_texts_df = texts_df.join(
            broadcast_if_small(assignments_df.select("key").distinct()),
            "key",
            "left_semi",
        )
        tiled_texts_df = _partition_by_tile(
            assignments_df.join(
                candidate_texts_df.select("key", "text").dropDuplicates(["key"]), "key"
            )
        ).drop("key")
        return materialize(
            tiled_texts_df.mapInArrow(
                link_tiles, f"node {KEY_TYPE}, root {KEY_TYPE}, n_links bigint"
            )
        )


def _partition_by_tile(assignments_df: DataFrame) -> DataFrame:
    return assignments_df.repartition("tile").sortWithinPartitions(
        "tile", "node", "key"
    )


def _factorize_nodes(rows: list[dict]) -> tuple[list[dict], np.ndarray]:
    """Return a tile's distinct nodes and each row's index into them. Rows must be sorted by node."""
    nodes, sizes = zip(
        *(
            (node, len(list(group)))
            for node, group in groupby(row["node"] for row in rows)
        ),
        strict=True,
    )
    return list(nodes), owners(np.array(sizes))


def _prefilter_tiles(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for schema, schema_batches in groupby(batches, lambda batch: batch.schema):
        tiles = groupby(
            (row for batch in schema_batches for row in batch.to_pylist()),
            lambda row: row["tile"],
        )
        for chunk in batched(
            (
                row
                for tile, group in tiles
                for row in _prefilter_tile(tile, list(group), threshold)
            ),
            10_000,
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)


def _prefilter_tile(
    tile: dict, rows: list[dict], threshold: Fraction
) -> Iterator[dict]:
    sizes, blocks = (
        np.array([row[name] for row in rows]) for name in ("n_shingles", "block")
    )
    bitmaps = [row["bitmap"] for row in rows]
    is_candidate = np.zeros(len(rows), bool)
    exclusion_groups = [
        _factorize_nodes(rows)[1],
        *([blocks] if tile["low"] != tile["high"] else []),
    ]
    for row_idx, neighbors, _ in find_candidate_links(
        sizes, bitmaps, exclusion_groups, threshold
    ):
        is_candidate[row_idx] = is_candidate[neighbors] = True
    return compress(rows, is_candidate)


def _link_tiles(
    width: int,
    threshold: Fraction,
    count_links: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        {**row, "shingles": shingles}
        for batch, texts in iter_text_chunks(batches)
        for row, shingles in zip(
            batch.drop_columns("text").to_pylist(),
            build_shingle_sets(texts, width),
            strict=True,
        )
    )
    tiles = groupby(rows, lambda row: row["tile"])
    links = (
        link
        for tile, group in tiles
        for link in _link_tile(tile, list(group), threshold, count_links)
    )
    for chunk in batched(links, 10_000):
        yield pa.RecordBatch.from_pylist(chunk)


def _link_tile(
    tile: dict, rows: list[dict], threshold: Fraction, count_links: bool
) -> Iterator[dict]:
    members = [
        TileMember(row["shingles"], row["block"], frozenset(row["earlier_cells"]))
        for row in rows
    ]
    copies = np.array([row["copies"] for row in rows])
    n_links, (nodes, roots) = np.zeros_like(copies), _factorize_nodes(rows)
    for row_idx, neighbors in find_tile_links(
        members, tile["low"] != tile["high"], threshold, None if count_links else roots
    ):
        n_links[row_idx] += copies[neighbors].sum()
        n_links[neighbors] += copies[row_idx]
        is_merged = np.zeros(len(nodes), bool)
        is_merged[roots[neighbors]] = is_merged[roots[row_idx]] = True
        roots[is_merged[roots]] = is_merged.argmax()
    for row_idx in np.flatnonzero(n_links):
        yield {
            "node": rows[row_idx]["node"],
            "root": nodes[roots[row_idx]],
            "n_links": int(n_links[row_idx]),
        }

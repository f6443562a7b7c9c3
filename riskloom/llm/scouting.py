"""Cluster similar sets while avoiding all-pairs comparison within large groups of near-duplicates.

Sets already known to be in the same cluster need no link between them. Each set is therefore first assigned only to
its largest cell, where one block of sampled *probes* is compared with all other sets. This connects most of a large
near-duplicate group in linear time. The clusters are then contracted, and cells with a single cluster are dropped.
In the remaining cells, only pairs involving an *outsider*, a set outside the cell's largest cluster, need comparing.
While outsiders are numerous and still produce links, they are compared with newly sampled probes. A final pass
compares the remaining outsiders with every set in their cells.

Probe sampling only affects the amount of remaining work, never the result.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.frames import materialize
from riskloom.llm.tiles import Tiling
from riskloom.operators.skew import skew_join

# The final pass mostly compares bitmaps, so its block size is multiplied by this factor.
# The size threshold for a dense cluster is the block size divided by the same factor.
_SCALE_FACTOR = 8
# Probing continues while each round links at least this fraction of the outsiders it compares.
_MIN_YIELD = 0.25

_SET_COLUMNS = ("key", "node", "copies", "n_shingles", "bitmap", "centrality")


def find_cluster_roots(
    texts: DataFrame, members: DataFrame, tiling: Tiling
) -> DataFrame:
    """Return the ``root`` of every ``node`` that is not the minimum of its cluster.

    ``members`` has one row per set, with all of its ``cells`` and its ``largest_cell``.
    """
    final_tiling = replace(tiling, block_size=_SCALE_FACTOR * tiling.block_size)
    all_members = members.withColumn("seeks", F.lit(True))
    (max_cell_size,) = (
        members.groupBy("largest_cell").count().agg(F.max("count")).first()
    )
    if (max_cell_size or 0) <= tiling.block_size / _SCALE_FACTOR:
        return _merge_roots(
            None,
            final_tiling.links(
                texts, all_members.withColumn("cell", F.explode("cells"))
            ),
        )[0]

    roots = None
    entries = all_members.select(
        *_SET_COLUMNS, "seeks", F.col("largest_cell").alias("cell")
    )
    for iteration in count():
        cells = materialize(
            _compute_cell_sizes(entries, tiling).filter(
                F.col("n_seeking") > (_SCALE_FACTOR if iteration else 0)
            )
        )
        (n_outsiders,) = cells.agg(F.sum("n_outsiders")).first()
        if not n_outsiders:
            break
        roots, updated_roots = _merge_roots(
            roots,
            tiling.links(
                texts,
                _disable_pair_deduplication(_sample_probes(entries, cells, iteration)),
            ),
        )
        entries = _get_unresolved_entries(
            members, roots, tiling.block_size / _SCALE_FACTOR
        )
        if updated_roots.count() < _MIN_YIELD * n_outsiders:
            break
    return _merge_roots(
        roots, final_tiling.links(texts, _disable_pair_deduplication(entries))
    )[0]


def _disable_pair_deduplication(entries: DataFrame) -> DataFrame:
    """Clear ``cells``, since a pair cannot be deferred to another cell unless its sets are present in all their cells."""
    return entries.withColumn("cells", F.array().cast("array<bigint>"))


def _merge_roots(
    roots: DataFrame | None, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply new links between clusters and return all roots, along with only the roots that the links changed."""
    updated_roots = connected_components(links.select("node", "root"))
    if roots is None:
        return updated_roots, updated_roots
    joined = skew_join(
        roots, updated_roots.toDF("root", "onward"), "root", spread_by="node"
    )
    return (
        materialize(
            joined.select("node", F.coalesce("onward", "root").alias("root")).union(
                updated_roots
            )
        ),
        updated_roots,
    )


def _compute_cell_sizes(entries: DataFrame, tiling: Tiling) -> DataFrame:
    return entries.groupBy("cell").agg(
        tiling.n_blocks(F.lit(True)).alias("n_blocks"),
        tiling.n_blocks(F.col("seeks")).alias("n_seeking"),
        F.count_if("seeks").alias("n_outsiders"),
        F.max_by(F.xxhash64("key"), "centrality").alias("centre"),
    )


def _sample_probes(entries: DataFrame, cells: DataFrame, iteration: int) -> DataFrame:
    """Select about one block of sets per cell, plus the most central set, as probes (``seeks`` is true).

    The other outsiders are retained as comparison targets only.
    """
    is_probe = (F.xxhash64("key") == F.col("centre")) | (
        F.pmod(F.xxhash64(F.lit(iteration), "key"), "n_blocks") == 0
    )
    cell_entries = skew_join(entries, cells, "cell", spread_by="key", how="inner")
    return cell_entries.filter(is_probe | F.col("seeks")).select(
        *_SET_COLUMNS, "cell", is_probe.alias("seeks")
    )


def _get_unresolved_entries(
    members: DataFrame, roots: DataFrame, dense_size_threshold: float
) -> DataFrame:
    """Return the sets in cells with multiple clusters, with their cluster as ``node`` and ``seeks`` true for outsiders.

    A *dense cluster* (the ``crowd`` column) is a large cluster in which a sizeable fraction of the sets have the same
    largest cell. It spans very many cells, and even one outsider leaves many of them unresolved. All cells in which
    it has a majority are therefore merged into one, where each of its sets appears once as a comparison target.
    """
    clustered = materialize(
        members.join(roots, "node", "left").withColumn(
            "node", F.coalesce("root", "node")
        )
    )
    dense_clusters = materialize(
        clustered.groupBy("node", "largest_cell")
        .count()
        .groupBy("node")
        .agg(F.sum("count").alias("size"), F.max("count").alias("core"))
        .filter(
            (F.col("size") > dense_size_threshold)
            & (F.col("size") <= _SCALE_FACTOR * F.col("core"))
        )
        .select("node", F.xxhash64("node").alias("crowd"))
    )
    mixed_cells = materialize(
        clustered.select("node", F.explode("cells").alias("cell"))
        .groupBy("cell", "node")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct("count", "node")).alias("largest"),
            F.sum("count").alias("size"),
        )
        .filter("largest.count < size")
        .selectExpr("cell", "largest.node", "2 * largest.count > size as dominates")
    )
    mixed_cells = materialize(
        skew_join(mixed_cells, dense_clusters, "node", spread_by="cell").selectExpr(
            "cell", "node as largest", "if(dominates, crowd, null) as crowd"
        )
    )
    cell_entries = (
        skew_join(
            clustered.select(*_SET_COLUMNS, F.explode("cells").alias("cell")),
            mixed_cells,
            "cell",
            spread_by="key",
            how="inner",
        )
        .filter("crowd is null or node != largest")
        .selectExpr(
            *_SET_COLUMNS, "coalesce(crowd, cell) as cell", "node != largest as seeks"
        )
        .distinct()
    )
    merged_cells = (
        mixed_cells.filter("crowd is not null")
        .selectExpr("largest as node", "crowd as cell")
        .distinct()
    )
    dense_entries = skew_join(
        clustered, merged_cells, "node", spread_by="key", how="inner"
    ).selectExpr(*_SET_COLUMNS, "cell", "false")
    return materialize(cell_entries.union(dense_entries))

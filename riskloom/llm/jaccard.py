"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Documents with identical shingle sets are deduplicated before comparison. Within a size band, a set is compared
only with sets that share a blocking key, which misses no matches (see ``shingle_sets``). Keys with the same minimum
set are grouped into one *cell*, so near-duplicates are compared a few times rather than once per key. Cells are
compared in ``tiles``. When only clusters are needed, ``scouting`` skips most comparisons among near-duplicates.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.frames import (
    NULL_ID,
    document_key,
    materialize_with_cleanup,
    materialize,
    deduplicate_by_keys,
    without,
)
from riskloom.llm.scouting import find_cluster_roots
from riskloom.llm.shingle_sets import (
    BAND_MASK,
    compute_bitmap_signatures,
    compute_blocking_keys,
    build_shingle_sets,
)
from riskloom.llm.texts import (
    TextBatch,
    to_utf8_bytes,
    to_list_array,
    map_texts,
    to_struct_array,
)
from riskloom.llm.tiles import Tiling
from riskloom.operators.skew import (
    HotKeys,
    is_broadcastable,
    skew_join,
    apply_bloom_filter,
)

_SUMMARY_SCHEMA = (
    "n_shingles bigint, digest binary, bitmap binary, blocking array<bigint>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_size: int = 256,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. A text with
    fewer than ``width`` words forms a single shingle. A text that is null or has no words never matches.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the connected component, null if all
    are null) for each row. ``count_links`` adds ``n_links``, the number of other rows that match, including exact
    duplicates. Counting is quadratic within a group of distinct near-duplicates, whereas clustering alone is not.
    ``block_size`` only affects how the work is distributed.
    """
    component_id = F.nullif("root.id", F.lit(NULL_ID)).alias("component_id")
    clusters = _build_clusters(docs, width, threshold, block_size, count_links)
    return clusters.select(
        "doc_id", "n_shingles", component_id, *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_size: int = 256
) -> DataFrame:
    """Keep the first document of each cluster from ``cluster_near_duplicates``, with all its columns.

    Null and empty texts never match, so they are kept. Rows with the same id and text are reduced to one, as in
    ``deduplicate_by_keys``.
    """
    clusters = _build_clusters(docs, width, threshold, block_size, count_links=False)
    key_counts = clusters.groupBy("key", "root").count()
    duplicate_keys = materialize(
        key_counts.filter("key != root or count > 1").selectExpr(
            "key", "key = root as stays"
        )
    )
    repeated_roots = duplicate_keys.filter("stays")
    return (
        without(docs, duplicate_keys)
        if repeated_roots.isEmpty()
        else without(docs, duplicate_keys).union(
            deduplicate_by_keys(docs, repeated_roots)
        )
    )


def _build_clusters(
    docs: DataFrame, width: int, threshold: float, block_size: int, count_links: bool
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    tiling = Tiling(
        width, Fraction(threshold).limit_denominator(10_000), block_size, count_links
    )
    texts = docs.select("doc_id", document_key(), to_utf8_bytes().alias("text"))
    return materialize_with_cleanup(docs.sparkSession, lambda: _join(texts, tiling))


def _join(texts: DataFrame, tiling: Tiling) -> DataFrame:
    summary = map_texts(
        partial(_summarize_shingle_sets, tiling.width, tiling.threshold),
        _SUMMARY_SCHEMA,
    )
    summaries = materialize(
        texts.select("doc_id", "key", summary.alias("set")).select(
            "doc_id", "key", "set.*"
        )
    )
    non_empty = summaries.filter("n_shingles > 0")
    by_set = non_empty.groupBy("digest", "n_shingles", "bitmap")
    distinct_sets = materialize(
        by_set.agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    )
    candidates = materialize(_assign_cells(non_empty, distinct_sets))

    if tiling.count_links:
        links = tiling.links(
            texts,
            candidates.withColumns({"cell": F.explode("cells"), "seeks": F.lit(True)}),
        )
        roots = connected_components(links.select("node", "root"))
        distinct_sets = distinct_sets.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    else:
        roots = find_cluster_roots(texts, candidates, tiling)
        n_links = F.lit(None).cast("bigint")
    clusters = distinct_sets.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root"), n_links.alias("n_links")
    )
    clustered_docs = skew_join(
        non_empty.drop("bitmap", "blocking"),
        materialize(clusters),
        "digest",
        spread_by="key",
    )
    empty_docs = summaries.filter("n_shingles = 0").selectExpr(
        "doc_id", "key", "n_shingles", "key", "0L"
    )
    return clustered_docs.select(
        "doc_id", "key", "n_shingles", "root", "n_links"
    ).union(empty_docs)


def _summarize_shingle_sets(
    width: int, threshold: Fraction, texts: TextBatch
) -> pa.Array:
    shingle_sets = build_shingle_sets(texts, width)
    return to_struct_array(
        n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
        digest=pa.array(
            [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
        ),
        bitmap=pa.array(compute_bitmap_signatures(shingle_sets)),
        blocking=to_list_array(*compute_blocking_keys(shingle_sets, threshold)),
    )


def _assign_cells(summaries: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return the sets that share a blocking key with another set, along with their ``cells``.

    A set's ``centrality`` is the total document frequency of its shared keys. It is highest for the original text
    that the near-duplicates were derived from.
    """
    set_hash = F.xxhash64("digest").alias("handle")
    postings = summaries.select("key", set_hash, "blocking").withColumn(
        "blocking", F.explode("blocking")
    )
    cell_id = F.xxhash64("least", F.col("blocking").bitwiseAND(BAND_MASK))
    shared_keys = materialize(
        postings.groupBy("blocking")
        .agg(
            F.min("handle").alias("least"),
            F.max("handle").alias("greatest"),
            F.count("*").alias("holders"),
        )
        .filter("least < greatest")
        .select("blocking", "holders", cell_id.alias("cell"))
    )
    hot_keys = None
    if not is_broadcastable(shared_keys):
        postings = apply_bloom_filter(postings, shared_keys, "blocking")
        hot_keys = HotKeys.counted(shared_keys, "blocking", "holders")
    return (
        skew_join(
            postings,
            shared_keys,
            "blocking",
            spread_by="key",
            how="inner",
            heavy=hot_keys,
        )
        .groupBy("handle")
        .agg(
            F.collect_set("cell").alias("cells"),
            F.max(F.struct("holders", "cell"))["cell"].alias("largest_cell"),
            F.sum("holders").alias("holders"),
        )
        .join(
            distinct_sets.select(set_hash, "node", "copies", "n_shingles", "bitmap"),
            "handle",
        )
        .selectExpr(
            "* except (handle, holders)",
            "node as key",
            "holders div copies as centrality",
        )
    )

"""Exact substring deduplication using a bucketed suffix array.

1. Count anchor occurrences (see ``fragments``), shuffling only hashes. A suffix with a unique anchor is the only
   one in its bucket, so it is neither sorted nor shuffled. For large inputs, anchors are first pre-aggregated in
   salted groups (lanes), so that the rows of a hot anchor never all land in one task.
2. Extract the remaining fragments and deduplicate them map-side, so a passage found in a third of all documents
   is emitted only once per input chunk.
3. Shuffle the remaining fragments by anchor and sort them again. A skewed anchor with too many fragments for one
   task, such as one from a very common line, is partitioned by the hash of the full window instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import run_start_mask, find_runs
from riskloom.llm.fragments import (
    FRAGMENT_SCHEMA,
    SPAN_SCHEMA,
    FragmentBatch,
    deduplicate_windows,
)
from riskloom.llm.frames import (
    broadcast_if_small,
    document_key,
    materialize_with_cleanup,
    materialize,
)
from riskloom.llm.texts import to_utf8_bytes, iter_text_chunks

_COMBINE_BUFFER_BYTES = 2**20
# A run of one repeated character produces a fragment per byte, so the fragment count needs its own limit.
_COMBINE_BUFFER_FRAGMENTS = 2**15
# Status of an anchor occurrence: unique so far, the representative of a duplicate group, or another group member.
_ALONE, _SPEAKER, _SPOKEN_FOR = range(3)


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 100,
    bucket_fragments: int = 4096,
    lane_partitions: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also starts earlier in the corpus.

    "Earlier" means in an earlier document, or at a smaller offset in the same document. Matches may overlap but
    never cross documents, and are evaluated against the original input. The other two parameters only affect
    partitioning: buckets with more than ``bucket_fragments`` fragments are split, and anchor counting uses one
    salt value per ``lane_partitions`` input partitions.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as
    end-exclusive byte offsets) and ``kept`` (the remaining bytes). A span boundary may fall inside a multi-byte
    character. Nothing is removed from null, empty or short texts, and a duplicate row does not count as an
    earlier occurrence of itself.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = docs.select("doc_id", document_key(), to_utf8_bytes().alias("text"))
    n_lanes = math.ceil(texts.rdd.getNumPartitions() / lane_partitions)
    find_spans = partial(
        _find_repeated_spans, texts, min_length, bucket_fragments, n_lanes
    )
    spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _merge_spans(find_spans())
    )
    retained_segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.length("text")),
        lambda start, end: F.substring("text", start + 1, end - start).cast("string"),
    )
    return (
        texts.join(broadcast_if_small(spans), "key", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            F.length("text").cast("bigint").alias("n_bytes"),
            "spans",
            F.array_join(retained_segments, "").cast("binary").alias("kept"),
        )
    )


def _find_repeated_spans(
    texts: DataFrame, min_length: int, bucket_fragments: int, n_lanes: int
) -> DataFrame:
    """Return the unmerged repeated spans of each text.

    Texts are identified by a hash of their full key. A collision pools the anchors of two texts, which only
    causes more suffixes to be sorted.
    """
    texts = texts.select(F.xxhash64("key").alias("id"), "key", "text")
    shared_anchors = materialize(_shared_anchors(texts, min_length, n_lanes))
    combined = materialize(
        texts.join(shared_anchors, "id").mapInArrow(
            partial(_extract_and_deduplicate_fragments, min_length), FRAGMENT_SCHEMA
        )
    )
    fragments = _split_skewed_buckets(
        combined.filter("bucket is not null"), min_length, bucket_fragments
    )
    shuffled = fragments.repartition("bucket").sortWithinPartitions("bucket")
    local_spans = combined.filter("bucket is null").select("key", "start", "end")
    return local_spans.unionByName(
        shuffled.mapInArrow(partial(_deduplicate_buckets, min_length), SPAN_SCHEMA)
    )


def _shared_anchors(texts: DataFrame, min_length: int, n_lanes: int) -> DataFrame:
    """Return, for each id, the anchors of its text that occur more than once in the corpus."""
    occurrences = texts.select("id", "text").mapInArrow(
        partial(_emit_anchors, min_length), "bucket bigint, id bigint, turn int"
    )
    if n_lanes > 1:
        occurrences = _meet(occurrences, F.pmod("id", F.lit(n_lanes)))
    shared = _meet(occurrences, F.lit(0)).filter(F.col("turn") != _ALONE)
    return shared.groupBy("id").agg(F.collect_set("bucket").alias("shared"))


def _meet(census: DataFrame, lane: Column) -> DataFrame:
    """Group anchor occurrences by anchor and salt (``lane``), and mark all but one per group as ``_SPOKEN_FOR``."""
    salt = F.when(F.col("turn") == _SPOKEN_FOR, F.col("id")).otherwise(lane)
    window_spec = Window.partitionBy("meeting").orderBy("bucket", "turn", "id")
    status = (
        F.when(F.lag("bucket").over(window_spec) == F.col("bucket"), _SPOKEN_FOR)
        .when(F.lead("bucket").over(window_spec) == F.col("bucket"), _SPEAKER)
        .otherwise(_ALONE)
    )
    salted = census.withColumn("meeting", F.xxhash64("bucket", salt))
    return salted.select("bucket", "id", F.greatest("turn", status).alias("turn"))


def _emit_anchors(
    min_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's anchors with their duplicate status (``turn``) within the input chunk.

    Rows marked ``_SPOKEN_FOR`` are known to be shared, so they need not be co-located with the other rows of
    their anchor.
    """
    for rows, texts in iter_text_chunks(batches):
        fragment_batch = FragmentBatch.of(texts, min_length)
        order = np.argsort(fragment_batch.buckets, kind="stable")
        buckets = fragment_batch.buckets[order]
        row_indices = fragment_batch.owners[order]
        run_starts, counts = find_runs(buckets)
        statuses = np.full(len(buckets), _SPOKEN_FOR, np.int32)
        statuses[run_starts] = np.where(counts > 1, _SPEAKER, _ALONE)
        occurrences = pa.record_batch(
            {"bucket": buckets, "id": rows["id"].take(row_indices), "turn": statuses}
        )
        yield occurrences.filter(run_start_mask(buckets, row_indices))


def _extract_and_deduplicate_fragments(
    min_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments with shared anchors. Duplicates found within a chunk are emitted as spans only."""
    for rows, texts in iter_text_chunks(batches, _COMBINE_BUFFER_BYTES):
        fragment_batch = FragmentBatch.of(texts, min_length)
        shared_indices = np.flatnonzero(
            pc.is_in(fragment_batch.buckets, rows["shared"].flatten())
        )
        for indices in np.array_split(
            shared_indices, len(shared_indices) // _COMBINE_BUFFER_FRAGMENTS + 1
        ):
            spans, unique_fragments = deduplicate_windows(
                fragment_batch.fragments(texts, rows["key"], indices), min_length
            )
            yield from pa.concat_tables(
                [pa.table(unique_fragments), pa.table(spans)], promote_options="default"
            ).to_batches()


def _split_skewed_buckets(
    fragments: DataFrame, min_length: int, bucket_fragments: int
) -> DataFrame:
    """Explode the fragments of oversized buckets into single windows, each bucketed by a hash of all its bytes."""
    bucket_sizes = fragments.groupBy("bucket").count()
    skewed_buckets = broadcast_if_small(
        materialize(
            bucket_sizes.filter(F.col("count") > bucket_fragments).select("bucket")
        )
    )
    window_bytes = F.substring("bytes", F.col("shift") + 1, min_length)
    windows = (
        fragments.join(skewed_buckets, "bucket", "left_semi")
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.length("bytes") - min_length))
        )
        .select(
            "key",
            (F.col("start") + F.col("shift")).alias("start"),
            (F.col("start") + F.col("shift") + min_length).alias("end"),
            F.xxhash64(window_bytes).alias("bucket"),
            F.lit(0).cast("bigint").alias("lead"),
            window_bytes.alias("bytes"),
        )
    )
    return windows.unionByName(fragments.join(skewed_buckets, "bucket", "left_anti"))


def _deduplicate_buckets(
    min_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans of fragments sorted by bucket, buffering only the current bucket's distinct windows."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        spans, unique_fragments = deduplicate_windows(
            pa.concat_batches([*carryover, batch]), min_length
        )
        carryover = [
            unique_fragments.filter(
                pc.equal(unique_fragments["bucket"], batch["bucket"][-1])
            )
        ]
        yield spans


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into one sorted array per document."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens",
            F.when(F.col("start") <= prev_max_end, None).otherwise(F.col("start")),
        )
        .withColumn(
            "start",
            F.max("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )

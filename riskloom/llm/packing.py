"""Pack document pieces into fixed-size training sequences with minimal padding.

Only the length histogram is collected to the driver. The plan built from it (see ``packing_plan``) maps the
n-th piece of each length to a slot, so assigning pieces takes one ranking step and one lookup join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from riskloom.llm.frames import materialize
from riskloom.llm.packing_plan import PackingPattern, plan_packing
from riskloom.llm.tokens import TOKEN_ID_DTYPE
from riskloom.sources.tables import create_small_df

# Target number of similarly sized salt buckets for ranking pieces. Rounding adds at most one bucket per length.
_SALT_BUCKETS = 2**13


def pack_pieces(
    pieces_df: DataFrame,
    window: int = 2048,
    max_padding: float = 0.01,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, without gaps or overflow.

    ``pieces_df`` has ``doc_id``, ``start``, ``ids`` and a ``length`` from 1 to ``window``, as returned by
    ``tokens.tokenize``. Other columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Every token is placed exactly once, including those of duplicate rows and rows with null ids. Ties on id,
    start and length are broken by a hash of the atomic-typed columns. Planning scales to windows of about 8,192.

    Pieces are only split if the padding fraction would exceed ``max_padding``, in which case the input is recomputed.
    ``finish`` can transform the columns of the final pieces before the shuffle, e.g. to replace ids with a checksum.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    final_pieces_df = materialize(finish(pieces_df))
    splits, histogram, patterns = plan_packing(
        _compute_length_histogram(final_pieces_df, window), max_padding
    )
    if splits:
        final_pieces_df = materialize(finish(_split_pieces(pieces_df, splits)))
    # A plan has at most a few patterns per length, so its size is bounded by the window.
    slots_df = create_small_df(
        final_pieces_df.sparkSession,
        _iter_pattern_slots(patterns),
        "length bigint, first_rank bigint, repeats bigint, first_sequence bigint, offset bigint",
    )
    return (
        _rank_within_length(final_pieces_df, histogram)
        .join(F.broadcast(slots_df), "length")
        .filter("rank >= first_rank and rank < first_rank + repeats")
        .selectExpr(
            "row.*", "first_sequence + rank - first_rank as sequence_id", "offset"
        )
    )


def assemble_sequences(
    packed_df: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` before padding, and the positions of its ``pieces``.

    Sequences are padded to the window unless their length is a power of two, which already batches efficiently.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    n_tokens = F.col("n_tokens")
    n_pads = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens)
    content = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    padding = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), n_pads.cast("int")
        )
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(piece)).alias("pieces"),
        )
        .withColumn("ids", F.concat(content, padding))
        .withColumn(
            "pieces", F.transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )


def _compute_length_histogram(pieces_df: DataFrame, window: int) -> np.ndarray:
    histogram = np.zeros(window + 1, np.int64)
    length = F.when(F.col("length").between(1, window), F.col("length")).otherwise(0)
    for value, count in pieces_df.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
    return histogram


def _split_pieces(
    pieces_df: DataFrame, splits: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Replace each piece whose length is in ``splits`` with its parts. Each length has only a few parts."""
    parts = [
        (length, sum(sizes[:i]), part)
        for length, sizes in splits.items()
        for i, part in enumerate(sizes)
    ]
    parts_df = create_small_df(
        pieces_df.sparkSession, parts, "length bigint, skip int, part int"
    )
    skip = F.coalesce("skip", F.lit(0))
    part = F.coalesce("part", F.col("length").cast("int"))
    row = (
        F.col("row")
        .withField("start", F.col("row.start") + skip)
        .withField("length", part.cast("bigint"))
        .withField(
            "ids",
            F.substring(
                "row.ids",
                skip * TOKEN_ID_DTYPE.itemsize + 1,
                part * TOKEN_ID_DTYPE.itemsize,
            ),
        )
    )
    unsplit_df = pieces_df.select("length", F.struct("*").alias("row"))
    return (
        unsplit_df.join(F.broadcast(parts_df), "length", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _iter_pattern_slots(
    patterns: Sequence[PackingPattern],
) -> Iterator[tuple[int, ...]]:
    """Yield each slot of each pattern, with the range of piece ranks and sequence ids that it covers."""
    next_rank, first_sequence = Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length in lengths:
            yield length, next_rank[length], repeats, first_sequence, offset
            next_rank[length] += repeats
            offset += length
        first_sequence += repeats


def _rank_within_length(pieces_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths get more salt buckets to avoid skewed tasks."""
    bucket_counts = np.ceil(histogram / max(histogram.sum(), 1) * _SALT_BUCKETS).astype(
        int
    )
    n_buckets = F.get(
        F.from_json(F.lit(str(bucket_counts.tolist())), "array<int>"),
        F.col("length").cast("int"),
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), n_buckets)
    salted_df = pieces_df.select(
        "length", salt.alias("lane"), F.struct("*").alias("row")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset.alias("before"))
    )
    atomic_cols = (
        F.col("row")[field.name]
        for field in pieces_df.schema
        if isinstance(field.dataType, AtomicType)
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.start", F.xxhash64(*atomic_cols)
    )
    rank_in_bucket = F.row_number().over(bucket_window) - 1
    return (
        salted_df.withColumn("place", rank_in_bucket)
        .join(F.broadcast(offsets_df), ["length", "lane"])
        .selectExpr("length", "before + place as rank", "row")
    )

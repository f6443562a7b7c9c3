"""Hot key detection and skew-resistant joins.

A single account, model or endpoint may hold a third of a table. These operators detect such hot keys
from a bounded sample. The sample only affects partitioning and never changes the results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.scratch import stage
from riskloom.sources.tables import create_small_df

# Session settings that override the chunk size and the broadcast threshold.
CHUNK_ROWS_SETTING = "spark.riskloom.pieceRows"
BROADCAST_BYTES_SETTING = "spark.riskloom.broadcastBytes"

# A chunk is one core's share of the rows, clamped to this range. Smaller chunks are not worth the overhead.
MIN_CHUNK_ROWS = 100_000
DEFAULT_CHUNK_ROWS = 250_000
# The chunk size grows to stay within this count, which bounds every list of hot keys or of their chunks.
MAX_CHUNKS = 2**19
SAMPLES_PER_CHUNK = 32
# A key is hot, and gets split, once its rows exceed this many chunks.
HOT_KEY_THRESHOLD_CHUNKS = 1.5
MAX_BROADCAST_BYTES = 10 * 2**20
MAX_BROADCAST_ROWS = 2**20
# Distinct keys take two bits each even in well-compressed files, so files up to this size need no row count.
SKIP_COUNT_MAX_BYTES = MAX_BROADCAST_ROWS // 4
# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
SIEVE_WORDS = 2**20


@dataclass(frozen=True)
class ChunkSample:
    """A sample of ``n_rows`` rows in which ``per_piece`` sampled rows represent one chunk of ``piece_rows`` rows."""

    rows: DataFrame
    per_piece: int
    piece_rows: int
    n_rows: int


def sample_for_chunking(
    df: DataFrame, min_chunk_rows: int = MIN_CHUNK_ROWS, max_chunks: int = MAX_CHUNKS
) -> ChunkSample | None:
    """Sample ``df`` for chunking, or return None if it fits in a single task."""
    spark = df.sparkSession
    total_rows = df.count()
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    default_rows = min(max(rows_per_core, min_chunk_rows), DEFAULT_CHUNK_ROWS)
    chunk_rows = max(
        int(spark.conf.get(CHUNK_ROWS_SETTING, str(default_rows))),
        math.ceil(total_rows / max_chunks),
    )
    if total_rows <= HOT_KEY_THRESHOLD_CHUNKS * chunk_rows:
        return None
    samples_per_chunk = min(SAMPLES_PER_CHUNK, chunk_rows)
    return ChunkSample(
        df.sample(samples_per_chunk / chunk_rows, seed=1),
        samples_per_chunk,
        chunk_rows,
        total_rows,
    )


@dataclass(frozen=True)
class HotKeys:
    """The values of a key column that have too many rows for one task. Falsy if there are none."""

    key: str
    table: DataFrame | None = None
    piece_rows: int = DEFAULT_CHUNK_ROWS
    n_rows: int = 0
    """Total row count across all keys, set only if it is known to be too large for one task."""

    @classmethod
    def of(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys from a sample. There are fewer than ``MAX_CHUNKS``, so they can be broadcast."""
        sample = sample_for_chunking(df.select(F.col(key).alias("_heavy")))
        if sample is None:
            return cls(key)
        chunk_counts = sample.rows.groupBy("_heavy").agg(
            (F.count("*") / sample.per_piece).alias("_pieces")
        )
        # Collect so that every use sees the same keys, even if the sample would be recomputed.
        hot_keys = chunk_counts.filter(
            F.col("_pieces") > HOT_KEY_THRESHOLD_CHUNKS
        ).collect()
        if not hot_keys:
            return cls(key, None, sample.piece_rows, sample.n_rows)
        return cls(
            key,
            create_small_df(df.sparkSession, hot_keys, chunk_counts.schema),
            sample.piece_rows,
            sample.n_rows,
        )

    @classmethod
    def counted(cls, key_counts: DataFrame, key: str, count_col: str) -> HotKeys:
        """Detect hot keys from per-key row counts, keeping at most the ``MAX_CHUNKS`` largest."""
        chunk_rows = int(
            key_counts.sparkSession.conf.get(
                CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)
            )
        )
        chunk_counts = key_counts.select(
            F.col(key).alias("_heavy"), (F.col(count_col) / chunk_rows).alias("_pieces")
        )
        hot_keys = (
            chunk_counts.filter(F.col("_pieces") > HOT_KEY_THRESHOLD_CHUNKS)
            .orderBy(F.desc("_pieces"))
            .limit(MAX_CHUNKS)
            .collect()
        )
        return (
            cls(
                key,
                create_small_df(key_counts.sparkSession, hot_keys, chunk_counts.schema),
                chunk_rows,
            )
            if hot_keys
            else cls(key)
        )

    def __bool__(self) -> bool:
        return self.table is not None

    def pieces(self) -> dict:
        """Map each non-null hot key to the number of tasks it should be spread over."""
        hot_keys = self.table.collect() if self else []
        return {
            key: math.ceil(n_chunks) for key, n_chunks in hot_keys if key is not None
        }

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key. Requires at least one hot key."""
        return self._join(df, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._join(df, "left_anti") if self else df

    def others_by_key(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key, partitioned by key so that each task gets at most about one chunk."""
        return repartition_into_chunks(
            self.without(df), self.n_rows // self.piece_rows, self.key
        )

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add ``_pieces``, the number of tasks that the row's key should be spread over."""
        return (
            self._join(df, "left")
            .drop("_heavy")
            .withColumn("_pieces", F.expr("ceil(coalesce(_pieces, 1))"))
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.table), F.col(self.key).eqNullSafe(F.col("_heavy")), how
        )


def repartition_into_chunks(df: DataFrame, n_chunks: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` so that there is a task for each chunk.

    Spark sizes tasks by compressed bytes and caps the partition count. A task that sorts its rows several
    times holds about thirty times that size, and would spill all of it for each sort.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if n_chunks <= cores:
        return df.repartition(*keys)
    return df.repartition(cores * math.ceil(n_chunks / cores), *keys)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    The optimizer estimates size from compressed files, so the row count is also checked unless the estimate is tiny.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES))
    )
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= max_bytes and (
        estimated_bytes <= SKIP_COUNT_MAX_BYTES or df.count() <= MAX_BROADCAST_ROWS
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    heavy: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one row per join key.

    A small lookup table is broadcast. Otherwise rows with hot keys are salted by the column
    ``spread_by``, and only the lookup rows for those keys are replicated for each salt value.
    """
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    heavy = HotKeys.of(df, key) if heavy is None else heavy
    if not heavy:
        return df.join(lookup_df, key, how)
    salted_df = heavy.with_pieces(df).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), "_pieces")
    )
    replicated_df = heavy.with_pieces(lookup_df).withColumn(
        "_salt", F.expr("explode(sequence(0, _pieces - 1))")
    )
    return (
        salted_df.drop("_pieces")
        .join(replicated_df.drop("_pieces"), [key, "_salt"], how)
        .drop("_salt")
    )


def semi_join(df: DataFrame, include_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``include_df``, filtering before any shuffle.

    If there are too many keys to broadcast, only the rows that pass a Bloom filter are shuffled for the exact join.
    """
    keys_df = include_df.select(key).distinct()
    if is_broadcastable(keys_df):
        return df.join(F.broadcast(keys_df), key, "left_semi")
    return apply_bloom_filter(df, include_df, key).join(keys_df, key, "left_semi")


def anti_join(
    df: DataFrame, exclude_df: DataFrame, key: str, reread: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``exclude_df``. Both inputs should be cheap to read.

    If there are too many keys to broadcast, only the rows that pass a Bloom filter are shuffled for the exact join.
    More rows pass as the filter saturates, so set ``reread`` to stage the filter and that join if the result is reused.
    """
    keys_df = exclude_df.select(key)
    if is_broadcastable(keys_df):
        return df.join(F.broadcast(keys_df), key, "left_anti")
    bloom_filter = _sieve(df, keys_df, key, reread)
    false_positives = df.join(*bloom_filter, "left_semi").join(
        keys_df, key, "left_anti"
    )
    return (stage(false_positives) if reread else false_positives).unionByName(
        df.join(*bloom_filter, "left_anti")
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, reread: bool = False
) -> DataFrame:
    """Filter ``df`` with a blocked Bloom filter built from ``keys_df``, without shuffling ``df``.

    The filter's size is bounded, and false positives are rare up to a few million keys. Set ``reread`` to stage
    the filter if the result is reused.
    """
    return df.join(*_sieve(df, keys_df, key, reread), "left_semi")


def _sieve(
    df: DataFrame, keys_df: DataFrame, key: str, reread: bool = False
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter and return its words along with the join condition that tests membership."""
    # Match the key types, because equal integers of different widths have different hashes.
    keys_df = keys_df.select(F.col(key).try_cast(df.schema[key].dataType).alias(key))
    hash_sql = f"xxhash64(`{key}`)"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 32), {SIEVE_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
            for i in range(4)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return F.broadcast(stage(bloom_df) if reread else bloom_df), might_contain


def split_into_overlapping_blocks(
    df: DataFrame, position_col: str, block_size: int, overlap: int
) -> DataFrame:
    """Split groups whose rows are numbered from 1 into blocks with a lookback of ``overlap`` rows.

    Adds ``_block``, and copies each block's last rows into the next with ``_is_copy`` set. A window partitioned
    by group and block then holds at most ``block_size + overlap`` rows, regardless of the group's size.
    """
    first_block = f"(`{position_col}` - 1) div {block_size}"
    last_block = f"(`{position_col}` - 1 + {overlap}) div {block_size}"
    blocks_df = df.withColumn(
        "_block", F.expr(f"explode(sequence({first_block}, {last_block}))")
    )
    return blocks_df.withColumn("_is_copy", F.expr(f"_block > {first_block}"))

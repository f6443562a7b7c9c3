"""Exact, skew-tolerant window functions (sums, maxima and lead) over ordered groups of any size.

A Spark window sorts each group in one task. ``with_window_scans`` splits large groups into range chunks,
runs the window within each chunk, and adjusts the result using one summary row from each of the group's
other chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from riskloom.functions.times import ISO_JSON_OPTIONS
from riskloom.operators.frames import null_safe_join
from riskloom.operators.skew import (
    HOT_KEY_THRESHOLD_CHUNKS,
    MIN_CHUNK_ROWS,
    repartition_into_chunks,
    sample_for_chunking,
)

# A window without partition keys leaves all other cores idle, so smaller chunks are worth the overhead.
MIN_UNKEYED_CHUNK_ROWS = 10_000
# Bounds the sample, the split points and the chunk summary table, regardless of input size.
MAX_SPLIT_POINTS = 2**15

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed so that the chunks of a group can be computed independently."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value within one chunk."""
    summary: Callable[[Sequence[str]], Column]
    """Given the order columns, aggregates a chunk into the summary that other chunks need."""
    across: Callable[[str, WindowSpec], Column]
    """Computes a chunk's carry-in value from the chunk summaries of its group."""
    combine: Callable[[Column, Column], Column]
    """Merges the local and carry-in values into the final result."""


def total(value: str = "1") -> WindowScan:
    """Return a scan for the inclusive running sum of a SQL expression; by default, the 1-based row number."""
    return WindowScan(
        lambda window: F.sum(F.expr(value)).over(window.rowsBetween(_START, 0)),
        lambda order: F.sum(F.expr(value)),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_START, -1)),
        lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def group_total(value: str = "1") -> WindowScan:
    """Return a scan for the sum of a SQL expression over the whole group; by default, the group's row count."""
    return WindowScan(
        lambda window: F.sum(F.expr(value)).over(window.rowsBetween(_START, _END)),
        lambda order: F.sum(F.expr(value)),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_START, _END)),
        lambda local, carry: F.coalesce(carry, local),
    )


def highest(value: str) -> WindowScan:
    """Return a scan for the inclusive running maximum of a SQL expression, ignoring nulls."""
    return WindowScan(
        lambda window: F.max(F.expr(value)).over(window.rowsBetween(_START, 0)),
        lambda order: F.max(F.expr(value)),
        lambda summary, window: F.max(summary).over(window.rowsBetween(_START, -1)),
        F.greatest,
    )


def group_highest(value: str) -> WindowScan:
    """Return a scan for the maximum of a SQL expression over the whole group, ignoring nulls."""
    return WindowScan(
        lambda window: F.max(F.expr(value)).over(window.rowsBetween(_START, _END)),
        lambda order: F.max(F.expr(value)),
        lambda summary, window: F.max(summary).over(window.rowsBetween(_START, _END)),
        F.greatest,
    )


def following(value: str) -> WindowScan:
    """Return a scan for the next non-null value of a SQL expression after the current row, or null if none."""

    def first_non_null(order: Sequence[str]) -> Column:
        # Avoid min_by where possible: a struct in the aggregation buffer makes each task sort all its input.
        if list(order) == [value]:
            return F.min(F.expr(value))
        return F.min_by(
            F.expr(value), F.when(F.expr(value).isNotNull(), F.struct(*order))
        )

    return WindowScan(
        lambda window: F.expr(f"lead({value}) ignore nulls").over(window),
        first_non_null,
        lambda summary, window: F.expr(f"lead({summary}) ignore nulls").over(window),
        F.coalesce,
    )


def with_window_scans(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
    n_tasks: int | None = None,
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted by ``order`` ascending.

    ``rows`` is counted and sampled first, then read twice more if a group must be split, so it should
    be cheap to read. Otherwise pass ``like``, a cheaper DataFrame with a similar distribution of key and
    order values. The chunks are sorted in about ``n_tasks`` tasks; by default Spark chooses the number.
    """
    splits = _SplitPoints.find(rows if like is None else like, keys, order)
    if splits is None:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: scan.within(group_window) for name, scan in scans.items()}
        )

    carry_window = Window.partitionBy(*keys).orderBy("_piece")
    # At most two rows per split point, so this is bounded and safe to broadcast.
    carry_df = (
        splits.number_pieces(rows.filter(splits.in_cut_group))
        .groupBy(*keys, "_piece")
        .agg(*(scan.summary(order).alias(name) for name, scan in scans.items()))
        .select(
            *keys,
            "_piece",
            *(
                scan.across(name, carry_window).alias(f"_given_{name}")
                for name, scan in scans.items()
            ),
        )
    )
    chunk_window = Window.partitionBy(*keys, "_piece").orderBy(*order)
    chunked_df = splits.number_pieces(rows)
    chunked_df = (
        repartition_into_chunks(chunked_df, n_tasks, *keys, "_piece")
        if n_tasks
        else chunked_df
    )
    local_df = chunked_df.withColumns(
        {name: scan.within(chunk_window) for name, scan in scans.items()}
    )
    return (
        null_safe_join(local_df, F.broadcast(carry_df), [*keys, "_piece"], "left")
        .withColumns(
            {
                name: scan.combine(F.col(name), F.col(f"_given_{name}"))
                for name, scan in scans.items()
            }
        )
        .drop("_piece", *(f"_given_{name}" for name in scans))
    )


@dataclass(frozen=True)
class _SplitPoints:
    """Range boundaries that split large groups into chunks, sorted ascending by key and order columns."""

    points: Sequence[str]
    schema: StructType
    in_cut_group: Column

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> _SplitPoints | None:
        """Pick evenly spaced split points for each large group from a sample. Return None if no group is large."""
        sort_keys_df = rows.select(*keys, *order)
        sample = sample_for_chunking(
            sort_keys_df,
            MIN_CHUNK_ROWS if keys else MIN_UNKEYED_CHUNK_ROWS,
            MAX_SPLIT_POINTS,
        )
        if sample is None:
            return None
        window = Window.partitionBy(*keys).orderBy(*order)
        is_hot_key = (
            F.count("*").over(window.rowsBetween(_START, _END))
            > HOT_KEY_THRESHOLD_CHUNKS * sample.per_piece
        )
        group_hash = f"xxhash64({', '.join(['0', *keys])})"
        sorted_points = F.sort_array(F.collect_list(F.struct(*keys, *order)))
        points, hashes = (
            sample.rows.withColumn(
                "_is_cut",
                is_hot_key & (F.row_number().over(window) % sample.per_piece == 0),
            )
            .filter("_is_cut")
            .agg(
                F.transform(
                    sorted_points, lambda point: F.to_json(point, ISO_JSON_OPTIONS)
                ),
                F.expr(f"collect_set({group_hash})"),
            )
            .first()
        )
        if not points:
            return None
        return cls(
            points,
            sort_keys_df.schema,
            F.expr(f"{group_hash} in ({', '.join(f'{value}L' for value in hashes)})"),
        )

    def number_pieces(self, rows: DataFrame) -> DataFrame:
        """Add the chunk index ``_piece``, which is the number of split points at or before the row.

        This is a binary search in generated code: each step looks up one split point in a constant array.
        """
        sort_key = F.struct(*self.schema.names)
        rows = rows.withColumn("_piece", F.lit(0))
        for bit in reversed(range(len(self.points).bit_length())):
            level_json = f"[{','.join(self.points[2**bit - 1 :: 2 ** (bit + 1)])}]"
            pivot = F.get(
                F.from_json(
                    F.lit(level_json), ArrayType(self.schema), ISO_JSON_OPTIONS
                ),
                "_piece",
            )
            next_bit = F.when(pivot <= sort_key, 1).otherwise(0)
            rows = rows.withColumn("_piece", F.expr("2 * _piece") + next_bit)
        return rows

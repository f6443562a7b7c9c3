"""Per-account window calculations over preceding rows, in any given sort order.

``compute_account_windows`` needs one shuffle and suits typical accounts. ``compute_account_windows_chunked``
adds the same columns for skewed accounts that are too large for one task:

* ``_position``, the 1-based row number within the account;
* the first-occurrence flags and cumulative distinct counts in ``NOVELTY_FEATURES``;
* ``_mean_before``, the mean of up to five previous amounts;
* one column per additional scan, and ``_previous``, the previous row's value of ``_latest``;
* one rolling count per entry of ``window_widths_us``: the rows so far that are less than that many microseconds older.
  These require a sort order that starts with ``_us``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.operators.frames import union_all
from riskloom.operators.ordered import WindowScan, with_window_scans, total
from riskloom.operators.skew import (
    repartition_into_chunks,
    split_into_overlapping_blocks,
)
from riskloom.sources.scratch import stage

RECENT_AMOUNT_ROWS = 5

# Maps each tracked column to its first-occurrence flag and cumulative distinct count columns.
NOVELTY_FEATURES = {
    "device_id": ("is_new_device", "cumulative_distinct_devices"),
    "merchant_category": (
        "is_new_merchant_category",
        "cumulative_distinct_merchant_categories",
    ),
}


def compute_account_windows(
    df: DataFrame,
    order_cols: Sequence[str],
    scans: Mapping[str, WindowScan],
    window_widths_us: Mapping[str, int],
) -> DataFrame:
    """Compute each account's window columns in a single task. Input already partitioned by account is not reshuffled."""
    account_window = Window.partitionBy("account_id").orderBy(*order_cols)
    first_seen_flags = {
        flag: F.col(column).isNotNull()
        & (F.row_number().over(account_window.partitionBy("account_id", column)) == 1)
        for column, (flag, _) in NOVELTY_FEATURES.items()
    }
    all_scans = {
        "_position": total(),
        **{count: total(flag) for flag, count in NOVELTY_FEATURES.values()},
        **scans,
    }
    # Spark recomputes a sliding frame for every row, which is quadratic during a burst. An expanding
    # frame is updated incrementally, so count the rows that have left the window instead.
    time_window = account_window.orderBy(order_cols[0])
    expired_counts = {
        name: F.count("*").over(
            time_window.rangeBetween(Window.unboundedPreceding, -width)
        )
        for name, width in window_widths_us.items()
    }
    return (
        df.withColumns(
            {
                flag: is_first.cast("bigint")
                for flag, is_first in first_seen_flags.items()
            }
        )
        .withColumns(
            {name: scan.within(account_window) for name, scan in all_scans.items()}
        )
        .withColumns(_lookback_columns(account_window))
        .withColumns(
            {
                name: F.col("_position") - n_expired
                for name, n_expired in expired_counts.items()
            }
        )
    )


def compute_account_windows_chunked(
    df: DataFrame,
    order_cols: Sequence[str],
    scans: Mapping[str, WindowScan],
    window_widths_us: Mapping[str, int],
    chunk_rows: int,
) -> DataFrame:
    """Compute the window columns for accounts of any size, with about ``chunk_rows`` rows per task.

    Every unbounded lookback becomes a running total over an event log. In addition to the input rows, the log
    has an event for each value's first occurrence and one for each row's expiry from a time window. Those
    events carry only the ordering columns, so scans must read their values from other columns.
    """
    staged_df = stage(df)
    n_chunks = staged_df.count() // chunk_rows
    # On timestamp ties, expiry events sort first, and a first-occurrence event sorts just before its own row.
    event_dfs = [
        staged_df.withColumns({"_is_current": F.lit(True), "_is_row": F.lit(True)})
    ]
    for name, width in window_widths_us.items():
        expiry_cols = {
            "_us": F.col("_us") + width,
            name: F.lit(1),
            "_is_current": F.lit(False),
            "_is_row": F.lit(False),
        }
        event_dfs.append(
            staged_df.select("account_id", *order_cols).withColumns(expiry_cols)
        )
    first_seen_dfs = [
        staged_df.filter(F.col(column).isNotNull())
        .groupBy("account_id", column)
        .agg(F.min(F.struct(*order_cols)).alias("_first"))
        .selectExpr(
            "account_id",
            "_first.*",
            f"1 as {flag}",
            "true as _is_current",
            "false as _is_row",
        )
        for column, (flag, _) in NOVELTY_FEATURES.items()
    ]
    running_totals_df = with_window_scans(
        union_all([*event_dfs, *first_seen_dfs]),
        ["account_id"],
        [order_cols[0], "_is_current", *order_cols[1:], "_is_row"],
        like=union_all(event_dfs),
        n_tasks=n_chunks,
        _position=total("int(_is_row)"),
        **{
            count: total(f"coalesce({flag}, 0)")
            for flag, count in NOVELTY_FEATURES.values()
        },
        **{
            name: total(f"int(_is_row) - coalesce({name}, 0)")
            for name in window_widths_us
        },
        **scans,
    ).filter("_is_row")

    block_window = Window.partitionBy("account_id", "_block").orderBy("_position")
    blocks_df = split_into_overlapping_blocks(
        running_totals_df, "_position", chunk_rows, RECENT_AMOUNT_ROWS
    )
    return (
        repartition_into_chunks(blocks_df, n_chunks, "account_id", "_block")
        .withColumns(
            {
                flag: F.col(count) - F.lag(count, 1, 0).over(block_window)
                for flag, count in NOVELTY_FEATURES.values()
            }
        )
        .withColumns(_lookback_columns(block_window))
        .filter("not _is_copy")
        .drop("_is_current", "_is_row", "_block", "_is_copy")
    )


def _lookback_columns(window: WindowSpec) -> dict[str, Column]:
    return {
        "_previous": F.lag("_latest").over(window),
        "_mean_before": F.avg("amount").over(
            window.rowsBetween(-RECENT_AMOUNT_ROWS, -1)
        ),
    }

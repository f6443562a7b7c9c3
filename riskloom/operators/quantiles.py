"""Exact and approximate quantiles for groups of any size.

Spark's built-in exact ``percentile`` and ``median`` hold all of a group's distinct values in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import sql_double
from riskloom.operators.ordered import group_total, with_window_scans, total

# At this accuracy, the sketch's rank error is at most 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 5 / SKETCH_ACCURACY


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, like: DataFrame | None = None
) -> DataFrame:
    """Return each group's distinct values with the cumulative row count ``n_through`` and group size ``n_values``."""
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_copies"))
    scans = {"n_through": total("_copies"), "n_values": group_total("_copies")}
    return with_window_scans(
        value_counts, keys, [value_col], df if like is None else like, **scans
    )


def value_at(value_col: str, rank_expr: str) -> Column:
    """Aggregate ``rank_values`` output to the value at a 1-based ascending rank, given as a SQL expression."""
    return F.expr(f"min(`{value_col}`) filter (where n_through >= {rank_expr})")


def nearest_rank_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, probabilities: Mapping[str, str]
) -> DataFrame:
    """Compute nearest-rank quantiles per group. Probabilities are decimal strings to avoid floating-point error."""
    rank_exprs = {}
    for name, probability in probabilities.items():
        numerator, denominator = Fraction(probability).as_integer_ratio()
        rank_exprs[name] = (
            f"(n_values * {numerator} + {denominator - 1}) div {denominator}"
        )
    quantile_cols = (
        value_at(value_col, rank_expr).alias(name)
        for name, rank_expr in rank_exprs.items()
    )
    return rank_values(df, keys, value_col).groupBy(*keys).agg(*quantile_cols)


def interpolated_quantiles(
    df: DataFrame, probability: float
) -> dict[str, tuple[int, float | None]]:
    """Return each column's non-null count and exact quantile, using linear interpolation.

    A sketch first gives bounds that are guaranteed to bracket the quantile. Values outside them are
    clamped to the bounds, so only a small fraction of the rows is shuffled and sorted.
    """
    bracket_probs = [
        max(probability - _BRACKET_MARGIN, 0.0),
        min(probability + _BRACKET_MARGIN, 1.0),
    ]
    sketches = df.agg(
        *(
            F.struct(F.count(name), approx_quantiles(name, bracket_probs))
            for name in df.columns
        )
    ).first()
    results, stack_args = {}, []
    for name, (count, bracket) in zip(df.columns, sketches, strict=True):
        results[name] = count, None
        # With few values, the bracket would be narrower than the gap between the two interpolation points.
        low, high = bracket if count >= SKETCH_ACCURACY else (-math.inf, math.inf)
        stack_args += [
            f"'{name}'",
            f"`{name}`",
            *map(sql_double, (low, high, (count - 1) * probability)),
        ]
    unpivoted_df = df.selectExpr(
        f"stack({len(results)}, {', '.join(stack_args)}) as (name, value, low, high, step)"
    ).dropna()
    clamped_df = unpivoted_df.withColumn(
        "value", F.expr("least(greatest(value, low), high)")
    )
    neighbours_df = (
        rank_values(
            clamped_df,
            ["name", "step"],
            "value",
            like=unpivoted_df.filter("value > low and value < high"),
        )
        .groupBy("name", "step")
        .agg(value_at("value", "floor(step) + 1"), value_at("value", "ceil(step) + 1"))
    )
    for name, position, lower, upper in neighbours_df.collect():
        results[name] = results[name][0], lower * (1 - position % 1) + upper * (
            position % 1
        )
    return results


def approx_quantiles(
    column: Column | str, probabilities: float | Sequence[float]
) -> Column:
    """Aggregate to approximate quantiles using a bounded-size, mergeable sketch. Each result is an input value."""
    return F.percentile_approx(column, probabilities, SKETCH_ACCURACY)

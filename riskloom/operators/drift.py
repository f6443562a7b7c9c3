"""Drift metrics between a baseline distribution and current data.

The comparisons take both sides in long format: the key columns that identify a series, and ``value``. They
operate on counts per distinct value, and are exact over all rows unless their name says otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import sql_double
from riskloom.operators.frames import union_all
from riskloom.operators.matrix import unpivot_inputs, compute_scaler_stats
from riskloom.operators.ordered import (
    WindowScan,
    following,
    group_total,
    highest,
    with_window_scans,
    total,
)
from riskloom.schemas import MODEL_INPUTS
from riskloom.sources.scratch import stage

DRIFT_THRESHOLD = 0.1
# A dataset is flagged as drifted when at least this share of its inputs has drifted.
DRIFTED_SHARE_THRESHOLD = 0.5
# A series with at most this many distinct values is treated as categorical, otherwise as numeric.
LOW_CARDINALITY_THRESHOLD = 5
MIN_STD = 0.001
VERDICT_COLUMNS = ("drifted_column_count", "drifted_column_share", "drift_detected")

# Critical values at the 5% level: Kolmogorov-Smirnov factor, chi-square for 3 to 5 values, and z.
KS_FACTOR = 1.358
CHI_SQUARE_CRITICAL_VALUES = (5.991, 7.815, 9.488)
Z_CRITICAL_VALUE = 1.96

# Histogram bin width on the asinh(standardized value) scale. Rounding each value to its bin
# centre changes a drift score s by at most SUMMARY_STEP / 2 * (3.5 + s).
SUMMARY_STEP = 0.002


def compare_distributions(
    baseline_df: DataFrame, current_dfs: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Compute all distances and test statistics between the baseline and a few named numeric datasets (``side``)."""
    sides = {"base": baseline_df, **current_dfs}
    scans = {f"{side}_through": total(side) for side in sides}
    aligned_df = _align_value_counts(
        sides,
        keys,
        _next=following("value"),
        _base_sum=group_total("base * value"),
        **scans,
    )

    def statistics_sql(side: str) -> str:
        cdf_diff = f"abs(base_through / base_n - {side}_through / {side}_n)"
        expected = f"({side}_n * (base / base_n))"
        pooled = f"((base + {side}) / (base_n + {side}_n))"
        std_error = f"sqrt({pooled} * (1 - {pooled}) * (1 / base_n + 1 / {side}_n))"
        return f"""struct(
            '{side}' as side,
            max({side}_n) as n_current,
            count_if(base + {side} > 0) as n_values,
            coalesce(sum({cdf_diff} * (_next - value)), 0) as distance,
            {_jensen_shannon_sql(f"sum({_divergence_sql(side)})")} as jensen_shannon,
            max({cdf_diff}) as ks,
            sum(if(base > 0, pow({side} - {expected}, 2) / {expected}, if({side} > 0, double('inf'), 0))) as chi_square,
            coalesce(max(try_divide(abs(base / base_n - {side} / {side}_n), {std_error})), 0) as z)"""

    return (
        aligned_df.groupBy(*keys)
        .agg(
            *_baseline_statistics(),
            F.expr(f"array({', '.join(map(statistics_sql, current_dfs))}) as _sides"),
        )
        .selectExpr("* except (_sides)", "inline(_sides)")
    )


def compare_categorical(
    baseline_df: DataFrame, current_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the Jensen-Shannon distance between both sides' value frequencies, for values of any type."""
    return (
        _align_value_counts({"base": baseline_df, "now": current_df}, keys)
        .groupBy(*keys)
        .agg(
            F.expr("max(base_n) as n_baseline"),
            F.expr("max(now_n) as n_current"),
            F.expr("count(*) as n_values"),
            F.expr(_jensen_shannon_sql(f"sum({_divergence_sql('now')})")).alias(
                "drift_score"
            ),
        )
    )


def compare_periods(
    baseline_df: DataFrame, current_df: DataFrame, keys: Sequence[str], period: str
) -> DataFrame:
    """Compute the Wasserstein and Jensen-Shannon distances between the baseline and each current ``period``.

    The baseline is not replicated per period. The Wasserstein distance equals the area between
    the two quantile functions. A current value x covers the baseline's ranks from a to b, of which
    those up to c hold smaller values. With S(r) the sum of the baseline's r smallest values, x
    contributes x(2c - a - b) + S(a) + S(b) - 2 S(c) to the area, and S is looked up in one cumulative sum.
    """
    base_counts = baseline_df.groupBy(*keys, "value").agg(F.count("*").alias("base"))
    current_counts = stage(
        current_df.groupBy(*keys, period, "value").agg(F.count("*").alias("now"))
    )
    current_counts = with_window_scans(
        current_counts,
        [*keys, period],
        ["value"],
        now_through=total("now"),
        now_n=group_total("now"),
    )
    # Baseline rows have a null period, so they sort before the current rows with the same value.
    cumulative_df = stage(
        with_window_scans(
            stage(base_counts.unionByName(current_counts, allowMissingColumns=True)),
            keys,
            ["value", period],
            base_through=total("coalesce(base, 0)"),
            base_n=group_total("base"),
            _sum_through=total("base * value"),
            _base_sum=group_total("base * value"),
            _nearest=highest("if(base > 0, struct(value, base), null)"),
        )
        .filter("base_n > 0")
        .withColumn("_nearest", F.expr("if(now is not null, _nearest, null)"))
    )
    base_counts = cumulative_df.filter("base is not null")
    current_counts = cumulative_df.filter("now is not null").selectExpr(
        "* except (base)",
        "if(_nearest.value = value, _nearest.base, 0) as base",
        "(now_through - now) / now_n * base_n as _a",
        "now_through / now_n * base_n as _b",
        "least(greatest(base_through, _a), _b) as _c",
    )

    # S is piecewise linear, with breakpoints at the ranks where the baseline's value changes.
    segments_df = base_counts.selectExpr(
        *keys,
        "double(base_through - base) as _rank",
        "struct(value, base_through, _sum_through) as _line",
    )
    # Except where the two distributions cross, c equals a or b and needs no separate lookup.
    rank_weights = (
        "_a, if(_c = _a, -1, 1), _b, if(_c = _b, -1, 1), _c, if(_c in (_a, _b), 0, -2)"
    )
    lookups_df = current_counts.selectExpr(
        *keys, period, "value", f"stack(3, {rank_weights}) as (_rank, _weight)"
    ).filter("_weight != 0")
    area = "_weight * (_on._sum_through + (_rank - _on.base_through) * _on.value - _rank * value)"
    areas_df = (
        with_window_scans(
            segments_df.unionByName(lookups_df, allowMissingColumns=True),
            keys,
            ["_rank", period],
            _on=highest("_line"),
        )
        .filter("_weight is not null")
        .groupBy(*keys, period)
        .agg(F.expr(f"sum({area}) as _area"))
    )
    # Each baseline value missing from a period contributes its relative frequency times ln 2.
    divergence = (
        f"sum({_divergence_sql('now')}) + (1 - sum(base) / max(base_n)) * ln(2)"
    )
    period_stats_df = current_counts.groupBy(*keys, period).agg(
        F.expr("max(now_n) as n_current"),
        F.expr("count_if(base = 0) as _n_new_values"),
        F.expr(_jensen_shannon_sql(divergence)).alias("jensen_shannon"),
    )
    baseline_stats_df = base_counts.groupBy(*keys).agg(
        *_baseline_statistics(), F.expr("count(*) as _n_base_values")
    )
    return (
        period_stats_df.join(areas_df, [*keys, period])
        .join(baseline_stats_df, list(keys))
        .selectExpr(
            "* except (_area, _n_new_values, _n_base_values)",
            "_n_base_values + _n_new_values as n_values",
            "greatest(_area / n_baseline, 0) as distance",
        )
    )


def numeric_score() -> Column:
    """Return the Wasserstein ``distance`` normalized by the baseline's standard deviation."""
    return F.expr(f"distance / greatest(baseline_std, {sql_double(MIN_STD)})")


def with_drift_scores(
    comparison_df: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Add ``method``, selected by cardinality, along with its ``drift_score`` and the ``drifted`` flag."""
    is_numeric = F.col("n_values") > LOW_CARDINALITY_THRESHOLD
    score = F.when(is_numeric, numeric_score()).otherwise(F.col("jensen_shannon"))
    method = F.when(is_numeric, "wasserstein").otherwise("jensen_shannon")
    return comparison_df.withColumns(
        {"method": method, "drift_score": score, "drifted": score >= threshold}
    )


def with_dataset_drift(drift_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the dataset-level drift columns to a table with one row per input and ``by`` group."""
    count = F.count_if("drifted").over(Window.partitionBy(*by))
    share = count / len(MODEL_INPUTS)
    return drift_df.withColumns(
        dict(
            zip(
                VERDICT_COLUMNS,
                (count, share, share >= DRIFTED_SHARE_THRESHOLD),
                strict=True,
            )
        )
    )


def with_significance_tests(comparison_df: DataFrame) -> DataFrame:
    """Add a significance test at the 5% level, selected by cardinality. Intended for small baselines."""
    tests_sql = f"""inline(array(case
        when n_values > {LOW_CARDINALITY_THRESHOLD} then named_struct('method', 'ks', 'statistic', ks,
            'critical_value', {KS_FACTOR}d * sqrt((n_baseline + n_current) / n_baseline / n_current))
        when n_values > 2 then named_struct('method', 'chi_square', 'statistic', chi_square,
            'critical_value', double(get(array{CHI_SQUARE_CRITICAL_VALUES}, int(n_values) - 3)))
        else named_struct('method', 'z', 'statistic', z, 'critical_value', {Z_CRITICAL_VALUE}d) end))"""
    return comparison_df.selectExpr("*", tests_sql).withColumn(
        "drifted", F.expr("statistic > critical_value")
    )


def find_low_cardinality_candidates(matrix: DataFrame) -> list[str]:
    """Return the inputs with at most ``LOW_CARDINALITY_THRESHOLD`` distinct values, to avoid shuffling the rest."""
    candidates_df = _sketch_distinct_values(matrix).filter(
        F.theta_sketch_estimate("distinct_values") <= LOW_CARDINALITY_THRESHOLD
    )
    return [
        MODEL_INPUTS[row.input_index]
        for row in candidates_df.select("input_index").collect()
    ]


def summarize(matrix: DataFrame, grid: DataFrame | None = None) -> DataFrame:
    """Summarize a model matrix as one row per input, with a histogram of its values in ``cells``.

    Bins are narrow near the mean and widen in proportion to the distance from it. Among n rows, no value is more
    than sqrt(n) standard deviations from the mean, so a trillion rows fill under 15,000 bins per input.
    Pass an earlier summary as ``grid`` to reuse its bins.
    """
    if grid is None:
        grid = stage(
            compute_scaler_stats(matrix).withColumn(
                "divisor", F.greatest("std", F.lit(MIN_STD))
            )
        )
    # Small enough to broadcast: one row per input.
    scaling_df = F.broadcast(grid.select("input_index", "mean", "divisor"))
    bin_sql = f"int(rint(asinh((value - mean) / divisor) / {SUMMARY_STEP}d)) as cell"
    return (
        unpivot_inputs(matrix)
        .join(scaling_df, "input_index")
        .groupBy("input_index", F.expr(bin_sql))
        .agg(F.count("*").alias("weight"))
        .groupBy("input_index")
        .agg(F.collect_list(F.struct("cell", "weight")).alias("cells"))
        .join(_sketch_distinct_values(matrix), "input_index")
        .join(scaling_df, "input_index")
    )


def compare_summaries(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Estimate ``drift_score`` and ``n_values`` per input from two summaries with the same bins."""

    def with_row_count(summary_df: DataFrame, side: str) -> DataFrame:
        row_count = "aggregate(cells.weight, 0L, (sum, weight) -> sum + weight)"
        return summary_df.selectExpr(
            "input_index",
            f"struct(cells, distinct_values) as {side}",
            f"{row_count} as n_{side}",
        )

    joined_df = with_row_count(baseline_df, "baseline").join(
        with_row_count(current_df, "current"), "input_index"
    )
    cdf_steps_df = joined_df.selectExpr(
        "* except (baseline, current)",
        "theta_sketch_estimate(theta_union(baseline.distinct_values, current.distinct_values)) as n_values",
        """inline(concat(
            transform(baseline.cells, own -> struct(own.cell, own.weight / n_baseline as step)),
            transform(current.cells, own -> struct(own.cell, -own.weight / n_current as step))))""",
    ).withColumn("centre", F.sinh(F.col("cell") * SUMMARY_STEP))
    # The number of bins per input is bounded, so a regular window is safe.
    bin_window = Window.partitionBy("input_index").orderBy("cell", "step")
    area = F.abs(F.sum("step").over(bin_window)) * (
        F.lead("centre").over(bin_window) - F.col("centre")
    )
    per_input = cdf_steps_df.withColumn("area", area).groupBy(
        "input_index", "n_baseline", "n_current", "n_values"
    )
    return per_input.agg(F.sum("area").alias("drift_score"))


def _sketch_distinct_values(matrix: DataFrame) -> DataFrame:
    """Build a small, mergeable theta sketch per input, which is exact for up to 32 distinct values."""
    return (
        unpivot_inputs(matrix)
        .groupBy("input_index")
        .agg(F.theta_sketch_agg("value", 5).alias("distinct_values"))
    )


def _align_value_counts(
    sides: Mapping[str, DataFrame], keys: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Return one row per series and distinct value, with each side's count and its series total as ``<side>_n``.

    Series with an empty side are dropped.
    """
    tagged_df = union_all(
        df.selectExpr(*keys, "value", f"{index} as _side")
        for index, df in enumerate(sides.values())
    )
    count_exprs = (
        F.expr(f"count_if(_side = {index}) as {side}")
        for index, side in enumerate(sides)
    )
    counts_df = stage(tagged_df.groupBy(*keys, "value").agg(*count_exprs))
    totals = {f"{side}_n": group_total(side) for side in sides}
    return with_window_scans(counts_df, keys, ["value"], **totals, **scans).filter(
        " and ".join(f"{name} > 0" for name in totals)
    )


def _baseline_statistics() -> list[Column]:
    return [
        F.expr("max(base_n) as n_baseline"),
        F.expr(
            "sqrt(sum(base / base_n * pow(value - _base_sum / base_n, 2))) as baseline_std"
        ),
    ]


def _divergence_sql(side: str) -> str:
    p, q = "(base / base_n)", f"({side} / {side}_n)"
    return " + ".join(
        f"if({share} > 0, {share} * ln(2 * {share} / ({p} + {q})), 0)"
        for share in (p, q)
    )


def _jensen_shannon_sql(divergence: str) -> str:
    return f"sqrt(greatest(({divergence}) / 2, 0))"

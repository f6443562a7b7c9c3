"""Serving statistics from the gateway's request log.

The sliding-window panels take request counts: each row represents ``n`` requests with the same attributes in
one five-second ``pane``. Requests are pre-aggregated per pane, and only those sums are exploded into windows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import (
    SECOND_US,
    epoch_micros,
    from_epoch_seconds,
    period_start,
)
from riskloom.operators import quantiles
from riskloom.operators.frames import union_all

PREDICT_PATH = "/predict"
PANE_SECONDS = 5
RATE_SECONDS = 60
FLAG_RATE_SECONDS = 300

# Inclusive upper bounds of the service's latency histogram, in seconds.
LATENCY_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 10)
PANEL_PERCENTILES = (50, 95, 99)
SUMMARY_PERCENTILES = ("50", "66", "75", "80", "90", "95", "98", "99", "99.9", "99.99")

TARGET_REQUESTS_PER_SECOND = 500
TARGET_P99_SECONDS = 0.05


def to_request_counts(request_log: DataFrame) -> DataFrame:
    """Map each request to a row with ``n = 1``. ``bucket`` is its zero-based latency bucket; the last is overflow."""
    bucket_sql = " + ".join(
        f"int(duration_seconds > {bound}d)" for bound in LATENCY_BUCKETS
    )
    return request_log.withColumn("pane", period_start("ts", PANE_SECONDS)).selectExpr(
        "pane",
        "path",
        "status_code",
        "is_fraud",
        "model",
        f"{bucket_sql} as bucket",
        "1L as n",
    )


def merge_request_counts(tallied: DataFrame) -> DataFrame:
    """Sum ``n`` over rows that match on all other columns."""
    return tallied.groupBy(*tallied.drop("n").columns).agg(F.sum("n").alias("n"))


def request_rate(tallied: DataFrame) -> DataFrame:
    """Compute requests per second by path and status over a one-minute sliding window."""
    return _rate_per_second(tallied, ["path", "status_code"], "n_requests")


def outcome_rate(tallied: DataFrame) -> DataFrame:
    """Compute predictions per second by decision over a one-minute sliding window."""
    return _rate_per_second(
        tallied.filter("is_fraud is not null"), ["is_fraud"], "n_predictions"
    )


def inference_rate(tallied: DataFrame) -> DataFrame:
    """Compute inferences per second by served model over a one-minute sliding window."""
    return _rate_per_second(
        tallied.filter("model is not null"), ["model"], "n_inferences"
    )


def flag_rate(tallied: DataFrame) -> DataFrame:
    """Compute the fraction of predictions flagged as fraud over a five-minute sliding window."""
    sum_exprs = {"n_predictions": "n", "n_flagged": "if(is_fraud, n, 0)"}
    windowed_df = _sliding_window_sums(
        tallied.filter("is_fraud is not null"), FLAG_RATE_SECONDS, [], sum_exprs
    )
    return windowed_df.withColumn("flag_rate", F.expr("n_flagged / n_predictions"))


def latency_quantiles(tallied: DataFrame) -> DataFrame:
    """Estimate scoring latency quantiles over a one-minute sliding window, interpolating linearly within histogram buckets."""
    sum_exprs = {
        f"_through_{index}": f"if(bucket <= {index}, n, 0)"
        for index in range(len(LATENCY_BUCKETS))
    }
    windowed_df = _sliding_window_sums(
        tallied.filter(F.col("path") == PREDICT_PATH),
        RATE_SECONDS,
        [],
        {"n_requests": "n", **sum_exprs},
    )

    def percentile_sql(percentile: int) -> str:
        # Counts are scaled by 100 so that the rank stays an integer.
        rank = f"n_requests * {percentile}"
        buckets = zip(
            ["0", *sum_exprs],
            sum_exprs,
            [0, *LATENCY_BUCKETS],
            LATENCY_BUCKETS,
            strict=False,
        )
        cases = " ".join(
            f"when {cum_count} * 100 >= {rank}"
            f" then {low}d + ({high}d - {low}d) * (({rank} - {prev_cum_count} * 100) / (({cum_count} - {prev_cum_count}) * 100))"
            for prev_cum_count, cum_count, low, high in buckets
        )
        return f"case {cases} else {LATENCY_BUCKETS[-1]}d end as p{percentile}"

    return windowed_df.selectExpr(
        "window_start",
        "window_end",
        "n_requests",
        *map(percentile_sql, PANEL_PERCENTILES),
    )


def build_dashboard_panels(tallied: DataFrame) -> DataFrame:
    """Union all five panels into one table with ``panel``, ``series``, ``window_end`` and ``metric_value``."""
    percentile_pairs = ", ".join(
        f"'p{percentile}', p{percentile}" for percentile in PANEL_PERCENTILES
    )
    stack_exprs = {
        request_rate: "stack(1, concat(path, ' ', status_code), per_second)",
        latency_quantiles: f"stack({len(PANEL_PERCENTILES)}, {percentile_pairs})",
        flag_rate: "stack(1, 'flagged', flag_rate)",
        outcome_rate: "stack(1, string(is_fraud), per_second)",
        inference_rate: "stack(1, model, per_second)",
    }
    panel_dfs = (
        panel_fn(tallied).selectExpr(
            f"'{panel_fn.__name__}' as panel",
            f"{stack_expr} as (series, metric_value)",
            "window_end",
        )
        for panel_fn, stack_expr in stack_exprs.items()
    )
    return union_all(panel_dfs).select("panel", "series", "window_end", "metric_value")


def summarize_latency(request_log: DataFrame) -> DataFrame:
    """Compute volume, failures, throughput and exact latency percentiles per endpoint and overall."""
    requests = request_log.selectExpr(
        "explode(array(concat(method, ' ', path), 'Aggregated')) as endpoint",
        "duration_seconds * 1000 as ms",
        "status_code",
    )
    probabilities = {
        f"p{percentile.replace('.', '')}_ms": f"{percentile}e-2"
        for percentile in SUMMARY_PERCENTILES
    }
    totals = requests.groupBy("endpoint").agg(
        F.expr("count(*) as n_requests"),
        F.expr("count_if(status_code >= 400) as n_failures"),
        F.expr("avg(ms) as mean_ms"),
        F.expr("min(ms) as min_ms"),
        F.expr("max(ms) as max_ms"),
    )
    time_range = request_log.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    elapsed_seconds = time_range.select(
        (epoch_micros("last") - epoch_micros("first")) / SECOND_US
    ).scalar()
    return totals.join(
        quantiles.nearest_rank_quantiles(requests, ["endpoint"], "ms", probabilities),
        "endpoint",
    ).withColumns(
        {
            f"{metric}_per_second": F.try_divide(f"n_{metric}", elapsed_seconds)
            for metric in ("requests", "failures")
        }
    )


def check_latency_slo(
    request_log: DataFrame,
    target_rps: float = TARGET_REQUESTS_PER_SECOND,
    target_p99_seconds: float = TARGET_P99_SECONDS,
) -> DataFrame:
    """Check each calendar minute of scoring traffic against the load and latency targets, using approximate quantiles."""
    return (
        request_log.filter(F.col("path") == PREDICT_PATH)
        .groupBy(period_start("ts", 60).alias("_minute"))
        .agg(
            F.count("*").alias("n_requests"),
            quantiles.approx_quantiles(
                "duration_seconds",
                [percentile / 100 for percentile in PANEL_PERCENTILES],
            ).alias("_values"),
        )
        .withColumn("minute_start", from_epoch_seconds(F.col("_minute")))
        .selectExpr(
            "minute_start",
            "n_requests",
            "n_requests / 60 as per_second",
            *(
                f"_values[{index}] as p{percentile}"
                for index, percentile in enumerate(PANEL_PERCENTILES)
            ),
        )
        .withColumns(
            {
                "load_reached": F.col("per_second") >= target_rps,
                "latency_met": F.col("p99") < target_p99_seconds,
            }
        )
    )


def _rate_per_second(
    tallied: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    return _sliding_window_sums(
        tallied, RATE_SECONDS, keys, {count_col: "n"}
    ).withColumn("per_second", F.col(count_col) / RATE_SECONDS)


def _sliding_window_sums(
    tallied: DataFrame,
    window_seconds: int,
    keys: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    start = F.col("_start")
    return (
        tallied.groupBy("pane", *keys)
        .agg(*(F.expr(f"sum({expr}) as {name}") for name, expr in sum_exprs.items()))
        .withColumn(
            "_start",
            F.expr(
                f"explode(sequence(pane - {window_seconds - PANE_SECONDS}, pane, {PANE_SECONDS}))"
            ),
        )
        .groupBy("_start", *keys)
        .agg(*(F.expr(f"sum({name}) as {name}") for name in sum_exprs))
        .select(
            from_epoch_seconds(start).alias("window_start"),
            from_epoch_seconds(start + window_seconds).alias("window_end"),
            *keys,
            *sum_exprs,
        )
    )

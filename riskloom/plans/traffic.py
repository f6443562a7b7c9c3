"""Jobs that monitor the scoring service using the gateway request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import traffic
from riskloom.plans import steps
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.workspace import Workspace
from riskloom.streaming import serving

_PANEL_KEY = ("panel", "series", "window_end")


def stream_serving_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the traffic, latency, flag rate, outcome and inference dashboard panels from the stream."""
    workspace = Workspace(spark, data_dir, out_dir)
    panels_table = KeyedTable(spark, workspace.path("panels"), _PANEL_KEY)
    log_topic = steps.open_table_topic(workspace, "gateway_log", topic)
    serving.maintain_dashboard(
        log_topic, steps.create_stream_run(workspace, "dashboard", every), panels_table
    )
    return panels_table.read().select(*_PANEL_KEY, "metric_value")


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by path and status over a one-minute sliding window."""
    return traffic.request_rate(
        traffic.to_request_counts(_read_gateway_log(spark, data_dir))
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 scoring latency from the service's histogram over a one-minute sliding window."""
    return traffic.latency_quantiles(
        traffic.to_request_counts(_read_gateway_log(spark, data_dir))
    )


def flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of predictions flagged as fraud over a five-minute sliding window."""
    return traffic.flag_rate(
        traffic.to_request_counts(_read_gateway_log(spark, data_dir))
    )


def outcome_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predictions per second by outcome over a one-minute sliding window."""
    return traffic.outcome_rate(
        traffic.to_request_counts(_read_gateway_log(spark, data_dir))
    )


def inference_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inferences per second by served model over a one-minute sliding window."""
    return traffic.inference_rate(
        traffic.to_request_counts(_read_gateway_log(spark, data_dir))
    )


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log per endpoint: volume, failures, throughput and exact latency percentiles."""
    return traffic.summarize_latency(_read_gateway_log(spark, data_dir))


def latency_target_approx(
    spark: SparkSession,
    data_dir: str,
    per_second: float = traffic.TARGET_REQUESTS_PER_SECOND,
    p99_seconds: float = traffic.TARGET_P99_SECONDS,
) -> DataFrame:
    """Check each minute against the throughput and p99 latency SLO, using approximate percentiles."""
    return traffic.check_latency_slo(
        _read_gateway_log(spark, data_dir), per_second, p99_seconds
    )


def _read_gateway_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).table("gateway_log")

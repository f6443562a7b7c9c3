"""DuckDB SQL reference queries for the traffic jobs."""


def _windowed_requests_sql(window_seconds: int, condition: str) -> str:
    """Build a subquery that expands each request matching ``condition`` into one row per sliding window."""
    return f"""(
    SELECT *, time_bucket(INTERVAL 5 SECOND, ts) - to_seconds(back) AS window_start,
        window_start + to_seconds({window_seconds}) AS window_end
    FROM gateway_log, range(0, {window_seconds}, 5) steps(back) WHERE {condition})"""


def _rate_sql(group_keys: str, count_alias: str, condition: str) -> str:
    return f"""
SELECT window_start, window_end, {group_keys}, count(*) AS {count_alias}, count(*) / 60 AS per_second
FROM {_windowed_requests_sql(60, condition)} GROUP BY ALL
"""


REQUEST_RATE = _rate_sql("path, status_code", "n_requests", "true")
OUTCOME_RATE = _rate_sql("is_fraud", "n_predictions", "is_fraud IS NOT NULL")
INFERENCE_RATE = _rate_sql("model", "n_inferences", "model IS NOT NULL")

FLAG_RATE = f"""
SELECT window_start, window_end, count(*) AS n_predictions, count(*) FILTER (is_fraud) AS n_flagged,
    avg(is_fraud::INT) AS flag_rate
FROM {_windowed_requests_sql(300, "is_fraud IS NOT NULL")} GROUP BY ALL
"""

_QUANTILE_COLUMNS = ", ".join(
    f"""coalesce(arg_min(low + (high - low) * (n * {percentile} / 100 - below) / (through - below), high)
        FILTER (through * 100 >= n * {percentile}), 10) AS p{percentile}"""
    for percentile in (50, 95, 99)
)
LATENCY_QUANTILES = f"""
WITH cumulative AS (
    SELECT window_start, window_end, high, count(*) AS n, count(*) FILTER (duration_seconds <= high) AS through
    FROM {_windowed_requests_sql(60, "path = '/predict'")},
        unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 10]::DOUBLE[]) bounds(high)
    GROUP BY ALL),
buckets AS (
    SELECT *, lag(high, 1, 0) OVER rising AS low, lag(through, 1, 0) OVER rising AS below
    FROM cumulative WINDOW rising AS (PARTITION BY window_start ORDER BY high))
SELECT window_start, window_end, max(n) AS n_requests, {_QUANTILE_COLUMNS} FROM buckets GROUP BY window_start, window_end
"""

DASHBOARD_PANELS = f"""
SELECT 'request_rate' AS panel, path || ' ' || status_code AS series, window_end, per_second AS metric_value
FROM ({REQUEST_RATE})
UNION ALL SELECT 'latency_quantiles', unnest(['p50', 'p95', 'p99']), window_end, unnest([p50, p95, p99])
FROM ({LATENCY_QUANTILES})
UNION ALL SELECT 'flag_rate', 'flagged', window_end, flag_rate FROM ({FLAG_RATE})
UNION ALL SELECT 'outcome_rate', is_fraud::VARCHAR, window_end, per_second FROM ({OUTCOME_RATE})
UNION ALL SELECT 'inference_rate', model, window_end, per_second FROM ({INFERENCE_RATE})
"""

_PERCENTILE_COLUMNS = ", ".join(
    f"sorted[(n_requests * {label.ljust(4, '0')} + 9999) // 10000] AS p{label}_ms"
    for label in ("50", "66", "75", "80", "90", "95", "98", "99", "999", "9999")
)
LATENCY_SUMMARY = f"""
WITH requests AS (SELECT method || ' ' || path AS called, duration_seconds * 1000 AS ms, status_code FROM gateway_log),
endpoints AS (
    SELECT coalesce(called, 'Aggregated') AS endpoint, count(*) AS n_requests,
        count(*) FILTER (status_code >= 400) AS n_failures, avg(ms) AS mean_ms, min(ms) AS min_ms, max(ms) AS max_ms,
        list(ms ORDER BY ms) AS sorted
    FROM requests GROUP BY ROLLUP (called) HAVING count(*) > 0)
SELECT endpoints.* EXCLUDE (sorted), {_PERCENTILE_COLUMNS},
    n_requests / seconds AS requests_per_second, n_failures / seconds AS failures_per_second
FROM endpoints, (SELECT nullif(epoch_us(max(ts)) - epoch_us(min(ts)), 0) / 1e6 AS seconds FROM gateway_log)
"""

"""DuckDB reference queries for the drift jobs."""

from riskloom.plans.evaluation_sql import SCORES
from riskloom.plans.features_sql import INCREMENTAL_FEATURES, incremental_features_sql
from riskloom.plans.ingest_sql import FIVEFOLD_AMOUNT
from riskloom.plans.lake_sql import CLEAN_BATCH
from riskloom.plans.prepare_sql import (
    INPUT_COLUMNS_SQL,
    ALIASED_INPUTS_SQL,
    MATRIX_CTES,
)

_TRAIN_SQL = "SELECT * FROM matrix WHERE split = 'train'"


def _sample_sql(size: int) -> str:
    order_by = "md5('42' || transaction_id), transaction_id"
    return f"SELECT transaction_id, {INPUT_COLUMNS_SQL} FROM ({_TRAIN_SQL}) ORDER BY {order_by} LIMIT {size}"


def _values(matrix: str) -> str:
    return f"SELECT * FROM (UNPIVOT ({matrix}) ON {INPUT_COLUMNS_SQL} INTO NAME input_name VALUE value)"


def _current_values_sql(features: str = INCREMENTAL_FEATURES, period: str = "0") -> str:
    return _values(
        f"SELECT {period} AS period, {ALIASED_INPUTS_SQL} FROM ({features}), fills"
    )


def _value_shares_sql(baseline: str, current: str) -> str:
    """Build a query for the baseline and current counts and proportions of each value, per input and period."""
    return f"""
WITH now AS (SELECT input_name, period, value, count(*) AS c FROM ({current}) GROUP BY ALL),
base AS (
    SELECT * FROM (SELECT input_name, value, count(*) AS b FROM ({baseline}) GROUP BY ALL)
    JOIN (SELECT DISTINCT input_name, period FROM now) USING (input_name))
SELECT input_name, period, value, coalesce(c, 0) AS observed, sum(b) OVER series AS n, sum(c) OVER series AS m,
    coalesce(b, 0) / n AS p, observed / m AS q,
    coalesce(sum(b) OVER rising, 0) / n - coalesce(sum(c) OVER rising, 0) / m AS gap,
    lead(value) OVER rising AS next_value
FROM base FULL JOIN now USING (input_name, period, value)
WINDOW series AS (PARTITION BY input_name, period), rising AS (PARTITION BY input_name, period ORDER BY value)
QUALIFY n > 0
"""


_COUNT_EXPRS = (
    "max(n)::BIGINT AS n_baseline, max(m)::BIGINT AS n_current, count(*) AS n_values"
)
_JENSEN_SHANNON = """sqrt(greatest(0, sum(
    CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
    + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) / 2))"""


def _drift_scores_sql(baseline: str, current: str) -> str:
    return f"""
SELECT *, distance / greatest(baseline_std, 0.001) AS numeric_score,
    CASE WHEN n_values > 5 THEN 'wasserstein' ELSE 'jensen_shannon' END AS method,
    CASE WHEN n_values > 5 THEN numeric_score ELSE jensen_shannon END AS drift_score, drift_score >= 0.1 AS drifted
FROM (
    SELECT input_name, period, {_COUNT_EXPRS}, {_JENSEN_SHANNON} AS jensen_shannon,
        coalesce(sum(abs(gap) * (next_value - value)), 0) AS distance
    FROM ({_value_shares_sql(baseline, current)}) GROUP BY input_name, period)
JOIN (SELECT input_name, stddev_pop(value) AS baseline_std FROM ({baseline}) GROUP BY input_name) USING (input_name)
"""


DRIFT_BASELINE = MATRIX_CTES + _sample_sql(100_000)

DRIFT_REPORT = f"""
{MATRIX_CTES}
SELECT input_name, method, drift_score, drifted, count(*) FILTER (drifted) OVER () AS drifted_column_count,
    drifted_column_count / 29 AS drifted_column_share, drifted_column_share >= 0.5 AS drift_detected
FROM ({_drift_scores_sql(_values(_sample_sql(100_000)), _current_values_sql())})
"""

NUMERIC_DRIFT = f"""
{MATRIX_CTES}
SELECT input_name, n_baseline, n_current, distance, baseline_std, drift_score, drifted
FROM ({_drift_scores_sql(_values(_TRAIN_SQL), _current_values_sql())}) WHERE n_values > 5
"""


def _categorical_values_sql(features: str) -> str:
    unpivoted = f"UNPIVOT ({features}) ON merchant_category, location INTO NAME input_name VALUE value"
    return f"SELECT 0 AS period, * FROM ({unpivoted})"


CATEGORICAL_DRIFT = f"""
{MATRIX_CTES}
SELECT input_name, n_baseline, n_current, n_values, drift_score, drifted
FROM ({_drift_scores_sql(_values(_TRAIN_SQL), _current_values_sql())}) WHERE n_values <= 5
UNION ALL
SELECT input_name, {_COUNT_EXPRS}, {_JENSEN_SHANNON} AS drift_score, drift_score >= 0.1
FROM ({_value_shares_sql(_categorical_values_sql("SELECT * FROM labelled WHERE split = 'train'"), _categorical_values_sql(INCREMENTAL_FEATURES))})
GROUP BY input_name
"""


def _round_values_sql(values: str) -> str:
    return f"SELECT * REPLACE (round(value, 6) AS value) FROM ({values})"


SMALL_BASELINE_DRIFT = f"""
{MATRIX_CTES}
SELECT input_name, CASE WHEN count(*) > 5 THEN 'ks' WHEN count(*) > 2 THEN 'chi_square' ELSE 'z' END AS method,
    CASE WHEN method = 'ks' THEN max(abs(gap))
        WHEN method = 'chi_square' AND min(p) = 0 THEN 'inf'::DOUBLE
        WHEN method = 'chi_square' THEN sum((observed - m * p) ** 2 / (m * p))
        WHEN count(*) = 1 THEN 0
        ELSE arg_min(abs(p - q) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)), value) END AS statistic,
    CASE method WHEN 'ks' THEN 1.358 * sqrt(max((n + m) / (n * m)))
        WHEN 'chi_square' THEN [5.991, 7.815, 9.488][count(*) - 2] ELSE 1.96 END AS critical_value,
    statistic > critical_value AS drifted
FROM (
    SELECT *, (p * n + q * m) / (n + m) AS pooled
    FROM ({_value_shares_sql(_round_values_sql(_values(_sample_sql(1000))), _round_values_sql(_current_values_sql()))}))
GROUP BY input_name
"""

_SHIFTED_FEATURES = incremental_features_sql(
    f"SELECT * REPLACE ({FIVEFOLD_AMOUNT}) FROM ({CLEAN_BATCH})"
)
INJECTED_SHIFT_DRIFT = f"""
{MATRIX_CTES}
SELECT input_name, plain.drift_score AS plain_score, shifted.drift_score AS shifted_score,
    plain.drifted AS plain_drifted, shifted.drifted AS shifted_drifted
FROM ({_drift_scores_sql(_values(_TRAIN_SQL), _current_values_sql())}) plain
JOIN ({_drift_scores_sql(_values(_TRAIN_SQL), _current_values_sql(_SHIFTED_FEATURES))}) shifted USING (input_name)
"""

DAILY_DRIFT = f"""
{MATRIX_CTES}
SELECT period AS dt, input_name, method, n_current, drift_score, drifted,
    count(*) FILTER (drifted) OVER (PARTITION BY period) AS drifted_column_count,
    drifted_column_count >= 15 AS drift_detected
FROM ({_drift_scores_sql(_values(_TRAIN_SQL), _current_values_sql(period="timestamp::DATE"))})
"""

SCORE_DRIFT = f"""
WITH logged AS MATERIALIZED (
    SELECT model_version AS input_name, split, date_trunc('week', timestamp)::DATE AS period, score AS value,
        (score >= threshold)::INT AS flagged
    FROM ({SCORES}) JOIN model_versions USING (model_version)),
baseline AS (SELECT * FROM logged WHERE split = 'val'), weekly AS (SELECT * FROM logged WHERE split = 'test')
SELECT input_name AS model_version, period AS week_start, n_current AS n_rows, numeric_score AS drift_score,
    numeric_score >= 0.1 AS drifted, flag_rate, baseline_flag_rate
FROM ({_drift_scores_sql("FROM baseline", "FROM weekly")})
JOIN (SELECT input_name, period, avg(flagged) AS flag_rate FROM weekly GROUP BY ALL) USING (input_name, period)
JOIN (SELECT input_name, avg(flagged) AS baseline_flag_rate FROM baseline GROUP BY ALL) USING (input_name)
"""

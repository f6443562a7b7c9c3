"""DuckDB SQL reference queries for the profiling jobs."""

from riskloom.plans.features_sql import BEHAVIORAL_FEATURES
from riskloom.schemas import FEATURES

DATASET_PROFILE = """
SELECT count(*) AS n_rows, count(*) FILTER (is_fraud) AS n_fraud, count(*) FILTER (NOT is_fraud) AS n_legitimate,
    avg(is_fraud::INT) AS fraud_rate, count(DISTINCT account_id) AS n_accounts,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM transactions
"""

_MEAN_STRUCTS = ", ".join(
    f"""{{feature: '{name}', non_fraud_mean: avg({name}) FILTER (NOT is_fraud),
        fraud_mean: avg({name}) FILTER (is_fraud)}}""" for name in ("amount", *FEATURES)
)
FEATURE_MEANS_BY_CLASS = (
    f"SELECT unnest([{_MEAN_STRUCTS}], recursive := true) FROM ({BEHAVIORAL_FEATURES})"
)

FRAUD_RATE_BY_CATEGORY = """
SELECT *, (row_number() OVER (ORDER BY fraud_rate DESC, merchant_category))::INT AS rate_rank
FROM (
    SELECT merchant_category, count(*) AS n_rows, count(*) FILTER (is_fraud) AS n_fraud, n_fraud / n_rows AS fraud_rate
    FROM transactions GROUP BY merchant_category)
"""

# Scale amounts to billionths of a dollar so that bin edges are compared as integers.
AMOUNT_HISTOGRAM = """
WITH amounts AS (SELECT is_fraud, round(least(amount, 2000) * 1e9)::BIGINT AS amount FROM transactions),
ranges AS (
    SELECT is_fraud, count(*) AS class_rows, CASE WHEN min(amount) = max(amount) THEN 500000000 ELSE 0 END AS margin,
        min(amount) - margin AS low, max(amount) - min(amount) + 2 * margin AS span
    FROM amounts GROUP BY is_fraud),
bins AS (SELECT *, unnest(range(60))::INT AS bin FROM ranges)
SELECT bins.is_fraud, bin, (low + bin * span / 60) / 1e9 AS bin_low, (low + (bin + 1) * span / 60) / 1e9 AS bin_high,
    count(amount) AS n_rows, count(amount) / (class_rows * (span / 60 / 1e9)) AS density
FROM bins LEFT JOIN amounts ON bins.is_fraud = amounts.is_fraud
    AND (amount - low) * 60 >= bin * span AND ((amount - low) * 60 < (bin + 1) * span OR bin = 59)
GROUP BY bins.is_fraud, bin, low, span, class_rows
"""

VELOCITY_HISTOGRAM = f"""
SELECT is_fraud, bin, count(*) FILTER (n = bin OR (bin = 10 AND n = 11)) AS n_rows,
    n_rows / nullif(count(*) FILTER (n <= 11), 0) AS density, count(*) FILTER (n > 11) AS n_above
FROM (SELECT is_fraud, txn_count_last_1h AS n, unnest(range(11))::INT AS bin FROM ({BEHAVIORAL_FEATURES}))
GROUP BY is_fraud, bin
"""

SAMPLED_HISTORIES = """
SELECT * FROM transactions WHERE account_id IN (
    SELECT account_id FROM transactions GROUP BY account_id ORDER BY md5('0' || account_id), account_id LIMIT 50)
"""

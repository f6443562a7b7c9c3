"""DuckDB SQL reference queries for the training data preparation jobs."""

from riskloom.plans.features_sql import BEHAVIORAL_FEATURES
from riskloom.schemas import CATEGORIES, MODEL_INPUTS

INPUT_COLUMNS_SQL = ", ".join(MODEL_INPUTS)

# SQL expression for each model input. Expects a feature row that also has fill_seconds and fill_km columns.
INPUT_EXPRESSIONS = {
    **{name: f"{name}::DOUBLE" for name in MODEL_INPUTS},
    "time_since_last_txn_sec": "coalesce(nullif(time_since_last_txn_sec, -1), fill_seconds)",
    "geo_distance_from_last_txn_km": "coalesce(nullif(geo_distance_from_last_txn_km, -1), fill_km)",
    "home_distance_km": "coalesce(home_distance_km, -1)",
    "is_first_txn": "(account_txn_seq_num = 1)::DOUBLE",
    **{
        f"category_{name}": f"(merchant_category = '{name}')::DOUBLE"
        for name in CATEGORIES
    },
}
ALIASED_INPUTS_SQL = ", ".join(
    f"{expression} AS {name}" for name, expression in INPUT_EXPRESSIONS.items()
)


def with_split_and_label(source_query: str) -> str:
    """Build a query that adds the ``split`` and ``y_true`` columns to ``source_query``."""
    return f"""
SELECT * EXCLUDE (first_us, span), is_fraud::INT AS y_true,
    CASE WHEN epoch_us(timestamp) <= first_us + span * 70 // 100 THEN 'train'
        WHEN epoch_us(timestamp) <= first_us + span * 85 // 100 THEN 'val' ELSE 'test' END AS split
FROM ({source_query}),
    (SELECT epoch_us(min(timestamp)) AS first_us, epoch_us(max(timestamp)) - first_us AS span FROM transactions)
"""


LABELLED_TRANSACTIONS = with_split_and_label("FROM transactions")
LABELLED_FEATURES = with_split_and_label(BEHAVIORAL_FEATURES)

# CTEs shared by the queries below: labelled, fills and matrix.
MATRIX_CTES = f"""
WITH labelled AS MATERIALIZED ({LABELLED_FEATURES}),
fills AS (
    SELECT coalesce(median(nullif(time_since_last_txn_sec, -1)), -1) AS fill_seconds,
        coalesce(median(nullif(geo_distance_from_last_txn_km, -1)), -1) AS fill_km
    FROM labelled WHERE split = 'train'),
matrix AS MATERIALIZED (SELECT transaction_id, split, y_true, {ALIASED_INPUTS_SQL} FROM labelled, fills)
"""

MODEL_MATRIX = f"{MATRIX_CTES} SELECT * FROM matrix"

SPLIT_SUMMARY = f"""
SELECT split, count(*) AS n_rows, count(*) FILTER (is_fraud) AS n_fraud, n_fraud / n_rows AS fraud_rate,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ({LABELLED_TRANSACTIONS}) GROUP BY split
"""

CLASS_WEIGHTS = f"""
SELECT count(*) FILTER (is_fraud) AS n_fraud, count(*) FILTER (NOT is_fraud) AS n_legitimate,
    count(*) / nullif(2 * n_fraud, 0) AS fraud_weight, count(*) / nullif(2 * n_legitimate, 0) AS legitimate_weight,
    n_legitimate / greatest(n_fraud, 1) AS pos_weight, n_fraud / nullif(count(*), 0) AS contamination
FROM ({LABELLED_TRANSACTIONS}) WHERE split = 'train'
"""

_MEDIAN_STRUCTS = ", ".join(
    f"{{feature: '{name}', n_values: count(nullif({name}, -1)), fill_value: coalesce(median(nullif({name}, -1)), -1)}}"
    for name in ("time_since_last_txn_sec", "geo_distance_from_last_txn_km")
)
SENTINEL_MEDIANS = f"SELECT unnest([{_MEDIAN_STRUCTS}], recursive := true) FROM ({LABELLED_FEATURES}) WHERE split = 'train'"

_SCALER_STATS_SELECT = f"""
SELECT input_name, (list_position({list(MODEL_INPUTS)}, input_name) - 1)::INT AS input_index, avg(value) AS mean,
    CASE WHEN count(DISTINCT value) = 1 THEN 0 ELSE stddev_pop(value) END AS std,
    CASE WHEN std = 0 THEN 1 ELSE std END AS divisor
FROM (UNPIVOT matrix ON {INPUT_COLUMNS_SQL} INTO NAME input_name VALUE value) WHERE split = 'train' GROUP BY input_name
"""
SCALER_STATS = f"{MATRIX_CTES} {_SCALER_STATS_SELECT}"

_SCALED_COLUMNS = ", ".join(
    f"({name} - means[{index}]) / divisors[{index}] AS {name}"
    for index, name in enumerate(MODEL_INPUTS, start=1)
)
STANDARDIZED_MATRIX = f"""
{MATRIX_CTES}
SELECT transaction_id, split, y_true, {_SCALED_COLUMNS}
FROM matrix,
    (SELECT list(mean ORDER BY input_index) AS means, list(divisor ORDER BY input_index) AS divisors FROM ({_SCALER_STATS_SELECT}))
"""

SEQUENCE_WINDOWS = f"""
SELECT transaction_id, account_id, split, y_true, len(steps)::INT AS n_real_steps,
    repeat([repeat([0::FLOAT], 29)], 20 - len(steps)) || steps AS history
FROM (
    SELECT *, list([{INPUT_COLUMNS_SQL}]::FLOAT[])
        OVER (PARTITION BY account_id ORDER BY timestamp, transaction_id ROWS 19 PRECEDING) AS steps
    FROM ({STANDARDIZED_MATRIX})
    JOIN (SELECT transaction_id, account_id, timestamp FROM transactions) USING (transaction_id))
"""

"""DuckDB SQL reference queries for the feature jobs."""

from riskloom.plans.lake_sql import CLEAN_BATCH, MERGED_HISTORY, RAW_FIELD_LIST
from riskloom.schemas import DISTANCE_FEATURES, FEATURES

FEATURE_LIST = ", ".join(FEATURES)


def calendar_features_sql(timestamp_col: str) -> str:
    """Build the select expressions for the three calendar features of a timestamp column."""
    return (
        f"hour({timestamp_col})::INT AS hour_of_day, (isodow({timestamp_col}) - 1)::INT AS day_of_week,"
        f" (isodow({timestamp_col}) >= 6)::BIGINT AS is_weekend"
    )


def distance_km_sql(from_lat: str, from_lon: str) -> str:
    """Build an expression for the haversine distance in km from a point to the row's ``lat`` and ``lon``."""
    return (
        f"2 * 6371 * asin(sqrt(sin(radians(lat - {from_lat}) / 2) ** 2"
        f" + cos(radians({from_lat})) * cos(radians(lat)) * sin(radians(lon - {from_lon}) / 2) ** 2))"
    )


def running_features_sql(order_by: str) -> str:
    """Build per-account window expressions for the two amount features and five counters, ordered by ``order_by``."""
    account_window = f"PARTITION BY account_id ORDER BY {order_by}"
    return f"""
        coalesce(avg(amount) OVER ({account_window} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), amount)
            AS avg_amount_last_5_txns,
        CASE avg_amount_last_5_txns WHEN 0 THEN 1 ELSE amount / avg_amount_last_5_txns END AS amount_to_avg_ratio,
        (row_number() OVER (PARTITION BY account_id, device_id ORDER BY {order_by}) = 1)::BIGINT AS is_new_device,
        (row_number() OVER (PARTITION BY account_id, merchant_category ORDER BY {order_by}) = 1)::BIGINT
            AS is_new_merchant_category,
        count(DISTINCT device_id) OVER ({account_window}) AS cumulative_distinct_devices,
        count(DISTINCT merchant_category) OVER ({account_window}) AS cumulative_distinct_merchant_categories,
        row_number() OVER ({account_window}) AS account_txn_seq_num"""


def features_sql(transactions_query: str) -> str:
    """Build a query for the raw fields and features of the rows in ``transactions_query``."""
    txn_count_exprs = ", ".join(
        f"""(count(*) OVER (PARTITION BY account_id ORDER BY us RANGE BETWEEN {hours} * 3600000000 - 1 PRECEDING
            AND 1 PRECEDING) + row_number() OVER (PARTITION BY account_id, us ORDER BY transaction_id))::DOUBLE
            AS txn_count_last_{hours}h"""
        for hours in (1, 24)
    )
    return f"""
SELECT {RAW_FIELD_LIST}, {FEATURE_LIST} FROM (
    SELECT {RAW_FIELD_LIST}, {calendar_features_sql("timestamp")}, {txn_count_exprs}, {running_features_sql("timestamp, transaction_id")},
        coalesce((us - lag(us) OVER history) / 1e6, -1) AS time_since_last_txn_sec,
        CASE WHEN lag(lat) OVER history IS NULL THEN -1
            ELSE {distance_km_sql("lag(lat) OVER history", "lag(lon) OVER history")} END AS geo_distance_from_last_txn_km,
        {distance_km_sql("home_lat", "home_lon")} AS home_distance_km
    FROM (SELECT *, epoch_us(timestamp) AS us FROM ({transactions_query}))
    LEFT JOIN cities USING (location) LEFT JOIN accounts USING (account_id)
    WINDOW history AS (PARTITION BY account_id ORDER BY timestamp, transaction_id))
"""


def incremental_features_sql(batch_query: str) -> str:
    """Build a query for a batch's features, computed after upserting the batch into the history."""
    merged_query = f"SELECT {RAW_FIELD_LIST} FROM new_rows UNION ALL FROM transactions ANTI JOIN new_rows USING (transaction_id)"
    return f"WITH new_rows AS ({batch_query}) SELECT * FROM ({features_sql(merged_query)}) SEMI JOIN new_rows USING (transaction_id)"


def latest_features_sql(features_query: str, condition: str = "true") -> str:
    """Build a query for each account's latest feature row among those matching ``condition``."""
    return f"""
SELECT account_id, timestamp, {FEATURE_LIST} FROM ({features_query}) WHERE {condition}
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY timestamp DESC, account_txn_seq_num DESC) = 1
"""


def mismatch_sql(feature: str) -> str:
    """Build a predicate for a feature differing beyond tolerance between the ``tested`` and ``standard`` aliases."""
    tolerance = (
        "20"
        if feature in DISTANCE_FEATURES
        else f"greatest(1e-4, 1e-6 * abs(standard.{feature}))"
    )
    return f"abs(coalesce(tested.{feature}, -1) - coalesce(standard.{feature}, -1)) > {tolerance}"


BEHAVIORAL_FEATURES = features_sql("FROM transactions")
BATCH_ONLY_FEATURES = features_sql(CLEAN_BATCH)
INCREMENTAL_FEATURES = incremental_features_sql(CLEAN_BATCH)
SNAPSHOT = latest_features_sql(
    BEHAVIORAL_FEATURES, "timestamp >= '2025-01-01' AND timestamp < '2026-01-01'"
)

UPSERTED_SNAPSHOT = f"""
WITH candidates AS (
    SELECT *, false AS is_incoming FROM ({latest_features_sql(BEHAVIORAL_FEATURES)})
    UNION ALL SELECT *, true FROM ({latest_features_sql(INCREMENTAL_FEATURES)}))
SELECT * EXCLUDE (is_incoming), CASE WHEN NOT is_incoming THEN 'kept'
    WHEN count(*) OVER (PARTITION BY account_id) = 1 THEN 'inserted' ELSE 'updated' END AS outcome
FROM candidates
QUALIFY row_number()
    OVER (PARTITION BY account_id ORDER BY timestamp DESC, account_txn_seq_num DESC, is_incoming DESC) = 1
"""

_HAS_CHANGED = " OR ".join(
    f"(fresh.{name} IS NULL) <> (stored.{name} IS NULL) OR abs(fresh.{name} - stored.{name}) > 0.0001"
    for name in FEATURES
)
REFRESHED_FEATURES = f"""
SELECT fresh.*, CASE WHEN merged.outcome IN ('inserted', 'updated') THEN merged.outcome
    WHEN {_HAS_CHANGED} THEN 'restated' ELSE 'kept' END AS outcome
FROM ({features_sql(MERGED_HISTORY)}) fresh JOIN ({MERGED_HISTORY}) merged USING (transaction_id)
LEFT JOIN ({BEHAVIORAL_FEATURES}) stored USING (transaction_id)
"""

_IMPACT_STRUCTS = ", ".join(
    f"""{{feature: '{name}', n_rows: count(*), n_mismatched: count(*) FILTER ({mismatch_sql(name)}),
        batch_only_mean: avg(coalesce(tested.{name}, -1)), full_history_mean: avg(coalesce(standard.{name}, -1))}}"""
    for name in FEATURES
)
LOST_HISTORY_IMPACT = f"""
SELECT unnest([{_IMPACT_STRUCTS}], recursive := true)
FROM ({BATCH_ONLY_FEATURES}) tested JOIN ({INCREMENTAL_FEATURES}) standard USING (transaction_id)
"""

"""DuckDB SQL reference queries for the online feature jobs."""

from riskloom.plans.features_sql import (
    BEHAVIORAL_FEATURES,
    FEATURE_LIST,
    calendar_features_sql,
    running_features_sql,
    mismatch_sql,
    distance_km_sql,
    latest_features_sql,
)
from riskloom.plans.ingest_sql import ACCEPTED_MESSAGES
from riskloom.plans.lake_sql import CLEAN_BATCH, RAW_FIELD_LIST
from riskloom.plans.scoring_sql import PRODUCTION_VERSION, forest_scores_sql
from riskloom.schemas import DISTANCE_FEATURES, FEATURES


def online_features_sql(arrivals_query: str, passthrough_columns: str) -> str:
    """Build a query for the online features of rows numbered by ``arrival``, using self-joins on the account."""
    return f"""
WITH arrived AS MATERIALIZED (
    SELECT *, epoch_us(timestamp) AS us FROM ({arrivals_query})
    LEFT JOIN cities USING (location) LEFT JOIN accounts USING (account_id)),
remembered AS (
    SELECT own.account_id, own.arrival, own.us, min(later.arrival) FILTER (later.arrival > own.arrival
        AND (later.transaction_id = own.transaction_id OR later.us >= own.us + 86400000000)) AS dropped_by
    FROM arrived own JOIN arrived later USING (account_id) GROUP BY ALL),
counted AS (
    SELECT own.arrival,
        count(*) FILTER (own.us - held.us <= 3600000000) AS in_hour,
        count(*) FILTER (own.us - held.us <= 86400000000) AS in_day
    FROM arrived own JOIN remembered held USING (account_id)
    WHERE held.arrival < own.arrival AND own.arrival <= coalesce(dropped_by, own.arrival) AND held.us <= own.us
    GROUP BY ALL),
with_last AS (
    SELECT *, max({{us: us, arrival: arrival, lat: lat, lon: lon}}) FILTER (lat IS NOT NULL)
        OVER (PARTITION BY account_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM arrived LEFT JOIN counted USING (arrival))
SELECT {passthrough_columns}, is_late, {FEATURE_LIST} FROM (
    SELECT *, coalesce(us < prior.us, false) AS is_late, {calendar_features_sql("timestamp")}, {running_features_sql("arrival")},
        CASE WHEN us >= prior.us THEN (us - prior.us) / 1e6 ELSE -1 END AS time_since_last_txn_sec,
        (1 + coalesce(in_hour, 0))::DOUBLE AS txn_count_last_1h,
        (1 + coalesce(in_day, 0))::DOUBLE AS txn_count_last_24h,
        coalesce(CASE WHEN us >= prior.us THEN {distance_km_sql("prior.lat", "prior.lon")} END, -1)
            AS geo_distance_from_last_txn_km,
        coalesce({distance_km_sql("home_lat", "home_lon")}, -1) AS home_distance_km
    FROM with_last)
"""


_ID_COLUMNS = "transaction_id, account_id, timestamp"

ONLINE_FEATURES = online_features_sql(
    ACCEPTED_MESSAGES, f"msg_partition, msg_offset, {_ID_COLUMNS}"
)
ONLINE_SNAPSHOT = latest_features_sql(ONLINE_FEATURES)
PARITY_FEATURES = f"SELECT {_ID_COLUMNS}, {FEATURE_LIST} FROM ({BEHAVIORAL_FEATURES})"

_HISTORY_THEN_NEW_RECORDS = f"""
SELECT {RAW_FIELD_LIST}, row_number() OVER (ORDER BY line_id NULLS FIRST, timestamp, transaction_id) AS arrival
FROM (FROM transactions UNION ALL BY NAME FROM ({CLEAN_BATCH}) ANTI JOIN transactions USING (transaction_id))
"""
INCREMENTAL_ONLINE_FEATURES = f"""
SELECT * FROM ({online_features_sql(_HISTORY_THEN_NEW_RECORDS, _ID_COLUMNS)}) ANTI JOIN transactions USING (transaction_id)
"""

SCORED_MESSAGES = f"""
SELECT msg_partition, msg_offset, transaction_id, account_id, model_version, score, flagged
FROM ({forest_scores_sql(online_features_sql(ACCEPTED_MESSAGES, f"msg_partition, msg_offset, {RAW_FIELD_LIST}"), PRODUCTION_VERSION)})
"""

ROLLING_STATE = """
SELECT account_id,
    arg_max(timestamp, position) FILTER (lat IS NOT NULL) AS last_timestamp,
    arg_max(lat, position) FILTER (lat IS NOT NULL) AS last_lat,
    arg_max(lon, position) FILTER (lat IS NOT NULL) AS last_lon,
    list(amount ORDER BY position DESC)[:5] AS recent_amounts,
    list(transaction_id ORDER BY position) FILTER (is_recent) AS recent_ids,
    list(timestamp ORDER BY position) FILTER (is_recent) AS recent_times,
    list_sort(list(DISTINCT device_id)) AS devices,
    list_sort(list(DISTINCT merchant_category)) AS categories,
    count(*) AS account_txn_seq_num
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY timestamp, transaction_id) AS position,
        timestamp > max(timestamp) OVER (PARTITION BY account_id) - INTERVAL 24 HOUR AS is_recent
    FROM transactions LEFT JOIN cities USING (location))
GROUP BY account_id
"""

_MISMATCHES = ", ".join(
    f"CASE WHEN {mismatch_sql(name)} THEN '{name}' END" for name in FEATURES
)
_SENTINEL_CONFLICTS = " OR ".join(
    f"(tested.{name} = -1) <> (coalesce(standard.{name}, -1) = -1)"
    for name in DISTANCE_FEATURES
)
FEATURE_CONSISTENCY = f"""
SELECT account_id, online_seq,
    CASE WHEN online_seq IS NULL THEN 'no_online_row' WHEN NOT is_compared THEN 'no_offline_row'
        WHEN mismatches = '' THEN 'pass' ELSE 'mismatch' END AS status,
    CASE WHEN is_compared THEN mismatches END AS mismatched_features,
    CASE WHEN is_compared THEN has_conflict END AS sentinel_conflict
FROM (
    SELECT known.account_id, tested.account_txn_seq_num AS online_seq, standard.account_id IS NOT NULL AS is_compared,
        concat_ws(',', {_MISMATCHES}) AS mismatches, {_SENTINEL_CONFLICTS} AS has_conflict
    FROM (SELECT DISTINCT account_id FROM transactions) known
    LEFT JOIN ({ONLINE_SNAPSHOT}) tested ON known.account_id = tested.account_id
    LEFT JOIN ({BEHAVIORAL_FEATURES}) standard
        ON tested.account_id = standard.account_id AND tested.account_txn_seq_num = standard.account_txn_seq_num)
"""

_SKEW_STRUCTS = ", ".join(
    f"""{{feature: '{name}', n_compared: count(*), n_mismatched: count(*) FILTER ({mismatch_sql(name)}),
        n_mismatched_late: count(*) FILTER (is_late AND {mismatch_sql(name)}),
        online_mean: avg(tested.{name}), offline_mean: avg(coalesce(standard.{name}, -1))}}"""
    for name in FEATURES
)
ONLINE_OFFLINE_SKEW = f"""
SELECT unnest([{_SKEW_STRUCTS}], recursive := true)
FROM ({ONLINE_FEATURES}) tested JOIN ({BEHAVIORAL_FEATURES}) standard USING (transaction_id)
"""

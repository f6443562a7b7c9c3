"""DuckDB SQL reference queries for the message ingestion jobs."""

from riskloom.plans.features_sql import FEATURE_LIST, features_sql
from riskloom.plans.lake_sql import FAILED_CHECKS, RAW_FIELD_LIST
from riskloom.schemas import RAW_FIELDS

_JSON_TYPES = {"amount": "'BIGINT', 'UBIGINT', 'DOUBLE'", "is_fraud": "'BOOLEAN'"}
_FIELD_ERRORS = " ".join(
    f"""WHEN json_type(body, '$.{field}') IS NULL THEN ['missing_field', '{field}']
    WHEN json_type(body, '$.{field}') NOT IN ({_JSON_TYPES.get(field, "'VARCHAR'")}) THEN ['wrong_type', '{field}']"""
    for field in RAW_FIELDS
)
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"

VALIDATED_MESSAGES = rf"""
WITH texts AS (SELECT DISTINCT msg_partition, msg_offset, try(decode(msg_value)) AS text FROM txn_messages),
bodies AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS body FROM texts),
parts AS (
    SELECT *, regexp_extract(body ->> '$.timestamp',
        '^(\d{{4}}-\d\d-\d\d)(?:[T ]({_HOUR_MINUTE_PATTERN})(?::([0-5]\d)(?:\.(\d+))?)?(?:Z|([+-])({_HOUR_MINUTE_PATTERN}))?)?$',
        ['day', 'clock', 'second', 'fraction', 'sign', 'zone']) AS t
    FROM bodies),
timed AS (
    SELECT *, try_cast(t.day AS DATE) + coalesce(try_cast(t.clock || ':00' AS TIME), TIME '00:00:00')
        + to_microseconds(('0' || t.second || rpad(t.fraction, 6, '0'))::BIGINT)
        - coalesce(try_cast(replace(t.sign, '+', '') || t.zone || ':00' AS INTERVAL), INTERVAL 0 SECOND) AS instant
    FROM parts),
judged AS (
    SELECT *, CASE WHEN body IS NULL THEN ['invalid_json'] WHEN json_type(body) <> 'OBJECT' THEN ['not_object']
        {_FIELD_ERRORS} WHEN instant IS NULL THEN ['bad_timestamp', 'timestamp'] END AS failure,
        CASE WHEN failure IS NULL THEN body END AS good
    FROM timed)
SELECT msg_partition, msg_offset, failure[1] AS error_code, failure[2] AS error_field,
    good ->> '$.transaction_id' AS transaction_id, good ->> '$.account_id' AS account_id,
    CASE WHEN failure IS NULL THEN instant END AS timestamp, (good ->> '$.amount')::DOUBLE AS amount,
    good ->> '$.merchant_category' AS merchant_category, good ->> '$.location' AS location,
    good ->> '$.device_id' AS device_id, (good ->> '$.is_fraud')::BOOLEAN AS is_fraud
FROM judged
"""

ACCEPTED_MESSAGES = f"""
SELECT msg_partition, msg_offset, {RAW_FIELD_LIST}, row_number() OVER (ORDER BY msg_offset, msg_partition) AS arrival,
    max(timestamp) OVER (PARTITION BY account_id ORDER BY msg_offset, msg_partition
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
FROM ({VALIDATED_MESSAGES}) WHERE error_code IS NULL
"""

LANDED_RECORDS = f"""
SELECT msg_partition, msg_offset, {RAW_FIELD_LIST}, timestamp::DATE AS dt,
    coalesce(timestamp < newest_seen, false) AS is_out_of_order
FROM ({ACCEPTED_MESSAGES})
"""

OUT_OF_ORDER_RECORDS = f"""
SELECT msg_partition, msg_offset, transaction_id, account_id, timestamp, newest_seen,
    (epoch_us(newest_seen) - epoch_us(timestamp)) / 1e6 AS seconds_late
FROM ({ACCEPTED_MESSAGES}) WHERE timestamp < newest_seen
"""

FIRST_ARRIVALS = f"""
SELECT msg_partition, msg_offset, {RAW_FIELD_LIST} FROM ({ACCEPTED_MESSAGES})
QUALIFY arrival = min(arrival) OVER (PARTITION BY account_id, transaction_id)
"""

INGEST_COUNTERS = f"""
WITH delivered AS (SELECT msg_partition, msg_offset, count(*) AS copies FROM txn_messages GROUP BY ALL),
valid AS (
    SELECT *, arrival > min(arrival) OVER (PARTITION BY transaction_id) AS is_duplicate FROM ({ACCEPTED_MESSAGES}))
SELECT msg_partition, sum(copies)::BIGINT AS n_deliveries, count(*) AS n_messages, count(arrival) AS n_valid,
    count(*) - count(arrival) AS n_malformed, count(*) FILTER (timestamp < newest_seen) AS n_out_of_order,
    count(*) FILTER (is_duplicate) AS n_duplicate, max(msg_offset) + 1 AS next_offset
FROM delivered LEFT JOIN valid USING (msg_partition, msg_offset) GROUP BY msg_partition
"""

_FIELDS_MATCH = " AND ".join(f"sent.{field} = got.{field}" for field in RAW_FIELDS)
DELIVERY_AUDIT = f"""
WITH got AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n_messages FROM ({ACCEPTED_MESSAGES})
    QUALIFY arrival = max(arrival) OVER (PARTITION BY transaction_id))
SELECT coalesce(sent.timestamp, got.timestamp)::DATE AS dt, count(*) AS n_ids,
    count(*) FILTER ({_FIELDS_MATCH}) AS n_intact, count(*) FILTER (NOT ({_FIELDS_MATCH})) AS n_altered,
    count(*) FILTER (got.timestamp IS NULL) AS n_missing, count(*) FILTER (sent.timestamp IS NULL) AS n_unknown,
    count(*) FILTER (n_messages > 1) AS n_repeated
FROM transactions sent FULL JOIN got ON sent.transaction_id = got.transaction_id GROUP BY dt
"""

FIVEFOLD_AMOUNT = "round_even(amount * 5, 2) AS amount"

SHIFTED_REPLAY = f"""
SELECT row_number() OVER (ORDER BY timestamp, transaction_id) AS send_position, * REPLACE ({FIVEFOLD_AMOUNT})
FROM transactions QUALIFY send_position <= 5000
"""

MESSAGE_OUTCOMES = f"""
WITH traced AS MATERIALIZED (
    SELECT *, {FAILED_CHECKS} AS failed_checks, CASE WHEN error_code IS NOT NULL THEN 'dead_letter'
        WHEN row_number() OVER latest_first > 1 THEN 'superseded'
        WHEN failed_checks <> '' THEN 'quarantined' ELSE 'reconciled' END AS outcome
    FROM ({VALIDATED_MESSAGES})
    WINDOW latest_first AS (
        PARTITION BY transaction_id ORDER BY timestamp::DATE DESC, msg_offset DESC, msg_partition DESC)),
featured AS (
    SELECT transaction_id, 'reconciled' AS outcome, {FEATURE_LIST},
        account_txn_seq_num = count(*) OVER (PARTITION BY account_id) AS is_last
    FROM ({features_sql("FROM traced WHERE outcome = 'reconciled'")}))
SELECT msg_partition, msg_offset, outcome, if(outcome = 'quarantined', failed_checks, error_code) AS reason,
    transaction_id, account_id, timestamp::DATE AS dt, {FEATURE_LIST}, coalesce(is_last, false) AS in_snapshot
FROM traced LEFT JOIN featured USING (transaction_id, outcome)
"""

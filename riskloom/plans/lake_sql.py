"""DuckDB SQL reference queries for the lake jobs."""

from riskloom.schemas import RAW_FIELDS

RAW_FIELD_LIST = ", ".join(RAW_FIELDS)
_PAYLOAD_STRUCT = f"row({', '.join(RAW_FIELDS[1:])})"

_VIOLATIONS = {
    **{("not_null", field): f"{field} IS NULL" for field in RAW_FIELDS},
    ("between", "amount"): "amount < 0.01 OR amount > 250000",
    ("in_set", "is_fraud"): "is_fraud NOT IN (true, false)",
    ("pattern", "account_id"): "NOT regexp_full_match(account_id, 'acct_[0-9]{6}')",
    (
        "not_blank",
        "transaction_id",
    ): r"regexp_full_match(transaction_id, '[\t-\r\x{85}\p{Z}]*')",
}
FAILED_CHECKS = "concat_ws(',', {})".format(
    ", ".join(
        f"CASE WHEN {predicate} THEN '{name}:{column}' END"
        for (name, column), predicate in sorted(_VIOLATIONS.items())
    )
)
_CHECK_COUNTS = "unnest([{}], recursive := true)".format(
    ", ".join(
        f"{{check_name: '{name}', column_name: '{column}', unexpected_count: count(*) FILTER ({predicate})}}"
        for (name, column), predicate in {
            **_VIOLATIONS,
            ("unique", "transaction_id"): "same_id > 1",
        }.items()
    )
)

LAKE_BATCH = f"""
SELECT line_id, dt, {RAW_FIELD_LIST}, count(*) OVER (PARTITION BY transaction_id) AS n_copies
FROM lake_records
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY dt DESC, line_id DESC) = 1
"""

QUALITY_GATE = f"""
WITH batch AS (SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS same_id FROM ({LAKE_BATCH})),
checks AS (SELECT {_CHECK_COUNTS}, count(*) AS element_count FROM batch)
SELECT *, unexpected_count = 0 AS passed, element_count > 0 AND max(unexpected_count) OVER () = 0 AS batch_passed
FROM checks
"""

QUALITY_BY_DAY = f"""
WITH records AS (SELECT *, count(transaction_id) OVER (PARTITION BY dt, transaction_id) AS same_id FROM lake_records),
checks AS (SELECT dt, {_CHECK_COUNTS}, count(*) AS element_count FROM records GROUP BY dt)
SELECT *, unexpected_count = 0 AS passed FROM checks
"""

QUARANTINE = f"""
SELECT line_id, dt, {RAW_FIELD_LIST}, {FAILED_CHECKS} AS failed_checks FROM ({LAKE_BATCH}) WHERE failed_checks <> ''
"""

CLEAN_BATCH = (
    f"SELECT line_id, {RAW_FIELD_LIST} FROM ({LAKE_BATCH}) WHERE {FAILED_CHECKS} = ''"
)

MERGED_HISTORY = f"""
WITH batch AS ({CLEAN_BATCH}), stored AS (SELECT transaction_id, {_PAYLOAD_STRUCT} AS content FROM transactions)
SELECT {RAW_FIELD_LIST}, 'kept' AS outcome FROM transactions ANTI JOIN batch USING (transaction_id)
UNION ALL
SELECT {RAW_FIELD_LIST}, CASE WHEN content IS NULL THEN 'inserted' WHEN content = {_PAYLOAD_STRUCT} THEN 'unchanged' ELSE 'updated' END
FROM batch LEFT JOIN stored USING (transaction_id)
"""

DAILY_CHANGES = f"""
WITH records AS (
    SELECT dt, transaction_id, {_PAYLOAD_STRUCT} AS content, {FAILED_CHECKS} <> '' AS is_bad,
        line_id < max(line_id) OVER (PARTITION BY dt, transaction_id) AS is_repeat
    FROM lake_records),
versions AS (
    SELECT DATE '0001-01-01' AS dt, transaction_id, {_PAYLOAD_STRUCT} AS content FROM transactions
    UNION ALL SELECT dt, transaction_id, content FROM records WHERE NOT is_repeat AND NOT is_bad),
outcomes AS (
    SELECT r.dt, CASE WHEN is_repeat THEN 'duplicate' WHEN is_bad THEN 'quarantined' WHEN v.dt IS NULL THEN 'inserted'
        WHEN v.content = r.content THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM records r ASOF LEFT JOIN versions v ON r.transaction_id = v.transaction_id AND r.dt > v.dt),
days AS (
    SELECT dt, count(*) AS n_records,
        count(*) FILTER (outcome = 'duplicate') AS n_duplicates,
        count(*) FILTER (outcome = 'quarantined') AS n_quarantined,
        count(*) FILTER (outcome = 'inserted') AS n_inserted,
        count(*) FILTER (outcome = 'updated') AS n_updated,
        count(*) FILTER (outcome = 'unchanged') AS n_unchanged
    FROM outcomes GROUP BY dt)
SELECT *, ((SELECT count(*) FROM transactions) + sum(n_inserted) OVER (ORDER BY dt))::BIGINT AS history_rows FROM days
"""

CHRONOLOGICAL_IDS = """
SELECT transaction_id, account_id, timestamp,
    printf('txn_%010d', row_number() OVER (ORDER BY timestamp, transaction_id) - 1) AS chronological_id
FROM transactions
"""

"""The results of the scoring jobs in DuckDB SQL."""

from riskloom.plans.evaluation_sql import is_nan
from riskloom.plans.features_sql import (
    BEHAVIORAL_FEATURES,
    SNAPSHOT,
    calendar_features_sql,
)
from riskloom.plans.prepare_sql import (
    INPUT_EXPRESSIONS,
    LABELLED_TRANSACTIONS,
    ALIASED_INPUTS_SQL,
)
from riskloom.schemas import ACCOUNT_FEATURES, CATEGORIES, FEATURES, MODEL_INPUTS

PRODUCTION_VERSION = """(
    SELECT model_version FROM registry_events
    GROUP BY model_version HAVING arg_max(to_stage, event_seq) = 'production')"""


def newest(algorithm: str) -> str:
    """The highest version of an algorithm."""
    return f"(SELECT max(model_version) FROM model_versions WHERE algorithm = '{algorithm}')"


def _with_model_inputs(features: str, version: str) -> str:
    return f"""
SELECT *, row_number() OVER () AS row_id, [{", ".join(INPUT_EXPRESSIONS.values())}] AS inputs
FROM ({features}), (SELECT * EXCLUDE (gate_weights) FROM model_versions WHERE model_version = {version})
"""


def forest_scores_sql(features: str, version: str) -> str:
    """Feature rows with a version's columns, and the mean leaf that they reach in its trees as ``score``."""
    return f"""
WITH RECURSIVE fed AS MATERIALIZED ({_with_model_inputs(features, version)}),
cells AS MATERIALIZED (SELECT row_id, unnest(range(29)) AS input_index, unnest(inputs) AS value FROM fed),
nodes AS MATERIALIZED (
    SELECT tree_id, unnest(range(len(input_index)))::INT AS node, unnest(input_index) AS input_index,
        unnest(split_at) AS split_at, unnest(left_child) AS left_child, unnest(right_child) AS right_child,
        unnest(leaf_value) AS leaf_value
    FROM model_trees WHERE model_version = {version}),
visits AS (
    SELECT row_id, nodes.* FROM fed, nodes WHERE node = 0
    UNION ALL
    SELECT row_id, nodes.* FROM visits LEFT JOIN cells USING (row_id, input_index)
    LEFT JOIN nodes ON nodes.tree_id = visits.tree_id
        AND nodes.node = if(value <= visits.split_at, visits.left_child, visits.right_child)
    WHERE visits.input_index <> -1),
reached AS (SELECT row_id, avg(leaf_value) AS score FROM visits WHERE input_index = -1 GROUP BY row_id)
SELECT *, score >= threshold AS flagged FROM fed JOIN reached USING (row_id)
"""


def logistic_scores_sql(features: str, version: str) -> str:
    """Feature rows with a logistic version's columns and its ``score``."""
    logit = " + ".join(
        f"coef[{place}] * (inputs[{place}] - means[{place}]) / stds[{place}]"
        for place in range(1, 30)
    )
    return f"""
SELECT *, 1 / (1 + exp(-(intercept + {logit}))) AS score, score >= threshold AS flagged
FROM ({_with_model_inputs(features, version)})
"""


FOREST_SCORES = f"""
SELECT transaction_id, model_version, score, flagged FROM ({forest_scores_sql(BEHAVIORAL_FEATURES, PRODUCTION_VERSION)})
"""

LOGISTIC_SCORES = f"""
SELECT transaction_id, model_version, score, flagged
FROM ({logistic_scores_sql(BEHAVIORAL_FEATURES, newest("logistic_regression"))})
"""

ISOLATION_SCORES = f"""
SELECT transaction_id, model_version, mean_path, 2 ** (-mean_path / 10.244770920119917) AS anomaly,
    anomaly + intercept AS score, anomaly + intercept >= threshold AS flagged
FROM (SELECT * RENAME (score AS mean_path) FROM ({forest_scores_sql(BEHAVIORAL_FEATURES, newest("isolation_forest"))}))
"""

SERVING_BUNDLE = f"""
SELECT model_version, algorithm, run_id, threshold, fill_seconds, fill_km,
    (SELECT count(*) FROM model_trees WHERE model_version = {PRODUCTION_VERSION}) AS n_trees,
    '{",".join(MODEL_INPUTS)}' AS feature_columns,
    (SELECT count(*) FROM ({LABELLED_TRANSACTIONS}) WHERE split = 'train') AS n_rows, 0::DOUBLE AS max_abs_diff
FROM model_versions WHERE model_version = {PRODUCTION_VERSION}
"""

VALIDATED_REQUESTS = f"""
SELECT request_id, failed_fields IS NULL AS accepted, failed_fields FROM (
    SELECT request_id, nullif(concat_ws(',',
        CASE WHEN account_id IS NULL THEN 'account_id' END,
        CASE WHEN amount IS NULL OR {is_nan("amount")} OR amount <= 0 THEN 'amount' END,
        CASE WHEN merchant_category IS NULL OR merchant_category NOT IN {CATEGORIES} THEN 'merchant_category' END), '')
        AS failed_fields
    FROM predict_requests)
"""

FEATURES_AS_OF = f"""
WITH known AS MATERIALIZED ({BEHAVIORAL_FEATURES}),
asked AS (SELECT request_id, account_id, coalesce(timestamp, received_at) AS request_time FROM predict_requests),
matches AS (
    SELECT request_id, arg_max(transaction_id, account_txn_seq_num) AS transaction_id
    FROM asked JOIN known USING (account_id)
    WHERE timestamp BETWEEN request_time - INTERVAL 3650 DAY AND request_time GROUP BY request_id)
SELECT request_id, request_time, transaction_id AS matched_transaction_id, timestamp AS feature_timestamp,
    {", ".join(FEATURES)}
FROM asked LEFT JOIN matches USING (request_id) LEFT JOIN known USING (transaction_id)
"""

_COLD_START_DEFAULTS = {
    "time_since_last_txn_sec": "-1",
    "geo_distance_from_last_txn_km": "-1",
    "home_distance_km": "-1",
    "avg_amount_last_5_txns": "amount",
}
FEATURES_WITH_DEFAULTS = ", ".join(
    f"if(cold_start, {_COLD_START_DEFAULTS.get(name, 1)}, {name}) AS {name}"
    for name in ACCOUNT_FEATURES
)


def enriched_requests_sql(stored: str, key: str) -> str:
    """The acceptable requests with the features of the ``stored`` row of their ``key``."""
    return f"""
SELECT request_id, asked.transaction_id, asked.account_id, amount, merchant_category,
    account_txn_seq_num IS NULL AS cold_start,
    {calendar_features_sql("coalesce(asked.timestamp, received_at)")}, {FEATURES_WITH_DEFAULTS}
FROM predict_requests asked LEFT JOIN ({stored}) USING ({key})
WHERE request_id IN (SELECT request_id FROM ({VALIDATED_REQUESTS}) WHERE accepted)
"""


REQUEST_FEATURES = f"""
SELECT request_id, cold_start, {ALIASED_INPUTS_SQL}
FROM ({enriched_requests_sql(SNAPSHOT, "account_id")}), model_versions WHERE model_version = {PRODUCTION_VERSION}
"""

# A request that came without a transaction id has a null here, where the job makes up an id.
PREDICTIONS = f"""
SELECT request_id, nullif(transaction_id, '') AS transaction_id, account_id, score AS fraud_score, flagged AS is_fraud,
    threshold, model_version, algorithm, cold_start
FROM ({forest_scores_sql(enriched_requests_sql(SNAPSHOT, "account_id"), PRODUCTION_VERSION)})
"""

BACKTESTED_REQUESTS = f"""
SELECT request_id, fraud_score AS snapshot_score, score AS as_of_score, as_of.cold_start AS as_of_cold_start,
    is_fraud AS snapshot_flagged, flagged AS as_of_flagged, is_fraud <> flagged AS decision_changed
FROM ({PREDICTIONS})
JOIN ({forest_scores_sql(enriched_requests_sql(FEATURES_AS_OF, "request_id"), PRODUCTION_VERSION)}) as_of USING (request_id)
"""

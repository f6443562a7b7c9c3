"""DuckDB SQL reference queries for the serving quality and rollback jobs."""

from riskloom.plans.features_sql import SNAPSHOT, calendar_features_sql
from riskloom.plans.prepare_sql import LABELLED_FEATURES
from riskloom.plans.scoring_sql import (
    PRODUCTION_VERSION,
    FEATURES_WITH_DEFAULTS,
    forest_scores_sql,
    logistic_scores_sql,
    enriched_requests_sql,
)
from riskloom.schemas import ACCOUNT_FEATURES, FEATURES

_LAGGED_FEATURES = ", ".join(
    f"lag({name}) OVER history AS {name}" for name in ACCOUNT_FEATURES
)
_OFFLINE_AND_SERVED_TEST_ROWS = f"""
WITH known AS MATERIALIZED ({LABELLED_FEATURES}),
behind AS (
    SELECT transaction_id, timestamp, split, y_true, amount, merchant_category, {_LAGGED_FEATURES},
        row_number() OVER history = 1 AS cold_start
    FROM known WINDOW history AS (PARTITION BY account_id ORDER BY timestamp, transaction_id))
SELECT 'offline' AS feature_source, transaction_id, y_true, amount, merchant_category, {", ".join(FEATURES)}
FROM known WHERE split = 'test'
UNION ALL
SELECT 'served', transaction_id, y_true, amount, merchant_category, {calendar_features_sql("timestamp")}, {FEATURES_WITH_DEFAULTS}
FROM behind WHERE split = 'test'
"""

SERVED_MODEL_QUALITY = f"""
WITH scored AS (
    SELECT *, avg(y_true) OVER (PARTITION BY feature_source ORDER BY round(score, 12) DESC) AS precision_there,
        count(*) FILTER (flagged) OVER (PARTITION BY transaction_id) AS n_flags
    FROM ({forest_scores_sql(_OFFLINE_AND_SERVED_TEST_ROWS, PRODUCTION_VERSION)})),
counted AS (
    SELECT feature_source, count(y_true) AS n_rows, count(*) FILTER (y_true = 1) AS n_fraud,
        count(*) FILTER (flagged AND y_true = 1) AS tp, count(*) FILTER (flagged AND y_true = 0) AS fp,
        coalesce(avg(precision_there) FILTER (y_true = 1), 0) AS auc_pr,
        count(*) FILTER (flagged AND y_true = 1 AND n_flags = 1) AS n_caught_only
    FROM (VALUES ('offline'), ('served')) sources(feature_source) LEFT JOIN scored USING (feature_source)
    GROUP BY feature_source)
SELECT feature_source, {PRODUCTION_VERSION} AS model_version, n_rows, n_fraud, tp, fp, tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(n_fraud, 1) AS recall, 2 * tp / greatest(tp + fp + n_fraud, 1) AS f1,
    fp / greatest(n_rows - n_fraud, 1) AS fpr, auc_pr, n_caught_only, recall >= 0.9 AND fpr <= 0.02 AS meets_target
FROM counted
"""

_LAST_ARCHIVED_VERSION = """(
    SELECT model_version FROM registry_events GROUP BY model_version
    HAVING arg_max(to_stage, event_seq) = 'archived' ORDER BY max(event_seq) DESC LIMIT 1)"""


def _request_scores_sql(version: str) -> str:
    """Build a query that scores the ``answered`` CTE with a model version. LSTM versions are not supported."""
    return f"""
SELECT *, score >= threshold AS flagged FROM (
    SELECT request_id, model_version, threshold,
        if(algorithm = 'random_forest', score, 2 ** (-score / 10.244770920119917) + intercept) AS score
    FROM ({forest_scores_sql("FROM answered", version)})
    UNION ALL
    SELECT request_id, model_version, threshold, score
    FROM ({logistic_scores_sql("FROM answered", version)}) WHERE algorithm = 'logistic_regression')
"""


RESCORED_REQUESTS = f"""
WITH answered AS MATERIALIZED (
    FROM ({enriched_requests_sql(SNAPSHOT, "account_id")}) WHERE request_id IN (
        SELECT request_id FROM predict_requests WHERE received_at
            >= (SELECT arg_max(logged_at, event_seq) FROM registry_events WHERE model_version = {PRODUCTION_VERSION})))
SELECT request_id, account_id, cold_start, withdrawn.model_version AS withdrawn_version,
    restored.model_version AS restored_version, withdrawn.score AS withdrawn_score, restored.score AS restored_score,
    withdrawn.flagged AS withdrawn_flagged, restored.flagged AS restored_flagged,
    CASE WHEN restored.flagged AND NOT withdrawn.flagged THEN 'newly_flagged'
        WHEN withdrawn.flagged AND NOT restored.flagged THEN 'cleared' ELSE 'unchanged' END AS outcome
FROM answered JOIN ({_request_scores_sql(PRODUCTION_VERSION)}) withdrawn USING (request_id)
JOIN ({_request_scores_sql(_LAST_ARCHIVED_VERSION)}) restored USING (request_id)
"""

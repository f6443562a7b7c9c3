"""DuckDB SQL reference queries for the rollout jobs."""

from riskloom.plans.evaluation_sql import average_precision_sql
from riskloom.plans.prepare_sql import LABELLED_FEATURES, LABELLED_TRANSACTIONS
from riskloom.plans.scoring_sql import (
    PRODUCTION_VERSION,
    forest_scores_sql,
    logistic_scores_sql,
    newest,
)

LATEST_RUNS = """
WITH latest AS (
    SELECT run_name, run_id, class_imbalance_strategy, metrics.*,
        list_position(['logistic_regression', 'random_forest', 'isolation_forest', 'lstm'], run_name) AS place
    FROM model_runs WHERE place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY start_time DESC, run_id) = 1)
SELECT * EXCLUDE (place),
    auc_pr IS NOT NULL AND row_number() OVER (ORDER BY auc_pr DESC NULLS LAST, place) = 1 AS best_auc_pr,
    recall IS NOT NULL AND row_number() OVER (ORDER BY recall DESC NULLS LAST, place) = 1 AS best_recall
FROM latest
"""

REGISTRY_STATE = """
SELECT *, model_version = max(model_version) OVER (PARTITION BY algorithm) AS is_newest,
    count(*) FILTER (stage = 'production') OVER () > 1 AS production_conflict
FROM (
    SELECT model_version, v.algorithm, run_id, coalesce(arg_max(to_stage, event_seq), 'staging') AS stage,
        count(event_seq) AS n_events
    FROM model_versions v LEFT JOIN registry_events USING (model_version) GROUP BY ALL)
"""

_OFFLINE_GATE = f"""
WITH logged AS (SELECT model_version, stage, metrics.auc_pr FROM ({REGISTRY_STATE}) LEFT JOIN model_runs USING (run_id))
SELECT own.model_version, own.stage, own.auc_pr AS candidate_auc_pr,
    serving.model_version AS production_version, serving.auc_pr AS production_auc_pr,
    CASE WHEN serving.auc_pr = 0 AND own.auc_pr IS NOT NULL THEN 0 ELSE own.auc_pr / serving.auc_pr END AS ratio,
    production_version IS NULL OR coalesce(ratio >= 0.9, false) AS passed
FROM logged own LEFT JOIN logged serving ON serving.stage = 'production'
"""
STAGING_GATE = (
    f"SELECT * EXCLUDE (stage) FROM ({_OFFLINE_GATE}) WHERE stage = 'staging'"
)

# Compute the 128-bit MD5 hash modulo 10 from its two 64-bit halves, using 2**64 % 10 == 6.
_IS_CANARY = """(
    (('0x' || md5(account_id)[:16])::UBIGINT % 10 * 6 + ('0x' || md5(account_id)[17:])::UBIGINT % 10) % 10 = 0)"""

CANARY_SLICES = f"""
SELECT slice, count(account_id) AS n_rows, count(*) FILTER (is_fraud) AS n_fraud,
    count(DISTINCT account_id) AS n_accounts,
    coalesce(n_accounts / nullif(sum(n_accounts) OVER (), 0), 0) AS account_share
FROM (VALUES ('canary', true), ('production', false)) slices(slice, is_canary)
LEFT JOIN (SELECT * FROM ({LABELLED_TRANSACTIONS}) WHERE split = 'test') ON is_canary = {_IS_CANARY}
GROUP BY slice
"""

_PREDICTION_COLUMNS = "model_version AS candidate_version, algorithm, transaction_id, account_id, y_true, score, flagged"
_PREDICTION_CTES = f"""
WITH traffic AS MATERIALIZED (SELECT * FROM ({LABELLED_FEATURES}) WHERE split = 'test'),
answers AS MATERIALIZED (
    SELECT *, {_IS_CANARY} AS is_canary FROM (
        SELECT {_PREDICTION_COLUMNS} FROM ({logistic_scores_sql("FROM traffic", newest("logistic_regression"))})
        UNION ALL SELECT {_PREDICTION_COLUMNS} FROM ({forest_scores_sql("FROM traffic", newest("random_forest"))}))
    JOIN (
        SELECT transaction_id, model_version AS production_version, flagged AS production_flagged
        FROM ({forest_scores_sql("FROM traffic", PRODUCTION_VERSION)})) USING (transaction_id))
"""


def _rate_sql(flag_col: str, condition: str) -> str:
    return f"coalesce(avg({flag_col}::INT) FILTER ({condition}), 0)"


_SHADOW_SELECT = f"""
SELECT candidate_version, algorithm, production_version, count(*) AS n_rows,
    {_rate_sql("flagged", "y_true = 1")} AS candidate_recall, {_rate_sql("flagged", "y_true = 0")} AS candidate_fpr,
    any_value(auc_pr) AS candidate_auc_pr,
    {_rate_sql("production_flagged", "y_true = 1")} AS production_recall,
    {_rate_sql("production_flagged", "y_true = 0")} AS production_fpr,
    candidate_fpr <= 0.02 AS fpr_ok, candidate_recall >= production_recall - 0.02 AS recall_ok,
    fpr_ok AND recall_ok AS passed
FROM answers JOIN ({average_precision_sql("FROM answers", "candidate_version")}) USING (candidate_version)
GROUP BY candidate_version, algorithm, production_version
"""
SHADOW_COMPARISON = _PREDICTION_CTES + _SHADOW_SELECT

_CANARY_SELECT = f"""
SELECT candidate_version, algorithm, production_version,
    count(*) FILTER (is_canary) AS n_canary_rows, count(*) FILTER (NOT is_canary) AS n_production_rows,
    count(*) FILTER (is_canary AND y_true = 1) AS canary_fraud_count,
    {_rate_sql("flagged", "is_canary AND y_true = 1")} AS canary_recall,
    {_rate_sql("flagged", "is_canary AND y_true = 0")} AS canary_fpr,
    {_rate_sql("production_flagged", "NOT is_canary AND y_true = 1")} AS production_recall,
    {_rate_sql("production_flagged", "NOT is_canary AND y_true = 0")} AS production_fpr,
    canary_fraud_count >= 20 AS sample_ok, canary_fpr <= 0.025 AS fpr_ok,
    canary_recall >= production_recall - 0.02 AS recall_ok, sample_ok AND fpr_ok AND recall_ok AS passed
FROM answers GROUP BY candidate_version, algorithm, production_version
"""
CANARY_COMPARISON = _PREDICTION_CTES + _CANARY_SELECT

ROLLOUT_EVENTS = f"""
{_PREDICTION_CTES},
gates AS (
    SELECT 1 AS step, model_version, 'staging' AS from_stage, 'shadow' AS next_stage, passed FROM ({_OFFLINE_GATE})
    UNION ALL SELECT 2, candidate_version, 'shadow', 'canary', passed FROM ({_SHADOW_SELECT})
    UNION ALL SELECT 3, candidate_version, 'canary', 'production', passed FROM ({_CANARY_SELECT})),
tried AS (
    SELECT * FROM gates WHERE model_version = {newest("random_forest")} AND model_version <> {PRODUCTION_VERSION}
    QUALIFY step <= coalesce(min(step) FILTER (NOT passed) OVER (), 3))
SELECT step, CASE WHEN passed THEN 'promote' ELSE 'reject' END AS action, model_version, from_stage,
    CASE WHEN passed THEN next_stage ELSE 'rejected' END AS to_stage, passed AS approved
FROM tried
UNION ALL SELECT 4, 'archive', {PRODUCTION_VERSION}, 'production', 'archived', true FROM tried WHERE step = 3 AND passed
"""

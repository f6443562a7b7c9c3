"""DuckDB SQL reference queries for the evaluation jobs."""


def is_nan(column: str) -> str:
    """Build a NaN predicate. Avoids ``isnan``, which DuckDB folds to false because Parquet statistics omit NaN."""
    return f"({column}::VARCHAR LIKE '%nan')"


SCORES = f"SELECT DISTINCT * FROM holdout_scores WHERE NOT {is_nan('score')}"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def average_precision_sql(scores_query: str, group_keys: str) -> str:
    """Build a query for average precision per group: the mean of the precision at each fraud row's score."""
    return f"""
SELECT {group_keys}, count(*) AS n_rows, count(*) FILTER (y_true = 1) AS n_fraud,
    coalesce(avg(precision_here) FILTER (y_true = 1), 0) AS auc_pr
FROM (SELECT *, avg((y_true = 1)::INT) OVER (PARTITION BY {group_keys} ORDER BY score DESC) AS precision_here FROM ({scores_query}))
GROUP BY {group_keys}
"""


def _threshold_metrics_sql(thresholds_query: str) -> str:
    return f"""
SELECT model_version, split, threshold,
    count(*) FILTER (score >= threshold AND y_true = 1) AS tp,
    count(*) FILTER (score >= threshold AND y_true <> 1) AS fp,
    count(*) FILTER (score < threshold AND y_true = 1) AS fn,
    count(*) FILTER (score < threshold AND y_true <> 1) AS tn,
    {safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "tp + fn")} AS recall,
    {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1, {safe_divide("fp", "fp + tn")} AS fpr
FROM ({SCORES}) JOIN ({thresholds_query}) USING (model_version) GROUP BY model_version, split, threshold
"""


ROC_CURVE = f"""
WITH steps AS (
    SELECT model_version, split, score, count(*) FILTER (y_true = 1) AS fraud, count(*) FILTER (y_true <> 1) AS other
    FROM ({SCORES}) GROUP BY ALL)
SELECT model_version, split, score AS threshold,
    (sum(fraud) OVER falling)::BIGINT AS tp, (sum(other) OVER falling)::BIGINT AS fp,
    {safe_divide("tp", "sum(fraud) OVER whole")} AS tpr, {safe_divide("fp", "sum(other) OVER whole")} AS fpr,
    row_number() OVER falling = 1 OR lead([fraud, other]) OVER falling IS DISTINCT FROM [fraud, other] AS is_corner
FROM steps
WINDOW whole AS (PARTITION BY model_version, split), falling AS (PARTITION BY model_version, split ORDER BY score DESC)
UNION ALL SELECT DISTINCT model_version, split, 'inf'::DOUBLE, 0, 0, 0, 0, true FROM steps
"""

THRESHOLD_FOR_FPR = f"""
SELECT model_version, threshold, fpr AS val_achieved_fpr, tpr AS val_recall_at_fpr_target
FROM ({ROC_CURVE}) WHERE split = 'val' AND is_corner AND fpr <= 0.02
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY tpr DESC, threshold DESC) = 1
"""

THRESHOLD_METRICS = _threshold_metrics_sql("FROM model_versions")
AVERAGE_PRECISION = average_precision_sql(SCORES, "model_version, split")

EVALUATED_MODELS = f"""
SELECT model_version, auc_pr, threshold, val_achieved_fpr, val_recall_at_fpr_target, "precision", recall, f1,
    row_number() OVER (ORDER BY round(auc_pr, 9) DESC, model_version) = 1 AS best_auc_pr,
    row_number() OVER (ORDER BY round(recall, 9) DESC, model_version) = 1 AS best_recall
FROM ({_threshold_metrics_sql(THRESHOLD_FOR_FPR)})
JOIN ({THRESHOLD_FOR_FPR}) USING (model_version, threshold) JOIN ({AVERAGE_PRECISION}) USING (model_version, split)
WHERE split = 'test'
"""

SCORE_PARITY = f"""
WITH scores AS ({SCORES}),
sizes AS (
    SELECT model_version, algorithm, count(*) AS n FROM scores JOIN model_versions USING (model_version) GROUP BY ALL),
gaps AS (
    SELECT a.model_version AS one, b.model_version AS other, abs(a.score - b.score) AS gap
    FROM scores a JOIN scores b USING (transaction_id))
SELECT a.model_version AS version_a, b.model_version AS version_b, count(gap) AS n_compared,
    a.n - n_compared AS n_only_a, b.n - n_compared AS n_only_b, max(gap) AS max_abs_diff,
    count(*) FILTER (gap > 1e-4) AS n_over, n_compared > 0 AND n_over = 0 AS passed
FROM sizes a JOIN sizes b ON a.algorithm = b.algorithm AND a.model_version < b.model_version
LEFT JOIN gaps ON one = a.model_version AND other = b.model_version
GROUP BY a.model_version, b.model_version, a.n, b.n
"""

"""Model rollout: the registry stage of each version and the three promotion gates it must pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.hashing import md5_bucket
from riskloom.functions.numeric import safe_divide
from riskloom.operators.evaluation import average_precision, flag_best_models

ALGORITHMS = ("logistic_regression", "random_forest", "isolation_forest", "lstm")

# Accounts are hashed into this many buckets, one of which is routed to the canary.
CANARY_BUCKETS = 10

# Thresholds for promotion to shadow, canary and production.
MIN_AUC_PR_RATIO = 0.90
SHADOW_MAX_FPR = 0.02
CANARY_MAX_FPR = 0.025
CANARY_MIN_FRAUD = 20
MAX_RECALL_LOSS = 0.02


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run of each algorithm with its metrics, flagging the best models."""
    recency_window = Window.partitionBy("run_name").orderBy(
        F.desc("start_time"), "run_id"
    )
    latest_runs = (
        runs.filter(F.col("run_name").isin(*ALGORITHMS))
        .withColumn("_age", F.row_number().over(recency_window))
        .filter("_age = 1")
        .select("run_name", "run_id", "class_imbalance_strategy", "metrics.*")
    )
    return flag_best_models(
        latest_runs, tie_break=F.expr(f"array_position(array{ALGORITHMS}, run_name)")
    )


def get_version_stages(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each version's current stage from its latest audit event, defaulting to staging."""
    latest_stages = events.groupBy("model_version").agg(
        F.max_by("to_stage", "event_seq").alias("stage"), F.count("*").alias("n_events")
    )
    return (
        versions.select("model_version", "algorithm", "run_id")
        .join(latest_stages, "model_version", "left")
        .fillna({"stage": "staging", "n_events": 0})
    )


def get_registry_state(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Return version stages, flagging each algorithm's latest version and whether several are in production."""
    stages = get_version_stages(versions, events)
    latest_version = F.max("model_version").over(Window.partitionBy("algorithm"))
    has_conflict = stages.selectExpr("count_if(stage = 'production') > 1").scalar()
    return stages.withColumns(
        {
            "is_newest": F.col("model_version") == latest_version,
            "production_conflict": has_conflict,
        }
    )


def staging_gate(
    candidates: DataFrame,
    production_version: int | None,
    production_auc_pr: float | None,
) -> DataFrame:
    """Compare each ``candidate_auc_pr`` with the production AUC-PR. All pass if there is no production model."""
    ratio_expr = "if(production_auc_pr = 0, candidate_auc_pr * 0, candidate_auc_pr / production_auc_pr)"
    return candidates.withColumns(
        {
            "production_version": F.lit(production_version).cast("bigint"),
            "production_auc_pr": F.lit(production_auc_pr).cast("double"),
        }
    ).selectExpr(
        "*",
        f"{ratio_expr} as ratio",
        f"production_version is null or (ratio >= {MIN_AUC_PR_RATIO}d) is true as passed",
    )


def shadow_gate(shadow_log: DataFrame) -> DataFrame:
    """Return one row of metrics and the gate result, from both models' scores and flags on the same rows."""
    auc_pr_df = average_precision(
        shadow_log.selectExpr("y_true", "candidate_score as score"), []
    ).select("auc_pr")
    metrics_df = shadow_log.agg(
        F.count("*").alias("n_rows"),
        *_rate_columns("candidate", "candidate_flagged"),
        *_rate_columns("production", "production_flagged"),
    ).withColumn("candidate_auc_pr", auc_pr_df.scalar())
    return metrics_df.selectExpr(
        "n_rows",
        "candidate_recall",
        "candidate_fpr",
        "candidate_auc_pr",
        "production_recall",
        "production_fpr",
        f"candidate_fpr <= {SHADOW_MAX_FPR}d as fpr_ok",
        f"candidate_recall >= production_recall - {MAX_RECALL_LOSS}d as recall_ok",
        "fpr_ok and recall_ok as passed",
    )


def canary_gate(canary_log: DataFrame) -> DataFrame:
    """Return one row of metrics and the gate result, from a log with ``slice`` and ``flagged`` columns."""
    return canary_log.agg(
        F.expr("count_if(slice = 'canary') as n_canary_rows"),
        F.expr("count_if(slice = 'production') as n_production_rows"),
        F.expr("count_if(slice = 'canary' and y_true = 1) as canary_fraud_count"),
        *_rate_columns("canary", "flagged", "slice = 'canary'"),
        *_rate_columns("production", "flagged", "slice = 'production'"),
    ).selectExpr(
        "*",
        f"canary_fraud_count >= {CANARY_MIN_FRAUD} as sample_ok",
        f"canary_fpr <= {CANARY_MAX_FPR}d as fpr_ok",
        f"canary_recall >= production_recall - {MAX_RECALL_LOSS}d as recall_ok",
        "sample_ok and fpr_ok and recall_ok as passed",
    )


def with_traffic_slice(rows: DataFrame, num_buckets: int = CANARY_BUCKETS) -> DataFrame:
    """Add ``slice`` by hashing the account ID, so one model serves all of an account's traffic."""
    is_canary = md5_bucket(F.col("account_id"), num_buckets) == 0
    return rows.withColumn("slice", F.when(is_canary, "canary").otherwise("production"))


def summarize_slices(transactions: DataFrame) -> DataFrame:
    """Count rows, fraud cases and accounts in the canary and production slices, even if a slice is empty."""
    account_counts = transactions.groupBy("account_id").agg(
        F.expr("count(*) as n_rows"), F.expr("count_if(is_fraud) as n_fraud")
    )
    slice_exprs = (
        f"""struct(
            '{name}' as slice,
            coalesce(sum(n_rows) filter (where slice = '{name}'), 0) as n_rows,
            coalesce(sum(n_fraud) filter (where slice = '{name}'), 0) as n_fraud,
            count_if(slice = '{name}') as n_accounts,
            coalesce(try_divide(count_if(slice = '{name}'), count(*)), 0) as account_share)"""
        for name in ("canary", "production")
    )
    return (
        with_traffic_slice(account_counts)
        .selectExpr(f"array({', '.join(slice_exprs)}) as slices")
        .selectExpr("inline(slices)")
    )


def _rate_columns(prefix: str, flagged: str, condition: str = "true") -> list[Column]:
    return [
        safe_divide(
            F.expr(f"count_if({condition} and {label} and {flagged})"),
            F.expr(f"count_if({condition} and {label})"),
        ).alias(f"{prefix}_{metric}")
        for metric, label in (("recall", "y_true = 1"), ("fpr", "y_true != 1"))
    ]

"""Jobs that evaluate models from their logged scores on holdout transactions.

Logged rows are deduplicated, and rows without a score are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import evaluation
from riskloom.operators.evaluation import FPR_BUDGET, METRICS
from riskloom.operators.skew import skew_join
from riskloom.sources.scratch import stage
from riskloom.sources.workspace import Workspace

_SPLIT_KEYS = ("model_version", "split")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false- and true-positive rates at every distinct score."""
    score_log = _load_score_log(spark, data_dir)
    return evaluation.roc_curve(
        _deduplicate_labelled_scores(score_log), _SPLIT_KEYS, like=score_log
    )


def threshold_for_fpr(
    spark: SparkSession, data_dir: str, fpr_budget: float = FPR_BUDGET
) -> DataFrame:
    """Select each model's threshold to maximize validation recall within the false-positive rate budget."""
    score_log = _load_score_log(spark, data_dir).filter("split = 'val'")
    return evaluation.threshold_for_fpr(
        _deduplicate_labelled_scores(score_log),
        ["model_version"],
        fpr_budget,
        like=score_log,
    )


def threshold_for_fpr_approx(
    spark: SparkSession, data_dir: str, fpr_budget: float = FPR_BUDGET
) -> DataFrame:
    """Estimate each model's cutoff for the FPR budget from a quantile sketch, for score logs too large to rank."""
    scores = stage(
        _deduplicate_labelled_scores(
            _load_score_log(spark, data_dir).filter("split = 'val'")
        )
    )
    return evaluation.approximate_cutoff(scores, "model_version", fpr_budget)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and false-positive rate at each model's stored threshold."""
    thresholds = (
        Workspace(spark, data_dir)
        .table("model_versions")
        .select("model_version", "threshold")
    )
    scores = skew_join(
        _deduplicate_labelled_scores(_load_score_log(spark, data_dir)),
        thresholds,
        "model_version",
        "transaction_id",
        how="inner",
    )
    return evaluation.threshold_metrics(scores, _SPLIT_KEYS)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's ranking quality as exact average precision."""
    score_log = _load_score_log(spark, data_dir)
    return evaluation.average_precision(
        _deduplicate_labelled_scores(score_log), _SPLIT_KEYS, like=score_log
    )


def evaluate_models(
    spark: SparkSession, data_dir: str, fpr_budget: float = FPR_BUDGET
) -> DataFrame:
    """Evaluate each model on the test split at a threshold selected on validation, and flag the best."""
    score_log = _load_score_log(spark, data_dir)
    metrics_df = evaluation.evaluate(
        _deduplicate_labelled_scores(score_log),
        ["model_version"],
        fpr_budget,
        like=score_log,
    )
    complete_df = metrics_df.filter("n_val > 0 and n_test > 0").select(
        "model_version", *METRICS
    )
    return evaluation.flag_best_models(
        complete_df, tie_break="model_version", decimals=9
    )


def score_parity(
    spark: SparkSession, data_dir: str, tolerance: float = evaluation.PARITY_TOLERANCE
) -> DataFrame:
    """Check whether two versions of the same algorithm score all shared transactions within ``tolerance``."""
    workspace = Workspace(spark, data_dir)
    return evaluation.score_parity(
        workspace.table("holdout_scores"), workspace.table("model_versions"), tolerance
    )


def _load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_scored(Workspace(spark, data_dir).table("holdout_scores"))


def _deduplicate_labelled_scores(score_log: DataFrame) -> DataFrame:
    return evaluation.deduplicate_scores(score_log, "split", "y_true")

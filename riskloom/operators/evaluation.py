"""Exact evaluation of scores against labels, for many models at once.

The operators take rows with ``y_true``, ``score`` and the key columns that identify a model or split.
``like`` is an optional, cheaper DataFrame with a similar score distribution, such as the log before deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import safe_divide, sql_double
from riskloom.operators.ordered import following, group_total, with_window_scans, total
from riskloom.operators.quantiles import approx_quantiles
from riskloom.operators.skew import skew_join
from riskloom.sources.scratch import stage

FPR_BUDGET = 0.02
PARITY_TOLERANCE = 1e-4
METRICS = (
    "auc_pr",
    "threshold",
    "val_achieved_fpr",
    "val_recall_at_fpr_target",
    "precision",
    "recall",
    "f1",
)

_INFINITY = "double('infinity')"


def filter_scored(log_df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN score. Spark would treat NaN as greater than every threshold."""
    return log_df.filter("score is not null and not isnan(score)")


def deduplicate_scores(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct scored rows of a log that may contain duplicates, including ``extra_columns``."""
    return (
        filter_scored(log_df)
        .select("model_version", "transaction_id", "score", *extra_columns)
        .distinct()
    )


def roc_curve(
    scores_df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Compute true- and false-positive counts and rates at every distinct score and at infinity.

    ``is_corner`` is false where the curve takes the same step before and after a point.
    """
    origin = f"struct({_INFINITY} as threshold, 0L as tp, 0L as fp, true as is_corner)"
    point = f"struct(score as threshold, all_tp as tp, all_fp as fp, {_is_corner_sql('all')} as is_corner)"
    points = F.expr(
        f"inline(if({_is_first_sql('all')}, array({origin}, {point}), array({point})))"
    )
    return (
        _cumulative_counts_by_score(scores_df, keys, {"all": "true"}, like)
        .select(*keys, "all_n_fraud", "all_n_other", points)
        .withColumns(
            {
                "tpr": safe_divide("tp", "all_n_fraud"),
                "fpr": safe_divide("fp", "all_n_other"),
            }
        )
        .select(*keys, "threshold", "tp", "fp", "tpr", "fpr", "is_corner")
    )


def threshold_for_fpr(
    scores_df: DataFrame,
    keys: Sequence[str],
    max_fpr: float = FPR_BUDGET,
    like: DataFrame | None = None,
) -> DataFrame:
    """Find the highest threshold that maximizes recall with a false-positive rate of at most ``max_fpr``.

    If no threshold within that limit detects any fraud, the result is infinite, so nothing is flagged.
    """
    best_point_df = (
        _cumulative_counts_by_score(scores_df, keys, {"val": "true"}, like)
        .groupBy(*keys)
        .agg(_best_operating_point(max_fpr))
    )
    return best_point_df.selectExpr(*keys, *_OPERATING_POINT_EXPRS)


def average_precision(
    scores_df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Compute the mean precision over the fraud rows, treating tied scores as one threshold.

    This differs from MLlib's area under the PR curve, which interpolates between points and bins the scores.
    """
    return (
        _cumulative_counts_by_score(scores_df, keys, {"all": "true"}, like)
        .groupBy(*keys)
        .agg(
            F.expr("sum(all_fraud + all_other) as n_rows"),
            F.expr("sum(all_fraud) as n_fraud"),
            _auc_pr("all"),
        )
    )


def threshold_metrics(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and derived metrics for rows with a ``threshold`` column."""
    confusion_df = scores_df.groupBy(*keys, "threshold").agg(
        F.expr("count_if(score >= threshold and y_true = 1) as tp"),
        F.expr("count_if(score >= threshold and y_true != 1) as fp"),
        F.expr("count_if(score < threshold and y_true = 1) as fn"),
        F.expr("count_if(score < threshold and y_true != 1) as tn"),
    )
    return confusion_df.withColumns(
        {**_classification_metrics(), "fpr": safe_divide("fp", F.expr("fp + tn"))}
    )


def evaluate(
    scores_df: DataFrame,
    keys: Sequence[str],
    max_fpr: float = FPR_BUDGET,
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute the seven ``METRICS`` and both split sizes, selecting the threshold on 'val' and applying it to 'test'.

    Both splits are ranked together, so the test counts at the selected threshold need no second pass.
    """
    split_filters = {"val": "split = 'val'", "test": "split = 'test'"}
    metrics_df = (
        _cumulative_counts_by_score(scores_df, keys, split_filters, like)
        .groupBy(*keys)
        .agg(
            _best_operating_point(max_fpr, "test_tp", "test_fp"),
            _auc_pr("test"),
            F.expr("coalesce(sum(test_fraud), 0) as n_test_fraud"),
            *(
                F.expr(f"coalesce(sum({split}_fraud + {split}_other), 0) as n_{split}")
                for split in split_filters
            ),
        )
        .selectExpr(
            "*",
            *_OPERATING_POINT_EXPRS,
            "coalesce(_best.test_tp, 0) as tp",
            "coalesce(_best.test_fp, 0) as fp",
        )
        .withColumn("fn", F.expr("n_test_fraud - tp"))
    )
    return metrics_df.withColumns(_classification_metrics()).select(
        *keys, *METRICS, "n_val", "n_test"
    )


def flag_best_models(
    metrics_df: DataFrame, tie_break: Column | str, decimals: int | None = None
) -> DataFrame:
    """Add ``best_auc_pr`` and ``best_recall`` to a table with one row per model. Null metrics are never flagged."""
    flags = {}
    for metric in ("auc_pr", "recall"):
        value = F.col(metric) if decimals is None else F.round(metric, decimals)
        rank = F.row_number().over(Window.orderBy(value.desc(), tie_break))
        flags[f"best_{metric}"] = value.isNotNull() & (rank == 1)
    return metrics_df.withColumns(flags)


def approximate_cutoff(
    scores_df: DataFrame, key: str, max_fpr: float = FPR_BUDGET
) -> DataFrame:
    """Estimate a cutoff from a quantile sketch of the legitimate scores, avoiding a sort.

    The reported rates are exact and count the scores strictly above the cutoff.
    """
    cutoffs_df = (
        scores_df.filter("y_true != 1")
        .groupBy(key)
        .agg(
            F.count("*").alias("n_legitimate"),
            approx_quantiles("score", 1 - max_fpr).alias("cutoff"),
        )
    )
    return (
        skew_join(
            scores_df, stage(cutoffs_df), key, spread_by="transaction_id", how="inner"
        )
        .groupBy(*cutoffs_df.columns)
        .agg(
            F.expr("count_if(score > cutoff and y_true != 1) / n_legitimate as fpr"),
            safe_divide(
                F.expr("count_if(score > cutoff and y_true = 1)"),
                F.expr("count_if(y_true = 1)"),
            ).alias("recall"),
        )
    )


def score_parity(
    log_df: DataFrame, versions_df: DataFrame, tolerance: float = PARITY_TOLERANCE
) -> DataFrame:
    """Compare the scores of the same transactions between each pair of versions of an algorithm.

    A transaction has at most one score per registered version, which bounds the number of pairs it produces.
    """
    algorithms_df = versions_df.select("model_version", "algorithm")
    registered_df = skew_join(
        filter_scored(log_df),
        algorithms_df,
        "model_version",
        spread_by="transaction_id",
        how="inner",
    )
    per_transaction_df = registered_df.groupBy("algorithm", "transaction_id").agg(
        F.collect_set(F.struct("model_version", "score")).alias("scores")
    )
    # Pairing a version with itself yields its row count in the same pass.
    pair_stats_df = stage(
        per_transaction_df.selectExpr(
            "algorithm", "scores", "inline(scores) as (version_a, score_a)"
        )
        .selectExpr("* except (scores)", "inline(scores) as (version_b, score_b)")
        .filter("version_a <= version_b")
        .groupBy("algorithm", "version_a", "version_b")
        .agg(
            F.expr("count(*) as n_compared"),
            F.expr("max(abs(score_a - score_b)) as max_abs_diff"),
            F.expr(
                f"count_if(abs(score_a - score_b) > {sql_double(tolerance)}) as n_over"
            ),
        )
    )
    version_counts_df = pair_stats_df.filter("version_a = version_b")
    return (
        version_counts_df.selectExpr("algorithm", "version_a", "n_compared as n_a")
        .join(
            version_counts_df.selectExpr("algorithm", "version_b", "n_compared as n_b"),
            "algorithm",
        )
        .filter("version_a < version_b")
        .join(pair_stats_df.drop("algorithm"), ["version_a", "version_b"], "left")
        .fillna(0, ["n_compared", "n_over"])
        .selectExpr(
            "version_a",
            "version_b",
            "n_compared",
            "n_a - n_compared as n_only_a",
            "n_b - n_compared as n_only_b",
            "max_abs_diff",
            "n_over",
            "n_compared > 0 and n_over = 0 as passed",
        )
    )


def _cumulative_counts_by_score(
    scores_df: DataFrame,
    keys: Sequence[str],
    split_filters: dict[str, str],
    like: DataFrame | None,
) -> DataFrame:
    """Return one row per group and distinct score, with count columns prefixed by each split's name.

    ``fraud`` and ``other`` count the rows at the score, ``tp`` and ``fp`` those at or above it, and
    ``n_fraud`` and ``n_other`` are the group totals. ``next`` is the split's ROC step at its next lower score.
    """
    count_exprs, scans = [], {}
    for split, condition in split_filters.items():
        for class_name, cumulative_name, label_filter in (
            ("fraud", "tp", "y_true = 1"),
            ("other", "fp", "y_true != 1"),
        ):
            count_exprs.append(
                F.expr(
                    f"count_if({condition} and {label_filter}) as {split}_{class_name}"
                )
            )
            scans[f"{split}_{cumulative_name}"] = total(f"{split}_{class_name}")
            scans[f"{split}_n_{class_name}"] = group_total(f"{split}_{class_name}")
        scans[f"{split}_next"] = following(_roc_step_sql(split))
    negated_score = -F.col("score")
    per_score_df = (
        scores_df.groupBy(*keys, "score")
        .agg(*count_exprs)
        .withColumn("_falling", negated_score)
    )
    like = (scores_df if like is None else like).withColumn("_falling", negated_score)
    return with_window_scans(per_score_df, keys, ["_falling"], like, **scans)


def _roc_step_sql(split: str) -> str:
    return f"if({split}_fraud + {split}_other > 0, struct({split}_fraud, {split}_other), null)"


def _is_first_sql(split: str) -> str:
    return f"{split}_tp + {split}_fp = {split}_fraud + {split}_other"


def _is_corner_sql(split: str) -> str:
    return f"({split}_fraud + {split}_other > 0 and ({_is_first_sql(split)} or not {split}_next <=> {_roc_step_sql(split)}))"


def _best_operating_point(max_fpr: float, *extra_columns: str) -> Column:
    fpr = "coalesce(try_divide(val_fp, val_n_other), 0)"
    point = ", ".join(
        [
            "try_divide(val_tp, val_n_fraud) as tpr",
            "score",
            f"{fpr} as fpr",
            *extra_columns,
        ]
    )
    is_eligible = (
        f"val_tp > 0 and {fpr} <= {sql_double(max_fpr)} and {_is_corner_sql('val')}"
    )
    return F.expr(f"max(struct({point})) filter (where {is_eligible}) as _best")


_OPERATING_POINT_EXPRS = (
    f"coalesce(_best.score, {_INFINITY}) as threshold",
    "coalesce(_best.fpr, 0) as val_achieved_fpr",
    "coalesce(_best.tpr, 0) as val_recall_at_fpr_target",
)


def _auc_pr(split: str) -> Column:
    precision = f"try_divide({split}_tp, {split}_tp + {split}_fp)"
    return safe_divide(
        F.expr(f"sum({split}_fraud * {precision})"), F.sum(f"{split}_fraud")
    ).alias("auc_pr")


def _classification_metrics() -> dict[str, Column]:
    return {
        "precision": safe_divide("tp", F.expr("tp + fp")),
        "recall": safe_divide("tp", F.expr("tp + fn")),
        "f1": safe_divide(F.expr("2 * tp"), F.expr("2 * tp + fp + fn")),
    }

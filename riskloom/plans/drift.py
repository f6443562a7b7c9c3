"""Jobs that monitor the model inputs and scores of new data for drift. Drift is reported and never fails a job."""

from __future__ import annotations

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.numeric import scale_to_cents
from riskloom.functions.times import utc_now
from riskloom.operators import drift, evaluation
from riskloom.operators.drift import DRIFT_THRESHOLD, LOW_CARDINALITY_THRESHOLD
from riskloom.operators.matrix import (
    FillValues,
    input_name,
    unpivot_inputs,
    build_model_matrix,
)
from riskloom.operators.skew import skew_join
from riskloom.operators.train_inputs import INPUT_SOURCES, TrainInputs
from riskloom.plans import steps
from riskloom.schemas import MODEL_INPUTS
from riskloom.sources import files
from riskloom.sources.scratch import releases_scratch, stage
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

BASELINE_ROWS = 100_000
BASELINE_SEED = 42

_INPUT_KEYS = ["input_index"]
_DATE_EXPR = "date(timestamp) as dt"


@releases_scratch
def export_drift_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = BASELINE_ROWS,
    seed: int = BASELINE_SEED,
) -> DataFrame:
    """Write a deterministic sample of the train matrix and its imputation values to ``drift_baseline``."""
    return _export_baseline(Workspace(spark, data_dir, out_dir), size, seed)


@releases_scratch
def drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lake_dir: str | None = None,
    baseline_dir: str | None = None,
) -> DataFrame:
    """Report per-input and dataset-level drift of the new batch against the stored baseline."""
    workspace = Workspace(spark, data_dir, out_dir)
    baseline, current_df = run_concurrently(
        spark,
        lambda: load_baseline(workspace, baseline_dir),
        lambda: _load_current_features(workspace, lake_dir),
    )
    return write_drift_report(workspace, current_df, *baseline)


def drift_numeric(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    limit: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute exact drift for each high-cardinality input of the new batch against the full train split."""
    train, current_df = _load_train_and_current(Workspace(spark, data_dir), lake_dir)
    comparison_df = _compare(
        train.train_matrix, now=build_model_matrix(current_df, train.fills)
    )
    return drift.with_drift_scores(
        comparison_df.filter(F.col("n_values") > LOW_CARDINALITY_THRESHOLD), limit
    ).select(
        input_name(),
        "n_baseline",
        "n_current",
        "distance",
        "baseline_std",
        "drift_score",
        "drifted",
    )


def drift_numeric_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lake_dir: str | None = None,
    summary_dir: str | None = None,
) -> DataFrame:
    """Estimate numeric drift to within 0.004 plus 0.1% from a compact stored summary of the train split.

    If ``summary_dir`` is omitted, the workspace's summary is used, and is created if missing.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    summary_path = summary_dir or workspace.path("drift_summary")

    def write_summary_if_missing() -> None:
        if summary_dir is None and not files.exists(
            spark, files.join(summary_path, "matrix.json")
        ):
            train = steps.train_inputs(workspace)
            workspace.write("drift_summary/cells", drift.summarize(train.train_matrix))
            files.write_json(
                spark, files.join(summary_path, "matrix.json"), train.fills.to_record()
            )

    _, features = run_concurrently(
        spark,
        write_summary_if_missing,
        lambda: _load_current_features(workspace, lake_dir),
    )
    current_matrix = build_model_matrix(
        features,
        FillValues.from_record(
            files.read_json(spark, files.join(summary_path, "matrix.json"))
        ),
    )
    baseline_summary = spark.read.parquet(files.join(summary_path, "cells"))
    return (
        drift.compare_summaries(
            baseline_summary, drift.summarize(current_matrix, grid=baseline_summary)
        )
        .filter(F.col("n_values") > LOW_CARDINALITY_THRESHOLD)
        .select(input_name(), "n_baseline", "n_current", "drift_score")
        .withColumn("drifted", F.col("drift_score") >= DRIFT_THRESHOLD)
    )


def drift_categorical(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    limit: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute drift in the distributions of flags, categories and locations against the full train split."""
    train, current_df = _load_train_and_current(
        Workspace(spark, data_dir), lake_dir, "location"
    )
    categorical_cols = ("merchant_category", "location")
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    value_exprs = {
        name: f"string({name} + 0)"
        for name in drift.find_low_cardinality_candidates(train.train_matrix)
    }
    value_exprs.update({name: name for name in categorical_cols})
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in value_exprs.items())

    def unpivot_values(features: DataFrame) -> DataFrame:
        matrix = build_model_matrix(features, train.fills, categorical_cols)
        return matrix.selectExpr(
            f"stack({len(value_exprs)}, {stack_args}) as (input_name, value)"
        )

    return (
        drift.compare_categorical(
            unpivot_values(train.features), unpivot_values(current_df), ["input_name"]
        )
        .filter(
            (F.col("n_values") <= LOW_CARDINALITY_THRESHOLD)
            | F.col("input_name").isin(*categorical_cols)
        )
        .withColumn("drifted", F.col("drift_score") >= limit)
    )


def drift_small_baseline(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, size: int = 1_000
) -> DataFrame:
    """Test each input for drift at the 5% significance level. Intended for baselines of at most 1,000 rows."""
    workspace = Workspace(spark, data_dir)
    train, current_df = run_concurrently(
        spark,
        lambda: steps.sample_train_inputs(workspace, size, BASELINE_SEED),
        lambda: _load_current_features(workspace, lake_dir),
    )

    def unpivot_and_round(features: DataFrame) -> DataFrame:
        values_df = unpivot_inputs(build_model_matrix(features, train.fills))
        return values_df.withColumn(
            "value", F.expr("if(value = rint(value), value, round(value, 6))")
        )

    results_df = drift.with_significance_tests(
        drift.compare_distributions(
            unpivot_and_round(train.features),
            {"now": unpivot_and_round(current_df)},
            _INPUT_KEYS,
        )
    )
    return results_df.select(
        input_name(), "method", "statistic", "critical_value", "drifted"
    )


def drift_injected_shift(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, factor: float = 5.0
) -> DataFrame:
    """Compare drift before and after scaling the batch's amounts, to check that monitoring detects a spending shift."""
    workspace = Workspace(spark, data_dir)
    batch_df = steps.load_clean_batch(workspace, lake_dir)
    scaled_df = batch_df.withColumn("amount", scale_to_cents(F.col("amount"), factor))
    train, original_features, shifted_features = run_concurrently(
        spark,
        lambda: steps.train_inputs(workspace),
        lambda: stage(steps.compute_batch_features(workspace, batch_df)),
        lambda: stage(steps.compute_batch_features(workspace, scaled_df)),
    )
    matrices = {
        "plain": build_model_matrix(original_features, train.fills),
        "shifted": build_model_matrix(shifted_features, train.fills),
    }
    agg_exprs = (
        F.expr(f"max({column}) filter (where side = '{side}') as {side}_{suffix}")
        for suffix, column in (("score", "drift_score"), ("drifted", "drifted"))
        for side in matrices
    )
    return (
        drift.with_drift_scores(_compare(train.train_matrix, **matrices))
        .groupBy(input_name())
        .agg(*agg_exprs)
    )


def drift_by_day(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report drift separately for each day of the new batch, so that a recent shift is not diluted."""
    train, current_df = _load_train_and_current(Workspace(spark, data_dir), lake_dir)
    daily_df = unpivot_inputs(
        build_model_matrix(current_df, train.fills, ["dt"]), ["dt"]
    )
    drift_df = drift.with_drift_scores(
        drift.compare_periods(
            unpivot_inputs(train.train_matrix), daily_df, _INPUT_KEYS, "dt"
        )
    )
    return drift.with_dataset_drift(drift_df, by=["dt"]).select(
        "dt",
        input_name(),
        "method",
        "n_current",
        "drift_score",
        "drifted",
        "drifted_column_count",
        "drift_detected",
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's weekly scores and flag rate with its validation period. Does not require labels."""
    workspace = Workspace(spark, data_dir)
    score_log = evaluation.deduplicate_scores(
        workspace.table("holdout_scores"), "split", "timestamp"
    )
    thresholds = workspace.table("model_versions").select("model_version", "threshold")
    scores = stage(
        skew_join(
            score_log, thresholds, "model_version", "transaction_id", how="inner"
        ).selectExpr(
            "model_version",
            "split",
            "trunc(date(timestamp), 'week') as week_start",
            "score as value",
            "int(score >= threshold) as flagged",
        )
    )
    baseline_df = scores.filter("split = 'val'")
    weekly_df = scores.filter("split = 'test'")
    week_keys = ["model_version", "week_start"]
    drift_score = drift.numeric_score()
    return (
        drift.compare_periods(baseline_df, weekly_df, ["model_version"], "week_start")
        .join(
            weekly_df.groupBy(*week_keys).agg(F.avg("flagged").alias("flag_rate")),
            week_keys,
        )
        .join(
            baseline_df.groupBy("model_version").agg(
                F.avg("flagged").alias("baseline_flag_rate")
            ),
            "model_version",
        )
        .withColumns(
            {
                "n_rows": F.col("n_current"),
                "drift_score": drift_score,
                "drifted": drift_score >= DRIFT_THRESHOLD,
            }
        )
        .select(
            *week_keys,
            "n_rows",
            "drift_score",
            "drifted",
            "flag_rate",
            "baseline_flag_rate",
        )
    )


def load_baseline(
    workspace: Workspace, baseline_dir: str | None
) -> tuple[DataFrame, FillValues]:
    """Load a baseline's rows and imputation values, failing if either is missing.

    If ``baseline_dir`` is None, the workspace's baseline is used. It is exported only if its directory does not exist.
    """
    spark = workspace.spark
    baseline_path = baseline_dir or workspace.path("drift_baseline")
    if baseline_dir is None and not files.exists(spark, baseline_path):
        _export_baseline(workspace, BASELINE_ROWS, BASELINE_SEED)
    fills = FillValues.from_record(
        files.read_json(spark, files.join(baseline_path, "matrix.json"))
    )
    return (
        read_table(
            spark,
            files.join(baseline_path, "rows"),
            dict.fromkeys(MODEL_INPUTS, "double"),
        ),
        fills,
    )


def write_drift_report(
    workspace: Workspace, features: DataFrame, baseline_df: DataFrame, fills: FillValues
) -> DataFrame:
    """Compare ``features`` with a baseline and append the report to ``drift_reports`` under a unique name.

    The dataset-level verdict is always reported. If drift is detected, it is also logged and appended to ``drift_alerts``.
    """
    report_df = drift.with_dataset_drift(
        drift.with_drift_scores(
            _compare(baseline_df, now=build_model_matrix(features, fills))
        )
    ).select(input_name(), "method", "drift_score", "drifted", *drift.VERDICT_COLUMNS)
    report_name = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    report_df = workspace.journal("drift_reports").append(report_name, report_df)
    verdict_df = report_df.select(*drift.VERDICT_COLUMNS).limit(1)
    verdict = dict(
        zip(drift.VERDICT_COLUMNS, verdict_df.first() or (0, 0.0, False), strict=True)
    )
    workspace.report("drift_verdict", **verdict)
    if verdict["drift_detected"]:
        log.warning(
            "%d model inputs have drifted; see the report %s",
            verdict["drifted_column_count"],
            report_name,
        )
        workspace.journal("drift_alerts").append(
            report_name, verdict_df.withColumn("report", F.lit(report_name))
        )
    return report_df


def _export_baseline(workspace: Workspace, size: int, seed: int) -> DataFrame:
    train = steps.sample_train_inputs(workspace, size, seed)
    baseline_df = workspace.write(
        "drift_baseline/rows",
        build_model_matrix(train.features, train.fills, ["transaction_id"]),
    )
    files.write_json(
        workspace.spark,
        workspace.path("drift_baseline", "matrix.json"),
        train.fills.to_record(),
    )
    return baseline_df


def _load_train_and_current(
    workspace: Workspace, lake_dir: str | None, *extra_cols: str
) -> tuple[TrainInputs, DataFrame]:
    """Load the train split, including any ``extra_cols``, and the features of the clean lake batch."""
    load_train = partial(steps.train_inputs, workspace, extra_cols)
    return tuple(
        run_concurrently(
            workspace.spark,
            load_train,
            partial(_load_current_features, workspace, lake_dir),
        )
    )


def _load_current_features(workspace: Workspace, lake_dir: str | None) -> DataFrame:
    return stage(
        steps.compute_lake_features(workspace, lake_dir).selectExpr(
            _DATE_EXPR, "location", *INPUT_SOURCES
        )
    )


def _compare(baseline_df: DataFrame, **current_dfs: DataFrame) -> DataFrame:
    return drift.compare_distributions(
        unpivot_inputs(baseline_df),
        {side: unpivot_inputs(df) for side, df in current_dfs.items()},
        _INPUT_KEYS,
    )

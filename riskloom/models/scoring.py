"""Score feature rows and prediction requests with any supported model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import ModelError
from riskloom.models import forest, isolation, logistic, sequence
from riskloom.models.bundle import Model
from riskloom.operators import requests

_ROW_SCORERS = {
    "logistic_regression": logistic.score,
    "random_forest": forest.score,
    "isolation_forest": isolation.score,
}


def score_rows(model: Model, features: DataFrame) -> DataFrame:
    """Add ``score``, ``flagged`` and ``model_version`` using a model that scores each row independently."""
    if model.algorithm not in _ROW_SCORERS:
        raise ModelError(
            f"a model of algorithm {model.algorithm!r} cannot score single rows"
        )
    return _add_prediction_columns(
        model, _ROW_SCORERS[model.algorithm](model, features)
    )


def score_history(
    model: Model, features: DataFrame, target_filter: Column | None = None
) -> DataFrame:
    """Like ``score_rows``, but for any model, given full account histories. Scores only rows matching ``target_filter``."""
    if model.algorithm == "lstm" and target_filter is not None:
        features = sequence.filter_to_window_context(
            features, target_filter, model.sequence_length
        )
    target_filter = F.lit(True) if target_filter is None else target_filter
    if model.algorithm == "lstm":
        return _add_prediction_columns(
            model, sequence.score(model, features, target_filter)
        )
    return score_rows(model, features.filter(target_filter))


def predict(model: Model, requests_df: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return a prediction for each valid request, using its account's row in the feature snapshot."""
    features = requests.build_request_features(
        requests.join_latest_features(
            requests.get_accepted_requests(requests_df), snapshot
        )
    )
    return score_rows(model, features).select(
        "request_id",
        "transaction_id",
        "account_id",
        F.col("score").alias("fraud_score"),
        F.col("flagged").alias("is_fraud"),
        F.lit(model.threshold).alias("threshold"),
        "model_version",
        F.lit(model.algorithm).alias("algorithm"),
        "cold_start",
    )


def _add_prediction_columns(model: Model, scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumns(
        {
            "flagged": F.col("score") >= model.threshold,
            "model_version": F.lit(model.version).cast("bigint"),
        }
    )

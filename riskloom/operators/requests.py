"""Validate scoring requests and look up the account features needed to score them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.hashing import deterministic_uuid
from riskloom.functions.text import concat_matching_names
from riskloom.functions.times import calendar_features
from riskloom.operators.ordered import highest, with_window_scans
from riskloom.operators.skew import skew_join
from riskloom.operators.snapshot import RECENCY_ORDER
from riskloom.schemas import (
    ACCOUNT_FEATURES,
    CATEGORIES,
    DISTANCE_FEATURES,
    FEATURES,
    SENTINEL,
)

FEATURE_TTL_DAYS = 3_650

# Feature values for an account's first transaction, as SQL expressions over the request.
COLD_START_DEFAULTS = {
    **dict.fromkeys(ACCOUNT_FEATURES, "1"),
    **dict.fromkeys(("time_since_last_txn_sec", *DISTANCE_FEATURES), f"{SENTINEL}d"),
    "avg_amount_last_5_txns": "amount",
}


def validate(requests: DataFrame) -> DataFrame:
    """Add ``failed_fields`` (null for a valid request) and the ``accepted`` flag."""
    failure_conditions = {
        "account_id": F.col("account_id").isNull(),
        # Spark treats NaN as greater than every number.
        "amount": F.expr("(amount > 0 and not isnan(amount)) is not true"),
        "merchant_category": F.expr(f"(merchant_category in {CATEGORIES}) is not true"),
    }
    validated_df = requests.withColumn(
        "failed_fields", F.nullif(concat_matching_names(failure_conditions), F.lit(""))
    )
    return validated_df.withColumn("accepted", F.col("failed_fields").isNull())


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with their ``failed_fields``."""
    return validate(requests).filter("not accepted").drop("accepted")


def get_accepted_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests, generating a deterministic transaction ID where it is null or empty."""
    provided_id = F.nullif(F.col("transaction_id"), F.lit(""))
    return (
        validate(requests)
        .filter("accepted")
        .select(*requests.columns)
        .withColumn(
            "transaction_id",
            F.coalesce(provided_id, deterministic_uuid("request_id", "received_at")),
        )
    )


def join_latest_features(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add ``stored``, the account's snapshot features regardless of age, or null if there are none."""
    lookup_df = snapshot.select(
        "account_id", F.struct(*ACCOUNT_FEATURES).alias("stored")
    )
    return skew_join(requests, lookup_df, "account_id", spread_by="request_id")


def join_features_as_of(
    requests: DataFrame, features: DataFrame, ttl_days: int = FEATURE_TTL_DAYS
) -> DataFrame:
    """Add ``request_time`` and ``stored``, the account's latest unexpired feature row as of that time, or null.

    This point-in-time join unions and sorts both inputs, then gives each request the latest preceding feature
    row. The work is linear, whereas a range join would pair every request with every row of its account.
    """
    requests_df = requests.withColumn(
        "request_time", F.coalesce("timestamp", "received_at")
    )
    feature_struct = F.struct(
        *RECENCY_ORDER,
        "transaction_id",
        *(name for name in FEATURES if name not in RECENCY_ORDER),
    )
    feature_events = features.withColumn("_row", feature_struct).selectExpr(
        "account_id",
        "_row",
        "timestamp as _time",
        "false as _is_request",
        "account_txn_seq_num as _tie",
    )
    request_events = requests_df.selectExpr(
        "*", "request_time as _time", "true as _is_request", "request_id as _tie"
    )
    timeline = request_events.unionByName(feature_events, allowMissingColumns=True)
    within_ttl = f"request_time - _newest.timestamp <= make_dt_interval({ttl_days})"
    return (
        with_window_scans(
            timeline,
            ["account_id"],
            ["_time", "_is_request", "_tie"],
            _newest=highest("_row"),
        )
        .filter("_is_request")
        .selectExpr(*requests_df.columns, f"if({within_ttl}, _newest, null) as stored")
    )


def join_previous_features(transactions: DataFrame, features: DataFrame) -> DataFrame:
    """Convert sequenced transactions to requests, with the features of the account's previous one as ``stored``.

    Including the sequence number in the join key spreads a hot account across all tasks, avoiding skew.
    """
    seq_col = "account_txn_seq_num"
    stored = F.struct(*ACCOUNT_FEATURES).alias("stored")
    previous_df = features.select(
        "account_id", (F.col(seq_col) + 1).alias(seq_col), stored
    )
    requests_df = transactions.withColumn("received_at", F.col("timestamp"))
    return requests_df.join(previous_df, ["account_id", seq_col], "left").drop(seq_col)


def build_request_features(enriched_requests: DataFrame) -> DataFrame:
    """Replace ``stored`` with ``cold_start`` and the 15 features.

    Calendar features come from the request time. The other features describe the account's previous
    transaction, because scoring a request must not change any state.
    """
    requests_df = enriched_requests.withColumn(
        "request_time", F.coalesce("timestamp", "received_at")
    )
    return requests_df.withColumns(calendar_features("request_time")).selectExpr(
        "* except (stored)",
        "stored is null as cold_start",
        *(
            f"if(stored is null, {default}, stored.{name}) as {name}"
            for name, default in COLD_START_DEFAULTS.items()
        ),
    )

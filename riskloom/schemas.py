"""Schemas for the input tables, features and model inputs."""

from __future__ import annotations

from collections.abc import Mapping

TRANSACTION_SCHEMA = {
    "transaction_id": "string",
    "account_id": "string",
    "timestamp": "timestamp_ntz",
    "amount": "double",
    "merchant_category": "string",
    "location": "string",
    "device_id": "string",
    "is_fraud": "boolean",
}
RAW_FIELDS = tuple(TRANSACTION_SCHEMA)

TABLE_SCHEMAS = {
    "transactions": TRANSACTION_SCHEMA,
    "accounts": {"account_id": "string", "home_lat": "double", "home_lon": "double"},
    "cities": {"location": "string", "lat": "double", "lon": "double"},
    "txn_messages": {
        "msg_offset": "bigint",
        "msg_partition": "int",
        "topic": "string",
        "received_at": "timestamp_ntz",
        "msg_key": "binary",
        "msg_value": "binary",
    },
    "lake_records": {
        "line_id": "bigint",
        "dt": "date",
        **TRANSACTION_SCHEMA,
        "extra_json": "string",
    },
    "predict_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "account_id": "string",
        "amount": "double",
        "merchant_category": "string",
        "timestamp": "timestamp_ntz",
        "transaction_id": "string",
    },
    "gateway_log": {
        "ts": "timestamp_ntz",
        "method": "string",
        "path": "string",
        "status_code": "int",
        "duration_seconds": "double",
        "is_fraud": "boolean",
        "model": "string",
    },
    "holdout_scores": {
        "transaction_id": "string",
        "model_version": "bigint",
        "account_id": "string",
        "timestamp": "timestamp_ntz",
        "split": "string",
        "y_true": "int",
        "score": "double",
    },
    "model_versions": {
        "model_version": "bigint",
        "algorithm": "string",
        "run_id": "string",
        "registered_at": "timestamp_ntz",
        "threshold": "double",
        "fill_seconds": "double",
        "fill_km": "double",
        "means": "array<double>",
        "stds": "array<double>",
        "coef": "array<double>",
        "intercept": "double",
        "gate_weights": "array<array<double>>",
    },
    "model_trees": {
        "tree_id": "bigint",
        "model_version": "bigint",
        "input_index": "array<int>",
        "split_at": "array<double>",
        "left_child": "array<int>",
        "right_child": "array<int>",
        "leaf_value": "array<double>",
    },
    "model_runs": {
        "run_id": "string",
        "run_name": "string",
        "start_time": "timestamp_ntz",
        "status": "string",
        "class_imbalance_strategy": "string",
        "metrics": (
            "struct<auc_pr:double, precision:double, recall:double, f1:double,"
            " val_recall_at_fpr_target:double, threshold:double, train_seconds:double>"
        ),
    },
    "registry_events": {
        "event_seq": "bigint",
        "logged_at": "timestamp_ntz",
        "action": "string",
        "model_version": "bigint",
        "algorithm": "string",
        "from_stage": "string",
        "to_stage": "string",
        "approved": "string",
        "reason": "string",
    },
}

# Known merchant categories. Their order determines the order of the one-hot encoded model inputs.
CATEGORIES = (
    "grocery",
    "dining",
    "gas_station",
    "online_retail",
    "electronics",
    "travel",
    "entertainment",
    "utilities",
    "pharmacy",
    "clothing",
    "jewelry",
    "cash_advance",
)

# The 15 behavioral features in column order: 3 calendar features, then 12 account-level features.
FEATURE_TYPES = {
    "hour_of_day": "int",
    "day_of_week": "int",
    "is_weekend": "bigint",
    "time_since_last_txn_sec": "double",
    "txn_count_last_1h": "double",
    "txn_count_last_24h": "double",
    "avg_amount_last_5_txns": "double",
    "amount_to_avg_ratio": "double",
    "geo_distance_from_last_txn_km": "double",
    "home_distance_km": "double",
    "is_new_device": "bigint",
    "is_new_merchant_category": "bigint",
    "cumulative_distinct_devices": "bigint",
    "cumulative_distinct_merchant_categories": "bigint",
    "account_txn_seq_num": "bigint",
}
FEATURE_TABLE_SCHEMA = {**TRANSACTION_SCHEMA, **FEATURE_TYPES}
FEATURES = tuple(FEATURE_TYPES)
ACCOUNT_FEATURES = FEATURES[3:]
DISTANCE_FEATURES = ("geo_distance_from_last_txn_km", "home_distance_km")

# Missing-value marker for time and distance features that have no reference point.
SENTINEL = -1.0

# The 29 numeric inputs shared by all models, in feature vector order.
MODEL_INPUTS = (
    "amount",
    *FEATURES,
    "is_first_txn",
    *(f"category_{category}" for category in CATEGORIES),
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

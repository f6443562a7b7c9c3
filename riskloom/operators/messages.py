"""Encode transactions as topic messages, validate them and audit their delivery."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import decode_utf8_lossy
from riskloom.functions.times import (
    ISO_JSON_OPTIONS,
    SECOND_US,
    epoch_micros,
    parse_iso,
)
from riskloom.operators.frames import union_all
from riskloom.operators.ordered import highest, with_window_scans, total
from riskloom.operators.quality import filter_invalid
from riskloom.schemas import FEATURES, RAW_FIELDS, TRANSACTION_SCHEMA

ARRIVAL_ORDER = ("msg_offset", "msg_partition")
MESSAGE_KEY = ("msg_partition", "msg_offset")

# Allowed JSON types for each column type, as reported by schema_of_variant.
_JSON_TYPES = {
    "string": "'STRING'",
    "timestamp_ntz": "'STRING'",
    "double": "'BIGINT', 'DECIMAL', 'DOUBLE'",
    "boolean": "'BOOLEAN'",
}


def encode(
    transactions: DataFrame,
    topic: str,
    num_partitions: int,
    next_offsets: Mapping[int, int],
) -> DataFrame:
    """Serialize each transaction as a JSON message keyed by account.

    Offsets within a partition are contiguous and in timestamp order, starting at ``next_offsets`` (default 0).
    """
    start_offsets = ", ".join(
        f"{next_offsets.get(partition, 0)}L" for partition in range(num_partitions)
    )
    routed_df = transactions.select(
        *RAW_FIELDS,
        (F.crc32("account_id") % num_partitions).cast("int").alias("msg_partition"),
    )
    return with_window_scans(
        routed_df, ["msg_partition"], ["timestamp", "transaction_id"], _position=total()
    ).select(
        "transaction_id",
        F.lit(topic).alias("topic"),
        "msg_partition",
        F.expr(f"array({start_offsets})[msg_partition] + _position - 1 as msg_offset"),
        F.col("account_id").cast("binary").alias("msg_key"),
        F.to_json(F.struct(*RAW_FIELDS), ISO_JSON_OPTIONS)
        .cast("binary")
        .alias("msg_value"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Replace the message key and value with the parsed transaction fields or the first validation error.

    Valid messages get the eight raw fields, plus any additional keys in ``extra_json``. Invalid messages
    get ``error_code``, ``error_field`` and ``raw_value``. Malformed payloads never raise.
    """
    passthrough_cols = [
        name for name in messages.columns if name not in ("msg_key", "msg_value")
    ]
    field_exprs = {
        name: f"try_cast(_fields['{name}'] as {dtype})"
        for name, dtype in TRANSACTION_SCHEMA.items()
    }
    field_exprs["timestamp"] = "_timestamp"
    field_exprs["extra_json"] = (
        f"if(size(_fields) > {len(RAW_FIELDS)},"
        f" to_json(map_filter(_fields, (key, value) -> key not in {RAW_FIELDS})), null)"
    )
    return _with_pushdown_barrier(
        _parse_messages(messages), "_error", _first_validation_error()
    ).select(
        *passthrough_cols,
        F.expr("_error[0] as error_code"),
        F.expr("_error[1] as error_field"),
        *(
            F.expr(f"if(_error is null, {expr}, null) as {name}")
            for name, expr in field_exprs.items()
        ),
        F.when(
            F.col("_error").isNotNull(), decode_utf8_lossy(F.col("msg_value"))
        ).alias("raw_value"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``_is_json``, the top-level ``_fields`` if the payload is an object, and the parsed ``_timestamp``."""
    # Spark's parser ignores anything after the first JSON value, so wrap the payload in an array with a sentinel
    # it cannot predict. The sentinel ends up at index 1 only if the payload is exactly one value.
    sentinel = "xxhash64(msg_value)"
    parse_steps = {
        "_parsed": F.expr(
            f"try_parse_json(concat('[', try_validate_utf8(string(msg_value)), ',', {sentinel}, ']'))"
        ),
        "_is_json": F.expr(
            f"try_variant_get(_parsed, '$[1]', 'bigint') <=> {sentinel}"
        ),
        "_fields": F.expr("try_variant_get(_parsed, '$[0]', 'map<string, variant>')"),
        "_time_text": F.expr("try_cast(_fields['timestamp'] as string)"),
        "_timestamp": parse_iso(F.col("_time_text")),
    }
    for name, expr in parse_steps.items():
        messages = _with_pushdown_barrier(messages, name, expr)
    return messages


def _first_validation_error() -> Column:
    """Return the error code and field of the first rule a parsed message fails, or null if it is valid."""
    rules = [
        ("not _is_json", "invalid_json", "null"),
        ("_fields is null", "not_object", "null"),
    ]
    for name, dtype in TRANSACTION_SCHEMA.items():
        actual_type = f"substring_index(schema_of_variant(_fields['{name}']), '(', 1)"
        rules.append(
            (f"not map_contains_key(_fields, '{name}')", "missing_field", f"'{name}'")
        )
        rules.append(
            (f"{actual_type} not in ({_JSON_TYPES[dtype]})", "wrong_type", f"'{name}'")
        )
    rules.append(("_timestamp is null", "bad_timestamp", "'timestamp'"))
    cases = " ".join(
        f"when {condition} then array('{code}', {field})"
        for condition, code, field in rules
    )
    return F.expr(f"case {cases} end")


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column via a single-row generator so that predicate pushdown cannot re-evaluate its expression."""
    return df.withColumn(name, F.explode(F.array(expr)))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redeliveries, which are exact duplicates of a message."""
    return messages.distinct()


def get_valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the valid messages with their partition, offset, eight raw fields and extra keys."""
    return decoded_df.filter("error_code is null").select(
        *MESSAGE_KEY, *RAW_FIELDS, "extra_json"
    )


def get_dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return the malformed messages with their source metadata, error details and raw payload."""
    return decoded_df.filter("error_code is not null").select(
        "topic", *MESSAGE_KEY, "received_at", "error_code", "error_field", "raw_value"
    )


def flag_out_of_order(
    records: DataFrame, prior_records: DataFrame | None = None
) -> DataFrame:
    """Add ``newest_seen``, the account's running maximum timestamp, and ``is_out_of_order``.

    ``prior_records`` holds the ``account_id`` and ``timestamp`` of rows that arrived before all ``records``.
    """
    # Prior records have a null offset, so they sort first.
    combined_df = (
        records
        if prior_records is None
        else records.unionByName(prior_records, allowMissingColumns=True)
    )
    return (
        with_window_scans(
            combined_df, ["account_id"], ARRIVAL_ORDER, newest_seen=highest("timestamp")
        )
        .filter("msg_offset is not null")
        .withColumn("is_out_of_order", F.col("timestamp") < F.col("newest_seen"))
    )


def get_out_of_order_records(records: DataFrame) -> DataFrame:
    """Return records that arrived after a newer one for the same account, with their lateness in seconds."""
    seconds_late = (epoch_micros("newest_seen") - epoch_micros("timestamp")) / SECOND_US
    return (
        flag_out_of_order(records)
        .filter("is_out_of_order")
        .select(
            *MESSAGE_KEY, "transaction_id", "account_id", "timestamp", "newest_seen"
        )
        .withColumn("seconds_late", seconds_late)
    )


def partition_counters(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Compute counts per topic partition from the raw ``deliveries`` and their valid, deduplicated ``records``."""
    delivery_counts = deliveries.groupBy("msg_partition").agg(
        F.count("*").alias("n_deliveries"),
        F.count_distinct("msg_offset").alias("n_messages"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )
    valid_counts = (
        flag_out_of_order(records)
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("n_valid"),
            F.count_if("is_out_of_order").alias("n_out_of_order"),
        )
    )
    # Every valid message after the first for its transaction ID counts as a duplicate.
    first_arrival_counts = (
        records.groupBy("transaction_id")
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first"))
        .groupBy("first.msg_partition")
        .agg(F.count("*").alias("n_first"))
    )
    return (
        delivery_counts.join(valid_counts, "msg_partition", "left")
        .join(first_arrival_counts, "msg_partition", "left")
        .fillna(0)
        .selectExpr(
            "msg_partition",
            "n_deliveries",
            "n_messages",
            "n_valid",
            "n_messages - n_valid as n_malformed",
            "n_out_of_order",
            "n_valid - n_first as n_duplicate",
            "next_offset",
        )
    )


def audit_delivery(records: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile ``records`` with ``history``, counting intact, altered, missing, unknown and repeated IDs per day."""
    payload = F.struct(*RAW_FIELDS[1:])
    sent_df = history.select("transaction_id", payload.alias("sent"))
    received_df = records.groupBy("transaction_id").agg(
        F.max_by(payload, F.struct(*ARRIVAL_ORDER)).alias("received"),
        F.count("*").alias("n_messages"),
    )
    return (
        sent_df.join(received_df, "transaction_id", "full")
        .groupBy(
            F.coalesce("sent.timestamp", "received.timestamp").cast("date").alias("dt")
        )
        .agg(
            F.expr("count(*) as n_ids"),
            F.expr("count_if(sent = received) as n_intact"),
            F.expr("count_if(sent != received) as n_altered"),
            F.expr("count_if(received is null) as n_missing"),
            F.expr("count_if(sent is null) as n_unknown"),
            F.expr("count_if(n_messages > 1) as n_repeated"),
        )
    )


def message_outcomes(
    dead_letters: DataFrame, landed_df: DataFrame, batch: DataFrame, features: DataFrame
) -> DataFrame:
    """Derive each message's outcome from the dead letters, lake records, deduplicated batch and batch features."""
    key_cols = list(MESSAGE_KEY)
    seq_col = "account_txn_seq_num"
    id_cols = [*key_cols, "transaction_id", "account_id", "dt"]
    latest_df = features.groupBy("account_id").agg(
        F.max(seq_col).alias(seq_col), F.lit(True).alias("in_snapshot")
    )
    flagged_df = features.join(latest_df, ["account_id", seq_col], "left").select(
        "transaction_id", *FEATURES, "in_snapshot"
    )
    outcome_dfs = {
        "dead_letter": dead_letters.selectExpr(*key_cols, "error_code as reason"),
        "superseded": landed_df.join(batch, key_cols, "left_anti").select(id_cols),
        "quarantined": filter_invalid(batch).selectExpr(
            *id_cols, "failed_checks as reason"
        ),
        "reconciled": batch.select(id_cols).join(flagged_df, "transaction_id"),
    }
    return (
        union_all(
            df.withColumn("outcome", F.lit(outcome))
            for outcome, df in outcome_dfs.items()
        )
        .select(
            *key_cols,
            "outcome",
            "reason",
            *id_cols[len(key_cols) :],
            *FEATURES,
            "in_snapshot",
        )
        .fillna({"in_snapshot": False})
    )

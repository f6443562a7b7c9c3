"""Tests for message decoding and validation."""

import json

import pytest
from riskloom.operators import messages
from riskloom.schemas import RAW_FIELDS
from tests.rows import collect_dicts, make_df, make_message, make_transaction

VALID_TRANSACTION = make_transaction(1, "2025-03-09 02:30:00.000001")
VALID_PAYLOAD = make_message(0, VALID_TRANSACTION)["msg_value"]


def decoded(spark, payloads):
    rows = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    return sorted(
        collect_dicts(messages.decode(make_df(spark, rows, "txn_messages"))),
        key=lambda row: row["msg_offset"],
    )


def test_decode_reports_first_validation_error(spark):
    # Synthetic payloads, deliberately corrupted.
    invalid_json = [
        None,
        b"",
        VALID_PAYLOAD[:40],
        VALID_PAYLOAD + b" x",
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + b"]",
        VALID_PAYLOAD + b",1",
        VALID_PAYLOAD[:-1] + b",}",
    ]
    invalid_json += [
        VALID_PAYLOAD.replace(b'"', b"'"),
        VALID_PAYLOAD.replace(b"New", b"N\xe9w"),
        VALID_PAYLOAD.replace(b"10.0", b"NaN"),
    ]
    cases = [
        *((payload, "invalid_json", None) for payload in invalid_json),
        *(
            (payload, "not_object", None)
            for payload in (b"[" + VALID_PAYLOAD + b"]", b"null", b"12", b'"{}"')
        ),
        (b"{}", "missing_field", "transaction_id"),
        ({"payload": VALID_TRANSACTION}, "missing_field", "transaction_id"),
        ({"transaction_id": "t", "amount": "n/a"}, "missing_field", "account_id"),
        (VALID_PAYLOAD.replace(b"amount", b"Amount"), "missing_field", "amount"),
        ({**VALID_TRANSACTION, "account_id": 12}, "wrong_type", "account_id"),
        ({**VALID_TRANSACTION, "timestamp": 1741487400}, "wrong_type", "timestamp"),
        ({**VALID_TRANSACTION, "amount": "12.5"}, "wrong_type", "amount"),
        ({**VALID_TRANSACTION, "amount": True}, "wrong_type", "amount"),
        ({**VALID_TRANSACTION, "location": None}, "wrong_type", "location"),
        ({**VALID_TRANSACTION, "device_id": {"id": 1.5}}, "wrong_type", "device_id"),
        (
            {**VALID_TRANSACTION, "timestamp": "2025", "is_fraud": 0},
            "wrong_type",
            "is_fraud",
        ),
        (
            {**VALID_TRANSACTION, "timestamp": "2025-13-01"},
            "bad_timestamp",
            "timestamp",
        ),
    ]
    results = decoded(spark, [payload for payload, _, _ in cases])
    assert [(row["error_code"], row["error_field"]) for row in results] == [
        case[1:] for case in cases
    ]
    assert all(row[name] is None for row in results for name in RAW_FIELDS)


def test_decode_accepts_valid_edge_cases(spark):
    overrides = [{"amount": amount} for amount in (-12, 1e-7, 0.1 + 0.2)]
    overrides += [{"transaction_id": " "}, {"location": '"\\\n✓🧾'}]
    transactions = [VALID_TRANSACTION | override for override in overrides]
    pretty_json = json.dumps(VALID_TRANSACTION, default=str, indent=2).encode() + b"\n"
    results = decoded(
        spark,
        [*transactions, pretty_json, {**VALID_TRANSACTION, "till": {"amount": None}}],
    )
    assert [{name: row[name] for name in RAW_FIELDS} for row in results] == [
        *transactions,
        VALID_TRANSACTION,
        VALID_TRANSACTION,
    ]
    assert [row["extra_json"] for row in results] == [None] * 6 + [
        '{"till":{"amount":null}}'
    ]

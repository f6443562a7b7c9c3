"""Tests for the data lake, the data quality gate and the history update jobs."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from riskloom.errors import MissingInputError, QualityGateError
from riskloom.operators import messages, quality
from riskloom.sources.lake import append_to_lake, read_lake
from tests.compare import assert_rows_match
from tests.rows import (
    collect_dicts,
    make_df,
    make_lake_record,
    make_message,
    make_transaction,
)


def write_jsonl(path: Path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(json.dumps(row, default=datetime.isoformat) + "\n" for row in rows)
    )


def test_read_lake_fails_on_empty_lake_or_missing_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no lake records"):
        read_lake(spark, str(tmp_path))
    row = {
        name: value
        for name, value in make_transaction(1, amount=None).items()
        if name != "device_id"
    }
    write_jsonl(tmp_path / "dt=2025-03-09/records.jsonl", [row])
    with pytest.raises(MissingInputError, match="columns: device_id$"):
        read_lake(spark, str(tmp_path))


def test_append_preserves_extra_fields_and_is_idempotent(spark, tmp_path):
    extras = ['{"memo":\n "two\\nlines", "till": {"lane": 4}}', "{}", "[1]", None]
    records = [
        make_lake_record(line_id, make_transaction(line_id), extra_json=extra)
        for line_id, extra in enumerate(extras)
    ]
    for _ in range(2):
        append_to_lake(make_df(spark, records, "lake_records"), str(tmp_path), batch=0)
    part_files = tmp_path.glob("dt=2025-03-09/*/part-*")
    written_rows = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert [(row["memo"], row["till"]) for row in written_rows if "memo" in row] == [
        ("two\nlines", {"lane": 4})
    ]
    assert_rows_match(
        read_lake(spark, str(tmp_path)),
        [make_transaction(line_id, line_id=line_id) for line_id in range(4)],
    )


def test_failed_checks_lists_each_violation(spark):
    cases = {
        "": [
            {"amount": 0.01},
            {"amount": 250_000.0},
            {"location": ""},
            {"transaction_id": "\u200b"},
        ],
        "between:amount": [
            {"amount": 0.009},
            {"amount": 250_000.01},
            {"amount": float("nan")},
        ],
        "pattern:account_id": [
            {"account_id": text}
            for text in ("acct_000001\n", "ACCT_000001", "acct_00000\u0661")
        ],
        "not_blank:transaction_id": [
            {"transaction_id": text} for text in ("", " \t\n", "\u00a0\u3000")
        ],
        "between:amount,not_null:account_id": [{"amount": -1.0, "account_id": None}],
    }
    rows = [
        make_transaction(1, **override, wanted=name)
        for name, overrides in cases.items()
        for override in overrides
    ]
    results = collect_dicts(
        quality.with_failed_checks(make_df(spark, rows, wanted="string"))
    )
    assert [row["failed_checks"] for row in results] == [
        row["wanted"] for row in results
    ]
    assert quality.filter_valid(make_df(spark, rows)).count() == len(cases[""])


def test_quality_gate_reports_each_failed_check_with_counts(spark):
    quality.enforce_checks(
        quality.build_check_report(make_df(spark, [make_transaction(1)]))
    )
    rows = [
        make_transaction(1),
        make_transaction(1),
        make_transaction(2, amount=-999.0),
    ]
    with pytest.raises(
        QualityGateError,
        match=r"between:amount \(1 of 3\), unique:transaction_id \(2 of 3\)",
    ):
        quality.enforce_checks(quality.build_check_report(make_df(spark, rows)))


def test_timestamps_round_trip_when_utc_year_is_outside_1_to_9999(spark, tmp_path):
    timestamps = ("9999-12-31T23:30-05:00", "0001-01-01T00:00+05:00")
    messages_df = make_df(
        spark,
        [
            make_message(i, make_transaction(i, timestamp=timestamp))
            for i, timestamp in enumerate(timestamps)
        ],
        "txn_messages",
    )
    append_to_lake(
        messages.get_valid_messages(messages.decode(messages_df)).selectExpr(
            "*", "date(timestamp) as dt"
        ),
        str(tmp_path),
        0,
    )
    assert sorted(
        read_lake(spark, str(tmp_path))
        .selectExpr("string(dt)", "string(timestamp)")
        .collect()
    ) == [
        ("+10000-01-01", "+10000-01-01 04:30:00"),
        ("0000-12-31", "0000-12-31 19:00:00"),
    ]

"""Tests for column expressions."""

import hashlib
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.functions.geo import great_circle_km
from riskloom.functions.hashing import md5_bucket
from riskloom.functions.numeric import scale_to_cents, sigmoid
from riskloom.functions.text import decode_utf8_lossy
from riskloom.functions.times import (
    epoch_micros,
    from_epoch_seconds,
    parse_iso,
    period_start,
)
from riskloom.sources.tables import create_small_df


def evaluate_expression(spark, expression, values, data_type):
    df = create_small_df(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_parse_iso_converts_to_utc_and_truncates_to_microseconds(spark):
    expected = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:01.1234569Z": datetime(2025, 3, 9, 2, 30, 1, 123456),
        "2025-03-09T02:30:00+05:30": datetime(2025, 3, 8, 21),
        "2025-03-09T23:45-00:30": datetime(2025, 3, 10, 0, 15),
        "2024-02-29T00:00:00.5": datetime(2024, 2, 29, 0, 0, 0, 500000),
    }
    assert evaluate_expression(
        spark, parse_iso(F.col("x")), expected, "string"
    ) == list(expected.values())


def test_parse_iso_returns_null_for_invalid_or_unsupported_input(spark):
    texts = [
        "2025",
        "2025-3-9",
        "2025-02-29",
        "2025-03-09T24:00",
        "2025-03-09T10",
        "2025-03-09Z",
        "2025-03-09\n",
        "",
    ]
    texts += [
        "2025-03-09T10:00:60",
        "2025-03-09T10:00:00.",
        "2025-03-09T10:00+0530",
        " 2025-03-09",
        "0000-01-01",
        None,
    ]
    assert evaluate_expression(spark, parse_iso(F.col("x")), texts, "string") == [
        None
    ] * len(texts)


def test_epoch_arithmetic_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 4, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    assert evaluate_expression(
        spark, epoch_micros("x"), timestamps, "timestamp_ntz"
    ) == [1741487404999999, -500000]
    period_starts = evaluate_expression(
        spark, from_epoch_seconds(period_start("x", 5)), timestamps, "timestamp_ntz"
    )
    assert period_starts == [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 55),
    ]


def test_great_circle_distance_handles_nearby_antipodal_and_null_coordinates(spark):
    pairs = [
        ((40.7128, -74.006), (42.3601, -71.0589)),
        ((12.0, 30.0), (-12.0, -150.0)),
        ((1.0, None), (2.0, 2.0)),
    ]
    points_df = create_small_df(
        spark,
        pairs,
        "a struct<lat: double, lon: double>, b struct<lat: double, lon: double>",
    )
    distances = [
        row[0] for row in points_df.select(great_circle_km("a", "b")).collect()
    ]
    assert distances == [
        pytest.approx(306.108, abs=1e-3),
        pytest.approx(6371 * math.pi),
        None,
    ]


@pytest.mark.parametrize("buckets", [10, 7, 2**31 - 1])
def test_md5_bucket_uses_full_digest(spark, buckets):
    texts = [f"acct_{number:06d}" for number in range(50)] + ["", "Ünïcode"]
    expected = [
        int.from_bytes(hashlib.md5(text.encode()).digest()) % buckets for text in texts
    ]
    assert (
        evaluate_expression(spark, md5_bucket(F.col("x"), buckets), texts, "string")
        == expected
    )


def test_scale_to_cents_rounds_half_to_even(spark):
    amounts = [0.011, 0.013, -0.001, 19.99, 1e20]
    assert evaluate_expression(
        spark, scale_to_cents(F.col("x"), 5), amounts, "double"
    ) == [0.06, 0.06, 0.0, 99.95, 5e20]
    assert (
        evaluate_expression(spark, scale_to_cents(F.col("x"), 1), amounts, "double")
        == amounts
    )


def test_sigmoid_saturates(spark):
    assert evaluate_expression(
        spark, sigmoid(F.col("x")), [-1e6, 0.0, 1e6], "double"
    ) == [0.0, 0.5, 1.0]


def test_lossy_decode_replaces_each_invalid_utf8_sequence(spark):
    # Synthetic text, deliberately corrupted.
    byte_strings = [
        b"N\xe9vrance",
        b"cut \xf0\x9f\xa7",
        b"\xff\xfe ok",
        "reçu ✓".encode(),
        b"",
    ]
    assert evaluate_expression(
        spark, decode_utf8_lossy(F.col("x")), byte_strings, "binary"
    ) == [raw.decode(errors="replace") for raw in byte_strings]

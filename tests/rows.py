"""Builders for small test inputs. All accounts, devices and payments here are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import RAW_FIELDS, TABLE_SCHEMAS, to_ddl
from riskloom.sources.tables import create_small_df

# Daylight saving time starts in New York on this date, so local time jumps from 02:00 to 03:00.
START = datetime(2025, 3, 9)

CITIES = [
    {"location": "New York", "lat": 40.7128, "lon": -74.0060},
    {"location": "Boston", "lat": 42.3601, "lon": -71.0589},
]
ACCOUNTS = [
    {"account_id": "acct_000001", "home_lat": 40.7128, "home_lon": -74.0060},
    {"account_id": "acct_000002", "home_lat": 41.5, "home_lon": None},
]


def make_transaction(
    number: int, event_time: datetime | str = START, **overrides: object
) -> dict:
    """Build a transaction from default values and optional field overrides."""
    return {
        "transaction_id": f"txn_{number:04d}",
        "account_id": "acct_000001",
        "timestamp": (
            datetime.fromisoformat(event_time)
            if isinstance(event_time, str)
            else event_time
        ),
        "amount": 10.0,
        "merchant_category": "grocery",
        "location": "New York",
        "device_id": "dev0",
        "is_fraud": False,
        **overrides,
    }


def make_edge_case_history(size: int, seed: int) -> list[dict]:
    """Generate unordered transactions skewed toward one account.

    Includes tied timestamps, exact window boundaries and unknown values.
    """
    rng = random.Random(seed)
    return [
        make_transaction(
            number,
            START
            + timedelta(
                minutes=30 * rng.randrange(200), microseconds=rng.choice([0, 0, 0, 1])
            ),
            account_id=rng.choice(
                ["acct_000001"] * 9 + ["acct_000002"] * 3 + [f"acct_00001{number % 4}"]
            ),
            amount=rng.choice([0.0, 0.0, 0.01, round(rng.uniform(1, 500), 2)]),
            merchant_category=rng.choice(["grocery", "travel", "Travel", "", "café"]),
            location=rng.choice(["New York", "New York", "Boston", "boston", ""]),
            device_id=f"dev{rng.randrange(1 + number // 4)}",
            is_fraud=rng.random() < 0.1,
        )
        for number in range(size)
    ]


def make_message(
    offset: int, payload: Mapping | bytes | None, partition: int = 0
) -> dict:
    """Build a topic message whose value is a JSON-encoded transaction or the given raw bytes."""
    value = (
        json.dumps(payload, default=datetime.isoformat).encode()
        if isinstance(payload, Mapping)
        else payload
    )
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "transactions",
        "received_at": START,
        "msg_key": None,
        "msg_value": value,
    }


def make_lake_record(line_id: int, row: Mapping, **overrides: object) -> dict:
    """Build a lake record from a transaction, deriving the ``dt`` partition from its timestamp."""
    return {
        "line_id": line_id,
        "dt": row["timestamp"].date(),
        **{name: row[name] for name in RAW_FIELDS},
        **overrides,
    }


def make_df(
    spark: SparkSession,
    rows: Sequence[Mapping],
    table: str = "transactions",
    **extra_columns: str,
) -> DataFrame:
    """Create a DataFrame with the schema of an input table plus any ``extra_columns``."""
    columns = {**TABLE_SCHEMAS[table], **extra_columns}
    return create_small_df(
        spark, [[row.get(name) for name in columns] for row in rows], to_ddl(columns)
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()

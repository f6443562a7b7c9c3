"""Time expressions.

Timestamps are timezone-naive and represent UTC. Several Spark functions, including ``timestamp_diff`` and
``date_format``, convert such values through the session time zone and shift them at daylight-saving
gaps. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US
DAY_US = 24 * HOUR_US

# JSON writer options for ISO 8601 timestamps with microsecond precision.
ISO_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_8601 = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}"
    rf"(?:[T ]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime | str | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat() if isinstance(value, datetime) else value).cast(
        "timestamp_ntz"
    )


def epoch_micros(col_name: str) -> Column:
    """Convert a timestamp column to epoch microseconds without loss of precision."""
    return F.expr(
        f"cast(cast(`{col_name}` - {_EPOCH} as decimal(18, 6)) * {SECOND_US} as bigint)"
    )


def from_epoch_micros(col_name: str) -> Column:
    """Convert a column of epoch microseconds to ``timestamp_ntz``; the inverse of ``epoch_micros``."""
    return F.expr(
        f"timestampadd(microsecond, `{col_name}`, timestamp_ntz '1970-01-01 00:00:00')"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer epoch seconds to ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def period_start(col_name: str, period_seconds: int) -> Column:
    """Floor a timestamp column to a multiple of ``period_seconds`` and return it as epoch seconds."""
    epoch_seconds = (
        f"cast(floor(cast(`{col_name}` - {_EPOCH} as decimal(18, 6))) as bigint)"
    )
    return F.expr(f"{epoch_seconds} - pmod({epoch_seconds}, {period_seconds})")


def calendar_features(col_name: str) -> dict[str, Column]:
    """Extract the hour, day of week (Monday is 0) and weekend flag from a timestamp column."""
    return {
        "hour_of_day": F.hour(col_name),
        "day_of_week": F.weekday(col_name),
        "is_weekend": (F.weekday(col_name) >= 5).cast("bigint"),
    }


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a UTC timestamp truncated to microseconds, or null if invalid.

    A plain cast would also accept a bare year, single-digit months and time zone names.
    """
    local_ts = F.regexp_replace(text, r"(Z|[+-]\d\d:\d\d)\z", "").try_cast(
        "timestamp_ntz"
    )
    offset = F.when(
        F.substring(text, -6, 6).rlike(r"[+-]\d\d:\d\d"), F.substring(text, -6, 6)
    )
    utc_ts = F.coalesce(local_ts - offset.try_cast("interval hour to minute"), local_ts)
    return F.when(text.rlike(_ISO_8601), utc_ts)

"""Deterministic hashes for routing, sampling and id generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(text: Column, n_buckets: int) -> Column:
    """Return the full 128-bit MD5 digest of ``text``, as an unsigned integer, modulo ``n_buckets``."""
    digest = F.md5(text)
    remainder = F.lit(0)
    for start in (1, 9, 17, 25):
        word = F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint")
        remainder = (remainder * 2**32 + word) % n_buckets
    return remainder


def seeded_digest(text: Column, seed: int) -> Column:
    """Return the hex MD5 of ``seed`` followed by ``text``, a pseudorandom sort key reproducible in any engine."""
    return F.md5(F.concat(F.lit(str(seed)), text))


def deterministic_uuid(*col_names: str) -> Column:
    """Derive a UUID-formatted id from the given columns, so that task retries produce the same id."""
    digest = F.md5(F.concat_ws("|", *col_names))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")

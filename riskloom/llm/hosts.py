"""Extract the source host of a page or document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skips an optional scheme, user info and "www.", then captures the host up to the port or path.
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


def extract_host(column: str) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or bare hostname. Returns null if there is none."""
    return F.nullif(
        F.trim(
            F.regexp_extract(F.lower(F.col(column).cast("string")), _HOST_PATTERN, 1)
        ),
        F.lit(""),
    )

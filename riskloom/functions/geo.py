"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def great_circle_km(start_col: str, end_col: str) -> Column:
    """Return the haversine distance in km between two ``struct(lat, lon)`` columns.

    Coordinates are in degrees. The result is null if any coordinate is null.
    """
    haversine = (
        f"pow(sin(radians({end_col}.lat - {start_col}.lat) / 2), 2)"
        f" + cos(radians({start_col}.lat)) * cos(radians({end_col}.lat))"
        f" * pow(sin(radians({end_col}.lon - {start_col}.lon) / 2), 2)"
    )
    # Rounding error can push the term just above 1 for antipodal points, where asin returns NaN. Clamping
    # with least() would ignore nulls and produce a distance for missing coordinates.
    return F.expr(f"{2 * EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2)")

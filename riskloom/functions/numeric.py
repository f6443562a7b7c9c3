"""Numeric expressions with well-defined edge-case behaviour."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(
    numerator: Column | str, denominator: Column | str, otherwise: float = 0.0
) -> Column:
    """Return the quotient, or ``otherwise`` if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(otherwise))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability, saturating at 0 and 1."""
    return 1 / (1 + F.exp(-logit))


def scale_to_cents(amount: Column, factor: float) -> Column:
    """Multiply ``amount`` by ``factor`` and round half-even to cents. A factor of 1 is a no-op.

    The multiplication uses decimals because binary floating point often cannot represent a half cent exactly.
    Amounts that overflow the decimal type have no cent precision and are multiplied without rounding.
    """
    if factor == 1:
        return amount
    decimal_product = amount.try_cast("decimal(27, 12)") * F.lit(Decimal(str(factor)))
    return F.coalesce(F.bround(decimal_product, 2).cast("double"), amount * factor)


def sql_double(value: float) -> str:
    """Format a number as a full-precision SQL double; a bare ``0.1`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"

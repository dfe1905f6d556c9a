"""Scalar column expressions: safe division, finiteness, decisions.

Everything here compiles to built-in Catalyst expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day offset that stands for "not applicable" (for DAYS_EMPLOYED: not employed).
NOT_APPLICABLE_DAYS = 365243
DAYS_PER_YEAR = 365.25
DEFAULT_THRESHOLD = 0.485

_INF = float("inf")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """NULL for NaN and for +/-infinity; the value otherwise."""
    c = col(c).cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(_INF)), F.lit(None).cast("double")).otherwise(c)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient in double; NULL when an operand is NULL or NaN, the divisor is 0,
    or the result is infinite or NaN."""
    return finite_or_null(F.try_divide(col(numerator).cast("double"), col(denominator).cast("double")))


def is_infinite(c: Column | str) -> Column:
    return F.abs(col(c).cast("double")) == F.lit(_INF)


def decide(probability: Column | str, threshold: Column | str | float = DEFAULT_THRESHOLD) -> Column:
    """High-risk flag: probability >= threshold (inclusive), NULL when probability is NULL."""
    t = F.lit(float(threshold)) if isinstance(threshold, (int, float)) else col(threshold)
    return col(probability) >= t

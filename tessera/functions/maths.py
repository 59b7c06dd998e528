"""Arithmetic that yields null instead of raising under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den``; null when the divisor is zero or null."""
    return F.try_divide(_c(num), _c(den))


def safe_log(col: Column | str) -> Column:
    """Natural log of positive values; null otherwise."""
    c = _c(col)
    return F.when(c > 0, F.ln(c))


def finite_or_null(col: Column | str) -> Column:
    """Infinite and NaN values become null."""
    c = _c(col)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)

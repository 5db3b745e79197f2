"""Arithmetic helpers that keep exact money sums and null-safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Turn a floating NaN into null; other values pass through."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def to_money(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Cast a double amount to a decimal, rounding half away from zero; NaN and amounts out of range are null."""
    return nan_to_null(c).try_cast(f"decimal({precision},{scale})")


def exact_mean(c: Column) -> Column:
    """Mean over non-null values: exact sum, then one division as double."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def percentage(part: Column, whole: Column, places: int = 2) -> Column:
    """100 x part / whole of two counts, rounded once, half away from zero; null if whole is 0.

    Whole-number arithmetic decides the last digit, so no earlier rounding or
    binary fraction can tip it.
    """
    part, whole = part.cast("decimal(24,0)"), whole.cast("decimal(24,0)")
    doubled = F.abs(part) * F.lit(200 * 10**places) + whole
    units = F.when(whole != 0, F.call_function("div", doubled, F.when(whole != 0, whole * 2)))
    return F.signum(part) * units.cast("double") / float(10**places)

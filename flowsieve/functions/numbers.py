"""Numeric expressions that handle edge cases safely, with or without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 for a zero denominator as is conventional for classification metrics."""
    return F.when(denominator == 0, 0.0).otherwise(F.try_divide(numerator, denominator))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return F.try_divide(100.0 * numerator, denominator)


def total(count: Column | str, where: Column | None = None) -> Column:
    """Sum ``count`` over rows matching the optional condition, returning 0 if there are none."""
    count = F.col(count) if isinstance(count, str) else count
    return F.coalesce(F.sum(count if where is None else F.when(where, count)), F.lit(0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + e^value)`` without overflow.

    This is the log loss of a normal (label 0) row whose predicted log-odds are ``value``.
    """
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))

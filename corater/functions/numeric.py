"""Numeric column helpers shared by the similarity and prediction operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights and errors are rounded to this many decimals before they are compared,
# ranked or bucketed, so that floating-point noise cannot reorder ties.
WEIGHT_DECIMALS = 9

# Relative tolerance below which a variance-like sum counts as zero.
ZERO_TOLERANCE = 1e-10


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is zero or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def is_finite(x: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def not_nan(x: Column) -> Column:
    """True for a value that is neither NULL nor NaN."""
    return x.isNotNull() & ~F.isnan(x)


def near_zero(value: Column, scale: Column) -> Column:
    """True when ``value`` is zero up to rounding noise relative to ``scale``."""
    return F.abs(value) <= F.abs(scale) * F.lit(ZERO_TOLERANCE)

"""Expressions for means, ratios and monetary amounts that round ties correctly."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_decimal(value: Column, scale: int, digits: int = 18) -> Column:
    """Round once to ``decimal(digits, scale)``, with ties away from zero. Return null on overflow."""
    return value.try_cast(f"decimal({digits}, {scale})")


def ratio_of_means(
    sum_col: str, count_col: str, baseline_sum: Column, baseline_count: Column
) -> Column:
    """Divide a mean by a baseline mean, returning null if the baseline is 0.

    Uses a single division so that floating-point error can't push an exact ratio such as 1.1 across a threshold.
    """
    return F.try_divide(
        F.col(sum_col) * baseline_count, baseline_sum * F.col(count_col)
    )


def to_cents(amount_col: str) -> Column:
    """Convert a positive 32-bit amount to integer cents, rounding half up. Cents sum exactly without decimal types."""
    return F.expr(f"floor(CAST({amount_col} AS DOUBLE) * 100 + 0.5D)")


def cents_to_decimal(cents: Column) -> Column:
    """Convert integer cents to a ``decimal(18, 2)`` amount. Return null on overflow."""
    return round_to_decimal(cents.cast("decimal(20, 0)") / 100, 2)

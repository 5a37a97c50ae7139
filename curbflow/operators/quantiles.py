"""Exact quantiles of discrete values, such as seconds or cents, without sorting a group's rows."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEDIAN = Fraction(1, 2)


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each value per group as ``frequency``."""
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("frequency"))


def exact_quantiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each group's named quantiles and row count (``frequency``) from a :func:`histogram`.

    Uses the nearest-rank method: quantile q of n values is the value at rank ceil(q * n), with no interpolation.
    Tasks process a group's distinct values rather than its rows, so large groups don't cause skew.
    """
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    cumulative_counts = histogram_df.withColumns(
        {
            "_reached": F.sum("frequency").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_size": F.sum("frequency").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    quantile_exprs = [
        F.expr(
            f"min({value_col}) FILTER (WHERE _reached * {q.denominator} >= _size * {q.numerator}) AS {name}"
        )
        for name, q in quantiles.items()
    ]
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("frequency").alias("frequency"), *quantile_exprs
    )

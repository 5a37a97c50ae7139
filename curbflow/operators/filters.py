"""Filters for columns that are expensive to compute."""

from pyspark.sql import DataFrame


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on ``condition`` without predicate pushdown, so each column is evaluated only once.

    Catalyst pushes a regular filter below the preceding projection and inlines a column's full expression
    into every comparison that references it. For parsed strings, this can parse each value five or more
    times. A generator that emits zero or one row gives the same result but is not pushed down, while
    column pruning and other filters still reach the scan.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")

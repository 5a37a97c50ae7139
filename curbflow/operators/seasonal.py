"""Seasonal baselines for sparse daily counts, based on the same weekday in previous weeks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_seasonal_baseline(
    df: DataFrame,
    series_cols: Sequence[str],
    date_col: str,
    count_col: str,
    weeks: int = 4,
) -> DataFrame:
    """Sum ``count_col`` by series and date, and add ``usual``: the same-weekday mean of the prior ``weeks`` weeks.

    Missing rows count as 0. Each row is exploded to the future dates whose baseline it contributes to, which
    avoids building a dense calendar. A date is omitted only if its count and all its lagged counts are 0.
    """
    exploded = df.selectExpr(
        *series_cols, date_col, count_col, f"explode(sequence(0, {weeks:d})) AS _age"
    )
    return exploded.groupBy(
        *series_cols, F.expr(f"date_add({date_col}, 7 * _age)").alias(date_col)
    ).agg(
        F.expr(f"sum(IF(_age = 0, {count_col}, 0))").alias(count_col),
        F.expr(f"sum(IF(_age > 0, {count_col}, 0)) / {weeks:d}").alias("usual"),
    )

"""Top-N selection and ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by`` ascending with nulls last.

    Spark applies the limit in each map task before the shuffle, so even a heavily skewed key shuffles only
    ``n`` rows per task. Put the highest-cardinality key column first to speed up sort comparisons.
    """
    order_sql = ", ".join(f"{column} ASC NULLS LAST" for column in order_by)
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_sql}) AS _position"
    return (
        df.selectExpr("*", row_number_sql)
        .filter(f"_position <= {n:d}")
        .drop("_position")
    )


def rank_descending(value_col: str, *group_cols: str) -> Column:
    """Rank rows within each group by ``value_col`` descending. Ties share a rank and leave a gap.

    Each group is ranked in a single task, so use this on aggregated rows only.
    """
    return F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(value_col)))


def group_total(value_col: str, *group_cols: str) -> Column:
    """Sum ``value_col`` over each row's group. As with :func:`rank_descending`, use on aggregated rows only."""
    return F.sum(value_col).over(Window.partitionBy(*group_cols))

"""Utilities for file months: the year and month in a source file's name, which may differ from its trip dates."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.layouts import FILE_MONTH_KEY

ALL_MONTHS = tuple(range(1, 13))

# A file month or a partition of a time-partitioned table.
Month = TypeVar("Month", bound=tuple)


class FileMonth(NamedTuple):
    year: int
    month: int

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


def file_months(
    years: Iterable[int], months: Iterable[int] = ALL_MONTHS
) -> list[FileMonth]:
    """Return the distinct combinations of ``years`` and ``months`` in chronological order."""
    selected_months = sorted(set(months))
    if not set(selected_months) <= set(ALL_MONTHS):
        raise ValueError(f"Months must lie between 1 and 12, got {selected_months}.")
    return [
        FileMonth(year, month)
        for year in sorted(set(years))
        for month in selected_months
    ]


def in_months(months: Iterable[tuple[int, int]]) -> Column:
    """Return a predicate for the given file months that can be pushed down to Parquet and JDBC scans."""
    by_year: dict[int, list[str]] = {}
    for year, month in months:
        by_year.setdefault(year, []).append(f"{month:d}")
    predicates = [
        f"(file_year = {year:d} AND file_month IN ({', '.join(values)}))"
        for year, values in by_year.items()
    ]
    return F.expr(" OR ".join(predicates) or "false")


def up_to(year: int, month: int) -> Column:
    """Return a predicate matching the given file month and all earlier ones."""
    return F.expr(
        f"file_year < {year:d} OR (file_year = {year:d} AND file_month <= {month:d})"
    )


def since(year: int, month: int) -> Column:
    """Return a predicate matching the given file month and all later ones."""
    return F.expr(
        f"file_year > {year:d} OR (file_year = {year:d} AND file_month >= {month:d})"
    )


def rows_per_month(
    df: DataFrame, partition_by: Sequence[str] = FILE_MONTH_KEY
) -> dict[FileMonth, int]:
    """Return the row count of each non-empty file month in chronological order.

    For a stored table, pass all of its partition columns. Spark can only read counts from file footers when
    grouping by the full partition key.
    """
    row_counts: Counter[FileMonth] = Counter()
    for partition in df.groupBy(*partition_by).count().collect():
        row_counts[FileMonth(partition.file_year, partition.file_month)] += partition[
            "count"
        ]
    return dict(sorted(row_counts.items()))


def month_batches(row_counts: Mapping[Month, int], max_rows: int) -> list[list[Month]]:
    """Group months chronologically into batches of up to ``max_rows`` rows. An oversized month gets its own batch."""
    batches: list[list[Month]] = []
    for month in sorted(row_counts):
        if (
            not batches
            or sum(row_counts[batch_month] for batch_month in (*batches[-1], month))
            > max_rows
        ):
            batches.append([])
        batches[-1].append(month)
    return batches

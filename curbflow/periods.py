"""Reporting date ranges, within which days with no trips count as zero."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookback window for daily and weekly comparisons.
HISTORY_WEEKS = 4


class Period(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def contains(self, date_col: str = "trip_date") -> Column:
        """Return a predicate matching rows whose date falls within the period."""
        return F.expr(f"{date_col} BETWEEN DATE'{self.first}' AND DATE'{self.last}'")

    def after_history(self) -> Period:
        """Return the period excluding its initial ``HISTORY_WEEKS`` lookback window."""
        return Period(self.first + timedelta(weeks=HISTORY_WEEKS), self.last)


# Default date range covered by the monthly files. Trips outside it have incorrect timestamps.
COVERED_DAYS = Period(date(2022, 12, 1), date(2024, 1, 31))

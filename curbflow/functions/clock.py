"""Arithmetic on wall-clock timestamps (``timestamp_ntz``), independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``date_format`` convert these timestamps through the session time zone and
shift them at DST transitions, so they are avoided throughout the library.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
HOURS_PER_WEEK = 7 * 24

# SQL expression for hours since the Unix epoch. Requires ``trip_date`` and ``hour_of_day`` columns.
EPOCH_HOUR_EXPR = "unix_date(trip_date) * 24 + hour_of_day"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"


def minutes_between(start: str, end: str) -> Column:
    """Return fractional minutes from ``start`` to ``end``, after truncating both to whole seconds."""
    return F.expr(f"({_epoch_seconds_sql(end)} - {_epoch_seconds_sql(start)}) / 60")


def minutes_to_seconds(minutes: str) -> Column:
    """Convert minutes to the nearest whole second. Unlike fractional minutes, integer seconds sum exactly."""
    return F.expr(f"CAST(rint({minutes} * 60) AS BIGINT)")


def to_epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def from_epoch_micros(micros: str) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_epoch_micros`."""
    return F.expr(f"timestampadd(MICROSECOND, {micros}, {_EPOCH})")


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.expr(f"({end} - {start}) DIV INTERVAL 1 MICROSECOND")


def period_index(timestamp: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return F.expr(f"unix_timestamp({timestamp}) DIV {period_seconds:d}")


def period_start(index: str, period_seconds: int) -> Column:
    """Return the start timestamp of a period identified by :func:`period_index`."""
    return F.expr(f"timestampadd(SECOND, ({index}) * {period_seconds:d}L, {_EPOCH})")


def day_of_week(timestamp: str = "pickup_at") -> Column:
    """Return the day of the week of a timestamp or date, from 0 (Sunday) to 6 (Saturday)."""
    return F.expr(f"dayofweek({timestamp}) - 1").alias("day_of_week")


def is_weekend() -> Column:
    """Return whether ``day_of_week`` is Saturday or Sunday."""
    return F.expr("day_of_week IN (0, 6)")


def hour_of_day(timestamp: str = "pickup_at") -> Column:
    """Extract the hour (0 to 23) from a timestamp."""
    return F.hour(timestamp).alias("hour_of_day")


def trip_date(timestamp: str = "pickup_at") -> Column:
    """Extract the date from a timestamp."""
    return F.to_date(timestamp).alias("trip_date")


def month_start(timestamp: str = "pickup_at") -> Column:
    """Return the first day of a timestamp's calendar month."""
    return F.expr(f"trunc(to_date({timestamp}), 'MONTH')").alias("month_start")


def month_label(date: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.expr(f"left(CAST({date} AS STRING), 7)")


def month_index(timestamp: str) -> Column:
    """Return a timestamp's calendar month as an index in which consecutive months differ by one."""
    return F.expr(f"year({timestamp}) * 12 + month({timestamp})")


def file_month_index() -> Column:
    """Return a row's file month as an index comparable to :func:`month_index`."""
    return F.expr("file_year * 12 + file_month")


def _epoch_seconds_sql(timestamp: str) -> str:
    """Return SQL for epoch seconds, rounded down; ``unix_timestamp`` alone would round pre-epoch timestamps up."""
    return f"(unix_timestamp({timestamp}) - IF({timestamp} < {_EPOCH} AND extract(SECOND FROM {timestamp}) % 1 > 0, 1, 0))"

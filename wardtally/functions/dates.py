"""Date arithmetic on wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, month, to_date, trunc, year

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def to_day(timestamp: str | Column) -> Column:
    """Convert a timestamp to a date."""
    return to_date(timestamp)


def week_start(timestamp: str | Column) -> Column:
    """Return the Monday of a timestamp's week."""
    return trunc(to_day(timestamp), "week")


def month_start(timestamp: str | Column) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(to_day(timestamp), "month")


def month_index(date_col: str | Column) -> Column:
    """Return a sequential calendar month index, for computing ranges and gaps."""
    return year(date_col) * 12 + month(date_col)


def hours(num_hours: int) -> Column:
    """Return an interval of ``num_hours`` hours for timestamp arithmetic."""
    return expr(f"INTERVAL {num_hours:d} HOURS")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact number of seconds from ``start_col`` to ``end_col``, as a decimal."""
    return (col(end_col) - col(start_col)).cast("decimal(18, 6)")

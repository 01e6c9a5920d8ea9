"""Column expressions for percentages."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide


def percent(value: str | Column, total: str | Column) -> Column:
    """Return ``value / total`` as an unrounded percentage; null if either is null or total is 0."""
    return try_divide(value, total) * 100


def percent_of_group(value_col: str, *keys: str) -> Column:
    """Return ``value_col`` as a percentage of its sum over the rows with the same ``keys``.

    This uses a window function and is intended for aggregated tables with small groups, such as
    one row per category. Use ``operators.groups`` for groups that grow with the data.
    """
    return percent(value_col, F.sum(value_col).over(Window.partitionBy(*keys)))

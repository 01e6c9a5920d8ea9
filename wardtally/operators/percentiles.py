"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from wardtally.operators.groups import SUM, GroupedFrame
from wardtally.operators.joins import aggregate_by


def summarise_values(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``row_count``, ``value_count``, ``value_sum`` and percentiles of a column per key.

    ``percentiles`` maps column names to fractions; they are interpolated linearly and ignore nulls.
    Spark's built-in ``percentile`` holds a group's distinct values in one task's memory. Here they
    are counted and ranked as rows, so a large group is distributed across many tasks.
    """
    histogram = aggregate_by(
        df, [*keys, value_column], _rows=count("*"), _copies=count(value_column)
    )
    cumulative_counts = (
        GroupedFrame.of(histogram, keys)
        .with_running("_reached", SUM, "_copies", [value_column])
        .with_totals(_values=F.sum("_copies"))
        .rows()
    )
    return aggregate_by(
        cumulative_counts,
        keys,
        row_count=F.sum("_rows"),
        value_count=F.sum("_copies"),
        value_sum=F.sum(col(value_column) * col("_copies")),
        **{
            name: _interpolate_percentile(value_column, fraction)
            for name, fraction in percentiles.items()
        },
    )


def _interpolate_percentile(value_column: str, fraction: float) -> Column:
    rank = (col("_values") - 1) * fraction
    lower, upper = (
        F.min(when(col("_reached") > integer_rank, col(value_column).cast("double")))
        for integer_rank in (floor(rank), ceil(rank))
    )
    return lower + (upper - lower) * F.max(rank - floor(rank))

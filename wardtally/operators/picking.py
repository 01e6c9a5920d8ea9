"""Select the first, last or top N rows of each group.

Each map task reduces its part of a group before the shuffle, so hot keys add no extra cost.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in {*keys, *order}]
    selected = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *other_columns)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*rows.columns)


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the whole row with the lowest ``order`` values per key, including any nulls."""
    return _select_row_per_key(rows, keys, order, F.min)


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the whole row with the highest ``order`` values per key, including any nulls."""
    return _select_row_per_key(rows, keys, order, F.max)


def keep_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in ``order``, with a 1-based ``position``."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn("position", position).filter(col("position") <= n)
    return top_rows.withColumn("position", col("position").cast("bigint"))


def row_number_within(keys: Sequence[str], order: Sequence[str | Column]) -> Column:
    """Return the 1-based row number within each group as ``position``.

    Use only for groups bounded by the catalog size. Otherwise use ``groups.GroupedFrame``.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return row_number().over(window).cast("bigint").alias("position")

"""Join and union helpers shared by the jobs.

None of these joins uses a broadcast hint. Spark broadcasts a side only after comparing its size
with ``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles both and splits hot keys.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardtally.operators.columns import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def aggregate_by(
    rows: DataFrame, keys: Sequence[str | Column], **aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, using each keyword as the column name."""
    return rows.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )


def with_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, without collecting any group in a single task.

    The plan reads ``rows`` twice, so it should be materialised first.
    """
    return join_null_safe(rows, aggregate_by(rows, keys, **aggregates), keys)

"""Helpers for merging changes into published tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardtally.operators.joins import aggregate_by
from wardtally.session import get_shuffle_partitions
from wardtally.sinks.table import Batch, Table


def repartition_for_write(
    df: DataFrame, table: Table, together: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Repartition so that small table partitions get one file each and large ones get several.

    If ``together`` is given, rows of a table partition with equal values in those columns are
    colocated in one task, so windows over them need no further shuffle. The data is then range
    partitioned into ``tasks`` even ranges, and each boundary adds at most one file. Sampling the
    boundaries takes an extra scan of ``df``, so it should be materialised.
    """
    if not together:
        return df.hint("rebalance", *table.partition_by)
    tasks = tasks or get_shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(tasks, *table.partition_by, *together)


def merge_into(
    table: Table,
    changes: DataFrame,
    *,
    affected: Callable[[DataFrame, DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Merge ``changes`` into a table partitioned by a time period, such as month.

    Only the affected partitions are rewritten. Changes mostly concern recent rows, so the other
    partitions are only scanned for their keys.

    Args:
        table: The target table.
        changes: New rows with the table's schema. They are read more than once.
        affected: Given the existing rows and the changes, returns the existing rows that may change.
        combine: Reduces the union of existing and new rows to the rows to write. Each output row
            must belong to the same partition as one of the rows it was derived from.
        batch: Identifies these changes. Only required if the merge is not idempotent.
    """
    if table.has_applied(batch):
        return
    df, partitions = changes, None
    if table.exists():
        partition_column = col(table.partition_by[0]).cast("string")
        affected_partitions = (
            affected(table.read(), changes)
            .select(partition_column)
            .union(changes.select(partition_column))
        )
        partitions = [value for (value,) in affected_partitions.distinct().collect()]
        df = table.read(partitions).unionByName(changes)
    table.replace(repartition_for_write(combine(df), table), partitions, batch)


def add_counts(
    table: Table, deltas: DataFrame, keys: Sequence[str], batch: Batch
) -> None:
    """Add deltas, which may be negative, to a table of counts, dropping rows with all-zero counts."""
    measures = [name for name in deltas.columns if name not in keys]
    df = deltas.unionByName(table.read()) if table.exists() else deltas
    totals = aggregate_by(df, keys, **{name: F.sum(name) for name in measures})
    table.replace(
        totals.filter(" OR ".join(f"{name} <> 0" for name in measures)), batch=batch
    )

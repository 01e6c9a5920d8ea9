"""Skew-safe totals, running aggregates and row numbers within groups.

A window function sends each group to a single task, which fails when one service, facility or
patient holds a large part of the data. :class:`GroupedFrame` therefore splits groups by size first:

* Groups of up to ``spark.wardtally.maxGroupRows`` rows are *light*. They are shuffled once and
  use ordinary window functions.
* Larger groups are *heavy* and are never sent to a single task. Their totals are aggregated and
  joined back. For running aggregates they are range-partitioned into blocks, and each block's
  result is combined with the aggregate of the preceding blocks.

Both strategies give the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from wardtally.operators.joins import join_null_safe, aggregate_by
from wardtally.scratch import materialise, materialise_lookup
from wardtally.session import get_shuffle_partitions

MAX_GROUP_ROWS_SETTING = "spark.wardtally.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Spark sizes partitions by bytes, but chained windows benefit from much smaller partitions.
_MIN_TASK_ROWS = 4_000
_GLOBAL_GROUP_KEY = "_whole_table"

SortOrder = Sequence[str | Column]
Transform = Callable[[DataFrame], DataFrame]
ShuffleStrategy = Callable[[DataFrame, int], DataFrame]


class Aggregator(NamedTuple):
    """An aggregate function and a null-safe function that combines two partial results."""

    aggregate: Callable[[str | Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda acc, x: coalesce(acc + x, acc, x))
MIN = Aggregator(F.min, least)
MAX = Aggregator(F.max, greatest)


@dataclass(frozen=True)
class GroupedFrame:
    """A DataFrame grouped by ``keys``, where null is a valid key. Create one with :meth:`of`."""

    keys: tuple[str, ...]
    light: DataFrame
    heavy: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = (),
        shuffle: ShuffleStrategy | None = None,
    ) -> Self:
        """Materialise ``df`` and split its groups by size. Without keys, it is a single group."""
        if not keys:
            df = df.withColumn(_GLOBAL_GROUP_KEY, lit(True))
            keys = [_GLOBAL_GROUP_KEY]
        return cls.of_stored(materialise(df), keys, shuffle)

    @classmethod
    def of_stored(
        cls, df: DataFrame, keys: Sequence[str], shuffle: ShuffleStrategy | None = None
    ) -> Self:
        """Split groups by size for a DataFrame that is a plain scan, and so cheap to reread.

        ``shuffle`` repartitions the light groups into the given number of partitions, keeping each
        group in one partition. The default is hash partitioning on ``keys``.
        """
        spark, row_count = df.sparkSession, df.count()
        max_group_rows = int(
            spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
        )
        light, heavy = df, None
        if row_count > max_group_rows:
            group_sizes = aggregate_by(df, keys, _size=count("*"))
            heavy_keys = materialise_lookup(
                group_sizes.filter(col("_size") > max_group_rows)
            )
            if not heavy_keys.isEmpty():
                light = join_null_safe(df, heavy_keys, keys, "left_anti")
                heavy = join_null_safe(df, heavy_keys, keys, "left_semi")
        num_partitions = min(
            get_shuffle_partitions(spark), 1 + row_count // _MIN_TASK_ROWS
        )
        light = (
            shuffle(light, num_partitions)
            if shuffle
            else light.repartition(num_partitions, *keys)
        )
        return cls(tuple(keys), light, heavy)

    def transform(self, func: Transform) -> Self:
        """Apply a row-wise transformation, which must preserve the keys and add no rows."""
        return self._apply(func, func)

    def store_heavy(self) -> Self:
        """Materialise the heavy groups so that later totals do not recompute upstream joins."""
        return self._apply(lambda df: df, materialise)

    def with_totals(self, within: Sequence[str] = (), **aggregates: Column) -> Self:
        """Add aggregates over each row's group, further partitioned by any ``within`` columns."""
        keys = [*self.keys, *within]
        window = Window.partitionBy(*keys)
        window_columns = {name: agg.over(window) for name, agg in aggregates.items()}

        def join_totals(df: DataFrame) -> DataFrame:
            return _join_group_totals(df, aggregate_by(df, keys, **aggregates), keys)

        return self._apply(lambda df: df.withColumns(window_columns), join_totals)

    def with_running(
        self,
        name: str,
        aggregator: Aggregator,
        value: str | Column,
        order: SortOrder,
        within: Sequence[str] = (),
    ) -> Self:
        """Add a running aggregate of ``value`` in ``order``, up to and including the current row.

        End ``order`` with a unique column, because tied rows cannot be split across partitions.
        """
        keys = [*self.keys, *within]
        return self._apply(
            lambda df: df.withColumn(
                name, _running_aggregate(aggregator, value, keys, order)
            ),
            lambda df: _with_blockwise_running_aggregate(
                df, name, aggregator, value, keys, order
            ),
        )

    def with_position(
        self, order: SortOrder, within: Sequence[str] = (), name: str = "position"
    ) -> Self:
        """Add a 1-based row number within each group, sorted by ``order``.

        This leaves each group's rows in consecutive partitions that follow the same order.
        """
        return self.with_running(name, SUM, lit(1), order, within)

    def rows(self) -> DataFrame:
        """Return the rows of all groups, in no particular order."""
        combined = (
            self.light if self.heavy is None else self.light.unionByName(self.heavy)
        )
        return combined.drop(_GLOBAL_GROUP_KEY)

    def rows_by_position(self) -> DataFrame:
        """Return all rows, sorted so that each group is written in position order.

        This does not shuffle, so only row-wise transformations may follow :meth:`with_position`.
        """
        keys = [key for key in self.keys if key != _GLOBAL_GROUP_KEY]
        return self.rows().sortWithinPartitions(*keys, "position")

    def _apply(self, transform_light: Transform, transform_heavy: Transform) -> Self:
        heavy = None if self.heavy is None else transform_heavy(self.heavy)
        return type(self)(self.keys, transform_light(self.light), heavy)


def _join_group_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Every row has a match, but an inner join would let Spark broadcast the detail rows:
    # they are stored compressed, so their size estimate can be lower than that of the totals.
    return join_null_safe(df, materialise_lookup(totals), keys, "left")


def _running_aggregate(
    aggregator: Aggregator,
    value: str | Column,
    keys: Sequence[str],
    order: SortOrder,
    last_row: int = 0,
) -> Column:
    window = Window.partitionBy(*keys).orderBy(*order)
    return aggregator.aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, last_row)
    )


def _with_blockwise_running_aggregate(
    df: DataFrame,
    name: str,
    aggregator: Aggregator,
    value: str | Column,
    keys: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    # Spark resamples range boundaries in every job, so materialise the blocks to keep them
    # consistent across both branches of the plan.
    partitioned = df.repartitionByRange(*keys, *order)
    blocks = materialise(partitioned.withColumn("_block", spark_partition_id()))
    block_keys = [*keys, "_block"]
    block_offsets = aggregate_by(
        blocks, block_keys, _own=aggregator.aggregate(value)
    ).select(
        *block_keys,
        _running_aggregate(aggregator, "_own", keys, ["_block"], last_row=-1).alias(
            "_before"
        ),
    )
    # Use the block number as the partition ID. Hashing would put several blocks in some partitions.
    return (
        _join_group_totals(blocks, block_offsets, block_keys)
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_block")
        .withColumn(name, _running_aggregate(aggregator, value, block_keys, order))
        .withColumn(name, aggregator.combine(col("_before"), col(name)))
        .drop("_block", "_before")
    )

"""Sharded streaming state, where each batch reads and writes only the shards for its own ids."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardtally.operators.episodes import filter_by_batch_keys
from wardtally.sinks.merge import repartition_for_write
from wardtally.sinks.table import Batch, Table

# Id ranges are assigned to shards round-robin. Changing either value breaks existing ledgers.
IDS_PER_RANGE = 1 << 16
NUM_SHARDS = 1024

MAX_FOLDERS_PER_SHARD = 16


class Ledger:
    """A published append-log table, sharded by ranges of the last column in ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        current: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        """``current`` drops rows that are superseded by later rows with the same keys."""
        self.table = Table(spark, path, ["shard"])
        self._keys, self._current = list(keys), current
        self._shard = expr(
            f"int(coalesce(pmod({keys[-1]} DIV {IDS_PER_RANGE}, {NUM_SHARDS}), -1))"
        )

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._current(self.table.read().drop("shard"))

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return the current rows whose keys occur in ``batch``, which should be materialised."""
        shards = (
            batch.dropna(subset=self._keys)
            .select(self._shard.cast("string"))
            .distinct()
        )
        shard_rows = self.table.read([shard for (shard,) in shards.collect()]).drop(
            "shard"
        )
        return self._current(filter_by_batch_keys(shard_rows, batch, self._keys))

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append rows, then compact any shards that exceed ``MAX_FOLDERS_PER_SHARD``."""
        self.table.append(self._arranged(df), batch)
        folder_counts = self.table.folder_counts()
        if shards_to_compact := [
            shard
            for shard, count in folder_counts.items()
            if count > MAX_FOLDERS_PER_SHARD
        ]:
            current_rows = self._current(
                self.table.read(shards_to_compact).drop("shard")
            )
            self.table.replace(self._arranged(current_rows), shards_to_compact)

    def _arranged(self, df: DataFrame) -> DataFrame:
        sharded = repartition_for_write(df.withColumn("shard", self._shard), self.table)
        return sharded.sortWithinPartitions("shard", self._keys[-1])

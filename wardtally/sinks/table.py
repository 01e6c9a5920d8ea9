"""Versioned Parquet tables with atomic commits.

Spark's ``overwrite`` deletes before it writes, so a failure in between loses the table. Here
every change is an ordinary Parquet write to a new directory, committed by a small manifest that
lists the active directories::

    reports/table_version=v1-3fa2c1d0/service=emergency/part-*.parquet
    reports/_manifests/1.json

Nothing is overwritten, so a job can read a table while it writes the next version. A long-running
job, such as a stream, deletes the versions it wrote once they have been superseded for longer than
the grace period. Concurrent writers are not supported.
"""

import json
import time
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardtally import files
from wardtally.operators.columns import quoted

# How long a superseded version is retained for readers that are still using it.
GRACE_SECONDS = 6 * 3600

_UNPARTITIONED_KEY = ""


class Batch(NamedTuple):
    """Idempotency key for a write: a delivery name, or a stream name and micro-batch ID."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned table whose partitions are tracked by the first ``partition_by`` column.

    A write may include a :class:`Batch`, which is committed atomically with its rows.
    Writing an already committed batch is a no-op, so a job can be safely retried after a failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        **options: str,
    ):
        """``options`` are passed to Spark's reader and writer, e.g. a non-Parquet ``format``."""
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self._options = {"format": "parquet", **options}
        self._known = _Manifest()
        self._last_in_force: dict[files.TempFolder, float] = {}

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return self._current().number > 0

    def parts(self) -> set[str]:
        """Return the committed partition values, including those of empty partitions."""
        return set(self._current().folders)

    def folders(self) -> list[str]:
        """Return the active data directories for external readers. All others are superseded."""
        return self._paths(self._current(), None)

    def folder_counts(self) -> dict[str, int]:
        """Return the number of data directories in each partition."""
        return {
            partition: len(folders)
            for partition, folders in self._current().folders.items()
        }

    def last_batch(self, source: str) -> Batch | None:
        """Return the latest committed batch from ``source``, if any."""
        batch_id = self._current().last_batches.get(source)
        return None if batch_id is None else Batch(source, batch_id)

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed."""
        latest_batch = batch and self.last_batch(batch.source)
        return latest_batch is not None and latest_batch.number >= batch.number

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later commits do not affect it."""
        manifest = self._current()
        if not manifest.number:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.load(self._paths(manifest, partitions), **self._options)
        return df.selectExpr(*map(quoted, schema.names))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Replace the whole table or only ``partitions``, emptying any that receive no rows."""
        if self.has_applied(batch):
            return
        base_manifest = self._current()
        new_folders = self._write(df, base_manifest)
        if partitions is None:
            folders = new_folders
        elif unexpected_partitions := sorted(set(new_folders) - set(partitions)):
            raise ValueError(
                f"Rows lie outside the parts to replace: {', '.join(unexpected_partitions)}"
            )
        else:
            folders = base_manifest.folders | {
                partition: new_folders.get(partition, []) for partition in partitions
            }
        self._commit(base_manifest, df, folders, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows without rewriting existing data. New columns are null in earlier rows."""
        if self.has_applied(batch):
            return
        base_manifest = self._current()
        updated_folders = {
            partition: base_manifest.folders.get(partition, []) + new_folders
            for partition, new_folders in self._write(df, base_manifest).items()
        }
        self._commit(base_manifest, df, base_manifest.folders | updated_folders, batch)

    def _write(self, df: DataFrame, base_manifest: _Manifest) -> dict[str, list[str]]:
        # The random suffix avoids collisions with files left by a failed attempt.
        folder = files.TempFolder(
            self.spark, self.path, f"table_version=v{base_manifest.number + 1}"
        )
        df.write.partitionBy(*self.partition_by).save(folder.path, **self._options)
        self._last_in_force[folder] = time.monotonic()
        if not self.partition_by:
            return {_UNPARTITIONED_KEY: [folder.name]}
        prefix = f"{self.partition_by[0]}="
        return {
            unquote(name.removeprefix(prefix)): [f"{folder.name}/{name}"]
            for name in files.list_folder(self.spark, folder.path)
            if name.startswith(prefix)
        }

    def _commit(
        self,
        base_manifest: _Manifest,
        df: DataFrame,
        folders: dict[str, list[str]],
        batch: Batch | None,
    ) -> None:
        last_batches = base_manifest.last_batches | (
            {batch.source: batch.number} if batch else {}
        )
        new_manifest = _Manifest(
            base_manifest.number + 1, df.schema.jsonValue(), folders, last_batches
        )
        files.create_text(
            self.spark,
            self._manifest_path(new_manifest.number),
            json.dumps(asdict(new_manifest)),
        )
        self._known = new_manifest
        self._expire_own_folders(
            [*self._paths(base_manifest, None), *self._paths(new_manifest, None)]
        )

    def _expire_own_folders(self, active_paths: list[str]) -> None:
        active_names = {
            path.removeprefix(f"{self.path}/").split("/")[0] for path in active_paths
        }
        for folder, last_active_at in list(self._last_in_force.items()):
            if folder.name in active_names:
                self._last_in_force[folder] = time.monotonic()
            elif time.monotonic() - last_active_at > GRACE_SECONDS:
                del self._last_in_force[folder]
                folder.remove()

    def _current(self) -> _Manifest:
        def is_manifest_missing(offset: int) -> bool:
            return not files.exists(
                self.spark, self._manifest_path(self._known.number + offset)
            )

        # Versions are consecutive, so exponential search finds the latest without listing them all.
        upper_bound = 1
        while not is_manifest_missing(upper_bound):
            upper_bound *= 2
        if latest_offset := bisect_left(
            range(1, upper_bound), True, key=is_manifest_missing
        ):
            manifest_json = files.read_text(
                self.spark, self._manifest_path(self._known.number + latest_offset)
            )
            self._known = _Manifest(**json.loads(manifest_json))
        return self._known

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version}.json"

    def _paths(
        self, manifest: _Manifest, partitions: Collection[str] | None
    ) -> list[str]:
        return [
            f"{self.path}/{folder}"
            for partition, folders in manifest.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

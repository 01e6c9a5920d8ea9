"""List a directory tree on the executors, including hidden files that Spark's readers skip."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardtally import files
from wardtally.operators.joins import union_all
from wardtally.scratch import materialise
from wardtally.session import get_shuffle_partitions
from wardtally.task_files import resolve_filesystem

_ENTRY_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, is_file boolean"
)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files at or under ``root``, scanning the directories at each depth in parallel.

    Returns:
        ``path``, ``modificationTime``, ``length``, and a ``hidden`` flag for files Spark skips.
    """
    root = files.qualify_path(spark, root)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            yield pa.RecordBatch.from_pylist(_list_entries(path), arrow_schema)

    folders_df = spark.range(0, 1, 1, 1).select(lit(root).alias("path"))
    level_dfs = []
    while True:
        level_dfs.append(
            materialise(folders_df.mapInArrow(list_partition_entries, _ENTRY_SCHEMA))
        )
        folders_df = level_dfs[-1].where("NOT is_file").select("path")
        if not (folder_count := folders_df.count()):
            break
        folders_df = folders_df.repartition(
            min(folder_count, get_shuffle_partitions(spark))
        )
    is_hidden = substr("path", lit(len(root) + 1)).rlike(files.HIDDEN_PATH_PATTERN)
    return (
        union_all(level_dfs)
        .where("is_file")
        .drop("is_file")
        .withColumn("hidden", is_hidden)
    )


def _list_entries(path: str) -> list[dict]:
    filesystem, resolved_path = resolve_filesystem(path)
    path_info = filesystem.get_file_info(resolved_path)
    return [
        {
            "path": path if path_info.is_file else f"{path}/{entry.base_name}",
            "modificationTime": entry.mtime,
            "length": entry.size,
            "is_file": entry.is_file,
        }
        for entry in (
            [path_info]
            if path_info.is_file
            else filesystem.get_file_info(FileSelector(resolved_path))
        )
    ]

"""File utilities that work on any Hadoop file system that Spark can resolve."""

import re
from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Names that Spark treats as hidden: a leading dot, a leading underscore (except for partition
# directories), and the suffix that Hadoop adds while a copy is in progress.
HIDDEN_PATH_PATTERN = r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|$)"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and folders directly inside ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_parquet_columns(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, set[str]]]:
    """Lazily yield the path and column names of each Parquet file at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no table at {path}")
    root = qualify_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    while statuses.hasNext():
        status = statuses.next()
        file = status.getPath()
        if status.getLen() and not re.search(
            HIDDEN_PATH_PATTERN, file.toString().removeprefix(root)
        ):
            with closing(reader_class.open(fs.getConf(), file)) as reader:
                fields = reader.getFileMetaData().getSchema().getFields()
                column_names = {
                    fields.get(index).getName() for index in range(len(fields))
                }
            yield file.toString(), column_names


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    fs, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


class TempFolder:
    """A uniquely named temporary folder. This package never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._located = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._located, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits. The folder must already exist."""
        self._system.deleteOnExit(self._located)

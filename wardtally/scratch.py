"""Intermediate tables and default output folders, all under ``spark.checkpoint.dir``.

That folder is shared by the cluster, so whatever is written there survives the loss of executors.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardtally.files import TempFolder
from wardtally.session import is_local

_scoped_folders: ContextVar[list[TempFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardtally-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique output folder for this run."""
    return out_dir or f"{get_checkpoint_folder(spark)}/wardtally-run-{uuid4().hex}"


def materialise(rows: DataFrame, read_by: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once into a scratch Parquet table and return a scan of that table.

    The table is deleted when the enclosing :func:`scratch_scope` exits, or at application exit if
    there is none. The scan uses the ``read_by`` session, which defaults to that of ``rows``.
    """
    return _materialise_to_scratch(rows, read_by or rows.sparkSession, {})


def materialise_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Like :func:`materialise`, but partitioned so filters on ``partition_column`` prune the scan."""
    return _materialise_to_scratch(rows, rows.sparkSession, {}, partition_column)


def materialise_lookup(rows: DataFrame) -> DataFrame:
    """Like :func:`materialise`, for the smaller side of a join when it may grow with the data.

    Spark compares file size with the broadcast threshold, and compressed Parquet can fit millions
    of rows under it. Compression and dictionary encoding are disabled so Spark sees the true size.
    """
    uncompressed_options = {"compression": "none", "parquet.enable.dictionary": "false"}
    return _materialise_to_scratch(rows, rows.sparkSession, uncompressed_options)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, e.g. after each micro-batch."""
    folders: list[TempFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def keeping_only_result[**P](
    operator: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate an operator to materialise its result and delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(materialise, operator(*args, **kwargs))

    return wrapper


def _materialise_to_scratch(
    rows: DataFrame,
    spark: SparkSession,
    write_options: dict[str, str],
    *partition_by: str,
) -> DataFrame:
    folder = TempFolder(spark, get_checkpoint_folder(spark), "wardtally-scratch")
    rows.write.options(**write_options).partitionBy(*partition_by).parquet(folder.path)
    scoped_folders = _scoped_folders.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)

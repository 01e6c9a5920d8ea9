"""Validate that every file in a Parquet table contains the required columns.

Spark reads a column missing from a file as null, which would silently drop those rows from counts.
"""

from collections.abc import Iterable, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from wardtally import files
from wardtally.operators.columns import MissingColumnsError
from wardtally.scratch import materialise, scratch_scope
from wardtally.session import get_shuffle_partitions
from wardtally.sources.listing import list_files
from wardtally.task_files import open_file

# Reading up to this many footers on the driver is faster than launching a Spark job.
MAX_DRIVER_FOOTER_READS = 8


def require_stored_columns(
    spark: SparkSession, path: str, required_columns: Sequence[str], source: str
) -> None:
    """Check files at or under ``path``; ``ValueError`` names a file and its missing columns."""
    root = files.qualify_path(spark, path)

    def find_missing_columns(file_path: str, file_columns: Iterable[str]) -> list[str]:
        folders = file_path.removeprefix(root).split("/")[:-1]
        available_columns = {
            *file_columns,
            *(name.split("=")[0] for name in folders if "=" in name),
        }
        return [
            column for column in required_columns if column not in available_columns
        ]

    def check_footers(paths: pa.Array) -> pa.Array:
        missing_per_file = (
            find_missing_columns(file_path, _read_column_names(file_path))
            for file_path in paths.to_pylist()
        )
        return pa.array(missing_per_file, pa.list_(pa.string()))

    driver_footers = list(
        islice(files.iter_parquet_columns(spark, path), MAX_DRIVER_FOOTER_READS + 1)
    )
    results = [
        (file_path, find_missing_columns(file_path, file_columns))
        for file_path, file_columns in driver_footers
    ]
    if len(driver_footers) > MAX_DRIVER_FOOTER_READS:
        with scratch_scope():
            files_df = list_files(spark, path).filter("NOT hidden AND length > 0")
            missing_columns = arrow_udf(check_footers, "array<string>")("path").alias(
                "missing"
            )
            results_df = files_df.repartition(get_shuffle_partitions(spark)).select(
                "path", missing_columns
            )
            results = (
                materialise(results_df)
                .filter("size(missing) > 0")
                .orderBy("path")
                .take(1)
            )
    for file_path, missing_columns in results:
        if missing_columns:
            raise MissingColumnsError(source, missing_columns, file_path)


def _read_column_names(file_path: str) -> list[str]:
    with open_file(file_path) as parquet_file:
        return pq.read_schema(parquet_file).names

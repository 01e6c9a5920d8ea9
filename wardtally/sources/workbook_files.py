"""Read workbook files into DataFrames.

Columns: ``file_id``, ``folder``, ``file_name``, ``loaded_at`` and ``file_bytes``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardtally.sources.listing import list_files
from wardtally.sources.tables import get_file_stream_options, read_table

FILE_COLUMNS = ("file_id", "folder", "file_name", "loaded_at", "file_bytes")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FOLDER_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
}


def read_extract_files(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    *,
    stream: bool = False
) -> DataFrame:
    """Read extract files from the ``inbox`` folder if given, else from ``extract_workbooks``.

    Streaming from a folder omits the files returned by :func:`list_skipped_files`.
    """
    if inbox and stream:
        return read_workbooks(spark, inbox, stream=True)
    if inbox:
        return read_workbook_folder(spark, inbox)
    files_df = read_table(
        spark, data_dir, "extract_workbooks", FILE_COLUMNS, stream=stream
    )
    return files_df if stream else repartition_files(files_df)


def read_workbook_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return all files at or under ``path``, including skipped ones, so each can be validated."""
    return read_workbooks(spark, path).unionByName(list_skipped_files(spark, path))


def read_workbooks(
    spark: SparkSession, path: str, *, stream: bool = False
) -> DataFrame:
    """Read the xlsx files at or under ``path``, excluding empty and hidden files."""
    reader = (
        spark.readStream.options(**get_file_stream_options(spark))
        if stream
        else spark.read
    )
    return _with_file_metadata(
        reader.load(path, "binaryFile", _BINARY_FILE_SCHEMA, **_FOLDER_OPTIONS)
    )


def list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """List the hidden, empty and non-xlsx files that :func:`read_workbooks` skips.

    ``file_bytes`` is null for hidden files and empty for the rest. A hidden path marks an upload
    in progress, so hidden files are never opened.
    """
    skipped_df = list_files(spark, path).filter(
        "hidden OR length = 0 OR path NOT ILIKE '%.xlsx'"
    )
    return _with_file_metadata(
        skipped_df.withColumn("content", when(~col("hidden"), lit(b"")))
    )


def repartition_files(df: DataFrame) -> DataFrame:
    """Repartition by ``file_id`` if there are fewer partitions than the default parallelism.

    Parsing a workbook costs far more than shuffling its bytes.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, "file_id")
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Map ``binaryFile`` rows to ``FILE_COLUMNS``. Replacing a file changes its ``file_id``."""
    return df.selectExpr(
        "xxhash64(path, modificationTime, length) AS file_id",
        "regexp_replace(path, '/[^/]*$', '') AS folder",
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS loaded_at",
        "content AS file_bytes",
    )

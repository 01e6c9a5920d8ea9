"""Write a DataFrame to multiple xlsx workbooks, each from the task that holds its rows.

Each export is written to a new directory and published by replacing the file listing table::

    facility_workbooks/edition-3fa2c1d0e4b7/Urgencias_facility_12.xlsx
    facility_workbooks/listing/

Files are never overwritten, and files missing from a later export are dropped from the listing.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, explode, expr, format_string, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardtally import files
from wardtally.operators.columns import require_columns
from wardtally.operators.layout import (
    RUN_COLUMNS,
    REPORT_LEVEL_COLUMNS,
    nullify_repeated_values,
)
from wardtally.operators.report import REPORT_HEADERS
from wardtally.sinks.table import Table
from wardtally.sinks.xlsx import merged_ranges, write_sheet, build_row_xml
from wardtally.sources.xlsx import MAX_SHEET_ROWS
from wardtally.task_files import creating

MAX_DATA_ROWS = MAX_SHEET_ROWS - 1

_LISTING_TABLE = "listing"
_LISTING_SCHEMA = "file_path string, data_rows bigint, merged_ranges bigint"


class WorkbookExport(NamedTuple):
    """Result of an export: its dedicated output directory and the listing of its files."""

    folder: str
    listing: DataFrame


def list_published_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing of currently published workbooks under ``folder``."""
    return Table(spark, f"{folder}/{_LISTING_TABLE}").read()


def write_report_workbooks(
    report_df: DataFrame,
    folder: str,
    *,
    listed: Sequence[str] = (),
    always: Sequence[str] = (),
) -> WorkbookExport:
    """Write report workbooks, merging the cells of each category run and of the grand total.

    ``report_df`` comes from ``layout.with_run_boundaries``. See :func:`write_workbooks` for the
    other arguments.
    """
    require_columns(
        report_df,
        [*REPORT_HEADERS, "run_first", "run_last", "report_last"],
        "The report",
    )
    run_span = expr(
        "IF(position = run_first AND run_last > position, run_last - position + 1, NULL)"
    )
    report_span = expr("IF(position = 1, report_last, NULL)")
    row_spans = dict.fromkeys(RUN_COLUMNS, run_span) | dict.fromkeys(
        REPORT_LEVEL_COLUMNS, report_span
    )
    display_df = nullify_repeated_values(report_df)
    return write_workbooks(
        display_df, folder, REPORT_HEADERS, row_spans, listed=listed, always=always
    )


def write_workbooks(
    df: DataFrame,
    folder: str,
    headers: Mapping[str, str],
    row_spans: Mapping[str, Column] | None = None,
    *,
    listed: Sequence[str] = (),
    always: Sequence[str] = (),
) -> WorkbookExport:
    """Write one workbook per ``file_name``, sorted by ``position``, and publish the file listing.

    The new files atomically replace all those published under ``folder``. If any file would
    exceed the sheet row limit, the job fails before writing.

    Args:
        df: Sheet rows, with ``file_name`` and a 1-based ``position``.
        folder: Output directory, which must be accessible from every executor.
        headers: Mapping of column name to header, in output order.
        row_spans: Per-column expression for the number of rows a merged cell spans, or null.
        listed: Columns to copy from each file's first row into the listing.
        always: If given, only these files are replaced, and they are written even if empty.

    Returns:
        The export. Its listing has ``file_name``, the ``listed`` columns, ``file_path``,
        ``data_rows`` and ``merged_ranges``.
    """
    require_columns(df, ["file_name", "position", *headers, *listed], "The sheet")
    spark = df.sparkSession
    sheet_schema = df.select(*headers).schema
    row_limit_message = format_string(
        f"%s would have more than {MAX_DATA_ROWS} rows", "file_name"
    )
    sheets_df = df.where(
        assert_true(col("position") <= MAX_DATA_ROWS, row_limit_message).isNull()
    )
    if always:
        file_names_df = spark.range(0, 1, 1, 1).select(
            explode(lit(list(always))).alias("file_name")
        )
        sheets_df = sheets_df.unionByName(file_names_df, allowMissingColumns=True)

    row_number = col("position") + 1
    listed = ["file_name", *listed]
    xml_df = (
        sheets_df.repartition("file_name")
        .sortWithinPartitions("file_name", "position")
        .select(
            *listed,
            build_row_xml(row_number, sheet_schema, row_spans or {}).alias("xml"),
            merged_ranges(row_number, sheet_schema, row_spans or {}).alias("ranges"),
        )
    )
    listing_schema = StructType(
        [*df.select(*listed).schema, *StructType.fromDDL(_LISTING_SCHEMA)]
    ).toNullable()
    export_dir = files.qualify_path(spark, f"{folder}/edition-{uuid4().hex[:12]}")
    write_partition = partial(
        _write_files,
        export_dir,
        list(headers.values()),
        listed,
        to_arrow_schema(listing_schema),
    )
    files.make_folder(spark, export_dir)
    listing = Table(
        spark, f"{folder}/{_LISTING_TABLE}", ["file_name"] if always else []
    )
    listing.replace(xml_df.mapInArrow(write_partition, listing_schema), always or None)
    return WorkbookExport(export_dir, listing.read(always or None))


def _write_files(
    folder: str,
    headers: Sequence[str],
    listed: Sequence[str],
    listing: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["file_name"]).run_ends.to_pylist()]
        )
    )
    for file_name, file_slices in groupby(
        batch_slices, lambda batch_slice: batch_slice["file_name"][0].as_py()
    ):
        first_slice = next(file_slices)
        chunks = (
            (
                batch_slice["xml"].drop_null().to_pylist(),
                batch_slice["ranges"].flatten().to_pylist(),
            )
            for batch_slice in chain([first_slice], file_slices)
        )
        with creating(f"{folder}/{file_name}") as output_file:
            counts = write_sheet(output_file, headers, chunks)
        path = f"{folder}/{file_name}".removeprefix("file:")
        listing_row = [
            *(first_slice[column][0].as_py() for column in listed),
            path,
            *counts,
        ]
        yield pa.record_batch([[value] for value in listing_row], schema=listing)

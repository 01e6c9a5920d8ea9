"""Parse a DataFrame of xlsx files into sheet rows, one file at a time on the executors.

Every file yields one header row, with ``sheet_row`` 1, even if it is unreadable. A readable file
also yields rows 2 through its last non-empty row. Other input columns are passed through.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from enum import StrEnum
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    col,
    expr,
    get,
    lit,
    map_filter,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardtally.sources.xlsx import CORRUPT_FILE_ERRORS, Cell, Sheet, read_sheet

IS_HEADER_ROW = "sheet_row = 1"
IS_DATA_ROW = "sheet_row > 1"

# Strings treated as null in manually entered sheets.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_ROWS_PER_BATCH = 10_000
_CELL_RANGE_PATTERN = re.compile(r"([A-Z]+)(\d+):([A-Z]+)(\d+)")
_HIDDEN_FILE_MESSAGE = "a name in its path marks the file as hidden"


class MergedRangeMode(StrEnum):
    """How a reader handles a sheet's merged ranges."""

    IGNORED = "ignored"

    FILLED = "filled"
    """Fill every cell in a range with the value of its top-left cell."""

    LISTED = "listed"
    """Append an extra cell listing the multi-cell ranges that start in the row."""


def read_columns(
    files_df: DataFrame,
    required_headers: Column,
    *,
    merged: MergedRangeMode = MergedRangeMode.IGNORED,
    head_only: bool = False,
) -> DataFrame:
    """Read the columns named in the ``required_headers`` array from each file.

    Data rows hold the values as strings in the ``cells`` array; duplicate headers resolve to the
    leftmost column. A file missing a required header yields no data rows. Header rows contain all
    ``headers``, the ``missing_headers``, any parse error in ``problem``, and a ``verdict``:
    ``unknown_name`` (when ``required_headers`` is null), ``hidden``, ``unreadable``,
    ``no_columns``, ``missing_columns`` or ``ok``.

    With ``head_only``, files are still read in full to detect corruption, but yield no data rows.
    """

    def parse_file(file: dict) -> Iterable[tuple]:
        if file["wanted"] is None:
            return [(1, None, None, None)]
        try:
            selected_headers = (
                ()
                if head_only
                else None if merged == MergedRangeMode.FILLED else file["wanted"]
            )
            sheet = read_sheet(_get_file_bytes(file), selected_headers)
        except CORRUPT_FILE_ERRORS as error:
            return [(1, _format_error(error), None, None)]
        if merged == MergedRangeMode.FILLED:
            _fill_merged_ranges(sheet)
        extra_columns = (
            [_group_ranges_by_first_row(sheet)]
            if merged == MergedRangeMode.LISTED
            else []
        )
        return islice(
            _iter_column_records(sheet, file["wanted"], extra_columns),
            1 if head_only else None,
        )

    rows_df = _parse_workbooks(
        files_df.withColumn("wanted", required_headers),
        parse_file,
        "sheet_row bigint, problem string, headers array<string>, cells array<string>",
        consumed=["file_bytes", "wanted"],
    )
    missing_headers = array_except(required_headers, "headers")
    validation_status = (
        when(expr(IS_DATA_ROW) | (array_size(missing_headers) == 0), "ok")
        .when(required_headers.isNull(), "unknown_name")
        .when(col("problem").endswith(_HIDDEN_FILE_MESSAGE), "hidden")
        .when(expr("problem IS NOT NULL"), "unreadable")
        .when(missing_headers == array_distinct(required_headers), "no_columns")
        .otherwise("missing_columns")
    )
    return rows_df.withColumns(
        {"missing_headers": missing_headers, "verdict": validation_status}
    )


def read_typed_cells(files_df: DataFrame) -> DataFrame:
    """Read every column of each file.

    Data rows have ``cells``, a map from header to the ``kind`` and ``text`` of each non-null cell.
    Blank or duplicate headers are suffixed with their column letters, as in ``Edad [F]``.
    """

    def parse_file(file: dict) -> Iterable[tuple]:
        try:
            return _iter_cell_records(read_sheet(_get_file_bytes(file)))
        except CORRUPT_FILE_ERRORS as error:
            return [(1, _format_error(error), None)]

    record_schema = "sheet_row bigint, problem string, cells map<string, struct<kind string, text string>>"
    non_null_cells = map_filter("cells", lambda _, cell: ~cell.text.isin(*NULL_MARKERS))
    return _parse_workbooks(
        files_df, parse_file, record_schema, consumed=["file_bytes"]
    ).withColumn("cells", non_null_cells)


def cells_to_columns(names: Iterable[str]) -> list[Column]:
    """Expand the ``cells`` array into named columns, converting null markers to null."""
    cells = {name: get("cells", index) for index, name in enumerate(names)}
    null_markers = [lit(marker) for marker in NULL_MARKERS]
    return [
        when(~cell.isin(null_markers), cell).alias(name) for name, cell in cells.items()
    ]


def rejected_files(rows_df: DataFrame) -> DataFrame:
    """Return one row per file rejected by :func:`read_columns`, with the reason."""
    return rows_df.where("verdict <> 'ok'").selectExpr(
        "file_id",
        "folder",
        "file_name",
        "verdict AS reason",
        "coalesce(problem, array_join(missing_headers, '|')) AS detail",
    )


def _parse_workbooks(
    files_df: DataFrame,
    parse_file: Callable[[dict], Iterable[tuple]],
    record_schema: str,
    consumed: list[str],
) -> DataFrame:
    passthrough_schema = files_df.drop(*consumed).schema
    output_schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(record_schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)
    passthrough_columns = passthrough_schema.names

    def iter_file_rows(file: dict) -> Iterator[tuple]:
        passthrough_values = tuple(file[name] for name in passthrough_columns)
        return (passthrough_values + record for record in parse_file(file))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in iter_file_rows(file)
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return files_df.mapInArrow(parse_partition, output_schema)


def _get_file_bytes(file: dict) -> bytes:
    if file["file_bytes"] is None:
        raise PermissionError(_HIDDEN_FILE_MESSAGE)
    return file["file_bytes"]


def _iter_column_records(
    sheet: Sheet, required_headers: list[str], extra_columns: list[dict[int, Cell]]
) -> Iterator[tuple]:
    yield 1, None, list(sheet.headers.values()), None
    first_column_by_header = {
        header: column for column, header in reversed(sheet.headers.items())
    }
    if all(header in first_column_by_header for header in required_headers):
        columns = [
            sheet.cells[first_column_by_header[header]] for header in required_headers
        ] + extra_columns
        for row in range(2, sheet.last_row + 1):
            yield row, None, None, [
                cells[row][1] if row in cells else None for cells in columns
            ]


def _iter_cell_records(sheet: Sheet) -> Iterator[tuple]:
    yield 1, None, None
    cells_by_header = {}
    for column in sorted({*sheet.headers, *sheet.cells}, key=_column_sort_key):
        header = sheet.headers.get(column, f"[{column}]")
        while header in cells_by_header:
            header += f" [{column}]"
        cells_by_header[header] = {
            row: _format_date_cell(cell, sheet)
            for row, cell in sheet.cells[column].items()
        }
    for row in range(2, sheet.last_row + 1):
        yield row, None, [
            (header, cells[row])
            for header, cells in cells_by_header.items()
            if row in cells
        ]


def _format_date_cell(cell: Cell, sheet: Sheet) -> Cell:
    """Format a serial date as a timestamp, rounded to the millisecond precision sheets store."""
    cell_type, text = cell
    if cell_type != "date":
        return cell
    try:
        return cell_type, str(
            sheet.day_zero + timedelta(milliseconds=round(float(text) * 86_400_000))
        )
    except (OverflowError, ValueError):
        return "decimal", text


def _fill_merged_ranges(sheet: Sheet) -> None:
    for range_match in filter(
        None, map(_CELL_RANGE_PATTERN.fullmatch, sheet.merged_ranges)
    ):
        left, top, right, bottom = range_match.groups()
        if top_left_cell := sheet.cells[left].get(int(top)):
            rows = range(int(top), min(int(bottom), sheet.last_row) + 1)
            for column in sheet.headers:
                if (
                    _column_sort_key(left)
                    <= _column_sort_key(column)
                    <= _column_sort_key(right)
                ):
                    sheet.cells[column].update(dict.fromkeys(rows, top_left_cell))


def _group_ranges_by_first_row(sheet: Sheet) -> dict[int, Cell]:
    ranges_by_row: dict[int, list[str]] = {}
    range_matches = filter(
        None, map(_CELL_RANGE_PATTERN.fullmatch, sheet.merged_ranges)
    )
    for range_match in sorted(
        range_matches, key=lambda range_match: _column_sort_key(range_match[1])
    ):
        if range_match.group(1, 2) != range_match.group(3, 4):
            ranges_by_row.setdefault(int(range_match[2]), []).append(range_match[0])
    return {
        row: ("text", "|".join(row_ranges)) for row, row_ranges in ranges_by_row.items()
    }


def _column_sort_key(column: str) -> tuple[int, str]:
    return len(column), column


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"

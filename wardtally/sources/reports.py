"""Read exported report workbooks. Text is read verbatim, without converting null markers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit, substring_index, when

from wardtally.functions.lookups import map_lookup
from wardtally.operators.report import REPORT_HEADERS
from wardtally.services import SERVICES
from wardtally.sources.sheets import MergedRangeMode, read_columns

_NUMBER_TYPES = {
    "code_count": "bigint",
    "category_count": "bigint",
    "pct_of_category": "double",
    "total_count": "bigint",
    "category_pct_of_total": "double",
}


def read_report_workbooks(
    files_df: DataFrame, merged: MergedRangeMode = MergedRangeMode.IGNORED
) -> DataFrame:
    """Read report header and data rows, deriving the service from the file name's title prefix."""
    services_by_title = {service.title: service.name for service in SERVICES}
    service = map_lookup(substring_index("file_name", "_", 1), services_by_title)
    with_service_df = files_df.withColumn("service", service)
    is_known = isnotnull("service")
    return read_written_sheets(
        with_service_df, REPORT_HEADERS, is_known=is_known, merged=merged
    )


def read_written_sheets(
    files_df: DataFrame,
    headers: Mapping[str, str],
    *,
    is_known: Column | bool = True,
    merged: MergedRangeMode = MergedRangeMode.IGNORED,
) -> DataFrame:
    """Read header and data rows, with ``position`` and the report columns in ``headers``.

    ``merged_ranges`` is empty unless ``merged`` is ``MergedRangeMode.LISTED``.
    """
    required_headers = when(lit(is_known), lit(list(headers.values())))
    cell_exprs = [
        f"CAST(cells[{index}] AS {_NUMBER_TYPES.get(name, 'string')}) AS {name}"
        for index, name in enumerate(headers)
    ]
    ranges_expr = f"coalesce(get(cells, {len(headers)}), '') AS merged_ranges"
    rows_df = read_columns(files_df, required_headers, merged=merged)
    return rows_df.selectExpr(
        "*", "sheet_row - 1 AS position", *cell_exprs, ranges_expr
    ).drop("cells")

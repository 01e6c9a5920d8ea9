"""Read extracts and catalogs from xlsx workbooks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct

from wardtally.functions.lookups import map_lookup
from wardtally.scratch import materialise
from wardtally.services import SERVICES, SourceColumns
from wardtally.sources.catalog import get_clean_catalog_mapping
from wardtally.sources.sheets import IS_DATA_ROW, cells_to_columns, read_columns
from wardtally.sources.tables import read_table
from wardtally.sources.workbook_files import read_workbook_folder

# Maps catalog column names to their sheet headers.
CATALOG_HEADERS = {
    "code": "COD_4",
    "category": "CATEGORÍA",
    "subcategory": "SUBCATEGORÍA",
    "suggested_group": "AGRUPACIÓN SUGERIDA",
}


def with_service(files_df: DataFrame) -> DataFrame:
    """Add a ``service`` column by exact match on the file name, or null if there is no match."""
    service_by_file_name = {service.workbook: service.name for service in SERVICES}
    return files_df.withColumn("service", map_lookup("file_name", service_by_file_name))


def get_required_headers() -> Column:
    """Return the status, code and label headers for each row's service."""
    return map_lookup(
        "service", {service.name: list(service.headers) for service in SERVICES}
    )


def decode_extracts(files_df: DataFrame, *, head_only: bool = False) -> DataFrame:
    """Parse extracts into header rows and data rows with ``status``, ``code`` and ``label``."""
    rows_df = read_columns(
        with_service(files_df), get_required_headers(), head_only=head_only
    )
    return rows_df.select("*", *cells_to_columns(SourceColumns._fields)).drop("cells")


def read_workbook_catalog(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    grouping: str = "category",
    code_header: str = CATALOG_HEADERS["code"],
) -> DataFrame:
    """Read the clean catalog from xlsx files at ``path`` if given, else from ``catalog_workbooks``.

    Files are ordered by path or ID, so ``source_row`` is a struct of that key and the sheet row.

    Raises:
        ValueError: If ``path`` has no xlsx files, or if any file is invalid. Skipping an invalid
            file would silently leave codes uncategorised.
    """
    if path:
        files_df = read_workbook_folder(spark, path).filter("file_name ILIKE '%.xlsx'")
        file_sort_key = concat_ws("/", "folder", "file_name")
    else:
        files_df = read_table(spark, data_dir, "catalog_workbooks")
        file_sort_key = col("file_id")
    columns = get_clean_catalog_mapping(grouping)
    headers = CATALOG_HEADERS | {"code": code_header}
    rows_df = materialise(
        read_columns(files_df, lit([headers[name] for name in columns.values()]))
    )
    if path and rows_df.isEmpty():
        raise ValueError(f"There is no xlsx file at {path}")
    if invalid := rows_df.filter("verdict <> 'ok'").first():
        detail = invalid.problem or ", ".join(invalid.missing_headers)
        raise ValueError(
            f"Cannot use catalog file {invalid.file_name}: {invalid.verdict} ({detail})"
        )
    source_row = struct(file_sort_key.alias("file"), "sheet_row")
    return rows_df.filter(IS_DATA_ROW).select(
        source_row.alias("source_row"), *cells_to_columns(columns)
    )

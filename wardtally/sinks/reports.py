"""Output tables for the clean catalog and the category reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace

from wardtally.operators.groups import GroupedFrame
from wardtally.operators.report import REPORT_COLUMNS, ReportVariant
from wardtally.sinks.table import Batch, Table

# Standard CSV: quotes are doubled, and whitespace and line breaks are preserved. Nulls use the
# spreadsheet marker, since Spark cannot distinguish an empty field from an empty string on read.
_CSV_NULL = "#N/A"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": _CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_catalog_table(
    spark: SparkSession, out_dir: str, grouping: str = "category"
) -> Table:
    """Return the clean catalog table for a grouping, so later runs can skip the raw catalog."""
    suffix = "" if grouping == "category" else f"_by_{grouping}"
    return Table(spark, f"{out_dir}/clean_catalog{suffix}")


def get_report_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the category report table, partitioned by service."""
    return Table(spark, f"{out_dir}/reports", ["service"])


def get_report_csv_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the CSV copy of the report table, intended for spreadsheet users."""
    return Table(
        spark, f"{out_dir}/reports_csv", ["service"], format="csv", **_CSV_OPTIONS
    )


def escape_csv_strings(df: DataFrame) -> DataFrame:
    """Prefix strings that would be read back as null with an apostrophe, as spreadsheets do."""
    return _replace_in_string_columns(df, rf"\A(?='*{_CSV_NULL}\z)", "'")


def unescape_csv_strings(df: DataFrame) -> DataFrame:
    """Undo :func:`escape_csv_strings`."""
    return _replace_in_string_columns(df, rf"\A'(?='*{_CSV_NULL}\z)", "")


def publish_reports(
    table: Table,
    report: GroupedFrame,
    services: Sequence[str],
    variant: ReportVariant = ReportVariant.INCLUSIVE,
    batch: Batch | None = None,
) -> None:
    """Atomically replace the report partitions for ``services``, each sorted by position."""
    report_df = report.rows_by_position()
    extra_columns = [
        name for name in report_df.columns if name not in ("service", *REPORT_COLUMNS)
    ]
    output_df = report_df.select(
        "service", lit(str(variant)).alias("variant"), *REPORT_COLUMNS, *extra_columns
    )
    table.replace(output_df, services, batch)


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: regexp_replace(name, pattern, replacement) for name in string_columns}
    )

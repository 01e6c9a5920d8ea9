"""Jobs that build and publish the diagnosis reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from wardtally.functions.dates import month_start
from wardtally.operators.catalog import deduplicate_catalog
from wardtally.operators.columns import select_as
from wardtally.operators.frequency import build_frequency_list, count_labels
from wardtally.operators.report import (
    REPORT_COLUMNS,
    REPORT_HEADERS,
    ReportVariant,
    build_report,
)
from wardtally.scratch import resolve_output_folder
from wardtally.services import SERVICE_NAMES, get_service
from wardtally.sinks.merge import repartition_for_write
from wardtally.sinks.reports import (
    get_catalog_table,
    escape_csv_strings,
    publish_reports,
    get_report_csv_table,
    get_report_table,
    unescape_csv_strings,
)
from wardtally.sinks.table import Table
from wardtally.sources.catalog import read_clean_catalog, read_report_entries
from wardtally.sources.encounters import read_eligible


def frequency_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    service: str = "emergency",
) -> DataFrame:
    """Rank one service's diagnosis codes by frequency and publish the list.

    The list is written in position order, using the service's own code and label headers.
    """
    headers = get_service(service).headers
    column_mapping = {
        "position": "position",
        "code": headers.code,
        "code_count": REPORT_HEADERS["code_count"],
        "label": headers.label,
    }
    label_counts = count_labels(read_eligible(spark, data_dir, services=[service]))
    ranked = build_frequency_list(label_counts).rows_by_position()
    table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/frequency_lists/{service}"
    )
    table.replace(ranked.select(*column_mapping).toDF(*column_mapping.values()))
    return select_as(table.read(), column_mapping)


def prepare_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grouping: str = "category",
) -> DataFrame:
    """Reduce the raw catalog to code, category and subcategory, and publish it for later runs.

    ``grouping`` names the catalog column to use as the category. Duplicate codes are retained,
    along with ``source_row``, which is used to deduplicate them when a report is built. Each
    grouping has its own clean catalog table.
    """
    table = get_catalog_table(spark, resolve_output_folder(spark, out_dir), grouping)
    table.replace(read_clean_catalog(spark, data_dir, grouping))
    return table.read()


def all_services_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    services: Sequence[str] = SERVICE_NAMES,
    variant: ReportVariant = ReportVariant.INCLUSIVE,
    grouping: str = "category",
    load_catalog: bool = False,
) -> DataFrame:
    """Create or load the clean catalog, then publish the category report for each service.

    The clean catalog is rebuilt with ``grouping`` as its category, or read from ``out_dir`` if
    ``load_catalog`` is set. An unknown service, a missing column or a missing clean catalog fails
    the run before any write. Existing reports for services not in ``services`` are left unchanged.
    """
    variant = ReportVariant(variant)
    out_dir = resolve_output_folder(spark, out_dir)
    label_counts = count_labels(
        read_eligible(spark, data_dir, services=services), ["service"]
    )
    if load_catalog:
        catalog = get_catalog_table(spark, out_dir, grouping).read()
    else:
        catalog = prepare_catalog(spark, data_dir, out_dir, grouping=grouping)
    return _build_and_publish_reports(label_counts, catalog, out_dir, services, variant)


def category_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    service: str = "outpatient",
    variant: ReportVariant = ReportVariant.INCLUSIVE,
) -> DataFrame:
    """Publish one service's diagnosis counts with category totals and shares."""
    label_counts = count_labels(
        read_eligible(spark, data_dir, services=[service]), ["service"]
    )
    catalog = read_clean_catalog(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    return _build_and_publish_reports(
        label_counts, catalog, out_dir, [service], variant
    ).drop("service")


def category_report_matched(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    service: str = "inpatient",
) -> DataFrame:
    """Publish one service's report for categorised codes only."""
    return category_report(
        spark, data_dir, out_dir, service=service, variant=ReportVariant.MATCHED
    )


def category_report_regrouped(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    service: str = "surgery",
) -> DataFrame:
    """Publish one service's matched-only report using the catalog's suggested grouping."""
    return all_services_report(
        spark,
        data_dir,
        out_dir,
        services=[service],
        variant=ReportVariant.MATCHED,
        grouping="suggested_group",
    ).drop("service")


def report_replace_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    service: str = "emergency",
) -> DataFrame:
    """Rerun one service as matched-only, overwrite its published report, and return all reports.

    If nothing has been published yet, all four inclusive reports are published first. The other
    services' files are neither rewritten nor moved.
    """
    target_service = get_service(service)
    out_dir = resolve_output_folder(spark, out_dir)
    report_table = get_report_table(spark, out_dir)
    if not report_table.exists():
        all_services_report(spark, data_dir, out_dir)
    category_report_matched(spark, data_dir, out_dir, service=target_service.name)
    return report_table.read()


def reports_as_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the published reports to flat CSV files with spreadsheet headers and read them back.

    If nothing has been published yet, all four inclusive reports are published first.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    report_table = get_report_table(spark, out_dir)
    if not report_table.exists():
        all_services_report(spark, data_dir, out_dir)
    csv_table = get_report_csv_table(spark, out_dir)
    column_mapping = {"service": "service", "position": "position", **REPORT_HEADERS}
    sorted_reports = escape_csv_strings(report_table.read()).orderBy(
        "service", "position"
    )
    csv_table.replace(
        sorted_reports.select(*column_mapping).toDF(*column_mapping.values())
    )
    return unescape_csv_strings(select_as(csv_table.read(), column_mapping))


def facility_monthly_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the full category report for every service, facility and month in one run.

    Rows with a null facility or date get separate reports rather than being dropped. Each report
    is built in the task that writes it, to avoid shuffling the wide output rows.
    """
    # List the table's partition columns first so that the write can reuse the report's sort order.
    group_keys = ["service", "month", "facility_id"]
    encounters = read_eligible(spark, data_dir, "facility_id", "attended_at")
    label_counts = count_labels(
        encounters.withColumn("month", month_start("attended_at")), group_keys
    )
    # Broadcast the catalog: its size is independent of encounter volume, and a shuffle join would
    # split each report across partitions.
    entries = broadcast(read_report_entries(spark, data_dir))
    table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/monthly_reports",
        ["service", "month"],
    )

    def repartition_counts(counts: DataFrame, tasks: int) -> DataFrame:
        # Write tasks may need an extra sort, so double the task count to halve the rows per task.
        return repartition_for_write(
            counts, table, together=["facility_id"], tasks=2 * tasks
        )

    reports = build_report(
        label_counts, entries, group_keys, shuffle=repartition_counts
    )
    table.replace(
        reports.rows().select("service", "facility_id", "month", *REPORT_COLUMNS)
    )
    return table.read()


def _build_and_publish_reports(
    label_counts: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    services: Sequence[str],
    variant: ReportVariant,
) -> DataFrame:
    table = get_report_table(label_counts.sparkSession, out_dir)
    report = build_report(
        label_counts, deduplicate_catalog(catalog), ["service"], variant
    )
    publish_reports(table, report, services, variant)
    return table.read(services).drop("variant")

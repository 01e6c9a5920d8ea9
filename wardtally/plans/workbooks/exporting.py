"""Jobs that export reports as xlsx workbooks and read them back."""

import warnings
from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, format_string, lit, regexp_extract

from wardtally.functions.lookups import map_lookup
from wardtally.operators.catalog import deduplicate_catalog
from wardtally.operators.frequency import build_frequency_list, count_labels
from wardtally.operators.groups import GroupedFrame
from wardtally.operators.joins import aggregate_by, union_all
from wardtally.operators.layout import with_run_boundaries
from wardtally.operators.report import (
    REPORT_COLUMNS,
    REPORT_HEADERS,
    ReportVariant,
    build_report,
)
from wardtally.plans.workbooks.loading import count_workbook_labels
from wardtally.scratch import materialise, resolve_output_folder
from wardtally.services import SERVICE_NAMES, SERVICES, get_service, get_services
from wardtally.sinks.reports import get_catalog_table
from wardtally.sinks.table import Table
from wardtally.sinks.workbooks import (
    WorkbookExport,
    write_report_workbooks,
    write_workbooks,
)
from wardtally.sources.catalog import read_clean_catalog
from wardtally.sources.encounters import read_eligible
from wardtally.sources.reports import read_report_workbooks, read_written_sheets
from wardtally.sources.sheets import IS_DATA_ROW, MergedRangeMode, rejected_files
from wardtally.sources.workbook_files import (
    read_extract_files,
    read_workbook_folder,
    read_workbooks,
)
from wardtally.sources.workbooks import CATALOG_HEADERS, read_workbook_catalog

_FACILITY_KEYS = ["service", "facility_id"]
_SERVICE_TITLES = {service.name: service.title for service in SERVICES}

# Output file names that hospital staff expect.
_REPORT_FILE = "{title}_processed.xlsx"
_FREQUENCY_FILE = "resultados.xlsx"
_CLEAN_CATALOG_FILE = "CID10_clean.xlsx"


def workbook_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    variant: ReportVariant = ReportVariant.INCLUSIVE,
    grouping: str = "category",
) -> DataFrame:
    """Write a merged-cell report workbook per facility and service, and return the file listing.

    Files are published under ``facility_workbooks``, in one folder per variant and grouping, with
    names such as ``Urgencias_facility_12.xlsx``. A facility that no longer has rows has no file.
    """
    label_counts = _count_labels_by_facility(spark, data_dir)
    catalog = read_clean_catalog(spark, data_dir, grouping)
    out_dir = resolve_output_folder(spark, out_dir)
    export = _export_facilities(
        label_counts, catalog, out_dir, ReportVariant(variant), grouping
    )
    return export.listing.selectExpr(
        *_FACILITY_KEYS,
        "data_rows",
        "merged_ranges - 1 AS category_merges",
        "total_count",
        "file_path",
    )


def matched_workbook_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    groupings: Sequence[str] = ("category", "suggested_group"),
) -> DataFrame:
    """Publish each facility's matched-only workbooks for every grouping, and read them back.

    Encounters are counted once for all ``groupings``, and files are published as in
    ``workbook_export``. Returns the rows as written, each with the merged ranges that start in it.
    """
    label_counts = _count_labels_by_facility(spark, data_dir)
    catalogs = {
        grouping: read_clean_catalog(spark, data_dir, grouping)
        for grouping in groupings
    }
    label_counts, out_dir = materialise(label_counts), resolve_output_folder(
        spark, out_dir
    )

    def export_grouping(grouping: str, catalog: DataFrame) -> DataFrame:
        export = _export_facilities(
            label_counts, catalog, out_dir, ReportVariant.MATCHED, grouping
        )
        return read_workbooks(spark, export.folder).withColumn(
            "grouped_by", lit(grouping)
        )

    facility_id = regexp_extract("file_name", r"_facility_(-?\d+)", 1).cast("bigint")
    exported_files = union_all(starmap(export_grouping, catalogs.items())).withColumn(
        "facility_id", facility_id
    )
    report_rows = read_report_workbooks(exported_files, MergedRangeMode.LISTED).filter(
        IS_DATA_ROW
    )
    return report_rows.select(
        "grouped_by", *_FACILITY_KEYS, *REPORT_COLUMNS, "merged_ranges"
    )


def workbook_to_workbook_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
    catalog_path: str | None = None,
    code_header: str = CATALOG_HEADERS["code"],
    services: Sequence[str] = SERVICE_NAMES,
    variant: ReportVariant = ReportVariant.INCLUSIVE,
    grouping: str = "category",
    load_catalog: bool = False,
) -> DataFrame:
    """Run the pipeline end to end, from xlsx extracts and catalog to a report workbook per service.

    ``inbox`` and ``catalog_path`` are xlsx files or folders to read instead of the tables
    ``extract_workbooks`` and ``catalog_workbooks``. For an already cleaned catalog workbook, set
    ``code_header`` to ``Codigo_Diagnostico``. See ``all_services_report`` for the other options.

    A service with no eligible rows gets a header-only workbook. Returns the sheets' rows as
    written.
    """
    file_names = {
        service.name: _REPORT_FILE.format(title=service.title)
        for service in get_services(services)
    }
    variant = ReportVariant(variant)
    out_dir = resolve_output_folder(spark, out_dir)
    catalog_table = get_catalog_table(spark, out_dir, grouping)
    if not load_catalog:
        catalog_table.replace(
            read_workbook_catalog(spark, data_dir, catalog_path, grouping, code_header)
        )
    entries = deduplicate_catalog(catalog_table.read())

    extracts = read_extract_files(spark, data_dir, inbox)
    label_counts = count_workbook_labels(extracts, out_dir, services)
    report = build_report(label_counts, entries, ["service"], variant)
    export = write_report_workbooks(
        with_run_boundaries(report)
        .rows()
        .withColumn("file_name", map_lookup("service", file_names)),
        f"{out_dir}/service_workbooks",
        always=list(file_names.values()),
    )
    report_rows = read_report_workbooks(read_workbooks(spark, export.folder))
    return report_rows.filter(IS_DATA_ROW).select("service", *REPORT_COLUMNS)


def frequency_workbook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
    service: str = "emergency",
) -> DataFrame:
    """Rank the codes in one service's xlsx extracts, and write the list as ``resultados.xlsx``.

    The sheet keeps the service's own headers. Returns its rows as they were written.
    """
    source_headers = get_service(service).headers
    headers = {
        "code": source_headers.code,
        "code_count": REPORT_HEADERS["code_count"],
        "label": source_headers.label,
    }
    out_dir = resolve_output_folder(spark, out_dir)
    extracts = read_extract_files(spark, data_dir, inbox)
    ranked = build_frequency_list(
        count_workbook_labels(extracts, out_dir, [service])
    ).rows()
    return _round_trip_workbook(
        ranked, f"{out_dir}/{service}_frequency", _FREQUENCY_FILE, headers
    )


def clean_catalog_workbook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    catalog_path: str | None = None,
    grouping: str = "category",
) -> DataFrame:
    """Reduce the xlsx catalog to three columns in ``CID10_clean.xlsx``, for its keepers to edit."""
    headers = {
        name: REPORT_HEADERS[name] for name in ("code", "category", "subcategory")
    }
    catalog = read_workbook_catalog(spark, data_dir, catalog_path, grouping)
    numbered_rows = GroupedFrame.of(catalog).with_position(["source_row"]).rows()
    folder = f"{resolve_output_folder(spark, out_dir)}/catalog_workbook_by_{grouping}"
    return _round_trip_workbook(numbered_rows, folder, _CLEAN_CATALOG_FILE, headers)


def combine_report_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the facility report workbooks under ``data_dir`` into totals per category.

    ``reported_count`` sums all sheet rows, so it is inflated by label variants just as the sheets
    are; ``encounters`` includes each code once per file. Workbooks that lack a report header, or
    whose name doesn't start with a service title, are skipped and recorded in ``rejected_reports``.
    """
    report_rows = materialise(
        read_report_workbooks(
            read_workbook_folder(spark, data_dir), MergedRangeMode.FILLED
        )
    )
    rejected_table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/rejected_reports"
    )
    rejected_table.replace(rejected_files(report_rows))
    if rejected_count := rejected_table.read().count():
        warnings.warn(
            f"{rejected_count} workbook(s) were rejected; see {rejected_table.path}",
            stacklevel=2,
        )

    code_counts = aggregate_by(
        report_rows.filter(IS_DATA_ROW),
        ["service", "category", "file_id", "code"],
        reported_count=F.sum("code_count"),
        encounters=F.max("code_count"),
    )
    return aggregate_by(
        code_counts,
        ["service", "category"],
        facilities=count_distinct("file_id"),
        codes=count_distinct("code"),
        reported_count=F.sum("reported_count"),
        encounters=F.sum("encounters"),
    )


def _round_trip_workbook(
    df: DataFrame, folder: str, file_name: str, headers: dict[str, str]
) -> DataFrame:
    """Write ``df`` to a single flat workbook and read it back."""
    output_rows = df.withColumn("file_name", lit(file_name))
    export = write_workbooks(output_rows, folder, headers, always=[file_name])
    exported_files = read_workbooks(df.sparkSession, export.folder)
    return (
        read_written_sheets(exported_files, headers)
        .filter(IS_DATA_ROW)
        .select("position", *headers)
    )


def _count_labels_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    encounters = read_eligible(spark, data_dir, "facility_id").filter(
        "facility_id IS NOT NULL"
    )
    return count_labels(encounters, _FACILITY_KEYS)


def _export_facilities(
    label_counts: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    variant: ReportVariant,
    grouping: str,
) -> WorkbookExport:
    report = build_report(
        label_counts, deduplicate_catalog(catalog), _FACILITY_KEYS, variant
    )
    file_name = format_string(
        "%s_facility_%s.xlsx", map_lookup("service", _SERVICE_TITLES), "facility_id"
    )
    return write_report_workbooks(
        with_run_boundaries(report).rows().withColumn("file_name", file_name),
        f"{out_dir}/facility_workbooks/{variant}_by_{grouping}",
        listed=[*_FACILITY_KEYS, "total_count"],
    )
